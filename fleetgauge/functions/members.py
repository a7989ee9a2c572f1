"""Infer types and edit individual members of JSON objects without a schema."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_UNTIL_COMMA_PATTERN = rf'(?:{_JSON_STRING_PATTERN}|[^",]++)++'
# Maps a value's first character to its JSON type. Any other character indicates a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "[": "array",
    "{": "object",
}


def edit_members(
    valid_json: ColumnOrName, add: Mapping[str, str], drop: Sequence[str]
) -> Column:
    """Add and drop top-level members of an already validated JSON object, as single-line JSON.

    Entries in ``add`` are appended as strings and replace existing members with the same name.
    """
    retained = F.filter(
        extract_members(valid_json), lambda member: ~member["name"].isin(*add, *drop)
    )
    added = [
        F.lit(f"{json.dumps(name)}:{json.dumps(value)}") for name, value in add.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", retained["text"], *added), F.lit("}"))


def get_member_types(members: ColumnOrName) -> Column:
    """Return each distinct ``field`` with the ``json_type`` of its last occurrence."""
    names = as_column(members)["name"]
    type_map = F.create_map(
        *(F.lit(text) for entry in _JSON_TYPE_BY_FIRST_CHAR.items() for text in entry)
    )

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(names, index + 2, F.size(names)), member["name"]
        )

    def infer_type(member: Column) -> Column:
        first_char = F.regexp_extract(
            member["text"], rf"\A\s*+{_JSON_STRING_PATTERN}\s*+:\s*+(.)", 1
        )
        json_type = F.coalesce(type_map[first_char], F.lit("number"))
        return F.struct(member["name"].alias("field"), json_type.alias("json_type"))

    has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
    deduplicated = F.when(
        has_duplicates, F.filter(members, is_last_occurrence)
    ).otherwise(as_column(members))
    return F.transform(deduplicated, infer_type)


def extract_members(valid_json: ColumnOrName) -> Column:
    """Return a JSON object's top-level members as structs of ``name`` and raw ``text``."""
    # In valid JSON, unescaped line breaks only occur between tokens, so they are safe to remove.
    object_body = F.regexp_replace(valid_json, r"\A\s*+\{\s*+|\}\s*+\z|[\n\r]", "")
    fragments = F.regexp_extract_all(object_body, F.lit(_UNTIL_COMMA_PATTERN), 0)
    names = F.json_object_keys(valid_json)
    raw_members = F.when(F.size(fragments) == F.size(names), fragments).otherwise(
        _rejoin_nested(fragments)
    )
    return F.arrays_zip(names.alias("name"), raw_members.alias("text"))


def _rejoin_nested(fragments: Column) -> Column:
    """Rejoin fragments split at nested commas, using newlines to delimit top-level members."""

    def append_fragment(acc: Column, fragment: Column) -> Column:
        without_strings = F.regexp_replace(fragment, _JSON_STRING_PATTERN, "")
        n_open, n_close = (
            F.regexp_count(without_strings, F.lit(pattern))
            for pattern in (r"[\[{]", r"[\]}]")
        )
        text = F.concat(
            acc["text"], F.when(acc["depth"] > 0, ",").otherwise("\n"), fragment
        )
        return F.struct(
            text.alias("text"), (acc["depth"] + n_open - n_close).alias("depth")
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("depth"))
    return F.array_remove(
        F.split(F.aggregate(fragments, initial, append_fragment)["text"], "\n"), ""
    )
