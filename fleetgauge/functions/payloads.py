"""Strict parsing of JSON payloads.

``from_json`` alone is too permissive for validation: it ignores trailing text, coerces ``7`` into
a string field, and can't distinguish a missing field from a null one. Fields are therefore parsed
as variants, which preserve their JSON type.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.session import set_defaults


@dataclass(frozen=True)
class JsonType:
    """The expected JSON type of a field."""

    sql_type: str
    # Regex for the type names that ``schema_of_variant`` returns for this type.
    variant_types: str
    # Regex for literals of this type that need no unescaping.
    plain_literal: str


NUMBER = JsonType(
    "double", "^(BIGINT|DECIMAL|DOUBLE)", r"-?(?!0\d)\d+(?:\.\d+|)(?:[eE][-+]?\d+|)"
)
INTEGER = JsonType("bigint", "^BIGINT", r"-?(?!0\d)\d{1,18}")
STRING = JsonType("string", "^STRING", r'"[#-\[\]-\x{d7ff} !]*"')

# Parse status of a declared field.
PRESENT, ABSENT, NULL, WRONG_TYPE = range(4)

Fields = Mapping[str, JsonType]

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Without this, a duplicate key in a nested value would invalidate the whole payload.
_VARIANT_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The payload is wrapped in an array between two sentinels, so trailing text is a parse error.
# The sentinels contain the payload's hash, which the payload can't forge. This prevents it from
# closing the array early or injecting a replacement array.
_ENVELOPE_TEMPLATE = '{"items":[{"frame_mark":%1$d},%2$s,{"frame_mark":%1$d}]}'
_UNWRAP_ENVELOPE_SQL = """
    CASE WHEN _framed.corrupt IS NULL
        AND try_cast(get(_framed.items, 0).frame_mark AS bigint) = xxhash64(payload)
        AND try_cast(get(_framed.items, 2).frame_mark AS bigint) = xxhash64(payload)
    THEN get(_framed.items, 1) END"""


def with_parsed_body(records_df: DataFrame, fields: Fields) -> DataFrame:
    """Add a ``body`` struct, which is null unless ``payload`` is a single valid JSON object.

    ``body.<field>`` holds the value if it has the declared type, and ``body.<field>_state`` holds
    the parse status. Duplicate keys use the last value; undeclared fields are ignored.

    Nearly all payloads are canonical (see ``is_canonical_payload``), flagged by ``body.plain``.
    Their values are extracted by position, which is much cheaper than parsing. Spark's parser
    rejects nesting of about 1,000 levels, numbers of about 1,000 digits and keys over 50,000
    characters; ``body`` is null for such payloads.
    """
    set_defaults(records_df.sparkSession, _VARIANT_CONF)
    variant_schema = ", ".join(f"`{name}`: variant" for name in [*fields, "frame_mark"])
    parsed_envelope = F.from_json(
        F.format_string(_ENVELOPE_TEMPLATE, F.xxhash64("payload"), "payload"),
        f"items array<struct<{variant_schema}>>, corrupt string",
        _STANDARD_JSON,
    )
    canonical_fields_sql = ", ".join(
        _build_canonical_field_expr(*field) for field in fields.items()
    )
    variant_fields_sql = ", ".join(
        _build_variant_field_expr(*field) for field in fields.items()
    )
    body_sql = f"""
        CASE WHEN _plain THEN struct(true AS plain, {canonical_fields_sql})
            WHEN _object IS NOT NULL THEN struct(false AS plain, {variant_fields_sql})
        END"""
    # Spark pushes filters through projections but not through generators. The final explode
    # ensures each payload is parsed once, however many downstream filters reference its fields.
    return (
        records_df.withColumn("_plain", is_canonical_payload(fields))
        .withColumn("_framed", F.when(~F.col("_plain"), parsed_envelope))
        .selectExpr(
            "*",
            f"if(_plain, NULL, {_UNWRAP_ENVELOPE_SQL}) AS _object",
            *_build_literal_exprs(fields),
        )
        .selectExpr(*records_df.columns, f"explode(array({body_sql})) AS body")
    )


def is_canonical_payload(fields: Fields) -> Column:
    """Check that ``payload`` has exactly the declared fields, order and types, with no escapes.

    Spacing must be consistent: one space after every colon and comma, or none at all.
    """

    def build_members_pattern(spacing: str) -> str:
        members = (
            f'"{re.escape(name)}":{spacing}{fields[name].plain_literal}'
            for name in fields
        )
        return f",{spacing}".join(members)

    pattern = rf"\A\{{(?:{build_members_pattern(' ')}|{build_members_pattern('')})\}}\z"
    return F.coalesce(F.col("payload").rlike(pattern), F.lit(False))


def _build_literal_exprs(fields: Fields) -> list[str]:
    """Build SQL that extracts each ``_literal_<field>`` from a canonical payload in one pass."""
    first_field = next(iter(fields))
    last_field = next(reversed(fields))
    exprs = [f"""int(startswith(payload, '{{"{first_field}": ')) AS _gap"""]
    remainder_col, offset_sql = "payload", "1"
    for name, json_type in fields.items():
        quote = '"' if json_type == STRING else ""
        prefix = f'"{name}":{quote}'
        delimiter = quote or ("}" if name == last_field else ",")
        exprs += [
            f"substr({remainder_col}, 1 + {offset_sql} + {len(prefix)} + _gap) AS _from_{name}",
            f"substring_index(_from_{name}, '{delimiter}', 1) AS _literal_{name}",
        ]
        remainder_col = f"_from_{name}"
        offset_sql = f"length(_literal_{name}) + {len(quote + ',')} + _gap"
    return exprs


def _build_canonical_field_expr(name: str, json_type: JsonType) -> str:
    return f"try_cast(_literal_{name} AS {json_type.sql_type}) AS {name}, {PRESENT} AS {name}_state"


def _build_variant_field_expr(name: str, json_type: JsonType) -> str:
    variant_col = f"_object.{name}"
    type_matches = f"schema_of_variant({variant_col}) RLIKE '{json_type.variant_types}'"
    return f"""
        CASE WHEN {type_matches} THEN try_cast({variant_col} AS {json_type.sql_type}) END AS {name},
        CASE WHEN {variant_col} IS NULL THEN {ABSENT}
            WHEN is_variant_null({variant_col}) THEN {NULL}
            WHEN {type_matches} THEN {PRESENT}
            ELSE {WRONG_TYPE}
        END AS {name}_state"""
