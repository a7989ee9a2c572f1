"""Serialize and parse the JSON Lines alert archive, and parse legacy text archives."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import sortable_struct
from fleetgauge.functions.members import edit_members
from fleetgauge.functions.payloads import STRING, with_parsed_body
from fleetgauge.functions.text import mask_numbers, strip_whitespace
from fleetgauge.operators.records import ALERT_FIELDS, RECORD_COLUMNS

DEFAULT_SOURCE = "monitor"
ARCHIVED_FIELDS = dict.fromkeys(
    ("component_id", "severity", "message", "source"), STRING
)

_POSITION_FIELDS = ("part_id", "seq", "host_id")

# Legacy archives store stringified maps with the fields in this order.
_LEGACY_FIELDS = ("severity", "component_id", "source", "message")
_LEGACY_LINE_PREFIX_PATTERN = (
    r"\A\{severity=[^,]*, component_id=[^,]*, source=[^,]*, message="
)


def edit_payloads(
    log: DataFrame, add: Mapping[str, str], drop: Sequence[str]
) -> DataFrame:
    """Set and drop fields in every JSON object payload, regardless of its schema.

    Other field values are preserved. Non-object payloads are unchanged and have ``edited`` false.
    """
    retained_fields = [
        f"body.{name}" for name in ALERT_FIELDS if name not in (*add, *drop)
    ]
    added_fields = [F.lit(value).alias(name) for name, value in add.items()]
    is_object = F.col("body").isNotNull()
    payload = (
        F.when(
            F.col("body.plain"), F.to_json(F.struct(*retained_fields, *added_fields))
        )
        .when(is_object, edit_members("payload", add, drop))
        .otherwise(F.col("payload"))
    )
    id_cols = [name for name in log.columns if name == "alert_id"]
    return with_parsed_body(log, ALERT_FIELDS).select(
        *RECORD_COLUMNS, *id_cols, payload.alias("payload"), is_object.alias("edited")
    )


def add_static_field(log: DataFrame, value: str, name: str = "source") -> DataFrame:
    """Set a field to a constant in every alert payload."""
    return edit_payloads(log, add={name: value}, drop=())


def drop_fields(log: DataFrame, names: Sequence[str] = ("timestamp",)) -> DataFrame:
    """Remove fields from every alert payload."""
    return edit_payloads(log, add={}, drop=names)


def to_lines(alerts: DataFrame) -> DataFrame:
    """Serialize each alert as a JSON line, including its ID if present.

    Files written in parallel are unordered, so each line includes its offset.
    """
    metadata_cols = [
        name for name in (*_POSITION_FIELDS, "alert_id") if name in alerts.columns
    ]
    prefix = F.btrim(F.to_json(F.struct(*metadata_cols)), F.lit("}"))
    return alerts.select(
        F.concat(prefix, F.lit(',"alert":'), "payload", F.lit("}")).alias("line")
    )


def from_lines(lines: DataFrame) -> DataFrame:
    """Parse the output of ``to_lines``. Non-string alert fields are read as null."""
    payload = F.regexp_extract("line", r'(?s),"alert":(.*)\}', 1).alias("payload")
    alert_id = F.regexp_extract(
        "line", r'\A\{[^{]*"alert_id":"((?:[^"\\]++|\\.)*+)"', 1
    )
    alert_id = F.nullif(alert_id, F.lit("")).alias("alert_id")
    records = lines.select(*_extract_position_columns(), alert_id, payload)
    fields = [f"body.{name}" for name in ARCHIVED_FIELDS]
    return with_parsed_body(records, ARCHIVED_FIELDS).select(
        *_POSITION_FIELDS, *fields, "alert_id"
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number ``to_lines`` output, using the partition as file ID and the offset as line number."""
    return lines.select(*_extract_position_columns(), "line").toDF(
        "file_id", "line_no", "host_id", "line"
    )


def filter_non_blank_lines(lines: DataFrame) -> DataFrame:
    """Trim surrounding whitespace and drop blank lines."""
    return lines.withColumn("line", strip_whitespace("line")).filter(
        F.col("line") != ""
    )


def parse_legacy_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank legacy lines. Malformed lines get null fields and ``parsed`` false."""
    line = F.col("line")
    is_well_formed = line.rlike(_LEGACY_LINE_PREFIX_PATTERN) & line.endswith("}")
    # Only the last field can contain commas. Each entry starts with a brace or a space.
    entries = F.split(F.left(line, F.length(line) - 1), ",", len(_LEGACY_FIELDS))
    fields = [
        F.substr(F.col("entries")[i], F.lit(len(f" {name}=") + 1)).alias(name)
        for i, name in enumerate(_LEGACY_FIELDS)
    ]
    is_parsed = F.col("entries").isNotNull().alias("parsed")
    return (
        filter_non_blank_lines(lines)
        .withColumn("entries", F.when(is_well_formed, entries))
        .select("file_id", "line_no", "host_id", is_parsed, *fields)
    )


def line_templates(lines: DataFrame) -> DataFrame:
    """Group lines into templates by masking their numbers, to identify alert types."""
    return (
        filter_non_blank_lines(lines)
        .groupBy(mask_numbers("line").alias("template"), "host_id")
        .agg(
            F.count("*").alias("n"),
            F.min(sortable_struct(("file_id", "line_no"), "line")).alias("first"),
        )
        .groupBy("template")
        .agg(
            F.sum("n").alias("n_lines"),
            F.count("*").alias("n_hosts"),
            F.min("first")["line"].alias("example"),
        )
    )


def _extract_position_columns() -> list[Column]:
    return [
        F.regexp_extract("line", f'"{name}":(-?[0-9]+)', 1).cast("bigint").alias(name)
        for name in _POSITION_FIELDS
    ]
