"""Serialization and parsing of readings and alerts as keyed JSON records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetgauge.functions.components import CPU_TOTAL, GAUGES
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.payloads import (
    ABSENT,
    INTEGER,
    NULL,
    NUMBER,
    STRING,
    WRONG_TYPE,
    Fields,
    is_canonical_payload,
    with_parsed_body,
)
from fleetgauge.functions.times import is_epoch_seconds
from fleetgauge.schemas import ALERT_TOPIC, METRIC_TOPIC

# Payload fields in wire order. A metric's timestamp is in epoch seconds, an alert's in
# epoch milliseconds.
METRIC_FIELDS = {
    "timestamp": NUMBER,
    "component_id": STRING,
    "value": NUMBER,
    "unit": STRING,
}
ALERT_FIELDS = {
    "timestamp": INTEGER,
    "component_id": STRING,
    "severity": STRING,
    "message": STRING,
}

METRIC_PARTITIONS = 3
ALERT_PARTITIONS = 2

RECORD_COLUMNS = ("part_id", "seq", "host_id", "key", "event_ts")
METRIC_COLUMNS = (*RECORD_COLUMNS, *METRIC_FIELDS)
ALERT_COLUMNS = (
    *RECORD_COLUMNS,
    "emitted_at",
    "delay_ms",
    "component_id",
    "severity",
    "message",
)
REJECT_COLUMNS = (*RECORD_COLUMNS, "payload", "reason")

HISTORY = "history"
GAUGE = "gauge"
IGNORED = "ignored"

_MILLIS_LIMIT = 10**13


def with_event_time(df: DataFrame, column: str, fallback: Column) -> DataFrame:
    """Derive ``event_ts``, the event time used for windowing, from ``column``.

    Numeric columns are interpreted as epoch seconds. Missing or invalid timestamps are replaced
    with ``fallback`` so that a faulty clock does not cause readings to be dropped.
    """
    if isinstance(df.schema[column].dataType, NumericType):
        parsed_ts = F.when(is_epoch_seconds(column), F.timestamp_seconds(column))
    else:
        parsed_ts = F.col(column).try_cast("timestamp")
    return df.withColumn("event_ts", F.coalesce(parsed_ts, fallback))


def encode_metrics(
    readings: DataFrame, fallback: Column, partitions: int = METRIC_PARTITIONS
) -> DataFrame:
    """Encode readings as log records keyed by component, using the sample time as event time.

    ``fallback`` replaces invalid timestamps. It must not be later than the other readings, or it
    would close their windows.
    """
    timestamped = with_event_time(readings, "timestamp", fallback)
    keyed = timestamped.withColumn("key", F.col("component_id"))
    return keyed.select(*_record_columns(METRIC_TOPIC, METRIC_FIELDS, partitions))


def encode_alerts(
    alerts: DataFrame, emitted_at: Column, partitions: int = ALERT_PARTITIONS
) -> DataFrame:
    """Encode alerts as log records with extra ``alert_id``, ``rule`` and ``observed`` columns.

    The ID is deterministic and depends only on the alert's cause. It includes ``part_id`` and
    ``seq``, which identify an instant alert's source sample and distinguish duplicate readings.
    """
    lineage = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("part_id", "seq")
    ]
    key_digest = F.left(F.sha2(F.coalesce("key", F.lit("")), 256), F.lit(16))
    alert_id = F.concat_ws(
        "/", "host_id", F.unix_micros("event_ts"), *lineage, key_digest, "rule"
    )
    return alerts.withColumn("timestamp", F.unix_millis(emitted_at)).select(
        *_record_columns(ALERT_TOPIC, ALERT_FIELDS, partitions),
        *(alert_id.alias("alert_id"), "rule", "observed"),
    )


def parse_alert_id() -> dict[str, Column]:
    """Extract ``rule``, ``event_ts``, ``part_id`` and ``seq`` from the ``alert_id`` column."""
    parts = F.split("alert_id", "/", 6)
    micros, part_id, seq = (
        F.get(parts, index).try_cast("bigint") for index in (1, 2, 3)
    )
    event_ts = F.timestamp_micros(micros)
    return {
        "rule": F.get(parts, 5),
        "event_ts": event_ts,
        "part_id": part_id,
        "seq": seq,
    }


def validate_metrics(log: DataFrame) -> DataFrame:
    """Parse all metric records. Invalid ones get a ``reason`` and keep their raw ``payload``."""
    validated = with_parsed_body(log, METRIC_FIELDS).withColumn(
        "reason", _rejection_reason(METRIC_FIELDS)
    )
    return validated.select(
        *RECORD_COLUMNS, *_body_fields(*METRIC_FIELDS), _rejected_payload(), "reason"
    )


def parse_metrics(log: DataFrame) -> DataFrame:
    """Return the parsed records that have all four metric fields with the correct types."""
    return (
        validate_metrics(log).filter(F.col("reason").isNull()).select(*METRIC_COLUMNS)
    )


def reject_metrics(log: DataFrame) -> DataFrame:
    """Return the records dropped by ``parse_metrics``, with raw payload and rejection reason."""
    candidates = log.filter(~is_canonical_payload(METRIC_FIELDS))
    return (
        validate_metrics(candidates)
        .filter(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def finite_metrics(metrics: DataFrame) -> DataFrame:
    """Filter out parsed records whose timestamp or value overflowed to infinity."""
    return metrics.filter(is_finite("timestamp") & is_finite("value"))


def with_lenient_fields(log: DataFrame) -> DataFrame:
    """Parse all records leniently for live views, using defaults for missing fields.

    A field with the wrong type becomes null. Both ``component_id`` and ``value`` are null if the
    payload isn't ``decodable``.
    """

    def field_or_default(name: str, default: str | float) -> Column:
        is_absent = F.col(f"body.{name}_state") == ABSENT
        return F.when(is_absent, default).otherwise(F.col(f"body.{name}")).alias(name)

    return with_parsed_body(log, METRIC_FIELDS).select(
        *RECORD_COLUMNS,
        F.col("body").isNotNull().alias("decodable"),
        field_or_default("component_id", ""),
        field_or_default("value", 0.0),
    )


def route_components(readings: DataFrame) -> DataFrame:
    """Add ``route``: the dashboard panel that shows the reading, if any."""
    component = F.col("component_id")
    route = F.when(component == CPU_TOTAL, HISTORY).when(component.isin(*GAUGES), GAUGE)
    return readings.withColumn("route", route.otherwise(IGNORED))


def parse_metrics_lenient(log: DataFrame) -> DataFrame:
    """Leniently parse and route every record whose payload is a JSON object."""
    readings = with_lenient_fields(log).filter("decodable")
    return route_components(
        readings.select("part_id", "seq", "host_id", "component_id", "value")
    )


def validate_alerts(log: DataFrame) -> DataFrame:
    """Parse all alert records. Invalid ones get a ``reason`` and keep their raw ``payload``."""
    millis = F.col("body.timestamp")
    emitted_ms = F.when((millis >= 0) & (millis < _MILLIS_LIMIT), millis)
    reason = _rejection_reason(ALERT_FIELDS).when(emitted_ms.isNull(), "bad_time")
    return (
        with_parsed_body(log, ALERT_FIELDS)
        .withColumn("reason", reason)
        .select(
            *RECORD_COLUMNS,
            F.timestamp_millis(emitted_ms).alias("emitted_at"),
            (emitted_ms - F.unix_millis("event_ts")).alias("delay_ms"),
            *_body_fields("component_id", "severity", "message"),
            _rejected_payload(),
            "reason",
        )
    )


def with_alert_fields(log: DataFrame) -> DataFrame:
    """Replace ``payload`` with its ``component_id``, ``severity`` and ``message`` fields.

    Records whose payload is not a JSON object are dropped.
    """
    other_columns = [name for name in log.columns if name != "payload"]
    parsed = with_parsed_body(log, ALERT_FIELDS).filter(F.col("body").isNotNull())
    return parsed.select(
        *other_columns, *_body_fields("component_id", "severity", "message")
    )


def labelled_alerts(log: DataFrame) -> DataFrame:
    """Return alerts with a component and a severity, the only payload fields analysis needs."""
    alerts = with_alert_fields(log).select(*RECORD_COLUMNS, "component_id", "severity")
    return alerts.filter(
        F.col("component_id").isNotNull() & F.col("severity").isNotNull()
    )


def _record_columns(topic: str, fields: Fields, partitions: int) -> list[Column]:
    """Build the log record columns, hash-partitioning by key to keep each series in order."""
    key_hash = F.crc32(F.coalesce("key", F.lit("")).cast("binary"))
    return [
        F.col("host_id"),
        F.lit(topic).alias("topic"),
        (key_hash % partitions).alias("part_id"),
        F.col("key"),
        F.col("event_ts"),
        F.to_json(F.struct(*fields)).alias("payload"),
    ]


def _body_fields(*names: str) -> list[Column]:
    return [F.col("body")[name].alias(name) for name in names]


def _rejection_reason(fields: Fields) -> Column:
    states = [F.col(f"body.{name}_state") for name in fields]
    return (
        F.when(F.coalesce("payload", F.lit("")) == "", "empty")
        .when(F.col("body").isNull(), "not_object")
        .when(F.lit(ABSENT).isin(states) | F.lit(NULL).isin(states), "missing_field")
        .when(F.lit(WRONG_TYPE).isin(states), "wrong_type")
    )


def _rejected_payload() -> Column:
    return F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload")
