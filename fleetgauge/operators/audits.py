"""Audit agent output for payload schema drift and missing readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.components import CORE_PREFIX, HOST_LEVEL_COMPONENTS
from fleetgauge.functions.members import get_member_types, extract_members
from fleetgauge.functions.payloads import STRING, Fields, with_parsed_body
from fleetgauge.functions.times import utc_day
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

_CORE_PATTERN = rf"\A{CORE_PREFIX}[0-9]+\z"


def payload_drift(log: DataFrame, schema: Fields) -> DataFrame:
    """Count records and hosts per day, field and JSON type, flagging drift from the schema.

    Plain payloads are known to contain exactly the declared fields, so only the few remaining
    payloads need their members extracted. The log is pre-aggregated by day, host and shape.
    """
    json_types = {
        name: "string" if dtype == STRING else "number"
        for name, dtype in schema.items()
    }

    def make_field_struct(name: str, json_type: str) -> Column:
        return F.struct(F.lit(name).alias("field"), F.lit(json_type).alias("json_type"))

    expected_fields = F.array(
        *(make_field_struct(*pair) for pair in json_types.items())
    )
    missing_fields = F.filter(
        F.array(*(make_field_struct(name, "absent") for name in json_types)),
        lambda entry: ~F.array_contains("shape.field", entry["field"]),
    )
    status = (
        F.when(~F.col("field").isin(*json_types), "extra")
        .when(
            F.array_contains(expected_fields, F.struct("field", "json_type")),
            "expected",
        )
        .otherwise("broken")
    )
    return (
        with_parsed_body(log, schema)
        .filter(F.col("body").isNotNull())
        .withColumn("members", F.when(~F.col("body.plain"), extract_members("payload")))
        .withColumns(
            {"record_day": utc_day("event_ts"), "shape": get_member_types("members")}
        )
        .groupBy("record_day", "host_id", "shape")
        .count()
        .select(
            "*",
            F.inline(F.coalesce(F.concat("shape", missing_fields), expected_fields)),
        )
        .groupBy("record_day", "field", "json_type", status.alias("status"))
        .agg(
            F.sum("count").alias("n_records"),
            F.count_distinct("host_id").alias("n_hosts"),
        )
    )


def lost_readings(samples: DataFrame) -> DataFrame:
    """Find the components missing from partially received ticks.

    A tick (one host's samples at one timestamp) should contain the host-level components and
    every core present in more than half of that host's ticks that day. Each tick is aggregated
    to one row and compared with this expected list.
    """
    component = F.col("component_id")
    host_components = list(HOST_LEVEL_COMPONENTS.values())
    ticks = materialize(
        samples.filter(component.isin(host_components) | component.rlike(_CORE_PATTERN))
        .groupBy("host_id", "event_ts")
        .agg(F.sort_array(F.collect_set(component)).alias("arrived"))
        .withColumn("day", utc_day("event_ts"))
    )
    # Append a null sentinel component to every tick; its count is the total number of ticks.
    counts = (
        ticks.groupBy("host_id", "day", "arrived")
        .count()
        .withColumn("component_id", F.explode(F.array_append("arrived", F.lit(None))))
        .groupBy("host_id", "day", "component_id")
        .agg(F.sum("count").alias("n"))
        .groupBy("host_id", "day")
        .agg(
            F.max("n").alias("n_ticks"),
            F.collect_list(F.struct(component, "n")).alias("seen"),
        )
    )
    frequent_ids = F.filter("seen", lambda entry: 2 * entry["n"] > F.col("n_ticks"))[
        "component_id"
    ]
    ids_csv = F.concat_ws(
        ",", F.array_union(frequent_ids, F.lit(host_components))
    ).alias("wanted")
    expected_components = materialize(counts.select("host_id", "day", ids_csv))
    expected_ids = F.split("wanted", ",")
    return join_lookup(ticks, expected_components, ["host_id", "day"]).select(
        "host_id",
        "event_ts",
        F.explode(F.array_except(expected_ids, "arrived")).alias("component_id"),
        F.size(expected_ids).cast("bigint").alias("n_expected"),
    )
