"""Snapshots: one wide row per host and sampling tick, with all of its readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, sortable_struct
from fleetgauge.functions.components import CORE_PREFIX, HOST_LEVEL_COMPONENTS, PERCENT
from fleetgauge.functions.numbers import exceeds, is_finite, is_percentage
from fleetgauge.functions.times import HOUR_S, bucket_start, is_epoch_seconds
from fleetgauge.primitives.crowding import max_group_size
from fleetgauge.primitives.ranking import last_rows
from fleetgauge.schemas import ARRIVAL_ORDER

OK = "ok"
# More rows than this in one tick indicates a retry storm, so deduplicate before pivoting.
MAX_TICK_ROWS = 10_000

# Cores 0 to 999 without leading zeros, which also bounds the length of a rebuilt core list.
_CORE_ID_PATTERN = rf"\A{CORE_PREFIX}(0|[1-9][0-9]{{0,2}})\z"
# A tick's readings are indexed by slot: host-level components first, then the cores.
_FIRST_CORE_SLOT = len(HOST_LEVEL_COMPONENTS)


def unpivot_snapshots(snapshots: DataFrame) -> DataFrame:
    """Unpivot timestamped snapshots to one row per finite reading, preserving core indexes."""
    readings = F.concat(
        F.array(*HOST_LEVEL_COMPONENTS), F.coalesce("cpu_cores", F.array())
    )
    slot = F.col("slot")
    component = F.coalesce(
        F.get(F.lit(list(HOST_LEVEL_COMPONENTS.values())), slot),
        F.concat(F.lit(CORE_PREFIX), (slot - _FIRST_CORE_SLOT).cast("string")),
    )
    return (
        snapshots.filter(is_finite("timestamp"))
        .select("host_id", "timestamp", F.posexplode(readings).alias("slot", "value"))
        .filter(is_finite("value"))
        .withColumns({"component_id": component, "unit": F.lit(PERCENT)})
        .select("host_id", "timestamp", "component_id", "value", "unit")
    )


def pivot_snapshots(samples: DataFrame) -> DataFrame:
    """Pivot readings into wide snapshot rows. For duplicates, keep the last to arrive."""
    tick_keys = ["event_ts", "host_id"]
    readings = samples.filter(is_finite("value")).withColumn(
        "slot", _component_slot(F.col("component_id"))
    )
    if max_group_size(samples, tick_keys) > MAX_TICK_ROWS:
        readings = last_rows(readings, [*tick_keys, "slot"], ARRIVAL_ORDER, 1)
    reading_struct = F.when(
        F.col("slot").isNotNull(), sortable_struct(ARRIVAL_ORDER, "slot", "value")
    )
    newest_first = F.sort_array(F.collect_list(reading_struct), asc=False)
    ticks = (
        readings.groupBy(*tick_keys)
        .agg(newest_first.alias("readings"), F.max("slot").alias("last_slot"))
        .filter(F.col("last_slot").isNotNull())
        .withColumns(
            {"slots": F.col("readings.slot"), "values": F.col("readings.value")}
        )
    )

    def get_slot_value(slot: Column) -> Column:
        return F.get("values", F.array_position("slots", slot).cast("int") - 1)

    last_slot = F.col("last_slot")
    cores = F.transform(F.sequence(F.lit(_FIRST_CORE_SLOT), last_slot), get_slot_value)
    columns = {
        name: get_slot_value(F.lit(i)) for i, name in enumerate(HOST_LEVEL_COMPONENTS)
    }
    columns["cpu_cores"] = F.when(last_slot >= _FIRST_CORE_SLOT, cores).otherwise(
        F.array()
    )
    return ticks.withColumns(columns).select(
        "host_id", "event_ts", "cpu_total", "cpu_cores", "ram", "disk"
    )


def with_verdict(snapshots: DataFrame, total_tolerance: float = 5.0) -> DataFrame:
    """Add a ``verdict`` column with each snapshot's first validation failure, or ``ok``."""
    n_cores = F.coalesce(F.array_size("cpu_cores"), F.lit(0))
    core_sum = F.aggregate("cpu_cores", F.lit(0.0), lambda acc, core: acc + core)
    mismatch = F.abs(F.col("cpu_total") - F.try_divide(core_sum, n_cores))
    validation_status = (
        F.when(~F.coalesce(is_epoch_seconds("timestamp"), F.lit(False)), "bad_time")
        .when(
            _is_invalid_reading("cpu_total")
            | _is_invalid_reading("ram")
            | _is_invalid_reading("disk"),
            "bad_gauge",
        )
        .when(n_cores == 0, "no_cores")
        .when(F.exists("cpu_cores", _is_invalid_reading), "bad_core")
        .when(exceeds(mismatch, total_tolerance), "total_mismatch")
        .otherwise(OK)
    )
    return snapshots.withColumn("verdict", validation_status)


def verdict_counts(validated: DataFrame) -> DataFrame:
    """Count total and distinct snapshots per host and verdict."""
    return (
        validated.groupBy(*validated.columns)
        .count()
        .groupBy("host_id", "verdict")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"))
    )


def core_imbalance(snapshots: DataFrame) -> DataFrame:
    """Compute the core usage spread and the core that is most often busiest, per host and hour."""
    cores = F.transform("cpu_cores", lambda core: F.when(is_finite(core), core))
    core_stats = (
        snapshots.filter(is_epoch_seconds("timestamp"))
        .filter(F.array_size(F.filter("cpu_cores", is_finite)) >= 2)
        .withColumn("cores", cores)
        .withColumn("spread", F.array_max("cores") - F.array_min("cores"))
        .groupBy(
            "host_id",
            bucket_start(F.timestamp_seconds(F.floor("timestamp")), HOUR_S).alias(
                "hour_start"
            ),
            (F.array_position("cores", F.array_max("cores")) - 1)
            .cast("int")
            .alias("core"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("spread").alias("sum"),
            F.max("spread").alias("max"),
        )
    )
    return core_stats.groupBy("host_id", "hour_start").agg(
        F.sum("n").alias("n_snapshots"),
        (F.sum("sum") / F.sum("n")).alias("avg_spread"),
        F.max("max").alias("max_spread"),
        F.max_by("core", F.struct("n", -F.col("core"))).alias("hot_core"),
        (F.max("n") / F.sum("n")).alias("hot_share"),
    )


def _component_slot(component: Column) -> Column:
    """Return the component's slot index, or null if it is not a snapshot component."""
    host_level_slots = [
        F.when(component == name, slot)
        for slot, name in enumerate(HOST_LEVEL_COMPONENTS.values())
    ]
    core_index = F.substr(component, F.lit(len(CORE_PREFIX) + 1)).try_cast("int")
    return F.coalesce(
        *host_level_slots,
        F.when(component.rlike(_CORE_ID_PATTERN), core_index + _FIRST_CORE_SLOT),
    )


def _is_invalid_reading(reading: ColumnOrName) -> Column:
    return ~F.coalesce(is_percentage(reading), F.lit(False))
