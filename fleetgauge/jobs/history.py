"""History tables: deduplicated readings, hourly totals, rollup tiers and compressed series.

All tables are partitioned by day, so updates rewrite only the affected partitions. Log offsets
are committed together with the rows, so reruns do not double-count records.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_S, HOUR_S, bucket_number
from fleetgauge.operators import history
from fleetgauge.operators.records import (
    REJECT_COLUMNS,
    validate_metrics,
    finite_metrics,
    parse_metrics,
)
from fleetgauge.operators.series import compress_series
from fleetgauge.operators.windows import roll_up_tier, build_base_tier
from fleetgauge.sources.logs import is_after_offsets, get_new_records
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.workspace import materialize

TIERS_S = (300, HOUR_S, DAY_S)


def init_readings_table(samples_df: DataFrame, path: str) -> None:
    """Create the deduplicated readings table from historical samples if it does not exist."""
    table = _get_day_partitioned_table(samples_df.sparkSession, path, "event_ts")
    if not table.exists():
        table.replace(history.deduplicate_readings(samples_df, generation=0))


def merge_log(log_df: DataFrame, path: str, quarantine: str) -> DataFrame:
    """Upsert the log's new readings into the table, and return the merged table."""
    spark = log_df.sparkSession
    table = _get_day_partitioned_table(spark, path, "event_ts")
    generation = table.progress().get("generation", 0) + 1
    committed_offsets = table.progress().get("offsets", {})
    is_valid = F.col("reason").isNull()
    # Compute offsets from the materialized, validated records so the log is read only once.
    validated_df, offsets = get_new_records(
        materialize(
            validate_metrics(log_df.filter(is_after_offsets(committed_offsets)))
        ),
        committed_offsets,
    )
    quarantine_table = StoredTable(spark, quarantine, F.lit(generation), compact=True)
    quarantine_table.replace_partitions(
        validated_df.filter(~is_valid).select(*REJECT_COLUMNS)
    )
    table.upsert(
        history.deduplicate_readings(
            finite_metrics(validated_df.filter(is_valid)), generation
        ),
        history.merge_readings,
        progress={"generation": generation, "offsets": offsets},
        keys=history.READING_KEYS,
    )
    return history.with_merge_status(table.read())


def init_hourly_table(samples_df: DataFrame, path: str) -> None:
    """Create the hourly totals table from historical samples if it does not exist."""
    table = _get_day_partitioned_table(samples_df.sparkSession, path, "hour_start")
    if not table.exists():
        table.replace(history.compute_hourly_totals(samples_df, is_new=False))


def refresh_hourly(log_df: DataFrame, path: str) -> DataFrame:
    """Merge new readings into the hourly totals regardless of lateness, and return hourly means."""
    table = _get_day_partitioned_table(log_df.sparkSession, path, "hour_start")
    new_df, offsets = get_new_records(log_df, table.progress().get("offsets", {}))
    table.upsert(
        history.compute_hourly_totals(
            finite_metrics(parse_metrics(new_df)), is_new=True
        ),
        history.merge_hourly_totals,
        progress={"offsets": offsets},
    )
    return history.totals_to_means(table.read())


def roll_up(
    samples_df: DataFrame, path: str, tiers_s: Sequence[int] = TIERS_S
) -> DataFrame:
    """Upsert time-bucketed aggregates into one table per rollup tier, and return all tiers.

    Only the finest tier reads the samples. Matching buckets are overwritten and all others are
    preserved, so the samples may cover any time range. Each coarser tier is recomputed from the
    updated previous tier for the affected days.
    """
    if any(coarser_s % finer_s for finer_s, coarser_s in pairwise([*tiers_s, DAY_S])):
        raise ValueError(
            "each tier must divide the next, and the last must divide a day"
        )
    tier_dfs, finer_df = [], None
    for tier_s in tiers_s:
        table = _get_day_partitioned_table(
            samples_df.sparkSession, f"{path}/{tier_s}s", "bucket_start"
        )
        if finer_df is None:
            generation = table.progress().get("generation", 0) + 1
            buckets_df = build_base_tier(samples_df, tier_s).withColumn(
                "generation", F.lit(generation)
            )
            progress = {"generation": generation}
            affected_days = table.upsert(
                buckets_df, history.merge_buckets, progress, history.BUCKET_KEYS
            )
        else:
            affected_days = table.replace_partitions(roll_up_tier(finer_df, tier_s))
        finer_df = table.read(affected_days)
        tier_dfs.append(
            table.read().drop("generation").withColumn("tier_s", F.lit(tier_s))
        )
    return reduce(DataFrame.unionByName, tier_dfs).select(
        *(
            "tier_s",
            "host_id",
            "key",
            "bucket_start",
            "n",
            "min_value",
            "max_value",
            "avg_value",
        ),
        F.col("first.value").alias("open_value"),
        F.col("last.value").alias("close_value"),
    )


def compress_history(
    samples_df: DataFrame, path: str, max_error: float = 1.0
) -> DataFrame:
    """Write the samples retained by compression, and return all samples with a ``kept`` flag.

    Existing rows are replaced only within the time range the samples cover per series and hour.
    """
    table = _get_day_partitioned_table(samples_df.sparkSession, path, "event_ts")
    flagged_df = materialize(compress_series(samples_df, max_error))
    retained_df = flagged_df.filter("kept").drop("kept", "restored")
    if table.partitions():
        affected_days = (
            retained_df.select(bucket_number("event_ts", DAY_S)).distinct().collect()
        )
        retained_df = retained_df.unionByName(
            history.filter_outside_spans(
                table.read(day for (day,) in affected_days), flagged_df
            )
        )
    table.replace_partitions(retained_df)
    return flagged_df


def _get_day_partitioned_table(
    spark: SparkSession, path: str, time_col: str
) -> StoredTable:
    return StoredTable(spark, path, bucket_number(time_col, DAY_S))
