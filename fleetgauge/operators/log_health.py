"""Log health metrics: throughput, partition balance and consumer lag.

All metrics count raw records, including malformed ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import floor_to, ratio_or_zero
from fleetgauge.functions.times import DAY_S, MINUTE_S, bucket_number, seconds_between
from fleetgauge.primitives.joins import join_lookup
from fleetgauge.sources.workspace import materialize

CONSUMER_PARTITION_KEYS = ("group_id", "topic", "part_id")


def compute_traffic_stats(
    log: DataFrame,
    keys: Sequence[str] = ("topic",),
    start: Column | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """Compute active partitions, message count, time range and average rate per group.

    Only records in ``[start, as_of)`` are counted, and the rate is computed over that interval.
    An omitted bound applies no filter, and the rate uses the group's first or last event time.
    """
    if start is not None:
        log = log.filter(F.col("event_ts") >= start)
    if as_of is not None:
        log = log.filter(F.col("event_ts") < as_of)
    return build_traffic_report(traffic_state(log, keys), keys, start, as_of)


def traffic_state(log: DataFrame, keys: Sequence[str] = ("topic",)) -> DataFrame:
    """Compute mergeable state (message count and time range) per group and partition."""
    return merge_traffic(log.withColumns(single_record_traffic_exprs()), keys)


def merge_traffic(states: DataFrame, keys: Sequence[str] = ("topic",)) -> DataFrame:
    """Merge traffic states into one row per group and partition."""
    return states.groupBy(*keys, "part_id").agg(*merged_traffic_aggregates())


def build_traffic_report(
    state: DataFrame,
    keys: Sequence[str] = ("topic",),
    start: Column | None = None,
    as_of: Column | None = None,
) -> DataFrame:
    """Build the ``compute_traffic_stats`` report from pre-aggregated state."""
    time_range = (
        "first_ts" if start is None else start,
        "last_ts" if as_of is None else as_of,
    )
    return (
        state.groupBy(*keys)
        .agg(F.count("*").alias("n_partitions"), *merged_traffic_aggregates())
        .withColumn("elapsed_s", seconds_between(*time_range))
        .withColumn("msgs_per_s", ratio_or_zero("n_messages", "elapsed_s"))
    )


def throughput_timeline(log: DataFrame) -> DataFrame:
    """Compute each topic's cumulative count, rate and idle time as of the end of every minute.

    Covers all days on which any topic has a record. The log is pre-aggregated by topic and
    minute, so the window sort scales with the time range rather than the record count.
    """
    minutes_per_day = DAY_S // MINUTE_S
    minute_stats = materialize(
        log.withColumns(single_record_traffic_exprs())
        .groupBy("topic", bucket_number("event_ts", MINUTE_S).alias("minute"))
        .agg(*merged_traffic_aggregates())
    )
    day_starts = minute_stats.agg(
        F.collect_set(floor_to(F.col("minute"), minutes_per_day))
    ).scalar()
    time_spine = (
        minute_stats.select("topic")
        .distinct()
        .withColumn("midnights", day_starts)
        .select("topic", F.explode("midnights").alias("minute"))
        .withColumn(
            "minute",
            F.explode(F.sequence("minute", F.col("minute") + minutes_per_day - 1)),
        )
    )
    running_window = Window.partitionBy("topic").orderBy("minute")
    as_of = F.timestamp_seconds((F.col("minute") + 1) * MINUTE_S)
    n_messages = F.sum("n_messages").over(running_window)
    elapsed_s = seconds_between(F.min("first_ts").over(running_window), as_of)
    return (
        time_spine.join(minute_stats, ["topic", "minute"], "left")
        .select(
            "topic",
            as_of.alias("as_of"),
            n_messages.alias("n_messages"),
            (n_messages / elapsed_s).alias("msgs_per_s"),
            seconds_between(F.max("last_ts").over(running_window), as_of).alias(
                "idle_s"
            ),
        )
        .filter(F.col("n_messages").isNotNull())
    )


def single_record_traffic_exprs() -> dict[str, Column]:
    """Return expressions for the message count and time range of a single record."""
    return {
        "n_messages": F.lit(1),
        "first_ts": F.col("event_ts"),
        "last_ts": F.col("event_ts"),
    }


def merged_traffic_aggregates() -> list[Column]:
    """Return aggregate expressions that merge message counts and time ranges."""
    return [
        F.sum("n_messages").alias("n_messages"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]


def partition_balance(log: DataFrame) -> DataFrame:
    """Compute each partition's share of topic records, payload bytes, key count and top key."""
    has_key = F.col("key").isNotNull()
    zero = F.lit(0)
    partition_stats = (
        log.groupBy("topic", "part_id", "key")
        .agg(F.count("*").alias("n"), F.sum(F.octet_length("payload")).alias("bytes"))
        .groupBy("topic", "part_id")
        .agg(
            F.sum("n").alias("n_records"),
            F.coalesce(F.sum("bytes"), zero).alias("payload_bytes"),
            F.count("key").alias("n_keys"),
            F.coalesce(F.sum(F.when(~has_key, F.col("n"))), zero).alias("n_unkeyed"),
            F.min(F.when(has_key, F.struct(-F.col("n"), "key")))["key"].alias(
                "top_key"
            ),
            F.coalesce(F.max(F.when(has_key, F.col("n"))), zero).alias(
                "top_key_records"
            ),
        )
    )
    share = F.col("n_records") / F.sum("n_records").over(Window.partitionBy("topic"))
    columns = partition_stats.columns
    return partition_stats.select(*columns[:3], share.alias("share"), *columns[3:])


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed offset per consumer group and partition, even after a rewind."""
    latest = F.max(F.struct("committed_at", "next_seq"))
    return commits.groupBy(*CONSUMER_PARTITION_KEYS).agg(
        latest["next_seq"].alias("next_seq")
    )


def unread_records(
    log: DataFrame, offsets: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return records at or after each consumer's offset, one row per record and consumer."""
    return join_lookup(log, offsets, join_keys).filter(
        F.col("seq") >= F.col("next_seq")
    )


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute consumer lag by counting unread records, since offsets are not contiguous."""
    offsets = latest_committed_offsets(commits)
    records = log.select("topic", "part_id", "seq", "event_ts")
    lag_stats = (
        unread_records(records, offsets, ["topic", "part_id"])
        .groupBy(*CONSUMER_PARTITION_KEYS)
        .agg(
            F.count("*").alias("n_unread"),
            F.min("event_ts").alias("oldest_unread_ts"),
            F.max("event_ts").alias("newest_unread_ts"),
        )
    )
    return offsets.join(lag_stats, list(CONSUMER_PARTITION_KEYS), "left").fillna(
        {"n_unread": 0}
    )
