"""Streaming alert engine that reads raw metric records and writes alert records.

Each batch is read and decoded once. A single aggregation reduces it to window statistics plus the
individual records that are invalid or trigger an alert, and all later steps use that small result.
A stateful query can't do this in one pass: it would delay the individual records until the
watermark had passed them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.functions.times import MIN_TIME_SENTINEL, bucket_start, is_window_closed
from fleetgauge.jobs.publishing import emit_alerts
from fleetgauge.operators.records import REJECT_COLUMNS, validate_metrics
from fleetgauge.operators.rules import (
    SAMPLE_SCOPE,
    STANDARD_RULES,
    RuleSet,
    evaluate_window_rules,
    rule_windows,
    sample_alerts,
)
from fleetgauge.operators.windows import (
    finite_samples,
    merged_statistics,
    sample_statistics,
)
from fleetgauge.sources.logs import read_log_stream, read_log
from fleetgauge.sources.segments import Segments, read_file_stream
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.workspace import materialize
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    for_each_batch,
    is_new_batch,
)

_OPEN_WINDOWS_SCHEMA = (
    "host_id bigint, key string, window_s int, grace_s int, window_start timestamp, "
    "n bigint, sum_value double, min_value double, max_value double"
)
_RECORD_COLUMNS = ("part_id", "seq", "event_ts", "component_id", "payload", "reason")


def run_alert_engine(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    rules: RuleSet = STANDARD_RULES,
    from_samples: bool = False,
) -> Run:
    """Validate the metric log, apply the rules, and publish each alert to the alert log.

    Sample alerts fire immediately, however late the sample is. A window is evaluated once any valid
    record's event time passes the window end plus the grace period, and ignores samples from later
    batches. Invalid records are written to ``{state}/rejects``. If the output is a directory,
    alerts are written exactly once across restarts. With ``from_samples``, the source is a table of
    typed samples, and non-finite values are ignored.
    """
    reject_store = Segments(spark, f"{state}/rejects")
    reject_store.create()
    state_table = StoredTable(spark, f"{state}/open_windows")
    state_table.create(StructType.fromDDL(_OPEN_WINDOWS_SCHEMA))
    duration_cols = (F.col("window_s"), F.col("grace_s"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(state_table, batch_id):
            return
        prev_open_df = state_table.read()
        prev_clock_us = state_table.progress().get("clock_us", MIN_TIME_SENTINEL)
        aggregated_df = materialize(
            _aggregate_windows_and_records(batch_df, prev_open_df, rules)
        )
        max_event_us = F.greatest(F.max("newest_us"), F.lit(prev_clock_us))
        clock_us, n_rejects = aggregated_df.agg(max_event_us, F.count("reason")).first()

        records_df = aggregated_df.filter(F.col("event_ts").isNotNull()).withColumns(
            {
                "value": F.col("max_value"),
                "copy": F.explode(F.sequence(F.lit(1), "copies")),
            }
        )
        windows_df = aggregated_df.filter(
            ~is_window_closed(*duration_cols, prev_clock_us)
        )
        is_closed = is_window_closed(*duration_cols, clock_us)
        sample_alerts_df = sample_alerts(
            records_df.filter("reason is null"), rules.sample_rule, SAMPLE_SCOPE
        )
        window_alerts_df = evaluate_window_rules(
            windows_df.filter(is_closed), rules.window_rules
        )
        emit_alerts(
            sample_alerts_df.unionByName(window_alerts_df, allowMissingColumns=True),
            output,
            batch_id,
        )
        if n_rejects:
            reject_store.append(
                records_df.filter("reason is not null").select(*REJECT_COLUMNS),
                batch_id,
            )
        open_df = windows_df.filter(~is_closed).select(*prev_open_df.columns)
        state_table.replace(open_df, {"batch": batch_id, "clock_us": clock_us})

    if from_samples:
        samples_df = finite_samples(
            read_file_stream(spark, source, schemas.SAMPLES, pace.files_per_batch)
        )
        null_string = F.lit(None).cast("string")
        validated_df = samples_df.withColumns(
            {"payload": null_string, "reason": null_string}
        )
    else:
        validated_df = validate_metrics(
            read_log_stream(spark, source, pace.files_per_batch)
        )
    query = for_each_batch(
        validated_df.drop("timestamp", "unit"), process_batch, output, state, pace
    )
    return Run(query, lambda: read_log(spark, output, schemas.RAISED_ALERTS))


def _aggregate_windows_and_records(
    validated_df: DataFrame, prev_open_df: DataFrame, rules: RuleSet
) -> DataFrame:
    """Return one row per window and one per record that is invalid or triggers the sample rule.

    Each record is assigned to its windows and to one extra group. Invalid and alerting records get
    their own group. All other records share one group, which only tracks the latest event time.
    """
    is_valid = F.col("reason").isNull()
    in_window = F.col("window_s").isNotNull()
    is_record_row = ~in_window & (~is_valid | rules.sample_rule.fires())
    groups = F.concat(F.array(F.lit(None)), rule_windows(rules.window_rules))
    return (
        validated_df.select("*", F.posexplode(groups).alias("pos", "kind"))
        .filter((F.col("pos") == 0) | (is_valid & F.col("kind").isNotNull()))
        .select("*", "kind.*")
        .select(
            *(
                F.when(in_window | is_record_row, F.col(name)).alias(name)
                for name in schemas.SERIES
            ),
            *(
                F.when(is_record_row, F.col(name)).alias(name)
                for name in _RECORD_COLUMNS
            ),
            "window_s",
            "grace_s",
            bucket_start("event_ts", F.col("window_s")).alias("window_start"),
            *sample_statistics(),
            F.when(is_valid, F.unix_micros("event_ts")).alias("newest_us"),
        )
        .unionByName(prev_open_df, allowMissingColumns=True)
        .groupBy(
            *schemas.SERIES, "window_s", "grace_s", "window_start", *_RECORD_COLUMNS
        )
        .agg(
            *merged_statistics(),
            F.max("newest_us").alias("newest_us"),
            F.count("*").alias("copies"),
        )
    )
