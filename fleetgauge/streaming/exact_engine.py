"""Alert engine whose output is independent of micro-batch boundaries.

A global event-time clock that only advances between batches accepts more late records as batches
get larger, and can drop records from a lagging partition.
This engine keeps one clock per partition and advances it per record, as ``operators.replay`` does.
This costs a few more Spark jobs per batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge import schemas
from fleetgauge.jobs.publishing import emit_alerts
from fleetgauge.operators import replay
from fleetgauge.operators.records import REJECT_COLUMNS, validate_metrics
from fleetgauge.operators.rules import (
    SAMPLE_SCOPE,
    STANDARD_RULES,
    RuleSet,
    evaluate_window_rules,
    sample_alerts,
)
from fleetgauge.operators.windows import finite_samples
from fleetgauge.sources.logs import read_log_stream, read_log
from fleetgauge.sources.segments import Segments
from fleetgauge.sources.stored import StoredTable
from fleetgauge.sources.workspace import materialize
from fleetgauge.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    Run,
    cached,
    for_each_batch,
    is_new_batch,
)

# Open windows and partition clocks share one table so that they are committed atomically.
_STATE_SCHEMA = f"{replay.OPEN_WINDOWS_SCHEMA}, clock_ts timestamp"


def run_exact_engine(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    rules: RuleSet = STANDARD_RULES,
) -> Run:
    """Raise alerts like ``run_alert_engine``, but evaluate lateness per record and partition.

    Each partition must arrive in offset order, as in a Kafka topic. Only valid records advance the
    partition's clock; invalid records are written to ``{state}/rejects``.
    """
    reject_store = Segments(spark, f"{state}/rejects")
    reject_store.create()
    state_table = StoredTable(spark, f"{state}/open_windows")
    state_table.create(StructType.fromDDL(_STATE_SCHEMA))
    is_valid = F.col("reason").isNull()
    is_clock_row = F.col("clock_ts").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_new_batch(state_table, batch_id):
            return
        clocks_df = (
            state_table.read().filter(is_clock_row).select("part_id", "clock_ts")
        )
        prev_open_df = state_table.read().filter(~is_clock_row).drop("clock_ts")
        with cached(batch_df):
            valid_df = batch_df.filter(is_valid)
            windows_df = materialize(
                replay.replay_window_stats(valid_df, rules, clocks_df, prev_open_df)
            )
            sample_alerts_df = sample_alerts(
                finite_samples(valid_df), rules.sample_rule, SAMPLE_SCOPE
            )
            closed_df = windows_df.filter("closed")
            window_alerts_df = evaluate_window_rules(
                closed_df, rules.window_rules, ["host_id", "part_id"]
            )
            emit_alerts(
                sample_alerts_df.unionByName(
                    window_alerts_df, allowMissingColumns=True
                ),
                output,
                batch_id,
            )
            invalid_df = batch_df.filter(~is_valid).select(*REJECT_COLUMNS)
            if not invalid_df.isEmpty():
                reject_store.append(invalid_df.hint("rebalance"), batch_id)

            open_df = windows_df.filter("not closed").select(*prev_open_df.columns)
            new_clocks_df = replay.final_clocks(valid_df, clocks_df)
            new_state_df = open_df.unionByName(new_clocks_df, allowMissingColumns=True)
            state_table.replace(new_state_df, progress={"batch": batch_id})

    validated_df = validate_metrics(
        read_log_stream(spark, source, pace.files_per_batch)
    )
    query = for_each_batch(validated_df, process_batch, output, state, pace)
    return Run(query, lambda: read_log(spark, output, schemas.RAISED_ALERTS))
