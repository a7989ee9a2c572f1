"""Streaming job that archives alert records as lines of text."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.operators.archive import (
    DEFAULT_SOURCE,
    edit_payloads,
    from_lines,
    to_lines,
)
from fleetgauge.sources.kafka import Topic
from fleetgauge.sources.logs import read_log_stream
from fleetgauge.sources.segments import Segments
from fleetgauge.sources.workspace import materialize
from fleetgauge.streaming.copies import mark_as_seen, deduplicate_batch
from fleetgauge.streaming.runner import AVAILABLE_NOW, Pace, Run, cached, for_each_batch

DROPPED_FIELDS = ("timestamp",)


def run_archiver(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    label: str = DEFAULT_SOURCE,
    add: Mapping[str, str] | None = None,
    drop: Sequence[str] = DROPPED_FIELDS,
    may_resend: bool = False,
) -> Run:
    """Append each alert once to ``{output}/lines``, adding ``label`` and dropping its timestamp.

    ``add`` specifies fields to set instead of the label, and ``drop`` the fields to remove.
    Records whose payload isn't a JSON object are quarantined unchanged in ``{output}/set_aside``.

    For at-least-once sources (Kafka, or when ``may_resend`` is set), only the first record per
    alert ID is archived. Records without an ID are all kept, because redeliveries can't be
    distinguished from new occurrences.
    """
    archive = Segments(spark, f"{output}/lines", "text")
    quarantine = Segments(spark, f"{output}/set_aside")
    seen_store = Segments(spark, f"{state}/archived_ids")
    has_id = F.col("alert_id").isNotNull()

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alerts = batch_df.filter("edited")
            if may_resend or Topic.at(source):
                new_df = materialize(
                    deduplicate_batch(alerts.filter(has_id), ["alert_id"], seen_store)
                )
                # Write lines before marking their IDs as seen, so a retry selects the same alerts.
                archive.append(
                    to_lines(new_df.unionByName(alerts.filter(~has_id))), batch_id
                )
                mark_as_seen(
                    new_df.select("alert_id", "event_ts"), seen_store, batch_id
                )
            else:
                archive.append(to_lines(alerts), batch_id)
            quarantine.append(batch_df.filter("not edited").drop("edited"), batch_id)

    log_df = read_log_stream(
        spark, source, pace.files_per_batch, schemas.IDENTIFIED_LOG
    )
    edited_df = edit_payloads(log_df, {"source": label} if add is None else add, drop)
    query = for_each_batch(edited_df, archive_batch, output, state, pace)
    return Run(query, lambda: from_lines(archive.read("line string")))
