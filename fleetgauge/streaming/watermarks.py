"""Watermarks that support event times before the Unix epoch.

Spark's watermark starts in 1970 and drops anything older, such as records from a host whose clock
was never set. To avoid this, the query runs on event times shifted a few thousand years forward.
"""

from pyspark.sql import Column, DataFrame

from fleetgauge.functions.columns import ColumnOrName
from fleetgauge.functions.times import DAY_S, add_seconds

_TIME_SHIFT_S = 1_000_000 * DAY_S


def with_shifted_watermark(df: DataFrame, delay: str, step_s: int = 1) -> DataFrame:
    """Shift ``event_ts`` forward by a multiple of ``step_s`` and set the watermark on it."""
    shifted_df = df.withColumn(
        "event_ts", add_seconds("event_ts", _aligned_shift_s(step_s))
    )
    return shifted_df.withWatermark("event_ts", delay)


def restore_event_time(shifted_ts: ColumnOrName, step_s: int = 1) -> Column:
    """Convert a timestamp shifted by ``with_shifted_watermark`` back to the original event time."""
    return add_seconds(shifted_ts, -_aligned_shift_s(step_s))


def _aligned_shift_s(step_s: int) -> int:
    return _TIME_SHIFT_S - _TIME_SHIFT_S % step_s
