"""Epoch-aligned time buckets, independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.numbers import floor_div, floor_to

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
# Initial stream time, in epoch microseconds, before any record has been processed.
MIN_TIME_SENTINEL = -(2**62)


def _to_micros(seconds: Column | int) -> Column | int:
    return (
        seconds.cast("bigint") * MICROS_PER_SECOND
        if isinstance(seconds, Column)
        else seconds * MICROS_PER_SECOND
    )


def bucket_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the timestamp's bucket, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), _to_micros(seconds))


def bucket_start(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Return the start of the half-open bucket containing the timestamp."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), _to_micros(seconds)))


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + _to_micros(seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def is_window_closed(
    window_s: Column | int, grace_s: Column | int, stream_time_us: int
) -> Column:
    """Check whether stream time has reached ``window_start`` plus the size and grace period."""
    return (
        F.unix_micros("window_start") + _to_micros(window_s) + _to_micros(grace_s)
        <= stream_time_us
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(bucket_number(timestamp, DAY_S).cast("int"))


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's hour in UTC, from 0 to 23."""
    return F.pmod(bucket_number(timestamp, HOUR_S), F.lit(24))


def is_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Check that an agent timestamp is plausible as epoch seconds rather than milliseconds."""
    timestamp = as_column(timestamp)
    return (timestamp >= 0) & (timestamp < 1e10)


@dataclass(frozen=True)
class TumblingWindow:
    """A tumbling window that accepts late records until ``grace_s`` seconds after its end."""

    size_s: int
    grace_s: int = 0

    def __post_init__(self) -> None:
        if self.size_s <= 0 or self.grace_s < 0:
            raise ValueError(
                "a window needs a positive size and a grace of zero or more"
            )

    def as_struct(self) -> Column:
        """Return a ``window_s`` and ``grace_s`` struct for tagging rows with their window spec."""
        return F.struct(
            F.lit(self.size_s).alias("window_s"), F.lit(self.grace_s).alias("grace_s")
        )

    def start(self, timestamp: ColumnOrName = "event_ts") -> Column:
        """Return the start of the window containing the timestamp."""
        return bucket_start(timestamp, self.size_s)

    def is_closed(
        self, stream_time: ColumnOrName, timestamp: ColumnOrName = "event_ts"
    ) -> Column:
        """Check whether stream time has reached the timestamp's window end plus grace period."""
        return as_column(stream_time) >= add_seconds(
            self.start(timestamp), self.size_s + self.grace_s
        )


# Window sizes and grace periods used by the built-in rules.
SHORT_WINDOW = TumblingWindow(size_s=40, grace_s=15)
HOUR_WINDOW = TumblingWindow(size_s=HOUR_S, grace_s=1)
