"""Time-based train/test split, so that models are always evaluated on a held-out day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY_S, bucket_number


def split_last_day(examples: DataFrame, time_col: str) -> tuple[DataFrame, DataFrame]:
    """Split examples into ``(history, holdout)``, holding out the last UTC day with data."""
    day = bucket_number(time_col, DAY_S)
    last_day = F.lit(examples.agg(F.max(day)).first()[0])
    return examples.filter(day < last_day), examples.filter(day == last_day)
