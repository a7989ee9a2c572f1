"""Enrich rows with labels from the manually maintained host inventory."""

from pyspark.sql import DataFrame

UNKNOWN = "unknown"


def with_host_labels(
    df: DataFrame, inventory: DataFrame, *label_cols: str
) -> DataFrame:
    """Left-join string columns from the inventory, filling missing values with ``unknown``.

    There is no broadcast hint because the inventory grows with the fleet. Aggregate ``df``
    per host first to avoid a skewed join key.
    """
    enriched = df.join(inventory.select("host_id", *label_cols), "host_id", "left")
    return enriched.fillna(UNKNOWN, list(label_cols))
