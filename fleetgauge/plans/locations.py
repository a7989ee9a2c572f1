"""Where a plan lets a streaming job read and write."""

from pyspark.sql import SparkSession

from fleetgauge.sources.tables import table_path
from fleetgauge.sources.workspace import new_scratch_path


def stream_locations(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[str, str, str]:
    """Return the source, output and state paths for streaming a stored table once.

    The whole table is available at startup and is processed as one micro-batch. No record is late,
    regardless of file order, just as if the records had arrived in event-time order.
    """
    scratch_dir = new_scratch_path(spark, table_name)
    return (
        table_path(data_dir, table_name),
        f"{scratch_dir}/output",
        f"{scratch_dir}/state",
    )
