"""Readers for input tables, each stored as a ``NAME.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
