"""Kafka-backed logs, addressed as ``kafka://broker:9092,other:9092/topic``.

Reading and writing require Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.schemas import LOG, DEFAULT_HOST_ID

SCHEME = "kafka://"
HOST_HEADER = "host_id"
# Spark can't set the Kafka message timestamp, so this header holds event time (epoch microseconds).
TIME_HEADER = "event_us"
# An alert redelivered after a crash keeps its ID, while a new occurrence gets a different one.
ALERT_ID_HEADER = "alert_id"

RECORDS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Topic:
    """A Kafka topic and its bootstrap servers."""

    servers: str
    name: str

    @classmethod
    def at(cls, location: str) -> "Topic | None":
        """Parse a Kafka location into a topic, or return None for a file path."""
        if not location.startswith(SCHEME):
            return None
        servers, _, name = location.removeprefix(SCHEME).partition("/")
        if not servers or not name:
            raise ValueError(f"expected {SCHEME}BROKERS/TOPIC, got {location}")
        return cls(servers, name)

    def read_options(self, cores: int, from_end: bool = False) -> dict[str, str]:
        """Return options for Spark's Kafka source. A checkpoint overrides the starting offsets.

        By default Spark uses one task per topic partition, and our topics have only two or three.
        These options split the offset ranges across all cores and cap the records per task.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
            "startingOffsets": "latest" if from_end else "earliest",
            "includeHeaders": "true",
            "minPartitions": str(cores),
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
        }

    def write_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }


def from_messages(messages: DataFrame, schema: str = LOG) -> DataFrame:
    """Convert Kafka source rows to log records, omitting ``schema`` columns they can't supply."""
    host_id, micros = (
        _read_header(name).try_cast("bigint") for name in (HOST_HEADER, TIME_HEADER)
    )
    columns = {
        "host_id": F.coalesce(host_id, F.lit(DEFAULT_HOST_ID)),
        "topic": F.col("topic"),
        "part_id": F.col("partition").cast("bigint"),
        "seq": F.col("offset"),
        "key": F.col("key").cast("string"),
        "event_ts": F.coalesce(F.timestamp_micros(micros), "timestamp"),
        "payload": F.col("value").cast("string"),
        "alert_id": _read_header(ALERT_ID_HEADER),
    }
    field_names = StructType.fromDDL(schema).names
    return messages.select(
        *(columns[name].alias(name) for name in field_names if name in columns)
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Convert log records to rows for Spark's Kafka sink, which assigns partitions and offsets."""
    headers = {HOST_HEADER: F.col("host_id"), TIME_HEADER: F.unix_micros("event_ts")}
    if "alert_id" in records.columns:
        headers[ALERT_ID_HEADER] = F.col("alert_id")
    return records.select(
        F.col("key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.array(*(_build_header(*header) for header in headers.items())).alias(
            "headers"
        ),
    )


def _build_header(name: str, value: Column) -> Column:
    return F.struct(
        F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
    )


def _read_header(name: str) -> Column:
    header = F.get(F.filter("headers", lambda header: header["key"] == name), 0)
    return header["value"].cast("string")
