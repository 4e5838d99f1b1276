"""The topic between producer and consumer, backed by Kafka or a shared directory.

Both backends accept rows with a binary `value` and return rows matching `schemas.MESSAGE_SCHEMA`.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm import schemas
from isotherm.sources.parts import PartFolder
from isotherm.streaming.runner import for_each_batch

TOPIC_NAME = "air_temperature"

# Maximum time a send may block waiting for the broker.
MAX_BLOCK_MS = 5000

# A FolderTopic partition ID is the send time in milliseconds, then this many bits of task index.
_TASK_BITS = 20

# The low bits of `monotonically_increasing_id`, which hold the row index within a task.
_ROW_BITS = 33


class Topic(Protocol):
    """The topic interface used by the ingestion jobs."""

    def publish(self, messages: DataFrame, name: str | None = None) -> None:
        """Append keyless messages, raising on failure. Retries must pass the same `name`."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends a stream of keyless messages."""

    def read(self) -> DataFrame:
        """Read all messages currently on the topic."""

    def subscribe(self) -> DataFrame:
        """Stream the topic, starting from the earliest message on the first run."""


class FolderTopic:
    """A topic stored as Parquet files in `root/name`.

    Micro-batch replays and send retries are idempotent. Each task writes its own topic partition,
    with offsets starting at 0. This gives every message a unique position that downstream jobs
    can reference, without a shuffle or coordination.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = TOPIC_NAME):
        self.name = name
        self.folder = PartFolder(spark, f"{root}/{name}", schemas.MESSAGE_SCHEMA)

    def publish(self, messages: DataFrame, name: str | None = None) -> None:
        self.folder.append(self._enveloped(messages), name)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            messages,
            lambda df, batch: self.folder.append(self._enveloped(df), batch.name),
        )

    def read(self) -> DataFrame:
        return self.folder.read()

    def subscribe(self) -> DataFrame:
        return self.folder.stream()

    def _enveloped(self, messages: DataFrame) -> DataFrame:
        base_partition_id = F.shiftleft(
            F.unix_millis(F.current_timestamp()), _TASK_BITS
        )
        return messages.select(
            (base_partition_id + F.spark_partition_id()).alias("partition_id"),
            F.monotonically_increasing_id()
            .bitwiseAND(2**_ROW_BITS - 1)
            .alias("msg_offset"),
            F.lit(self.name).alias("topic"),
            F.lit(None).cast("binary").alias("msg_key"),
            "value",
            F.current_timestamp().alias("sent_at"),
            F.lit(0).alias("timestamp_type"),
        )


class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = TOPIC_NAME,
        max_messages_per_batch: int = 500_000_000,
        max_messages_per_task: int = 1_000_000,
    ):
        self.spark = spark
        self.batch_messages = max_messages_per_batch
        self.write_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "kafka.max.block.ms": str(MAX_BLOCK_MS),
            "topic": name,
        }
        self.read_options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": name,
            "startingOffsets": "earliest",
            # Split a skewed Kafka partition across multiple tasks.
            "maxRecordsPerPartition": str(max_messages_per_task),
        }

    def publish(self, messages: DataFrame, name: str | None = None) -> None:
        messages.select("value").write.format("kafka").options(
            **self.write_options
        ).save(mode="append")

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            messages.select("value")
            .writeStream.format("kafka")
            .options(**self.write_options)
        )

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options).load()
        )

    def subscribe(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options)
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.batch_messages).load()
        )


def from_kafka(records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns, whose `timestamp` would collide with the reading's."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("sent_at"),
        F.col("timestampType").alias("timestamp_type"),
    )
