"""Consumers that write each message exactly once, to a single table or routed between two."""

from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from isotherm import schemas
from isotherm.functions import clock
from isotherm.operators.messages import decode, null_fields
from isotherm.schemas import POSITION_FIELDS
from isotherm.sources.parts import PartFolder
from isotherm.sources.table import with_random_ids
from isotherm.streaming.job import MAX_TIMELY_LAG, StreamJob, cached
from isotherm.streaming.runner import Batch, for_each_batch


class ExactlyOnceStore(StreamJob):
    """Stores each message with an id and its topic position exactly once, even after a crash.

    Each batch is committed atomically under its own name, so replays are idempotent.
    `after_write` is called after a batch is written and before it is committed to the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        after_write: Callable[[Batch], None] = lambda batch: None,
    ):
        super().__init__(spark, folder)
        self.table = self.output(
            "readings",
            f"id STRING, {schemas.POSITION_SCHEMA}, {schemas.READING_SCHEMA}",
        )
        self.after_write = after_write

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(decode(messages_df, *POSITION_FIELDS), self._store)

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, readings_df: DataFrame, batch: Batch) -> None:
        self.table.append(with_random_ids(readings_df), batch.name)
        self.after_write(batch)


class _MessageRouter(StreamJob):
    """Routes valid messages to `table` with a generated id, and rejected ones to `set_aside`."""

    table: PartFolder
    set_aside: PartFolder

    @abstractmethod
    def labelled(self, messages_df: DataFrame) -> DataFrame:
        """Return the messages with the columns of both tables and a boolean `good` flag."""

    def writer(self, messages_df: DataFrame) -> DataStreamWriter:
        # Keep the raw payload only for rejected messages, which halves the cached batch size.
        labelled_df = self.labelled(messages_df).withColumn(
            "value", F.when(~F.col("good"), F.col("value"))
        )
        return for_each_batch(labelled_df, self._split)

    def _split(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            valid_df = with_random_ids(batch_df.filter("good"))
            rejected_df = batch_df.filter(~F.col("good"))
            self.table.append(valid_df.select(self.table.columns), batch.name)
            self.set_aside.append(
                rejected_df.select(self.set_aside.columns), batch.name
            )


class Quarantine(_MessageRouter):
    """Stores messages whose six fields are all non-null, and quarantines the rest with a reason.

    The reason is 'empty', 'not_object' or 'incomplete'. The raw payload is kept for later repair.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.output("readings", schemas.STORED_SCHEMA)
        self.set_aside = self.output(
            "quarantine",
            f"{schemas.POSITION_SCHEMA}, reason STRING, null_fields STRING, value BINARY",
        )

    def labelled(self, messages_df: DataFrame) -> DataFrame:
        reason = F.when(_value_bytes() == 0, "empty").when(
            ~F.col("is_object"), "not_object"
        )
        return (
            decode(messages_df, *POSITION_FIELDS, "value", "is_object")
            .withColumns(
                {"null_fields": null_fields(), "reason": reason.otherwise("incomplete")}
            )
            .withColumn("good", F.col("null_fields") == "")
        )

    def result(self) -> DataFrame:
        """Return the quarantined messages, with each payload replaced by its size in bytes."""
        return (
            self.set_aside.read()
            .withColumn("value_bytes", _value_bytes())
            .drop("value")
        )


class LateRouting(_MessageRouter):
    """Stores timely messages and routes 'undated', 'future' and 'late' ones to a side table.

    Routing depends only on the message, never on a watermark, so batch boundaries cannot affect it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.output("live", f"{schemas.STORED_SCHEMA}, sent_at TIMESTAMP")
        self.set_aside = self.output(
            "set_aside",
            f"{schemas.POSITION_SCHEMA}, route STRING, sent_at TIMESTAMP, timestamp TIMESTAMP, "
            "value BINARY",
        )

    def labelled(self, messages_df: DataFrame) -> DataFrame:
        lag = clock.micros_between("timestamp", "sent_at")
        route = F.when(lag.isNull(), "undated").when(lag < 0, "future")
        return (
            decode(messages_df, *POSITION_FIELDS, "value", "sent_at")
            .withColumn(
                "route", route.when(lag > MAX_TIMELY_LAG, "late").otherwise("timely")
            )
            .withColumn("good", F.col("route") == "timely")
        )

    def result(self) -> DataFrame:
        """Return the message count and timestamp range per send hour and route."""
        timely_df = self.table.read().select(
            F.lit("timely").alias("route"), "sent_at", "timestamp"
        )
        return (
            timely_df.union(self.set_aside.read().select(timely_df.columns))
            .groupBy(
                clock.period_start("sent_at", clock.MICROS_PER_HOUR).alias("sent_hour"),
                "route",
            )
            .agg(
                F.count("*").alias("messages"),
                F.min("timestamp").alias("oldest"),
                F.max("timestamp").alias("newest"),
            )
        )


def _value_bytes() -> Column:
    return F.zeroifnull(F.octet_length("value"))
