"""Plans that run the producer and return the resulting topic contents."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.ingest import producer
from isotherm.operators import snapshots
from isotherm.operators.messages import decode, encode
from isotherm.plans import staging
from isotherm.sources.dataset import Dataset
from isotherm.sources.topic import Topic
from isotherm.sources.workspace import new_temp_folder
from isotherm.streaming.runner import DRAIN

# The streaming producer is stopped after processing the polls made before this time.
PRODUCER_STOP_TIME = datetime(2025, 3, 23, tzinfo=UTC)

_RECORD_SCHEMA = (
    "station_id STRING, temperature DOUBLE, name STRING, latitude DOUBLE, longitude DOUBLE, "
    "timestamp STRING"
)


def _read_sent_records(topic: Topic) -> DataFrame:
    record = F.from_json(F.col("value").cast("string"), _RECORD_SCHEMA)
    return topic.read().select(F.inline(F.array(record)))


def _publish_to_topic(spark: SparkSession, data_dir: str) -> Topic:
    topic = staging.new_topic(spark)
    producer.publish(Dataset(spark, data_dir).responses(), topic)
    return topic


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON payload for each record that the producer sends."""
    records = snapshots.published_records(Dataset(spark, data_dir).responses())
    messages = encode(records, "poll_id", "pos")
    return messages.select(
        "poll_id", "pos", F.col("value").cast("string").alias("message")
    )


def topic_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all responses and return the raw messages from the topic."""
    messages = _publish_to_topic(spark, data_dir).read()
    has_null_key = F.col("msg_key").isNull().alias("keyless")
    return messages.select(
        "topic", has_null_key, F.col("value").cast("string").alias("message")
    )


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all responses in one batch and return the parsed fields of every message."""
    return _read_sent_records(_publish_to_topic(spark, data_dir))


def snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all responses in the landing folder in a single run of the streaming producer."""
    topic = staging.new_topic(spark)
    responses = Dataset(spark, data_dir).responses(streaming=True)
    producer.run_producer(responses, topic, new_temp_folder(spark, "progress"), DRAIN)
    return _read_sent_records(topic)


def publish_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish responses as they arrive, restarting the producer once from its checkpoint."""
    after_stop = (F.col("polled_at") >= PRODUCER_STOP_TIME).cast("int")
    replay = staging.response_replay(Dataset(spark, data_dir).responses(), after_stop)
    topic = staging.new_topic(spark)
    checkpoint_dir = new_temp_folder(spark, "progress")
    for delivery_id in (0, 1):
        replay.deliver(delivery_id)
        producer.run_producer(replay.folder.stream(), topic, checkpoint_dir, DRAIN)
    return _read_sent_records(topic)


def publish_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily publish job for each day with polls and return a report per day and feed."""
    responses = Dataset(spark, data_dir).responses()
    days = [
        day
        for (day,) in responses.select(clock.utc_day("polled_at")).distinct().collect()
    ]
    topic = staging.new_topic(spark)
    progress_dir = new_temp_folder(spark, "daily-runs")
    return producer.publish_days(responses, topic, days, progress_dir)


def table_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored table and return each payload with its JSON keys and decoded fields."""
    topic = staging.new_topic(spark)
    payload = F.col("value").cast("string")
    producer.republish(Dataset(spark, data_dir).stored(), topic)
    json_keys = F.array_join(F.json_object_keys(payload), ",")
    return decode(topic.read(), payload.alias("message"), json_keys.alias("json_keys"))
