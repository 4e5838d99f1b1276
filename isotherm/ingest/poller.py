"""Poller that fetches every feed on the executors and lands the raw responses for the producer.

Responses are not validated here. A failed request is recorded with its status code, or with null if
there was no response, so that `audits.feeds` can distinguish an outage from a pause in polling.
"""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.ingest.producer import DEFAULT_PRODUCER_TRIGGER
from isotherm.sources.parts import PartFolder
from isotherm.sources.workspace import materialize
from isotherm.streaming import runner
from isotherm.streaming.runner import TriggerPolicy

# Pickle this module by value so executors can run the client without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and returns the response's status code and body.
HttpClient = Callable[[str], tuple[int | None, str | None]]

# Target number of feeds per task, and the number of concurrent requests in each task.
FEEDS_PER_TASK = 64

# A poll id packs the timestamp in milliseconds with the feed id, which takes this many low bits.
_FEED_ID_BITS = 20

_HTTP_RESPONSE_SCHEMA = pa.schema(
    {
        "feed_id": pa.int64(),
        "millis": pa.int64(),
        "status_code": pa.int32(),
        "body": pa.string(),
    }
)


def http_get(url: str, timeout_seconds: float = 4.0) -> tuple[int | None, str | None]:
    """Default `HttpClient`. HTTP errors return no body; network errors return no status or body."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def run_poller(
    feeds: DataFrame,
    landing: PartFolder,
    progress: str,
    pace: TriggerPolicy = DEFAULT_PRODUCER_TRIGGER,
    client: HttpClient = http_get,
) -> None:
    """Poll `feeds` (`schemas.FEED_SCHEMA`) on every trigger of `pace`, or once in drain mode.

    The responses from each polling round are written atomically. A retried task requests its feeds
    again, but only one attempt is committed.
    """
    feeds = materialize(feeds.select("feed_id", "url"))
    num_partitions = _validate_and_count_feeds(feeds) // FEEDS_PER_TASK + 1

    def poll_once(part_name: str | None = None) -> None:
        landing.append(
            _poll_feeds(feeds.repartition(num_partitions, "feed_id"), client), part_name
        )

    if pace.drain:
        poll_once()
        return
    spark = feeds.sparkSession
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = runner.for_each_batch(ticks, lambda tick, batch: poll_once(batch.name))
    runner.await_query(runner.start(spark, writer, progress, pace), pace)


def _validate_and_count_feeds(feeds: DataFrame) -> int:
    """Validate and count the feeds. Non-HTTP(S) URLs are rejected: they could read executor files."""
    is_valid = F.col("feed_id").between(0, 2**_FEED_ID_BITS - 1) & F.col("url").rlike(
        r"\Ahttps?://"
    )
    total_count, valid_count = feeds.agg(
        F.count("*"), F.count_distinct(F.when(is_valid, F.col("feed_id")))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"every feed needs an HTTP(S) url and its own id below {2**_FEED_ID_BITS}"
        )
    return total_count


def _poll_feeds(feeds: DataFrame, client: HttpClient) -> DataFrame:
    responses = feeds.mapInArrow(
        partial(_fetch_responses, client),
        "feed_id BIGINT, millis BIGINT, status_code INT, body STRING",
    )
    return responses.select(
        (F.shiftleft("millis", _FEED_ID_BITS) + F.col("feed_id")).alias("poll_id"),
        "feed_id",
        F.timestamp_millis("millis").alias("polled_at"),
        "status_code",
        "body",
    )


def _fetch_responses(
    client: HttpClient, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def fetch_feed(feed: dict) -> dict:
        polled_at_ms = time.time_ns() // 10**6
        return dict(
            zip(
                _HTTP_RESPONSE_SCHEMA.names,
                (feed["feed_id"], polled_at_ms, *client(feed["url"])),
            )
        )

    with ThreadPoolExecutor(FEEDS_PER_TASK) as pool:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(pool.map(fetch_feed, batch.to_pylist())), _HTTP_RESPONSE_SCHEMA
            )
