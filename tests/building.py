"""Builders for small test inputs. All stations, names and readings in the tests are synthetic."""

import json
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotherm import schemas
from isotherm.sources.dataset import TABLE_SCHEMAS

# Local midnight at the start of 19 March 2025.
MIDNIGHT = datetime(2025, 3, 18, 16, tzinfo=UTC)
MIDNIGHT_TEXT = "2025-03-19T00:00:00+08:00"
TICK = timedelta(microseconds=1)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `MIDNIGHT`."""
    return MIDNIGHT + timedelta(hours=hours, **timedelta_kwargs)


def station(station_id, name=None, latitude=1.0, longitude=100.0) -> dict:
    location = {"latitude": latitude, "longitude": longitude}
    return {
        "id": station_id,
        "name": name or f"Site {station_id}",
        "location": location,
    }


def reading(station_id, value=25.0) -> dict:
    return {"station_id": station_id, "value": value}


def snapshot(stations, readings, timestamp=MIDNIGHT_TEXT, later_items=()) -> dict:
    items = [{"timestamp": timestamp, "readings": readings}, *later_items]
    return {"metadata": {"stations": stations}, "items": items}


def poll(poll_id: int, body, status_code=200, feed_id=1, polled_at=None) -> dict:
    """Build an API response row, serializing the body as JSON unless it is a string or None."""
    return {
        "poll_id": poll_id,
        "feed_id": feed_id,
        "polled_at": polled_at or at(seconds=poll_id),
        "status_code": status_code,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def record(station_id, timestamp, temperature=25.0, **overrides) -> dict:
    """Build a record with the six fields of a reading."""
    metadata = {"name": f"Site {station_id}", "latitude": 1.0, "longitude": 100.0}
    measurement = {"temperature": temperature, "timestamp": timestamp}
    return {"station_id": station_id, **metadata, **measurement, **overrides}


def message(offset: int, value, sent_at=None, partition_id=0) -> dict:
    """Build a topic row. A dict is serialized as JSON, and `sent_at` defaults to its timestamp."""
    if isinstance(value, dict):
        sent_at = sent_at or value["timestamp"]
        value = json.dumps(value, default=datetime.isoformat)
    return {
        "partition_id": partition_id,
        "msg_offset": offset,
        "topic": "air_temperature",
        "value": value.encode() if isinstance(value, str) else value,
        "sent_at": sent_at or MIDNIGHT,
        "timestamp_type": 0,
    }


def row_id(index: int) -> str:
    return str(uuid.UUID(int=index))


def with_ids(records: list[dict]) -> list[dict]:
    """Convert records to stored rows by adding IDs that sort in list order."""
    return [{"id": row_id(index), **row} for index, row in enumerate(records)]


def create_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    columns = StructType.fromDDL(schema).fieldNames()
    return create_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def create_responses_df(spark: SparkSession, polls: list[dict]) -> DataFrame:
    return create_df(spark, polls, schemas.RESPONSE_SCHEMA)


def create_messages_df(spark: SparkSession, messages: list[dict]) -> DataFrame:
    return create_df(spark, messages, schemas.MESSAGE_SCHEMA)


def create_stored_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return create_df(spark, with_ids(records), schemas.STORED_SCHEMA)


def write_dataset(folder: Path, **tables: list[dict]) -> Path:
    """Write each dataset table to `folder` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


def _to_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))
