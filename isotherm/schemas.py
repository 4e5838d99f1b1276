"""Explicit schemas for every pipeline stage. Schema inference is never used."""

# An endpoint to poll.
FEED_SCHEMA = "feed_id BIGINT, url STRING"

# The response to one poll of a feed. A null status_code indicates a network failure.
RESPONSE_SCHEMA = (
    "poll_id BIGINT, feed_id BIGINT, polled_at TIMESTAMP, status_code INT, body STRING"
)

# The JSON object in a response body. The first item is the current minute; others are earlier.
SNAPSHOT_SCHEMA = (
    "metadata: STRUCT<stations: ARRAY<STRUCT<"
    "id: STRING, name: STRING, location: STRUCT<latitude: DOUBLE, longitude: DOUBLE>>>>, "
    "items: ARRAY<STRUCT<"
    "timestamp: STRING, readings: ARRAY<STRUCT<station_id: STRING, value: DOUBLE>>>>"
)

# A topic message. sent_at is the producer's timestamp, not the reading's event time.
MESSAGE_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, topic STRING, msg_key BINARY, value BINARY, "
    "sent_at TIMESTAMP, timestamp_type INT"
)
POSITION_SCHEMA = "partition_id BIGINT, msg_offset BIGINT"
POSITION_FIELDS = ("partition_id", "msg_offset")

# The JSON keys of a message payload, in serialization order.
WIRE_FIELDS = (
    "station_id",
    "temperature",
    "name",
    "latitude",
    "longitude",
    "timestamp",
)

# A decoded message. Rows in the readings table have the same fields plus a surrogate key.
READING_FIELDS = (
    "station_id",
    "name",
    "latitude",
    "longitude",
    "temperature",
    "timestamp",
)
READING_SCHEMA = (
    "station_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE, "
    "temperature DOUBLE, timestamp TIMESTAMP"
)
STORED_FIELDS = ("id", *READING_FIELDS)
STORED_SCHEMA = f"id STRING, {READING_SCHEMA}"

# The station metadata columns of a reading.
IDENTITY_FIELDS = ("name", "latitude", "longitude")

# A label indicating whether a station's sensor was faulty on a given day.
FAULT_LABEL_SCHEMA = (
    "label_id BIGINT, station_id STRING, local_day DATE, faulty BOOLEAN"
)
