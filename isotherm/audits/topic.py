"""Audits of the topic: offset continuity, schema drift, timestamps and station metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock, jsontext
from isotherm.operators.joins import join_as_of
from isotherm.operators.messages import NUMBER_FIELDS, decode, message_text
from isotherm.operators.series import Series
from isotherm.schemas import IDENTITY_FIELDS, POSITION_FIELDS, WIRE_FIELDS
from isotherm.sources.workspace import materialize

OFFSETS_PER_BLOCK = 100_000

_EXPECTED_FIELD_TYPES = [
    (key, "number" if key in NUMBER_FIELDS else "string") for key in WIRE_FIELDS
]
_LITERAL_PATTERNS = {"number": jsontext.NUMBER_PATTERN, "string": jsontext.STRING}
_EXPECTED_MEMBERS_PATTERN = ", ?".join(
    f'"{key}": ?{_LITERAL_PATTERNS[json_type]}'
    for key, json_type in _EXPECTED_FIELD_TYPES
)
_EXPECTED_LAYOUT_PATTERN = rf"\A\{{{_EXPECTED_MEMBERS_PATTERN}\}}\z"


def offset_audit(messages: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps and out-of-order message count for each partition."""
    offset = F.col("msg_offset")
    series = Series(
        ["partition_id"], ["msg_offset"], clock.floor_div(offset, OFFSETS_PER_BLOCK)
    )
    annotated_df = series.annotate(
        messages.select(*POSITION_FIELDS, "sent_at"),
        offset_before=series.earlier_max(offset),
        latest_before=series.earlier_max(F.col("sent_at")),
    )
    gap_size = F.zeroifnull(offset - F.col("offset_before") - 1)
    return annotated_df.groupBy("partition_id").agg(
        F.count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        F.count_if(F.col("sent_at") < F.col("latest_before")).alias("out_of_order"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per UTC day, top-level key and JSON type. Duplicate keys use their last value.

    Most messages match the producer's schema, which a regex detects without parsing. The rest have
    few distinct schemas, so they are aggregated by schema before the keys are exploded.
    """
    text = message_text()
    drifted_schema = F.when(
        ~text.rlike(_EXPECTED_LAYOUT_PATTERN),
        F.coalesce(jsontext.extract_key_types(text), F.array()),
    )
    expected_fields = (
        F.struct(F.lit(key), F.lit(json_type))
        for key, json_type in _EXPECTED_FIELD_TYPES
    )
    expected_schema = F.array(*expected_fields).cast(
        "ARRAY<STRUCT<key: STRING, type: STRING>>"
    )
    schema_counts_df = (
        messages.filter(text.isNotNull())
        .groupBy(
            clock.utc_day("sent_at").alias("sent_day"), drifted_schema.alias("shape")
        )
        .count()
        .withColumn("shape", F.coalesce("shape", expected_schema))
    )
    # Group by a hash of the schema to avoid copying a wide schema onto every exploded row.
    schema_counts_df = schema_counts_df.withColumn(
        "digest", F.sha2(F.to_json("shape"), 256)
    )
    key_types_df = (
        schema_counts_df.select(
            "sent_day", "digest", "count", F.posexplode("shape").alias("pos", "entry")
        )
        .groupBy("sent_day", "digest", "count", F.col("entry.key").alias("json_key"))
        .agg(F.max_by("entry.type", "pos").alias("json_type"))
    )
    return (
        key_types_df.groupBy("sent_day", "json_key", "json_type")
        .agg(F.sum("count").alias("messages"))
        .withColumn("declared", F.col("json_key").isin(*WIRE_FIELDS))
    )


def clock_errors(
    messages: DataFrame,
    oldest: int = 30 * clock.MICROS_PER_DAY,
    usual_lag: int = 2 * clock.MICROS_PER_HOUR,
) -> DataFrame:
    """Return messages whose event time is after their send time or more than `oldest` before it.

    The likely `cause` is 'zone' if local time was labelled as UTC, 'date' if only the day or year
    is wrong, and 'unexplained' otherwise. A cause applies if its `corrected` timestamp is at most
    `usual_lag` before the send time. Both durations are in microseconds.
    """
    lag = clock.micros_between("timestamp", "sent_at")
    corrected_lags = {
        "zone": lag + clock.LOCAL_OFFSET_HOURS * clock.MICROS_PER_HOUR,
        "date": F.pmod(lag, F.lit(clock.MICROS_PER_DAY)),
    }

    def try_correction(cause: str) -> Column:
        corrected_timestamp = F.timestamp_micros(
            F.unix_micros("sent_at") - corrected_lags[cause]
        )
        correction = F.struct(
            F.lit(cause).alias("cause"), corrected_timestamp.alias("corrected")
        )
        return F.when(corrected_lags[cause].between(0, usual_lag), correction)

    cause = F.coalesce("found.cause", F.lit("unexplained")).alias("cause")
    return (
        decode(messages, *POSITION_FIELDS, "sent_at")
        .filter(~lag.between(0, oldest))
        .withColumn("found", F.coalesce(*map(try_correction, corrected_lags)))
        .select(*POSITION_FIELDS, "station_id", "timestamp", cause, "found.corrected")
    )


def station_claims(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Compare each message's station name and location with the station version as of send time.

    `versions` comes from `maintenance.stations.build_station_versions`. The status is 'same',
    'differs', or 'unknown' if the station had no version yet.
    """
    identity = F.struct(*IDENTITY_FIELDS)
    reported_df = materialize(
        decode(messages, *POSITION_FIELDS, "sent_at")
        .filter(F.col("station_id").isNotNull())
        .select(*POSITION_FIELDS, "station_id", "sent_at", identity.alias("claimed"))
    )
    history_df = versions.select(
        "station_id",
        F.col("valid_from").alias("sent_at"),
        F.struct("version", identity.alias("identity")).alias("listed"),
    )
    station_version = F.col("listed")
    status = (
        F.when(station_version.isNull(), "unknown")
        .when(station_version["identity"] == F.col("claimed"), "same")
        .otherwise("differs")
    )
    return (
        join_as_of(reported_df, history_df, "station_id", "sent_at", "listed")
        .withColumn("status", status)
        .select(
            *POSITION_FIELDS,
            "station_id",
            "listed.version",
            "listed.identity.*",
            "status",
        )
    )
