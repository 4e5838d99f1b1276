"""Recover quarantined messages, many of which have only minor formatting errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import jsontext
from isotherm.functions.evaluation import with_pushdown_barrier
from isotherm.operators.messages import NUMBER_FIELDS, decode, message_text, null_fields
from isotherm.operators.readings import all_not_null
from isotherm.schemas import POSITION_FIELDS, READING_FIELDS


def salvaged_readings(messages: DataFrame) -> DataFrame:
    """Return incomplete messages recovered by allowing case-insensitive keys and quoted numbers.

    `messages` is a topic or the output of `streaming.routing.Quarantine`. Fields that pass strict
    decoding are never overwritten; `repaired_fields` lists the others.
    """
    return decode_or_salvage(messages, "repaired_fields").filter(
        all_not_null("repaired_fields")
    )


def decode_or_salvage(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each message's position and fields, parsed leniently only if that completes it."""
    members = F.when(~all_not_null(*READING_FIELDS), jsontext.members(message_text()))
    lenient_fields = F.struct(
        *(
            F.coalesce(name, _extract_field_leniently(name)).alias(name)
            for name in READING_FIELDS
        )
    )
    decoded_df = with_pushdown_barrier(
        decode(messages, *POSITION_FIELDS, "value"), "members", members
    )
    is_repaired = all_not_null(
        "members", *(f"lenient.{name}" for name in READING_FIELDS)
    )
    return (
        with_pushdown_barrier(decoded_df, "lenient", lenient_fields)
        .withColumn("repaired_fields", F.when(is_repaired, null_fields()))
        .withColumn(
            "fields",
            F.when(is_repaired, F.col("lenient")).otherwise(F.struct(*READING_FIELDS)),
        )
        .select(*POSITION_FIELDS, "fields.*", *extra_cols)
    )


def _extract_field_leniently(field_name: str) -> Column:
    """Return the last valid value in `members` whose trimmed, lowercased key is `field_name`."""

    def parse_value(member: Column) -> Column:
        text = member["value"]
        if field_name in NUMBER_FIELDS:
            return F.when(
                text.rlike(rf"\A{jsontext.NUMBER_PATTERN}\z"), text.try_cast("double")
            )
        return jsontext.parse_iso_timestamp(text) if field_name == "timestamp" else text

    matching_members = F.filter(
        "members", lambda member: F.lower(F.trim(member["key"])) == field_name
    )
    return F.try_element_at(
        F.array_compact(F.transform(matching_members, parse_value)), F.lit(-1)
    )
