"""Audits of polled feeds over time: outages, stale and revised data, and catalogue changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.operators import snapshots
from isotherm.operators.components import with_connected_components
from isotherm.operators.joins import join_lookup
from isotherm.operators.readings import READING_KEY, all_not_null
from isotherm.operators.series import poll_series
from isotherm.operators.snapshots import POLL_FIELDS
from isotherm.schemas import IDENTITY_FIELDS
from isotherm.session import task_count
from isotherm.sources.workspace import materialize


def feed_outages(responses: DataFrame) -> DataFrame:
    """Find each feed's maximal runs of non-accepted polls, with the recovery time of each."""
    series = poll_series("feed_id", responses)
    is_accepted = F.col("verdict") == "accepted"
    poll = F.struct("polled_at", "poll_id", "verdict")
    classified_polls = snapshots.classify_polls(responses).select(
        *POLL_FIELDS, "verdict"
    )
    # Grouping by the previous accepted poll yields one outage plus its recovery poll.
    return (
        series.annotate(
            classified_polls, last_good=series.earlier_max(F.when(is_accepted, poll))
        )
        .groupBy("feed_id", F.col("last_good.poll_id").alias("last_good_id"))
        .agg(
            F.min(poll).alias("first"),
            F.count_if(~is_accepted).alias("bad_polls"),
            F.max(F.when(is_accepted, F.col("polled_at"))).alias("recovered_at"),
        )
        .filter(F.col("bad_polls") > 0)
        .select(
            "feed_id",
            F.col("first.poll_id").alias("first_poll_id"),
            F.col("first.polled_at").alias("started_at"),
            F.col("first.verdict").alias("first_verdict"),
            "bad_polls",
            "recovered_at",
        )
    )


def stale_snapshots(
    responses: DataFrame, older_than: int = 10 * clock.MICROS_PER_MINUTE
) -> DataFrame:
    """Find snapshots still served more than `older_than` microseconds after their timestamp.

    These polls are accepted, so `feed_outages` does not detect that the feed has stopped updating.
    """
    age = clock.micros_between("timestamp", "polled_at")
    return (
        snapshots.with_parsed_timestamps(snapshots.accepted(responses))
        .filter(age > older_than)
        .groupBy("feed_id", "timestamp")
        .agg(
            F.count("*").alias("stale_polls"),
            F.min("polled_at").alias("first_polled"),
            F.max("polled_at").alias("last_polled"),
            clock.floor_div(F.max(age), clock.MICROS_PER_SECOND).alias("age_seconds"),
        )
    )


def station_availability(responses: DataFrame) -> DataFrame:
    """Count accepted polls by reporting state per feed, station and local day.

    A listed station is 'reporting' if the first item has a value for it, and 'silent' otherwise. An
    'unlisted' station's value is published under another station's identity or fails the whole poll.
    """
    listed = F.col("listed")
    measured = F.col("measured")
    non_null_readings = F.filter(
        "readings", lambda reading: reading["value"].isNotNull()
    )
    # Compare the sets within each poll to avoid shuffling one row per poll and station.
    ids_by_state = {
        "reporting_polls": F.array_intersect(listed, measured),
        "silent_polls": F.array_except(listed, measured),
        "unlisted_polls": F.array_except(measured, listed),
    }
    day = clock.local_day("polled_at").alias("local_day")
    return (
        snapshots.accepted(responses)
        .withColumns(
            {
                "listed": F.col("stations.id"),
                "measured": non_null_readings["station_id"],
            }
        )
        .select(
            "feed_id",
            day,
            F.posexplode(F.array(*ids_by_state.values())).alias("state", "ids"),
        )
        .select("feed_id", F.explode("ids").alias("station_id"), "local_day", "state")
        .filter(F.col("station_id").isNotNull())
        .groupBy("feed_id", "station_id", "local_day")
        .agg(
            *(
                F.count_if(F.col("state") == i).alias(name)
                for i, name in enumerate(ids_by_state)
            )
        )
    )


def reading_revisions(responses: DataFrame) -> DataFrame:
    """Find readings with multiple distinct values across all items of a feed's accepted polls.

    `revised_at` is the last time a new value appeared. It indicates how long a consumer must wait
    before treating a reading as final.
    """
    key_columns = ["feed_id", *READING_KEY]
    sort_key = F.struct("polled_at", "poll_id", "pos")
    versions = (
        snapshots.extract_all_readings(snapshots.accepted(responses))
        .filter(all_not_null(*READING_KEY, "temperature"))
        .groupBy(*key_columns, "temperature")
        .agg(F.min(sort_key).alias("first"), F.max(sort_key).alias("last"))
    )
    return (
        versions.groupBy(key_columns)
        .agg(
            F.count("*").alias("versions"),
            F.min_by("temperature", "first").alias("first_temperature"),
            F.max_by("temperature", "last").alias("last_temperature"),
            F.max("first.polled_at").alias("revised_at"),
        )
        .filter(F.col("versions") > 1)
    )


def catalogue_changes(responses: DataFrame) -> DataFrame:
    """Find stations 'added', 'removed' or 'changed' between a feed's consecutive catalogues.

    Catalogues rarely change, so only their digests are sorted, and only the catalogues immediately
    before and after a digest change are exploded and compared.
    """
    series = poll_series("feed_id", responses)
    digest = F.unhex(F.sha2(F.to_json("stations"), 256)).alias("digest")
    digests = snapshots.extract_catalogues(responses).select(*POLL_FIELDS, digest)
    transitions = series.annotate(
        digests, before=series.previous("poll_id", "digest")
    ).filter(~F.col("digest").eqNullSafe(F.col("before.digest")))
    # A catalogue can be the new version in one transition, the old version in the next, or both.
    transition_polls = transitions.select(
        F.struct(*POLL_FIELDS).alias("turn"), "poll_id", "before"
    ).withColumn(
        "poll_id", F.explode(F.array_compact(F.array("before.poll_id", "poll_id")))
    )
    polls_to_diff = materialize(
        transition_polls.groupBy("poll_id").agg(F.collect_list("turn").alias("turns"))
    )

    # A frequently changing feed is concentrated in the same files, so repartition before parsing.
    responses_to_diff = responses.join(polls_to_diff, "poll_id")
    responses_to_diff = responses_to_diff.repartition(
        task_count(responses.sparkSession), "poll_id"
    )
    entries = snapshots.explode_catalogue_entries(
        snapshots.extract_catalogues(responses_to_diff), "turns", first_only=True
    )
    identity = F.struct(*IDENTITY_FIELDS)
    old = F.col("old")
    new = F.col("new")
    is_new = F.col("listed_in") == F.col("poll_id")
    version_pairs = (
        entries.filter(F.col("station_id").isNotNull())
        .withColumnRenamed("poll_id", "listed_in")
        .select("listed_in", "station_id", *IDENTITY_FIELDS, F.inline("turns"))
        .groupBy("poll_id", "station_id", "feed_id", "polled_at")
        .agg(
            F.max(F.when(~is_new, identity)).alias("old"),
            F.max(F.when(is_new, identity)).alias("new"),
        )
    )
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return version_pairs.filter(~old.eqNullSafe(new)).select(
        "poll_id",
        "station_id",
        "feed_id",
        "polled_at",
        change_type.alias("change_type"),
        "new.*",
    )


def station_lineage(responses: DataFrame) -> DataFrame:
    """Group station ids transitively linked by shared coordinates under the earliest listed id."""
    location_key = ["latitude", "longitude"]
    listings = materialize(
        snapshots.explode_catalogue_entries(snapshots.extract_catalogues(responses))
        .filter(all_not_null("station_id", *location_key))
        .groupBy("station_id", *location_key)
        .agg(F.min("polled_at").alias("first_listed"))
    )
    # Linking each id to the smallest id at its location gives the same components as all pairs.
    min_ids = listings.groupBy(location_key).agg(F.min("station_id").alias("b"))
    edges = join_lookup(listings, min_ids, location_key).select(
        F.col("station_id").alias("a"), "b"
    )
    stations = listings.groupBy("station_id").agg(
        F.min("first_listed").alias("first_listed")
    )
    members = materialize(with_connected_components(stations, "station_id", edges))
    lineages = members.groupBy("component").agg(
        F.min_by("station_id", F.struct("first_listed", "station_id")).alias(
            "lineage_id"
        ),
        F.count("*").alias("lineage_size"),
    )
    return join_lookup(members, lineages, ["component"]).drop("component")
