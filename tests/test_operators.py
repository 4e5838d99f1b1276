"""Tests for skew-handling and spatial operators against brute-force reference implementations."""

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from isotherm.functions import geo, search
from isotherm.operators import crowds, joins, medians, proximity
from isotherm.operators.components import with_connected_components
from isotherm.operators.series import BLOCK_COLUMN, Series, poll_series
from isotherm.session import settings_applied
from tests.building import at, table
from tests.by_hand import distance_km
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def dice():
    return random.Random(7)


def test_find_first_indices_in_short_and_long_arrays(spark, dice):
    def generate_keys(count):
        return [dice.choice([None, "", *map(str, range(count))]) for _ in range(count)]

    lengths = (
        0,
        1,
        9,
        search.MAX_LINEAR_SCAN_LENGTH,
        search.MAX_LINEAR_SCAN_LENGTH + 1,
        1024,
        1025,
    )
    rows = [
        (generate_keys(length), [*generate_keys(length), None, "absent"])
        for length in lengths
    ]
    rows.append((["a"] * 1024, ["a", "b", None]))
    indices_df = table(
        spark, rows, "listed ARRAY<STRING>, wanted ARRAY<STRING>"
    ).select(search.find_first_indices(F.col("listed"), F.col("wanted")))
    expected = [
        ([keys.index(key) if key in keys else search.NOT_FOUND for key in search_keys],)
        for keys, search_keys in rows
    ]
    assert_rows(indices_df, expected)


def test_forward_fill(spark):
    rows = [([],), ([4, 0],), ([-1, -1],), ([-1, 5, -1, -1, 0, -1],)]
    filled_df = table(spark, rows, "indices ARRAY<INT>").select(
        search.forward_fill(F.col("indices"))
    )
    assert_rows(
        filled_df, [([],), ([4, 0],), ([None, None],), ([None, 5, 5, 5, 0, 0],)]
    )


@pytest.mark.parametrize("block_length", [1, 13, 1000])
def test_block_partitioned_series_matches_plain_window(spark, dice, block_length):
    steps = dice.sample(range(400), 150)
    rows = [
        (dice.choice("aaabc"), step, dice.choice([None, 1, 2, 9])) for step in steps
    ]
    rows = table(spark, rows, "key STRING, step INT, value BIGINT")
    value = F.col("value")
    series = Series(["key"], ["step"], F.floor(F.col("step") / block_length))
    window = Window.partitionBy("key").orderBy("step")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "previous": (series.previous("value"), F.lag(F.struct(value)).over(window)),
        "following": (series.following("value"), F.lead(F.struct(value)).over(window)),
        "earlier_max": (series.earlier_max(value), F.max(value).over(preceding)),
        "earlier_sum": (
            series.earlier_sum(value),
            F.zeroifnull(F.sum(value).over(preceding)),
        ),
        "total": (series.total(value), F.sum(value).over(Window.partitionBy("key"))),
    }
    actual_df = series.annotate(
        rows, **{name: lookup for name, (lookup, _) in cases.items()}
    )
    expected_df = rows.withColumns(
        {name: column for name, (_, column) in cases.items()}
    )
    assert_rows(actual_df.select(expected_df.columns), collect_rows(expected_df))


def test_poll_series_splits_hot_timestamp_into_small_blocks(spark, dice):
    times = [
        dice.choice([at(7), at(minutes=dice.randrange(9000))]) for _ in range(6000)
    ]
    rows = [(1, time, poll_id) for poll_id, time in enumerate(times, start=-3000)]
    polls_df = table(spark, rows, "feed_id BIGINT, polled_at TIMESTAMP, poll_id BIGINT")
    series = poll_series("feed_id", polls_df)
    ranked_df = series.annotate(polls_df, rank=series.earlier_sum(F.lit(1)))
    expected = [(*row, rank) for rank, row in enumerate(sorted(rows))]
    assert_rows(ranked_df.select(*polls_df.columns, "rank"), expected)
    assert (
        max(size for _, size in collect_rows(ranked_df.groupBy(BLOCK_COLUMN).count()))
        < len(rows) / 40
    )


@pytest.mark.parametrize("strict", [False, True])
def test_join_as_of(spark, dice, strict):
    def generate_timestamp():
        return at(minutes=10 * dice.randrange(600))

    history = [(dice.choice("ab"), generate_timestamp(), value) for value in range(120)]
    probes = [(dice.choice("aabc"), generate_timestamp()) for _ in range(400)]

    def get_latest_value(key, time):
        matches = [
            (t, v)
            for k, t, v in history
            if k == key and (t < time if strict else t <= time)
        ]
        return max(matches)[1] if matches else None

    joined_df = joins.join_as_of(
        table(spark, probes, "key STRING, time TIMESTAMP"),
        table(spark, history, "key STRING, time TIMESTAMP, value INT"),
        "key",
        "time",
        "value",
        strict,
    )
    expected = [(*probe, get_latest_value(*probe)) for probe in probes]
    assert_rows(joined_df.select("key", "time", "value"), expected)


@pytest.mark.parametrize("words, most", [(1, 2001), (32, 150), (joins.MARK_WORDS, 100)])
def test_bloom_filter_split_preserves_rows_without_false_negatives(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MARK_WORDS", words)
    keys = [(str(number),) for number in range(2000)]
    rows, filter_keys = [*keys, (None,)], keys[::20]
    candidates_df, unmatched_df = joins.split_by_bloom_filter(
        table(spark, rows, "key STRING"),
        table(spark, filter_keys * 2, "key STRING"),
        ["key"],
    )
    assert_rows(candidates_df.union(unmatched_df), rows)
    candidate_keys = collect_rows(candidates_df)
    assert set(filter_keys) <= set(candidate_keys) and len(candidate_keys) <= most


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_join_lookup_matches_plain_join(spark, dice, monkeypatch, how, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 5)
    keys = [math.nan, 0.0, None, *map(float, range(1, 20))]
    rows = [
        (n, dice.choice([math.nan, -0.0, 99.0, dice.choice(keys)])) for n in range(600)
    ]
    rows = table(spark, rows, "id INT, key DOUBLE")
    lookup_df = table(
        spark, [(key, repr(key)) for key in keys], "key DOUBLE, text STRING"
    )
    expected = collect_rows(rows.join(lookup_df, "key", how))
    assert_rows(joins.join_lookup(rows, lookup_df, ["key"], how), expected)


def test_join_lookup_salts_hot_key_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 10)
    skewed_df = spark.range(1000).withColumn("key", F.lit("hot"))
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = joins.join_lookup(
            skewed_df, table(spark, [("hot",)], "key STRING"), ["key"]
        )
        partition_sizes = [
            size
            for _, size in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 300


def test_broadcast_size_estimate_includes_nested_strings(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for length, expect_broadcast in [(10, True), (2000, False)]:
        lookup_df = spark.range(1).withColumn(
            "nested", F.struct(F.lit("x" * length).alias("text"))
        )
        joins.join_lookup(spark.range(5), lookup_df, ["id"]).explain()
        assert ("SortMergeJoin" not in capsys.readouterr().out) == expect_broadcast


def test_connected_components_of_chain_star_and_isolated_nodes(spark, dice):
    chain = dice.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (200, 200),
    ]
    nodes_df = table(spark, [(node,) for node in range(202)], "node INT")
    components_df = with_connected_components(
        nodes_df, "node", table(spark, edges, "a INT, b INT")
    )
    assert_rows(
        components_df, [(n, n // 100 * 100 if n < 200 else n) for n in range(202)]
    )


def test_large_group_medians(spark, dice):
    groups = {
        size: [round(dice.gauss(0, 1), 2) for _ in range(size)]
        for size in (1, 2, 99, 400)
    }
    groups |= {4: [-9.0, -9.0, 7.0, 7.0], 5: [3.0] * 5}
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows = table(spark, rows, "key INT, value DOUBLE")
    medians_df = medians.large_group_medians(rows, "key", "value", bin_width=0.25)
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.fixture
def sites(dice):
    """Return sites covering a multi-salt-bucket cluster, co-located stations, a pole and the antimeridian."""
    cluster_size = proximity.ROWS_PER_SALT_BUCKET + 40
    cluster = [
        (dice.gauss(1, 0.001), dice.gauss(100, 0.001)) for _ in range(cluster_size)
    ]
    sparse = [(dice.uniform(0.7, 1.3), dice.uniform(99.7, 100.3)) for _ in range(40)]
    polar = [(dice.uniform(89.85, 90), dice.uniform(-180, 180)) for _ in range(10)]
    antimeridian = [
        (-16.0, longitude) for longitude in (179.9, 179.99, 180.0, -180.0, -179.95)
    ]
    points = [
        *cluster,
        *sparse,
        *polar,
        *antimeridian,
        *[(1.05, 100.05), (5.0, 5.0)] * 9,
        (-40.0, 10.0),
    ]
    return {f"S{index}": point for index, point in enumerate(points)}


def create_stations_df(spark, sites):
    rows = [(station_id, *point) for station_id, point in sites.items()]
    return table(
        spark, rows, "station_id STRING, latitude DOUBLE, longitude DOUBLE"
    ).select(
        "station_id", geo.site(F.col("latitude"), F.col("longitude")).alias("site")
    )


def find_neighbors_within_radius(sites, radius_km):
    neighbors = defaultdict(list)
    for station_id, point in sites.items():
        for other_id, other_point in sites.items():
            if (
                other_id != station_id
                and (distance := distance_km(point, other_point)) <= radius_km
            ):
                neighbors[station_id].append((round(distance, 6), other_id, distance))
    return neighbors


def test_nearest_stations(spark, sites):
    expected = [
        (station_id, rank, other_id, distance)
        for station_id, neighbors in find_neighbors_within_radius(sites, 25).items()
        for rank, (_, other_id, distance) in enumerate(sorted(neighbors)[:5], start=1)
    ]
    assert_rows(
        proximity.find_nearest_neighbours(create_stations_df(spark, sites), 5, 25),
        expected,
    )


@pytest.mark.parametrize(
    "packed_pool", [0, 100, medians.LARGEST_PACKED_POOL, "histograms"]
)
def test_neighbour_medians_exclude_own_station(
    spark, sites, dice, monkeypatch, packed_pool
):
    monkeypatch.setattr(medians, "LARGEST_PACKED_POOL", packed_pool)
    values = {
        (station_id, hour): float(dice.randrange(40))
        for station_id in sites
        for hour in (-1, 0, 30)
        if dice.random() < 0.8
    }
    neighbors = find_neighbors_within_radius(sites, 15)
    stations_df = create_stations_df(spark, sites)
    expected = []
    for (station_id, hour), value in values.items():
        nearby_values = [
            values[other, hour]
            for _, other, _ in neighbors[station_id]
            if (other, hour) in values
        ]
        expected.append(
            (
                station_id,
                hour,
                value,
                len(nearby_values),
                statistics.median(nearby_values or [None]),
            )
        )

    rows = [(*key, value) for key, value in values.items()]
    hourly_df = table(spark, rows, "station_id STRING, hour BIGINT, mean DOUBLE")
    hourly_df = hourly_df.join(stations_df, "station_id")
    if packed_pool == "histograms":
        medians_df = medians.dense_neighbour_medians(hourly_df, 15, "hour", "mean")
    else:
        links = proximity.build_site_links(stations_df, 15)
        medians_df = medians.neighbour_medians(hourly_df, links, "hour", "mean")
    flattened_df = medians_df.select("*", "site.*").drop("site")
    assert_rows(flattened_df, [(*row, *sites[row[0]]) for row in expected])


def test_cell_coverings_scale_linearly_for_dense_cluster(spark, dice):
    cluster = {
        f"S{n}": (dice.gauss(1, 0.002), dice.gauss(100, 0.002)) for n in range(3000)
    }
    # The boundary of this station's search radius passes through the middle of the cluster.
    stations_df = create_stations_df(
        spark, {**cluster, "outsider": (1 + 15 / geo.KM_PER_DEGREE, 100.0)}
    )
    coverings_df, _ = crowds.build_cell_coverings(stations_df.select("site"), 15)
    assert coverings_df.count() < 3 * len(cluster)
    assert coverings_df.select("site").distinct().count() == len(cluster) + 1


def test_finds_giant_component_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 100)
    nodes_df = spark.range(3000).toDF("node")
    edges_df = nodes_df.filter("node >= 10").select(
        F.col("node").alias("a"), F.lit(1500).alias("b")
    )
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            with_connected_components(nodes_df, "node", edges_df),
            [(n, min(n, 10)) for n in range(3000)],
        )


@pytest.mark.parametrize(
    "crowd, broadcast_bytes",
    [
        (10**6, joins.BROADCAST_BYTES),
        (crowds.CROWD, joins.BROADCAST_BYTES),
        (crowds.CROWD, 0),
    ],
    ids=["pairs", "cells", "cells without broadcasts"],
)
def test_find_linked_cubes(spark, sites, dice, monkeypatch, crowd, broadcast_bytes):
    monkeypatch.setattr(crowds, "CROWD", crowd)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)

    def generate_sites(km_north):
        return [
            (30 + km_north / geo.KM_PER_DEGREE, dice.uniform(50, 50.01))
            for _ in range(150)
        ]

    points_by_day = [
        set(sites.values()),
        generate_sites(0) + generate_sites(15.001),
        generate_sites(0) + generate_sites(15.001) + generate_sites(14.999)[:1],
    ]
    rows = [
        (day, *point) for day, points in enumerate(points_by_day) for point in points
    ]
    sites_df = table(spark, rows, "day INT, latitude DOUBLE, longitude DOUBLE").select(
        "day", geo.site(F.col("latitude"), F.col("longitude")).alias("site")
    )
    site_cubes_df = sites_df.withColumn(
        "cube", crowds.fine_grid_cube(F.col("site"), 15)
    )
    cube_by_point = {
        row[:2]: row[2:]
        for row in collect_rows(site_cubes_df.select("site.*", "cube.*"))
    }
    expected = {
        (day, *cube_by_point[point_a], *cube_by_point[point_b])
        for day, points in enumerate(points_by_day)
        for point_a in points
        for point_b in points
        if cube_by_point[point_a] < cube_by_point[point_b]
        and distance_km(point_a, point_b) <= 15
    }
    links_df = crowds.find_linked_cubes(sites_df, 15, "day")
    assert_rows(links_df.select("day", "a.*", "b.*").distinct(), list(expected))
