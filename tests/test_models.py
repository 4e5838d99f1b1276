"""Model tests: held-out accuracy, data leakage, and agreement with brute-force references."""

import math
import random
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from isotherm import schemas
from isotherm.models import (
    clusters,
    cycles,
    faults,
    forecasts,
    homogenisation,
    imputation,
    kriging,
)
from isotherm.models.gaps import gap_filled_hours
from isotherm.models.patterns import weather_patterns
from isotherm.plans import learning
from isotherm.sources.dataset import Dataset
from tests import by_hand
from tests.building import (
    MIDNIGHT,
    at,
    record,
    create_stored_df,
    table,
    with_ids,
    write_dataset,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_records,
    collect_rows,
)
from tests.weather import (
    FIRST_HOUR,
    LAST_HOUR,
    SITES,
    add_temperature_offset,
    generate_weather_rows,
)

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
FIRST_DAY = date(2025, 3, 19)


@pytest.fixture(scope="module")
def rows():
    return generate_weather_rows()


@pytest.fixture(scope="module")
def means(rows):
    return by_hand.hourly_means(rows)


def index_by_hour(df):
    results = collect_records(df)
    rows_by_key = {(row.station_id, row.hour_start): row for row in results}
    assert len(rows_by_key) == len(results)
    return rows_by_key


def error_ratio(results, model_col, baseline_col):
    """Return the ratio of the model's mean absolute error to the naive baseline's."""
    assert all(math.isfinite(getattr(row, model_col)) for row in results)
    eval_rows = [
        row for row in results if None not in (row.actual, getattr(row, baseline_col))
    ]
    errors = [
        fmean(abs(getattr(row, col) - row.actual) for row in eval_rows)
        for col in (model_col, baseline_col)
    ]
    return errors[0] / errors[1]


def area_under_curve(predictions):
    scores = by_hand.group_by_key((row.faulty, row.score) for row in predictions)
    return fmean(
        (np.sign(pos - neg) + 1) / 2 for pos in scores[True] for neg in scores[False]
    )


@pytest.mark.parametrize(
    "plan, model, naive, share",
    [
        (learning.forecast_next_hour, "forecast", "previous", 0.9),
        (learning.forecast_day_ahead, "forecast", "yesterday", 0.95),
        (learning.impute_from_neighbours, "estimate", "baseline", 0.8),
    ],
)
def test_models_beat_naive_baselines_on_sample_data(
    spark, sample_dir, plan, model, naive, share
):
    assert (
        error_ratio(collect_records(plan(spark, str(sample_dir))), model, naive)
        <= share
    )


def test_fault_classifier_meets_auc_threshold_on_sample_data(spark, sample_dir):
    predictions_df = learning.sensor_fault_classifier(spark, str(sample_dir))
    assert area_under_curve(collect_records(predictions_df)) >= 0.8


def test_next_hour_forecast_uses_only_past_readings(spark, rows, means):
    original, perturbed = (
        index_by_hour(
            forecasts.forecast_next_hour(create_stored_df(spark, variant), MIDNIGHT)
        )
        for variant in (rows, add_temperature_offset(rows, 5, at(20)))
    )
    assert set(original) == {
        (name, hour + HOUR) for name, hour in means if hour + HOUR >= MIDNIGHT
    }
    for (name, hour), row in original.items():
        assert row.previous == pytest.approx(means[name, hour - HOUR])
        assert row.actual == pytest.approx(means.get((name, hour)))
        assert hour > at(20) or row.forecast == pytest.approx(
            perturbed[name, hour].forecast
        )
    assert error_ratio(original.values(), "forecast", "previous") < 0.7


def test_day_ahead_forecast_uses_only_past_days(spark, rows, means):
    original, perturbed = (
        index_by_hour(
            forecasts.forecast_day_ahead(create_stored_df(spark, variant), FIRST_DAY)
        )
        for variant in (rows, add_temperature_offset(rows, 5, at(24), at(36)))
    )
    next_day_starts = {
        (name, hour + (24 - by_hand.local_hour(hour)) * HOUR) for name, hour in means
    }
    forecast_keys = {
        (name, start + hours * HOUR)
        for name, start in next_day_starts
        for hours in range(24)
    }
    assert set(original) == {
        (name, hour) for name, hour in forecast_keys if hour >= MIDNIGHT
    }
    for (name, hour), row in original.items():
        assert row.yesterday == pytest.approx(means.get((name, hour - DAY)))
        assert row.actual == pytest.approx(means.get((name, hour)))
        assert hour >= at(48) or row.forecast == pytest.approx(
            perturbed[name, hour].forecast
        )
    assert error_ratio(original.values(), "forecast", "yesterday") < 0.95


def test_imputation_ignores_held_out_readings_of_target_station(spark, rows, means):
    original, perturbed = (
        index_by_hour(
            imputation.impute_from_neighbours(
                create_stored_df(spark, variant), MIDNIGHT
            )
        )
        for variant in (rows, add_temperature_offset(rows, 5, MIDNIGHT, only="S5"))
    )
    baseline_keys = {key: (key[0], by_hand.local_hour(key[1])) for key in means}
    baselines = by_hand.means(
        (baseline_keys[key], mean) for key, mean in means.items() if key[1] < MIDNIGHT
    )
    assert set(original) == {
        key for key in means if key[1] >= MIDNIGHT and baseline_keys[key] in baselines
    }
    for key, row in original.items():
        assert (row.actual, row.baseline) == pytest.approx(
            (means[key], baselines[baseline_keys[key]])
        )
        assert row.station_id != "S5" or row.estimate == pytest.approx(
            perturbed[key].estimate
        )
    assert error_ratio(original.values(), "estimate", "baseline") < 0.5


def test_gap_filling_approximates_held_out_hours(spark, rows, means):
    gaps = {
        "S5": (at(-50), at(-10)),
        "S10": (at(10), at(13)),
        "S0": (at(-200), at(-120)),
    }

    def is_held_out(name, time):
        return (
            name in gaps and time is not None and gaps[name][0] <= time < gaps[name][1]
        )

    input_rows = [
        row for row in rows if not is_held_out(row["station_id"], row["timestamp"])
    ]
    input_rows += [
        record("nowhere", at(hour), latitude=None) for hour in (-21, -30, -31)
    ]
    input_rows += [record("S3", at(LAST_HOUR + 71)), record("S4", at(LAST_HOUR + 30))]
    input_rows += [record("S4", at(LAST_HOUR + 31))]
    filled = index_by_hour(gap_filled_hours(create_stored_df(spark, input_rows)))
    observed = {
        key: row.temperature for key, row in filled.items() if row.source == "observed"
    }
    assert observed == pytest.approx(by_hand.hourly_means(input_rows))
    assert set(filled) == set(observed) | {
        (name, start + step * HOUR)
        for name, hours in by_hand.group_by_key(sorted(observed)).items()
        for start, end in zip(hours, hours[1:])
        if end - start <= 73 * HOUR
        # Skip gaps next to an isolated first or last mean, or ending after the network has stopped.
        if end - start <= 2 * HOUR or hours[0] < start < end < hours[-1]
        if end < at(LAST_HOUR)
        for step in range((end - start) // HOUR)
    }
    held_out = [key for key in filled if is_held_out(*key) and key in means]
    assert {filled[key].source for key in held_out} == {"neighbours"}
    # Synthetic sensor noise alone accounts for an error of about 0.11 degrees.
    assert fmean(abs(filled[key].temperature - means[key]) for key in held_out) < 0.25
    no_neighbour_values = {
        (row.source, row.temperature)
        for key, row in filled.items()
        if key[0] == "nowhere"
    }
    assert no_neighbour_values == {("observed", 25), ("daily_cycle", 25), ("line", 25)}


def test_fault_scores_rank_biased_days_first_without_label_leakage(spark, rows):
    rng = random.Random(2)
    labels = [("unseen", FIRST_DAY, False)] * 2
    for name in SITES:
        for day in range(FIRST_HOUR // 24, LAST_HOUR // 24):
            faulty = rng.random() < 0.15
            labels.append((name, FIRST_DAY + day * DAY, faulty))
            if faulty:
                rows = add_temperature_offset(
                    rows, rng.choice([-4, 4]), at(24 * day + 6), at(24 * day + 18), name
                )
    flipped_labels = [
        (name, day, faulty != (day >= FIRST_DAY)) for name, day, faulty in labels
    ]

    def fit_and_score(label_rows):
        labels_df = table(
            spark,
            [(n, *row) for n, row in enumerate(label_rows)],
            schemas.FAULT_LABEL_SCHEMA,
        )
        results = collect_records(
            faults.score_labels(create_stored_df(spark, rows), labels_df, FIRST_DAY)
        )
        return sorted(results, key=lambda row: row.label_id)

    predictions = fit_and_score(labels)
    scores = [row.score for row in predictions]
    assert len(predictions) == sum(day >= FIRST_DAY for _, day, _ in labels)
    assert (
        area_under_curve(predictions) > 0.95 and 0 <= min(scores) and max(scores) <= 1
    )
    assert scores == pytest.approx(
        [row.score for row in fit_and_score(flipped_labels)], abs=1e-6
    )


def test_watchlist_covers_every_station_day_and_reports_main_symptom(
    spark, rows, means
):
    input_rows = [
        {**row, "temperature": 27.0} if row["station_id"] == "S3" else row
        for row in rows + [record("coded", at(hour), -999.0) for hour in range(5)]
    ]
    days = collect_records(
        faults.build_watchlist(create_stored_df(spark, input_rows), model=None)
    )
    observed_keys = {(name, (hour + 8 * HOUR).date()) for name, hour in means}
    keys = [(day.station_id, day.local_day) for day in days]
    assert sorted(keys) == sorted({*observed_keys, ("coded", FIRST_DAY)})
    symptoms = by_hand.group_by_key((day.station_id, day.main_symptom) for day in days)
    assert set(symptoms["S3"]) == {"hours_frozen"} and symptoms["coded"] == [
        "error_codes"
    ]


def test_trained_watchlist_ranks_unlabelled_faults_first(spark, rows, tmp_path):
    rng, labels = random.Random(4), []
    injected_faults = {("S6", 0), ("S9", 1), ("S15", 2)}
    for name in SITES:
        for day in range(FIRST_HOUR // 24, LAST_HOUR // 24):
            faulty = rng.random() < 0.15 if day < 0 else (name, day) in injected_faults
            if day < 0:
                local_day = FIRST_DAY + day * DAY
                labels.append(
                    {"station_id": name, "local_day": local_day, "faulty": faulty}
                )
            if faulty:
                rows = add_temperature_offset(
                    rows, rng.choice([-4, 4]), at(24 * day + 6), at(24 * day + 18), name
                )
    write_dataset(tmp_path, stored_readings=with_ids(rows), fault_labels=labels)
    days = collect_records(learning.sensor_fault_watchlist(spark, tmp_path))
    unlabelled = sorted(
        (d for d in days if d.local_day >= FIRST_DAY), key=lambda d: -d.score
    )
    assert {
        (d.station_id, (d.local_day - FIRST_DAY).days) for d in unlabelled[:3]
    } == injected_faults


def test_weather_patterns_match_leading_singular_vectors(spark, rows, means):
    names, hours = (sorted(set(axis)) for axis in zip(*means))
    means_by_hour_of_day = by_hand.group_by_key(
        ((name, hour.hour), mean) for (name, hour), mean in means.items()
    )
    anomalies = np.zeros((len(names), len(hours)))
    for (name, hour), mean in means.items():
        anomalies[names.index(name), hours.index(hour)] = mean - fmean(
            means_by_hour_of_day[name, hour.hour]
        )
    results = sorted(collect_rows(weather_patterns(create_stored_df(spark, rows))))
    assert [row[:2] for row in results] == [
        (n, name) for n in (1, 2, 3) for name in names
    ]
    loadings, explained = np.array([row[2:] for row in results]).T.reshape(2, 3, -1)
    assert loadings @ loadings.T == pytest.approx(np.eye(3), abs=1e-9)
    variances = explained[:, 0] * (anomalies**2).sum()
    assert variances == pytest.approx(((loadings @ anomalies) ** 2).sum(axis=1))
    assert variances == pytest.approx(np.linalg.svd(anomalies).S[:3] ** 2, rel=0.002)


def test_diurnal_model_matches_least_squares_fit(spark, awkward_dir, awkward_tables):
    hourly = by_hand.hourly_means(awkward_tables["stored_readings"])
    series = by_hand.group_by_key(
        (name, (by_hand.local_hour(hour) + 0.5, mean))
        for (name, hour), mean in hourly.items()
    )
    expected = []
    for name, points in series.items():
        hours, values = np.array(points).T
        if len(set(hours)) >= 12:
            angles = hours * math.pi / 12
            design = np.column_stack(
                [np.ones_like(angles), np.cos(angles), np.sin(angles)]
            )
            level, a, b = fit = np.linalg.lstsq(design, values)[0].tolist()
            peak = (
                math.atan2(b, a) * 12 / math.pi % 24
                if math.hypot(a, b) >= 1e-6
                else None
            )
            rmse = math.sqrt(fmean((design @ fit - values) ** 2))
            expected.append((name, len(points), level, math.hypot(a, b), peak, rmse))
    assert_rows(
        learning.diurnal_model_fit(spark, str(awkward_dir)), expected, tolerance=1e-7
    )


def test_station_levels_match_sql_when_hours_exceed_task_station_limit(
    spark, awkward_dir
):
    levels_df = cycles.station_levels(
        Dataset(spark, awkward_dir).stored(), task_stations=3
    )
    assert_matches_sql(levels_df, "station_levels", awkward_dir)


def k_means_cost(points, rng):
    centroids = points[rng.sample(range(len(points)), 4)]
    for _ in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_clustering_cost_is_close_to_best_of_ten_k_means_runs(spark):
    rng, profiles = random.Random(4), {}
    for i in range(300):
        level, amplitude = rng.choice([18, 26, 27, 28, 29]), rng.uniform(1, 5)
        temps = [
            level + amplitude * math.sin(hour / 4) + rng.gauss(0, 0.5)
            for hour in range(24)
        ]
        profiles[f"S{i}"] = np.array(temps)
    rows = [
        record(name, at(h), temps[h])
        for name, temps in profiles.items()
        for h in range(24)
    ]
    rows += [
        record("lacks an hour", at(hour), 25.0 if hour else math.nan)
        for hour in range(24)
    ]

    results = collect_records(clusters.climate_clusters(create_stored_df(spark, rows)))
    members = by_hand.group_by_key((row.cluster_id, row.station_id) for row in results)
    assert len(members) == 4 and sorted(row.station_id for row in results) == sorted(
        profiles
    )
    for row in results:
        profile = profiles[row.station_id]
        cluster_profiles = [profiles[name] for name in members[row.cluster_id]]
        assert row.cluster_id == min(members[row.cluster_id])
        assert row.profile_mean == pytest.approx(profile.mean())
        assert row.distance == pytest.approx(
            math.dist(profile, np.mean(cluster_profiles, axis=0))
        )
    best_cost = min(
        k_means_cost(np.array(list(profiles.values())), rng) for _ in range(10)
    )
    assert sum(row.distance**2 for row in results) <= 1.1 * best_cost


def test_identical_profiles_share_a_cluster(spark):
    levels = {"A": 20.0, "B": 20.0, "C": 20.0, "D": 30.0, "E": 30.0}
    rows = [
        record(name, at(hour), level)
        for name, level in levels.items()
        for hour in range(24)
    ]
    expected = [
        (name, level, "A" if level == 20 else "D", 0.0)
        for name, level in levels.items()
    ]
    assert_rows(clusters.climate_clusters(create_stored_df(spark, rows)), expected)


def test_level_shifts_are_attributed_to_correct_stations(spark, rows):
    injected_shifts = {"S5": (at(-100), 2.0), "S6": (at(-110), -1.5)}
    for name, (start, degrees) in injected_shifts.items():
        rows = add_temperature_offset(rows, degrees, start, only=name)
    # Neither network-wide warming nor a single faulty day counts as a level shift.
    rows = add_temperature_offset(
        add_temperature_offset(rows, 3, at(-72)), 4, at(-144), at(-120), only="S9"
    )
    detected_shifts = collect_records(
        homogenisation.level_shifts(create_stored_df(spark, rows))
    )
    assert sorted(row.station_id for row in detected_shifts) == sorted(injected_shifts)
    for row in detected_shifts:
        start, degrees = injected_shifts[row.station_id]
        assert abs(row.shifted_at - start) <= 2 * HOUR
        assert row.shift == pytest.approx(degrees, abs=0.2)


def test_detects_time_and_size_of_two_level_shifts_at_one_station(spark, rows):
    injected_shifts = [(at(-155), 1.5), (at(-13), 4.0)]
    for start, degrees in injected_shifts:
        rows = add_temperature_offset(rows, degrees, start, only="S5")
    detected_shifts = sorted(
        collect_rows(homogenisation.level_shifts(create_stored_df(spark, rows)))
    )
    assert [name for name, *_ in detected_shifts] == ["S5", "S5"]
    for (_, shifted_at, shift, _), (start, degrees) in zip(
        detected_shifts, injected_shifts
    ):
        assert abs(shifted_at - start) <= 2 * HOUR
        assert shift == pytest.approx(degrees, abs=0.3)


def test_homogenisation_adjusts_history_to_latest_level(spark, rows, means):
    shifted_df = create_stored_df(
        spark, add_temperature_offset(rows, 2, at(-100), only="S5")
    )
    results = index_by_hour(homogenisation.homogenise(shifted_df))
    assert set(results) == set(means)
    s5_rows = {key: row for key, row in results.items() if row.station_id == "S5"}
    assert (
        fmean(
            abs(row.adjusted_temperature - 2 - means[key])
            for key, row in s5_rows.items()
        )
        < 0.1
    )
    assert {row.segment for row in s5_rows.values()} == {1, 2}
    assert {
        (r.adjustment, r.segment) for key, r in results.items() if key not in s5_rows
    } == {(0, 1)}


def test_krige_day_matches_direct_ordinary_kriging_solution():
    rng = np.random.default_rng(6)
    model = kriging.Variogram(nugget=0.3, sill=2.0, range_km=9.0)
    positions = rng.uniform(-8, 8, (5, 3))
    station_counts = np.array([1.0, 1, 4, 1, 2])
    distances = np.linalg.norm(positions, axis=1)
    means = np.where(rng.random((5, 24)) < 0.6, np.nan, rng.normal(28, 2, (5, 24)))
    means[:, 3] = np.nan

    expected = []
    for hour in range(24):
        if len(observed := np.flatnonzero(~np.isnan(means[:, hour]))):
            pair_distances = np.linalg.norm(
                positions[observed, None] - positions[observed], axis=2
            )
            covariances = model.covariance(pair_distances) + np.diag(
                model.nugget / station_counts[observed]
            )
            system = np.pad(covariances, (0, 1), constant_values=1)
            system[-1, -1] = 0
            rhs = np.append(model.covariance(distances[observed]), 1)
            solution = np.linalg.solve(system, rhs)
            stddev = math.sqrt(model.nugget + model.sill - solution @ rhs)
            expected.append(
                (hour, len(observed), solution[:-1] @ means[observed, hour], stddev)
            )
    actual = kriging.krige_day(model, positions, distances, station_counts, means)
    np.testing.assert_allclose(np.column_stack(actual), expected)


def test_kriged_map_recovers_smooth_field_with_higher_uncertainty_far_from_stations(
    spark,
):
    def true_temperature(latitude, longitude):
        return 28 + 2 * math.sin(12 * latitude) + 2 * math.cos(9 * longitude)

    rng = random.Random(8)
    sites = [(rng.uniform(1, 1.4), rng.uniform(100, 100.4)) for _ in range(120)]
    rows = [
        record(
            f"S{n}",
            at(hour),
            true_temperature(lat, lon) + hour,
            latitude=lat,
            longitude=lon,
        )
        for n, (lat, lon) in enumerate(sites)
        for hour in (-1, 0)
    ]
    rows += [record("nowhere", at(0), 55.0, latitude=None), record("S1", at(0), -999.0)]
    uncertainty_inside = []
    uncertainty_outside = []
    errors = []
    for point in collect_records(kriging.kriged_map(create_stored_df(spark, rows))):
        lat, lon = point.grid_y / 20, point.grid_x / 20
        if 1 < lat < 1.4 and 100 < lon < 100.4:
            expected = true_temperature(lat, lon) + (point.hour_start - MIDNIGHT) / HOUR
            errors.append(abs(point.temperature - expected))
            uncertainty_inside.append(point.uncertainty)
        else:
            uncertainty_outside.append(point.uncertainty)
    assert len(errors) == 2 * 7 * 7 and fmean(errors) < 0.15
    assert 0 < fmean(uncertainty_inside) < 0.7 * fmean(uncertainty_outside)


def test_cross_validation_leaves_one_location_out(spark, rows, means):
    def estimate_idw(name, hour):
        distances = {
            other: by_hand.distance_km(SITES[name], SITES[other]) for other in SITES
        }
        neighbours = [
            other
            for other, km in distances.items()
            if 0 < km <= 15 and (other, hour) in means
        ]
        return fmean(
            [means[n, hour] for n in neighbours],
            [distances[n] ** -2 for n in neighbours],
        )

    errors = by_hand.group_by_key(
        ((hour + 8 * HOUR).date(), abs(estimate_idw(name, hour) - mean))
        for (name, hour), mean in means.items()
        if name in SITES
    )
    days = collect_records(kriging.cross_validation(create_stored_df(spark, rows)))
    assert sorted(day.local_day for day in days) == sorted(errors)
    for day in days:
        assert day.patch_hours == len(errors[day.local_day])
        assert day.inverse_distance_error == pytest.approx(fmean(errors[day.local_day]))
        # Station levels are random, so any estimate from other stations has irreducible error.
        assert 0.5 < day.mean_error <= day.inverse_distance_error
        assert abs(day.bias) < 0.2 and day.covered > 0.9


def test_variogram_is_half_mean_squared_difference_per_lag_bin(spark, rows, means):
    semivariances = by_hand.group_by_key(
        (
            int(by_hand.distance_km(SITES[name], SITES[other]) / kriging.LAG_BIN_KM),
            (mean - means[other, hour]) ** 2 / 2,
        )
        for (name, hour), mean in means.items()
        for other in SITES
        if name in SITES and name < other and (other, hour) in means
    )
    report_df = kriging.variogram_report(create_stored_df(spark, rows))
    expected = [
        (lag_bin, len(values), fmean(values))
        for lag_bin, values in semivariances.items()
    ]
    assert_rows(report_df.select("lag_bin", "pair_hours", "semivariance"), expected)
    fitted = [
        value
        for _, value in sorted(collect_rows(report_df.select("lag_bin", "fitted")))
    ]
    assert fitted == sorted(fitted)
