"""Detect days on which a sensor was faulty, using a classifier trained on labelled examples.

`score_labels` runs the backtest. In production, `train` fits a model that can be saved like any
Spark ML model, and `build_watchlist` applies it to all station days, labelled or not.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.analytics.neighbours import NEIGHBOUR_RADIUS_KM, snap_positions_to_patches
from isotherm.functions import clock
from isotherm.operators import proximity
from isotherm.operators.medians import neighbour_medians
from isotherm.operators.readings import is_error_code, hourly_means, keyed, with_anomaly
from isotherm.sources.workspace import materialize

# The feature columns returned by `compute_symptoms`, in model coefficient order.
SYMPTOMS = (
    "mean_residual",
    "warmest_residual",
    "coldest_residual",
    "residual_spread",
    "hours_off",
    "roughness",
    "hours_frozen",
    "error_codes",
)

_STATION_DAY_KEY = ["station_id", "local_day"]


def compute_symptoms(
    stored: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Compute bias, noise, stuck-value and error-code features per station day; 0 means healthy.

    Bias and noise are based on the residual (the station's anomaly minus its neighbours' median
    anomaly), so that shared weather is not mistaken for a fault.
    """
    hourly_df = materialize(with_anomaly(hourly_means(stored)))
    stations_df = snap_positions_to_patches(stored)
    neighbour_medians_df = neighbour_medians(
        hourly_df.join(stations_df, "station_id"),
        proximity.build_site_links(stations_df, radius_km),
        "hour",
        "anomaly",
    ).select("station_id", "hour", "neighbour_median")

    residual = F.col("residual")
    station_day_window = Window.partitionBy(_STATION_DAY_KEY).orderBy("hour")
    symptoms_df = (
        hourly_df.join(neighbour_medians_df, ["station_id", "hour"], "left")
        .withColumn("local_day", F.date_from_unix_date(clock.day_number("hour")))
        .withColumn("residual", F.col("anomaly") - F.zeroifnull("neighbour_median"))
        .withColumn("jolt", F.abs(residual - F.lag(residual).over(station_day_window)))
        .withColumn(
            "frozen",
            F.abs(F.col("mean") - F.lag("mean").over(station_day_window)) < 1e-6,
        )
        .groupBy(_STATION_DAY_KEY)
        .agg(
            F.avg(F.abs(residual)).alias("mean_residual"),
            F.greatest(F.max(residual), F.lit(0)).alias("warmest_residual"),
            F.greatest(F.max(-residual), F.lit(0)).alias("coldest_residual"),
            F.stddev_pop(residual).alias("residual_spread"),
            F.sum(F.greatest(F.least(F.abs(residual) - 2, F.lit(1)), F.lit(0))).alias(
                "hours_off"
            ),
            F.avg("jolt").alias("roughness"),
            F.greatest(F.count_if("frozen") - 2, F.lit(0)).alias("hours_frozen"),
        )
    )
    error_counts_df = (
        stored.filter(keyed() & is_error_code())
        .groupBy("station_id", clock.local_day("timestamp").alias("local_day"))
        .agg(F.count_distinct("timestamp").alias("error_codes"))
    )
    return symptoms_df.join(error_counts_df, _STATION_DAY_KEY, "full").fillna(0)


def train(stored: DataFrame, labels: DataFrame) -> LogisticRegressionModel | None:
    """Fit a fault classifier, or return None if the labels do not contain both classes."""
    return _fit(_build_training_examples(compute_symptoms(stored), labels))


def build_watchlist(
    stored: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return each station day's fault `score` and its top contributing feature, `main_symptom`.

    `main_symptom` is null if no feature raises the score. Without a model, the score is a heuristic
    that increases with symptom severity.
    """
    return _score_and_explain(compute_symptoms(stored), model)


def train_and_build_watchlist(stored: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a model and build its watchlist, computing the symptoms only once."""
    symptoms_df = materialize(compute_symptoms(stored))
    return _score_and_explain(
        symptoms_df, _fit(_build_training_examples(symptoms_df, labels))
    )


def score_labels(stored: DataFrame, labels: DataFrame, first_day: date) -> DataFrame:
    """Train on labels before `first_day` and give each holdout label a `score` between 0 and 1."""
    examples_df = _build_training_examples(compute_symptoms(stored), labels)
    is_holdout = F.col("local_day") >= first_day
    scored_df = _score_days(
        examples_df.filter(is_holdout), _fit(examples_df.filter(~is_holdout))
    )
    return scored_df.select("label_id", *_STATION_DAY_KEY, "faulty", "score")


def _build_training_examples(symptoms_df: DataFrame, labels: DataFrame) -> DataFrame:
    return materialize(labels.join(symptoms_df, _STATION_DAY_KEY, "left"))


def _severity_columns() -> list[Column]:
    return [F.log1p(F.zeroifnull(name)) for name in SYMPTOMS]


def _with_features(symptoms_df: DataFrame) -> DataFrame:
    return symptoms_df.withColumn(
        "features", array_to_vector(F.array(*_severity_columns()))
    )


def _fit(examples_df: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression, whose unique optimum makes it independent of partitioning."""
    if examples_df.select("faulty").distinct().count() < 2:
        return None
    training_df = _with_features(examples_df).withColumn(
        "label", F.col("faulty").cast("double")
    )
    return LogisticRegression(regParam=0.02, tol=1e-9).fit(training_df)


def _score_days(
    symptoms_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return symptoms_df.withColumn(
            "score", 1 - F.exp(-sum(_severity_columns()) / len(SYMPTOMS))
        )
    predictions_df = model.transform(_with_features(symptoms_df))
    return predictions_df.withColumn("score", vector_to_array(F.col("probability"))[1])


def _score_and_explain(
    symptoms_df: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    weights = model.coefficients.toArray().tolist() if model else [1.0] * len(SYMPTOMS)
    contributions = (
        F.struct((weight * severity).alias("effect"), F.lit(name).alias("name"))
        for name, weight, severity in zip(
            SYMPTOMS, weights, _severity_columns(), strict=True
        )
    )
    top_contribution = F.greatest(*contributions)
    main_symptom = F.when(
        top_contribution["effect"] > 0, top_contribution["name"]
    ).alias("main_symptom")
    return _score_days(symptoms_df, model).select(
        *_STATION_DAY_KEY, "score", main_symptom
    )
