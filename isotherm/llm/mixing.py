"""Sampling a corpus to target shares of tokens, by iterative proportional fitting.

Tokens are totalled over all documents for each combination of levels, for example of source,
language and topic. Raking then scales one factor per level, a dimension at a time, until the
expected sample meets every target at once. A document's probability is the product of its levels'
factors, at most 1: no document is taken twice. Targets, totals and factors are tables, so a column
may have any number of levels. Sampling shuffles nothing while the factors can be broadcast.
"""

import logging
import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.documents import deterministic_uniform
from isotherm.operators.joins import join_lookup
from isotherm.sources.workspace import materialize, release

log = logging.getLogger(__name__)

# The level that stands for null and for every value that a target does not name.
OTHER_LEVELS = None

# So many combinations of levels are raked in memory. More are raked as a table, to the same result.
CELLS_IN_MEMORY = 2_000_000

# Shares by level, or a table with one row of `level` and `share` for each.
Shares = Mapping[Hashable, float] | DataFrame


@dataclass(frozen=True)
class Calibration:
    """By column a table of `level` and `factor`, and the largest miss as a share of the sample."""

    factors: dict[str, DataFrame]
    error: float


def compute_tempered_shares(
    docs: DataFrame, column: str, tokens: str, exponent: float
) -> DataFrame:
    """Every `level` with its `share`, in proportion to its tokens to the power `exponent`.

    1 keeps the corpus as it is and 0 makes all levels equal. Null is a level like any other, and
    a level without tokens gets no share.
    """
    totals = docs.groupBy(F.col(column).alias("level")).agg(
        F.sum(_token_weight(tokens)).alias("tokens")
    )
    totals = materialize(totals)
    weight = F.when(F.col("tokens") > 0, F.pow("tokens", F.lit(exponent))).otherwise(
        0.0
    )
    (total,) = totals.agg(F.sum(weight)).first()
    return totals.select("level", (weight / (total or 1.0)).alias("share"))


def calibrate(
    docs: DataFrame,
    targets: Mapping[str, Shares],
    tokens: str,
    fraction: float,
    tolerance: float = 1e-7,
) -> Calibration:
    """Rake to `targets`, the shares of each column's levels in a `fraction` of all `tokens`.

    Levels that a target leaves out get the share of `REST`, or nothing. A level that has fewer
    tokens than its target is taken whole, and the others of its column make up the difference.
    Null and negative token counts are 0. If the targets of different columns contradict each
    other, raking stops once it no longer moves, logs a warning and reports the miss as `error`.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    tables = [
        _shares_to_dataframe(docs, column, shares) for column, shares in targets.items()
    ]
    if not tables or not all(table.filter("share < 0").isEmpty() for table in tables):
        raise ValueError("give targets for at least one column, and no negative share")

    keys = [f"level_{axis}" for axis in range(len(targets))]
    cells = docs.groupBy(
        *(F.col(column).alias(key) for column, key in zip(targets, keys))
    )
    cells = cells.agg(F.sum(_token_weight(tokens)).alias("supply"))
    for key, table in zip(keys, tables):
        cells = _join_level_values(cells, key, table, "share")
    cells = materialize(cells.groupBy(*keys).agg(F.sum("supply").alias("supply")))
    goals = {key: _compute_capped_targets(cells, key, fraction) for key in keys}
    rake = _rake_in_memory if cells.count() <= CELLS_IN_MEMORY else _rake_distributed
    raked, error = rake(cells, goals, tolerance)
    if error > math.sqrt(tolerance):
        log.warning(
            "the targets contradict each other: one is missed by %.2f%%", 100 * error
        )

    factors = {}
    for column, table, found in zip(targets, tables, raked):
        levels = found.unionByName(table.select("level", F.lit(0.0).alias("factor")))
        factors[column] = materialize(
            levels.groupBy("level").agg(F.max("factor").alias("factor"))
        )
    release(cells, *goals.values())
    return Calibration(factors, error)


def with_selection(
    docs: DataFrame, calibration: Calibration, seed: int = 0
) -> DataFrame:
    """Add `probability` and `selected`. Rows with the same `doc_id`, or none, draw the same lot."""
    keys = {f"level_{axis}": column for axis, column in enumerate(calibration.factors)}
    rows = docs.select(
        F.struct("*").alias("doc"), *(F.col(c).alias(k) for k, c in keys.items())
    )
    for key, column in keys.items():
        rows = _join_level_values(rows, key, calibration.factors[column], "factor")
    probability = F.least(F.lit(1.0), math.prod(F.col(key)["factor"] for key in keys))
    rows = rows.select(F.col("doc").withField("probability", probability).alias("doc"))
    selected = deterministic_uniform("doc_id", seed=seed) < F.col("probability")
    return rows.select("doc.*").withColumn("selected", selected)


def _token_weight(tokens: str) -> Column:
    return F.greatest(F.col(tokens).cast("long"), F.lit(0))


def _shares_to_dataframe(docs: DataFrame, column: str, shares: Shares) -> DataFrame:
    if isinstance(shares, DataFrame):
        return shares.select("level", F.col("share").cast("double"))
    schema = f"level {docs.select(column).dtypes[0][1]}, share DOUBLE"
    rows = [(level, float(share)) for level, share in shares.items()]
    return docs.sparkSession.createDataFrame(rows, schema)


def _join_level_values(
    rows: DataFrame, key: str, table: DataFrame, value: str
) -> DataFrame:
    """Turn `key` into a struct of its `level` and `value` in `table`, or else those of `REST`.

    Unlike a null level, such a struct equals itself in a join.
    """
    (rest,) = table.filter(F.col("level").isNull()).select(value).first() or (0.0,)
    named = table.filter(F.col("level").isNotNull()).withColumn(key, F.col("level"))
    entry = F.struct("level", F.coalesce(value, F.lit(rest)).alias(value))
    return (
        join_lookup(rows, named, [key], "left")
        .withColumn(key, entry)
        .drop("level", value)
    )


def _compute_capped_targets(cells: DataFrame, key: str, fraction: float) -> DataFrame:
    """The `goal` of tokens to take of each level: by its share, but never more than it has."""
    levels = materialize(cells.groupBy(key).agg(F.sum("supply").alias("supply")))
    share = F.col(key)["share"]
    supply = F.col("supply")
    # What the scarce levels cannot give raises the rate of the others, until no more run short.
    rate = 0.0
    while True:
        whole = supply <= rate * share
        sums = supply, F.when(whole, supply), F.when(~whole, share)
        total, taken, others = levels.agg(
            *(F.zeroifnull(F.sum(part)) for part in sums)
        ).first()
        if not others or (raised := (fraction * total - taken) / others) <= rate:
            break
        rate = raised
    goals = materialize(levels.select(key, F.least(rate * share, supply).alias("goal")))
    release(levels)
    return goals


def _factor_limit(dimensions: int) -> float:
    """Contradictory targets push factors apart without end; this keeps their product finite."""
    return 10 ** (100 / dimensions)


def _rake_distributed(
    cells: DataFrame, goals: dict[str, DataFrame], tolerance: float
) -> tuple[list[DataFrame], float]:
    """The sweeps of `_rake` as aggregates and joins. Each cell carries its levels' factors."""
    budget = max(
        1.0, *(goal.agg(F.sum("goal")).first()[0] or 0 for goal in goals.values())
    )
    limit = _factor_limit(len(goals))
    names = {key: f"{key}_factor" for key in goals}
    sample = F.col("supply") * F.least(
        F.lit(1.0), math.prod(map(F.col, names.values()))
    )
    goal, reached = F.col("goal"), F.col("reached")
    scaled = F.col("factor") * F.when(reached > 0, goal / reached).otherwise(1.0)
    clipped = F.least(F.greatest(scaled, F.lit(1 / limit)), F.lit(limit))

    def margin(state: DataFrame, key: str) -> DataFrame:
        totals = F.sum(sample).alias("reached"), F.max(names[key]).alias("factor")
        return state.groupBy(key).agg(*totals).join(goals[key], key)

    state = materialize(cells.withColumns(dict.fromkeys(names.values(), F.lit(1.0))))
    moved = math.inf
    while moved > tolerance * budget:
        swept = state.withColumn("before", sample)
        for key, name in names.items():
            factor = F.when(goal > 0, clipped).otherwise(0.0).alias(name)
            factors = materialize(margin(swept, key).select(key, factor))
            swept = materialize(join_lookup(swept.drop(name), factors, [key]))
            release(state, factors)
            state = swept
        moved = state.agg(F.sum(F.abs(sample - F.col("before")))).first()[0] or 0
    margins = {key: margin(state, key) for key in goals}
    miss = max(
        m.agg(F.max(F.abs(reached - goal))).first()[0] or 0 for m in margins.values()
    )
    return [
        m.select(f"{key}.level", "factor") for key, m in margins.items()
    ], miss / budget


def _rake_in_memory(
    cells: DataFrame, goals: dict[str, DataFrame], tolerance: float
) -> tuple[list[DataFrame], float]:
    """`_rake` on the collected cells, which spares several jobs for every sweep."""
    held = cells.select(
        *(F.col(key)["level"].alias(key) for key in goals), "supply"
    ).toArrow()
    held = held.sort_by([(key, "ascending") for key in goals])
    wanted = [goal.select(f"{key}.level", "goal") for key, goal in goals.items()]
    wanted = [goal.toArrow().sort_by("level") for goal in wanted]
    levels = [
        pc.index_in(held[key], goal["level"].combine_chunks()).to_numpy()
        for key, goal in zip(goals, wanted)
    ]
    amounts = [goal["goal"].to_numpy() for goal in wanted]
    factors, error = _rake(levels, held["supply"].to_numpy(), amounts, tolerance)
    tables = (
        pa.table({"level": goal["level"], "factor": f})
        for goal, f in zip(wanted, factors)
    )
    return [cells.sparkSession.createDataFrame(table) for table in tables], error


def _rake(
    levels: list[np.ndarray],
    supply: np.ndarray,
    goals: list[np.ndarray],
    tolerance: float,
) -> tuple[list[np.ndarray], float]:
    """Factors of every dimension, scaled in turn until a sweep leaves the sample as it was."""
    factors = [np.ones(len(goal)) for goal in goals]
    budget = max(1.0, *(goal.sum() for goal in goals))
    limit = _factor_limit(len(goals))

    def sample() -> np.ndarray:
        return supply * np.minimum(
            1, math.prod(f[level] for f, level in zip(factors, levels))
        )

    before, moved = sample(), math.inf
    while moved > tolerance * budget:
        for factor, level, goal in zip(factors, levels, goals):
            reached = np.bincount(level, sample(), len(goal))
            factor *= np.divide(
                goal, reached, out=(goal > 0).astype(float), where=reached > 0
            )
            np.clip(factor, 1 / limit, limit, out=factor, where=goal > 0)
        after = sample()
        before, moved = after, np.abs(after - before).sum()
    misses = (
        np.bincount(level, before, len(goal)) - goal
        for level, goal in zip(levels, goals)
    )
    return factors, float(max(np.abs(miss).max(initial=0) for miss in misses) / budget)
