"""Window functions for keys whose rows are too many for one task.

`Window.partitionBy(key)` sends all rows of a key to a single task, and one station, feed or topic
partition can hold a third of a table. A `Series` cuts each key into blocks along its order:

1. an ordinary window runs inside every block;
2. each block is summed up in one row, and a window over those rows tells each block what lies
   before and after it;
3. the two are combined, which gives exactly what the unsplit window would.

The rows are shuffled once. A task sees one block of a key, or one row for each of its blocks.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions import clock
from isotherm.functions.evaluation import evaluate_once

BLOCK_COLUMN = "series_block"

# A station has one reading per instant at most, so hours of them fit a task. Polls and messages of
# one key have no such limit and are cut finer.
READING_SPAN = 6 * clock.MICROS_PER_HOUR
EVENT_SPAN = 15 * clock.MICROS_PER_MINUTE

# A span counts as crowded if this many of the events drawn as possible cuts fall into it.
_DRAWS, _DRAWS_WHEN_CROWDED = 512, 8


@dataclass(frozen=True)
class WindowLookup:
    """A window function taken apart into the three steps above."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Series:
    """Rows grouped `by` some columns and strictly ordered by others, none of them null.

    `block` is an integer that never decreases along the order.
    """

    by: Sequence[str]
    order: Sequence[str]
    block: Column

    def previous(self, *columns: str) -> WindowLookup:
        """A struct of these columns from the row before; null for the first row."""
        return self._neighbour(columns, F.lag, F.max_by)

    def following(self, *columns: str) -> WindowLookup:
        """A struct of these columns from the row after; null for the last row."""
        return self._neighbour(columns, F.lead, F.min_by)

    def earlier_max(self, value: Column) -> WindowLookup:
        """The greatest value among all earlier rows."""
        return self._running(F.max, value, F.greatest)

    def later_min(self, value: Column) -> WindowLookup:
        """The least value among all later rows."""
        return self._running(F.min, value, F.least, backwards=True)

    def earlier_sum(self, value: Column) -> WindowLookup:
        """The sum over all earlier rows; 0 for the first row."""
        return self._running(
            F.sum, value, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def total(self, value: Column) -> WindowLookup:
        """The sum over all rows of the key."""
        whole = (Window.unboundedPreceding, Window.unboundedFollowing)
        return WindowLookup(
            inside=lambda window: F.lit(None),
            summary=F.sum(value),
            across=lambda summary, window: F.sum(summary).over(
                window.rowsBetween(*whole)
            ),
            combine=lambda inside, across: across,
        )

    def annotate(self, rows: DataFrame, **lookups: WindowLookup) -> DataFrame:
        """Add a column per lookup, and `BLOCK`. Rows that have `BLOCK` are not shuffled again."""
        cell = [*self.by, BLOCK_COLUMN]
        if BLOCK_COLUMN not in rows.columns:
            # A block that cannot be null draws no filter onto just one side of the join below,
            # so both sides read the same shuffle.
            rows = rows.withColumn(
                BLOCK_COLUMN, F.coalesce(self.block, F.lit(0))
            ).repartition(*cell)

        def window(
            keys: Sequence[str], order: Sequence[str], lookup: WindowLookup
        ) -> WindowSpec:
            direction = F.desc if lookup.backwards else F.asc
            return Window.partitionBy(*keys).orderBy(*map(direction, order))

        inside = {}
        summaries = []
        across = []
        combined = {}
        for name, lookup in lookups.items():
            inside[name] = lookup.inside(window(cell, self.order, lookup))
            summaries.append(lookup.summary.alias(name))
            beyond = lookup.across(F.col(name), window(self.by, [BLOCK_COLUMN], lookup))
            across.append(beyond.alias(f"{name}_across"))
            combined[name] = lookup.combine(F.col(name), F.col(f"{name}_across"))
        surroundings = rows.groupBy(cell).agg(*summaries).select(*cell, *across)
        # The summaries grow with the rows, which are sorted for a merge join already.
        joined = rows.withColumns(inside).join(surroundings.hint("merge"), cell)
        return joined.withColumns(combined).drop(
            *(f"{name}_across" for name in lookups)
        )

    def run_starts(self, rows: DataFrame, value: str, weight: Column) -> DataFrame:
        """The rows at which `value` changes, the first of each key included.

        `offset` is the weight of the key's earlier rows and `total` that of all its rows, so the
        weight of a run is the difference between two offsets.
        """
        marked = self.annotate(
            rows,
            before=self.previous(value),
            offset=self.earlier_sum(weight),
            total=self.total(weight),
        )
        before = F.col("before")
        return marked.filter(
            before.isNull() | ~before[value].eqNullSafe(F.col(value))
        ).drop("before", BLOCK_COLUMN)

    def _neighbour(
        self, columns: Sequence[str], shift: Callable, edge: Callable
    ) -> WindowLookup:
        rank = F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        return WindowLookup(
            inside=lambda window: shift(F.struct(*columns)).over(window),
            summary=F.struct(*(edge(name, rank).alias(name) for name in columns)),
            across=lambda summary, window: shift(summary).over(window),
            combine=F.coalesce,
        )

    @staticmethod
    def _running(
        aggregate: Callable, value: Column, combine: Callable, backwards: bool = False
    ) -> WindowLookup:
        return WindowLookup(
            inside=lambda window: aggregate(value).over(_preceding_rows(window)),
            summary=aggregate(value),
            across=lambda summary, window: aggregate(summary).over(
                _preceding_rows(window)
            ),
            combine=combine,
            backwards=backwards,
        )


def reading_series(*also_by: str) -> Series:
    """Each station's readings in time order."""
    return Series(
        ["station_id", *also_by],
        ["timestamp"],
        clock.period_number("timestamp", READING_SPAN),
    )


def poll_series(by: str, polls: DataFrame) -> Series:
    """The polls of each feed or station, in the order in which they were made."""
    return event_series(by, "polled_at", "poll_id", polls)


def event_series(by: str, time: str, number: str, events: DataFrame) -> Series:
    """Each key's events in order of `time`, and within an instant by the integer `number`.

    A burst, or a crowd of copies, may put a large share of all events into one span. Such a span is
    cut further at some of its own `events`, of which only those two columns are read. Where the
    cuts fall has no effect on results.
    """
    span = clock.period_number(time, EVENT_SPAN)
    place = F.array(F.unix_micros(time), number)
    drawn = (
        events.orderBy(F.xxhash64(time, number))
        .limit(_DRAWS)
        .select(span, place)
        .collect()
    )
    crowded = [
        at
        for at, n in Counter(at for at, _ in drawn).items()
        if n >= _DRAWS_WHEN_CROWDED
    ]
    if not crowded:
        return Series([by], [time, number], span)
    # One literal is planned much faster than hundreds.
    listed = F.lit(json.dumps([cut for at, cut in drawn if at in crowded]))
    cuts = F.from_json(listed, "ARRAY<ARRAY<BIGINT>>")
    passed = evaluate_once(
        place, lambda own: F.size(F.filter(cuts, lambda cut: cut <= own))
    )
    piece = F.when(span.isin(crowded), passed).otherwise(0)
    return Series([by], [time, number], span * (_DRAWS + 1) + piece)
