"""Replay recorded polls or messages into a streaming job, one batch at a time."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import floor_div
from isotherm.session import task_count
from isotherm.sources.parts import PartFolder, empty_dataframe

# Approximate limit on the rows that one batch adds to each partition of a job's state. Longer
# histories are split into more batches.
ROWS_PER_TASK = 1_000_000


class Replay:
    """Stages all rows in a folder once, then commits them batch by batch."""

    def __init__(self, df: DataFrame, folder: PartFolder, batch_col: Column):
        self.folder = folder
        self._drafts = folder.stage_by(df, batch_col)

    def waiting(self) -> list[str]:
        """Return the labels of non-empty, uncommitted batches in lexicographic order."""
        return sorted(self._drafts)

    def deliver(self, label: object) -> None:
        """Commit one batch. A label with no rows produces an empty file."""
        part_name = f"delivery-{label}"
        if str(label) in self._drafts:
            self.folder.commit(self._drafts.pop(str(label)), part_name)
        else:
            self.folder.append(
                empty_dataframe(self.folder.spark, self.folder.schema), part_name
            )

    def stream(self) -> DataFrame:
        """Return a stream that never splits a batch, since files within a batch are unordered."""
        return self.folder.stream(batch_bytes=None)


@dataclass(frozen=True)
class TimeSpans:
    """`count` equal intervals from `start`, in microseconds, for batching history in time order."""

    start: int
    length: int
    count: int

    @classmethod
    def over(cls, timestamp_dfs: Sequence[DataFrame], at_least: int) -> "TimeSpans":
        """Build intervals covering all timestamps in the given single-column DataFrames."""
        union_df = reduce(DataFrame.union, timestamp_dfs).toDF("time")
        micros = F.unix_micros("time")
        total, min_ts, max_ts = union_df.agg(
            F.count("*"), F.min(micros), F.max(micros)
        ).first()
        if not total:
            return cls(0, 1, at_least)
        count = max(
            at_least,
            math.ceil(total / ROWS_PER_TASK / task_count(union_df.sparkSession)),
        )
        return cls(min_ts, (max_ts - min_ts) // count + 1, count)

    def number(self, time_col: str) -> Column:
        """Return the zero-based index of the interval containing `time_col`."""
        return floor_div(F.unix_micros(time_col) - self.start, self.length)
