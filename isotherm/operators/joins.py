"""Joins in which one key may hold most rows of the large side.

Adaptive execution recognises a hot key by its compressed bytes, so it overlooks a crowd of copies,
and it leaves a join alone if the next step reuses its partitioning. These joins deal the rows of a
key out into *lanes* themselves.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from isotherm.operators.series import event_series
from isotherm.session import task_count
from isotherm.sources.workspace import materialize

# The largest lookup table that is sent to every executor, measured without compression.
BROADCAST_BYTES = 32 * 2**20

# A hot key gets one lane for this many rows.
ROWS_PER_LANE = 10_000

# `split_by_keys` marks keys in at most this many words, however many keys there are.
MARK_WORDS = 2**20


def lane(columns: Sequence[str], lanes: Column | int) -> Column:
    """A number below `lanes` that depends only on the columns, so a retried task repeats it."""
    return F.pmod(F.xxhash64(*columns), F.lit(lanes))


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The rows whose keys may be in `lookup`, and those whose keys are certainly not.

    This is a Bloom filter of bounded size, so `rows` is not shuffled. The first part holds a few
    rows without a match too, and needs an exact join. The keys have the same types on both sides.
    """
    digest = F.xxhash64(*keys)
    word = F.pmod(F.shiftright(digest, 24), F.lit(MARK_WORDS))
    places = (
        F.shiftright(digest, start).bitwiseAND(63).cast("int")
        for start in range(0, 24, 6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places
    )
    mark = reduce(lambda marked, bit: marked.bitwiseOR(bit), bits)
    words = materialize(
        lookup.groupBy(word.alias("mark_word")).agg(F.bit_or(mark).alias("marks"))
    )
    tested = rows.join(F.broadcast(words), word == F.col("mark_word"), "left")
    possible = F.col("marks").bitwiseAND(mark).eqNullSafe(mark)
    return tested.filter(possible).select(rows.columns), tested.filter(
        ~possible
    ).select(rows.columns)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a table without hot keys of its own. Rows that are wholly equal stay together.

    A small `lookup` is broadcast. Otherwise `rows` is read once more to count its keys, and the
    lookup rows of the hot ones are repeated for each lane. `lookup` is read twice either way.
    """
    if _estimate_table_bytes(lookup) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)

    digest = F.xxhash64(*keys).alias("digest")
    needs = rows.groupBy(digest).agg(
        F.ceil(F.count("*") / ROWS_PER_LANE).alias("lanes")
    )
    # A key that is not among the top one per task has less than a task's fair share of the rows.
    hot = needs.filter(F.col("lanes") > 1).orderBy(F.desc("lanes"))
    hot = F.broadcast(materialize(hot.limit(task_count(rows.sparkSession))))
    lanes = F.coalesce("lanes", F.lit(1))

    def with_lane(side: DataFrame, number: Column) -> DataFrame:
        marked = side.select("*", digest).join(hot, "digest", "left")
        return marked.select(*side.columns, number.alias("lane"))

    dealt = with_lane(rows, lane(rows.columns, lanes))
    repeated = with_lane(lookup, F.explode(F.sequence(F.lit(0), lanes - 1)))
    return dealt.join(repeated.hint("merge"), [*keys, "lane"], how).drop("lane")


def join_selective(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """An inner `join_lookup` that matches a small share of `rows`, and does not shuffle the rest.

    `lookup` is read several times, so materialize it first if it is costly.
    """
    if _estimate_table_bytes(lookup) > BROADCAST_BYTES:
        candidates, _ = split_by_bloom_filter(rows, lookup, keys)
        rows = materialize(candidates)
    return join_lookup(rows, lookup, keys)


def join_salted(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An inner `join_lookup` that measures and writes nothing, for use in every micro-batch.

    Each lane asks for the lookup rows of the keys that it holds. `rows` is read twice.
    """
    dealt = rows.withColumn("lane", lane(rows.columns, task_count(rows.sparkSession)))
    answers = dealt.select(*keys, "lane").distinct().join(lookup, list(keys))
    # Sides that are already partitioned by the keys alone would be joined that way.
    return dealt.join(answers.repartition(*keys, "lane"), [*keys, "lane"]).drop("lane")


def join_as_of(
    probes: DataFrame,
    history: DataFrame,
    by: str,
    time: str,
    value: str,
    strict: bool = False,
) -> DataFrame:
    """Give each probe the `value` of its key's latest history row at or before its `time`.

    Both sides have non-null columns `by` and `time`. With `strict`, a history row of the same
    instant does not count; among several of one instant the greatest value wins. Probes and history
    are merged into one timeline, so no probe is ever compared with all history of its key.
    `probes` is read several times, so materialize it first if it is costly.
    """
    lanes = task_count(probes.sparkSession)
    question = [by, time, "lane"]
    probes = probes.withColumn("lane", lane(probes.columns, lanes))
    # Within an instant, history comes before all lanes of probes, or if strict after them.
    changes = history.groupBy(by, time).agg(
        F.max(value).alias(value), F.lit(lanes if strict else -1).alias("lane")
    )
    timeline = (
        probes.select(question)
        .distinct()
        .unionByName(changes, allowMissingColumns=True)
    )
    series = event_series(by, time, "lane", probes)
    entry = F.when(F.col(value).isNotNull(), F.struct(time, value))
    answers = series.annotate(timeline, known=series.earlier_max(entry))
    answers = answers.select(*question, f"known.{value}")
    return probes.join(answers.hint("merge"), question).drop("lane")


def _estimate_table_bytes(table: DataFrame) -> int:
    (size,) = table.agg(
        F.zeroifnull(F.sum(_estimate_value_bytes(F.struct("*"), table.schema)))
    ).first()
    return size


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """A word for every value, and the length of every text, however deeply they are nested."""
    word = F.lit(8).cast("long")
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            word,
        )
    if isinstance(kind, StringType | BinaryType):
        return word + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, ArrayType | MapType):
        raise TypeError(f"cannot measure a lookup column of type {kind.simpleString()}")
    return word
