"""Helpers for referencing documents by key instead of by their full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Join key that identifies a row's content even when different texts share an id.
DOC_KEY = ["doc_id", "text_hash"]


def utf8_bytes(text_col: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def key_columns() -> list[Column]:
    """Return the column expressions that compute `DOC_KEY`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(utf8_bytes()).alias("text_hash"),
    ]


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Wrap each document in a `doc` struct and left join `annotations` on `DOC_KEY`.

    Expects at most one annotation per key. The struct prevents collisions between the caller's
    column names and the operator's. Annotations are much smaller than the texts, so a shuffle hash
    join is used to avoid sorting the texts.
    """
    keyed_docs = docs.select(F.struct("*").alias("doc"), *key_columns())
    return keyed_docs.join(annotations.hint("shuffle_hash"), DOC_KEY, "left")


def deterministic_uniform(*columns: Column | str, seed: int) -> Column:
    """Hash the columns and seed to a uniform value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(2.0**53)
