"""Builders for small test corpora. All languages, texts, insults and vectors are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
EMBEDDING_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT"

SYLLABLES = {
    "aa": "ka lo mi ne ru ta po ve si an".split(),
    "bb": "sch ung ei ü ber keit ach zu ö en".split(),
    "cc": "до ра ви ст ко ле ми ну ша ой".split(),
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc row item size bin text_hash keep spans count n node shard lot score a.b".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, with `CONFLICTING_COLUMNS`."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return with_conflicting_columns(table(spark, full_rows, DOCUMENT_SCHEMA))


def dataset(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
