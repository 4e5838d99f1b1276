"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All stages except the last preserve the input columns. The first stage drops null texts and texts
without letters; later stages treat them as empty. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import language, lines, mixing, simhash, topics
from isotherm.llm.plans import build_balanced_mix, build_packing_layout, read_table
from isotherm.sources.workspace import materialize, release


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop texts that match no language."""
    return language.filter_known_languages(docs, language.train_language_filters(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text and recompute `n_chars`. No rows are dropped."""
    cleaned = lines.apply_bitmaps(docs, lines.build_keep_bitmaps(docs))
    return cleaned.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a sample balanced by source, language and topic."""
    topic_model, _, calibration = build_balanced_mix(docs)
    # Recompute topics so this stays a filter. Joining the selection would shuffle every text.
    wrapped = docs.select(
        F.struct("*").alias("doc"), "doc_id", "text", "source", "lang"
    )
    flagged = mixing.with_selection(
        topics.with_topics(wrapped, topic_model), calibration
    )
    return flagged.filter("selected").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return build_packing_layout(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each as Parquet.

    Each output is released once the next is written, so at most two copies of the corpus exist.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
