"""Standalone pipelines that run the text operators on a dataset directory with production settings.

The directory contains `documents`, `labels` and `embeddings` as `NAME.parquet`. Each plan takes
`(spark, data_dir)` and returns digests and counts in place of any text its operator produces.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import (
    embeddings,
    language,
    lines,
    mixing,
    neighbours,
    packing,
    simhash,
    substrings,
    tokens,
    topics,
    toxicity,
)
from isotherm.llm.documents import utf8_bytes
from isotherm.sources.workspace import materialize

# The mix samples half of all words, in proportion to the square root of each category's size.
MIX_FRACTION = 0.5
MIX_EXPONENT = 0.5
MIX_COLUMNS = ("source", "lang", "topic")

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1

# Reference implementation of `line_dedup` in DuckDB SQL. Not designed to scale.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS pos FROM split
), keyed AS (
    SELECT *, translate(
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), repeated AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, coalesce(doc_id < keeper, false) AS dropped
    FROM keyed LEFT JOIN repeated USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id`, as a string, maps to `fold`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def build_balanced_mix(
    docs: DataFrame,
) -> tuple[topics.TopicModel, DataFrame, mixing.Calibration]:
    """Return the production mix's topic model, profile (id, categories, `n_words`) and calibration."""
    topic_model = topics.fit(docs)
    profile = materialize(
        topics.with_topics(docs, topic_model).select("doc_id", *MIX_COLUMNS, "n_words")
    )
    targets = {
        c: mixing.compute_tempered_shares(profile, c, "n_words", MIX_EXPONENT)
        for c in MIX_COLUMNS
    }
    return (
        topic_model,
        profile,
        mixing.calibrate(profile, targets, "n_words", MIX_FRACTION),
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's training sequence and offset, with a checksum in place of its token ids."""
    pieces = tokens.tokenize_into_pieces(
        docs,
        tokens.resolve_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    filters = language.train_language_filters(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = lines.apply_bitmaps(
        docs, lines.build_keep_bitmaps(docs), with_counts=True
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(utf8_bytes(), 256).alias("kept_sha256")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome, balanced by source, language and topic."""
    _, profile, calibration = build_balanced_mix(
        read_table(spark, data_dir, "documents")
    )
    return mixing.with_selection(profile, calibration)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a layout of document tokens that approximately minimizes the training sequence count."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents, returning byte counts and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(utf8_bytes()).cast("long")
    return substrings.remove_spans(docs, substrings.find_repeated_spans(docs)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the 20% marked `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    held_out = in_fold(5, 0)
    scored = toxicity.score(docs, toxicity.train(docs, labels.filter(~held_out)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links to same-label near-duplicates, its group, and whether it is kept."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for each `vec_id` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search_top_k(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )
