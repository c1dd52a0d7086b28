"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage consumes the previous stage's full output, and all but the last preserve the `documents` schema. `run`
materializes each result in the shared work directory, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from leadledger.llm.language_id import filter_by_language_score, train_language_model
from leadledger.llm.line_dedup import remove_repeated_lines
from leadledger.llm.mixing import mix_sources
from leadledger.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHINGLE_WORDS,
    encoded_documents,
    training_recipe,
)
from leadledger.llm.simhash import drop_near_duplicates
from leadledger.sources.tables import read_table
from leadledger.sources.workspace import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the corpus labels and drop documents with a low language score."""
    return filter_by_language_score(docs, train_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and drop documents that become blank as a result."""
    deduped = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    is_unchanged = col("lines_removed") == 0
    n_chars = when(is_unchanged, col("others.n_chars")).otherwise(length("text"))
    row = col("others").withField("n_chars", n_chars).withField("text", col("text"))
    filtered = deduped.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered.select(*(row[name].alias(name) for name in docs.columns))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )


def mix_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training recipe. A document used in two epochs appears twice."""
    packed_docs = docs.select(
        "doc_id", "text", "lang", "source", struct("*").alias("document")
    )
    return mix_sources(packed_docs, training_recipe()).select("document.*")


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return encoded_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_recipe),
    ("sentencepiece", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
