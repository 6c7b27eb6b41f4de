"""Five-stage pipeline that turns raw documents into the token ids of a clean training corpus, using `runshift.llm`.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which also contains the
labels and the benchmark. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.llm.decontamination import decontaminate
from runshift.llm.frames import settle
from runshift.llm.jaccard_join import drop_near_duplicates
from runshift.llm.jobs import read_table, trusted_documents
from runshift.llm.perplexity import drop_low_quality
from runshift.llm.pieces import encode_pieces
from runshift.llm.secret_scan import redact_secrets
from runshift.workspace import release_staged


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with no text, or with high perplexity under a language model trained on trusted documents."""
    return drop_low_quality(docs, trusted_documents(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes exact and near duplicates, including repeated rows, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item. Documents without text are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets with a placeholder and recomputes `n_chars`. No rows are dropped, and nulls are preserved."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes each document as SentencePiece ids (none if it has no text) and verifies them by decoding."""
    return encode_pieces(docs)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    staged_dfs = []
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
        release_staged(*staged_dfs)
        staged_dfs = [docs]
    return docs
