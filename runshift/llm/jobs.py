"""Jobs that run each operator on a corpus directory with default parameters.

The directory contains Parquet tables: `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text)
and `labels` (doc_id, quality, toxic), which has 0/1 labels for some documents. Every job returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.llm.decontamination import contamination_report, find_leaks
from runshift.llm.jaccard_join import jaccard_join
from runshift.llm.language_id import LanguageProfiles
from runshift.llm.paragraph_dedup import remove_repeated_paragraphs
from runshift.llm.perplexity import classify_quality
from runshift.llm.pieces import encode_pieces
from runshift.llm.quality_rules import apply_rules
from runshift.llm.secret_scan import scan_secrets
from runshift.llm.suffix_dedup import remove_duplicate_substrings
from runshift.llm.token_files import read_token_files, write_token_files
from runshift.workspace import generate_unique_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label rows for high-quality documents that are not flagged as toxic."""
    return read_table(spark, data_dir, "labels").where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes, returning each document's size, removal counts and output hash."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("length").alias("n_bytes"),
        *_removal_counts(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, either verbatim or paraphrased."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern-matched secret counts by kind, a hash of those spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    results = apply_rules(read_table(spark, data_dir, "documents"), measures=metrics)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones, returning the text and removed code point spans."""
    return remove_repeated_paragraphs(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("length").alias("n_chars"),
        *_removal_counts(),
        "spans",
        F.col("kept").alias("text"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using word 5-grams and a 0.8 Jaccard threshold."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def export_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    token_dir = output_dir or generate_unique_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), token_dir)
    return read_token_files(spark, token_dir).select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def encode_sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the ids round-trip to the original text."""
    return encode_pieces(read_table(spark, data_dir, "documents"))


def judge_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, its threshold, and whether it passes."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = LanguageProfiles.learn(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _removal_counts() -> list[Column]:
    return [
        (F.col("length") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
    ]
