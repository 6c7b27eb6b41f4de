"""Document quality filtering by perplexity under a language model trained on trusted text (Wenzek et al., 2020)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.frames import (
    DOC_KEY_SCHEMA,
    doc_id,
    doc_key,
    map_texts,
    settle,
    use_small_batches,
    decode_texts,
    text_bytes,
    without,
)
from runshift.llm.kneser_ney import TOKENS_SCHEMA, TrigramModel, pack_tokens
from runshift.llm.vocabulary import encode
from runshift.operators.entries import union_all
from runshift.operators.skew import salted_join
from runshift.session import session_settings
from runshift.workspace import release_staged

# Documents are scored in splits of about this many bytes of text. The split count is capped to keep the work linear.
# Only one split's tokens and lookups are on disk at a time.
BYTES_PER_SHARE = 64 << 20
MAX_SHARES = 10
# Selecting the trusted texts needs less space than scoring, so it processes this many splits at once.
SHARES_PER_SEARCH = 5
# Texts are long, so Spark's runtime Bloom filter pays off at any scan size: it keeps untrusted ones out of the shuffle.
_BLOOM_FILTER_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"
}

# Log-perplexities are rounded up to this many steps per unit to bound the aggregation state of the exact percentile.
_STEPS = 100
_BLOCK_SCHEMA = f"docs array<struct<{DOC_KEY_SCHEMA}, lang string, copies long, n_tokens long>>, {TOKENS_SCHEMA}"


@dataclass(frozen=True)
class ClassifierConfig:
    """Perplexity threshold settings for the quality classifier.

    All trusted documents are used both to train the model and to calibrate the thresholds. Thresholds must generalize
    to unseen text, so calibration is leave-one-out: each document is scored with its n-grams removed from the counts.

    Attributes:
        quantile: Quantile of the trusted documents' held-out perplexities used as each language's threshold.
        min_held_out: Languages with fewer trusted documents than this fall back to the quantile over all languages.
        tolerance: Factor by which a document's perplexity may exceed its language's quantile.
        noise: Additional log-perplexity margin, divided by the square root of the text length. It allows for the
            higher variance of a short text's mean.
    """

    quantile: float = 0.95
    min_held_out: int = 10
    tolerance: float = 1.5
    noise: float = 8.0


def classify_quality(
    docs: DataFrame, trusted: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Score each document's perplexity and compare it with the threshold for its language.

    `trusted` holds the `doc_id` of known high-quality documents; null, duplicate and unknown ids are ignored. A null
    language uses the global threshold. A text with no tokens has a null perplexity and is not kept. If no trusted text
    has any tokens, there is no threshold and every text with tokens is kept. Duplicate rows get the same score.

    Returns:
        One row per input row: `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity`, and `kept`, which is true
        if `perplexity` does not exceed `max_perplexity`.
    """
    classified = _classify_documents(docs, trusted, config)
    return classified.select(
        "doc.doc_id", "lang", "n_tokens", "perplexity", "max_perplexity", "kept"
    )


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Drop the rows that `classify_quality` rejects. Rows differing only in language are all dropped if any fails."""
    return without(
        docs,
        settle(
            _classify_documents(docs, trusted, config).where("NOT kept").select("doc")
        ),
    )


def _classify_documents(
    docs: DataFrame, trusted: DataFrame, config: ClassifierConfig
) -> DataFrame:
    trusted = trusted.select(doc_id()).where(F.isnotnull("doc_id")).distinct()
    with use_small_batches(docs.sparkSession):
        scores = _scores(docs, trusted)

    held_out = scores.where(F.isnotnull("held_out"))
    quantile = (
        F.percentile(F.ceil(F.col("held_out") * _STEPS), config.quantile) / _STEPS
    )
    aggregations = [
        quantile.alias("limit"),
        F.count("*").alias("total"),
        F.grouping("lang").alias("pooled"),
    ]
    quantiles = settle(held_out.rollup("lang").agg(*aggregations))
    global_threshold = quantiles.where("pooled = 1").agg(F.max("limit")).first()[0]
    lang_thresholds = quantiles.where(
        F.isnotnull("lang") & (F.col("total") >= config.min_held_out)
    )

    margin = math.log(config.tolerance) + config.noise / F.sqrt(F.col("n_tokens") + 1)
    max_log_perplexity = F.coalesce("limit", F.lit(global_threshold)) + margin
    return salted_join(
        scores, lang_thresholds, "lang", "left", spread_by="doc"
    ).withColumns(
        {
            "perplexity": F.exp("log_perplexity"),
            "max_perplexity": F.exp(max_log_perplexity),
            "kept": F.coalesce(
                F.col("log_perplexity") <= max_log_perplexity, F.col("n_tokens") > 0
            ),
        }
    )


def _scores(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    texts = docs.select(doc_key(), F.col("lang").cast("string"), text_bytes())
    sizes = settle(texts.select("doc", F.length("text").alias("bytes")))
    n_splits = min(
        (sizes.agg(F.sum("bytes")).first()[0] or 0) // BYTES_PER_SHARE + 1, MAX_SHARES
    )
    training_docs = sizes.join(trusted, sizes.doc.doc_id == trusted.doc_id, "semi")
    training_docs = settle(
        training_docs.groupBy("doc").agg(F.count("*").alias("copies"))
    )
    release_staged(sizes)

    # Spark only builds a runtime filter from a join side that has a filter predicate.
    filtered_training_docs = training_docs.where("copies > 0")
    with session_settings(docs.sparkSession, _BLOOM_FILTER_SETTINGS):
        training_blocks = [
            settle(
                map_texts(
                    split.join(filtered_training_docs, "doc"),
                    _encode_block,
                    _BLOCK_SCHEMA,
                ).drop("docs")
            )
            for split in _split_texts(texts, math.ceil(n_splits / SHARES_PER_SEARCH))
        ]
    model = TrigramModel.train(union_all(training_blocks))
    release_staged(*training_blocks)

    labeled_splits = (
        split.join(training_docs, "doc", "left").fillna(0, ["copies"])
        for split in _split_texts(texts, n_splits)
    )
    scores = [_score_split(split, model) for split in labeled_splits]
    release_staged(training_docs, *model.pieces)
    return union_all(scores)


def _split_texts(texts: DataFrame, count: int) -> list[DataFrame]:
    """Hash-partition the rows by document id into `count` disjoint splits."""
    return [
        texts.where(F.pmod(F.xxhash64("doc.doc_id"), F.lit(count)) == index)
        for index in range(count)
    ]


def _score_split(texts: DataFrame, model: TrigramModel) -> DataFrame:
    """Compute `log_perplexity` for every text, and the leave-one-out `held_out` log-perplexity for trusted texts."""
    blocks = settle(
        map_texts(texts, _encode_block, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )
    scored_blocks = model.score(
        blocks.withColumn("copies", F.col("docs.copies")), "copies"
    )
    length = F.when(F.col("docs.n_tokens") > 0, F.col("docs.n_tokens") + 1)
    scores = settle(
        scored_blocks.select(
            F.inline(F.arrays_zip("docs", "log_probabilities", "held_out"))
        ).select(
            "docs.*",
            (-F.col("log_probabilities") / length).alias("log_perplexity"),
            F.when(F.col("docs.copies") > 0, -F.col("held_out") / length).alias(
                "held_out"
            ),
        )
    )
    release_staged(blocks, scored_blocks)
    return scores


def _encode_block(chunk: pa.RecordBatch) -> list:
    ids, lengths = encode(decode_texts(chunk))
    docs = (
        chunk.drop_columns("text")
        .append_column("n_tokens", pa.array(lengths))
        .to_struct_array()
    )
    return [
        pa.ListArray.from_arrays(np.array([0, len(docs)]), docs),
        *([value] for value in pack_tokens(ids)),
    ]
