import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runshift.llm import kneser_ney, perplexity
from runshift.llm.arrays import stable_argsort
from runshift.llm.kneser_ney import FALLBACK_DISCOUNTS, TrigramModel, discounts
from runshift.llm.perplexity import ClassifierConfig, classify_quality, drop_low_quality
from runshift.llm.vocabulary import BEGIN, END, FIRST_WORD
from runshift.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import assert_rows_equal, make_df

VOCAB_SIZE = FIRST_WORD + 400


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in extract_trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            self.discounts[order] = (
                0,
                *discounts(
                    [list(counts.values()).count(freq) for freq in (1, 2, 3, 4)]
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / VOCAB_SIZE
        )
        if not (followers := self.followers[ngram[:-1]]):
            return lower_order_prob
        order_discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(order_discounts[min(freq, 3)] for freq in followers.values())
        return (
            count - order_discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(followers.values())


def extract_trigrams(text):
    padded = [BEGIN, BEGIN, *text, END]
    return list(zip(padded, padded[1:], padded[2:]))


def make_blocks_df(spark, groups):
    token_ids = [
        np.array([token for text in texts for token in [*text, END]], np.uint16)
        for texts in groups
    ]
    rows = [
        (block_id, *kneser_ney.pack_tokens(tokens))
        for block_id, tokens in enumerate(token_ids)
    ]
    return make_df(spark, f"block long, {kneser_ney.TOKENS_SCHEMA}", rows).repartition(
        2
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 30, 20]) == pytest.approx((0.5, 1.1, 3 - 4 / 3))
    assert discounts([5, 0, 1, 1]) == discounts([1, 1, 50, 1]) == FALLBACK_DISCOUNTS


def test_sharded_scoring_matches_reference_model(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_SHARD", 500)
    rng = np.random.default_rng(0)
    texts = [
        (FIRST_WORD + rng.zipf(1.4, rng.integers(90)) % 390).tolist()
        for _ in range(160)
    ]
    reference = ReferenceKneserNeyModel(texts[:100])
    assert FALLBACK_DISCOUNTS not in (
        reference.discounts[3][1:],
        reference.discounts[2][1:],
    )
    assert sum(
        reference.probability((BEGIN, texts[0][0], token))
        for token in range(VOCAB_SIZE)
    ) == pytest.approx(1)

    model = TrigramModel.train(
        make_blocks_df(spark, [texts[:50], texts[50:100]]), VOCAB_SIZE
    )
    groups = [
        texts[90:130],
        [[], [VOCAB_SIZE - 1], [FIRST_WORD + 1] * 3_000],
        [[]],
        texts[130:],
    ]
    scores_by_block = dict(model.score(make_blocks_df(spark, groups)).collect())
    assert model.shard_count > kneser_ney.NUM_PASSES
    for block_id, group in enumerate(groups):
        expected = [
            sum(
                math.log(reference.probability(ngram))
                for ngram in extract_trigrams(text)
            )
            for text in group
        ]
        assert scores_by_block[block_id] == pytest.approx(expected, rel=1e-5)


def test_multi_pass_training_with_small_batches_matches_single_pass(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_SHARD", 1_000)
    rng = np.random.default_rng(1)
    texts = [(FIRST_WORD + rng.zipf(1.4, 50) % 390).tolist() for _ in range(80)]
    train_blocks = make_blocks_df(spark, [texts[:30], texts[30:60]])
    eval_blocks = make_blocks_df(spark, [texts[50:]])
    single_pass_model = TrigramModel.train(train_blocks)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_TRAINING_TURN", 1_200)
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_PACK", 100)
    with session_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "500"}):
        multi_pass_model = TrigramModel.train(train_blocks)
    assert len(multi_pass_model.pieces) == len(single_pass_model.pieces) + 2
    assert_rows_equal(
        multi_pass_model.score(eval_blocks), single_pass_model.score(eval_blocks)
    )


def test_classify_quality_trains_on_all_trusted_documents_not_held_out(spark):
    # Each text is a unique synthetic word, so it has a high probability only if the model was trained on that document.
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "concat('w', id) AS text", "'aa' AS lang"
    )
    result = classify_quality(docs, docs.select("doc_id"))
    groups = result.selectExpr(
        "pmod(xxhash64(doc_id), 5) = 0 AS held_out", "perplexity"
    ).distinct()
    train_row, held_out_row = sorted(groups.collect())
    assert (train_row.held_out, held_out_row.held_out) == (
        False,
        True,
    ) and train_row.perplexity == held_out_row.perplexity
    unseen_prob = (0.5 * 60_000 + 1.5) / 120_000 / 60_002
    word_prob = 0.75 / 60_000 + 0.25 * (0.5 / 120_000 + unseen_prob)
    end_prob = 0.75 + 0.25 * (59_998.5 / 120_000 + unseen_prob)
    assert train_row.perplexity == pytest.approx((word_prob * end_prob) ** -0.5)


def test_drop_low_quality_trains_on_all_trusted_documents_not_held_out(
    spark, monkeypatch
):
    def raise_with_token_count(blocks):
        raise InterruptedError(blocks.groupBy().sum("size").first()[0])

    monkeypatch.setattr(TrigramModel, "train", raise_with_token_count)
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "'word' AS text", "'aa' AS lang"
    )
    with pytest.raises(InterruptedError) as exc_info:
        drop_low_quality(docs, docs.select("doc_id"))
    assert exc_info.value.args == (2 * docs.count(),)


def test_held_out_scores_match_leave_one_out_reference(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_SHARD", 500)
    rng = np.random.default_rng(2)
    texts = [
        (FIRST_WORD + rng.zipf(1.4, rng.integers(90)) % 390).tolist() for _ in range(40)
    ]
    texts += [[], [FIRST_WORD + 1] * 600]
    train_texts = [*texts, texts[0]]
    copies = [2, *[1] * (len(texts) - 1)]
    model = TrigramModel.train(
        make_blocks_df(spark, [train_texts[:20], train_texts[20:]]), VOCAB_SIZE
    )
    actual = (
        model.score(
            make_blocks_df(spark, [texts]).withColumn("copies", F.lit(copies)), "copies"
        )
        .first()
        .held_out
    )

    expected = []
    for text in texts:
        reference = ReferenceKneserNeyModel(
            [other for other in train_texts if other is not text]
        )
        reference.discounts = ReferenceKneserNeyModel(train_texts).discounts
        expected.append(
            sum(
                math.log(reference.probability(ngram))
                for ngram in extract_trigrams(text)
            )
        )
    assert actual == pytest.approx(expected, rel=1e-9)


def test_all_trusted_documents_contribute_to_thresholds(spark):
    # Each document has its own synthetic language and one more unknown word than the previous document.
    texts = [
        " ".join(["one two"] * 5 + [f"w{index}x{word}" for word in range(index)])
        for index in range(10)
    ]
    docs = documents(
        spark, [(index, text, f"l{index}") for index, text in enumerate(texts)]
    )
    result = (
        classify_quality(
            docs, docs, ClassifierConfig(min_held_out=1, tolerance=1, noise=0)
        )
        .orderBy("doc_id")
        .collect()
    )
    thresholds = [row.max_perplexity for row in result]
    assert thresholds == sorted(set(thresholds)) and all(
        row.perplexity < row.max_perplexity for row in result
    )


def test_batched_scoring_matches_unbatched_scoring(spark, monkeypatch):
    def score_spy(model, blocks, copies):
        token_counts.append(blocks.groupBy().sum("size").first()[0])
        return original_score(model, blocks, copies)

    token_counts = []
    original_score = TrigramModel.score
    monkeypatch.setattr(TrigramModel, "score", score_spy)
    docs = documents(
        spark,
        [
            *((index, TextGenerator(index).prose(8), "aa") for index in range(30)),
            *EDGE_CASE_ROWS,
        ],
    )
    expected = classify_quality(docs, docs.where("doc_id < 20"))
    for name, value in {
        "BYTES_PER_SHARE": 1,
        "MAX_SHARES": 2,
        "SHARES_PER_SEARCH": 1,
    }.items():
        monkeypatch.setattr(perplexity, name, value)
    assert_rows_equal(classify_quality(docs, docs.where("doc_id < 20")), expected)
    total_tokens, first_batch_tokens, second_batch_tokens = token_counts
    assert (
        first_batch_tokens
        and second_batch_tokens
        and first_batch_tokens + second_batch_tokens == total_tokens
    )


def test_scoring_does_not_shuffle_the_model(spark, monkeypatch):
    def settle_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_settle(df)

    blocks = kneser_ney.settle(make_blocks_df(spark, [[[FIRST_WORD, FIRST_WORD + 1]]]))
    plans = []
    original_settle = kneser_ney.settle
    model = TrigramModel.train(blocks)
    monkeypatch.setattr(kneser_ney, "settle", settle_spy)
    model.score(blocks)
    assert [plan.count("Exchange") for plan in plans[:-1]] == [1, 1]


def test_each_scoring_pass_reads_only_its_own_shards(spark, monkeypatch):
    def settle_spy(df):
        files_read.append(set(df.inputFiles()) - set(blocks.inputFiles()))
        return original_settle(df)

    for name in ("GRAMS_PER_SHARD", "TOKENS_PER_TRAINING_TURN"):
        monkeypatch.setattr(kneser_ney, name, 60)
    blocks = kneser_ney.settle(make_blocks_df(spark, [[list(range(FIRST_WORD, 100))]]))
    files_read = []
    original_settle = kneser_ney.settle
    model = TrigramModel.train(blocks)
    monkeypatch.setattr(kneser_ney, "settle", settle_spy)
    model.score(blocks)
    assert files_read[:-1] == [set(table.inputFiles()) for table in model.pieces]


def test_training_prunes_untrusted_texts_with_bloom_filter(spark, monkeypatch):
    def raise_with_plan_and_count(texts, *_):
        raise InterruptedError(
            texts._jdf.queryExecution().optimizedPlan().toString(), texts.count()
        )

    monkeypatch.setattr(perplexity, "map_texts", raise_with_plan_and_count)
    docs = kneser_ney.settle(
        spark.range(100).selectExpr("id AS doc_id", "'word' AS text", "'aa' AS lang")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with pytest.raises(InterruptedError) as exc_info:
            classify_quality(docs, docs.where("doc_id < 7"))
    plan, count = exc_info.value.args
    assert "might_contain" in plan and count == 7


@pytest.mark.parametrize(
    "known", [[], [9], [*range(5, 50, 2), 2**40, 2**63 + 1], [2**63 + 3, 2**63 + 4]]
)
def test_key_lookup_handles_skewed_keys(known):
    keys = [*range(60), 2**40, 2**41, *range(2**63, 2**63 + 6), 2**64 - 2]
    indices = kneser_ney._make_key_lookup(np.array(known, np.uint64))(
        np.array(keys, np.uint64)
    )
    assert indices.tolist() == [
        known.index(key) if key in known else len(known) for key in keys
    ]


def test_splitting_shard_across_tasks_preserves_scores(spark, monkeypatch):
    blocks = make_blocks_df(
        spark, [[[FIRST_WORD + index % 3] * (index + 20)] for index in range(6)]
    )
    model = TrigramModel.train(blocks)
    expected = model.score(blocks)
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_TASK", 10)
    assert_rows_equal(model.score(blocks), expected)


def test_stable_argsort_orders_hashes_differing_only_in_low_bits():
    values = np.array([2**64 - 1, 2**64 - 2, 5, 2**64 - 1, 4, 0], np.uint64)
    assert stable_argsort(values).tolist() == [5, 4, 2, 1, 0, 3] and not len(
        stable_argsort(values[:0])
    )


def test_per_language_thresholds_keep_prose_and_reject_corrupted_text(spark):
    generators = {"aa": TextGenerator(1), "bb": TextGenerator(2, "ach ber sch ung en")}
    prose = [
        (generator.prose(15), lang)
        for lang, generator in generators.items()
        for _ in range(300 if lang == "aa" else 150)
    ]
    generator = generators["aa"]
    prose += [
        (generator.prose(20_000), "aa"),
        (generator.prose(1), "aa"),
        (generator.prose(15), None),
        (generator.prose(15), "cc"),
    ]
    # Synthetic, deliberately corrupted texts.
    corrupted = [
        " | ".join(generator.words(99)),
        "$$$ ".join(generator.words(99)),
        generator.text(99).upper(),
        "ka " * 300,
    ]
    corrupted.append(" ".join(f"zx{index}q" for index in range(99)))
    rows = [
        (index, *row)
        for index, row in enumerate([*prose, *((text, "aa") for text in corrupted)])
    ]
    trusted_ids = make_df(
        spark,
        "doc_id long",
        [(None,), (1,), (10**9,), *((index,) for index in range(450) if index % 4)],
    )
    result = classify_quality(
        documents(spark, [*rows, rows[0], *EDGE_CASE_ROWS]), trusted_ids
    ).collect()

    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in [*rows, rows[0], *EDGE_CASE_ROWS]
    )
    rows_by_id = {row.doc_id: row for row in result}
    assert [rows_by_id[index].kept for index in range(len(rows))] == [True] * len(
        prose
    ) + [False] * len(corrupted)
    assert all(
        (row.perplexity, row.kept) == (None, False)
        for row in result
        if row.n_tokens == 0
    )
    thresholds = {
        row.lang: round(math.log(row.max_perplexity) - 8 / (row.n_tokens + 1) ** 0.5, 6)
        for row in result
    }
    assert thresholds["aa"] != thresholds["bb"] and thresholds["cc"] == thresholds[None]


def test_large_vocabulary_distinguishes_all_trusted_words(spark):
    # The words are synthetic and share one word shape. The corrupted variants of the texts are deliberate.
    texts = [
        [f"w{index:05}a" for index in range(start, start + 1_000)]
        for start in range(0, 70_000, 1_000)
    ]
    rows = [(index, " ".join(texts[index % 70])) for index in range(490)]
    rows += [
        (1_000 + index, " ".join(reversed(text))) for index, text in enumerate(texts)
    ]
    rows += [
        (2_000 + index, " ".join(text).replace("w", "q"))
        for index, text in enumerate(texts)
    ]
    trusted_ids = make_df(spark, "doc_id long", [(index,) for index in range(490)])
    rows_by_id = {
        row.doc_id: row
        for row in classify_quality(documents(spark, rows), trusted_ids).collect()
    }
    for index in range(70):
        original_row, reversed_row, oov_row = (
            rows_by_id[offset + index] for offset in (0, 1_000, 2_000)
        )
        assert original_row.kept and not reversed_row.kept and not oov_row.kept
        assert 100 * original_row.perplexity < min(
            reversed_row.perplexity, oov_row.perplexity
        )


def test_keeps_all_non_blank_texts_without_trusted_documents(spark):
    empty_trusted_ids = make_df(spark, "doc_id long", [])
    result = classify_quality(
        documents(spark, EDGE_CASE_ROWS), empty_trusted_ids
    ).select("doc_id", "max_perplexity", "kept")
    assert_rows_equal(
        result,
        [(doc_id, None, bool((text or "").strip())) for doc_id, text in EDGE_CASE_ROWS],
    )
