import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from runshift.llm import decontamination
from runshift.llm.arrays import lengths_to_offsets
from runshift.llm.decontamination import (
    BenchmarkItem,
    LeakSearchConfig,
    contamination_report,
    decontaminate,
    find_leaks,
)
from runshift.llm.latent import PassageMatrix, fit_latent_space
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    TextGenerator,
    documents,
)
from tests.support import assert_rows_equal, make_df

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=14)


@given(SEQUENCES, SEQUENCES)
def test_bit_parallel_matching_agrees_with_reference(item, text):
    row = [0] * (len(text) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for index, text_word in enumerate(text):
            row.append(
                prev_row[index] + 1
                if item_word == text_word
                else max(prev_row[index + 1], row[-1])
            )
    benchmark_item = BenchmarkItem(0, item, [], np.ones(5))
    assert benchmark_item.common_subsequence(text) == row[-1]
    assert benchmark_item.has_run(text, 3) == bool(
        set(zip(item, item[1:], item[2:])) & set(zip(text, text[1:], text[2:]))
    )


def test_latent_space_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    texts = [
        (rng.integers(1, 21, 16) + 20 * (index % 5)).astype(np.uint32)
        for index in range(400)
    ]
    corpus = make_df(
        spark, "terms binary", [(text.tobytes(),) for text in texts]
    ).repartition(3)
    queries = PassageMatrix.of(
        np.concatenate(texts), lengths_to_offsets([16] * 400), 16
    )
    space = fit_latent_space(corpus, queries, vocabulary=100, size=16, rank=5)

    has_term = np.array([np.bincount(text, minlength=101) > 0 for text in texts])
    assert space.idf[1:] == pytest.approx(
        np.log1p(401 / (has_term.sum(axis=0)[1:] + 1))
    )
    tfidf = has_term * space.idf
    exact_basis = np.linalg.svd(
        tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    ).Vh[:5]
    assert (
        np.linalg.svd(exact_basis @ (space.by_term / space.idf[:, None])).S.min()
        > 0.999
    )


def test_leak_search_has_high_recall_against_exhaustive_search(spark):
    generator = TextGenerator(1)
    items = [generator.text(generator.random.randint(12, 90)) for _ in range(400)]
    leaks = [
        generator.edited(item, len(item.split()) * (index % 4) // 10)
        for index, item in enumerate(items[:200])
    ]
    texts = [
        f"{generator.text(index)} {leak} {generator.text(100)}"
        for index, leak in enumerate(leaks)
    ]
    texts += [generator.text(300) for _ in range(200)]
    benchmark = make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    docs = documents(spark, enumerate(texts))
    detected_pairs = {
        (row.doc.doc_id, row.item_id) for row in find_leaks(docs, benchmark).collect()
    }

    word_ids = {
        word: word_id
        for word_id, word in enumerate({*" ".join([*items, *texts]).split()})
    }
    texts, items = (
        [[word_ids[word] for word in text.split()] for text in corpus]
        for corpus in (texts, items)
    )
    idf = np.log1p(
        3_000 / (1 + np.bincount(np.concatenate(texts), minlength=len(word_ids)))
    )
    benchmark_items = [
        BenchmarkItem(item_id, item, [], idf) for item_id, item in enumerate(items)
    ]
    exhaustive_pairs = {
        (doc_id, item.item_id)
        for doc_id, text in enumerate(texts)
        for item in benchmark_items
        if item.evidence_in(text, LeakSearchConfig())
    }
    assert len(exhaustive_pairs) >= 195
    assert len(detected_pairs & exhaustive_pairs) >= 0.97 * len(exhaustive_pairs)
    assert all(doc_id == item_id for doc_id, item_id in detected_pairs)
    assert detected_pairs >= {(index, index) for index in range(0, 200, 4)}


def test_finds_all_minimum_length_verbatim_leaks_in_full_block(spark):
    generator = TextGenerator(3)
    items = [
        generator.words(
            7 + index % 6 if index < 30 else generator.random.randint(40, 60)
        )
        for index in range(1_500)
    ]
    benchmark = [(item_id, " ".join(item)) for item_id, item in enumerate(items)]
    assert (
        sum(len(text) + 1 for _, text in benchmark) > 0.95 * decontamination.BLOCK_BYTES
    )
    texts = []
    for index, item in enumerate(items[:300]):
        start = generator.random.randint(0, max(len(item) - 13, 0))
        texts.append(
            " ".join(
                [
                    *generator.words(index % 50),
                    *item[start : start + 13],
                    *generator.words(index % 3 * 40),
                ]
            )
        )
    leaks = find_leaks(
        documents(spark, enumerate(texts)), make_df(spark, BENCHMARK_SCHEMA, benchmark)
    ).where("verbatim")
    assert_rows_equal(
        leaks.select("doc.doc_id", "item_id"), [(index, index) for index in range(300)]
    )


@pytest.mark.parametrize("block_bytes", [100, decontamination.BLOCK_BYTES])
def test_paraphrase_match_requires_answer_and_edge_cases_are_not_flagged(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    # The questions and answers are synthetic test data.
    question = "Which river flows through the old capital of Veldania before it reaches the northern sea?"
    paraphrase = "Tell me which river runs through the ancient capital of Veldania before it meets the northern sea."
    japanese_question = "東京から大阪までの距離は何キロですか"
    items = [
        (1, question, "the Orsel"),
        (1, question, "the Orsel"),
        (2, japanese_question),
        (3, None),
        (4, ""),
        (None, "a row"),
    ]
    filler = TextGenerator(2).text(60_000)
    texts = [
        f"{filler} “{question.upper()}” {filler}",
        f"{paraphrase} It is the Orsel.",
        f"{paraphrase} Nobody knows.",
    ]
    docs = documents(
        spark,
        [
            *enumerate([*texts, f"問題：{japanese_question}。{question}"]),
            (None, question),
            *EDGE_CASE_ROWS,
        ],
    )
    report = contamination_report(
        docs,
        find_leaks(
            docs, make_df(spark, BENCHMARK_SCHEMA, items), answer_column="answer"
        ),
    )
    expected = [
        (0, True, [1]),
        (1, True, [1]),
        (2, False, []),
        (3, True, [1, 2]),
        (None, True, [1]),
    ]
    assert_rows_equal(
        report.drop("lcs_share"),
        [*expected, *((doc_id, False, []) for doc_id, _ in EDGE_CASE_ROWS)],
    )


def test_empty_tables(spark):
    clean_docs = decontaminate(
        documents(spark, EDGE_CASE_ROWS), make_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert_rows_equal(
        clean_docs,
        [
            (*row, None, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
            for row in EDGE_CASE_ROWS
        ],
    )
    for text in ("?!", TextGenerator(1).text(20)):
        assert (
            decontaminate(
                documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, text)])
            ).collect()
            == []
        )
