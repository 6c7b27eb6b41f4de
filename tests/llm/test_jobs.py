"""Test the jobs and the pipeline on the sample corpus against reference implementations and the corpus labels."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from runshift.llm import jobs
from runshift.llm.fragments import get_tokenizer_path
from runshift.workspace import stage
from tests.llm import (
    test_quality_rules,
    test_secret_scan,
    test_similarity,
    test_suffix_dedup,
)
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import assert_rows_equal, make_df, get_sample_dump_path


@pytest.fixture(scope="module")
def folder():
    return get_sample_dump_path("sf0.01")


def read_rows(folder, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(folder):
    return dict(sorted(read_rows(folder, "documents", "doc_id", "text")))


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_byte_deduplication_matches_brute_force(spark, folder, texts):
    expected = test_suffix_dedup.deduplicate_brute_force(list(texts.items()), 200)
    assert_rows_equal(
        jobs.remove_repeated_bytes(spark, folder),
        [
            (doc_id, size, size - len(deduped), len(spans), sha256(deduped))
            for doc_id, size, spans, deduped in expected
        ],
    )


def test_contamination_report_finds_verbatim_and_plausible_leaks(spark, folder, texts):
    items = read_rows(folder, "benchmark", "item_id", "text")
    result = jobs.report_contamination(spark, folder).collect()
    detected_pairs = {
        (row.doc_id, item_id) for row in result for item_id in row.item_ids
    }
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item in items
        if item in text
    }
    assert len(result) == len(texts) and detected_pairs >= verbatim_pairs != set()
    for doc_id, item_id in detected_pairs - verbatim_pairs:
        item_words = set(re.findall(r"\w+", dict(items)[item_id].lower()))
        assert (
            len(item_words & set(re.findall(r"\w+", texts[doc_id].lower())))
            >= len(item_words) / 2
        )


def test_secret_report_matches_regex_reference(spark, folder, texts):
    expected = []
    for doc_id, text in texts.items():
        spans = test_secret_scan.find_regex_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        expected.append(
            (
                doc_id,
                counts["assign"],
                counts["access"],
                counts["hex"],
                sha256(serialized.encode()),
            )
        )
    assert_rows_equal(jobs.report_secrets(spark, folder).drop("spans"), expected)


def test_quality_rules_match_reference_metrics_and_labels(spark, folder, texts):
    result = stage(jobs.judge_by_rules(spark, folder))
    metrics = {
        doc_id: test_quality_rules.compute_reference_metrics(text)
        for doc_id, text in texts.items()
    }
    assert_rows_equal(
        result.drop("kept"),
        [(doc_id, *m, m[0] < 50 or 2 * m[4] > m[0]) for doc_id, m in metrics.items()],
    )
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labels = [
        row
        for row in read_rows(folder, "labels", "doc_id", "quality")
        if not rows_by_id[row[0]].base_failed
    ]
    assert (
        np.mean([rows_by_id[doc_id].kept == quality for doc_id, quality in labels])
        >= 0.99
    )


def test_removes_long_duplicate_passages_and_preserves_unique_texts(
    spark, folder, texts
):
    def hash_ngrams(text, n):
        words = text.lower().split()
        return [
            hash(tuple(words[start : start + n])) for start in range(len(words) - n + 1)
        ]

    result = jobs.remove_repeated_passages(spark, folder).collect()
    output_counts = Counter(
        ngram
        for row in result
        for ngram in set(hash_ngrams(row.text, 50))
        & set(hash_ngrams(texts[row.doc_id], 50))
    )
    assert max(output_counts.values()) == 1
    input_counts = Counter(
        ngram for text in texts.values() for ngram in hash_ngrams(text, 16)
    )
    first_doc_ids = {
        tuple(text.lower().split()): doc_id for doc_id, text in reversed(texts.items())
    }
    originals = [row for row in result if row.doc_id in first_doc_ids.values()]
    assert not any(
        row.text.strip() for row in result if row.doc_id not in first_doc_ids.values()
    )
    unique_rows = [
        row
        for row in originals
        if all(input_counts[ngram] == 1 for ngram in hash_ngrams(texts[row.doc_id], 16))
    ]
    assert len(unique_rows) > len(texts) / 2 and all(
        row.text == texts[row.doc_id] for row in unique_rows
    )


def test_near_duplicates_match_exact_jaccard_similarity(spark, folder, texts):
    shingle_sets = {
        doc_id: test_similarity.shingles(text) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8
    ]
    result = {
        row.doc_id: row for row in jobs.group_near_duplicates(spark, folder).collect()
    }
    assert Counter({doc_id: row.n_links for doc_id, row in result.items()}) == Counter(
        sum(edges, ())
    )
    assert edges and all(result[a].class_id == result[b].class_id for a, b in edges)


def test_token_ids_match_reference_tokenizer(spark, folder, texts):
    encoded = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")).encode_batch(
        list(texts.values()), False, False
    )
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encoded]
    expected = zip(
        texts, [0, *accumulate(map(len, ids))], map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows_equal(jobs.export_token_ids(spark, folder), expected)


def test_sentencepiece_ids_match_reference_tokenizer(spark, folder, texts):
    encoded = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    ).encode(list(texts.values()))
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in zip(texts, encoded)]
    assert_rows_equal(jobs.encode_sentence_pieces(spark, folder), expected)


def test_perplexity_filter_agrees_with_quality_labels(spark, folder):
    kept_by_id = dict(
        jobs.judge_by_perplexity(spark, folder).select("doc_id", "kept").collect()
    )
    labels = read_rows(folder, "labels", "doc_id", "quality")
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if quality]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in labels if not quality])
        <= 0.15
    )


def test_language_id_is_accurate_on_held_out_documents(spark, folder):
    languages = dict(read_rows(folder, "documents", "doc_id", "lang"))
    result = jobs.identify_languages(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in languages],
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in result if row.held_out]
        )
        >= 0.98
    )


def write_corpus(spark, folder, rows, trusted_ids=(), benchmark_items=()):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [
        (None, 1, 0),
        (0, None, None),
        *((doc_id, 1, 0) for doc_id in trusted_ids),
    ]
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(
        spark, "item_id long, text string", list(enumerate(benchmark_items))
    ).write.parquet(f"{folder}/benchmark.parquet")
    return jobs.read_table(spark, str(folder), "documents")


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    generator = TextGenerator(1)
    clean_rows = [(index, generator.prose(20), "aa") for index in range(200)] + [
        (200, generator.prose(5_000), None)
    ]
    # The secret is a dummy value for this test.
    item = generator.prose(3)
    filler = generator.prose(20)
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    dirty_rows = [
        (301, " | ".join(generator.words(200))),
        (302, generator.edited(clean_rows[0][1], 1)),
        (303, f"{generator.prose(9)} {item} {generator.prose(9)}"),
        (304, f"{filler} token={secret}"),
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS],
        range(200),
        [item, None],
    )
    dropped_by_stage = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, stage(stage_fn(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        dropped_by_stage[name] = Counter(
            row.doc_id
            for row in input_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert dropped_by_stage.pop("quality_classifier").keys() - {-7, 2**62} == {
        301,
        9001,
        9002,
        9003,
        9004,
        None,
    }
    assert dropped_by_stage == {
        "near_duplicates": {302: 1, 9005: 1},
        "decontamination": {303: 1},
        "secret_scan": {},
    }
    assert_rows_equal(
        docs.where("doc_id = 304").select("text", "n_chars"),
        [(f"{filler} [REDACTED]", len(filler) + 11)],
    )

    tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path("piece_bpe_32k.model")
    )
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert_rows_equal(
        encoded.select("doc_id", "ids"),
        [(row.doc_id, tokenizer.encode(row.text)) for row in docs.collect()],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
