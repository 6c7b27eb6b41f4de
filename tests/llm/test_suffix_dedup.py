import random
from collections import Counter

import pytest

from runshift.llm import suffix_dedup
from runshift.llm.spans import remove_spans
from runshift.llm.suffix_dedup import remove_duplicate_substrings, find_duplicate_spans
from runshift.llm.suffix_index import SamplingConfig, SuffixIndex
from runshift.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents, find_true_spans
from tests.support import assert_rows_equal


def deduplicate_brute_force(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window_size]
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        yield doc_id, len(text), find_true_spans(duplicate_mask), bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def test_substring_deduplication_matches_brute_force(spark):
    generator = TextGenerator(1)
    passage = generator.text(90)
    duplicate = generator.text(200)
    long_text = generator.text(30_000)
    texts = [
        f"{generator.text(30)}<{passage[:length]}>{generator.text(30)}"
        for length in (197, 198, 199, 200, 420, 420)
    ]
    texts += [
        duplicate,
        duplicate,
        generator.edited(duplicate, 3),
        long_text,
        long_text[65_400:65_700],
        "é" * 100,
        "é" * 101,
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "\0" * 450,
        "ab" * 5_000,
        passage[:100],
        passage[100:200],
        "z" * 199,
        "z" * 199,
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        *[(None, generator.text(60))] * 2,
        (3, generator.text(80)),
    ]
    assert_rows_equal(
        remove_duplicate_substrings(documents(spark, rows)),
        deduplicate_brute_force(rows, 200),
    )


@pytest.mark.parametrize("crowded_head", [3, 2_000])
def test_partial_overlaps_are_exact_with_and_without_hot_prefixes(
    spark, monkeypatch, crowded_head
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_HEAD", crowded_head)
    rng = random.Random(2)
    rows = [
        (index, "".join(rng.choices("a\0", k=rng.randrange(200))))
        for index in range(150)
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = remove_duplicate_substrings(
            documents(spark, rows),
            SamplingConfig(min_bytes=18, head_bytes=8),
            batches=3,
        )
        assert_rows_equal(result, deduplicate_brute_force(rows, 18))


def test_index_merges_equal_sized_levels_and_persists_across_reopens(spark, tmp_path):
    generator = TextGenerator(3)
    passages = [generator.text(50) for _ in range(5)]
    rows = [
        (batch, f"{passages[batch]} {generator.text(40)} {passages[batch - 2]}")
        for batch in range(5)
    ]
    level_sizes = []
    for row in rows:
        index = SuffixIndex(spark, str(tmp_path / "an index"), buckets=2)
        index.add(documents(spark, [row], 1))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    docs = documents(spark, rows)
    assert_rows_equal(
        remove_spans(docs, find_duplicate_spans(index, docs), in_bytes=True),
        deduplicate_brute_force(rows, 200),
    )
    assert not spark.catalog.listTables(pattern="suffix*")
    with pytest.raises(ValueError, match="other lengths"):
        SuffixIndex(spark, index.folder, SamplingConfig(min_bytes=100))


def test_old_levels_are_deleted_after_merge(spark, tmp_path):
    index = SuffixIndex(spark, str(tmp_path), buckets=2)
    for batch in range(2):
        index.add(documents(spark, [(batch, TextGenerator(batch).text(100))], 1))
    assert len(list(tmp_path.glob("level-*"))) == 1


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, []), batches=2).collect() == []
