from collections import Counter
from itertools import combinations

import pytest

from runshift.llm import similarity
from runshift.llm.frames import doc_key, without
from runshift.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    jaccard_join,
)
from runshift.llm.paragraph_dedup import LSHBandingConfig, remove_repeated_paragraphs
from runshift.session import session_settings
from runshift.workspace import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    TextGenerator,
    documents,
)
from tests.support import assert_rows_equal, get_physical_plan


def shingles(text):
    words = (text or "").lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_reference_clusters(texts):
    """Return each text's degree in the similarity graph and the lowest index in its cluster."""
    sets, degrees, cluster_ids = (
        list(map(shingles, texts)),
        [0] * len(texts),
        list(range(len(texts))),
    )
    for left, right in combinations(range(len(texts)), 2):
        if (
            sets[left]
            and len(sets[left] & sets[right]) / len(sets[left] | sets[right]) >= 0.8
        ):
            degrees[left] += 1
            degrees[right] += 1
            low, high = sorted([cluster_ids[left], cluster_ids[right]])
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return degrees, cluster_ids


def generate_similar_texts():
    generator = TextGenerator(1)
    base = generator.text(120)
    chain = generator.text(150)
    boilerplate = generator.text(60)
    long_text = generator.text(40_000)
    texts = [
        base,
        base,
        base.upper(),
        *(generator.edited(base, 1 + index % 3) for index in range(70)),
    ]
    for _ in range(8):
        texts.append(chain := generator.edited(chain, 2))
    texts += [f"{boilerplate} {generator.text(25)}" for _ in range(60)]
    distinct_words = [f"w{index}" for index in range(15)]
    at_threshold = [" ".join(distinct_words[:length]) for length in (12, 14)]
    return [
        *texts,
        *at_threshold,
        long_text,
        generator.edited(long_text, 50),
        *(generator.text(50) for _ in range(10)),
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_jaccard_join_finds_each_similar_pair_once(spark, monkeypatch, crowded):
    """The `crowded` case forces longer LSH prefixes, splits buckets into tiles and disables auto-broadcast joins."""
    rows = sorted(
        [*enumerate(generate_similar_texts()), *EDGE_CASE_ROWS],
        key=lambda row: (row[0] is not None, row[0]),
    )
    degrees, cluster_ids = compute_reference_clusters([text for _, text in rows])
    sizes = Counter(cluster_ids)
    expected = [
        (row[0], rows[cluster_id][0], sizes[cluster_id], degree)
        for row, cluster_id, degree in zip(rows, cluster_ids, degrees)
    ]
    if crowded:
        monkeypatch.setattr(similarity, "TILE_MEMBERS", 8)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"} if crowded else {}
    ):
        assert_rows_equal(
            jaccard_join(
                documents(spark, rows), LSHForestConfig(roomy=2 if crowded else 32)
            ),
            expected,
        )


def test_keeps_one_document_per_cluster_with_all_columns(spark):
    generator = TextGenerator(2)
    text = generator.text(200)
    other = generator.text(200)
    rows = [
        (5, text),
        (3, generator.edited(text, 1), "b"),
        (8, other, "b"),
        (8, other, "a"),
        (None, text),
        (4, None),
    ]
    extra = ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    expected = [
        (None, text, None, *extra),
        (8, other, "a", *extra),
        (4, None, None, *extra),
    ]
    assert_rows_equal(drop_near_duplicates(documents(spark, rows)), expected)


def test_anti_join_with_deduplication_shuffles_documents_once(spark):
    docs = stage(documents(spark, EDGE_CASE_ROWS))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = without(docs, stage(docs.select(doc_key())), drop_repeats=True)
        assert get_physical_plan(result).count("Exchange") == 2


def test_higher_recall_reduces_spare_trees():
    assert (
        LSHForestConfig(recall=0.999999).spare_trees
        < LSHForestConfig().spare_trees
        < LSHForestConfig(recall=0.999).spare_trees
    )
    with pytest.raises(ValueError, match="more trees"):
        LSHForestConfig(threshold=0.3)


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99), (0.9, 0.999), (0.5, 0.9)]
)
def test_tuning_uses_fewest_bands_for_target_recall(threshold, recall):
    bands, rows_per_band = LSHBandingConfig(threshold=threshold, recall=recall).tuned()
    assert (
        1 - (1 - threshold**rows_per_band) ** bands
        >= recall
        > 1 - (1 - threshold**rows_per_band) ** (bands - 1)
    )


def test_keeps_only_first_occurrence_of_near_duplicate_lines(spark):
    generator = TextGenerator(3)
    bases = [generator.text(150) for _ in range(6)]
    lines = [
        generator.edited(base, edits) for base in bases for edits in (0, 0, 1, 1, 1, 20)
    ]
    generator.random.shuffle(lines)
    _, cluster_ids = compute_reference_clusters(lines)
    expected_lines = [
        line if cluster_id == index else ""
        for index, (line, cluster_id) in enumerate(zip(lines, cluster_ids))
    ]

    def to_rows(paragraphs):
        return [
            (start, "\n".join(["A short heading", *paragraphs[start : start + 3]]))
            for start in range(0, 36, 3)
        ]

    result = remove_repeated_paragraphs(
        documents(spark, [*to_rows(lines), *EDGE_CASE_ROWS]),
        LSHBandingConfig(passage_words=1_000),
    )
    assert_rows_equal(
        result.select("doc_id", "kept"),
        [
            *to_rows(expected_lines),
            *((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS),
        ],
    )


def test_detects_duplicate_passage_at_any_offset_in_line(spark):
    generator = TextGenerator(4)
    passages = [generator.text(50) for _ in range(20)]
    contexts = [
        (
            f"é😀 {generator.text(index)} (",
            f") {generator.text(30_000 if index == 30 else 70)}",
        )
        for index in range(60)
    ]
    rows = [
        (doc_id, f"{prefix}{doc_id} {passages[doc_id % 20]} {doc_id}{suffix}")
        for doc_id, (prefix, suffix) in enumerate(contexts)
    ]
    result = remove_repeated_paragraphs(
        documents(spark, [*rows, rows[0], rows[59]])
    ).collect()
    assert len(result) == 62
    for row in result:
        text, (prefix, suffix) = rows[row.doc_id][1], contexts[row.doc_id]
        if row.doc_id < 20:
            assert (row.kept, row.spans) == (text, [])
        else:
            [(start, end)] = row.spans
            assert (
                text[start:end] in passages[row.doc_id % 20]
                and len(text[start:end].split()) > 25
            )
            assert (
                row.kept == text[:start] + text[end:]
                and row.kept.startswith(prefix)
                and row.kept.endswith(suffix)
            )


@pytest.mark.parametrize("split", [False, True])
def test_removes_entire_passage_from_later_duplicates(spark, split):
    """The first seed match is a truncated passage, so the leading and trailing words of later copies match only the second text."""
    generator, rows, expected = TextGenerator(5), [], []
    for length in (50, 51, 60, 74, 80, 200):
        words = generator.words(length)
        passage = " ".join(words)
        wrapped = "\n".join(
            " ".join(words[start : start + 7]) for start in range(0, length, 7)
        )
        base_id = len(rows)
        a, b, c, d, e, f, g, h = (
            " ".join(f"é😀{base_id}{label}{index}" for index in range(60))
            for label in "abcdefgh"
        )
        first = f"{a} {' '.join(words[3:-3])} {b}"
        second = f"{c} {passage} {d}"
        duplicates = [
            f"{e} {passage} {f}",
            f"{base_id} {wrapped}",
            f"{passage.upper()} {g} {passage} {h}",
            second,
        ]
        rows += enumerate([first, second, *duplicates], base_id)
        expected += [
            (base_id, first),
            *enumerate([f"{e}  {f}", f"{base_id} ", f" {g}  {h}", ""], base_id + 2),
        ]
    split_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxBytesPerBatch": "1",
    }
    with session_settings(spark, split_conf if split else {}):
        text_by_id = dict(
            remove_repeated_paragraphs(documents(spark, rows))
            .select("doc_id", "kept")
            .collect()
        )
    assert [(doc_id, text_by_id[doc_id]) for doc_id, _ in expected] == expected


def test_deduplicates_short_documents_but_keeps_shared_short_lines(spark):
    generator = TextGenerator(6)
    texts = ["one", generator.text(19), "\n".join(generator.text(7) for _ in range(7))]
    extended_texts = [f"{text}\nend" for text in texts]
    result = remove_repeated_paragraphs(
        documents(spark, enumerate([*texts, *extended_texts, *texts]))
    )
    actual = [text for _, text in sorted(result.select("doc_id", "kept").collect())]
    assert actual == [*texts, *extended_texts, "", "", ""]


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).collect() == []
    assert remove_repeated_paragraphs(documents(spark, [])).collect() == []
