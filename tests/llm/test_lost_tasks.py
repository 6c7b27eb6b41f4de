"""Test that operators that write or number rows give the same results when every task reading the input is retried."""

from pyspark import TaskContext

from runshift.llm.jaccard_join import jaccard_join
from runshift.llm.perplexity import classify_quality
from runshift.llm.suffix_dedup import remove_duplicate_substrings
from runshift.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import TextGenerator, documents
from tests.llm.test_suffix_dedup import deduplicate_brute_force
from tests.support import assert_rows_equal

ROWS = [(index, TextGenerator(index % 20).prose(8), "aa") for index in range(30)]


def make_flaky_documents(spark):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            assert TaskContext.get().attemptNumber() > 0

    docs = documents(spark, ROWS, 2).select("doc_id", "text", "lang")
    return docs.mapInArrow(fail_on_first_attempt, docs.schema)


def test_suffix_dedup_tolerates_task_retries(spark):
    assert_rows_equal(
        remove_duplicate_substrings(make_flaky_documents(spark), batches=2),
        deduplicate_brute_force([row[:2] for row in ROWS], 200),
    )


def test_jaccard_join_tolerates_task_retries(spark):
    expected = [
        (index, index % 20, 1 + (index % 20 < 10), int(index % 20 < 10))
        for index in range(30)
    ]
    assert_rows_equal(jaccard_join(make_flaky_documents(spark)), expected)


def test_perplexity_tolerates_task_retries(spark):
    docs = documents(spark, ROWS, 1)
    assert_rows_equal(
        classify_quality(make_flaky_documents(spark), docs),
        classify_quality(docs, docs),
    )


def test_token_file_writes_tolerate_task_retries(spark, tmp_path):
    write_token_files(make_flaky_documents(spark), f"{tmp_path}/a")
    write_token_files(documents(spark, ROWS), f"{tmp_path}/b")
    assert_rows_equal(
        read_token_files(spark, f"{tmp_path}/a"),
        read_token_files(spark, f"{tmp_path}/b"),
    )
