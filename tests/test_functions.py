"""Tests comparing column expressions with Python reference implementations on generated text."""

import json
import math
import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runshift.functions import digests, documents, paths, references
from runshift.functions.names import lower_case, normalize_name
from tests.support import assert_rows_equal, make_df

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batches(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=6).map("".join),
        min_size=60,
        max_size=120,
    )


def evaluate(spark, texts, *columns):
    return make_df(spark, "text string", zip(texts)).select("text", *columns)


@hypothesis_settings
@given(text_batches("/", "/", ".", "..", "a", " ", "\n", "\U0001f600"))
def test_unsafe_paths_and_parent_directories(spark, texts):
    assert_rows_equal(
        evaluate(
            spark, texts, paths.is_unsafe_path("text"), paths.parent_directory("text")
        ),
        [
            (
                text,
                bool({"", ".", ".."} & set(text.split("/"))),
                text.rpartition("/")[0],
            )
            for text in texts
        ],
    )


@hypothesis_settings
@given(
    text_batches("/", ".", "%", "=/%", "+", " ", "\n", "\0", "é", "." * 199, "図" * 30)
)
def test_escaped_names_are_path_safe_and_round_trip(spark, texts):
    escaped = paths.escape_name("text")
    for text, name, unescaped in evaluate(
        spark, texts, escaped, paths.unescape_name(escaped)
    ).collect():
        assert unescaped == text
        assert all(
            re.fullmatch(r"%[\w%+=.*-]{0,250}", segment, re.ASCII)
            for segment in name.split("/")
        )


@hypothesis_settings
@given(text_batches("runs:/", "runs:/", "RUNS:/", "/", "id", "\n", "$1", "\U0001f600"))
def test_extracts_and_replaces_referenced_run_id(spark, texts):
    def make_expected_row(text):
        match = re.match("runs:/([^/]+)", text)
        return (
            (text, match[1], "runs:/$0" + text[match.end() :])
            if match
            else (text, None, None)
        )

    text = F.col("text")
    result = evaluate(
        spark,
        texts,
        references.referenced_run(text),
        references.replace_reference_run_id(text, F.lit("$0")),
    )
    assert_rows_equal(result, map(make_expected_row, texts))


def test_normalize_name_trims_spaces_lowercases_and_applies_nfc(spark):
    texts = [" CAFÉ ", "café", "\tcafé", "İI", "Größe", ""]
    expected = [
        (text, unicodedata.normalize("NFC", text).strip(" ").lower()) for text in texts
    ]
    assert_rows_equal(evaluate(spark, texts, normalize_name("text")), expected)


def test_lower_case_handles_ascii_and_non_ascii_text(spark):
    texts = ["TimeOut: 60 S", "@[`{", "GRÖSSE", ""]
    assert_rows_equal(
        evaluate(spark, texts, lower_case(F.col("text"))),
        [(text, text.lower()) for text in texts],
    )


def test_is_well_formed_rejects_truncated_json_and_trailing_data(spark):
    # Every document except the first is deliberately malformed.
    data = {"tags": {"a": "}]"}, "metrics": {"m": "NaN"}}
    valid = json.dumps({"info": {"run_id": "r", "start_time": 5}, "data": data})
    malformed = [valid[:end] for end in range(len(valid))] + [
        valid + suffix for suffix in ("}", "]", ",", ",1]", valid)
    ]
    result = evaluate(
        spark, [valid, *malformed], documents.is_well_formed(F.col("text"))
    )
    assert_rows_equal(result, [(valid, True), *[(text, False) for text in malformed]])


def test_digests_depend_only_on_set_contents(spark):
    equal_sets = [
        [("a", "x", 0.0), ("b", None, math.nan)],
        [("b", None, -math.nan), ("a", "x", -0.0)],
    ]
    distinct_sets = [
        [],
        [("a", "x", 0.0)],
        [("ax", "", 0.0)],
        [("a", "", None)],
        [("a", None, None)],
        [("a", None, 0.0)],
    ]
    schema = "id int, members array<struct<key: string, text: string, number: double>>"
    sets_df = make_df(spark, schema, enumerate([*equal_sets, *distinct_sets, None]))
    fields = ("key", "text", "number")

    array_digests = dict(
        sets_df.select("id", digests.array_digest(F.col("members"), *fields)).collect()
    )
    aggregated_df = (
        sets_df.select("id", F.inline("members"))
        .groupBy("id")
        .agg(digests.set_digest(*fields).alias("digest"))
    )
    assert array_digests == dict(
        sets_df.join(aggregated_df, "id", "left")
        .select("id", digests.coalesce_digest("digest"))
        .collect()
    )
    assert array_digests[0] == array_digests[1] and array_digests[2] == array_digests[8]
    assert len(set(array_digests.values())) == 1 + len(distinct_sets)
