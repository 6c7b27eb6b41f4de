import math
from collections import Counter

import numpy as np
import pytest

from runshift.llm.language_id import ProfileEncoder, LanguageProfiles
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import assert_rows_equal

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si",
    "bb": "ak ol im un ep ar is",
    "cc": "да но ми ру же ль",
}


def compute_reference_profile(encoder, text):
    normalized = " ".join(
        "".join(char if char.isalpha() else " " for char in text.lower()).split()
    )
    padded = f"  {normalized}  " if normalized else ""
    profile = np.zeros(encoder.dimensions)
    for trigram, count in Counter(
        padded[start : start + 3] for start in range(len(padded) - 2)
    ).items():
        vectors = encoder.letter_vectors(
            np.array([0 if char == " " else ord(char) for char in trigram])
        )
        profile += math.ceil(count**0.5) * np.prod(
            [np.roll(vector, index) for index, vector in enumerate(vectors)], 0
        )
    return profile


def test_profiles_match_reference_implementation():
    encoder = ProfileEncoder(dimensions=200)
    texts = [
        "A",
        "Hello,  hello world!",
        "",
        "12 3",
        "日本語 naïve",
        TextGenerator(1, " ".join("abcdefghijklmnop")).text(5_000),
    ]
    profiles = np.vstack(list(encoder.profiles(texts)))
    assert profiles.tolist() == [
        compute_reference_profile(encoder, text).tolist() for text in texts
    ]


def test_predicts_held_out_texts_and_marks_texts_without_letters_undetermined(spark):
    train_rows = [
        (seed, TextGenerator(seed, syllables).prose(8), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(10)
    ]
    model = LanguageProfiles.learn(
        documents(spark, [*train_rows, *EDGE_CASE_ROWS, (1, "42", "no letters")])
    )
    assert model.languages == ["aa", "bb", "cc"]

    held_out = [
        (TextGenerator(size, syllables).text(size), lang)
        for lang, syllables in SYLLABLES.items()
        for size in (12, 40, 200_000)
    ]
    rows = [(index, text, "wrong") for index, (text, _) in enumerate(held_out)]
    result = model.predict(documents(spark, [*rows, *EDGE_CASE_ROWS])).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        row[0] for row in [*rows, *EDGE_CASE_ROWS]
    )
    assert all(0 <= row.score <= 1 for row in result)
    predicted = {row.doc_id: row.lang_pred for row in result}
    assert [predicted[index] for index in range(len(held_out))] == [
        lang for _, lang in held_out
    ]
    undetermined = [row for row in result if row.lang_pred == "und"]
    assert_rows_equal(
        undetermined,
        [(doc_id, "und", 0.0) for doc_id in (9001, 9002, 9003, None, 2**62)],
    )


def test_breaks_ties_by_language_order(spark):
    docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "mm")])
    result = LanguageProfiles.learn(docs).predict(docs).collect()
    assert [(row.lang_pred, row.score) for row in result] == [
        ("mm", pytest.approx(1))
    ] * 2


def test_empty_tables(spark):
    model = LanguageProfiles.learn(documents(spark, []))
    assert model.predict(documents(spark, [])).collect() == []
    assert_rows_equal(
        model.predict(documents(spark, [(1, "some text")])), [(1, "und", 0.0)]
    )
