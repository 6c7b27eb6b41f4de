import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from runshift.llm.fragments import get_tokenizer_path
from runshift.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from runshift.llm.viterbi import UnigramSegmenter
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents
from tests.support import assert_rows_equal, make_df

TEXT_FRAGMENTS = [
    *"aeinrst T9.=-;(){}\n\r\té日😀▁\0ﬁ",
    "   ",
    "tion",
    "the",
    "====",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece_bpe(library, model, texts):
    ids = model.encode(texts)
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


def enumerate_segmentations(text, pieces):
    if not text:
        yield []
    for piece in pieces:
        if text.startswith(piece):
            yield from (
                [piece, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], pieces)
            )


@pytest.mark.parametrize("seed", range(20))
def test_segmenter_maximizes_total_score(seed):
    rng = random.Random(seed)
    pieces = [
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(10)),
    ]
    scores = {piece: -rng.uniform(1, 6) for piece in pieces}
    text = "".join(rng.choices("ab", k=15))
    best_score = max(
        sum(map(scores.get, path)) for path in enumerate_segmentations(text, scores)
    )
    segmentation = list(UnigramSegmenter(scores).segment(text))
    assert "".join(segmentation) == text
    assert sum(map(scores.get, segmentation)) == pytest.approx(best_score)


def test_segmenter_emits_pieces_incrementally_from_unbounded_stream():
    chars_read = itertools.count()
    stream = (char for char, _ in zip(itertools.cycle("abcab"), chars_read))
    segmenter = UnigramSegmenter(
        {"a": -3.0, "b": -3.0, "c": -3.0, "ab": -1.0, "abc": -1.0, "bca": -2.5}
    )
    assert list(itertools.islice(segmenter.segment(stream), 200)) == ["abc", "ab"] * 100
    assert next(chars_read) <= 500 + 2 * len("abc")


def test_segmenter_handles_ties_unknown_characters_and_non_converging_paths():
    assert list(UnigramSegmenter({"a": -1.0, "aa": -2.0}).segment("aaa?a")) == [
        "a",
        "aa",
        "?",
        "a",
    ]
    assert list(UnigramSegmenter({"a": -3.0, "aa": -1.0}).segment("a" * 50_001)) == [
        "a",
        *["aa"] * 25_000,
    ]


def test_documents_round_trip(spark, library):
    rows = [
        (1, TextGenerator(1).prose(20_000)),
        (2, "=" * 30_000 + " " * 5_001),
        (3, "a▁b"),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = encode_pieces(documents(spark, rows))
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        encoded_df, [(doc_id, len(ids), ids, doc_id != 3) for doc_id, ids in expected]
    )
    assert_rows_equal(
        decode_pieces(encoded_df),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )


def test_decoding_handles_nulls_control_tokens_and_invalid_utf8(spark, library):
    rows = [
        (1, None),
        (2, [1, None, *library.encode("hi"), 2]),
        (3, [library.piece_to_id("<0xFF>")]),
    ]
    assert_rows_equal(
        decode_pieces(make_df(spark, "doc_id long, ids array<int>", rows)),
        [(1, ""), (2, "hi"), (3, "�")],
    )


def test_empty_table(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []
