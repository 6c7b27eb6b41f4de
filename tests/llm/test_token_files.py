from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runshift.llm import fragments
from runshift.llm.byte_bpe import TextTokenizer
from runshift.llm.fragments import BoundedCache, get_tokenizer_path
from runshift.llm.range_coder import (
    MAX_ID,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from runshift.llm.token_files import read_token_files, write_token_files
from runshift.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, TextGenerator, documents

TEXT_FRAGMENTS = [
    *"ab Z9'.,\n\t\r\x0b\x1c\x85\xa0 \u3000éß×日😀\0",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    reference = Tokenizer.from_file(get_tokenizer_path(request.param))
    return reference, TextTokenizer(reference.to_str())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_pre_tokenization_preserves_token_ids(tokenizers, texts):
    reference, tokenizer = tokenizers
    ids, offsets = tokenizer.encode([text.encode() for text in texts])
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(fragments, "MEMO_ENTRIES", 3)
    cache = BoundedCache(str.upper)
    assert [cache[key] for key in [*"abcde", "f" * 100]] == [*"ABCDE", "F" * 100]
    assert list(cache) == ["d", "e"]


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 70_001])
@pytest.mark.parametrize("highest", [0, 3, 50_256, MAX_ID])
def test_blocks_round_trip(count, highest):
    ids = np.random.default_rng(count).integers(0, highest + 1, count)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    def measure_bits_per_id(ids):
        assert np.array_equal(decode_block(block := encode_block(ids)), ids)
        return 8 * len(block) / len(ids)

    rng = np.random.default_rng(0)
    assert 8 < measure_bits_per_id(rng.integers(0, 256, 200_000)) < 8.3
    assert measure_bits_per_id(rng.geometric(0.5, 200_000)) < 2.6
    assert measure_bits_per_id(np.tile(rng.permutation(251), 800)) < 0.5
    second_order_ids = [0, 1]
    while len(second_order_ids) < 200_000:
        second_order_ids.append((second_order_ids[-1] + 3 * second_order_ids[-2]) % 61)
    assert measure_bits_per_id(np.array(second_order_ids)) < 1


def test_detects_corruption_at_any_offset_in_block():
    block = encode_block(np.arange(100))
    bit_flipped = [
        block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
        for offset in range(len(block))
    ]
    for corrupt_block in [block[:-1], b"", *bit_flipped]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_files_contain_all_rows_sorted_by_doc_id(spark, tmp_path):
    generator = TextGenerator(1)
    rows = [
        *((index * 37 % 101, generator.prose(index)) for index in range(60)),
        (500, generator.text(100_000)),
        *EDGE_CASE_ROWS,
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), str(tmp_path), block_ids=1_000)
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    reference = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(len(ids) for _, ids in actual[:-1]),
    ]
    sorted_doc_ids = [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.doc_id for row in stored_rows] == sorted_doc_ids
    files = sorted((tmp_path / "blocks").glob("part-*"))
    blocks = [
        doc_ids
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(blocks) > len(files) > 1
    assert sum(blocks, []) == sorted_doc_ids


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        get_tokenizer_path("any.json")
