"""SentencePiece tokenization and detokenization."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from runshift.llm.fragments import FragmentEncoder, get_tokenizer_path
from runshift.llm.frames import (
    doc_id,
    map_batches,
    map_texts,
    broadcast_with_code,
    decode_texts,
    text_bytes,
)
from runshift.llm.viterbi import BpeSegmenter, UnigramSegmenter

# The marker that SentencePiece uses for a space within a piece.
SPACE_SYMBOL = "▁"
_CHUNK_BYTES = 2 << 20


def encode_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode each document as SentencePiece token ids, without adding special tokens.

    Null or empty texts produce no ids. Out-of-vocabulary characters use byte fallback if the model has byte pieces.
    Encoding is lossy if normalization changes the text or the text contains `SPACE_SYMBOL`. No shuffle is required.

    Args:
        model_file: Path to a unigram or BPE model. Defaults to `piece_bpe_32k.model` in `TOKENIZER_DIR`.

    Returns:
        One row per input row: `doc_id`, `n_tokens`, `ids`, and whether the round trip is `lossless`.
    """
    model = broadcast_with_code(docs.sparkSession, SentencePieceModel.load(model_file))

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        ids = model.value.encode(decode_texts(chunk))
        return [
            chunk["doc_id"],
            ids.value_lengths(),
            ids,
            pc.equal(model.value.decode(ids), chunk["text"]),
        ]

    schema = "doc_id long, n_tokens long, ids array<int>, lossless boolean"
    return map_texts(
        docs.select(doc_id(), text_bytes()), encode_chunk, schema, _CHUNK_BYTES
    )


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into rows of `doc_id` and `text`.

    Null lists, null ids and control ids produce no text. Invalid UTF-8 bytes are replaced with U+FFFD. An id outside
    the vocabulary fails the job.
    """
    model = broadcast_with_code(
        encoded.sparkSession, SentencePieceModel.load(model_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            [batch["doc_id"], model.value.decode(batch["ids"])] for batch in batches
        )

    decoded = map_batches(
        encoded.select(doc_id(), "ids"), decode_batches, "doc_id long, text binary"
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class SentencePieceModel:
    """A tokenizer that uses `sentencepiece` for the vocabulary and normalization, and `viterbi` for segmentation.

    Broadcast it before first use, so that each worker builds its lookup tables once and caches them across tasks.
    """

    def __init__(self, serialized: bytes):
        self._serialized = serialized

    @classmethod
    def load(cls, model_file: str | None = None) -> SentencePieceModel:
        return cls(
            Path(model_file or get_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        ids, offsets = self._fragments.encode(
            [self._model.normalize(text).encode() for text in texts]
        )
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        pieces = pa.ListArray.from_arrays(
            ids.offsets, self._surfaces.take(ids.values).fill_null(b"")
        )
        texts = pc.binary_join(pieces, b"")
        if self._model.normalize("a").startswith(SPACE_SYMBOL):
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return texts

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            return (
                piece.replace(SPACE_SYMBOL, " ")
                if self._is_text(token_id)
                else self._model.decode([token_id])
            ).encode()

        return pa.array(list(map(decode_token, range(len(self._model)))), pa.binary())

    @cached_property
    def _fragments(self) -> FragmentEncoder:
        """An encoder that splits text between bytes that are never adjacent in any piece.

        Every segmentation has a boundary at those positions, so the fragments can be segmented independently.
        """
        model = self._model
        vocab = {
            model.id_to_piece(token_id): token_id
            for token_id in range(len(model))
            if self._is_text(token_id)
        }
        scores = {piece: model.get_score(token_id) for piece, token_id in vocab.items()}
        is_bpe = all(score.is_integer() for score in scores.values())
        segment = (BpeSegmenter if is_bpe else UnigramSegmenter)(scores).segment
        byte_ids = [
            token_id for token_id in range(len(model)) if model.is_byte(token_id)
        ]

        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in vocab for pair in pairwise(piece.encode())}:
            can_split[pair] = False

        def encode_fragment(fragment: str) -> list[int]:
            token_ids = []
            for piece in segment(fragment):
                if piece in vocab:
                    token_ids.append(vocab[piece])
                else:
                    token_ids += (
                        [byte_ids[byte] for byte in piece.encode()]
                        if byte_ids
                        else [model.unk_id()]
                    )
            return token_ids

        return FragmentEncoder(
            lambda data: can_split[np.roll(data, 1), data], encode_fragment
        )

    def _is_text(self, token_id: int) -> bool:
        model = self._model
        return not any(
            check(token_id)
            for check in (
                model.is_byte,
                model.is_control,
                model.is_unknown,
                model.is_unused,
            )
        )
