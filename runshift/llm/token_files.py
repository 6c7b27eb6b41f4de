"""Read and write a corpus as compressed token ids for training.

A token folder contains two Parquet tables. Each row of `blocks` holds complete documents: their `doc_ids`, their
`lengths`, and their token ids encoded as one `range_coder` block. Each file is a shard, and both shards and rows are
sorted by document id. `shards` is written last and stores the global token offset of each shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runshift.llm.arrays import lengths_to_offsets
from runshift.llm.byte_bpe import TextTokenizer
from runshift.llm.fragments import get_tokenizer_path
from runshift.llm.frames import (
    WRITE_SETTINGS,
    chunks,
    doc_id,
    map_batches,
    broadcast_with_code,
    text_bytes,
)
from runshift.llm.range_coder import decode_block, encode_block
from runshift.operators.skew import with_running_total
from runshift.session import session_settings
from runshift.workspace import scratch_space, write_table

_BLOCK_SCHEMA = "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
_SHARD_SCHEMA = "shard int, shard_start long"
_CHUNK_BYTES = 8 << 20
_BLOCK_SETTINGS = {**WRITE_SETTINGS, "parquet.enable.dictionary": "false"}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = 2,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a new folder, sorted by `doc_id`.

    A null or empty text produces only `end_id`. Null document ids sort first, and ties are broken by the text's hash.
    A block is flushed after the chunk of documents that brings it to at least `block_ids` tokens.

    Args:
        tokenizer_file: Path to a `tokenizers` definition. Defaults to `byte_bpe_50k.json` in `TOKENIZER_DIR`.
    """
    spark = docs.sparkSession
    definition = Path(
        tokenizer_file or get_tokenizer_path("byte_bpe_50k.json")
    ).read_text(encoding="utf-8")
    tokenizer = broadcast_with_code(spark, TextTokenizer(definition))

    def tokenize(chunk: pa.RecordBatch) -> tuple[list, np.ndarray, np.ndarray]:
        ids, offsets = tokenizer.value.encode(chunk["text"].to_pylist())
        return (
            chunk["doc_id"].to_pylist(),
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], end_id),
        )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard, offset = TaskContext.get().partitionId(), 0
        for parts in _pack_blocks(
            map(tokenize, chunks(batches, min(_CHUNK_BYTES, 4 * block_ids))), block_ids
        ):
            doc_ids, lengths, ids = zip(*parts)
            ids = np.concatenate(ids)
            yield [
                [shard],
                [offset],
                [len(ids)],
                [sum(doc_ids, [])],
                [np.concatenate(lengths)],
                [encode_block(ids)],
            ]
            offset += len(ids)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), text_bytes())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with session_settings(spark, _BLOCK_SETTINGS), scratch_space(spark):
        blocks = write_table(
            map_batches(sorted_docs, encode_shard, _BLOCK_SCHEMA), f"{folder}/blocks"
        )
        shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
        shards = with_running_total(shard_sizes, F.col("n_ids"), order=["shard"])
        write_table(
            shards.select("shard", F.col("total_before").alias("shard_start")),
            f"{folder}/shards",
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset (`start`), and `ids` as little-endian 32-bit integers.

    A checksum mismatch in any block fails the job.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start, doc_ids, lengths, block in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                buffers = [
                    None,
                    pa.py_buffer(4 * offsets),
                    pa.py_buffer(decode_block(block.as_py())),
                ]
                ids = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), buffers)
                yield [doc_ids.values, start.as_py() + offsets[:-1], ids]

    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
    blocks = (
        spark.read.schema(_BLOCK_SCHEMA)
        .parquet(f"{folder}/blocks")
        .join(shards, "shard")
    )
    with_offsets = blocks.select(
        (F.col("shard_start") + F.col("offset")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    return map_batches(
        with_offsets, decode_blocks, "doc_id long, start long, ids binary"
    )


def _pack_blocks(parts: Iterable[tuple], block_ids: int) -> Iterator[list[tuple]]:
    block, num_tokens = [], 0
    for part in parts:
        block.append(part)
        num_tokens += len(part[-1])
        if num_tokens >= block_ids:
            yield block
            block, num_tokens = [], 0
    if block:
        yield block
