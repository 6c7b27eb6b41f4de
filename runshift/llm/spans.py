"""Remove the spans found by deduplication from their documents."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.arrays import get_lengths, merge_spans, segment_ids
from runshift.llm.frames import doc_key, map_texts, decode_texts, text_bytes


def remove_spans(docs: DataFrame, spans: DataFrame, *, in_bytes: bool) -> DataFrame:
    """Return `doc_id`, the original `length`, merged `spans` and remaining text (`kept`) for each row of `docs`.

    `spans` has `doc`, `start` and an exclusive `end`. With `in_bytes`, offsets are in UTF-8 bytes and `kept` is
    binary. Otherwise, offsets are in code points and `kept` is a string.
    """

    def remove_from_chunk(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"].to_pylist() if in_bytes else decode_texts(chunk)
        rows = segment_ids(chunk["spans"].value_lengths().fill_null(0).to_numpy())
        rows, starts, ends = merge_spans(
            rows, *map(np.asarray, chunk["spans"].flatten().flatten())
        )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        remaining_texts = [
            text[:0].join(
                text[start:end]
                for start, end in zip(
                    [0, *ends[low:high]], [*starts[low:high], len(text)]
                )
            )
            for text, (low, high) in zip(texts, pairwise(offsets.tolist()))
        ]
        merged_spans = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        )
        return [
            chunk["doc"].field("doc_id"),
            get_lengths(texts),
            merged_spans,
            remaining_texts,
        ]

    spans_by_doc = spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    texts = docs.select(doc_key(), text_bytes()).join(spans_by_doc, "doc", "left")
    dtype = "binary" if in_bytes else "string"
    return map_texts(
        texts,
        remove_from_chunk,
        f"doc_id long, length long, spans array<struct<start: long, end: long>>, kept {dtype}",
    )
