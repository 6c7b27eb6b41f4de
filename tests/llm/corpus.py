"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Names that collide with the operators' own columns.
CONFLICTING_COLUMN_NAMES = (
    "doc",
    "row",
    "start",
    "count",
    "spans",
    "kept",
    "score",
    "digest",
    "ids",
    "_salt",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "a row without an id"),
    (None, None),
    (9004, "one id, first text"),
    (9004, "one id, second text"),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
    (-7, "naïve 日本語 😀 \x00 e\u0301\r\nline  end\ufeff"),
    (2**62, "1234 !!!"),
]


class TextGenerator:
    """Generate synthetic prose from syllables, with a Zipf-like word frequency distribution."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi nu pe ra si to va we zu bi do fe gu"
    ):
        self.random = random.Random(seed)
        lexicon_rng = random.Random(syllables)
        self.lexicon = [
            "".join(lexicon_rng.choices(syllables.split(), k=min(1 + rank // 12, 4)))
            for rank in range(3000)
        ]
        self.weights = [1 / (rank + 3) for rank in range(len(self.lexicon))]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.lexicon, self.weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def prose(self, num_sentences: int) -> str:
        return " ".join(
            f"{self.text(self.random.randint(6, 14)).capitalize()}."
            for _ in range(num_sentences)
        )

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"edit{self.random.randrange(10**6)}"
        return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows, adding extra columns with conflicting names."""
    docs = make_df(
        spark, "doc_id long, text string, lang string", list(rows)
    ).repartition(num_partitions)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def find_true_spans(flags: Iterable[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of true flags."""
    spans: list[tuple[int, int]] = []
    for index, flag in enumerate(flags):
        if flag:
            spans.append(
                (
                    spans.pop()[0] if spans and spans[-1][1] == index else index,
                    index + 1,
                )
            )
    return spans
