"""Streaming Viterbi segmentation of text into vocabulary pieces.

The search tracks only active candidate pieces, so the window size is bounded by the length of the longest piece. Once
the backpointer paths of all candidates converge on one node, everything before that node is final and is emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import inf

from runshift.llm.fragments import BoundedCache

# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece.
UNKNOWN_PENALTY = 10.0


@dataclass(eq=False)
class LatticeNode:
    """A character boundary, with the last piece on the best path to it and a backpointer to that piece's start."""

    position: int
    previous: LatticeNode | None = None
    piece: str = ""
    score: float = 0.0


class UnigramSegmenter:
    """Unigram segmenter that maximizes the total piece score. Ties are broken in favor of the longer last piece."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._prefixes = {
            piece[:length] for piece in scores for length in range(2, len(piece) + 1)
        }
        self._unknown = min(scores.values(), default=0) - UNKNOWN_PENALTY

    def segment(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield pieces from a character stream as they become final. Each unknown character is its own piece."""
        prefixes = self._prefixes
        build_node = self._arrive
        committed = latest = LatticeNode(0)
        window: list[tuple[LatticeNode, str]] = []
        next_check = 0
        for position, char in enumerate(chars, 1):
            window = [
                (start, extended)
                for start, text in window
                if (extended := text + char) in prefixes
            ]
            window.append((latest, char))
            latest = build_node(window, position)
            if window[0][0] is not committed and position >= next_check:
                ancestor = _find_common_ancestor(window)
                if ancestor is not committed:
                    yield from _backtrack(ancestor)
                    committed, ancestor.previous = ancestor, None
                # Check for convergence less often the longer the paths diverge, to keep the search linear.
                next_check = position + (position - committed.position) // 64
        yield from _backtrack(latest)

    def _arrive(
        self, window: list[tuple[LatticeNode, str]], position: int
    ) -> LatticeNode:
        best = LatticeNode(position, score=-inf)
        for start, text in window:
            score = start.score + self._scores.get(
                text, self._unknown if len(text) == 1 else -inf
            )
            if score > best.score:
                best.previous, best.piece, best.score = start, text, score
        return best


class BpeSegmenter(UnigramSegmenter):
    """Byte-pair encoding (BPE) segmenter. Scores are merge priorities and are not additive.

    The BPE segmentation is the only path on which each pair of adjacent pieces is also the encoding of its concatenated
    text (Berglund and van der Merwe, 2023). Transitions with this property have zero cost, and all others are invalid.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._may_follow = BoundedCache(
            lambda pair: self._merged("".join(pair))
            == [piece for piece in pair if piece]
        )

    def _arrive(
        self, window: list[tuple[LatticeNode, str]], position: int
    ) -> LatticeNode:
        for start, text in window:
            if (
                len(text) == 1
                or text in self._scores
                and self._may_follow[start.piece, text]
            ):
                break
        return LatticeNode(position, start, text)

    def _merged(self, text: str) -> list[str]:
        pieces = list(text)
        while scores := [
            self._scores.get(left + right, -inf)
            for left, right in zip(pieces, pieces[1:])
        ]:
            if (best_score := max(scores)) == -inf:
                break
            index = scores.index(best_score)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
        return pieces


def _find_common_ancestor(window: list[tuple[LatticeNode, str]]) -> LatticeNode:
    ancestor = window[0][0]
    for node, _ in window:
        while node is not ancestor:
            if node.position > ancestor.position:
                node = node.previous
            else:
                ancestor = ancestor.previous
    return ancestor


def _backtrack(node: LatticeNode) -> list[str]:
    pieces = []
    while node.previous:
        pieces.append(node.piece)
        node = node.previous
    return pieces[::-1]
