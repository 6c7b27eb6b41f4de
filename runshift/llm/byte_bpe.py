"""Tokenization with a per-word cache, producing the same token ids as the `tokenizers` library."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer

from runshift.llm.fragments import FragmentEncoder

_OTHER, _SPACE, _BREAK, _SIGN, _LETTER, _WIDE = range(6)


def _build_byte_classes() -> np.ndarray:
    """Builds a byte-to-class lookup table. `_WIDE` marks UTF-8 lead bytes, except those that may start whitespace."""
    classes = np.full(256, _OTHER, np.uint8)
    classes[ord(" ")] = _SPACE
    classes[list(b"\t\n\r")] = _BREAK
    classes[list((string.digits + string.punctuation).encode())] = _SIGN
    classes[list(string.ascii_letters.encode())] = _LETTER
    classes[[*range(0xC3, 0xE1), *range(0xE4, 0xEF)]] = _WIDE
    return classes


def _bytes_to_unicode() -> str:
    """Builds the byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest in order from U+0100."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return "".join(
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )


_CLASSES = _build_byte_classes()
_SPELLINGS = _bytes_to_unicode()


class TextTokenizer:
    """A tokenizer loaded from its JSON definition. Broadcast it so that each worker reuses its cache across tasks.

    Texts are split into words only for plain byte-level tokenizers, whose pre-tokenization boundaries are known.
    Other tokenizers receive each text unsplit.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._plain = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not any(
                token["content"].strip().isalpha() for token in config["added_tokens"]
            )
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Returns a flat array of token ids and the offsets of each text in it. No special tokens are added."""
        unsplit_rows = [
            i
            for i, text in enumerate(texts)
            if not self._plain or any(map(text.__contains__, self._added))
        ]
        return self._fragments.encode(texts, unsplit_rows)

    @cached_property
    def _fragments(self) -> FragmentEncoder:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenize_word = tokenizer.model.tokenize

        def encode_fragment(fragment: str) -> list[int]:
            if self._plain and fragment.removeprefix(" ").isalpha():
                return [
                    token.id
                    for token in tokenize_word(
                        fragment.encode().decode("latin-1").translate(_SPELLINGS)
                    )
                ]
            return tokenizer.encode(fragment, add_special_tokens=False).ids

        return FragmentEncoder(_find_word_starts, encode_fragment)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Returns a boolean mask of the bytes that start a fragment.

    A space directly before a word is part of that word, while a tab or line break there is a separate fragment.
    A digit or punctuation character after an ASCII letter also starts a new fragment.
    """
    classes = _CLASSES[data]
    current_class = classes[:-1]
    next_class = classes[1:]
    before_word = next_class >= _SIGN
    is_standalone_break = (current_class == _BREAK) & before_word
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = is_standalone_break | (current_class == _SPACE) & before_word
    is_start[1:] |= is_standalone_break | (current_class == _LETTER) & (
        next_class == _SIGN
    )
    return is_start
