"""Vectorized tokenization of text batches stored as a single code point array."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from daylake.llm.hashing import mix64, hash_segments

# Kana and Chinese characters are written without spaces, so each is tokenized as its own word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


def decode_utf8(raw_texts: Sequence[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in raw_texts]


def is_combining_mark(character: str) -> bool:
    """Return whether the character is a combining mark, such as an accent or vowel sign."""
    return unicodedata.category(character).startswith("M")


def word_character(character: str) -> int:
    """Return the lowercase code point of a letter, digit or mark, or 0 for a word delimiter."""
    return (
        ord(character.lower()[0])
        if character.isalnum() or is_combining_mark(character)
        else 0
    )


class WordBatch(NamedTuple):
    """Words in reading order, as parallel arrays of hash, text index and offsets in that text."""

    hashes: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class TextBatch:
    """A batch of concatenated texts, with a space before each text and after the last."""

    def __init__(self, raw_texts: Sequence[bytes]):
        self.strings = decode_utf8(raw_texts)
        self.lengths = np.fromiter(map(len, self.strings), np.int64, len(raw_texts))
        self.starts = np.cumsum(self.lengths + 1) - self.lengths
        joined = " ".join(["", *self.strings, ""])
        self.points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._codes: dict[Callable[[str], int], np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.strings)

    def owners(self) -> np.ndarray:
        """Return the text index of each position but the last. Texts include their leading space."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths + 1)

    def translate(self, encoder: Callable[[str], int]) -> np.ndarray:
        """Map every character to its code, calling ``encoder`` once per distinct character."""
        if encoder not in self._codes:
            lookup = np.zeros(int(self.points.max()) + 1, np.uint32)
            distinct_points = np.flatnonzero(np.bincount(self.points))
            lookup[distinct_points] = [encoder(chr(point)) for point in distinct_points]
            self._codes[encoder] = lookup.take(self.points)
        return self._codes[encoder]

    def words(self, encoder: Callable[[str], int] = word_character) -> WordBatch:
        """Tokenize into runs of nonzero character codes. Words with equal codes hash equally."""
        codes = self.translate(encoder)
        in_word = codes != 0
        in_non_cjk_word = in_word & (
            (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(in_non_cjk_word[1:] & in_non_cjk_word[:-1])
        starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
        ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1
        word_counts = np.diff(np.searchsorted(starts, self.starts), append=len(starts))
        text_indices = np.repeat(np.arange(len(self)), word_counts)
        text_offsets = self.starts[text_indices]
        return WordBatch(
            hash_segments(codes, starts),
            text_indices,
            starts - text_offsets,
            ends - text_offsets,
        )

    def stems(self, words: WordBatch, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word, using the default :meth:`words` encoder."""
        codes = self.translate(word_character)
        starts = words.starts + self.starts[words.owners]
        hashes = np.zeros(len(starts), np.uint64)
        word_lengths = words.ends - words.starts
        for offset in range(length):
            hashes = mix64(
                hashes
                + codes.take(starts + offset, mode="clip") * (offset < word_lengths)
            )
        return hashes
