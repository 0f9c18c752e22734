"""Vectorized word splitting for batches of texts. Works on bytes, as all separators are ASCII."""

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.batches import sizes_to_offsets

_SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# 2^64 divided by the golden ratio: an odd multiplier that mixes well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables that define word boundaries by mapping every separator to a space.
WHITE_SPACE_TRANSLATION = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_WHITE_SPACE_TRANSLATION = WHITE_SPACE_TRANSLATION.lower()
LOWER_ALPHANUMERIC_TRANSLATION = bytes.maketrans(
    _NON_ALPHANUMERIC, b" " * len(_NON_ALPHANUMERIC)
).lower()


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Attributes:
        counts: the number of words in each text.
        bounds: the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: list[bytes], translation_table: bytes) -> None:
        raw = np.frombuffer(
            b" ".join([*texts, b""]).translate(translation_table), np.uint8
        )
        is_word_byte = raw != _SPACE
        is_terminator = np.zeros_like(is_word_byte)
        is_terminator[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
        single_spaced = raw[is_word_byte | is_terminator]
        self._spaced = single_spaced.tobytes()
        self._starts = np.concatenate(
            [[0], np.flatnonzero(single_spaced == _SPACE) + 1]
        )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(np.flatnonzero(is_terminator), text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Return the words in each non-empty ``[start, stop)`` range, joined by single spaces."""
        spans = map(
            slice, self._starts[starts].tolist(), (self._starts[stops] - 1).tolist()
        )
        return map(self._spaced.__getitem__, spans)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and stop of each sliding window of ``size`` words.

        A non-empty text with fewer words produces a single window.
        """
        starts = np.arange(len(self))
        text_ends = self.bounds[1:][self.owners]
        is_valid = (starts + size <= text_ends) | (starts == self.bounds[self.owners])
        return (
            self.owners[is_valid],
            starts[is_valid],
            np.minimum(starts + size, text_ends)[is_valid],
        )

    def coded(self) -> tuple[np.ndarray, list[bytes]]:
        """Dictionary-encode the words; return indices and a vocabulary of space-terminated words."""
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(self._spaced)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self), buffers
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return encoded.indices.to_numpy().astype(np.int64), vocabulary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        codes, vocabulary = self.coded()
        return hash_words(vocabulary)[codes]


def hash_words(vocabulary: list[bytes]) -> np.ndarray:
    """Return the 64-bit hash of each word in the vocabulary."""
    return np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))


def ngram_keys(hashes: np.ndarray, max_n: int) -> list[np.ndarray]:
    """Return a 64-bit key for the n-gram starting at each word, for n from 1 to ``max_n``.

    N-grams can cross text boundaries; callers must filter those out.
    """
    keys = [hashes]
    for shift in range(1, max_n):
        prefixes = keys[-1][:-1]
        keys.append(
            (prefixes ^ (prefixes >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[shift:]
        )
    return keys
