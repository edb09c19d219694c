"""Chunked tokenization and hashing that keeps memory overhead low for very long texts."""

import re
import sys
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import AnyStr

import numpy as np
from xxhash import xxh64_intdigest

CHUNK_LENGTH = 2**16
WORD_PATTERN = re.compile(r"\w+")

_WHITESPACE_PATTERN = re.compile(rb"\s")
_NON_WORD_PATTERN = re.compile(r"\W")
# Matches the seed of Spark's xxhash64, so the hashes can be reproduced in SQL.
_SEED = 42
# Any large odd number works, since odd numbers are invertible modulo 2**64.
_BASE = 0xD1342543DE82EF95


def chunk_text(
    text: AnyStr, boundary: re.Pattern, min_length: int = CHUNK_LENGTH
) -> Iterator[AnyStr]:
    """Yield chunks, ending each at the first ``boundary`` match after ``min_length`` characters."""
    start = 0
    while start < len(text):
        match = boundary.search(text, start + min_length)
        end = match.start() if match else len(text)
        yield text[start:end]
        start = end


def tokenize_whitespace(text: bytes) -> Iterator[list[bytes]]:
    """Split bytes on ASCII whitespace, yielding tokens in bounded batches."""
    return (chunk.split() for chunk in chunk_text(text, _WHITESPACE_PATTERN))


def tokenize_words(text: str) -> Iterator[list[str]]:
    """Extract runs of Unicode word characters, yielding tokens in bounded batches."""
    return map(WORD_PATTERN.findall, chunk_text(text, _NON_WORD_PATTERN))


def shingles(
    word_batches: Iterable[list], size: int, separator: AnyStr
) -> Iterator[list[AnyStr]]:
    """Yield ``size``-word shingles joined by ``separator``, including those that span batches."""
    words = []
    for batch in word_batches:
        words = words[max(len(words) - size + 1, 0) :] + batch
        yield list(
            map(separator.join, zip(*(words[offset:] for offset in range(size))))
        )


def hashes_of(strings: list) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    return np.fromiter(
        map(xxh64_intdigest, strings, repeat(_SEED)), np.uint64, len(strings)
    )


class WordHasher:
    """Finds and hashes the same words as ``tokenize_words`` without allocating a string per word.

    Each word gets a polynomial hash of its code points, computed as the difference of two prefix
    sums and normalized to the word's start offset.
    """

    def __init__(self):
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        self._in_word = np.strings.isalnum(characters) | (characters == "_")
        self._powers = _powers(2 * CHUNK_LENGTH)

    def words_of(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's unsigned 64-bit hash and its start and end character offsets."""
        hashes = [np.empty(0, np.uint64)]
        boundaries = [np.empty(0, np.int64)]
        offset = 0
        for chunk in chunk_text(text, _NON_WORD_PATTERN):
            code_points = np.frombuffer(f" {chunk} ".encode("utf-32-le"), "<u4").astype(
                np.int64
            )
            is_word_char = self._in_word[code_points]
            local_boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
            use_cached_powers = len(code_points) <= 2 * CHUNK_LENGTH
            powers, inverse_powers = (
                self._powers if use_cached_powers else _powers(len(code_points))
            )
            prefix_sums = (
                code_points.view(np.uint64) * powers[: len(code_points)]
            ).cumsum()[local_boundaries]
            hashes.append(
                (prefix_sums[1::2] - prefix_sums[::2])
                * inverse_powers[local_boundaries[::2]]
            )
            boundaries.append(local_boundaries + offset)
            offset += len(chunk)
        boundaries = np.concatenate(boundaries)
        return np.concatenate(hashes), boundaries[::2], boundaries[1::2]


def _powers(count: int) -> list[np.ndarray]:
    """Return the first ``count`` powers of the hash base and of its modular inverse."""
    return [
        np.full(count, base, np.uint64).cumprod()
        for base in (_BASE, pow(_BASE, -1, 2**64))
    ]
