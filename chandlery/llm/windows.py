"""Sliding-window hashes and minimizers over bytes or word hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The increment, shifts and multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31

# Windows per chunk, sized so that the working set fits in the CPU cache.
_STEP = 2**15


class Segments(NamedTuple):
    """Runs of consecutive windows sharing a minimizer. Offsets index the full symbol array.

    Windows starting in ``[start, end)`` belong to the text at index ``text``. Their minimizer
    starts at ``anchor`` and has the hash ``key``.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


def window_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` uint8 or uint64 symbols."""
    if len(symbols) < window_size:
        return np.empty(0, np.uint64)
    initial_size = 1
    if symbols.dtype == np.uint8 and window_size >= 8:
        symbols = np.ndarray(len(symbols) - 7, "<u8", symbols, strides=1)
        initial_size = 8
    hashes = symbols.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(initial_size, window_size), 1):
        hashes = (
            _mix(hashes[:-step] + np.uint64(level * _INCREMENT % 2**64)) + hashes[step:]
        )
    return _mix(hashes)


def segment_by_minimizer(
    symbols: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    window_size: int,
    ngram_size: int,
) -> Segments:
    """Group the sliding windows of each text ``symbols[start:end]`` into segments by minimizer.

    A window's minimizer is its n-gram of ``ngram_size`` symbols with the smallest hash, leftmost on
    a tie. Identical windows have the same minimizer regardless of position, and adjacent windows
    usually share one.
    """
    window_count = len(symbols) - window_size + 1
    position_mask = np.uint64(2 ** (_STEP + window_size).bit_length() - 1)
    segment_chunks = [np.empty((3, 0), np.int64)]
    prev_anchor = -1
    for offset in range(0, window_count, _STEP):
        hashes = window_hashes(
            symbols[offset : offset + _STEP + window_size - 1], ngram_size
        )
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(ngram_size, window_size, overlap=ngram_size - 1):
            minima = np.minimum(minima[:-step], minima[step:])
        positions = (minima & position_mask).view(np.int64)
        boundaries = np.flatnonzero(
            np.append(offset + positions[0] != prev_anchor, minima[1:] != minima[:-1])
        )
        anchors = positions[boundaries]
        prev_anchor = offset + positions[-1]
        segment_chunks.append(
            np.stack(
                [offset + boundaries, offset + anchors, hashes[anchors].view(np.int64)]
            )
        )

    start, anchor, key = np.concatenate(segment_chunks, axis=1)
    end = np.append(start, window_count)[1:]
    text_index = np.maximum(np.searchsorted(text_starts, anchor, "right") - 1, 0)
    start, end = np.maximum(start, text_starts[text_index]), np.minimum(
        end, text_ends[text_index] - window_size + 1
    )
    return Segments(
        *(column[start < end] for column in (text_index, start, end, anchor, key))
    )


def _doubling_steps(
    current_size: int, target_size: int, overlap: int = 0
) -> Iterator[int]:
    """Yield offsets at which to merge a window with a later one until it spans ``target_size``."""
    while current_size < target_size:
        step = min(current_size - overlap, target_size - current_size)
        yield step
        current_size += step


def _mix(values: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(_LAST_SHIFT)
    return values
