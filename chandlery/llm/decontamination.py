"""Benchmark contamination detection using SimHash over item-sized sliding windows.

Texts are case-folded and tokenized into words, so matching ignores case, punctuation and layout.
Shingles are weighted by character length, since longer phrases are more distinctive. For each item
length, a window of that length slides over the document:

1. Compute each window's weighted SimHash, skipping windows that overlap too little with the
   benchmark as a whole to pass step 3.
2. Look up candidate items, indexed by each of their eight fingerprint bytes. A fingerprint within
   ``radius`` bits of the window's is within ``radius // 8`` bits in at least one byte, so probing
   those byte values finds it.
3. Verify candidates by the weighted Jaccard similarity of the two multisets of shingle strings.

The index is sent to the executors, so documents are not shuffled. Large benchmarks are processed in
blocks.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from chandlery.llm.batches import flat_map
from chandlery.llm.corpus import (
    deduplicate_documents,
    text_bytes,
    select_text_bytes,
    exclude_documents,
)
from chandlery.llm.simhash import unpack_bits, majority_vote
from chandlery.llm.spans import expand_spans
from chandlery.llm.windows import window_hashes
from chandlery.llm.words import WordHasher, tokenize_words, shingles
from chandlery.storage.scratch import materialize
from chandlery.storage.table import create_small_df

BLOCK_BYTES = 2**24

_LEAK_SCHEMA = "doc_id long, item_id long, start_word long, n_words long, distance int, similarity double"
_STARTS_PER_STEP = 256
_WINDOWS_PER_PROBE = 1024
_WINDOW_CACHE_SIZE = 256


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a document window to a benchmark item.

    An exact match has Hamming distance 0. At similarity 0.8 the distance averages about 10 bits,
    and roughly 97% of such windows are within 15.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per ``doc_id`` and benchmark ``item_id`` found in that document.

    ``start_word``, ``n_words``, ``distance`` and ``similarity`` describe the most similar window,
    or the first on a tie. A document shorter than the item is treated as a single window. Texts and
    items that are null or shorter than one shingle never match. Documents with a null id are
    dropped, the rest are deduplicated by id, and duplicate items count once. Other columns are
    ignored, and the result is empty if either input is. Documents are scanned once per
    ``block_bytes`` of items, which bounds the index size without affecting the result.
    """
    return _find_leaks_by_block(
        deduplicate_documents(docs), benchmark, config, block_bytes
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    docs = deduplicate_documents(docs)
    return exclude_documents(
        docs, _find_leaks_by_block(docs, benchmark, config, BLOCK_BYTES)
    )


class ShingledText(NamedTuple):
    """Case-folded ``text`` with the hash, weight and character span of each shingle."""

    text: str
    hashes: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Shingler:
    """Splits texts into shingles of ``size`` words."""

    def __init__(self, size: int):
        self._size = size
        self._hasher = WordHasher()

    def hashed(self, text: bytes) -> ShingledText:
        """Compute the hash, weight and span of every shingle in the text."""
        casefolded = text.decode(errors="replace").casefold()
        word_hashes, starts, ends = self._hasher.words_of(casefolded)
        offsets = np.append(0, (ends - starts + 1).cumsum())
        weights = offsets[self._size :] - offsets[: -self._size] - 1
        hashes = window_hashes(word_hashes, self._size)
        return ShingledText(
            casefolded, hashes, weights, starts[: len(hashes)], ends[self._size - 1 :]
        )

    def similarity(self, left: str, right: str) -> float:
        """Return the exact weighted Jaccard similarity of two case-folded texts with shingles."""
        left_counts, right_counts = (
            Counter(
                chain.from_iterable(shingles(tokenize_words(text), self._size, " "))
            )
            for text in (left, right)
        )
        intersection = left_counts & right_counts
        union = left_counts | right_counts
        return sum(map(len, intersection.elements())) / sum(map(len, union.elements()))


def _find_leaks_by_block(
    docs: DataFrame, items: DataFrame, config: MatchConfig, block_bytes: int
) -> DataFrame:
    items = items.select(col("item_id").cast("long"), text_bytes()).distinct()
    shingler = Shingler(config.shingle_words)
    results = [create_small_df(docs.sparkSession, [], _LEAK_SCHEMA)]
    for block in _iter_item_blocks(items.toLocalIterator(), shingler, block_bytes):
        leaks = flat_map(
            select_text_bytes(docs),
            _ItemIndex(block, shingler, config).leaks_in,
            _LEAK_SCHEMA,
        )
        results.append(materialize(leaks, "leaks"))
    return reduce(DataFrame.union, results)


def _iter_item_blocks(
    items: Iterable[Row], shingler: Shingler, block_bytes: int
) -> Iterator[list[tuple]]:
    """Yield (id, text, shingle hashes, weights) tuples in blocks of about ``block_bytes``."""
    block, n_bytes = [], 0
    for item_id, text in items:
        item = shingler.hashed(text)
        if len(item.hashes):
            block.append((item_id, item.text, item.hashes, item.weights))
            n_bytes += len(text)
        if n_bytes >= block_bytes:
            yield block
            block, n_bytes = [], 0
    if block:
        yield block


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.insert(np.cumsum(values, axis=0), 0, 0, axis=0)


class _ItemIndex:
    """Index of a block of items, keyed by item length, fingerprint byte position and byte value."""

    def __init__(self, block: list[tuple], shingler: Shingler, config: MatchConfig):
        self._shingler, self._matching = shingler, config
        self._ids, self._texts, hashes, weights = zip(*block)
        self._known = pd.Index(np.unique(np.concatenate(hashes)))
        self._totals = np.array([w.sum() for w in weights])
        self._least_shared = config.min_similarity * self._totals.min()
        bit_weights = np.array([w @ unpack_bits(h) for h, w in zip(hashes, weights)])
        self._prints = majority_vote(bit_weights, self._totals[:, None])

        self._sizes, size_ids = np.unique(list(map(len, weights)), return_inverse=True)
        slots = self._slots(size_ids, self._prints).ravel()
        self._listed = np.argsort(slots, kind="stable") // 8
        self._slot_starts = _prefix_sums(
            np.bincount(slots, minlength=len(self._sizes) * 2048)
        )
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(256)) <= config.radius // 8
        )

    def leaks_in(self, doc_id: int, text: bytes) -> Iterator[tuple]:
        """Return the best-matching window for each item found in the text."""
        doc = self._shingler.hashed(text)
        # Cache similarities: a text that repeats an item produces many identical windows.
        cached_similarity = lru_cache(_WINDOW_CACHE_SIZE)(self._shingler.similarity)
        best_matches = {}
        for starts, ends, size_ids, fingerprints in self._windows(
            doc.hashes, doc.weights
        ):
            for window, item, distance in self._near_items(size_ids, fingerprints):
                start = int(starts[window])
                end = int(ends[window])
                excerpt = doc.text[doc.starts[start] : doc.ends[end - 1]]
                similarity = cached_similarity(excerpt, self._texts[item])
                if item not in best_matches or similarity > best_matches[item][-1]:
                    n_words = end - start + self._matching.shingle_words - 1
                    best_matches[item] = (
                        doc_id,
                        self._ids[item],
                        start,
                        n_words,
                        distance,
                        similarity,
                    )
        return (
            leak
            for leak in best_matches.values()
            if leak[-1] >= self._matching.min_similarity
        )

    def _windows(self, hashes: np.ndarray, weights: np.ndarray) -> Iterator[tuple]:
        """Yield the starts, ends, size ids and fingerprints of candidate windows in batches."""
        overlap_weights = weights * (self._known.get_indexer(hashes) >= 0)
        for offset in range(0, len(hashes), _STARTS_PER_STEP):
            span = slice(offset, offset + _STARTS_PER_STEP + self._sizes[-1])
            # The 0.5 tolerance stops rounding errors from pruning a window right at the threshold.
            if overlap_weights[span].sum() + 0.5 < self._least_shared:
                continue
            cum_weight = _prefix_sums(weights[span])
            cum_overlap = _prefix_sums(overlap_weights[span])
            starts = np.arange(min(_STARTS_PER_STEP, len(hashes) - offset))[:, None]
            ends = np.minimum(starts + self._sizes, len(cum_weight) - 1)
            in_bounds = offset + starts <= np.maximum(len(hashes) - self._sizes, 0)
            min_overlap = self._matching.min_similarity * (
                cum_weight[ends] - cum_weight[starts]
            )
            candidates = np.argwhere(
                in_bounds
                & (cum_overlap[ends] - cum_overlap[starts] + 0.5 >= min_overlap)
            )

            cum_votes = _prefix_sums(unpack_bits(hashes[span]) * weights[span, None])
            for batch_start in range(0, len(candidates), _WINDOWS_PER_PROBE):
                start, size_id = candidates[
                    batch_start : batch_start + _WINDOWS_PER_PROBE
                ].T
                end = ends[start, size_id]
                fingerprints = majority_vote(
                    cum_votes[end] - cum_votes[start],
                    (cum_weight[end] - cum_weight[start])[:, None],
                )
                yield offset + start, offset + end, size_id, fingerprints

    def _near_items(
        self, size_ids: np.ndarray, fingerprints: np.ndarray
    ) -> list[list[int]]:
        """Return [window index, item index, distance] for same-size pairs within the radius."""
        probes = (self._slots(size_ids, fingerprints)[..., None] ^ self._flips).ravel()
        probe, position = expand_spans(
            self._slot_starts[probes], self._slot_starts[probes + 1]
        )
        window = probe // (8 * len(self._flips))
        item = self._listed[position]
        diff_bits = (
            fingerprints.view(np.uint64)[window, 0]
            ^ self._prints.view(np.uint64)[item, 0]
        )
        candidates = np.column_stack([window, item, np.bitwise_count(diff_bits)])
        return np.unique(
            candidates[candidates[:, 2] <= self._matching.radius], axis=0
        ).tolist()

    @staticmethod
    def _slots(size_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (size_ids[:, None] * 8 + np.arange(8)) * 256 + fingerprints
