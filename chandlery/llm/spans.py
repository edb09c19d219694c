"""Interval operations on half-open spans, represented as parallel arrays of starts and ends."""

import numpy as np

_OFFSET_BITS = 32


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans, and return them sorted by start."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def expand_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into parallel arrays of span index and position, one entry per position."""
    lengths = ends - starts
    span_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        span_indices,
        np.arange(len(span_indices)) + (ends - np.cumsum(lengths))[span_indices],
    )


def remove_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the spans from ``text``. Spans must be sorted and non-overlapping."""
    retained_spans = zip([0, *ends.tolist()], [*starts.tolist(), len(text)])
    return b"".join(text[start:end] for start, end in retained_spans)


class GlobalOffsets:
    """Maps the documents of a batch to disjoint ranges of global offsets, ordered by document id.

    This allows spans from many documents to be merged and searched in a single call.
    """

    def __init__(self, doc_ids: np.ndarray):
        self._ids, doc_indices = np.unique(doc_ids, return_inverse=True)
        self._origins = doc_indices.astype(np.int64) << _OFFSET_BITS

    def places(self, offsets: np.ndarray) -> np.ndarray:
        """Convert one document-relative offset per row to a global offset."""
        return self._origins + offsets

    def doc_ids(self, global_offsets: np.ndarray) -> np.ndarray:
        """Return the document id for each global offset."""
        return self._ids[global_offsets >> _OFFSET_BITS]

    def offsets(self, global_offsets: np.ndarray) -> np.ndarray:
        """Convert global offsets back to document-relative offsets."""
        return global_offsets & (2**_OFFSET_BITS - 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Convert global spans to ``doc_id``, ``start`` and ``end`` columns."""
        return [self.doc_ids(starts), self.offsets(starts), self.offsets(ends)]
