"""Remove repeated byte strings using a sparse suffix array built by prefix doubling.

Sorting every suffix would shuffle about twenty bytes per byte of text in each iteration. Instead,
as in sparse suffix arrays for maximal matches (Khan et al., 2009; Grabowski and Raniszewski, 2015),
only a sample is sorted, and the match boundaries are then found in the text:

1. Sample the suffixes that start at the minimizer of a window. Equal windows have the same
   minimizer, so no repeat is missed. A suffix's initial rank is the 64-bit hash of its minimizer,
   which is half a window long. If the minimizer is unique, so are the windows that contain it.
2. Rank the remaining suffixes by prefix doubling. Windows inside a prefix that occurred earlier are
   repeats. This resolves the interior of every long repeat without shuffling any text.
3. Compare the unresolved windows, at the boundaries of repeats, byte for byte with the other
   unresolved windows of the same initial rank. These always include a window's first occurrence.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, pmod, when, xxhash64

from chandlery.llm.batches import (
    Batches,
    Columns,
    flatten_bytes,
    flat_map,
    map_batches,
    map_groups,
    numbers,
)
from chandlery.llm.corpus import (
    collect_by_document,
    deduplicate_documents,
    eager_shuffle_cleanup,
    select_text_bytes,
)
from chandlery.llm.prefix_doubling import (
    discard_unique,
    sort_by_position,
    map_sections,
    find_repeated_prefixes,
    compute_salts,
)
from chandlery.llm.spans import GlobalOffsets, remove_spans, merge_spans, expand_spans
from chandlery.llm.windows import segment_by_minimizer
from chandlery.operators.joins import join_lookup
from chandlery.storage.scratch import materialize, release_materialized

MIN_BYTES = 100
MAX_SEGMENTS_PER_TASK = 1_000

# A segment is the run of windows starting in [`start`, `end`) that share the minimizer hash `rank`.
_SEGMENT_SCHEMA = "doc_id long, start int, end int, rank long"
_SPAN_COLUMNS = ["doc_id", "start", "end"]
_NARROWING_FACTOR = 8


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    task_stretches: int = MAX_SEGMENTS_PER_TASK,
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs earlier in the input.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Windows may overlap but never cross document boundaries.

    Returns one row per document with ``doc_id``, ``n_bytes``, the merged ``removed`` spans
    (``start``, ``end``; zero-based, half-open) and the ``kept`` bytes. ``kept`` is binary because a
    span may split a multi-byte character. Null text is treated as empty. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input produces empty
    output.

    ``task_stretches`` limits how many segments a task compares at once. It does not affect results.
    """
    if min_bytes < 1 or task_stretches < 2:
        raise ValueError("min_bytes must be at least 1 and task_stretches at least 2")
    texts = select_text_bytes(deduplicate_documents(docs))
    with eager_shuffle_cleanup(docs.sparkSession):
        repeats = _find_repeated_windows(texts, min_bytes, task_stretches)

    def remove_repeats(
        doc_id: int, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        starts, ends = merge_spans(starts, ends + min_bytes - 1)
        removed = list(zip(starts.tolist(), ends.tolist()))
        yield doc_id, len(text), removed, remove_spans(text, starts, ends)

    return flat_map(
        texts.join(collect_by_document(repeats, "start", "end"), "doc_id", "left"),
        remove_repeats,
        "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary",
    )


def _find_repeated_windows(
    texts: DataFrame, width: int, max_segments: int
) -> DataFrame:
    """Return spans that together cover the start offsets of all windows that occurred earlier."""
    gram = width // 2 + 1
    sample = map_batches(
        texts,
        partial(_sample_suffixes, width, gram),
        "doc_id long, start int, rank long, before int, windows int, salt int",
    )
    candidates = materialize(discard_unique(sample), "suffixes")
    start = col("start")
    suffixes = candidates.select("doc_id", "start", (start + gram).alias("end"), "rank")
    resolved = reduce(DataFrame.union, find_repeated_prefixes(suffixes, width))

    segment_start = start - col("before")
    segments = candidates.select(
        "doc_id", segment_start, segment_start + col("windows"), "rank"
    )
    combined = segments.toDF(*_SPAN_COLUMNS, "rank").unionByName(
        resolved, allowMissingColumns=True
    )
    unresolved = materialize(
        map_sections(combined, _trim_resolved_spans, _SEGMENT_SCHEMA), "open-windows"
    )
    release_materialized(candidates)
    return resolved.union(
        _compare_segments(texts, unresolved, width, gram, max_segments)
    )


def _sample_suffixes(width: int, gram: int, batches: Batches) -> Iterator[Columns]:
    """Yield each sampled suffix with its distance from its first window and its window count."""
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        doc_idx, start, end, anchor, ranks = segment_by_minimizer(
            data, offsets[:-1], offsets[1:], width, gram
        )
        position = batch["doc_id"].take(doc_idx), anchor - offsets[doc_idx]
        yield *position, ranks, anchor - start, end - start, compute_salts(ranks)


def _trim_resolved_spans(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Given complete sections, trim the resolved spans (rows with a null rank) off the segments."""
    doc_ids, starts, ends = numbers(batch, *_SPAN_COLUMNS)
    offset_map = GlobalOffsets(doc_ids)
    starts, ends = offset_map.places(starts), offset_map.places(ends)
    is_resolved = np.array(batch["rank"].is_null())
    resolved_starts, resolved_ends = (
        np.append(-1, bounds)
        for bounds in merge_spans(starts[is_resolved], ends[is_resolved])
    )
    starts = np.maximum(
        starts, resolved_ends[np.searchsorted(resolved_starts, starts, "right") - 1]
    )
    last_idx = np.searchsorted(resolved_starts, ends) - 1
    ends = np.where(resolved_ends[last_idx] >= ends, resolved_starts[last_idx], ends)
    non_empty = starts < ends
    yield *offset_map.spans(starts[non_empty], ends[non_empty]), batch["rank"].filter(
        non_empty
    )


def _compare_segments(
    texts: DataFrame, segments: DataFrame, width: int, gram: int, max_segments: int
) -> DataFrame:
    """Find the repeated windows in these segments by comparing their bytes.

    A rank with too many segments is split into parts. The first occurrence of each window in such a
    part is compared again, regrouped by a longer minimizer and eventually by the whole window.
    """
    segments_by_doc = collect_by_document(
        _split_skewed_ranks(segments, max_segments), "start", "end", "rank", "part"
    )

    def extract_segments(
        doc_id: int, text: bytes, *columns: np.ndarray
    ) -> Iterator[tuple]:
        for start, end, rank, part in zip(*(values.tolist() for values in columns)):
            yield doc_id, start, end, rank, part, text[start : end + width - 1]

    candidates = flat_map(
        texts.join(segments_by_doc, "doc_id"),
        extract_segments,
        f"{_SEGMENT_SCHEMA}, part long, text binary",
    )
    repeat_dfs = []
    while True:
        gram = width - (width - gram) // _NARROWING_FACTOR
        compare = partial(_compare_windows, width, gram)
        compared = map_groups(
            candidates, ["rank", "part"], compare, f"{_SEGMENT_SCHEMA}, text binary"
        )
        compared = materialize(compared, "compared-windows")
        release_materialized(segments)
        repeat_dfs.append(compared.filter("rank IS NULL").select(*_SPAN_COLUMNS))
        unresolved = compared.filter("rank IS NOT NULL")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, repeat_dfs)
        candidates = _split_skewed_ranks(unresolved, max_segments)


def _split_skewed_ranks(segments: DataFrame, max_segments: int) -> DataFrame:
    """Drop segments with a unique rank and add a ``part`` salt: 1-based for split ranks, else 0."""
    rank_counts = segments.groupBy("rank").count().filter("count > 1")
    n_parts = ceil(col("count") / max_segments)
    part = when(n_parts > 1, pmod(xxhash64("doc_id", "start"), n_parts) + 1).otherwise(
        0
    )
    return (
        join_lookup(segments, rank_counts, ["rank"])
        .withColumn("part", part)
        .drop("count")
    )


def _compare_windows(
    width: int, next_gram: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield spans of windows that occurred earlier in the batch, then the unresolved segments."""
    batch = sort_by_position(batch)
    doc_ids, starts, parts = numbers(batch, "doc_id", "start", "part")
    data, offsets = flatten_bytes(batch["text"])
    row_idx, data_offsets = expand_spans(offsets[:-1], offsets[1:] - width + 1)
    window_buffer = pa.py_buffer(sliding_window_view(data, width)[data_offsets])
    windows = pa.Array.from_buffers(
        pa.binary(width), len(data_offsets), [None, window_buffer]
    )
    # Dictionary codes are assigned in order of first occurrence.
    codes = windows.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    doc_offsets = starts[row_idx] + data_offsets - offsets[row_idx]

    first, last = _find_runs(~is_first, row_idx)
    yield doc_ids[row_idx[first]], doc_offsets[first], doc_offsets[last] + 1, *[
        pa.nulls(len(first))
    ] * 2

    is_unresolved = is_first & (parts[row_idx] > 0)
    if is_unresolved.any():
        next_segments = segment_by_minimizer(
            data, offsets[:-1], offsets[1:], width, next_gram
        )
        segment_idx, _ = expand_spans(next_segments.start, next_segments.end)
        first, last = _find_runs(is_unresolved, segment_idx)
        segment_texts = [
            data[start : end + width].tobytes()
            for start, end in zip(data_offsets[first], data_offsets[last])
        ]
        ranks = next_segments.key[segment_idx[first]]
        yield doc_ids[row_idx[first]], doc_offsets[first], doc_offsets[
            last
        ] + 1, ranks, segment_texts


def _find_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive True values within a group."""
    is_boundary = ~(mask[1:] & mask[:-1] & (group_ids[1:] == group_ids[:-1]))
    is_run_start = np.append(True, is_boundary)
    is_run_end = np.append(is_boundary, True)
    return np.flatnonzero(mask & is_run_start), np.flatnonzero(mask & is_run_end)
