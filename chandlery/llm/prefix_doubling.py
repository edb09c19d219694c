"""Rank sampled suffixes using distributed prefix doubling.

Each row is a suffix: its ``doc_id`` and ``start``, and the ``rank`` of its prefix up to ``end``.
Equal ranks imply equal prefixes. Each iteration pairs a suffix with the furthest suffix that starts
within its prefix (its partner), sorts the rank pairs and re-ranks the rows, roughly doubling every
prefix length. A suffix is dropped once its rank is unique or its prefix exceeds the threshold.

The sort uses range partitioning with the position as its last key to avoid skew, so even a prefix
that makes up a third of the corpus is spread over many tasks. Such a prefix gets a separate rank
and first occurrence in each task.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, shiftleft, shiftright

from chandlery.llm.batches import (
    Batches,
    Columns,
    group_start_mask,
    map_batches,
    map_groups,
    numbers,
)
from chandlery.llm.spans import GlobalOffsets, merge_spans
from chandlery.storage.scratch import materialize, release_materialized

_RANK_PAIR_KEY = ["rank", "partner_rank", "offset"]
_POSITION_KEY = ["doc_id", "start"]
_RANKED_SCHEMA = "doc_id long, start int, end int, rank long, repeated boolean"
_PAIRED_SCHEMA = (
    "doc_id long, start int, end int, rank long, partner_rank long, offset int"
)
_ROW_BITS = 36
_UNIQUE_MARKER = -1
_SECTION_BITS = 18


def compute_salts(ranks: np.ndarray) -> np.ndarray:
    """Compute the salts that ``discard_unique`` uses to partition a batch of initial ranks.

    A rank that repeats within the batch is a known duplicate. Only its first suffix (salt 0) must
    be co-located with those from other tasks; the rest are salted by row index to avoid skew.
    Ranks that occur once in the batch get ``_UNIQUE_MARKER``.
    """
    ranks = pd.Index(ranks)
    unsalted = np.where(ranks.duplicated(keep="last"), 0, _UNIQUE_MARKER)
    return np.where(ranks.duplicated(), np.arange(len(ranks)), unsalted)


def discard_unique(suffixes: DataFrame) -> DataFrame:
    """Sort each partition by initial ``rank``, then drop known-unique suffixes and ``salt``."""

    def filter_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            maybe_shared = _may_be_shared(group_start_mask(batch, ["rank"]))
            maybe_shared |= batch["salt"].to_numpy() != _UNIQUE_MARKER
            yield batch.drop_columns("salt").filter(maybe_shared).columns

    partitioned = suffixes.repartition("rank", greatest("salt", lit(0)))
    schema = suffixes.drop("salt").schema.toDDL()
    return map_batches(partitioned.sortWithinPartitions("rank"), filter_batches, schema)


def map_sections(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``map_groups`` per document, splitting long documents into sections of bounded size.

    Suffixes cannot be paired across a section boundary, which leaves a few more windows unresolved.
    """
    section_index = shiftright("start", _SECTION_BITS).cast("long")
    section_key = col("doc_id").bitwiseXOR(shiftleft(section_index, 32 + _SECTION_BITS))
    return map_groups(df.withColumn("section", section_key), ["section"], func, schema)


def sort_by_position(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Sort the batch by ``doc_id`` and ``start``."""
    doc_ids, starts = numbers(batch, *_POSITION_KEY)
    return batch.take(np.argsort(GlobalOffsets(doc_ids).places(starts)))


def find_repeated_prefixes(suffixes: DataFrame, threshold: int) -> list[DataFrame]:
    """Find spans (``doc_id``, ``start``, ``end``) of repeated ``threshold``-byte windows.

    Each span covers the windows' start offsets. Returns one materialized DataFrame per iteration.
    """
    repeat_dfs = []
    ranked = suffixes.withColumn("repeated", lit(False))
    previous = suffixes
    while True:
        paired = map_sections(
            ranked, partial(_resolve_or_pair_suffixes, threshold), _PAIRED_SCHEMA
        )
        paired = materialize(paired, "rank-pairs")
        release_materialized(previous)
        repeat_dfs.append(
            materialize(
                paired.where("rank IS NULL").select(*_POSITION_KEY, "end"), "repeats"
            )
        )
        pairs = paired.where("rank IS NOT NULL")
        previous = paired
        if pairs.isEmpty():
            release_materialized(paired)
            return repeat_dfs
        partitioned = pairs.repartitionByRange(*_RANK_PAIR_KEY, *_POSITION_KEY)
        ranked = map_batches(
            partitioned.sortWithinPartitions(*_RANK_PAIR_KEY, *_POSITION_KEY),
            _rerank,
            _RANKED_SCHEMA,
        )


def _rerank(batches: Batches) -> Iterator[Columns]:
    """Assign a new rank to each run of equal pairs and flag all but its first row ``repeated``."""
    last_rank = TaskContext.get().partitionId() << _ROW_BITS
    last_row = None
    for batch in batches:
        is_run_start = group_start_mask(batch, _RANK_PAIR_KEY)
        is_run_start[0] = last_row is None or not last_row.equals(
            batch.select(_RANK_PAIR_KEY)[:1]
        )
        ranks = last_rank + np.cumsum(is_run_start)
        last_rank = ranks[-1]
        last_row = batch.select(_RANK_PAIR_KEY)[-1:]
        maybe_shared = _may_be_shared(is_run_start)
        prefixes = batch.select([*_POSITION_KEY, "end"]).filter(maybe_shared)
        yield *prefixes.columns, ranks[maybe_shared], ~is_run_start[maybe_shared]


def _may_be_shared(is_run_start: np.ndarray) -> np.ndarray:
    """Mask out single-row runs, except boundary runs that may continue in another batch or task."""
    maybe_shared = ~is_run_start | np.append(~is_run_start[1:], True)
    maybe_shared[0] = True
    return maybe_shared


def _resolve_or_pair_suffixes(
    threshold: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    """Given complete sections, yield the spans of confirmed repeats, then the next rank pairs."""
    batch = sort_by_position(batch)
    doc_ids, starts, ends, ranks, repeated = numbers(
        batch, *_POSITION_KEY, "end", "rank", "repeated"
    )
    offset_map = GlobalOffsets(doc_ids)
    global_starts = offset_map.places(starts)
    global_ends = offset_map.places(ends)
    window_ends = global_ends - threshold + 1
    is_resolved = repeated & (global_starts < window_ends)
    spans = offset_map.spans(
        *merge_spans(global_starts[is_resolved], window_ends[is_resolved])
    )
    yield *spans, *[pa.nulls(len(spans[0]))] * len(_RANK_PAIR_KEY)

    # Stop extending a prefix once it contains every window that starts before the next suffix.
    partners = np.searchsorted(global_starts, global_ends, "right") - 1
    active = np.flatnonzero(
        (global_ends[partners] > global_ends)
        & (window_ends < np.roll(global_starts, -1))
    )
    partners = partners[active]
    offsets = starts[partners] - starts[active]
    yield doc_ids[active], starts[active], ends[partners], ranks[active], ranks[
        partners
    ], offsets
