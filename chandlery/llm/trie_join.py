"""Find all pairs of 64-bit fingerprints within a Hamming distance using a binary trie self-join.

Nodes at the same depth are traversed in pairs. Descending to children with different bits adds one
to the distance, and a pair is pruned once it exceeds the maximum.

Near the root, this would pair every node with hundreds of others. However, fingerprints within
distance ``d`` match on at least one of ``d + 1`` bit blocks. Each block therefore gets a trie with
that block as the prefix, and nodes at the end of the prefix are paired only with themselves. Spark
splits node pairs with too many fingerprints for one task; the rest are traversed to the leaves
within a task.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    least,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from chandlery.llm.batches import Columns, group_start_mask, map_groups, numbers
from chandlery.operators.joins import join_lookup
from chandlery.storage.scratch import materialize

MAX_ROWS_PER_TASK = 50_000

_BITS = 64
_LEVELS_PER_PASS = 3
_PAIRS_PER_STEP = 2**15
# Identifies a node pair: its trie and depth, the smaller prefix, and the XOR of both prefixes.
_NODE_PAIR_KEY = ["trie", "depth", "node", "differing"]


def hamming_self_join(
    fingerprints: DataFrame,
    max_distance: int,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return each pair (``one``, ``other``) of fingerprints within ``max_distance`` exactly once.

    Expects distinct ``fingerprint`` values. Node pairs with more than ``max_rows_per_task``
    fingerprints are split before being assigned to a task; this does not affect the result.
    """
    if not 0 <= max_distance < _BITS or max_rows_per_task < 2:
        raise ValueError(f"max_distance must be below {_BITS} and task_rows at least 2")
    block = depth = _BITS // (max_distance + 1)
    df = fingerprints.select(
        "fingerprint", explode(lit([*range(max_distance + 1)])).alias("trie")
    )
    rotate_expr = f"shiftleft(fingerprint, trie * {block}) | fingerprint >>> ({_BITS} - trie * {block})"
    df = df.withColumns({"path": expr(rotate_expr), "differing": lit(0).cast("long")})
    bounded_dfs = []
    while True:
        df = _assign_node_pairs(df, depth)
        hot_keys = (
            df.groupBy(*_NODE_PAIR_KEY).count().filter(col("count") > max_rows_per_task)
        )
        hot_keys = materialize(hot_keys.drop("count"), "crowded")
        if hot_keys.isEmpty():
            break
        bounded_dfs.append(join_lookup(df, hot_keys, _NODE_PAIR_KEY, "anti"))
        levels = min(_LEVELS_PER_PASS, _BITS - depth)
        df = _descend_trie(
            join_lookup(df, hot_keys, _NODE_PAIR_KEY, "semi"), levels, max_distance
        )
        df = materialize(df, "node-pairs")
        depth = depth + levels

    find_links = partial(_find_subtree_links, block, max_distance)
    df = reduce(DataFrame.unionByName, bounded_dfs, df)
    return map_groups(df, _NODE_PAIR_KEY, find_links, "one long, other long")


def _assign_node_pairs(df: DataFrame, depth: int) -> DataFrame:
    prefix = shiftrightunsigned("path", _BITS - depth)
    paired_prefix = prefix.bitwiseXOR(col("differing"))
    pair_columns = {
        "depth": lit(depth),
        "node": least(prefix, paired_prefix),
        "in_greater": prefix > paired_prefix,
    }
    return df.withColumns(pair_columns)


def _descend_trie(df: DataFrame, levels: int, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per node it can still pair with, ``levels`` deeper."""
    shifted_mask = shiftleft("differing", levels)
    candidate_masks = array(
        *(shifted_mask.bitwiseOR(bits) for bits in range(2**levels))
    )
    valid_masks = F.filter(
        candidate_masks, lambda mask: bit_count(mask) <= max_distance
    )
    return df.withColumn("differing", explode(valid_masks))


def _find_subtree_links(
    block: int, max_distance: int, batch: pa.RecordBatch
) -> Iterator[Columns]:
    is_group_start = group_start_mask(batch, _NODE_PAIR_KEY)
    batch = batch.take(
        np.lexsort([batch["path"].to_numpy(), np.cumsum(is_group_start)])
    )
    fingerprints, paths, trie_ids, diff_masks, in_greater = numbers(
        batch, "fingerprint", "path", "trie", "differing", "in_greater"
    )
    starts = np.flatnonzero(is_group_start)
    ends = np.append(starts[1:], len(paths))
    left_ends = ends - np.add.reduceat(in_greater, starts)
    right_starts = np.where(diff_masks[starts] == 0, starts, left_ends)
    pairs = np.stack([starts, left_ends, right_starts, ends, np.zeros_like(starts)])

    for left, right in _find_near_leaf_pairs(paths, pairs, _BITS - block, max_distance):
        # A pair appears in every trie whose block matches. Deduplicate by keeping only the first.
        diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        shifts = np.uint64(block) * np.arange(max_distance + 1, dtype=np.uint64)
        block_matches = diff_bits[:, None] << shifts >> np.uint64(_BITS - block) == 0
        is_first_match = block_matches.argmax(axis=1) == trie_ids[left]
        yield fingerprints[left[is_first_match]], fingerprints[right[is_first_match]]


def _find_near_leaf_pairs(
    paths: np.ndarray, pairs: np.ndarray, height: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse the last ``height`` bits and yield row indices of leaves within ``max_distance``.

    A node is a range of the sorted paths. ``pairs`` has five rows: the left node's start and end,
    the right node's start and end (the same or a later node), and their accumulated distance.
    Traversal is depth-first over bounded chunks of pairs to limit memory use.
    """
    bit_prefix_sums = [
        np.append(0, np.cumsum(paths >> bit & 1)) for bit in range(height)
    ]
    stack = [(height, pairs)]
    while stack:
        height, pairs = stack.pop()
        left_start, left_end, right_start, right_end, distance = pairs
        non_empty = (left_start < left_end) & (right_start < right_end)
        # The last condition drops single leaves paired with themselves, and reversed pairs.
        pairs = pairs[
            :, non_empty & (distance <= max_distance) & (left_start + 1 < right_end)
        ]
        left_start, left_end, right_start, right_end, distance = pairs
        if height == 0:
            yield left_start, right_start
            continue
        prefix_sums = bit_prefix_sums[height - 1]
        children = [
            np.stack([*left_child, *right_child, distance + (left_bit != right_bit)])
            for left_bit, left_child in enumerate(
                _child_ranges(prefix_sums, left_start, left_end)
            )
            for right_bit, right_child in enumerate(
                _child_ranges(prefix_sums, right_start, right_end)
            )
        ]
        child_pairs = np.concatenate(children, axis=1)
        for offset in range(0, child_pairs.shape[1], _PAIRS_PER_STEP):
            stack.append(
                (height - 1, child_pairs[:, offset : offset + _PAIRS_PER_STEP])
            )


def _child_ranges(
    prefix_sums: np.ndarray, start: np.ndarray, end: np.ndarray
) -> list[tuple]:
    split = end - (prefix_sums[end] - prefix_sums[start])
    return [(start, split), (split, end)]
