"""Remove passages found in earlier documents by compacting a word-level de Bruijn graph.

Each window of ``k`` words is an edge from the node of its first ``k - 1`` words to the node of its
last ``k - 1``, and each document is a walk. Between two junctions (nodes where walks merge, branch,
start or end), all walks follow the same nonbranching path, so one comparison per path resolves all
of its windows.

1. As in BCALM 2 (Chikhi et al., 2016), consecutive nodes with the same minimizer form a segment.
   A minimizer found in only one document cannot be on a shared path, which prunes most nodes.
2. A node can be a junction only if its minimizer's segments have multiple variants. One segment per
   such variant is expanded, and a join finds the nodes with more than one neighbourhood.
3. The junctions are joined back to split each walk's shared segments into maximal nonbranching
   paths.
4. Each path's words are read from the source text, and paths are duplicates only if their SHA-256
   digests match. A collision in the graph's 64-bit hashes therefore never removes a word by itself.

Grouping by content uses only min and max, which are partially aggregated before the shuffle, so
even a passage that appears in a third of the documents does not cause skew.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    posexplode,
    struct,
    transform,
)

from chandlery.llm.batches import Batches, Columns, flat_map, map_batches
from chandlery.llm.corpus import (
    collect_by_document,
    deduplicate_documents,
    eager_shuffle_cleanup,
    select_text_bytes,
)
from chandlery.llm.spans import remove_spans, merge_spans
from chandlery.llm.windows import segment_by_minimizer, window_hashes
from chandlery.llm.words import hashes_of, tokenize_whitespace
from chandlery.operators.joins import join_lookup
from chandlery.storage.scratch import materialize, release_materialized

MIN_WORDS = 50

# Approximate ratio of node length to minimizer length. Minimizers must be long enough to be rare,
# but short enough to be shared by many consecutive nodes.
_MINIMIZER_DIVISOR = 4
# Pads both ends of each document so that a document boundary counts as a distinct neighbourhood.
_BOUNDARY_SENTINEL = np.zeros(1, np.uint64)


def find_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the nonbranching paths that each document shares with a document with a smaller id.

    The words from ``start`` to ``end`` (zero-based, half-open) of ``doc_id`` first occur at
    ``source_start`` in ``source_id``. Input rows are handled as in ``remove_repeated_passages``.
    """
    return _find_repeated_paths(
        select_text_bytes(deduplicate_documents(docs)), min_words
    )


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are kept.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, the merged ``removed``
    word spans (``start``, ``end``; zero-based, half-open) and the ``kept`` words, joined by single
    spaces. Null text is treated as empty. Rows with a null id are dropped, rows are deduplicated by
    id, and other columns are ignored. Empty input produces empty output.
    """
    texts = select_text_bytes(deduplicate_documents(docs))
    repeats = collect_by_document(
        _find_repeated_paths(texts, min_words), "start", "end"
    )
    deduplicated = flat_map(
        texts.join(repeats, "doc_id", "left"),
        _remove_word_spans,
        "doc_id long, n_words long, n_removed long,"
        " removed array<struct<start: int, end: int>>, kept binary",
    )
    return deduplicated.withColumn("kept", col("kept").cast("string"))


def _find_repeated_paths(texts: DataFrame, min_words: int) -> DataFrame:
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    node_words = min_words - 1
    with eager_shuffle_cleanup(texts.sparkSession):
        segments = _find_shared_segments(texts, node_words)
        junctions = _find_junctions(texts, segments, node_words)
        paths = _build_paths(texts, segments, junctions, node_words)
        release_materialized(segments, junctions)
    sources = paths.groupBy("spelling").agg(
        F.min(struct("doc_id", "start")).alias("source")
    )
    repeats = join_lookup(paths, sources, ["spelling"]).filter("doc_id > source.doc_id")
    source_cols = col("source.doc_id").alias("source_id"), col("source.start").alias(
        "source_start"
    )
    return repeats.select("doc_id", "start", "end", *source_cols)


def _find_shared_segments(texts: DataFrame, node_words: int) -> DataFrame:
    """Return segments whose minimizer occurs in multiple documents, with a ``branching`` flag."""
    segments = map_batches(
        texts,
        partial(_find_segments, node_words),
        "doc_id long, start int, end int, minimizer long, variant long",
    )
    segments = materialize(segments, "stretches")
    minimizer_flags = segments.groupBy("minimizer").agg(
        _has_multiple_values("doc_id").alias("shared"),
        _has_multiple_values("variant").alias("branching"),
    )
    shared = join_lookup(segments, minimizer_flags.filter("shared"), ["minimizer"])
    shared = materialize(shared.drop("minimizer", "shared"), "shared-stretches")
    release_materialized(segments)
    return shared


def _find_junctions(
    texts: DataFrame, segments: DataFrame, node_words: int
) -> DataFrame:
    """Return junction ``offsets``, relative to the first node, for each ``variant`` with any."""
    examples = segments.filter("branching").groupBy("variant")
    examples = examples.agg(F.min(struct("doc_id", "start", "end")).alias("example"))
    examples_by_doc = collect_by_document(
        examples.select("variant", "example.*"), "start", "end", "variant"
    )

    def expand_segments(_: int, text: bytes, *columns: np.ndarray) -> Iterator[tuple]:
        word_hashes = np.concatenate(
            [
                _BOUNDARY_SENTINEL,
                *map(hashes_of, tokenize_whitespace(text)),
                _BOUNDARY_SENTINEL,
            ]
        )
        nodes = window_hashes(word_hashes[1:], node_words).view(np.int64)
        neighbourhoods = window_hashes(word_hashes, node_words + 2).view(np.int64)
        for start, end, variant in zip(*(values.tolist() for values in columns)):
            yield variant, nodes[start:end], neighbourhoods[start:end]

    schema = "variant long, nodes array<long>, neighbourhoods array<long>"
    expanded = materialize(
        flat_map(texts.join(examples_by_doc, "doc_id"), expand_segments, schema),
        "nodes",
    )
    nodes = expanded.select("*", posexplode("nodes").alias("offset", "node"))
    nodes = nodes.withColumn("neighbourhood", get("neighbourhoods", "offset"))
    junctions = (
        nodes.groupBy("node")
        .agg(_has_multiple_values("neighbourhood").alias("meets"))
        .filter("meets")
    )
    junction_offsets = join_lookup(
        nodes, junctions.select("node"), ["node"], "semi"
    ).groupBy("variant")
    junction_offsets = materialize(
        junction_offsets.agg(collect_list("offset").alias("offsets")), "junctions"
    )
    release_materialized(expanded)
    return junction_offsets


def _build_paths(
    texts: DataFrame, segments: DataFrame, junctions: DataFrame, node_words: int
) -> DataFrame:
    """Build each document's nonbranching paths over shared nodes, as word spans with a digest."""
    split_points = transform("offsets", lambda offset: col("start") + offset)
    walks = join_lookup(segments, junctions, ["variant"], "left").groupBy("doc_id")
    walks = walks.agg(
        collect_list(struct("start", "end")).alias("stretches"),
        flatten(collect_list(split_points)).alias("cuts"),
    )

    def hash_paths(doc_id: int, text: bytes, *walk: np.ndarray) -> Iterator[tuple]:
        run_starts, run_ends = merge_spans(*walk[:2])
        split_points = np.unique(np.concatenate([run_starts, run_ends - 1, walk[2]]))
        within_run = ~np.isin(split_points[1:], run_starts)
        starts = split_points[:-1][within_run]
        ends = split_points[1:][within_run] + node_words
        normalized, offsets = _normalize_whitespace(text)
        for start, end in zip(starts.tolist(), ends.tolist()):
            yield doc_id, start, end, sha256(
                normalized[offsets[start] : offsets[end]]
            ).digest()

    walks = walks.select("doc_id", "stretches.start", "stretches.end", "cuts")
    schema = "doc_id long, start int, end int, spelling binary"
    return materialize(
        flat_map(texts.join(walks, "doc_id"), hash_paths, schema), "paths"
    )


def _find_segments(node_words: int, batches: Batches) -> Iterator[Columns]:
    """Split each document into segments of consecutive nodes that share a minimizer.

    Segments with the same ``variant`` have the same words and the same preceding and following word.
    """
    gram = node_words // _MINIMIZER_DIVISOR + 1
    for batch in batches:
        walks = [
            np.concatenate(
                [*map(hashes_of, tokenize_whitespace(text)), _BOUNDARY_SENTINEL]
            )
            for text in batch["text"].to_pylist()
        ]
        word_hashes = np.concatenate([_BOUNDARY_SENTINEL, *walks])
        doc_starts = np.cumsum([1, *map(len, walks)])
        doc_idx, start, end, _, minimizers = segment_by_minimizer(
            word_hashes, doc_starts[:-1], doc_starts[1:] - 1, node_words, gram
        )
        prefix_sums = np.cumsum(
            np.append(_BOUNDARY_SENTINEL, window_hashes(word_hashes, node_words + 2))
        )
        variants = (prefix_sums[end - 1] - prefix_sums[start - 1]).view(np.int64)
        yield batch["doc_id"].take(doc_idx), start - doc_starts[
            doc_idx
        ], end - doc_starts[doc_idx], minimizers, variants


def _remove_word_spans(
    doc_id: int, text: bytes, starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple]:
    normalized, offsets = _normalize_whitespace(text)
    starts, ends = merge_spans(starts, ends)
    removed = list(zip(starts.tolist(), ends.tolist()))
    kept_text = remove_spans(normalized, offsets[starts], offsets[ends])[:-1]
    yield doc_id, len(offsets) - 1, sum(
        end - start for start, end in removed
    ), removed, kept_text


def _normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Return the text with one space after each word, and its word start and final end offsets."""
    normalized = b"".join(
        b" ".join([*words, b""]) for words in tokenize_whitespace(text)
    )
    return normalized, np.append(
        0, np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")) + 1
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)
