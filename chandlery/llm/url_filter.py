"""URL allowlist and blocklist filtering backed by a sorted, memory-mapped array of rule digests.

A rule is a host and a path prefix, such as ``example.com/shop/``. It matches URLs on that host or
its subdomains whose path starts with the prefix. Spark sorts the rules by 64-bit xxHash and writes
each range partition to an Arrow file. Each executor fetches the files once and its workers
memory-map them, sharing one off-heap copy. URLs are classified map-side, with no shuffle.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    left,
    lit,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from chandlery.llm.batches import Batches, Columns, map_batches
from chandlery.llm.corpus import text_bytes
from chandlery.llm.spans import expand_spans
from chandlery.storage.files import Location, to_arrow_uri
from chandlery.storage.scratch import materialize, release_materialized, scratch_path

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Storage overhead per rule, excluding its text: a digest, an offset and a verdict.
_ENTRY_BYTES = 13


@dataclass(frozen=True)
class RuleIndex:
    """Index file names registered with the Spark session, and bounds for candidate generation."""

    files: tuple[str, ...]
    max_labels: int
    path_lengths: tuple[int, ...]
    digest: Callable[[Column], Column]


def index_rules(
    rules: DataFrame,
    max_bytes: int = 2**33,
    file_bytes: int = 2**27,
    digest: Callable[[Column], Column] = xxhash64,
) -> RuleIndex:
    """Build an index from rules with ``host``, ``path`` and ``verdict`` (allow or block) columns.

    A null path is treated as empty and matches every path. Rules with no host or an unknown verdict
    are ignored, and block takes precedence among duplicates. Every executor stores the index on
    local disk, so a ``ValueError`` is raised if it would exceed ``max_bytes``.
    """
    spark = rules.sparkSession
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
    unique_rules = valid_rules.groupBy(host.alias("host"), path.alias("path")).agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    unique_rules = materialize(unique_rules, "rules")
    key = _rule_key(col("host"), col("path"))
    index_bytes, max_labels, path_lengths = unique_rules.agg(
        coalesce(F.sum(F.length(key) + _ENTRY_BYTES), lit(0)),
        coalesce(F.max(size(split("host", r"\."))), lit(1)),
        collect_set(F.length("path")),
    ).first()
    if index_bytes > max_bytes:
        raise ValueError(f"the rules take {index_bytes} bytes, more than max_bytes")

    folder = Location(spark, scratch_path(spark, "rule-index"))
    folder.make_folder()
    entries = unique_rules.select(
        digest(key).alias("digest"), key.alias("key"), "blocks"
    )
    partitioned = entries.repartitionByRange(index_bytes // file_bytes + 1, "digest")
    write_partition = partial(_write_index_partition, to_arrow_uri(folder.qualified()))
    written_files = map_batches(
        partitioned.sortWithinPartitions("digest"), write_partition, "file string"
    )
    files = tuple(row.file for row in written_files.collect())
    release_materialized(unique_rules)
    for name in files:
        spark.sparkContext.addFile(quote(f"{folder.qualified()}/{name}", safe="/:@"))
    return RuleIndex(files, max_labels, tuple(sorted(path_lengths)), digest)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Parse ``url`` into ``host`` and ``path``, and add the matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path continues to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The
    longest matching rule applies, with ties broken by the longer host. If none matches, the rule is
    null and the verdict is ``default``. All rows are preserved, including duplicates; existing
    columns with any of the four output names are overwritten.
    """
    url = coalesce("url", lit(""))
    url_parts = {
        "host": _lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }
    files = index.files

    @arrow_udf("rule binary, blocks boolean")
    def find_rule(candidates: pa.Array) -> pa.Array:
        return _find_first_match(files, candidates)

    # The explode stops the optimizer from inlining the candidates into every use of the result.
    with_candidates = pages.withColumns(url_parts).withColumn(
        "rule", explode(array(_candidate_rules(index)))
    )
    with_matches = with_candidates.withColumn("rule", find_rule("rule"))
    match = col("rule")
    verdict = when(match.blocks, BLOCK).when(~match.blocks, ALLOW).otherwise(default)
    return with_matches.withColumns(
        {"rule": match.rule.cast("string"), "verdict": verdict}
    )


def _candidate_rules(index: RuleIndex) -> Column:
    """Return the digest and key of each rule that could match the row, in precedence order."""
    path_lengths = lit(list(index.path_lengths)).cast("array<int>")
    prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))

    def build_host_candidates(label_count: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -label_count)
        return transform(
            prefix_lengths,
            lambda length: struct(
                F.length(host) + length,
                F.length(host),
                _rule_key(host, left("path", length)).alias("key"),
            ),
        )

    label_counts = sequence(
        lit(1), least(lit(index.max_labels), size(split("host", r"\.")))
    )
    ranked = sort_array(
        flatten(transform(label_counts, build_host_candidates)), asc=False
    )
    return transform(ranked["key"], lambda key: struct(index.digest(key), key))


def _find_first_match(files: tuple[str, ...], candidates: pa.Array) -> pa.Array:
    """Return each row's first candidate found in the index, or null fields if there is none."""
    digests, keys = candidates.flatten().flatten()
    digests = digests.to_numpy()
    is_match, is_blocked = np.zeros((2, len(keys)), bool)
    for name in files:
        entries = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
        index_digests = entries["digest"].to_numpy()
        probe_indices = np.flatnonzero(
            (digests >= index_digests[0]) & (digests <= index_digests[-1])
        )
        equal_range = (
            np.searchsorted(index_digests, digests[probe_indices], side)
            for side in ("left", "right")
        )
        range_ids, entry_indices = expand_spans(*equal_range)
        hits, probe_indices = entries.take(entry_indices), probe_indices[range_ids]
        key_matches = np.array(pc.equal(hits["key"], keys.take(probe_indices)), bool)
        is_match[probe_indices[key_matches]] = True
        is_blocked[probe_indices[key_matches]] = np.array(hits["blocks"], bool)[
            key_matches
        ]

    row_ids = np.repeat(np.arange(len(candidates)), candidates.value_lengths())
    matched_rows, first_indices = np.unique(row_ids[is_match], return_index=True)
    match_indices = np.full(len(candidates), -1)
    match_indices[matched_rows] = np.flatnonzero(is_match)[first_indices]
    match_indices = pa.array(match_indices, mask=match_indices < 0)
    rules = pc.replace_substring(keys.take(match_indices), "?", "", max_replacements=1)
    return pa.StructArray.from_arrays(
        [rules, pa.array(is_blocked).take(match_indices)], ["rule", "blocks"]
    )


def _write_index_partition(folder: str, batches: Batches) -> Iterator[Columns]:
    """Write a partition as a single Arrow batch. Each task attempt uses a unique file name."""
    if entries := list(batches):
        name = f"url-rules-{uuid.uuid4().hex}.arrow"
        filesystem, path = fs.FileSystem.from_uri(folder)
        with filesystem.open_output_stream(f"{path}/{name}") as sink:
            with pa.ipc.new_file(sink, entries[0].schema) as writer:
                writer.write_batch(pa.concat_batches(entries))
        yield [[name]]


def _rule_key(host: Column, path: Column) -> Column:
    """Encode host and path as bytes, delimited by a character neither can contain in a URL."""
    return text_bytes(concat(host, lit("?"), path))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
