"""Exact deduplication using composable polynomial fingerprints and chunk-by-chunk comparison.

The fingerprint of bytes ``b`` is the sum of ``b[i] * BASE ** i`` modulo a prime. A chunk at offset
``n`` contributes its own fingerprint times ``BASE ** n``, so chunks of a very large document can be
hashed by different tasks and summed. Fingerprints only identify candidate duplicates: each
candidate is verified against the canonical (retained) text, one pair of chunks at a time.

All joins on a duplicate group are salted, so a heavily duplicated text does not cause skew.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chandlery.llm.batches import flat_map
from chandlery.llm.corpus import (
    deduplicate_documents,
    eager_shuffle_cleanup,
    select_text_bytes,
    exclude_documents,
)
from chandlery.operators.joins import join_lookup
from chandlery.storage.scratch import materialize, release_materialized

BASE = 0x1F3D5B79A2C4E687
MODULUS = 2**61 - 1
CHUNK_BYTES = 2**16

# Powers are split into high and low halves so that a maximum-size chunk's dot product fits 63 bits.
_HALF_BITS = 31
_MAX_CHUNK_BYTES = 2**24
_FINGERPRINT_KEY = ["n_bytes", "fingerprint"]
# Maximum salt buckets per group, and duplicates per bucket. Each bucket gets the canonical text.
_SALTS, _COPIES_PER_SALT = 4096, 32


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return ``doc_id``, canonical ``keep_id``, ``group_size`` and ``kept`` for each document.

    Byte-identical texts form a group, in which the highest id is kept. Null and empty texts share
    one group. Rows with a null id are dropped and the rest are deduplicated by id. Other columns
    are ignored, and empty input returns no rows. Neither ``chunk_bytes`` nor ``modulus`` affects
    the result.
    """
    texts = select_text_bytes(deduplicate_documents(docs))
    with_groups = texts.join(
        _find_duplicate_members(texts, chunk_bytes, modulus), "doc_id", "left"
    )
    keep_id = coalesce("keep_id", "doc_id")
    return with_groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` keeps, preserving all columns."""
    docs = deduplicate_documents(docs)
    members = _find_duplicate_members(select_text_bytes(docs), chunk_bytes, MODULUS)
    return exclude_documents(docs, members.filter("doc_id != keep_id"))


def fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``fingerprint`` for each row from ``select_text_bytes``.

    Single-chunk texts are hashed map-side. Only longer texts are shuffled across tasks.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES or not 1 < modulus <= MODULUS:
        raise ValueError(
            f"chunk_bytes goes up to {_MAX_CHUNK_BYTES} and modulus up to {MODULUS}"
        )
    powers = accumulate(
        repeat(BASE, chunk_bytes - 1), lambda a, b: a * b % modulus, initial=1
    )
    power_halves = np.stack(np.divmod(np.fromiter(powers, np.int64), 2**_HALF_BITS))

    def hash_at_offset(offset: int, chunk: bytes) -> int:
        high, low = (
            power_halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
        ).tolist()
        return ((high << _HALF_BITS) + low) * pow(BASE, offset, modulus) % modulus

    def hash_or_split(doc_id: int, text: bytes) -> Iterator[tuple]:
        if len(text) <= chunk_bytes:
            yield doc_id, len(text), hash_at_offset(0, text), 0, None
        else:
            yield from _split_into_chunks(chunk_bytes, text, doc_id, len(text), None)

    def hash_chunk(
        doc_id: int, n_bytes: int, term: int | None, *chunk
    ) -> Iterator[tuple]:
        yield doc_id, n_bytes, hash_at_offset(*chunk) if term is None else term

    schema = "doc_id long, n_bytes long, term long"
    chunks = flat_map(texts, hash_or_split, f"{schema}, offset long, chunk binary")
    chunk_hashes = flat_map(chunks.repartition("doc_id", "offset"), hash_chunk, schema)
    hash_sum = F.sum(col("term").cast("decimal(19,0)")) % modulus
    return chunk_hashes.groupBy("doc_id", "n_bytes").agg(
        hash_sum.cast("long").alias("fingerprint")
    )


def _find_duplicate_members(
    texts: DataFrame, chunk_bytes: int, modulus: int
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``group_size`` for documents whose text is not unique.

    Candidates that differ from the highest-id document with their fingerprint are regrouped in the
    next pass. Only a hash collision triggers another pass and a recount of the groups.
    """
    pass_results = []
    with eager_shuffle_cleanup(texts.sparkSession):
        pending = materialize(fingerprints(texts, chunk_bytes, modulus), "fingerprints")
        while not pass_results or not pending.isEmpty():
            candidates = _group_duplicates_by_key(pending, _FINGERPRINT_KEY)
            pass_results.append(_compare_candidates(texts, candidates, chunk_bytes))
            release_materialized(pending)
            pending = (
                pass_results[-1].filter("NOT same").select("doc_id", *_FINGERPRINT_KEY)
            )
    members = reduce(DataFrame.union, pass_results).filter("same")
    if len(pass_results) > 1:
        members = _group_duplicates_by_key(
            members.select("doc_id", col("keep_id").alias("group")), ["group"]
        )
    return members.select("doc_id", "keep_id", "group_size")


def _group_duplicates_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Return rows with a duplicate key, adding ``keep_id`` (the highest id) and ``group_size``."""
    salted = df.withColumn("salt", _salt(lit(_SALTS)))
    partial_aggs = salted.groupBy(*key, "salt").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    totals = partial_aggs.groupBy(*key).agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        collect_list("salt").alias("salt"),
    )
    # The collected list has at most _SALTS entries, regardless of group size.
    salted_totals = totals.filter("group_size > 1").withColumn("salt", explode("salt"))
    return join_lookup(salted, salted_totals, [*key, "salt"]).drop("salt")


def _compare_candidates(
    texts: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Flag as ``same`` each candidate that matches its canonical text, including that text itself.

    Candidate chunks are materialized first, so neither side of the join scans unique texts.
    """
    metadata_cols = ["doc_id", "keep_id", "group_size", *_FINGERPRINT_KEY]
    chunks = flat_map(
        texts.join(candidates, "doc_id").select("text", *metadata_cols),
        partial(_split_into_chunks, chunk_bytes),
        f"{candidates.select(*metadata_cols).schema.toDDL()}, offset long, chunk binary",
    )
    chunks = materialize(chunks, "chunks")
    n_salts = least(ceil(col("group_size") / _COPIES_PER_SALT), lit(_SALTS))
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    canonical = chunks.filter("doc_id = keep_id")
    canonical = canonical.select(
        "keep_id", "offset", all_salts, col("chunk").alias("kept")
    )
    salted_chunks = chunks.withColumn("salt", _salt(n_salts))
    # Use a sort-merge join: duplicates compress so well that file size could trigger a broadcast.
    pairs = join_lookup(
        salted_chunks, canonical.hint("merge"), ["keep_id", "offset", "salt"]
    )
    all_chunks_match = bool_and(col("chunk") == col("kept")).alias("same")
    compared = materialize(
        pairs.groupBy(*metadata_cols).agg(all_chunks_match), "compared"
    )
    release_materialized(chunks)
    return compared


def _salt(n_salts: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_salts)


def _split_into_chunks(chunk_bytes: int, text: bytes, *about) -> Iterator[tuple]:
    """Yield ``(*about, offset, chunk)`` for each chunk. Empty text yields one empty chunk."""
    for offset in range(0, max(len(text), 1), chunk_bytes):
        yield *about, offset, text[offset : offset + chunk_bytes]
