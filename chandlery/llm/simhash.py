"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

Texts are read once and never shuffled. Fingerprints are deduplicated before the similarity search,
so a large group of duplicates costs no more to search than a single document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce

from chandlery.functions.columns import ColumnOrName
from chandlery.llm.corpus import deduplicate_documents, text_bytes, exclude_documents
from chandlery.llm.trie_join import hamming_self_join
from chandlery.llm.words import hashes_of, shingles, tokenize_whitespace
from chandlery.operators.graph import connected_components
from chandlery.operators.joins import join_lookup
from chandlery.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is treated as one shingle. Returns 0 if the text is null or has no words.
    """

    @arrow_udf("long")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.lower(), shingle_words)
            for text in texts.to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), "<i8"))

    return fingerprint_texts(text_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest ``doc_id`` in the connected component. Null and empty texts have fingerprint 0
    and are linked like any others. Rows with a null id are dropped, rows are deduplicated by id,
    and other columns are ignored. Empty input produces empty output.
    """
    return _assign_components(deduplicate_documents(docs), shingle_words, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document of each ``find_near_duplicates`` cluster, with all columns."""
    docs = deduplicate_documents(docs)
    clusters = _assign_components(docs, shingle_words, max_distance)
    return exclude_documents(docs, clusters.filter("doc_id != component_id"))


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def majority_vote(
    bit_weights: np.ndarray, total_weight: np.ndarray | int
) -> np.ndarray:
    """Pack an 8-byte fingerprint, setting each bit that has more than half of the total weight."""
    return np.packbits(2 * bit_weights > total_weight, axis=-1, bitorder="little")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for chunk in shingles(tokenize_whitespace(text), shingle_words, b" "):
        bit_counts += unpack_bits(hashes_of(chunk)).sum(axis=0, dtype=np.int32)
        n_shingles += len(chunk)
    if not n_shingles and (words := text.split()):
        bit_counts = unpack_bits(hashes_of([b" ".join(words)]))[0]
        n_shingles = 1
    return majority_vote(bit_counts, n_shingles).tobytes()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "simhashes")
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("least_id")
    )
    distinct = materialize(distinct, "distinct-simhashes")

    components = connected_components(hamming_self_join(distinct, max_distance))
    components = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    components = materialize(components, "linked")
    labels = components.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labeled = join_lookup(components, labels, ["component"]).select(
        "fingerprint", "component_id"
    )
    clusters = distinct.join(labeled, "fingerprint", "left").select(
        "fingerprint", coalesce("component_id", "least_id").alias("component_id")
    )
    return join_lookup(fingerprints, clusters, ["fingerprint"])
