"""Language identification using prediction by partial matching (PPM, method C with exclusion).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, plus an escape cost for each longer context. Counts are not
updated during encoding, and the language with the shortest code length is predicted.

An *n-gram* is a byte and its preceding bytes, packed into an integer below a leading 1 bit.
Shifting out the last byte gives its context, and the empty context is 1.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    struct,
    when,
)

from chandlery.llm.batches import Batches, Columns, flatten_bytes, map_batches
from chandlery.llm.corpus import text_bytes
from chandlery.storage.scratch import materialize, release_materialized

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, bits_per_byte: double>"
_MAX_ORDER = 6
_LEADING_BITS = 256 ** np.arange(_MAX_ORDER + 2)
_ROOT = 1
_STEP_BYTES = 2**20
# Code lengths are quantized to multiples of this so that their sum is order-independent.
_BIT_FRACTION = 2.0**-20


class ContextTree:
    """Static PPM statistics for one language, built from ascending n-grams and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.grams = ngrams
        self.contexts, context_ids, n_symbols = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_ids, counts) + n_symbols
        self.byte_bits = _bits(counts / totals[context_ids])

        # An escape excludes the bytes observed in its context. This raises the probability of the
        # remaining bytes in the next shorter context, or in the uniform 256-byte root fallback.
        excluded = np.bincount(
            context_ids, counts[np.searchsorted(ngrams, _drop_first_byte(ngrams))]
        )
        parent_totals = totals[
            np.searchsorted(self.contexts, _drop_first_byte(self.contexts[1:]))
        ]
        scale = np.append(
            1 / max(256 - n_symbols[0], 1),
            parent_totals / (parent_totals - excluded[1:]),
        )
        self.escape_bits = _bits(n_symbols / totals * scale)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        while len(pending):
            found, byte_bits = _look_up(self.grams, self.byte_bits, ngrams)
            _, escape_bits = _look_up(self.contexts, self.escape_bits, ngrams >> 8)
            bits[pending] += np.where(found, byte_bits, escape_bits)
            needs_backoff = ~found & (ngrams >> 8 != _ROOT)
            pending = pending[needs_backoff]
            ngrams = _drop_first_byte(ngrams[needs_backoff])
        return bits


class LanguageModel:
    """One context tree per language, with contexts of up to ``order`` bytes."""

    def __init__(self, order: int, trees: dict[str, ContextTree]):
        self.order = order
        self.trees = dict(sorted(trees.items()))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits for each text (rows) and language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for text_indices, ngrams in _extract_ngrams(texts, self.order):
            codes, unique_ngrams = pd.factorize(ngrams, sort=True)
            for lang_index, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(unique_ngrams)[codes]
                bits[:, lang_index] += np.bincount(text_indices, costs, len(texts))
        return bits


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 2**19
) -> LanguageModel:
    """Train on the n-grams of every ``text`` with a non-null ``lang``, including duplicate rows.

    ``max_grams`` is split evenly across languages and bounds the size of the model sent to tasks.
    A language over its quota has its rarest n-grams pruned, and their bytes back off to shorter
    contexts. Languages with only null or empty texts are omitted from the model.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")
    labelled = docs.select(
        col("lang").cast("string").alias("lang"), text_bytes().alias("text")
    )
    longest_ngrams = map_batches(
        labelled.dropna(),
        partial(_count_ngrams, order),
        "lang string, gram long, times long",
    )
    total = F.sum("times").alias("times")
    ngram = col("gram")
    leading_bits = _LEADING_BITS[1 : order + 2].tolist()
    suffixes = array_compact(
        array(*(when(ngram >= bit, ngram % bit + bit) for bit in leading_bits))
    )
    counts = (
        longest_ngrams.groupBy("lang", "gram")
        .agg(total)
        .withColumn("gram", explode(suffixes))
    )
    counts = materialize(counts.groupBy("lang", "gram").agg(total), "grams")
    table = _prune_ngrams(counts, max_grams).toArrow().sort_by("gram")
    release_materialized(counts)
    trees = {
        language: ContextTree(group["gram"].to_numpy(), group["times"].to_numpy())
        for language, group in _group_by_language(table)
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior ``score`` and its code length in ``bits_per_byte``.

    Uses only ``text``, without truncation. Ties are broken alphabetically by language. Text that is
    null or has no letters gets ``und`` with score 0 and null bits, as does all text if the model is
    empty. All rows are kept, including duplicates; existing columns with these names are replaced.
    """
    prediction = _predict_language(model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "bits_per_byte")}
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows confidently identified as one of the model's languages, unchanged.

    A row is dropped if its text is ``und``, if the top languages are nearly tied, or if no language
    compresses it below its raw size, as happens with a script not seen in training.
    """
    prediction = _predict_language(model)
    return docs.where(
        (prediction.score >= min_score)
        & (prediction.bits_per_byte <= max_bits_per_byte)
    )


def _predict_language(model: LanguageModel) -> Column:
    if not model.trees:
        undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None))
        return undetermined.cast(_PREDICTION_SCHEMA)
    languages = np.array(list(model.trees), object)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_batch(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        is_valid = has_letter.fill_null(False).to_numpy(zero_copy_only=False)
        bits = model.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        lengths = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        fields = {
            "lang_pred": pa.array(
                np.where(is_valid, languages[bits.argmin(axis=1)], UNDETERMINED)
            ),
            "score": pa.array(np.where(is_valid, posterior, 0.0)),
            "bits_per_byte": pa.array(min_bits / lengths, mask=~is_valid),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return predict_batch(text_bytes(), col("text").rlike(r"\p{L}"))


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for language, group in _group_by_language(batch):
            for _, ngrams in _extract_ngrams(group["text"], order):
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.repeat(language, len(unique_ngrams)), unique_ngrams, counts


def _prune_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Prune each language's n-grams at the lowest power-of-two count threshold that fits its quota.

    An n-gram's suffixes are at least as frequent as the n-gram, so the result is still a tree.
    """
    binned = counts.withColumn("level", length(F.bin("times")))
    histograms = defaultdict(dict)
    for language, level, ngram_count in (
        binned.groupBy("lang", "level").count().collect()
    ):
        histograms[language][level] = ngram_count
    min_levels = []
    for histogram in histograms.values():
        while sum(histogram.values()) > max_grams // len(histograms):
            del histogram[min(histogram)]
        min_levels.append(min(histogram, default=64))
    min_level_by_lang = map_from_arrays(
        lit(list(histograms)).cast("array<string>"), lit(min_levels)
    )
    return binned.where(col("level") >= min_level_by_lang[col("lang")]).drop("level")


def _group_by_language(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for language in rows["lang"].unique():
        yield language.as_py(), rows.filter(pc.equal(rows["lang"], language))


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each byte's text index and the longest n-gram ending at that byte, in chunks."""
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    for start in range(0, len(data), _STEP_BYTES):
        size = min(_STEP_BYTES, len(data) - start)
        leading_bits = np.full(size, _LEADING_BITS[order + 1])
        for context_len in reversed(range(order)):
            positions = offsets[:-1] + context_len - start
            leading_bits[positions[(positions >= 0) & (positions < size)]] = (
                _LEADING_BITS[context_len + 1]
            )
        byte_windows = np.ndarray(size, ">i8", padded, offset=start, strides=1).astype(
            np.int64
        )
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets - start, 0, size))
        )
        yield text_indices, byte_windows & (leading_bits - 1) | leading_bits


def _drop_first_byte(ngrams: np.ndarray) -> np.ndarray:
    """Remove the first byte from each n-gram."""
    leading_bits = _LEADING_BITS[np.searchsorted(_LEADING_BITS, ngrams, "right") - 2]
    return ngrams & (leading_bits - 1) | leading_bits


def _look_up(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Look up ``queries`` in sorted ``keys``; return a match mask and the values (0 if missing)."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, values[indices] * found


def _bits(probabilities: np.ndarray) -> np.ndarray:
    return np.round(-np.log2(probabilities) / _BIT_FRACTION) * _BIT_FRACTION
