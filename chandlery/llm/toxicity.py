"""Toxic span tagging with a linear-chain conditional random field (CRF).

The CRF trains on token labels. When only document labels are available, ``label_tokens`` first
derives weak token labels from them. Documents are scored by logistic regression on their top
marginals, so length alone never increases the score. Training uses a bounded sample; scoring runs
map-side on the full text of every document, with no shuffle.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache
from heapq import nlargest
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from chandlery.llm.corpus import deduplicate_documents, text_bytes, select_text_bytes
from chandlery.llm.crf import maximize_rprop, fit_crf, forward_backward
from chandlery.llm.words import WORD_PATTERN, tokenize_words
from chandlery.storage.scratch import materialize, release_materialized

_PREFIX_LENGTHS = (4, 5, 6)
# Minimum lift (toxic vs. clean frequency) and log-likelihood ratio for a candidate toxic feature.
_MIN_LIFT = 10
_MIN_EVIDENCE_SCORE = 10
# Cap on a feature's count per document, since a word that occurs once is likely to recur.
_USES_PER_DOCUMENT = 3
# Token attribution per toxic document: the base number of tokens to select, the document length
# per extra token, and the minimum evidence as a fraction of the top token's.
_BLAMED_TOKENS = 2
_TOKENS_PER_BLAME = 100
_SHARE_OF_WORST = 0.3
_TOP_MARGINALS = 3
_WORD_CACHE_SIZE = 2**17
_SPAN_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "probability": pa.float64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """CRF parameters, plus the document-level logistic intercept and coefficients in ``curve``.

    The default instance is untrained and classifies nothing as toxic.
    """

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -np.inf
    bonus: float = 0.0
    curve: tuple[float, ...] | None = None

    def score(self, word: str) -> float:
        """Return the log odds that the word is toxic, ignoring neighbouring tokens."""
        return self.bias + sum(
            [self.weights.get(feature, 0.0) for feature in _extract_features(word)]
        )

    def document_score(self, marginals: np.ndarray) -> float:
        """Return the document's toxicity probability, or its top marginal if ``curve`` is unset."""
        if self.curve is None or not len(marginals):
            return marginals.max(initial=0.0)
        return _logistic(_summarize_marginals(marginals) @ self.curve)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 2**22,
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Up to ``max_documents`` full texts are sampled per class by a hash of their IDs. If a class's
    sample exceeds ``max_bytes``, its longest texts are dropped. Null labels are ignored, and
    conflicting labels resolve to 1. If there are too few toxic documents to identify any toxic
    word, the model classifies nothing as toxic.
    """
    texts, doc_labels = _sample_training_documents(
        docs, labels, max_documents, max_bytes
    )
    interned = {}
    words = [
        [interned.setdefault(word, word) for word in _tokenize(text)] for text in texts
    ]
    model = fit_tagger(words, label_tokens(words, doc_labels))
    if not model.weights:
        return model
    marginals = _compute_marginals(
        texts, lru_cache(_WORD_CACHE_SIZE)(model.score), model.bonus
    )
    return replace(
        model,
        curve=_fit_logistic_regression(
            np.array(list(map(_summarize_marginals, marginals))), doc_labels
        ),
    )


def label_tokens(
    documents: Sequence[list[str]], doc_labels: Sequence[bool]
) -> list[list[bool]]:
    """Derive token labels from tokenized documents and their document-level labels.

    Only the top few tokens of each toxic document contribute features, so ordinary words in a
    heavily duplicated text are not selected. A token is labelled toxic if it is in a toxic document
    and has a selected feature.
    """
    feature_scores = _find_toxic_features(documents, doc_labels)
    top_feature_by_word = {
        word: max((feature_scores[feature], feature) for feature in matched_features)
        for word in set(chain.from_iterable(compress(documents, doc_labels)))
        if (matched_features := feature_scores.keys() & _extract_features(word))
    }
    selected_features = set()
    for words in compress(documents, doc_labels):
        top_k = _BLAMED_TOKENS + len(words) // _TOKENS_PER_BLAME
        ranked = nlargest(top_k, filter(None, map(top_feature_by_word.get, words)))
        selected_features.update(
            name for score, name in ranked if score >= _SHARE_OF_WORST * ranked[0][0]
        )
    toxic_words = {
        word
        for word in top_feature_by_word
        if not selected_features.isdisjoint(_extract_features(word))
    }
    return [
        [label and word in toxic_words for word in words]
        for words, label in zip(documents, doc_labels)
    ]


def fit_tagger(
    documents: Sequence[list[str]],
    token_labels: Sequence[list[bool]],
    penalty: float = 0.05,
    iterations: int = 40,
) -> ToxicityModel:
    """Fit the CRF to labelled tokens. Only features seen on toxic tokens get weights."""
    is_toxic = np.fromiter(chain.from_iterable(token_labels), bool)
    if not is_toxic.any():
        return ToxicityModel()
    token_ids, vocabulary = pd.factorize(
        np.fromiter(chain.from_iterable(documents), object)
    )
    feature_names = sorted(
        {
            feature
            for word in vocabulary[token_ids[is_toxic]]
            for feature in _extract_features(word)
        }
    )
    feature_ids = {name: index for index, name in enumerate(feature_names, 1)}
    features = np.array(
        [
            [feature_ids.get(name, 0) for name in _extract_features(word)]
            for word in vocabulary
        ]
    )
    weights, bias, bonus = fit_crf(
        features,
        token_ids,
        is_toxic,
        _continuation_mask(documents),
        penalty,
        iterations,
    )
    return ToxicityModel(dict(zip(feature_names, weights[1:].tolist())), bias, bonus)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, min_marginal: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``toxic_spans``, computed over each row's full ``text``.

    A span is a run of tokens with marginals of at least ``min_marginal``. It has zero-based,
    half-open character offsets ``start`` and ``end``, and its maximum marginal as ``probability``.
    Null texts and texts without words score 0. All rows are preserved, including duplicates;
    existing columns with either output name are overwritten.
    """

    @arrow_udf(
        "score double, spans array<struct<start: int, end: int, probability: double>>"
    )
    def tag_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_word = lru_cache(_WORD_CACHE_SIZE)(model.score)
        for batch in batches:
            texts = [text.decode(errors="replace") for text in batch.to_pylist()]
            marginals = _compute_marginals(texts, score_word, model.bonus)
            scores = list(map(model.document_score, marginals))
            spans = [
                _extract_toxic_spans(text, doc_marginals, min_marginal)
                for text, doc_marginals in zip(texts, marginals)
            ]
            columns = [
                pa.array(scores, pa.float64()),
                pa.array(spans, pa.list_(_SPAN_TYPE)),
            ]
            yield pa.StructArray.from_arrays(columns, ["score", "spans"])

    prediction = tag_texts(text_bytes())
    return docs.withColumns(
        {"score": prediction.score, "toxic_spans": prediction.spans}
    )


def _sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[list[str], list[bool]]:
    texts = select_text_bytes(deduplicate_documents(docs))
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    doc_labels = doc_labels.join(texts.select("doc_id"), "doc_id", "semi")
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    toxic, clean = (
        doc_labels.where(col("toxic") == label).orderBy(*sort_keys).limit(max_documents)
        for label in (True, False)
    )
    sample = materialize(
        texts.join(broadcast(toxic.union(clean)), "doc_id"), "labelled"
    )
    sizes = sample.select("doc_id", "toxic", F.length("text").alias("size"))
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy("size", "doc_id")
    )
    within_budget = sizes.withColumn("so_far", cumulative_bytes).where(
        col("so_far") <= max_bytes
    )
    rows = sorted(
        sample.join(
            broadcast(within_budget.select("doc_id")), "doc_id", "semi"
        ).collect()
    )
    release_materialized(sample)
    return [row.text.decode(errors="replace") for row in rows], [
        row.toxic for row in rows
    ]


def _find_toxic_features(
    documents: Sequence[list[str]], doc_labels: Sequence[bool]
) -> dict[str, float]:
    """Return the features overrepresented in toxic documents, with their log-likelihood ratios."""
    get_features = lru_cache(_WORD_CACHE_SIZE)(_extract_features)
    toxic_counts = Counter()
    clean_counts = Counter()
    token_totals = Counter()
    for label, words in sorted(
        zip(doc_labels, documents), key=lambda pair: not pair[0]
    ):
        token_totals[label] += len(words)
        for feature, count in Counter(
            chain.from_iterable(map(get_features, words))
        ).items():
            if label or feature in toxic_counts:
                (toxic_counts if label else clean_counts)[feature] += min(
                    count, _USES_PER_DOCUMENT
                )

    def log_likelihood_ratio(feature: str) -> float:
        counts = {True: toxic_counts[feature], False: clean_counts[feature]}
        rate = sum(counts.values()) / token_totals.total()
        return sum(
            n * math.log(n / (rate * token_totals[label]))
            for label, n in counts.items()
            if n
        )

    candidates = (
        feature
        for feature, count in toxic_counts.items()
        if count > _USES_PER_DOCUMENT
        and count * token_totals[False]
        >= _MIN_LIFT * clean_counts[feature] * token_totals[True]
    )
    return {
        feature: score
        for feature in candidates
        if (score := log_likelihood_ratio(feature)) >= _MIN_EVIDENCE_SCORE
    }


def _fit_logistic_regression(
    features: np.ndarray, labels: list[bool], penalty: float = 0.05
) -> tuple:
    def gradient(coefficients: np.ndarray) -> np.ndarray:
        return (
            labels - _logistic(features @ coefficients)
        ) @ features - penalty * coefficients

    return tuple(
        maximize_rprop(gradient, np.zeros(features.shape[1]), passes=200).tolist()
    )


def _summarize_marginals(marginals: np.ndarray) -> np.ndarray:
    """Build a feature vector: 1 for the intercept, then the top marginals in ascending order."""
    padded = np.append(np.zeros(_TOP_MARGINALS), marginals)
    return np.append(1, np.sort(padded)[-_TOP_MARGINALS:])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _compute_marginals(
    texts: list[str], score_word: Callable, bonus: float
) -> list[np.ndarray]:
    """Return the per-token marginal probabilities of toxicity for each text."""
    scores = [np.fromiter(map(score_word, _tokenize(text)), float) for text in texts]
    marginals = forward_backward(
        np.concatenate(scores), _continuation_mask(scores), bonus
    ).inside
    # Round off floating-point noise, which depends on the other texts in the batch.
    return np.split(marginals.round(9), np.cumsum(list(map(len, scores))))[:-1]


def _extract_toxic_spans(
    text: str, marginals: np.ndarray, min_marginal: float
) -> list[tuple]:
    is_toxic = marginals >= min_marginal
    spans = []
    for token_index, match in zip(
        np.flatnonzero(is_toxic), compress(WORD_PATTERN.finditer(text), is_toxic)
    ):
        start = match.start()
        probability = marginals[token_index]
        if token_index and is_toxic[token_index - 1]:
            start, _, prev_probability = spans.pop()
            probability = max(probability, prev_probability)
        spans.append((start, match.end(), probability))
    return spans


def _extract_features(word: str) -> list[str]:
    """Return the lowercased word with a ``.`` end marker, plus prefixes to match inflections."""
    word = word.lower()
    return [word + ".", *[word[:length].ljust(length) for length in _PREFIX_LENGTHS]]


def _tokenize(text: str) -> Iterator[str]:
    return chain.from_iterable(tokenize_words(text))


def _continuation_mask(sequences: Sequence[Sequence]) -> np.ndarray:
    """Return a mask over the concatenated tokens that is false at the start of each sequence."""
    sequence_ids = np.repeat(np.arange(len(sequences)), list(map(len, sequences)))
    return np.diff(sequence_ids, prepend=-1) == 0
