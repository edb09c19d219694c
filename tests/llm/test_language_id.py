import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from chandlery.llm import language_id
from chandlery.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from chandlery.storage.table import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)

# Synthetic training texts.
EXAMPLES = [
    ("en", "the weather in the north is rather wet, and the south is dry"),
    ("en", "they thought that the other thing was there"),
    ("de", "über die brücke geht ein kleiner schüler zur schule"),
    ("de", "ich schreibe dir eine schöne geschichte"),
]


def train(spark, examples=EXAMPLES, **kwargs):
    training_df = create_small_df(spark, examples, "lang string, text string")
    return train_language_model(with_conflicting_columns(training_df), **kwargs)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, [*EXAMPLES, (None, "no label"), ("fr", None), ("es", "")])


def reference_ppm_bits(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for example in training_texts:
        for offset, byte in enumerate(example):
            for length in range(min(order, offset) + 1):
                counts_by_context[example[offset - length : offset]][byte] += 1
    bits = 0
    for offset, byte in enumerate(text):
        excluded = set()
        for length in range(min(order, offset), -1, -1):
            if counts := counts_by_context[text[offset - length : offset]]:
                total = sum(
                    counts[symbol] for symbol in counts.keys() - excluded
                ) + len(counts)
                bits -= math.log2(counts.get(byte, len(counts)) / total)
                excluded |= counts.keys()
                if byte in counts:
                    break
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, monkeypatch, order):
    texts = [
        b"t",
        b"",
        b"th",
        "die schöne weather".encode(),
        b"\x00\xff the other thing",
        b"",
    ]
    model = train(spark, order=order)
    monkeypatch.setattr(language_id, "_STEP_BYTES", 5)
    for language, bits in zip(model.trees, model.code_lengths(pa.array(texts)).T):
        training_texts = [text.encode() for lang, text in EXAMPLES if lang == language]
        assert bits == pytest.approx(
            [reference_ppm_bits(training_texts, t, order) for t in texts], abs=1e-4
        )


@pytest.mark.parametrize("max_grams", [60, 10_000])
def test_model_respects_max_grams_and_probabilities_sum_to_one(spark, max_grams):
    model = train(spark, max_grams=max_grams)
    assert 0 < sum(len(tree.grams) for tree in model.trees.values()) <= max_grams
    for context in (b"", b"the", b"zzh", b"sch"):
        bits = model.code_lengths(
            pa.array([context, *(context + bytes([n]) for n in range(256))])
        )
        assert (2 ** (bits[0] - bits[1:])).sum(axis=0) == pytest.approx(1, abs=1e-4)


def test_prediction_uses_full_text(spark, model):
    text = "the weather is wet " * 20_000 + "eine schöne geschichte " * 60_000
    assert (
        identify_languages(documents(spark, {1: text}), model).first().lang_pred == "de"
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train(spark, [("nl", "same text"), ("af", "same text")])
    predictions_df = identify_languages(documents(spark, {1: "text"}), tied_model)
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("af", 0.5)])


def test_filters_out_low_confidence_documents(spark, model):
    texts = {
        1: "the north",
        2: "12 + 34",
        3: None,
        4: "未知の文字です",
        5: "eine schule",
    }
    assert_rows_equal(
        filter_by_language_confidence(documents(spark, texts), model),
        [(1, texts[1]), (5, texts[5])],
    )


def test_edge_case_rows(spark, model):
    docs_df = make_edge_case_documents(spark)
    rows = identify_languages(docs_df, model).collect()
    assert list(model.trees) == ["de", "en"] and len(rows) == docs_df.count()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == (
            row.score > 0
        ) == has_letter and row.score <= 1


def test_empty_input(spark, model):
    assert_rows_equal(identify_languages(documents(spark, {}), model), [])
    untrained_predictions_df = identify_languages(
        documents(spark, {1: "text"}), train(spark, [])
    )
    assert_rows_equal(untrained_predictions_df, [(1, "text", "und", 0.0, None)])
