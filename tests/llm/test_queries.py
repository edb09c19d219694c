"""Tests for the predefined queries against the test datasets."""

import re
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from chandlery.llm import queries
from chandlery.sql_files import load_sql
from tests.compare import assert_matches_sql, assert_rows_equal, data_folder
from tests.llm import brute_force
from tests.llm.corpora import load_texts

TABLES = ("documents", "pages", "conversations")


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def column_by_id(table, column):
    arrow_table = pq.read_table(
        f"{data_folder('sf0.1')}/{table}.parquet", columns=["doc_id", column]
    )
    return dict(zip(*arrow_table.to_pydict().values()))


@pytest.mark.parametrize("name", ["exact_copies", "url_verdicts", "chat_transcripts"])
def test_query_matches_reference_sql(spark, name):
    folder = data_folder("sf0.01")
    assert_matches_sql(
        getattr(queries, name)(spark, folder), load_sql(name), folder, TABLES
    )


def test_language_accuracy_on_held_out_documents(spark):
    labels = column_by_id("documents", "lang")
    rows = queries.document_languages(spark, data_folder("sf0.1")).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_toxicity_recall_and_precision_on_held_out_documents(spark):
    labels = column_by_id("labels", "toxic")
    rows = queries.toxicity_scores(spark, data_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in eval_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in eval_rows)


def test_benchmark_leaks(spark):
    def normalise(text):
        return " %s " % " ".join(re.findall(r"\w+", text.casefold()))

    items = {
        item_id: normalise(text)
        for item_id, text in load_texts("sf0.01", "benchmark").items()
    }
    texts = {doc_id: normalise(text) for doc_id, text in load_texts("sf0.01").items()}
    rows = queries.benchmark_leaks(spark, data_folder("sf0.01")).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        exact_match_ids = {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        assert exact_match_ids <= set(row.item_ids) and bool(exact_match_ids) == (
            row.similarity == 1
        )
        assert row.contaminated == bool(row.item_ids) == (row.similarity >= 0.8)


def test_repeated_bytes(spark):
    reference = brute_force.deduplicate_bytes(load_texts("sf0.01"), 100)
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(removed_spans),
            digest(deduped_bytes),
        )
        for doc_id, (size, removed_spans, deduped_bytes) in reference.items()
    ]
    assert_rows_equal(queries.repeated_bytes(spark, data_folder("sf0.01")), expected)


def test_repeated_words(spark):
    reference = brute_force.deduplicate_words(load_texts("sf0.01"), 50)
    expected = [
        (doc_id, *row[:2], digest(row[-1])) for doc_id, row in reference.items()
    ]
    assert_rows_equal(queries.repeated_words(spark, data_folder("sf0.01")), expected)


def test_near_duplicates(spark):
    reference = brute_force.find_near_duplicate_groups(load_texts("sf0.01"))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, (fingerprint, component_id) in reference.items()
    ]
    assert_rows_equal(queries.near_copies(spark, data_folder("sf0.01")), expected)


def test_token_round_trip(spark):
    encode = brute_force.whole_text_encoder()
    expected = []
    for doc_id, text in load_texts("sf0.01").items():
        token_ids = encode(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                digest(" ".join(map(str, token_ids))),
                digest(text),
            )
        )
    assert_rows_equal(queries.token_round_trip(spark, data_folder("sf0.01")), expected)
