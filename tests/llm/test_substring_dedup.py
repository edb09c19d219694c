import pytest

from chandlery.llm.substring_dedup import (
    remove_repeated_passages,
    find_repeated_passages,
)
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_overlapping_texts,
    generate_text,
)


def run_substring_dedup(docs_df, *args):
    rows = remove_repeated_passages(docs_df, *args).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            list(map(tuple, row.removed)),
            row.kept,
        )
        for row in rows
    }


@pytest.mark.parametrize(
    ("width", "words"),
    [(50, "a b A é c. d"), (12, "a b"), (5, "a b c"), (2, generate_text(0, 90))],
)
def test_substring_dedup_matches_brute_force(spark, settings, width, words):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    texts = generate_overlapping_texts(width, 60, words.split(), " \n")
    assert run_substring_dedup(
        documents(spark, texts), width
    ) == brute_force.deduplicate_words(texts, width)


def test_applies_exact_length_threshold_and_ignores_repeats_within_document(spark):
    words = generate_text(1, 50).split()
    passage = " ".join(words)
    short_passage = " ".join(words[:49])
    texts = {
        1: f"{passage} and {passage}",
        2: f"x {short_passage} y",
        3: f"u {passage} v",
    }
    actual = run_substring_dedup(documents(spark, texts))
    assert [actual[doc_id][2] for doc_id in texts] == [[], [], [(1, 51)]]


def test_repeated_passages_are_maximal_and_reference_source_document(spark):
    words = generate_text(2, 1000).split()
    texts = {
        1: "x y " + " ".join(words),
        2: " ".join(words),
        3: "z " + " ".join(words[:400]),
    }
    expected = [(2, 0, 400, 1, 2), (2, 351, 1000, 1, 353), (3, 1, 401, 1, 2)]
    assert_rows_equal(find_repeated_passages(documents(spark, texts)), expected)


def test_edge_case_rows(spark):
    assert run_substring_dedup(
        make_edge_case_documents(spark)
    ) == brute_force.deduplicate_words(EDGE_CASE_TEXTS, 50)


def test_empty_input(spark):
    assert run_substring_dedup(documents(spark, {})) == {}
