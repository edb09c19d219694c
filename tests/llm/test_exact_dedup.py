from collections import defaultdict

import pytest

from chandlery.llm.corpus import select_text_bytes
from chandlery.llm.exact_dedup import (
    BASE,
    MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    fingerprints,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def expected(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text or ""].append(doc_id)
    return [
        (member_id, max(ids), len(ids), member_id == max(ids))
        for ids in ids_by_text.values()
        for member_id in ids
    ]


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    texts = {1: generate_text(1, 100) + "é😀", 2: "", 3: "\x00"}
    expected_fingerprints = [
        (
            doc_id,
            len(data),
            sum(byte * BASE**offset for offset, byte in enumerate(data)) % MODULUS,
        )
        for doc_id, data in zip(texts, map(str.encode, texts.values()))
    ]
    assert_rows_equal(
        fingerprints(select_text_bytes(documents(spark, texts)), chunk_bytes),
        expected_fingerprints,
    )


def test_resolves_fingerprint_collisions(spark):
    texts = {n: f"the same first chunks, then {n % 7}" for n in range(30)}
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), 5, modulus=2), expected(texts)
    )


def test_large_duplicate_group_stays_intact_across_tasks(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {n: generate_text(n % 3 and n // 2, 12) for n in range(900)}
    assert_rows_equal(
        find_exact_duplicates(documents(spark, texts), 32), expected(texts)
    )


def test_does_not_normalise_text(spark):
    texts = dict(
        enumerate(["é", "e\u0301", "É", "é ", "é", LONG_TEXT + "a", LONG_TEXT + "b"])
    )
    assert_rows_equal(find_exact_duplicates(documents(spark, texts)), expected(texts))


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    assert_rows_equal(find_exact_duplicates(docs_df), expected(EDGE_CASE_TEXTS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected_rows = [
        (doc_id, EDGE_CASE_TEXTS[doc_id])
        for doc_id, _, _, is_retained in expected(EDGE_CASE_TEXTS)
        if is_retained
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected_rows)


def test_empty_input(spark):
    assert_rows_equal(find_exact_duplicates(documents(spark, {})), [])
