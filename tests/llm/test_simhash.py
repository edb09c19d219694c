import random

import pytest

from chandlery.llm.simhash import drop_near_duplicates, find_near_duplicates
from chandlery.llm.trie_join import hamming_self_join
from chandlery.storage.table import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    generate_text,
)


def run_near_dedup(docs_df):
    rows = find_near_duplicates(docs_df).collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in rows}


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(2, 10_000), (2, 60), (5, 10_000), (0, 2)]
)
def test_hamming_self_join_finds_each_near_duplicate_pair_once(
    spark, settings, distance, task_rows
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1, 2**63]
    for _ in range(600):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = create_small_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    pairs = hamming_self_join(fingerprints_df, distance, task_rows).collect()
    assert sorted(
        tuple(sorted(pair)) for pair in pairs
    ) == brute_force.find_near_duplicate_pairs(fingerprints, distance)


def test_groups_near_duplicates_transitively(spark):
    words, texts = generate_text(1, 1500).split(), {}
    for doc_id in range(60):
        words[doc_id * 20] = "edited"
        texts[(doc_id * 37) % 60] = " ".join(words)
    actual = run_near_dedup(documents(spark, texts))
    assert actual == brute_force.find_near_duplicate_groups(texts)
    assert any(
        (fingerprint ^ actual[component_id][0]).bit_count() > 2
        for fingerprint, component_id in actual.values()
    )


def test_lowercasing_and_whitespace_splitting_are_ascii_only(spark):
    texts = dict(enumerate(["É a", "é a", "é\u00a0a", "é\x1fa", "é\x0bA", "a b c d"]))
    assert run_near_dedup(
        documents(spark, texts)
    ) == brute_force.find_near_duplicate_groups(texts)


def test_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    expected = brute_force.find_near_duplicate_groups(EDGE_CASE_TEXTS)
    assert run_near_dedup(docs_df) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    representative_ids = {component_id for _, component_id in expected.values()}
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        representative_ids
    )


def test_empty_input(spark):
    assert run_near_dedup(documents(spark, {})) == {}
