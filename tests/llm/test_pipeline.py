import pytest

import corpus_pipeline
from chandlery.llm.queries import benchmark_leaks
from chandlery.llm.tables import CorpusTables
from chandlery.storage.table import table_path
from tests.compare import assert_rows_equal, data_folder
from tests.llm import brute_force
from tests.llm.corpora import documents, load_texts, make_edge_case_documents

STAGES = dict(corpus_pipeline.STAGES)
FILTERS = list(STAGES)[:-1]


def test_each_stage_consumes_previous_stage_output(spark, folder):
    source_tables, texts = CorpusTables(spark, data_folder("sf0.01")), load_texts(
        "sf0.01"
    )
    longest_text = max(texts.values(), key=len)
    # Add two synthetic documents: a near-duplicate and a text with no identifiable language.
    extra_texts = {-1: f"{longest_text} too", -2: "1234 ***"}
    docs_df = source_tables.documents().unionByName(
        documents(spark, extra_texts), allowMissingColumns=True
    )
    docs_df.write.parquet(table_path(folder, "documents"))
    source_tables.benchmark().write.parquet(table_path(folder, "benchmark"))
    texts |= extra_texts

    language_filtered = corpus_pipeline.language_id(
        spark, CorpusTables(spark, folder).documents(), folder
    )
    language_filtered = sorted(row.doc_id for row in language_filtered.collect())
    doc_id_by_text = {texts[doc_id]: doc_id for doc_id in language_filtered}
    groups = brute_force.find_near_duplicate_groups(
        {doc_id: text for text, doc_id in doc_id_by_text.items()}
    )
    representative_ids = {component_id for _, component_id in groups.values()}
    leaks = benchmark_leaks(spark, folder).filter("contaminated").collect()
    clean_ids = representative_ids - {row.doc_id for row in leaks}
    assert len(texts) > len(language_filtered) >= 0.99 * len(texts)
    assert (
        len(language_filtered)
        > len(doc_id_by_text)
        > len(representative_ids)
        > len(clean_ids)
    )

    encode = brute_force.whole_text_encoder()
    expected = [
        (doc_id, token_ids := encode(texts[doc_id]), len(token_ids), True)
        for doc_id in clean_ids
    ]
    assert_rows_equal(corpus_pipeline.run(spark, folder), expected)


def test_drops_documents_with_unknown_language(spark):
    texts = {1: load_texts("sf0.001")[1], 2: "1234 ***", 3: None, 4: "未知の文字です"}
    filtered_df = corpus_pipeline.language_id(
        spark, documents(spark, texts), data_folder("sf0.001")
    )
    assert_rows_equal(filtered_df, [(1, texts[1])])


@pytest.mark.parametrize("name", FILTERS)
def test_filters_return_unmodified_subset_of_edge_case_rows(spark, name):
    docs_df = make_edge_case_documents(spark)
    filtered_df = STAGES[name](spark, docs_df, data_folder("sf0.001"))
    assert filtered_df.dtypes == docs_df.dtypes
    assert set() < set(filtered_df.collect()) < set(docs_df.collect())


def test_tokenizes_all_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    rows = corpus_pipeline.tokenize(spark, docs_df, data_folder("sf0.001")).collect()
    assert len(rows) == docs_df.count() and all(row.round_trip for row in rows)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, name):
    assert_rows_equal(
        STAGES[name](spark, documents(spark, {}), data_folder("sf0.001")), []
    )
