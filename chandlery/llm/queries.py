"""Predefined jobs that each apply one operator to a full table in a corpus folder.

For operators that return text or token ids, the job reports their sizes and SHA-256 digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from chandlery.llm.bpe import encode_and_decode
from chandlery.llm.chat import format_conversations
from chandlery.llm.corpus import deduplicate_documents, text_bytes
from chandlery.llm.decontamination import find_leaks
from chandlery.llm.exact_dedup import find_exact_duplicates
from chandlery.llm.language_id import identify_languages, train_language_model
from chandlery.llm.simhash import find_near_duplicates
from chandlery.llm.substring_dedup import remove_repeated_passages
from chandlery.llm.suffix_dedup import remove_repeated_bytes
from chandlery.llm.tables import CorpusTables, in_fold
from chandlery.llm.toxicity import score_toxicity, train_toxicity_model
from chandlery.llm.url_filter import ALLOW, BLOCK, index_rules, classify_urls
from chandlery.storage.table import create_small_df

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
TOXICITY_THRESHOLD = 0.3


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the canonical copy and the number of exact copies of each document's text."""
    docs = deduplicate_documents(CorpusTables(spark, folder).documents())
    digests = docs.select("doc_id", sha2(text_bytes(), 256).alias("text_sha256"))
    return find_exact_duplicates(docs).join(digests, "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the documents."""
    docs = CorpusTables(spark, folder).documents()
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    prediction_cols = "lang_pred", "score", "bits_per_byte"
    return predictions.select("doc_id", held_out.alias("held_out"), *prediction_cols)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked and report the matching rule in ``URL_RULES``."""
    rule_index = index_rules(
        create_small_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    classified = classify_urls(CorpusTables(spark, folder).pages(), rule_index)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 75% of the labels."""
    tables = CorpusTables(spark, folder)
    held_out = in_fold(2, 4)
    model = train_toxicity_model(tables.documents(), tables.labels().filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(tables.documents(), model, TOXICITY_THRESHOLD)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_spans"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    tables = CorpusTables(spark, folder)
    docs = deduplicate_documents(tables.documents())
    leaks = find_leaks(docs, tables.benchmark()).groupBy("doc_id")
    leaks = leaks.agg(
        collect_set("item_id").alias("items"), F.max("similarity").alias("best")
    )
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        coalesce(sort_array("items"), array()).alias("item_ids"),
        coalesce("best", lit(0.0)).alias("similarity"),
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occurred earlier."""
    return remove_repeated_bytes(CorpusTables(spark, folder).documents()).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in earlier documents."""
    deduplicated = remove_repeated_passages(CorpusTables(spark, folder).documents())
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(CorpusTables(spark, folder).documents())
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Render conversations as ChatML, excluding those that are snapshots of longer ones."""
    return format_conversations(CorpusTables(spark, folder).conversations()).drop(
        "messages"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    tokens = encode_and_decode("text")
    joined_ids = array_join(tokens.ids.cast("array<string>"), " ")
    return (
        CorpusTables(spark, folder)
        .documents()
        .select(
            "doc_id",
            size(tokens.ids).cast("long").alias("n_tokens"),
            sha2(joined_ids, 256).alias("ids_sha256"),
            sha2(tokens.decoded, 256).alias("decoded_sha256"),
        )
    )
