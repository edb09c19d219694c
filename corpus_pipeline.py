"""Corpus preprocessing: language filtering, deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables, and
processes the previous stage's full output. All but the last filter ``docs`` and preserve its
columns, regardless of their names. Empty input produces empty output. Stages two through four
drop rows with a null ``doc_id`` and treat rows sharing a ``doc_id`` as one document.

Usage: ``spark-submit corpus_pipeline.py FOLDER OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from chandlery.llm.bpe import encode_and_decode
from chandlery.llm.corpus import text_bytes
from chandlery.llm.decontamination import drop_contaminated
from chandlery.llm.exact_dedup import drop_exact_duplicates
from chandlery.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from chandlery.llm.simhash import drop_near_duplicates
from chandlery.llm.tables import CorpusTables
from chandlery.session import get_session
from chandlery.storage.scratch import materialize, release_materialized


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the labelled corpus's languages.

    Documents whose text is null, empty or contains no letters are dropped.
    """
    return filter_by_language_confidence(
        docs, train_language_model(CorpusTables(spark, sf_dir).documents())
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the highest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Empty documents are kept."""
    return drop_contaminated(docs, CorpusTables(spark, sf_dir).benchmark())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and a round-trip check.

    Null or empty text produces no tokens.
    """
    tokens = encode_and_decode("text")
    return docs.select(
        "doc_id",
        tokens.ids.alias("token_ids"),
        size(tokens.ids).cast("long").alias("n_tokens"),
        (tokens.decoded == text_bytes()).alias("round_trip"),
    )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = CorpusTables(spark, sf_dir).documents()
    for name, stage in STAGES:
        result_df = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(docs)
        docs = result_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(get_session(), args.folder).write.parquet(args.output)
