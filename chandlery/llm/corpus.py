"""Shared helpers for operators that compare documents.

Documents are keyed by ``doc_id``. Rows with a null id are dropped, and rows with the same id are
deduplicated to the one whose text sorts highest. Null text is treated as empty.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    to_json,
)

from chandlery.functions.columns import ColumnOrName, as_column
from chandlery.operators.dedupe import deduplicate
from chandlery.session import session_settings
from chandlery.storage.scratch import materialize

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one full row per ``doc_id``. If the ids are already unique, only they are shuffled."""
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    packed = valid_docs.select("doc_id", struct("*").alias("row"))
    order_by = [col("row.text").desc_nulls_last(), to_json("row")]
    return deduplicate(packed, ["doc_id"], order_by).select("row.*")


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, leaving the columns unchanged.

    Only the ids are materialized, in a small number of files. Spark broadcasts them if their
    measured size is small enough, and otherwise shuffles the documents.
    """
    ids = excluded.select(col("doc_id").alias("unwanted_id")).distinct()
    ids = materialize(ids, "unwanted")
    return docs.join(ids, col("doc_id") == ids["unwanted_id"], "anti")


def collect_by_document(df: DataFrame, *columns: str) -> DataFrame:
    """Collect the columns into parallel arrays per ``doc_id``, in ascending order.

    Input rows describe positions in a text, so array size is bounded by the text length.
    """
    aggregated = df.groupBy("doc_id").agg(sort_array(collect_list(struct(*columns))))
    return aggregated.toDF("doc_id", "all").select(
        "doc_id", *(f"all.{name}" for name in columns)
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which a query's shuffle files are deleted once its result is written."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})
