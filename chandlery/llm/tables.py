"""Read corpus tables from a folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from chandlery.llm.corpus import use_small_batches
from chandlery.sources.inputs import Inputs


@dataclass(frozen=True)
class CorpusTables:
    """Reader for the tables at ``<folder>/<name>.parquet``.

    Creating an instance configures the session to use small batches, which long texts require.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self):
        use_small_batches(self.spark)

    def documents(self) -> DataFrame:
        """Read the training documents."""
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        return self._table("documents", schema)

    def labels(self) -> DataFrame:
        """Read the binary quality and toxicity labels, which cover a subset of the documents."""
        return self._table("labels", "doc_id long, quality int, toxic int")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items that must be excluded from the training data."""
        return self._table("benchmark", "item_id long, text string")

    def pages(self) -> DataFrame:
        """Read the crawled web pages."""
        return self._table("pages", "page_id long, url string, html string")

    def conversations(self) -> DataFrame:
        """Read the chat logs, one row per turn."""
        return self._table(
            "conversations", "conv_id long, turn long, role string, text string"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return Inputs(self.spark, self.folder).table(name, schema)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in ``fold``, by the CRC-32 of its ``doc_id`` string mod ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
