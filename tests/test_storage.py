from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col

from chandlery.storage.files import to_arrow_uri
from chandlery.storage.scratch import materialize, release_materialized, scratch_path
from chandlery.storage.table import StoredTable, UnfinishedWriteError
from tests.build import get_file_mtimes, table
from tests.compare import assert_rows_equal
from tests.faults import run_with_write_crash

SCHEMA = "day date, name string, value int"
KEY = ["day", "name"]
FIRST, SECOND = date(2026, 3, 1), date(2026, 3, 2)

UNCHANGED_ROWS = [(FIRST, "a", 1), (SECOND, "b", 2), (SECOND, "b", 2), (None, "a", 3)]
EXISTING_ROWS = [*UNCHANGED_ROWS, (SECOND, "a", 4), (SECOND, "a", 5)]
INCOMING_ROWS = [(SECOND, "a", 6), (SECOND, "a", 6), (SECOND, "c", 7), (None, "a", 8)]


def create_stored_table(spark, folder, by_day=True):
    target = StoredTable(
        spark, folder, "things", SCHEMA, col("day") if by_day else None
    )
    target.replace(table(spark, SCHEMA, EXISTING_ROWS))
    return target


@pytest.mark.parametrize("by_day", [True, False])
@pytest.mark.parametrize("write", [0, 1])
def test_interrupted_upsert_loses_no_data(spark, folder, by_day, write):
    target = create_stored_table(spark, folder, by_day)
    assert run_with_write_crash(
        write, lambda: target.upsert(table(spark, SCHEMA, INCOMING_ROWS), KEY)
    )
    if write:
        with pytest.raises(UnfinishedWriteError):
            target.read()
    assert_rows_equal(
        target.read_or_empty(),
        UNCHANGED_ROWS + INCOMING_ROWS if write else EXISTING_ROWS,
    )


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    target = create_stored_table(spark, folder)
    mtimes_before = get_file_mtimes(f"{target.path}/partition_name={FIRST}")
    target.upsert(table(spark, SCHEMA, INCOMING_ROWS), KEY)
    assert (
        mtimes_before and mtimes_before.items() < get_file_mtimes(target.path).items()
    )
    assert_rows_equal(
        spark.read.parquet(target.path).drop("partition_name"),
        UNCHANGED_ROWS + INCOMING_ROWS,
    )
    assert not list(Path(target.path).glob(".spark-staging-*"))

    mtimes_before = get_file_mtimes(target.path)
    target.upsert(table(spark, SCHEMA, []), KEY)
    assert get_file_mtimes(target.path) == mtimes_before


def test_replace_with_empty_batch_clears_partition(spark, folder):
    target = create_stored_table(spark, folder)
    target.replace(table(spark, SCHEMA, []), [str(SECOND), "2030-01-01"])
    assert_rows_equal(target.read(), [(FIRST, "a", 1), (None, "a", 3)])


def test_write_rejects_partition_or_schema_mismatch(spark, folder):
    target = create_stored_table(spark, folder)
    batch_df = table(spark, SCHEMA, INCOMING_ROWS)
    with pytest.raises(ValueError, match=str(SECOND)):
        target.replace(batch_df, [str(FIRST)])
    with pytest.raises(AnalysisException, match="value"):
        target.upsert(batch_df.drop("value"), KEY)
    assert_rows_equal(target.read(), EXISTING_ROWS)
    assert not list(Path(target.path).glob(".spark-staging-*"))


def test_full_overwrite_ignores_dynamic_partition_overwrite_mode(
    spark, folder, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    target = create_stored_table(spark, folder)
    target.replace(table(spark, SCHEMA, INCOMING_ROWS))
    assert_rows_equal(target.read(), INCOMING_ROWS)


@pytest.mark.parametrize("by_day", [True, False])
def test_failed_or_interrupted_overwrite_leaves_existing_rows_readable(
    spark, folder, by_day
):
    target = create_stored_table(spark, folder, by_day)
    batch_df = table(spark, SCHEMA, INCOMING_ROWS)
    failing_df = batch_df.repartition(4).filter(assert_true(col("value") != 8).isNull())
    with pytest.raises(SparkRuntimeException):
        target.replace(failing_df)
    assert run_with_write_crash(0, lambda: target.replace(batch_df))
    assert_rows_equal(target.read(), EXISTING_ROWS)
    assert_rows_equal(
        spark.read.parquet(target.path).drop("partition_name"), EXISTING_ROWS
    )


def test_upsert_writes_parquet_once(spark, folder):
    target = create_stored_table(spark, folder)
    original_parquet = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    ) as mock_write:
        target.upsert(table(spark, SCHEMA, INCOMING_ROWS), KEY)
    assert mock_write.call_count == 1


def test_completed_commit_is_not_replayed(spark, folder):
    target = create_stored_table(spark, folder)
    batch_df = table(spark, SCHEMA, INCOMING_ROWS)
    assert run_with_write_crash(1, lambda: target.upsert(batch_df, KEY))
    target.replace(table(spark, SCHEMA, UNCHANGED_ROWS))
    assert run_with_write_crash(0, lambda: target.upsert(batch_df, KEY))
    assert_rows_equal(target.read_or_empty(), UNCHANGED_ROWS)


def test_interrupted_initial_upsert_can_be_retried(spark, folder):
    target = StoredTable(spark, folder, "things", SCHEMA)
    batch_df = table(spark, SCHEMA, INCOMING_ROWS)
    assert run_with_write_crash(0, lambda: target.upsert(batch_df, KEY))
    target.upsert(batch_df, KEY)
    assert_rows_equal(target.read(), INCOMING_ROWS)


def test_externally_written_data_is_not_overwritten(spark, folder):
    spark.range(3).write.parquet(f"{folder}/things.parquet")
    with pytest.raises(FileExistsError):
        create_stored_table(spark, folder)
    assert spark.read.parquet(f"{folder}/things.parquet").count() == 3


def test_materialize_writes_under_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "work")


def test_release_materialized_deletes_only_scratch_tables(spark, folder):
    spark.range(3).write.parquet(f"{folder}/own")
    scratch_df = materialize(spark.range(3), "numbers")
    file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
    release_materialized(scratch_df, spark.read.parquet(f"{folder}/own"))
    assert not file.exists() and get_file_mtimes(folder)


@pytest.mark.parametrize(
    ("qualified", "uri"),
    [
        # Bucket and host names are placeholders.
        ("s3a://bucket/s3a:/x", "s3://bucket/s3a:/x"),
        ("hdfs://name@host:8020/x", "hdfs://name@host:8020/x"),
        ("file:/two words/100%/#1", "file:/two%20words/100%25/%231"),
    ],
)
def test_hadoop_paths_convert_to_arrow_uris(qualified, uri):
    assert to_arrow_uri(qualified) == uri
