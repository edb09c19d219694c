"""Scratch space on shared storage, so intermediate results survive executor loss."""

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from chandlery.storage.files import ManagedFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_run_folders: dict[str, ManagedFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir``. It lasts until this process ends."""
    return f"{_run_folder(spark).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it when the context exits."""
    scratch_dir = ManagedFolder(spark, _run_folder(spark).path, label)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


def materialize(rows: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates the lineage, gives later actions a stable snapshot, and provides accurate size
    statistics for the optimizer's broadcast decisions. ``codec`` overrides the session's
    compression codec.
    """
    spark = rows.sparkSession
    scratch_dir = ManagedFolder(spark, _run_folder(spark).path, label)
    rows.write.parquet(scratch_dir.path, "append", compression=codec)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    _table_folders[materialized_df] = scratch_dir
    return materialized_df


def stored_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame returned by ``materialize``."""
    return _table_folders[df].size()


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch files of DataFrames returned by ``materialize``, ignoring any others."""
    for df in dfs:
        if df in _table_folders:
            _table_folders.pop(df).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _run_folder(spark: SparkSession) -> ManagedFolder:
    shared_dir = _shared_folder(spark)
    if shared_dir not in _run_folders:
        _run_folders[shared_dir] = ManagedFolder(spark, shared_dir, "chandlery")
    return _run_folders[shared_dir]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chandlery-"))
    return sc.getCheckpointDir()


@atexit.register
def _remove_run_folders() -> None:
    for run_dir in _run_folders.values():
        with suppress(Py4JError, ConnectionError):
            run_dir.remove()
