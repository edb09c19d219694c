"""Swap a table subdirectory for a replacement without losing or duplicating rows."""

import uuid

from pyspark.sql import SparkSession

from chandlery.storage.files import Location


def swap_folder(table_dir: str, name: str, replacement: Location) -> None:
    """Swap ``replacement`` into ``<table_dir>/<name>``, keeping the original in ``_retired``."""
    spark = replacement.spark
    swap_id = f"{name}.{uuid.uuid4().hex}"
    replacement.move_to(f"{_sibling_path(table_dir, '_incoming')}/{swap_id}")
    Location(spark, f"{table_dir}/{name}").move_to(
        f"{_sibling_path(table_dir, '_retired')}/{swap_id}"
    )
    _promote_incoming(spark, table_dir, swap_id)


def recover_pending_swaps(spark: SparkSession, table_dir: str) -> None:
    """Complete swaps that were interrupted after the original was moved to ``_retired``."""
    for swap_id in Location(spark, _sibling_path(table_dir, "_incoming")).names():
        if Location(
            spark, f"{_sibling_path(table_dir, '_retired')}/{swap_id}"
        ).exists():
            _promote_incoming(spark, table_dir, swap_id)


def _promote_incoming(spark: SparkSession, table_dir: str, swap_id: str) -> None:
    name = swap_id.rpartition(".")[0]
    Location(spark, f"{_sibling_path(table_dir, '_incoming')}/{swap_id}").move_to(
        f"{table_dir}/{name}"
    )


def _sibling_path(table_dir: str, sibling_name: str) -> str:
    parent, _, name = table_dir.rpartition("/")
    return f"{parent}/{sibling_name}/{name}"
