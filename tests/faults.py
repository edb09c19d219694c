"""Fault injection helpers that simulate job crashes and executor loss at table writes."""

import uuid
from itertools import count
from pathlib import Path
from unittest.mock import patch

from chandlery.storage.table import PARTITION_COLUMN, StoredTable


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def run_with_write_crash(crash_point, job):
    """Run the job with a crash injected at ``crash_point`` and return whether it was reached.

    Each write has two crash points. At the first, its rows are only partly staged. At the second,
    staging is complete and the commit is in its worst-case state: an old partition has been
    removed but its replacement has not been moved into place.
    """
    original_write = StoredTable._write
    write_counter = count()

    def failing_write(self, df, mode):
        if next(write_counter) != crash_point // 2:
            return original_write(self, df, mode)
        if mode == "overwrite":
            staging_dir = Path(self.path, f".spark-staging-{uuid.uuid4()}")
            staged_df = df if crash_point % 2 else df.limit(1)
            staged_df.write.parquet(str(staging_dir), partitionBy=PARTITION_COLUMN)
            target_partitions = [
                Path(self.path, partition.name)
                for partition in staging_dir.glob(f"{PARTITION_COLUMN}=*")
            ]
            if crash_point % 2 == 0:
                (staging_dir / "_SUCCESS").unlink()
            elif old_partition := next(filter(Path.exists, target_partitions), None):
                old_partition.rename(staging_dir / "_gone")
        raise SimulatedCrash

    with patch.object(StoredTable, "_write", failing_write):
        try:
            job()
        except SimulatedCrash:
            return True
    return False


def simulate_executor_loss(spark):
    """Return a context manager that drops all shuffle output and cached blocks before each write."""
    original_write = StoredTable._write
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def write_after_executor_loss(self, *args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_write(self, *args)

    return patch.object(StoredTable, "_write", write_after_executor_loss)
