"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chandlery.storage.files import Location


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to ``write_batch``, along with its batch ID.

    The query stops after processing all available data, unless ``trigger_interval`` is set (for
    example, '1 minute'). Restarting from the same ``checkpoint`` may replay the last batch,
    so ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Get or create the checkpoint's stream ID. Batch IDs are unique only within a checkpoint."""
    id_file = Location(spark, f"{checkpoint}/stream-id")
    if not (id_file.exists() and id_file.read_text()):
        id_file.write_text(uuid.uuid4().hex)
    return id_file.read_text()
