"""Helpers for running NumPy code on the Arrow batches of a Spark task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]

_OUTPUT_BATCH_ROWS = 10_000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(values, data_type)
                for values, data_type in zip(columns, arrow_schema.types)
            ]
            yield pa.record_batch(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values as arguments and return all the rows it yields.

    Numeric lists are passed as NumPy arrays, and null lists as empty arrays.
    """

    def expand_rows(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            results = chain.from_iterable(map(func, *map(values_of, batch.columns)))
            while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
                yield list(zip(*chunk))

    return map_batches(df, expand_rows, schema)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups; a group is never split across batches.

    This avoids one Python call per group for many small groups. The caller must bound group size.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        pending_batches = []
        for batch in batches:
            last_group_start = np.flatnonzero(group_start_mask(batch, key_cols))[-1]
            if last_group_start:
                yield from func(
                    pa.concat_batches([*pending_batches, batch[:last_group_start]])
                )
                pending_batches = []
            pending_batches.append(batch[last_group_start:])
        if pending_batches:
            yield from func(pa.concat_batches(pending_batches))

    return map_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        process_groups,
        schema,
    )


def group_start_mask(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return a mask marking the first row and each row whose key differs from the previous one."""
    is_group_start = np.arange(batch.num_rows) == 0
    for values in numbers(batch, *key_cols):
        is_group_start[1:] |= values[1:] != values[:-1]
    return is_group_start


def numbers(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def values_of(column: pa.Array) -> Sequence:
    """Return a column's values as Python objects, converting numeric lists to NumPy arrays."""
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    end_offsets = np.cumsum(column.value_lengths().fill_null(0).to_numpy())
    return np.split(column.flatten().to_numpy(), end_offsets)[:-1]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, offset=8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
