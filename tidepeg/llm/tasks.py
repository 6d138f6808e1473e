"""Helpers for running NumPy code in Spark tasks over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepeg.llm.arrays import chunks
from tidepeg.workers import distribute_library

# Target input size per slice. Keeps temporary arrays small regardless of Spark's batch size.
SLICE_BYTES = 1 << 20


def iter_row_slices(
    values: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``target_size`` bytes (for strings) or elements (for lists)."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return chunks(length_func(values).fill_null(0).to_numpy(), target_size)


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, target_size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on row slices, sized by the first input column."""
    distribute_library(SparkSession.active())

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_row_slices(columns[0], target_size):
                yield func(*(column[row_slice] for column in columns))

    return arrow_udf(apply_to_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield sequences of columns matching ``schema``."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to row slices sized by the ``text`` column. It must return columns matching ``schema``."""

    def apply_to_slices(batches):
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_row_slices(batch["text"])
        )

    return map_batches(df, apply_to_slices, schema)


def map_blocks(
    df: DataFrame,
    sort_cols: list[str],
    func: Callable[[pa.RecordBatch], Iterable],
    schema: str,
) -> DataFrame:
    """Repartition by the integer key ``sort_cols[0]`` and apply ``func`` to sorted blocks of complete groups.

    Batching many groups per block avoids a separate call for each small group. The caller must bound the group size.
    """
    sorted_df = df.repartition(sort_cols[0]).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_df,
        lambda batches: map(func, _rebatch_by_key(batches, sort_cols[0])),
        schema,
    )


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending, last_key = [], None
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            keys = chunk[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (pending and keys[0] != last_key):
                yield pa.concat_batches([*pending, chunk[:last_group_start]])
                pending = []
            pending.append(chunk[last_group_start:])
            last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns of a batch to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
