"""Apply Arrow functions to text in slices of a few megabytes, regardless of Spark's batch size."""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyfit.operators.arrow_tasks import split_ranges_by_size, stream_results

# Spark's default is 64 MB. Each batch is copied several times off-heap on its way to a Python
# worker, so use a smaller size unless the session sets one explicitly.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
# Fixed per-row overhead, so that a slice of empty strings is also bounded.
ROW_BYTES = 64


def row_bytes(values: pa.Array | pa.RecordBatch) -> np.ndarray:
    """Estimate the size in bytes of each row of an array or record batch."""
    if isinstance(values, pa.RecordBatch):
        return sum(map(row_bytes, values.columns))
    if pa.types.is_struct(values.type):
        return sum(map(row_bytes, values.flatten()))
    if pa.types.is_list(values.type):
        return 4 * values.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    if values.type in (pa.string(), pa.large_string(), pa.binary(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.zeros(len(values), np.int64)


def make_arrow_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that calls ``func_factory`` once per task and applies the result to each slice."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _convert_in_slices(arrays, func_factory)

    _set_default_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)


def map_arrow_slices(
    df: DataFrame,
    func_factory: Callable[[], Callable[[pa.RecordBatch], dict]],
    schema: str,
) -> DataFrame:
    """Like :func:`make_arrow_udf`, but map each slice to a dict of columns with any row count."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(pa.record_batch, _convert_in_slices(batches, func_factory))

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def _set_default_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, BATCH_BYTES)


def _convert_in_slices(
    batches: Iterator, func_factory: Callable[[], Callable]
) -> Iterator:
    get_func = functools.cache(func_factory)

    def convert_slices(batch: pa.Array | pa.RecordBatch) -> Iterator:
        for row_slice in split_ranges_by_size(
            row_bytes(batch) + ROW_BYTES, SLICE_BYTES
        ):
            yield get_func()(batch[row_slice])

    yield from stream_results(batches, convert_slices)
    # Python workers are reused across tasks and would otherwise hold their peak memory while idle.
    pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def build_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
