"""Helpers for using NumPy in Spark tasks: convert, map and aggregate Arrow batches."""

import math
import operator
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Limits on the number and total size of partial sums received by any one task or collect.
MAX_FAN_IN = 64
MAX_FAN_IN_BYTES = 256 << 20
# How long a worker may take to send one result before its socket is considered stalled.
STALL_SECONDS = 2.0

AccumulateFn = Callable[[np.ndarray, pa.RecordBatch], None]


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """View a non-empty Arrow column of equal-length, null-free arrays as a matrix (zero-copy)."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_coo_triples(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a column of unwrapped sparse ML vectors to COO row, column and value arrays."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    row_indices = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    return row_indices, indices.flatten().to_numpy(), values.flatten().to_numpy()


def once_per_worker[Data, Built](
    spark: SparkSession, data: Data, build: Callable[[Data], Built]
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a function that tasks call to get ``build(data)``.

    The caller must check the size of ``data``. Python workers retain broadcasts between tasks, so
    the value is built by the first task on each worker and then reused.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        if "built" not in (cache := broadcast.value):
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        max_offset = end_offsets[start] - sizes[start] + limit
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def stream_results[In, Out](
    inputs: Iterator[In], convert: Callable[[In], Iterable[Out]]
) -> Iterator[Out]:
    """Lazily flat-map a Python worker's inputs, yielding each input's results before the next.

    Some kernels stop acknowledging data sent by a worker while its receive buffer is full, which
    hangs the task. Reading unblocks the socket, so another input is prefetched when a send stalls.
    """
    prefetched: deque[In] = deque()

    def prefetch_until(sent: threading.Event) -> None:
        while not sent.wait(STALL_SECONDS * (1 + len(prefetched))):
            if (item := next(inputs, None)) is None:
                return
            prefetched.append(item)

    while (
        item := prefetched.popleft() if prefetched else next(inputs, None)
    ) is not None:
        for result in convert(item):
            sent = threading.Event()
            with ThreadPoolExecutor(1) as pool:
                watchdog = pool.submit(prefetch_until, sent)
                try:
                    yield result
                finally:
                    sent.set()
            watchdog.result()


def map_batches(
    rows: DataFrame,
    convert: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``convert`` to every non-empty Arrow batch, streaming one batch at a time."""

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return stream_results(
            batches, lambda batch: [convert(batch)] if batch.num_rows else []
        )

    return rows.mapInArrow(convert_partition, schema)


def sum_arrays(
    rows: DataFrame,
    shape: tuple[int, ...],
    accumulate: AccumulateFn,
    num_partitions: int | None = None,
    merge: Callable[[np.ndarray, np.ndarray], object] = operator.iadd,
) -> np.ndarray:
    """Run ``accumulate(total, batch)`` over all rows and return the sum of the partition totals.

    ``merge(total, other)`` must add in place. Partial sums are merged by tree aggregation, so the
    load on any one process depends only on ``shape``. Callers that aggregate the same rows
    repeatedly can pass ``num_partitions`` to avoid looking it up each time.
    """

    def merge_partials(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for partial in batch.column("total"):
            merge(total, np.frombuffer(partial.as_buffer()).reshape(shape))

    partials_df = rows.mapInArrow(
        _make_partition_aggregator(shape, accumulate), "total binary"
    )
    num_partitions = (
        partials_df.rdd.getNumPartitions() if num_partitions is None else num_partitions
    )
    fan_in = max(2, min(MAX_FAN_IN, MAX_FAN_IN_BYTES // (8 * math.prod(shape))))
    while num_partitions > fan_in:
        num_partitions = math.ceil(num_partitions / fan_in)
        aggregator = _make_partition_aggregator(shape, merge_partials)
        partials_df = partials_df.repartition(num_partitions).mapInArrow(
            aggregator, "total binary"
        )
    total = np.zeros(shape)
    for batch in partials_df.toArrow().to_batches():
        merge_partials(total, batch)
    return total


def _make_partition_aggregator(shape: tuple[int, ...], accumulate: AccumulateFn):
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total, has_rows = np.zeros(shape), False
        for batch in batches:
            if batch.num_rows:
                accumulate(total, batch)
                has_rows = True
        if has_rows:
            yield pa.record_batch([pa.array([total.tobytes()])], ["total"])

    return aggregate_partition
