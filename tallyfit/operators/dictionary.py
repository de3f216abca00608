"""Apply a NumPy kernel to tokenized documents using a lookup table keyed by word.

Joining exploded tokens to the table would be skewed: every occurrence of the most frequent word
would go to one task. Instead, documents are not exploded and the table is sent to their tasks. A
worker holds one bounded chunk of documents at a time, regardless of partition size.
"""

import functools
import itertools
import math
import tempfile
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.operators.arrow_tasks import (
    split_ranges_by_size,
    once_per_worker,
    stream_results,
)
from tallyfit.operators.text import TOKENS
from tallyfit.sources.tables import materialize

CHUNK_COL = "_chunk"
CHUNK_TOKENS = 1_000_000
MAX_CHUNK_TASKS = 100_000
# Each Python worker holds its own copy of a broadcast dictionary, plus per-word index overhead.
MAX_BROADCAST_BYTES = 128 << 20
INDEX_BYTES_PER_WORD = 120
# Number of tokens or dictionary entries passed to a streaming kernel at a time.
TOKENS_PER_PART = 100_000
MAX_ENTRIES_PER_SLICE = 2000


class WordIndex:
    """Worker-local index of dictionary entries, keyed by word."""

    def __init__(self, entries: pa.Table):
        self.entries = to_record_batch(entries)
        self._rows = {
            word: row for row, word in enumerate(self.entries["word"].to_pylist())
        }

    def known_tokens(self, tokens: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and entry index of each in-vocabulary token, in order."""
        encoded = tokens.flatten().dictionary_encode(null_encoding="encode")
        words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_rows = np.array([self._rows.get(word, -1) for word in words], np.intp)
        entry_idx = word_rows[encoded.indices.to_numpy()]
        doc_lengths = token_counts(tokens)
        return (
            np.repeat(np.arange(len(tokens)), doc_lengths)[entry_idx >= 0],
            entry_idx[entry_idx >= 0],
        )

    def scan(self) -> Iterator[tuple[slice, pa.RecordBatch]]:
        """Yield ``(row range, entries)`` in order, up to ``MAX_ENTRIES_PER_SLICE`` rows at a time."""
        offset = 0
        for batch in self._batches():
            for start in range(0, len(batch), MAX_ENTRIES_PER_SLICE):
                entry_slice = batch.slice(start, MAX_ENTRIES_PER_SLICE)
                yield slice(offset, offset + len(entry_slice)), entry_slice
                offset += len(entry_slice)

    def _batches(self) -> Iterator[pa.RecordBatch]:
        yield self.entries


class _DiskBackedIndex(WordIndex):
    """Index that keeps only the words in memory and spills full entries to disk for ``scan``."""

    def __init__(
        self, entries: Iterator[pa.RecordBatch], schema: pa.Schema, spill_file: BinaryIO
    ):
        words = []
        with pa.ipc.new_stream(spill_file, schema) as writer:
            for batch in entries:
                writer.write_batch(batch.select(schema.names).cast(schema))
                # Copy the column, since a reference to it would keep the whole batch in memory.
                words.append(pa.array(batch["word"].to_pylist(), pa.large_string()))
        super().__init__(pa.table({"word": pa.chunked_array(words, pa.large_string())}))
        self._spool = spill_file

    def _batches(self) -> Iterator[pa.RecordBatch]:
        self._spool.seek(0)
        yield from pa.ipc.open_stream(self._spool)


Kernel = Callable[[pa.RecordBatch, WordIndex], pa.RecordBatch]
StreamKernel = Callable[[Iterator[pa.ListArray], WordIndex], Iterator[pa.RecordBatch]]


class Dictionary:
    """A stored lookup table with unique key ``word`` and ``entry_bytes`` of other data per row.

    A small table is broadcast once and indexed once per worker. For a larger table, each chunk of
    documents receives only the entries it uses, so an entry is shuffled once per chunk regardless
    of word frequency. Pass the result of :func:`fits_broadcast` as ``is_small`` if already known.
    """

    def __init__(
        self, entries_df: DataFrame, entry_bytes: int = 0, is_small: bool | None = None
    ):
        self._entries = entries_df
        self._is_small = (
            fits_broadcast(entries_df, entry_bytes) if is_small is None else is_small
        )

    @functools.cached_property
    def _shared_index(self) -> Callable[[], WordIndex]:
        # Broadcast a contiguous table so that workers can index it without copying it.
        entries = self._entries.toArrow().combine_chunks()
        return once_per_worker(self._entries.sparkSession, entries, WordIndex)

    def map_documents(
        self, documents: DataFrame, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        """Apply ``kernel(documents, index)`` to all documents, about ``CHUNK_TOKENS`` at a time."""
        if not self._is_small:
            # Materialize the row IDs so that both cogroup inputs agree on them even if recomputed.
            numbered_df = documents.withColumn(CHUNK_COL, monotonically_increasing_id())
            materialized_df = materialize(numbered_df, "chunks")
            num_tokens = materialized_df.agg(F.sum(array_size(TOKENS) + 1)).first()[0]
            num_chunks = math.ceil((num_tokens or 1) / CHUNK_TOKENS)
            chunked_df = materialized_df.withColumn(
                CHUNK_COL, pmod(xxhash64(CHUNK_COL), num_chunks).cast("int")
            )
            return self._map_chunks(chunked_df, num_chunks, kernel, schema)
        get_index = self._shared_index

        def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for row_range in split_ranges_by_size(
                token_counts(batch[TOKENS]), CHUNK_TOKENS
            ):
                yield kernel(batch[row_range], get_index())

        return documents.mapInArrow(
            lambda batches: stream_results(batches, process_batch), schema
        )

    def stream_chunks(
        self,
        documents: DataFrame,
        num_chunks: int,
        order_col: str,
        kernel: StreamKernel,
        schema: StructType,
    ) -> DataFrame:
        """Call ``kernel(token_slices, index)`` once per ``CHUNK_COL``, an int below ``num_chunks``.

        The slices hold the tokens of the chunk's documents, sorted by ``order_col``. Spark does
        the sort, so a chunk need not fit in worker memory. The kernel reads entries via ``scan``.
        """
        output_schema = to_arrow_schema(schema)
        entry_schema = to_arrow_schema(self._entries.schema)
        get_shared_index = self._shared_index if self._is_small else None
        input_df = documents.select(CHUNK_COL, order_col, TOKENS).where(
            col(TOKENS).isNotNull()
        )
        if not get_shared_index:
            entries_df = self._entries_for(documents).withColumnRenamed(
                "_for", CHUNK_COL
            )
            input_df = input_df.unionByName(entries_df, allowMissingColumns=True)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, chunk in itertools.groupby(
                _split_batches_by_chunk(batches), lambda b: b[CHUNK_COL][0].as_py()
            ):
                with tempfile.TemporaryFile() as spill_file:
                    index = (
                        get_shared_index()
                        if get_shared_index
                        else WordIndex(entry_schema.empty_table())
                    )
                    for is_document, group in itertools.groupby(
                        chunk, lambda b: b[TOKENS][0].is_valid
                    ):
                        if is_document:
                            yield from (
                                r.cast(output_schema)
                                for r in kernel(_iter_token_slices(group), index)
                            )
                        else:
                            index = _DiskBackedIndex(group, entry_schema, spill_file)

        partitioned_df = input_df.repartitionById(
            min(num_chunks, MAX_CHUNK_TASKS), CHUNK_COL
        )
        entries_first_df = partitioned_df.sortWithinPartitions(
            CHUNK_COL, col(TOKENS).isNotNull(), order_col
        )
        return entries_first_df.mapInArrow(process_partition, schema)

    def _map_chunks(
        self, documents: DataFrame, num_chunks: int, kernel: Kernel, schema: StructType
    ) -> DataFrame:
        """Call the kernel once on the documents of each ``CHUNK_COL``, an int below ``num_chunks``."""
        output_schema = to_arrow_schema(schema)
        num_partitions = min(num_chunks, MAX_CHUNK_TASKS)
        grouped = documents.repartitionById(num_partitions, CHUNK_COL).groupBy(
            CHUNK_COL
        )

        def process_chunk(chunk: pa.Table, index: WordIndex) -> pa.Table:
            return pa.Table.from_batches(
                [kernel(to_record_batch(chunk), index).cast(output_schema)]
            )

        entries_df = self._entries_for(documents)
        cogrouped = grouped.cogroup(
            entries_df.repartitionById(num_partitions, "_for").groupBy("_for")
        )
        return cogrouped.applyInArrow(
            lambda chunk, entries: process_chunk(chunk, WordIndex(entries)), schema
        )

    def _entries_for(self, documents: DataFrame) -> DataFrame:
        """Return each entry once per chunk that uses its word, with the chunk ID in ``_for``."""
        words_df = documents.select(
            col(CHUNK_COL).alias("_for"), explode(TOKENS).alias("word")
        )
        return words_df.distinct().join(self._entries.hint("merge"), "word")


def _split_batches_by_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice holds only entries or only documents, from one chunk."""
    for batch in filter(len, batches):
        is_document = batch[TOKENS].is_valid().to_numpy(zero_copy_only=False)
        boundaries = 1 + np.flatnonzero(
            np.diff(batch[CHUNK_COL].to_numpy()) | np.diff(is_document)
        )
        for start, stop in itertools.pairwise([0, *boundaries, len(batch)]):
            yield batch[start:stop]


def _iter_token_slices(documents: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    for batch in documents:
        for row_range in split_ranges_by_size(
            token_counts(batch[TOKENS]), TOKENS_PER_PART
        ):
            yield batch[TOKENS][row_range]


def fits_broadcast(entries_df: DataFrame, entry_bytes: int) -> bool:
    """Return whether the dictionary is small enough to broadcast to every worker."""
    estimated_bytes = expr(
        f"sum(2L * octet_length(word) + {entry_bytes + INDEX_BYTES_PER_WORD})"
    )
    return (entries_df.agg(estimated_bytes).first()[0] or 0) <= MAX_BROADCAST_BYTES


def token_counts(tokens: pa.ListArray) -> np.ndarray:
    """Return the number of tokens in each document, or 0 for a null document."""
    return tokens.value_lengths().fill_null(0).to_numpy()


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a table, even an empty one, to one batch. Single-chunk columns are not copied."""
    columns = [c.chunk(0) if c.num_chunks == 1 else c.combine_chunks() for c in table]
    return pa.record_batch(columns, table.column_names)
