"""Near-duplicate detection with circulant MinHash (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per signature coordinate. Here the first permutation is
applied to the shingles once, and coordinate k uses the second permutation shifted by k positions.
A shingle's values for all coordinates can then be fetched in one contiguous table read.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, min_by, struct

from tallyfit.llm.batches import expand_ranges, map_arrow_slices, sizes_to_offsets
from tallyfit.llm.expressions import column, unique_column_name, sanitize_text
from tallyfit.llm.joins import broadcast_if_small
from tallyfit.llm.linking import to_fraction, group_similar_sets
from tallyfit.llm.words import (
    combine_hashes,
    distinct_per_text,
    splitmix64,
    split_on_whitespace,
)
from tallyfit.operators.arrow_tasks import to_list_array
from tallyfit.sources.tables import materialize

RING_BITS = 20
SHINGLES_PER_READ = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """Shingling, MinHash and LSH banding settings for comparing texts.

    With the default bands, the false negative rate at a Jaccard similarity of 0.8 is about 3e-6.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. Each text is represented by
    its distinct shingles. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        """Return the shingle set of each non-null text as sorted 64-bit hashes."""
        words = split_on_whitespace(pc.ascii_lower(texts))
        offsets = sizes_to_offsets(words.sizes)
        counts = np.maximum(words.sizes - self.shingle_words + 1, words.sizes > 0)
        starts = expand_ranges(offsets[:-1], counts)
        stops = np.repeat(offsets[1:], counts)
        seeds = np.ones(len(starts), np.uint64)
        shingles = combine_hashes(
            seeds, words.hashes(), starts, stops, range(self.shingle_words)
        )
        return distinct_per_text(shingles, counts)

    def shifted_permutation(self) -> np.ndarray:
        """Return a view whose entry (i, k) is the second permutation at i + k, wrapping around."""
        permutation = (
            np.random.default_rng(self.seed)
            .permutation(1 << RING_BITS)
            .astype(np.int32)
        )
        num_hashes = self.bands * self.rows_per_band
        return sliding_window_view(
            np.concatenate((permutation, permutation[: num_hashes - 1])), num_hashes
        )

    def signatures(
        self, sets: pa.ListArray, permutation_table: np.ndarray
    ) -> np.ndarray:
        """Compute one MinHash signature per set.

        The fraction of coordinates on which two signatures agree estimates the Jaccard similarity.
        """
        hashes = splitmix64(
            sets.flatten().to_numpy().view(np.uint64) + np.uint64(self.seed)
        )
        indices = (hashes >> (64 - RING_BITS)).astype(np.intp)
        offsets = sizes_to_offsets(sets.value_lengths().to_numpy()).tolist()
        signatures = np.full(
            (len(sets), permutation_table.shape[1]), 1 << RING_BITS, np.int32
        )
        for signature, start, stop in zip(signatures, offsets, offsets[1:]):
            for offset in range(start, stop, SHINGLES_PER_READ):
                values = permutation_table[
                    indices[offset : min(stop, offset + SHINGLES_PER_READ)]
                ]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature to an LSH bucket key, seeded by the band number."""
        bands = signatures.astype(np.uint64).reshape(-1, self.bands, self.rows_per_band)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows_per_band):
            keys = splitmix64(keys) + bands[:, :, row]
        return keys.view(np.int64)


def find_near_duplicate_groups(
    documents: DataFrame,
    method: CirculantMinHash = CirculantMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    LSH banding generates candidate pairs, and every match is verified on the full shingle sets.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id.

    Null, empty and blank texts match nothing, and long texts are not truncated. Rows that share an
    id are treated as one document with the matches of all of them. Rows with a null id are kept,
    with a null ``component_id``. Other columns are ignored. Empty input gives an empty result.
    """
    threshold = to_fraction(method.threshold)
    texts = documents.select(
        column(id_col).cast("long").alias("node"), sanitize_text(text_col).alias("text")
    )

    def make_sketch_fn():
        permutation_table = method.shifted_permutation()

        def sketch_batch(batch: pa.RecordBatch) -> dict:
            sets = method.shingle_sets(batch["text"])
            shingle_arrays = np.split(
                sets.flatten().to_numpy(), sets.offsets.to_numpy()[1:-1]
            )
            return {
                "node": batch["node"],
                "size": sets.value_lengths(),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_arrays), pa.binary()
                ),
                "bands": to_list_array(
                    method.band_keys(method.signatures(sets, permutation_table))
                ),
            }

        return sketch_batch

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        return {"node": batch["node"], "members": method.shingle_sets(batch["text"])}

    def compute_shingle_sets(nodes: DataFrame) -> DataFrame:
        candidates = texts.join(nodes, "node", "semi")
        return map_arrow_slices(
            candidates, lambda: shingle_batch, "node bigint, members array<bigint>"
        )

    def explode_buckets(sketches: DataFrame) -> DataFrame:
        return sketches.select(explode("bands").alias("bucket"), "node", "size")

    schema = "node bigint, size int, digest binary, bands array<bigint>"
    sketches = materialize(map_arrow_slices(texts, make_sketch_fn, schema), "sketches")
    return group_similar_sets(
        sketches, explode_buckets, compute_shingle_sets, threshold
    ).select(
        col("node").alias(id_col),
        col("size").cast("long").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: CirculantMinHash = CirculantMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    groups = find_near_duplicate_groups(documents, method, id_col, text_col)
    doc_id = column(id_col)
    node_col = unique_column_name(documents, "node")
    id_counts = (
        groups.filter(doc_id.isNotNull())
        .groupBy(doc_id.alias(node_col), "kept")
        .count()
    )
    duplicates = materialize(id_counts.filter("NOT kept OR count > 1"), "duplicates")
    unique_rows = documents.join(
        broadcast_if_small(duplicates.select(node_col)), doc_id == col(node_col), "anti"
    )
    tied_ids = duplicates.filter("kept").select(node_col)
    if tied_ids.isEmpty():
        return unique_rows
    row = struct(*map(column, documents.columns))
    tied_rows = documents.join(
        broadcast_if_small(tied_ids), doc_id == col(node_col), "semi"
    )
    first_rows = tied_rows.groupBy(doc_id).agg(
        min_by(row, row.cast("string")).alias(node_col)
    )
    return unique_rows.union(first_rows.select(f"{node_col}.*"))
