"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Iterative quantisation (Gong and Lazebnik, 2011) learns a rotation, and the signs of a rotated
vector form its binary code. Each substring of the code has its own hash table (Norouzi, Punjani and
Fleet, 2012). Two codes within a Hamming radius must nearly match in some substring, so probing the
tables finds every code within that radius. Candidates are reranked on their original vectors. The
radius grows until it would almost certainly include any vector as close as the current k-th result.

The index is sharded by a hash of the id, so duplicate vectors are distributed evenly. Each task
searches one tile: one shard paired with one block of queries. Most shards of a large index contain
nothing close to a query, and searching them independently would need a very large radius. Shards
are therefore searched in rounds of increasing size, and each round uses the k-th best score from
earlier rounds as its minimum score.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.llm.batches import expand_ranges, map_arrow_slices, sizes_to_offsets
from tallyfit.llm.expressions import column
from tallyfit.llm.joins import bounded_sample
from tallyfit.operators.arrow_tasks import to_list_array, to_matrix
from tallyfit.sources.storage import read_text, write_text
from tallyfit.sources.tables import materialize

NUM_SUBSTRINGS = 12
SUBSTRING_BITS = 12
CODE_BITS = NUM_SUBSTRINGS * SUBSTRING_BITS
ROTATION_STEPS = 30

MIN_SHARDS = 8
# Each round multiplies the total number of shards searched by this factor.
ROUND_GROWTH_FACTOR = 4
# Approximate maximum number of array elements in a shard or query block.
BLOCK_NUMBERS = 1 << 21
# Maximum number of query-vector pairs, or of their vector elements, a task processes at a time.
MAX_CELLS_PER_STEP = 1 << 20
MAX_TASKS = 100_000
# Parquet readers skip files whose names start with an underscore.
CODER_FILE = "_coder.json"

_MATCH_SCHEMA = (
    StructType().add("query_id", "long").add("id", "long").add("score", "double")
)


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors as binary codes by centring, rotating and taking the signs."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, seed: int) -> "BinaryCoder":
        """Alternate between quantising the vectors and fitting the best rotation to their codes."""
        centre = unit_vectors.sum(axis=0) / max(1, len(unit_vectors))
        centred = unit_vectors - centre
        cross_covariance = np.random.default_rng(seed).normal(
            size=(unit_vectors.shape[1], CODE_BITS)
        )
        # Retain a little of the random initialisation to preserve directions that a small sample
        # does not span.
        regulariser = 1e-6 * cross_covariance
        for _ in range(ROTATION_STEPS):
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
            cross_covariance = centred.T @ np.sign(centred @ rotation) + regulariser
        return cls(centre, rotation)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each vector as a row of integer substrings."""
        signs = (unit_vectors - self.centre) @ self.rotation > 0
        bits = signs.reshape(len(unit_vectors), NUM_SUBSTRINGS, SUBSTRING_BITS)
        return (bits @ (1 << np.arange(SUBSTRING_BITS))).astype(np.int16)

    def radius(
        self, unit_vectors: np.ndarray, cosines: np.ndarray, margin: float
    ) -> np.ndarray:
        """Return the expected Hamming distance at each cosine, plus ``margin`` standard deviations.

        Each bit differs with probability angle / pi, where the angle is measured from the centre.
        """
        squared_norms = np.maximum(
            ((unit_vectors - self.centre) ** 2).sum(axis=1), 1e-12
        )
        p_flip = np.arccos(np.clip(1 - (1 - cosines) / squared_norms, -1, 1)) / math.pi
        return np.ceil(
            CODE_BITS * p_flip + margin * np.sqrt(CODE_BITS * p_flip * (1 - p_flip))
        )


class MultiIndexHashTables:
    """Indexes binary codes with one hash table per substring."""

    def __init__(self, codes: np.ndarray):
        values = np.arange(1 << SUBSTRING_BITS)
        self._flips = [
            values[np.bitwise_count(values) == n] for n in range(SUBSTRING_BITS + 1)
        ]
        self._rows = [np.argsort(substring, kind="stable") for substring in codes.T]
        self._sizes = [
            np.bincount(substring, minlength=len(values)) for substring in codes.T
        ]
        self._starts = [sizes_to_offsets(sizes) for sizes in self._sizes]

    def probe(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (query, row) index pairs for this Hamming radius.

        Combined with the candidates for all smaller radii, they cover every pair within ``radius``.
        By the pigeonhole principle, each extra bit of radius needs one more flip in a single table.
        """
        num_flips, table = divmod(radius, NUM_SUBSTRINGS)
        buckets = codes[:, table, None] ^ self._flips[num_flips]
        sizes = self._sizes[table][buckets]
        positions = expand_ranges(self._starts[table][buckets].ravel(), sizes.ravel())
        return (
            np.repeat(np.arange(len(codes)), sizes.sum(axis=1)),
            self._rows[table][positions],
        )


@dataclass(frozen=True)
class _Block:
    """A task-local batch of ``id, vector, code`` rows, held as NumPy arrays."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        vectors = _rescale_rows(to_matrix(rows["vector"].combine_chunks()))
        codes = to_matrix(rows["code"].combine_chunks())
        return cls(
            rows["id"].to_numpy(), vectors, np.linalg.norm(vectors, axis=1), codes
        )


class _TopKAccumulator:
    """Tracks each query's top ``k`` candidates in a shard, ignoring any below its minimum score."""

    def __init__(self, queries: _Block, shard: _Block, k: int, min_scores: np.ndarray):
        self._queries = queries
        self._shard = shard
        self._k = k
        self._pairs = np.empty(0, np.intp), np.empty(0, np.int64), np.empty(0)
        self.worst = min_scores.copy()

    def offer(self, query_idx: np.ndarray, rows: np.ndarray) -> None:
        queries, shard = self._queries, self._shard
        step = max(1, MAX_CELLS_PER_STEP // shard.vectors.shape[1])
        for start in range(0, len(rows), step):
            q_idx = query_idx[start : start + step]
            row_idx = rows[start : start + step]
            dot_products = np.einsum(
                "ij,ij->i", queries.vectors[q_idx], shard.vectors[row_idx]
            )
            scores = dot_products / (queries.norms[q_idx] * shard.norms[row_idx])
            is_eligible = (scores >= self.worst[q_idx]) & (
                queries.ids[q_idx] != shard.ids[row_idx]
            )
            if is_eligible.any():
                self._merge(
                    q_idx[is_eligible],
                    shard.ids[row_idx[is_eligible]],
                    scores[is_eligible],
                )

    def _merge(self, *candidates: np.ndarray) -> None:
        query_idx, ids, scores = map(np.concatenate, zip(self._pairs, candidates))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = _rank_within_groups(query_idx[order])
        kth_idx = order[ranks == self._k - 1]
        top_k_idx = order[ranks < self._k]
        self.worst[query_idx[kth_idx]] = scores[kth_idx]
        self._pairs = query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx]

    def table(self) -> pa.Table:
        query_idx, ids, scores = self._pairs
        return pa.table(
            {"query_id": self._queries.ids[query_idx], "id": ids, "score": scores}
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized ``id, vector, code`` table of all valid rows, and the coder that produced it.

    Index and query rows are skipped if the id is null, or if the vector is null, all zeros, has a
    null or non-finite element, or differs from the most common length in the index. Rows are
    deduplicated by id, keeping the greatest vector. Other columns are ignored. An empty index or
    query set gives an empty result.
    """

    rows: DataFrame
    coder: BinaryCoder
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        sample_rows: int = 4096,
        seed: int = 0,
    ) -> "NeighbourIndex":
        """Fit the rotation on at most ``sample_rows`` rows, then encode all valid rows."""
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        width_counts = valid_df.groupBy(size("vector").alias("width")).count()
        most_common = width_counts.orderBy(desc("count"), "width").first()
        sample = np.empty((0, 1))
        if most_common:
            same_width_df = valid_df.where(size("vector") == most_common.width)
            sample_table = bounded_sample(
                same_width_df, col("id"), sample_rows, seed
            ).toArrow()
            sample = _l2_normalize(to_matrix(sample_table["vector"].combine_chunks()))
        coder = BinaryCoder.fit(sample, seed)
        return cls(_encode_vectors(valid_df, coder), coder, id_col, vector_col)

    def save(self, path: str) -> None:
        """Write the rows as Parquet, then the coder as JSON. Fails if ``path`` already exists."""
        self.rows.write.parquet(path)
        coder = {
            "centre": self.coder.centre.tolist(),
            "rotation": self.coder.rotation.tolist(),
        }
        metadata = json.dumps({**coder, "columns": [self.id_col, self.vector_col]})
        write_text(self.rows.sparkSession, f"{path}/{CODER_FILE}", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourIndex":
        """Load an index written by :meth:`save`, without re-encoding its rows."""
        metadata = json.loads(read_text(spark, f"{path}/{CODER_FILE}"))
        coder = BinaryCoder(
            np.array(metadata["centre"]), np.array(metadata["rotation"])
        )
        return cls(spark.read.parquet(path), coder, *metadata["columns"])

    def search(self, queries: DataFrame, k: int, margin: float = 2.0) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, the neighbour's id and its exact cosine ``score``.

        Self-matches are excluded, and ties go to the smaller id. If there are fewer than ``k``
        other rows, all are returned. A larger ``margin`` improves recall but is slower.
        """
        coder = self.coder

        def make_searcher(shard: _Block) -> Callable[[_Block, _TopKAccumulator], None]:
            tables = MultiIndexHashTables(shard.codes)
            shard_words = _to_uint64_words(shard.codes)

            def search_block(block: _Block, top_k: _TopKAccumulator) -> None:
                unit_vectors = block.vectors / block.norms[:, None]
                query_words = _to_uint64_words(block.codes)
                is_unseen = np.ones(len(block.ids) * len(shard.ids), bool)
                for radius in range(CODE_BITS + 1):
                    max_radius = coder.radius(unit_vectors, top_k.worst, margin)
                    if not len(active := np.flatnonzero(max_radius >= radius)):
                        return
                    query_idx, rows = tables.probe(block.codes[active], radius)
                    pair_idx = active[query_idx] * len(shard.ids) + rows
                    pair_idx = pair_idx[is_unseen[pair_idx]]
                    is_unseen[pair_idx] = False
                    query_idx, rows = np.divmod(pair_idx, len(shard.ids))
                    distances = sum(
                        np.bitwise_count(a[query_idx] ^ b[rows])
                        for a, b in zip(query_words, shard_words)
                    )
                    in_radius = distances <= max_radius[query_idx]
                    top_k.offer(query_idx[in_radius], rows[in_radius])

            return search_block

        return self._nearest(queries, k, make_searcher)

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force search with the same schema as :meth:`search`, to measure recall."""

        def make_searcher(shard: _Block) -> Callable[[_Block, _TopKAccumulator], None]:
            def score_all(block: _Block, top_k: _TopKAccumulator) -> None:
                top_k.offer(
                    *np.divmod(
                        np.arange(len(block.ids) * len(shard.ids)), len(shard.ids)
                    )
                )

            return score_all

        return self._nearest(queries, k, make_searcher)

    def recall(self, queries: DataFrame, k: int, margin: float = 2.0) -> float:
        """Return the fraction of true neighbours :meth:`search` finds, or 1 if there are none."""
        join_keys = ["query_id", self.id_col]
        retrieved = self.search(queries, k, margin).select(
            *map(column, join_keys), lit(1).alias("hit")
        )
        ground_truth = self.exact_search(queries, k).join(retrieved, join_keys, "left")
        return ground_truth.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, make_searcher: Callable
    ) -> DataFrame:
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = _encode_vectors(
            _filter_valid_vectors(queries, self.id_col, self.vector_col), self.coder
        )
        rows_per_block = max(
            1, BLOCK_NUMBERS // (len(self.coder.centre) + NUM_SUBSTRINGS)
        )
        num_shards = max(MIN_SHARDS, math.ceil(self.rows.count() / rows_per_block))
        num_blocks = max(1, math.ceil(queries.count() / rows_per_block))
        index = _with_partition_id(self.rows, num_shards)
        queries = _with_partition_id(queries, num_blocks)

        def search_shards(shard_ids: range, query_df: DataFrame) -> DataFrame:
            index_df = index.where(col("part").between(shard_ids[0], shard_ids[-1]))
            num_tasks = min(4 * len(shard_ids) * num_blocks, MAX_TASKS)
            index_side = _replicate_to_tiles(
                index_df, range(num_blocks), f"part + other * {num_shards}L", num_tasks
            )
            query_side = _replicate_to_tiles(
                query_df, shard_ids, f"other + part * {num_shards}L", num_tasks
            )
            return index_side.cogroup(query_side).applyInArrow(
                lambda shard, query_rows: _search_tile(
                    shard, query_rows, k, make_searcher
                ),
                _MATCH_SCHEMA,
            )

        num_searched = MIN_SHARDS
        matches = search_shards(
            range(num_searched), queries.withColumn("floor", lit(-math.inf))
        )
        while num_searched < num_shards:
            top_k = materialize(_rank_top_k(matches, k), "nearest")
            min_scores = top_k.where(col("rank") == k).selectExpr(
                "query_id AS id", "score AS floor"
            )
            query_df = queries.join(min_scores, "id", "left").fillna(
                {"floor": -math.inf}
            )
            shard_ids = range(
                num_searched, min(num_shards, ROUND_GROWTH_FACTOR * num_searched)
            )
            matches = top_k.drop("rank").union(search_shards(shard_ids, query_df))
            num_searched = shard_ids.stop
        return _rank_top_k(matches, k).toDF("query_id", "rank", self.id_col, "score")


def _with_partition_id(rows: DataFrame, num_partitions: int) -> DataFrame:
    return rows.withColumn("part", pmod(xxhash64("id"), num_partitions))


def _replicate_to_tiles(
    rows: DataFrame, other_parts: range, tile_expr: str, num_tasks: int
) -> GroupedData:
    """Replicate each row once per partition on the other side, and group by ``tile_expr``."""
    replicated = rows.selectExpr(
        "*", f"explode(sequence({other_parts[0]}, {other_parts[-1]})) AS other"
    )
    tiled = replicated.selectExpr(f"{tile_expr} AS tile", "* EXCEPT (part, other)")
    # Tiles are small but expensive to process, so Spark must not coalesce them based on size.
    return tiled.repartition(num_tasks, "tile").groupBy("tile")


def _search_tile(
    index_rows: pa.Table, query_rows: pa.Table, k: int, make_searcher: Callable
) -> pa.Table:
    results = [to_arrow_schema(_MATCH_SCHEMA).empty_table()]
    if len(index_rows) and len(query_rows):
        shard = _Block.of(prune_duplicate_vectors(index_rows, k))
        search = make_searcher(shard)
        step = max(1, MAX_CELLS_PER_STEP // len(shard.ids))
        for start in range(0, len(query_rows), step):
            batch = query_rows[start : start + step]
            block = _Block.of(batch)
            search(
                block,
                top_k := _TopKAccumulator(block, shard, k, batch["floor"].to_numpy()),
            )
            results.append(top_k.table())
    return pa.concat_tables(results)


def prune_duplicate_vectors(rows: pa.Table, k: int) -> pa.Table:
    """Keep only the ``k + 1`` rows with the smallest ids for each distinct vector.

    Identical vectors always tie, and ties go to the smaller id. Only the first ``k`` duplicates,
    plus one in case the query is among them, can appear in a result, so the rest need no scoring.
    """
    vectors = to_matrix(rows["vector"].combine_chunks())
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((rows["id"].to_numpy(), group_ids))
    return rows.take(order[_rank_within_groups(group_ids[order]) <= k])


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").where(
        f"rank <= {k}"
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    typed_df = vectors.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above all other numbers. When nothing matches, array_contains returns null
    # if any element is null.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = array_contains("vector", math.inf).isNotNull()
    return typed_df.where(
        col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _encode_vectors(valid_df: DataFrame, coder: BinaryCoder) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        codes = coder.encode(_l2_normalize(to_matrix(batch["vector"])))
        return {
            "id": batch["id"],
            "vector": batch["vector"],
            "code": to_list_array(codes),
        }

    same_width_df = valid_df.where(size("vector") == len(coder.centre))
    deduplicated_df = same_width_df.groupBy("id").agg(F.max("vector").alias("vector"))
    schema = "id bigint, vector array<double>, code array<smallint>"
    return materialize(
        map_arrow_slices(deduplicated_df, lambda: encode_batch, schema), "codes"
    )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so squaring cannot overflow, without any rounding error."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    rescaled = _rescale_rows(vectors)
    return rescaled / np.linalg.norm(rescaled, axis=1, keepdims=True)


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack codes into 64-bit words, one column per code, for computing Hamming distances."""
    return np.ascontiguousarray(codes.copy().view(np.uint64).T)
