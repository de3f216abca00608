"""Byte-level BPE that encodes long texts in parallel, giving the same token ids as a single pass.

Each text is split into overlapping chunks, which are pre-tokenised independently. A chunk starts at
an arbitrary offset, so its first pre-tokens may be wrong. However, the split pattern has no
lookbehind: once a chunk shares a boundary with the previous chunk, all later boundaries match too.
Chunks are aligned at that boundary, and the resulting segments are encoded independently.
"""

import base64
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    col,
    collect_list,
    concat_ws,
    count,
    every,
    explode,
    flatten,
    get,
    lag,
    lead,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyfit.llm.batches import make_arrow_udf, build_list_array
from tallyfit.llm.corpus import read_tokenizer_file
from tallyfit.llm.expressions import column, let, sanitize_text

# Pre-tokenisation regex for the published 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 256
# Number of trailing pre-tokens that may be truncated by the end of a chunk.
UNSTABLE_PRE_TOKENS = 3
# Number of preceding characters a boundary depends on: a contraction such as 'll, plus one.
MAX_CONTEXT_LENGTH = 4
# tiktoken's regex engine overflows its stack on a million whitespace characters, so segments
# longer than this are pre-tokenised with the regex module instead.
MAX_MATCHED_CHARS = 500_000


class ByteBpe:
    """BPE encoder and decoder for a ``.tiktoken`` ranks file. Special tokens are not supported.

    The pattern must match every character, use no lookbehind, and look ahead only after whitespace.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
    ):
        self._content = spark.sparkContext.broadcast(read_tokenizer_file(ranks_file))
        self._pattern = pattern

    def encode(
        self,
        documents_df: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
    ) -> DataFrame:
        """Return each row's id and ``token_ids``. Chunk and overlap sizes only affect performance.

        Texts that fit in one chunk are encoded without a shuffle. Null or empty texts produce no
        tokens. Rows with null or duplicate ids each keep their own result. Other columns are
        ignored. An empty input gives an empty result.
        """
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("overlap_chars must be between 1 and chunk_chars")
        ranks_broadcast = self._content
        pattern = self._pattern
        encode_udf = make_arrow_udf(
            lambda: _make_encoder(ranks_broadcast.value, pattern), "array<int>"
        )
        boundaries_udf = make_arrow_udf(
            lambda: _make_boundary_finder(pattern, chunk_chars, overlap_chars),
            "head array<int>, tail array<int>",
        )
        texts_df = documents_df.select(
            column(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        is_long = F.length("text") > chunk_chars
        chunks_df = _split_overlapping_chunks(
            texts_df.filter(is_long), chunk_chars, overlap_chars
        )
        segments_df = _align_chunk_boundaries(
            chunks_df.withColumn("seen", boundaries_udf(col("text"))), chunk_chars
        )
        long_encoded_df = (
            segments_df.withColumn("ids", encode_udf(col("text")))
            .groupBy("id", "text_hash", "copies")
            .agg(flatten(_collect_ordered("ids")).alias("ids"))
            .select("id", "ids", explode(sequence(lit(1), "copies")))
        )
        short_encoded_df = texts_df.filter(~is_long).select(
            "id", encode_udf(col("text"))
        )
        return short_encoded_df.union(long_encoded_df.select("id", "ids")).toDF(
            id_col, "token_ids"
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token ids to bytes, or null if the array is null or has a null or unknown id."""
        ranks_broadcast = self._content
        return make_arrow_udf(lambda: _make_decoder(ranks_broadcast.value), "binary")(
            token_ids
        )


def _split_overlapping_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split texts into overlapping chunks with columns ``id, text_hash, index, text, copies``.

    The aggregation deduplicates identical rows and shuffles the chunks across the cluster.
    """

    def add_overlaps(base_chunks: Column) -> Column:
        def with_overlap(chunk: Column, index: Column) -> Column:
            return concat_ws(
                "", chunk, substring(get(base_chunks, index + 1), 1, overlap_chars)
            )

        return transform(base_chunks, with_overlap)

    base_chunks = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)
    split_df = texts_df.withColumns(
        {"text_hash": xxhash64("text"), "all": let(base_chunks, add_overlaps)}
    )
    chunks_df = split_df.select(
        "id", "text_hash", posexplode_outer("all").alias("index", "text")
    )
    return chunks_df.groupBy(*chunks_df.columns).agg(count("*").alias("copies"))


def _align_chunk_boundaries(chunks_df: DataFrame, chunk_chars: int) -> DataFrame:
    """Trim chunks to segments that start and end on true pre-token boundaries.

    If adjacent chunks share no boundary, e.g. inside a pre-token longer than the overlap, later
    boundaries cannot be verified. The rest of that text then becomes a single segment.
    """
    window = Window.partitionBy("id", "text_hash").orderBy("index")
    index, start = col("index"), col("start")
    shared_boundaries = array_intersect("seen.head", lag("seen.tail").over(window))
    length = chunk_chars + lead(start, 1, 0).over(window) - start
    return (
        chunks_df.withColumn(
            "start", when(index == 0, 0).otherwise(array_min(shared_boundaries))
        )
        .withColumn("in_step", every(start.isNotNull()).over(window))
        .withColumn("start", when(col("in_step"), start).otherwise(0))
        .withColumn("piece", F.max(when(col("in_step"), index)).over(window))
        .withColumn("text", substring("text", start + 1, length))
        # Without this shuffle, the window would leave all segments of a text in one partition.
        .repartition("id", "text_hash", "copies", "piece")
        .groupBy("id", "text_hash", "copies", "piece")
        .agg(array_join(_collect_ordered("text"), "").alias("text"))
        .withColumnRenamed("piece", "index")
    )


def _collect_ordered(col_name: str) -> Column:
    return sort_array(collect_list(struct("index", col_name)))[col_name]


def _ranks(ranks_bytes: bytes) -> dict[bytes, int]:
    entries = (line.split() for line in ranks_bytes.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def _make_boundary_finder(
    pattern: str, chunk_chars: int, overlap_chars: int
) -> Callable:
    """Return a function that finds candidate chunk boundaries, relative to each overlap's start."""
    split_regex = regex.compile(pattern)

    def find_boundaries(chunk: str) -> dict[str, list[int]]:
        def is_safe_boundary(end: int) -> bool:
            # A segment ending in whitespace would be split differently in isolation. The two regex
            # engines may also disagree around recently assigned Unicode characters.
            categories = map(
                unicodedata.category, chunk[max(0, end - MAX_CONTEXT_LENGTH) : end + 1]
            )
            return not chunk[end - 1].isspace() and "Cn" not in categories

        ends = [match.end() for match in split_regex.finditer(chunk)][
            :-UNSTABLE_PRE_TOKENS
        ]
        return {
            "head": [end for end in ends if end <= overlap_chars],
            "tail": [
                end - chunk_chars
                for end in ends
                if end > chunk_chars and is_safe_boundary(end)
            ],
        }

    offsets_type = pa.list_(pa.int32())
    return_type = pa.struct({"head": offsets_type, "tail": offsets_type})
    return lambda chunks: pa.array(
        map(find_boundaries, chunks.to_pylist()), return_type
    )


def _make_encoder(ranks_bytes: bytes, pattern: str) -> Callable[[pa.Array], pa.Array]:
    def build_encoding(split_pattern: str) -> tiktoken.Encoding:
        ranks = _ranks(ranks_bytes)
        return tiktoken.Encoding(
            "ranks", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
        )

    encoding = build_encoding(pattern)

    def encode_segment(segment: str) -> np.ndarray:
        if len(segment) <= MAX_MATCHED_CHARS:
            return encoding.encode_to_numpy(segment, disallowed_special=())
        apply_merges = build_encoding("(?s).+").encode_ordinary
        pre_tokens = regex.finditer(pattern, segment)
        return np.fromiter(
            (token for match in pre_tokens for token in apply_merges(match[0])),
            np.uint32,
        )

    def encode(segments: pa.Array) -> pa.Array:
        ids = [encode_segment(segment) for segment in segments.to_pylist()]
        return build_list_array(
            np.concatenate(ids).view(np.int32), np.fromiter(map(len, ids), np.int64)
        )

    return encode


def _make_decoder(ranks_bytes: bytes) -> Callable[[pa.Array], pa.Array]:
    token_by_rank = {rank: token for token, rank in _ranks(ranks_bytes).items()}
    unknown_id = max(token_by_rank) + 1
    vocab = pa.array(
        [token_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = vocab.take(np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id))
        token_lists = build_list_array(
            tokens, id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)

    return decode
