"""Deduplicate text spans across a corpus by hashing normalized units.

A unit is a line or a paragraph. Unit hashes miss passages copied into the middle of a line, so word
n-grams are hashed as well. N-grams are selected by content alone (winnowing; Schleimer, Wilkerson
and Aiken, 2003), so every copy of a passage yields the same ones.

Each matched n-gram is then extended over its context, the words on either side. A duplicate context
is removed entirely. When the contexts of an n-gram differ, every n-gram within them is hashed to
find the exact word at which each context diverges from all earlier ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallyfit.llm.batches import (
    expand_ranges,
    map_arrow_slices,
    sizes_to_offsets,
    row_bytes,
)
from tallyfit.llm.expressions import (
    column,
    let,
    replace_spans,
    unique_column_name,
    sanitize_text,
)
from tallyfit.llm.joins import broadcast_if_small, join_group_aggregates
from tallyfit.llm.words import hash_strings, splitmix64, split_on_whitespace
from tallyfit.session import session_options
from tallyfit.sources.tables import create_local_dataframe, materialize

# Minimum number of line breaks between two words that marks a unit boundary.
MIN_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
# Each additional word is assumed to make a unit this many times less likely to repeat by chance.
RARITY_PER_WORD = 5
_CJK_CHAR_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Hangul}]"
# Every step is materialized, so Spark can safely clean up its shuffle files.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Digests are counted in a fixed number of buckets to keep the skewed bucket list small at any scale.
DIGEST_BUCKETS = 1 << 16
# A bucket is skewed if its row count exceeds this multiple of the median plus CROWD_ROWS, the size
# of Spark's window buffer.
SKEW_FACTOR = 1.1
CROWD_ROWS = 4096
# Maximum number of hot keys to broadcast. Other keys get the same result from window functions.
MAX_COMMON_KEYS = 1 << 16
_DOCUMENT_KEYS = ["id", "text_hash"]
_CONTENT_KEYS = ["digest", "check"]
_CONTEXT_KEYS = [*_CONTENT_KEYS, "context"]
_REMOVAL_COLUMNS = [*_DOCUMENT_KEYS, "start", "end"]
_SPAN_SCHEMA = "id bigint, text_hash int, rank double, start int, end int, digest bigint, check int"
_OCCURRENCE_SCHEMA = (
    f"{_SPAN_SCHEMA}, chance double, context bigint, before int, after int"
)


@dataclass(frozen=True)
class RepeatRule:
    """Criteria for duplicate spans. Matching ignores case, punctuation and whitespace differences.

    A duplicate unit is removed if it has at least ``min_words`` words or ``min_chars`` alphanumeric
    characters, with each CJK character counting as three. Shorter units may repeat by chance, so
    they are removed only if they appear in at least ``min_documents`` documents and in a minimum
    fraction of the documents that contain words. That fraction is ``chance_share`` for one word and
    is divided by five for each additional word. Punctuation-only units are never duplicates.

    A duplicate passage of at least ``passage_words`` words is removed in full, wherever it starts.
    Passages under two thirds of that length are kept, and those in between are removed if they
    contain a selected n-gram. Set ``passage_words`` to ``None`` to remove whole units only.
    """

    unit: str = "line"
    min_words: int = 5
    passage_words: int | None = 50
    min_chars: int = 20
    min_documents: int = 5
    chance_share: float = 0.01

    def __post_init__(self):
        if self.unit not in MIN_LINE_BREAKS_BY_UNIT:
            raise ValueError(
                f"unit must be one of {', '.join(MIN_LINE_BREAKS_BY_UNIT)}"
            )
        if self.min_words < 1 or (
            self.passage_words is not None and self.passage_words < 3
        ):
            raise ValueError(
                "min_words must be at least 1, and passage_words at least 3"
            )
        if not 0 < self.chance_share <= 1:
            raise ValueError("chance_share must be above 0 and at most 1")

    @property
    def reach(self) -> int:
        """Number of context words by which a passage may extend beyond its n-gram."""
        return (self.passage_words or 0) // 3

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, dict]:
        """Return the row index, offsets and 96-bit digest of each unit and selected n-gram.

        Texts must be non-null. ``chance`` is the fraction of documents that may contain the span by
        chance, or 0 for long spans. N-grams also have a ``context`` digest, which covers an extra
        ``before`` and ``after`` code points around the span.
        """
        words = _WordsWithOffsets(texts)
        is_unit_start = words.breaks >= MIN_LINE_BREAKS_BY_UNIT[self.unit]
        is_unit_start |= np.diff(words.owners, prepend=-1) > 0
        bounds = np.append(np.flatnonzero(is_unit_start), len(is_unit_start))
        word_counts = np.diff(words.earlier[bounds])
        char_counts = np.diff(sizes_to_offsets(words.widths)[bounds])
        is_short = (word_counts < self.min_words) & (char_counts < self.min_chars)
        has_content = word_counts > 0
        chance_rates = (
            is_short * self.chance_share * RARITY_PER_WORD ** (1.0 - word_counts)
        )[has_content]

        ngram_starts = np.zeros(0, np.int64)
        ngram_size = 0
        if self.passage_words:
            ngram_starts, ngram_size = _winnow_ngrams(
                words.hashes, np.diff(words.edges), self.passage_words
            )
        first_words = np.concatenate(
            (words.counted[ngram_starts], bounds[:-1][has_content])
        )
        last_words = np.concatenate(
            (words.counted[ngram_starts + ngram_size - 1], bounds[1:][has_content] - 1)
        )
        rows, spans = words.spans(first_words, last_words)

        context_starts = np.maximum(
            ngram_starts - self.reach, words.edges[rows[: len(ngram_starts)]]
        )
        context_ends = np.minimum(
            ngram_starts + ngram_size + self.reach,
            words.edges[rows[: len(ngram_starts)] + 1],
        )
        _, contexts = words.spans(
            words.counted[context_starts], words.counted[context_ends - 1]
        )
        padding = (0, len(chance_rates))
        lacks_context = np.arange(len(rows)) >= len(ngram_starts)
        return rows, spans | {
            "chance": np.pad(chance_rates, (len(ngram_starts), 0)),
            "context": pa.array(
                np.pad(contexts["digest"], padding), mask=lacks_context
            ),
            "before": np.pad(
                spans["start"][: len(ngram_starts)] - contexts["start"], padding
            ),
            "after": np.pad(
                contexts["end"] - spans["end"][: len(ngram_starts)], padding
            ),
        }

    def all_runs(self, texts: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the row index, offsets and 96-bit digest of every n-gram in the non-null texts."""
        words = _WordsWithOffsets(texts)
        ngram_size = self.passage_words - self.reach
        ngram_starts = expand_ranges(
            words.edges[:-1], np.maximum(np.diff(words.edges) - ngram_size + 1, 0)
        )
        return words.spans(
            words.counted[ngram_starts], words.counted[ngram_starts + ngram_size - 1]
        )


class _WordsWithOffsets:
    """Tokenized non-null texts, with word offsets and hashes of the normalized words.

    Punctuation-only words are included in a span's offsets but not in its digest. ``counted`` holds
    the indices of the remaining words and ``hashes`` their hashes. ``earlier`` and ``edges`` hold
    the cumulative count of those words before each word and each text, respectively.
    """

    def __init__(self, texts: pa.Array):
        words = split_on_whitespace(texts)
        self.origins, self.starts, self.ends, self.breaks = _find_word_offsets(texts)
        stripped = pc.replace_substring_regex(
            words.vocabulary, r"[^\p{L}\p{M}\p{N}]+", ""
        )
        widths = pc.utf8_length(
            pc.replace_substring_regex(stripped, _CJK_CHAR_PATTERN, "...")
        ).to_numpy()
        self.owners = words.owners()
        self.widths = widths[words.codes]
        self.counted, self.earlier = np.flatnonzero(self.widths), sizes_to_offsets(
            self.widths > 0
        )
        self.hashes = hash_strings(pc.utf8_lower(stripped))[words.codes[self.counted]]
        self.edges = self.earlier[sizes_to_offsets(words.sizes)]

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, dict]:
        """Return the row index, offsets and 96-bit digest of each inclusive word range."""
        ranges = zip(
            self.earlier[first_words].tolist(), self.earlier[last_words + 1].tolist()
        )
        hash_buffer = self.hashes.data
        digest_bytes = b"".join(
            [xxhash.xxh3_128_digest(hash_buffer[low:high]) for low, high in ranges]
        )
        digests = np.frombuffer(digest_bytes, np.int64).reshape(-1, 2)
        rows = self.owners[first_words]
        return rows, {
            "start": (self.starts[first_words] - self.origins[rows]).astype(np.int32),
            "end": (self.ends[last_words] - self.origins[rows]).astype(np.int32),
            "digest": digests[:, 0].copy(),
            "check": digests[:, 1].astype(np.int32),
        }


def _find_word_offsets(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return text offsets, word starts, word ends and the number of line breaks before each word.

    Offsets are in code points, relative to the concatenated texts.
    """
    data = np.frombuffer(
        pa.concat_arrays([texts]).buffers()[2], np.uint8, row_bytes(texts).sum()
    )
    lead_bytes = data[(data & 0xC0) != 0x80]
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    is_word_char = (lead_bytes != ord(" ")) & (
        (lead_bytes < ord("\t")) | (lead_bytes > ord("\r"))
    )
    continues_word = np.zeros(len(lead_bytes) + 1, bool)
    continues_word[1:-1] = is_word_char[1:] & is_word_char[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_char & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_char & ~continues_word[1:]) + 1
    next_words = np.searchsorted(starts, np.flatnonzero(lead_bytes == ord("\n")))
    return (
        text_offsets,
        starts,
        ends,
        np.bincount(next_words, minlength=len(starts) + 1)[:-1],
    )


def _winnow_ngrams(
    hashes: np.ndarray, sizes: np.ndarray, passage_words: int
) -> tuple[np.ndarray, int]:
    """Select n-grams by winnowing and return their start indices and the n-gram size.

    Any ``passage_words`` consecutive words of a text contain at least one selected n-gram.
    """
    window_size = passage_words // 3 + 1
    starts = expand_ranges(
        sizes_to_offsets(sizes)[:-1], np.maximum(sizes - passage_words + 1, 0)
    )
    if len(starts):
        bigram_hashes = splitmix64(splitmix64(hashes[:-1]) + hashes[1:])
        starts += sliding_window_view(bigram_hashes, window_size).argmin(axis=1)[starts]
    return starts[np.diff(starts, prepend=-1) > 0], passage_words - window_size + 1


def remove_repeats(
    documents: DataFrame,
    rule: RepeatRule = RepeatRule(),
    rank_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate spans from each row's text and list them in a ``removed`` column.

    The first occurrence is kept, ordered by the numeric ``rank_col``, then the integer id, then
    position, with null ranks and ids last. ``removed`` holds sorted, non-overlapping ``start, end``
    code point offsets into the original text. Line breaks around a removed unit are preserved.

    No rows are dropped. Null texts stay null and long texts are not truncated. Rows with the same
    id and text are treated as one document and get the same result; other ties are broken by text
    hash. Other columns are preserved, except that an existing ``removed`` column is overwritten.
    Empty input returns an empty result.
    """
    text = sanitize_text(text_col)
    doc_id = coalesce(column(id_col).cast("long"), lit(np.iinfo(np.int64).max))
    rank = (
        coalesce(column(rank_col).cast("double"), lit(np.inf)) if rank_col else lit(0.0)
    )

    def extract_spans(batch: pa.RecordBatch) -> dict:
        rows, spans = rule.occurrences(batch["text"])
        return {
            name: batch[name].take(rows) for name in ("id", "text_hash", "rank")
        } | spans

    texts = documents.select(doc_id, F.hash(text), rank, text).toDF(
        "id", "text_hash", "rank", "text"
    )
    occurrences = materialize(
        map_arrow_slices(texts, lambda: extract_spans, _OCCURRENCE_SCHEMA), "units"
    )
    merged_spans = _merge_spans(collect_set(struct("start", "end")))
    with session_options(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        num_documents = occurrences.select(_DOCUMENT_KEYS).distinct().count()
        candidates = _filter_significant_occurrences(
            occurrences, rule.min_documents, num_documents
        )
        if rule.passage_words:
            flagged = materialize(_flag_occurrences_by_context(candidates), "repeats")
            # An n-gram needs no span of its own when its entire context is removed.
            duplicates = flagged.filter("is_later AND NOT is_copy").select(
                _REMOVAL_COLUMNS
            )
            duplicates = duplicates.unionByName(_extend_matches(flagged, texts, rule))
        else:
            duplicates = _find_later_occurrences(candidates)
        removals = materialize(
            duplicates.groupBy(_DOCUMENT_KEYS).agg(merged_spans), "cuts"
        )
    key_col, hash_col, spans_col = (
        unique_column_name(documents, f"cut_{name}") for name in ("of", "in", "at")
    )
    keyed = documents.withColumns({key_col: doc_id, hash_col: F.hash(text)})
    removed = coalesce(col(spans_col), array())
    cleaned = when(column(text_col).isNotNull(), replace_spans(text, removed, ""))
    return (
        join_group_aggregates(
            keyed,
            removals.toDF(key_col, hash_col, spans_col),
            [key_col, hash_col],
            "left",
        )
        .withColumns({text_col: cleaned, "removed": removed})
        .drop(key_col, hash_col, spans_col)
    )


def _filter_significant_occurrences(
    occurrences: DataFrame, min_documents: int, num_documents: int
) -> DataFrame:
    """Keep all long occurrences, plus short ones that meet the document frequency thresholds."""
    short_units = occurrences.filter("chance > 0")
    doc_freq = col("holders")
    frequent_keys = (
        short_units.groupBy(*_CONTENT_KEYS, "chance")
        .agg(count_distinct("id", "text_hash").alias("holders"))
        .filter(
            (doc_freq >= min_documents) & (doc_freq >= col("chance") * num_documents)
        )
        .select(_CONTENT_KEYS)
    )
    frequent_units = materialize(
        join_group_aggregates(short_units, frequent_keys, _CONTENT_KEYS), "frequent"
    )
    return occurrences.filter("chance = 0").unionByName(frequent_units).drop("chance")


def _filter_skewed_buckets(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences in buckets large enough to indicate a hot digest."""
    bucket = pmod("digest", lit(DIGEST_BUCKETS))
    counts = occurrences.groupBy(bucket.alias("bucket")).count().toArrow()
    sizes = np.zeros(DIGEST_BUCKETS, np.int64)
    sizes[counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    skewed_buckets = np.flatnonzero(sizes > SKEW_FACTOR * np.median(sizes) + CROWD_ROWS)
    return occurrences.filter(bucket.isin(skewed_buckets.tolist()))


def _summarize_hot_keys(
    skewed: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Aggregate the keys with too many rows for a window and mark the result for broadcast."""
    groups = skewed.groupBy(keys).agg(count("*").alias("count"), *aggregates)
    hot_keys = groups.filter(col("count") > CROWD_ROWS).orderBy(desc("count"))
    return broadcast(
        materialize(hot_keys.limit(MAX_COMMON_KEYS).drop("count"), "common")
    )


def _flag_duplicates(
    occurrences: DataFrame, keys: list[str], sort_cols: list[str]
) -> DataFrame:
    """Add a ``recurs`` flag that is true for rows with duplicate keys.

    Later windows over ``keys`` and a prefix of ``sort_cols`` reuse the same shuffle and sort.
    """
    partitioned = occurrences.repartition(*keys).sortWithinPartitions(*keys, *sort_cols)
    return partitioned.withColumn(
        "recurs", count("*").over(Window.partitionBy(keys)) > 1
    )


def _first_occurrence(start: str = "start", end: str = "end") -> Column:
    """Return an aggregate expression that locates the occurrence to keep."""
    return F.min(expr(f"struct(rank, id, text_hash, {start} AS start, {end} AS end)"))


def _flag_later_occurrences(
    df: DataFrame, name: str = "is_later", start: str = "start"
) -> DataFrame:
    """Flag all spans except ``first`` and those overlapping it. A null ``first`` gives a null flag."""
    is_later = expr(
        f"id != first.id OR text_hash != first.text_hash OR {start} >= first.end"
    )
    return df.withColumn(name, is_later).drop("first")


def _find_later_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the document keys and offsets of each occurrence to remove.

    A window sends all rows of a digest to one task, so duplicates of hot digests are split off
    first to avoid skew.
    """
    hot_digests = _summarize_hot_keys(
        _filter_skewed_buckets(occurrences),
        _CONTENT_KEYS,
        _first_occurrence().alias("first"),
    )
    flagged = _flag_later_occurrences(
        occurrences.join(hot_digests, _CONTENT_KEYS, "left")
    )
    remaining = flagged.filter("is_later IS NOT TRUE").drop("is_later")
    remaining = (
        _flag_duplicates(remaining, ["digest"], ["check"])
        .filter("recurs")
        .drop("recurs")
    )
    remaining = _flag_later_occurrences(
        remaining.withColumn(
            "first", _first_occurrence().over(Window.partitionBy(_CONTENT_KEYS))
        )
    )
    return flagged.unionByName(remaining).filter("is_later").select(_REMOVAL_COLUMNS)


def _flag_occurrences_by_context(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences to remove or extend, using a single shuffle.

    In addition to ``is_later``, ``is_copy`` flags n-grams whose context is a duplicate. Each
    distinct context is represented by its first occurrence, which is flagged ``diverges`` if the
    same digest also appears in a different context.
    """
    context_start = "start - before"
    first_context = _first_occurrence(context_start, "end + after")
    is_ngram = col("context").isNotNull()

    # Resolve hot digests with broadcast joins so that their exact duplicates skip the shuffle.
    skewed = _filter_skewed_buckets(occurrences)
    context_varies = (F.min("context") < F.max("context")).alias("varies")
    hot_digests = _summarize_hot_keys(
        skewed, _CONTENT_KEYS, _first_occurrence().alias("first"), context_varies
    )
    hot_contexts = _summarize_hot_keys(
        skewed.filter(is_ngram), _CONTEXT_KEYS, first_context.alias("first")
    )
    flagged = _flag_later_occurrences(
        occurrences.join(hot_digests, _CONTENT_KEYS, "left")
    )
    flagged = _flag_later_occurrences(
        flagged.join(hot_contexts, _CONTEXT_KEYS, "left"), "is_copy", context_start
    )
    is_resolved = (
        when(is_ngram, col("is_copy")).otherwise(col("is_later")).eqNullSafe(True)
    )
    resolved = flagged.filter(is_resolved).withColumns(
        {"is_copy": is_ngram, "diverges": lit(False)}
    )

    # The remaining hot n-grams are only compared within the same context, so salt by context to
    # spread them across tasks.
    salt = when(col("is_later").isNotNull(), col("context"))
    remaining = flagged.filter(~is_resolved).drop("is_copy").withColumn("salt", salt)
    keys = ["digest", "salt"]
    remaining = _flag_duplicates(remaining, keys, ["check", "context"]).filter(
        "recurs OR salt IS NOT NULL"
    )
    remaining = remaining.withColumn(
        "first", _first_occurrence().over(Window.partitionBy(*keys, "check"))
    )
    remaining = _flag_later_occurrences(remaining, "is_later_here")
    context_window = Window.partitionBy(*keys, "check", "context")
    remaining = remaining.withColumn("first", first_context.over(context_window))
    is_new_context = is_ngram & ~col("is_copy")
    has_multiple_contexts = count_if(is_new_context).over(Window.partitionBy(keys)) > 1
    remaining = _flag_later_occurrences(
        remaining, "is_copy", context_start
    ).withColumns(
        {
            "is_later": coalesce("is_later", "is_later_here"),
            "is_copy": is_ngram & col("is_copy"),
            "diverges": is_new_context & (has_multiple_contexts | col("varies")),
        }
    )
    columns = [*_REMOVAL_COLUMNS, "before", "after", "is_later", "is_copy", "diverges"]
    combined = resolved.select(columns).unionByName(remaining.select(columns))
    return combined.filter("is_later OR is_copy OR diverges")


def _extend_matches(
    flagged: DataFrame, texts: DataFrame, rule: RepeatRule
) -> DataFrame:
    """Return the spans around duplicate n-grams that match an earlier occurrence word for word."""
    context_bounds = "start - before AS start", "end + after AS end"
    duplicate_contexts = flagged.filter("is_copy").selectExpr(
        *_DOCUMENT_KEYS, *context_bounds
    )
    diverging_contexts = flagged.filter("diverges").selectExpr(
        *_DOCUMENT_KEYS, *context_bounds
    )
    merged_spans = _merge_spans(collect_set(struct("start", "end"))).alias("spans")
    regions = materialize(
        diverging_contexts.groupBy(_DOCUMENT_KEYS).agg(merged_spans), "stretches"
    )

    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        starts, ends = (
            offsets.to_numpy() for offsets in batch["spans"].flatten().flatten()
        )
        full_texts = batch["text"].to_pylist()
        substrings = [
            full_texts[i][start:end] for i, start, end in zip(doc_indices, starts, ends)
        ]
        rows, spans = rule.all_runs(pa.array(substrings, pa.string()))
        spans |= {field: spans[field] + starts[rows] for field in ("start", "end")}
        return {
            name: batch[name].take(doc_indices[rows])
            for name in (*_DOCUMENT_KEYS, "rank")
        } | spans

    matched_texts = texts.join(
        broadcast_if_small(regions.select(_DOCUMENT_KEYS)), _DOCUMENT_KEYS, "semi"
    )
    ngrams = map_arrow_slices(
        matched_texts.join(regions, _DOCUMENT_KEYS),
        lambda: extract_ngrams,
        _SPAN_SCHEMA,
    )
    return duplicate_contexts.unionByName(
        _find_later_occurrences(materialize(ngrams, "runs"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint intervals."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: struct(a.alias("start"), b.alias("end")),
        )

    sorted_bounds = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge_intervals(bounds[0], bounds[1]))
