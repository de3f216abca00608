"""Token counting with a pretrained tokenizer. Python workers return only the counts.

Texts are split into segments at positions that no token can span, which avoids encoding a long text
in one call and lets repeated segments be encoded once. Splits are made before whitespace, or before
punctuation in long runs without whitespace, such as Chinese prose or minified JSON. Segments are
passed to the tokenizer in batches of equal byte size.
"""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyfit.llm.batches import make_arrow_udf, sizes_to_offsets, row_bytes
from tallyfit.llm.corpus import read_tokenizer_file
from tallyfit.llm.expressions import sanitize_text
from tallyfit.operators.arrow_tasks import split_ranges_by_size

BATCH_BYTES = 64 << 10
PART_CHARS = 16 << 10
MAX_CACHED_PIECES = 1 << 19
MAX_CACHED_PIECE_LENGTH = 32

# (delimiters, prefix) pairs, most granular first. Texts are split before each delimiter. The dummy
# prefix replaces the preceding text, for tokenizers that treat the start of a text specially.
SPLIT_RULES = ((b" \n", ""), (b" \n", "a"), (b" ", "a"))
# Matches punctuation immediately after an ASCII letter or digit, a kana or an ideograph.
_PUNCTUATION_AFTER_WORD = re.compile(
    '(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])[,.;:!?"/+=&、。，！？]'
)
# A split rule is used only if it preserves the token counts of these texts.
PROBE_TEXTS = (
    "Of the one, it's 12345 in the U.S. and so on.\n\nNext:\n  x = f(y);\r\n\tend \n \nNew York ",
    "  déjà vu, naïve    word́ ́ 日本語 の\n文章。\n🙂 🙂 <|endoftext|> <s> a\n</s>\n",
    '{"id":12,"to":"www.example.com/a.html?b=c&d"};x+1,self.name:it!これは、文章，です。本！何？',
)
# Lookup table of UTF-8 lead bytes that never start a whitespace or control character.
_IS_VISIBLE_LEAD_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xEF])

TokenCountFn = Callable[[list[str]], list[int]]


def _load_tokenizers_file(content: bytes) -> TokenCountFn:
    # Spark allocates one core per task, but the library uses all cores by default.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = tokenizer.encode_batch_fast
    return lambda texts: list(map(len, encode(texts, add_special_tokens=False)))


def _load_sentencepiece_file(content: bytes) -> TokenCountFn:
    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


TOKENIZER_LOADERS = {".json": _load_tokenizers_file, ".model": _load_sentencepiece_file}


def split_before_whitespace(
    texts: pa.Array, delimiters: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts before each byte in ``delimiters`` that follows a visible character.

    Returns the segments and the index of each text's first segment. An empty text produces one
    empty segment.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    text_offsets = sizes_to_offsets(row_bytes(texts))
    data_buffer = texts.buffers()[2]
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    is_delimiter = np.zeros(len(data) + 1, bool)
    for delimiter in delimiters:
        is_delimiter[:-1] |= data == delimiter
    is_delimiter[text_offsets] = False
    split_points = np.flatnonzero(is_delimiter)
    prev_char_starts = split_points - 1
    for _ in range(3):
        prev_char_starts -= (data[prev_char_starts] & 0xC0) == 0x80
    split_points = split_points[_IS_VISIBLE_LEAD_BYTE[data[prev_char_starts]]]
    insert_indices = np.searchsorted(split_points, text_offsets)
    offsets = pa.py_buffer(np.insert(split_points, insert_indices, text_offsets))
    segments = pa.LargeStringArray.from_buffers(
        len(split_points) + len(texts), offsets, data_buffer
    )
    return segments, insert_indices[:-1] + np.arange(len(texts))


def split_before_punctuation(text: str, min_chars: int) -> Iterator[str]:
    """Split a text before punctuation that follows a word, at least ``min_chars`` apart."""
    start = 0
    while match := _PUNCTUATION_AFTER_WORD.search(text, start + min_chars):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


class TokenCounter:
    """Per-task state: a tokenizer and a bounded cache of token counts for short segments."""

    def __init__(self, count_tokens: TokenCountFn, delimiters: bytes, prefix: str):
        self._measure = count_tokens
        self._blanks = delimiters
        self._stand_in = prefix
        self._known: dict[str, int] = {}
        split_counts = [self._count_in_parts(probe, 1) for probe in PROBE_TEXTS]
        self._cuts_at_marks = split_counts == count_tokens(list(PROBE_TEXTS))

    @classmethod
    def for_tokenizer(cls, count_tokens: TokenCountFn) -> "TokenCounter":
        """Create a counter using the most granular split rule compatible with the tokenizer.

        If no rule is compatible, texts are not split on whitespace.
        """
        for rule in SPLIT_RULES:
            counter = cls(count_tokens, *rule)
            if counter(pa.array(PROBE_TEXTS)).to_pylist() == count_tokens(
                list(PROBE_TEXTS)
            ):
                return counter
        return cls(count_tokens, b"", "")

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, first_indices = split_before_whitespace(texts, self._blanks)
        is_continuation = np.ones(len(segments), bool)
        is_continuation[first_indices] = False
        continuations = segments.filter(is_continuation).dictionary_encode()
        counts = np.empty(len(segments), np.int64)
        counts[first_indices] = self._encode(segments.take(first_indices), "")
        counts[is_continuation] = self._recall_or_encode(continuations.dictionary)[
            continuations.indices.to_numpy()
        ]
        return pa.array(np.add.reduceat(counts, first_indices))

    def _recall_or_encode(self, segments: pa.Array) -> np.ndarray:
        strings = segments.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._known.get(segment, -1) for segment in strings], np.int64
        )
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = self._encode(segments.take(cache_misses), self._stand_in)
        cacheable = cache_misses[
            row_bytes(segments)[cache_misses] <= MAX_CACHED_PIECE_LENGTH
        ]
        to_cache = cacheable[: MAX_CACHED_PIECES - len(self._known)]
        self._known.update(zip(strings[to_cache], counts[to_cache].tolist()))
        return counts

    def _encode(self, segments: pa.Array, prefix: str) -> np.ndarray:
        strings = segments.to_numpy(zero_copy_only=False)
        counts = np.empty(len(segments), np.int64)
        for batch in split_ranges_by_size(row_bytes(segments), BATCH_BYTES):
            texts = [prefix + segment for segment in strings[batch]]
            if len(texts) == 1 and self._cuts_at_marks:
                counts[batch] = self._count_in_parts(texts[0], PART_CHARS)
            else:
                counts[batch] = self._measure(texts)
        return counts - self._measure([prefix])[0]

    def _count_in_parts(self, text: str, min_chars: int) -> int:
        parts = split_before_punctuation(text, min_chars)
        first_count, prefix_count = self._measure([next(parts), self._stand_in])
        return first_count + sum(
            self._measure([self._stand_in + part])[0] - prefix_count for part in parts
        )


def with_token_counts(
    documents: DataFrame, tokenizer_file: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column using a ``tokenizers`` (.json) or SentencePiece (.model) file.

    No special tokens are added, and truncation and padding are disabled. Special token strings
    within a text follow the tokenizer's default handling.

    Null and empty texts have zero tokens, and long texts are counted in full. Duplicate rows are
    preserved. Other columns pass through unchanged, including nulls; an existing ``n_tokens``
    column is overwritten. Empty input returns an empty DataFrame.
    """
    if not (loader := TOKENIZER_LOADERS.get(Path(tokenizer_file).suffix)):
        raise ValueError(
            f"a tokenizer file must end in one of {', '.join(TOKENIZER_LOADERS)}"
        )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(tokenizer_file)
    )
    count_udf = make_arrow_udf(
        lambda: TokenCounter.for_tokenizer(loader(tokenizer_broadcast.value)), "bigint"
    )
    return documents.withColumn("n_tokens", count_udf(sanitize_text(text_col)))
