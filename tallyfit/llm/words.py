"""Vectorized word tokenization and hashing on flat arrays, avoiding per-word Python overhead."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyfit.llm.batches import build_list_array, sizes_to_offsets

_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` holds indices into ``vocabulary``, and text ``i`` spans the next ``sizes[i]`` codes.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def are_among(self, terms: Iterable[str]) -> np.ndarray:
        """Return a boolean mask of the words that are in ``terms``."""
        is_match = pc.is_in(
            self.vocabulary, pa.array(list(terms), self.vocabulary.type)
        )
        return is_match.to_numpy(zero_copy_only=False)[self.codes]


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = tokens.value_lengths().to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_empty = codes == encoded.dictionary.index("").as_py()
    empty_counts = np.diff(
        np.searchsorted(np.flatnonzero(is_empty), sizes_to_offsets(sizes))
    )
    return TokenizedTexts(encoded.dictionary, codes[~is_empty], sizes - empty_counts)


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts into lowercase runs of letters and digits."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    )
    _, offsets, data = lowercased.buffers()
    normalized_buffers = [
        None,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_ASCII_PUNCTUATION_TO_SPACE)),
    ]
    return split_on_whitespace(
        pa.Array.from_buffers(lowercased.type, len(texts), normalized_buffers)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(
    seeds: np.ndarray,
    hashes: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    steps: range,
) -> np.ndarray:
    """Mix ``hashes[start + step]`` into each seed for every step, up to ``stop`` (exclusive)."""
    for step in steps if len(hashes) else ():
        indices = starts + step
        seeds = np.where(
            indices < stops,
            splitmix64(seeds) + hashes.take(indices, mode="clip"),
            seeds,
        )
    return seeds


def distinct_per_text(hashes: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Sort and deduplicate each text's range of ``hashes``, returning lists of signed integers."""
    values = hashes.astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first_occurrence = np.ones(len(values), bool)
    is_first_occurrence[1:] = values[1:] != values[:-1]
    is_first_occurrence[offsets[:-1][sizes > 0]] = True
    duplicate_counts = np.diff(
        np.searchsorted(np.flatnonzero(~is_first_occurrence), offsets)
    )
    return build_list_array(values[is_first_occurrence], sizes - duplicate_counts)
