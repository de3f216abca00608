"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The cipher follows Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002). The
permutation and its inverse are computed from the row count and seed alone, so a data loader can
look up the row in any slot of any epoch without storing the permutation.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)

from tallyfit.llm.expressions import let
from tallyfit.llm.numbering import with_row_numbers

FEISTEL_ROUNDS = 8


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``0 .. size - 1``, implemented as column expressions.

    The cipher permutes a near-square grid with fewer than ``sqrt(size)`` unused cells. Out-of-range
    values are re-encrypted until they are in range (cycle walking). The number of unused cells
    bounds the number of iterations, so the result is exact and needs no arbitrary iteration limit.
    """

    size: int
    seed: int = 0

    @property
    def _height(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    @property
    def _width(self) -> int:
        return max(1, -(-self.size // self._height))

    def forward(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""

        def apply_round(value: Column, round_index: Column) -> Column:
            left = _integer_divide(value, self._width)
            right = value % self._width
            return right * self._height + pmod(
                left + self._mask(round_index, right), self._height
            )

        return self._walk(row_number, apply_round, list(range(FEISTEL_ROUNDS)))

    def backward(self, position: Column) -> Column:
        """Return the row number at a shuffled position."""

        def invert_round(value: Column, round_index: Column) -> Column:
            right = _integer_divide(value, self._height)
            masked = value % self._height
            return (
                pmod(masked - self._mask(round_index, right), self._height)
                * self._width
                + right
            )

        return self._walk(position, invert_round, list(reversed(range(FEISTEL_ROUNDS))))

    def _mask(self, round_index: Column, half: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("long"), round_index, half), self._height
        )

    def _walk(
        self, start: Column, round_fn: Callable, round_order: list[int]
    ) -> Column:
        def apply_cipher(value: Column) -> Column:
            return aggregate(lit(round_order), value, round_fn)

        def reapply_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(apply_cipher(value))

        def cycle_walk(initial: Column) -> Column:
            iterations = array_repeat(lit(0), self._height * self._width - self.size)
            result = aggregate(iterations, initial, reapply_if_out_of_range)
            return when(initial < self.size, initial).otherwise(result)

        return let(apply_cipher(start.cast("long")), cycle_walk)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number`` (ordered by ``key``), ``shard`` and ``slot`` columns.

    Shard sizes differ by at most one row, and slots within a shard are contiguous from 0. The
    result depends on the data and the seed, not on partitioning or cluster configuration.

    Null keys sort first. Tied keys and duplicate rows each get a distinct slot. Other columns are
    preserved regardless of their contents, but existing columns with any of the three output names
    are overwritten. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    numbered, num_rows = with_row_numbers(df, key, "row_number")
    position = FeistelPermutation(num_rows, seed).forward(col("row_number"))
    return numbered.withColumn("slot", position).withColumns(
        {
            "shard": (col("slot") % num_shards).cast("int"),
            "slot": _integer_divide(col("slot"), num_shards),
        }
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the ``row_number`` that :func:`assign_shards` maps to the given shard and slot."""
    return FeistelPermutation(num_rows, seed).backward(
        slot.cast("long") * num_shards + shard
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a Parquet table partitioned by shard, with a sorted range of slots in each file.

    Large shards are split across multiple tasks. Fails if ``path`` already exists.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
