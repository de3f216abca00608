"""Assign global row numbers in key order, using window functions over range partitions."""

import itertools
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, col, get, lit, struct, when
from pyspark.sql.types import ArrayType, DataType, LongType

from tallyfit.llm.expressions import array_literal, column, unique_column_name
from tallyfit.llm.joins import hash_uniform
from tallyfit.session import get_shuffle_partitions

MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 40


def compute_range_bounds(df: DataFrame, key_col: str) -> list:
    """Return sorted bounds, nulls first, that split ``key_col`` into a slice per shuffle partition.

    A hot key that fills several slices is repeated once for each. The bounds are estimated from a
    fixed-size sample, which affects task balance but not results.
    """
    num_slices = min(MAX_SLICES, get_shuffle_partitions(df.sparkSession))
    fraction = min(1.0, SAMPLES_PER_SLICE * num_slices / max(1, df.count()))
    sampled_keys = (
        row[0] for row in df.select(column(key_col)).sample(fraction, seed=0).collect()
    )
    sorted_keys = sorted(sampled_keys, key=lambda value: (value is not None, value))
    return [
        sorted_keys[i * len(sorted_keys) // num_slices]
        for i in range(1, num_slices)
        if sorted_keys
    ]


def find_slice_index(
    key: Column, bounds: Sequence, key_type: DataType, compare: Callable = operator.ge
) -> Column:
    """Count the sorted ``bounds`` for which ``compare(key, bound)`` holds, using binary search."""
    # Single-element arrays compare like their elements, except that null compares as the smallest.
    bounds_array = array_literal([[bound] for bound in bounds], ArrayType(key_type))
    strides = [1 << bit for bit in range(len(bounds).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(
            compare(array(key), get(bounds_array, next_index - 1)), next_index
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)


def with_row_numbers(
    df: DataFrame, key_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with 0-based row numbers ordered by ``key_col``, and the total row count.

    The key must be numeric or a string, and nulls sort first. Ties are broken by a hash of the row
    content, which also spreads a hot key across its slices. Apart from the key sample, only the row
    count of each slice is collected to the driver.
    """
    bounds = compute_range_bounds(df, key_col)
    key_type = df.schema[key_col].dataType
    row_hash = hash_uniform(struct(*map(column, df.columns)).cast("string"), seed=0)
    slice_index = find_slice_index(column(key_col), bounds, key_type)
    # Salt only if there is a hot key, so that counting rows per slice otherwise reads just the key.
    if len(set(bounds)) < len(bounds):
        first_slice = find_slice_index(column(key_col), bounds, key_type, operator.gt)
        slice_index = first_slice + (row_hash * (slice_index - first_slice + 1)).cast(
            "int"
        )
    slice_col = unique_column_name(df, "slice")
    sliced_df = df.withColumn(slice_col, slice_index)
    slice_sizes = dict(sliced_df.groupBy(slice_col).count().collect())
    offsets = [
        0,
        *itertools.accumulate(slice_sizes.get(i, 0) for i in range(len(bounds))),
    ]
    local_rank = F.row_number().over(
        Window.partitionBy(slice_col).orderBy(column(key_col), row_hash)
    )
    row_number = array_literal(offsets, LongType())[col(slice_col)] + local_rank - 1
    numbered_df = sliced_df.repartitionById(len(offsets), slice_col).withColumn(
        output_col, row_number
    )
    return numbered_df.drop(slice_col), sum(slice_sizes.values())
