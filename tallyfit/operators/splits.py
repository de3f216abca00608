"""A random train/test split with an exact number of test rows."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tallyfit.functions.splits import (
    DEFAULT_SEED,
    DEFAULT_TEST_FRACTION,
    TEST,
    TRAIN,
    validate_test_fraction,
)
from tallyfit.operators.ordering import Ranking


def with_exact_split(
    df: DataFrame,
    key_col: str,
    seed: int = DEFAULT_SEED,
    test_share: float = DEFAULT_TEST_FRACTION,
) -> DataFrame:
    """Add ``split``: ``'test'`` for exactly ``ceil(n * test_share)`` rows, else ``'train'``.

    The rows with the lowest seeded hash of the unique ``key_col`` form the test set. Only the keys
    are ranked to find the cutoff; the full rows are not shuffled. The result depends only on the
    seed and the keys, not on row order or partitioning.
    """
    validate_test_fraction(test_share)
    sort_key = struct(
        xxhash64(lit(seed), key_col).alias("draw"), col(key_col).alias("key")
    )
    ranking = Ranking(
        df.select(sort_key.alias("ticket")).select("ticket.*"), ["draw", "key"]
    )
    test_count = math.ceil(ranking.count * Fraction(str(test_share)))
    if test_count == 0:
        return df.withColumn("split", lit(TRAIN))
    cutoff_row = ranking.rows_at([test_count - 1])[test_count - 1]
    cutoff = struct(
        lit(cutoff_row.draw).cast("bigint").alias("draw"),
        lit(cutoff_row.key).alias("key"),
    )
    return df.withColumn("split", when(sort_key <= cutoff, TEST).otherwise(TRAIN))
