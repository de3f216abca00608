"""Join and sampling helpers for very large tables and heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned, xxhash64

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(narrow: DataFrame) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``."""
    return broadcast(narrow) if narrow.count() <= MAX_BROADCAST_ROWS else narrow


def join_group_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their per-key aggregates in a way that lets Spark split skewed keys.

    A window would send all rows of a key to one task. So would a join that reuses the aggregate's
    partitioning, because AQE splits skewed partitions only if both sides come from a shuffle.
    """
    return rows.join(aggregates_df.hint("rebalance"), list(keys), how)


def hash_uniform(key: Column, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("long"), key), 11) / float(
        1 << 53
    )


def bounded_sample(
    rows: DataFrame, key: Column, limit: int, seed: int = 0
) -> DataFrame:
    """Sample the ``limit`` rows with the lowest key hashes, or all rows if there are fewer."""
    key_hash = hash_uniform(key, seed)
    # Pre-filter so that each task does not send its own ``limit`` rows to the final merge.
    candidates_df = rows.filter(key_hash < (2 * limit + 100) / max(1, rows.count()))
    return candidates_df.orderBy(key_hash, key).limit(limit)
