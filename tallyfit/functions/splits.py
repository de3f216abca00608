"""Deterministic train/test split based on a hash of the row key."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, md5, when

TRAIN = "train"
TEST = "test"
DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.25


def validate_test_fraction(test_fraction: float) -> None:
    """Raise ``ValueError`` unless the fraction is strictly between 0 and 1."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"test share must lie strictly between 0 and 1, got {test_fraction}"
        )


def split_by_key(
    key_col: str, seed: int = DEFAULT_SEED, test_fraction: float = DEFAULT_TEST_FRACTION
) -> Column:
    """Assign about ``test_fraction`` of the keys to ``'test'`` and the rest to ``'train'``.

    The MD5 of ``'<seed>:<key>'`` is interpreted as a fraction, so assignments are stable as the
    table grows or is repartitioned, and other systems can reproduce the split.
    """
    validate_test_fraction(test_fraction)
    digest = md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))
    return when(digest < f"{int(test_fraction * 16**8):08x}", TEST).otherwise(TRAIN)
