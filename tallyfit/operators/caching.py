"""Scoped DataFrame caching with automatic unpersist."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk for the duration of a ``with`` block.

    Lineage is preserved, so blocks lost with an executor are recomputed. A DataFrame that the
    caller has already cached is left unchanged and is not unpersisted on exit.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
