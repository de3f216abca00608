"""Exact ranks and running totals without a single-partition sort.

A window over a whole table, or over one hot key, runs in a single task. This module instead
range-partitions the rows into slices of about equal size, runs the window within each slice, and
offsets each slice by the totals of the preceding ones. The range boundaries are literals, so a
recomputed row lands in the same slice. They are approximate, which affects load balancing but
never the result.
"""

import bisect
import itertools
import math
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tallyfit.session import get_shuffle_partitions, get_task_slots

SLICE = "_slice"
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 100
_POSITION = "_position"


def get_slice_count(spark: SparkSession) -> int:
    """Return a slice count with several slices per task, so hash partitioning stays balanced."""
    return min(
        MAX_SLICES, max(8 * get_task_slots(spark), 2 * get_shuffle_partitions(spark))
    )


def _normalize_position(value: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so a range boundary never separates the two.
    return value.cast("double") + 0.0


def compute_range_boundaries(
    rows: DataFrame,
    position: Column,
    num_slices: int | None = None,
    max_rows: int | None = None,
) -> list[float]:
    """Return boundaries on a non-null numeric ``position`` that give slices of about equal size.

    As in Spark's own range partitioning, they come from a fixed-size sample. A quantile sketch at
    this resolution would send megabytes from every input partition to one task.

    Pass ``max_rows``, such as the row count before a filter, to skip the count scan. A looser
    bound gives a smaller sample, but no slice exceeds about ``max_rows / num_slices`` rows.
    """
    num_slices = num_slices or get_slice_count(rows.sparkSession)
    fraction = min(
        1.0, SAMPLES_PER_SLICE * num_slices / max(1, max_rows or rows.count())
    )
    sample = (
        rows.select(_normalize_position(position)).sample(fraction, seed=0).toArrow()
    )
    values = np.sort(sample.column(0).to_numpy())
    boundary_indices = np.arange(1, num_slices) * len(values) // num_slices
    return np.unique(values[boundary_indices]).tolist() if len(values) else []


def with_slice(
    rows: DataFrame, position: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``SLICE``, the number of ``boundaries`` less than or equal to ``position``.

    ``boundaries`` must be finite and ascending, and ``position`` must be non-null.
    """
    if not boundaries:
        return rows.withColumn(SLICE, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=_POSITION, outputCol=SLICE
    )
    sliced_df = bucketizer.transform(
        rows.withColumn(_POSITION, _normalize_position(position))
    )
    return sliced_df.withColumn(SLICE, col(SLICE).cast("int")).drop(_POSITION)


class Ranking:
    """Consecutive zero-based row ranks, in ascending order of the given columns.

    The columns must be non-null and uniquely identify a row, and the first must be numeric. Only
    the row count of each slice is collected to the driver.
    """

    def __init__(self, rows: DataFrame, order_cols: Sequence[str]):
        position = col(order_cols[0])
        boundaries = compute_range_boundaries(rows, position)
        self._order = list(order_cols)
        self._sliced = with_slice(rows, position, boundaries)
        slice_sizes = dict(self._sliced.groupBy(SLICE).count().collect())
        self._starts = [
            0,
            *itertools.accumulate(
                slice_sizes.get(i, 0) for i in range(len(boundaries))
            ),
        ]
        self.count: int = sum(slice_sizes.values())

    def numbered(self, rank_col: str) -> DataFrame:
        """Return all rows with their rank in ``rank_col``."""
        return self._number(self._sliced, rank_col)

    def rows_at(self, ranks: Iterable[int]) -> dict[int, Row]:
        """Collect the rows at a few ranks, shuffling and sorting only the slices that hold them."""
        target_ranks = sorted(set(ranks))
        if not target_ranks:
            return {}
        slice_ids = sorted(
            {bisect.bisect_right(self._starts, rank) - 1 for rank in target_ranks}
        )
        ranked_df = self._number(
            self._sliced.filter(_build_in_predicate(SLICE, slice_ids)), "_rank"
        )
        return {
            row["_rank"]: row
            for row in ranked_df.filter(
                _build_in_predicate("_rank", target_ranks)
            ).collect()
        }

    def _number(self, sliced_df: DataFrame, rank_col: str) -> DataFrame:
        slice_offset = expr(f"from_json('{self._starts}', 'array<bigint>')[{SLICE}]")
        row_number = F.row_number().over(
            Window.partitionBy(SLICE).orderBy(*self._order)
        )
        # Spark sizes partitions by bytes, and keys compress so well that it would otherwise sort
        # millions of them in one task.
        num_partitions = min(
            len(self._starts), get_shuffle_partitions(sliced_df.sparkSession)
        )
        return (
            sliced_df.repartitionById(num_partitions, SLICE)
            .withColumn(rank_col, slice_offset + row_number - 1)
            .drop(SLICE)
        )


def _build_in_predicate(column: str, values: Sequence[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values))})"


def with_running_totals(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's per-key running total as ``name`` and grand total as ``name_total``.

    ``sliced_df`` must come from :func:`with_slice`, with slices ordered like ``order_col``. Totals
    from other slices are unioned in as one offset row per key and slice, which avoids a join that
    a hot key could skew.
    """
    measures_df = sliced_df.withColumns({**measures, "_is_opening": lit(False)})
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        measures_df.groupBy(*keys, SLICE)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            SLICE,
            lit(True).alias("_is_opening"),
            *(F.sum(name).over(preceding_window).alias(name) for name in measures),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(desc("_is_opening"), order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sum_cols = [*measures, *(f"{name}_total" for name in measures)]
    return (
        measures_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in sum_cols})
        .filter("NOT _is_opening")
        .drop("_is_opening", SLICE)
    )
