"""Compute batch boundary keys so that any task can map a row to its batch."""

import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyfit.operators.caching import cached
from tallyfit.operators.descent.state import Descent
from tallyfit.operators.ordering import Ranking
from tallyfit.operators.training_rows import NoTrainingRowsError

Span = tuple[int, int]


class Segments:
    """Key ranges between the batch boundaries of all descents. Each batch is a span of segments.

    Only the keys are ranked, and only the boundary keys of the batches in use are collected.
    The feature vectors are never sorted.
    """

    def __init__(self, rows: DataFrame, descents: Sequence[Descent]):
        self.edges: list[int] = []
        if not any(descent.batching for descent in descents):
            self._place_borders(rows.count(), descents)
            return
        non_null_key_expr = (
            "coalesce(key, raise_error('the order column holds a null')) AS key"
        )
        with cached(rows.selectExpr(non_null_key_expr)) as keys_df:
            ranking = Ranking(keys_df, ["key"])
            self._place_borders(ranking.count, descents)
            boundary_rows = ranking.rows_at(self._borders[1:-1])
        self.edges = [boundary_rows[rank].key for rank in self._borders[1:-1]]

    def _place_borders(self, rows: int, descents: Sequence[Descent]) -> None:
        if rows == 0:
            raise NoTrainingRowsError()
        self.rows = rows
        boundaries = {0, rows}
        for descent in descents:
            if descent.batching:
                epoch_end = descent.step + descent.batching.batch_count(rows)
                for step in range(descent.step, min(descent.max_steps, epoch_end)):
                    boundaries.update(self._ranks(descent, step))
        self._borders = sorted(boundaries)
        self.count = len(self._borders) - 1

    def _ranks(self, descent: Descent, step: int) -> tuple[int, int]:
        if not descent.batching:
            return 0, self.rows
        return descent.batching.ranks(descent.batch_no(step, self.rows), self.rows)

    def span(self, descent: Descent, step: int) -> Span:
        """Return the segments of a step's batch as a half-open range ``[start, stop)``."""
        start, stop = self._ranks(descent, step)
        return bisect.bisect_left(self._borders, start), bisect.bisect_left(
            self._borders, stop
        )

    def visited(self, descents: Sequence[Descent]) -> Span:
        """Return the span that covers all remaining batches of the given descents."""
        return covering_span(
            [
                self.span(descent, step)
                for descent in descents
                for step in range(
                    descent.step, min(descent.max_steps, descent.step + self.count)
                )
            ]
        )

    def rows_in(self, span: Span) -> int:
        """Return the number of rows in a span."""
        return self._borders[span[1]] - self._borders[span[0]]

    def restrict(self, rows: DataFrame, span: Span) -> DataFrame:
        """Filter ``rows`` to a span, using key predicates that can be pushed down to the scan."""
        start, stop = span
        if start > 0:
            rows = rows.filter(f"key >= {self.edges[start - 1]}L")
        if stop < self.count:
            rows = rows.filter(f"key < {self.edges[stop - 1]}L")
        return rows

    def check(self, span: Span, actual_count: int) -> None:
        """Raise ``ValueError`` if a span's row count is unexpected, indicating duplicate keys."""
        if actual_count != self.rows_in(span):
            raise ValueError(
                "batches are ambiguous: the order column must hold unique values"
            )


def covering_span(spans: Sequence[Span]) -> Span:
    """Return the smallest span that contains all the given spans."""
    return min(start for start, _ in spans), max(stop for _, stop in spans)
