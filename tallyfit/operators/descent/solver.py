"""Select and run the cheapest execution strategy for each gradient descent."""

import functools
import operator
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tallyfit.operators.cross_products import (
    CrossProducts,
    compute_cross_products,
    matrices_within_limit,
    compute_segment_cross_products,
)
from tallyfit.operators.descent.passes import run_multipass_descent
from tallyfit.operators.descent.segments import Segments
from tallyfit.operators.descent.state import BatchSums, Descent
from tallyfit.operators.training_rows import NoTrainingRowsError


def descend(rows: DataFrame, descents: Sequence[Descent]) -> int:
    """Run all descents to completion on the same training rows and return the row count.

    A descent that diverges stops early with ``diverged`` set and does not block the others.
    """
    width = len(descents[0].weights)
    with np.errstate(over="ignore", invalid="ignore"):
        if matrices_within_limit(width) and all(
            d.loss == "MSE" and not d.batching for d in descents
        ):
            return descend_on_totals(compute_cross_products(rows, width), descents)
        segments = Segments(rows, descents)
        mse_descents = [d for d in descents if d.loss == "MSE" and not d.finished]
        if mse_descents and matrices_within_limit(width, segments.count):
            _descend_on_segment_totals(rows, width, segments, mse_descents)
        if unfinished := [descent for descent in descents if not descent.finished]:
            run_multipass_descent(rows, width, segments, unfinished)
    return segments.rows


def descend_on_totals(totals: CrossProducts, descents: Sequence[Descent]) -> int:
    """Like :func:`descend` for full-batch squared loss, using only precomputed cross products."""
    if totals.n == 0:
        raise NoTrainingRowsError()
    for descent in descents:
        while not descent.finished:
            descent.advance(0, BatchSums.of_squared_loss(totals, descent.weights))
    return totals.n


def _descend_on_segment_totals(
    rows: DataFrame, width: int, segments: Segments, descents: Sequence[Descent]
) -> None:
    required_df = segments.restrict(rows, segments.visited(descents))
    segment_totals = compute_segment_cross_products(required_df, width, segments.edges)
    for descent in descents:
        while not descent.finished:
            start, stop = span = segments.span(descent, descent.step)
            batch_totals = functools.reduce(operator.add, segment_totals[start:stop])
            segments.check(span, batch_totals.n)
            batch_no = descent.batch_no(descent.step, segments.rows)
            descent.advance(
                batch_no, BatchSums.of_squared_loss(batch_totals, descent.weights)
            )
