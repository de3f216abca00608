"""Multi-pass gradient descent that speculatively evaluates future steps when that is cheaper."""

import bisect
import itertools
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyfit.operators.arrow_tasks import sum_arrays
from tallyfit.operators.caching import cached
from tallyfit.operators.cross_products import sort_by_segment, select_segment_columns
from tallyfit.operators.descent.segments import Segments, Span, covering_span
from tallyfit.operators.descent.state import BatchSums, Descent
from tallyfit.operators.losses import LOSSES
from tallyfit.operators.ordering import SLICE, with_slice
from tallyfit.session import get_task_slots
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import write_table

# At this batch size, the overhead of launching one job per step is a small part of the step's cost.
LARGE_BATCH_CELLS_PER_SLOT = 20_000_000
# Approximate number of full passes needed for speculation to converge.
TYPICAL_PASSES = 10
MAX_LOOKAHEAD_STEPS = 512
# Maximum number of weights that one fit sends to the tasks per pass.
MAX_SPECULATIVE_WEIGHTS = 1 << 18
# Accept predicted weights whose error is within the rounding caused by a different summation order.
SPECULATION_TOLERANCE = 1e-14
# After this many passes, stop speculating if fewer than two steps were committed per pass on average.
PATIENCE = 20


class _BatchRequest(NamedTuple):
    """A request to compute one batch's loss and gradient sums at the given weights."""

    span: Span
    loss: str
    weights: np.ndarray


_EvaluateFn = Callable[[Sequence[_BatchRequest]], list[BatchSums]]


def run_multipass_descent(
    rows: DataFrame, width: int, segments: Segments, descents: Sequence[Descent]
) -> None:
    """Run all descents to completion, sharing passes between those that use the same strategy.

    Speculation reads every row in each pass. A descent that skips or abandons speculation reads
    only its current batch in each step.
    """
    slots = get_task_slots(rows.sparkSession)
    lookahead = max(1, min(MAX_LOOKAHEAD_STEPS, MAX_SPECULATIVE_WEIGHTS // width))
    speculative = [
        descent
        for descent in descents
        if _should_speculate(segments, descent, width, slots)
    ]
    _run_steps(_cached_evaluator, rows, segments, speculative, lookahead)
    batched = [
        d
        for d in descents
        if not d.finished and _count_batch_rows(segments, d) < segments.rows
    ]
    _run_steps(_partitioned_evaluator, rows, segments, batched, 1)
    _run_steps(
        _cached_evaluator, rows, segments, [d for d in descents if not d.finished], 1
    )


def _run_steps(
    source: Callable,
    rows: DataFrame,
    segments: Segments,
    descents: Sequence[Descent],
    lookahead: int,
) -> None:
    if not descents:
        return
    required_df = select_segment_columns(
        segments.restrict(rows, segments.visited(descents)), segments.edges
    )
    active_fits = [
        _SpeculativeDescent(descent, segments, lookahead) for descent in descents
    ]
    with source(required_df, segments) as evaluate:
        while active_fits:
            probes_per_fit = [fit.probes() for fit in active_fits]
            results = iter(
                evaluate(list(itertools.chain.from_iterable(probes_per_fit)))
            )
            for fit, probes in zip(active_fits, probes_per_fit):
                fit.settle(list(itertools.islice(results, len(probes))))
            active_fits = [
                fit
                for fit in active_fits
                if not (fit.descent.finished or fit.has_given_up)
            ]


def _count_batch_rows(segments: Segments, descent: Descent) -> int:
    return segments.rows_in(segments.span(descent, descent.step))


def _should_speculate(
    segments: Segments, descent: Descent, width: int, slots: int
) -> bool:
    """Return whether batches are small, or per-step reads would scan more data than speculation.

    Only absolute loss qualifies. With squared loss, any error in the predicted weights changes the
    gradient, so speculation does not converge.
    """
    batch_rows = _count_batch_rows(segments, descent)
    remaining_epochs = batch_rows * (descent.max_steps - descent.step) / segments.rows
    is_small_batch = batch_rows * width <= LARGE_BATCH_CELLS_PER_SLOT * slots
    return descent.loss == "MAE" and (
        is_small_batch or remaining_epochs >= TYPICAL_PASSES
    )


class _SpeculativeDescent:
    """Tracks predicted weights for a descent's next steps. The first prediction is always exact."""

    def __init__(self, descent: Descent, segments: Segments, lookahead: int):
        self.descent = descent
        self._segments = segments
        self._reach = lookahead
        self._guesses = [descent.weights]
        self._first_step = descent.step
        self._passes = 0

    @property
    def has_given_up(self) -> bool:
        """Whether speculation has committed too few steps to justify further full scans."""
        is_slow = self.descent.step - self._first_step < 2 * self._passes
        return self._reach > 1 and self._passes >= PATIENCE and is_slow

    def probes(self) -> list[_BatchRequest]:
        """Return the next pass's requests, padding the lookahead window with the last prediction."""
        descent, predictions = self.descent, self._guesses
        steps = range(descent.step, min(descent.max_steps, descent.step + self._reach))
        self._guesses = [
            predictions[min(i, len(predictions) - 1)] for i in range(len(steps))
        ]
        return [
            _BatchRequest(self._segments.span(descent, step), descent.loss, predicted)
            for step, predicted in zip(steps, self._guesses)
        ]

    def settle(self, results: Sequence[BatchSums]) -> None:
        """Commit correctly predicted steps and update the other predictions from ``results``."""
        descent, num_committed = self.descent, 0
        for predicted, sums in zip(self._guesses, results):
            tolerance = SPECULATION_TOLERANCE * np.abs(descent.weights).max()
            if (
                descent.finished
                or not np.abs(predicted - descent.weights).max() <= tolerance
            ):
                break
            self._segments.check(self._segments.span(descent, descent.step), sums.rows)
            descent.advance(descent.batch_no(descent.step, self._segments.rows), sums)
            num_committed += 1
        self._guesses = [descent.weights]
        for sums in results[num_committed:]:
            predicted = self._guesses[-1]
            self._guesses.append(
                predicted - descent.step_size * descent.direction(predicted, sums)
            )
        self._passes += 1


@contextmanager
def _cached_evaluator(rows: DataFrame, segments: Segments) -> Iterator[_EvaluateFn]:
    with cached(rows):
        partitions = rows.rdd.getNumPartitions()

        def evaluate(probes: Sequence[_BatchRequest]) -> list[BatchSums]:
            required_df = segments.restrict(
                rows, covering_span([probe.span for probe in probes])
            )
            return _batch_sums(required_df, segments.edges, probes, partitions)

        yield evaluate


@contextmanager
def _partitioned_evaluator(
    rows: DataFrame, segments: Segments
) -> Iterator[_EvaluateFn]:
    # Partition boundaries are doubles. Very large keys may lose precision, which only widens a scan.
    boundaries = sorted({float(edge) for edge in segments.edges})

    def get_partition_ids(span: Span) -> range:
        start, stop = span
        min_key = float(segments.edges[start - 1]) if start > 0 else -np.inf
        max_key = (
            float(segments.edges[stop - 1] - 1) if stop < segments.count else np.inf
        )
        return range(
            bisect.bisect_right(boundaries, min_key),
            bisect.bisect_right(boundaries, max_key) + 1,
        )

    with create_scratch_folder(rows.sparkSession, "batches") as path:
        sliced_df = with_slice(rows, col("key"), boundaries).withColumnRenamed(
            SLICE, "folder"
        )
        partitioned_df = write_table(
            sliced_df.hint("rebalance", "folder"), path, ["folder"]
        )

        def evaluate(probes: Sequence[_BatchRequest]) -> list[BatchSums]:
            partition_ids = sorted(
                {pid for probe in probes for pid in get_partition_ids(probe.span)}
            )
            return _batch_sums(
                partitioned_df.filter(col("folder").isin(partition_ids)),
                segments.edges,
                probes,
            )

        yield evaluate


def _batch_sums(
    rows: DataFrame,
    edges: Sequence[int],
    probes: Sequence[_BatchRequest],
    partitions: int | None = None,
) -> list[BatchSums]:
    """Evaluate all requests in one pass, with two matrix products per distinct batch and loss."""
    probe_groups = defaultdict(list)
    for index, probe in enumerate(probes):
        probe_groups[probe.span, probe.loss].append(index)
    augmented_weights = np.array([np.append(probe.weights, -1.0) for probe in probes])

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented, offsets = sort_by_segment(batch, edges)
        for ((start, stop), loss), indices in probe_groups.items():
            block = augmented[offsets[start] : offsets[stop]]
            residuals = augmented_weights[indices] @ block.T
            total[indices, 0] += len(block)
            total[indices, 1] += LOSSES[loss].value(residuals).sum(axis=1)
            total[indices, 2:] += (LOSSES[loss].slope(residuals) @ block)[:, :-1]

    shape = (len(probes), augmented_weights.shape[1] + 1)
    totals = sum_arrays(rows, shape, accumulate, partitions)
    return [BatchSums(int(total[0]), float(total[1]), total[2:]) for total in totals]
