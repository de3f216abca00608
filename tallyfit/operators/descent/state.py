"""Gradient descent hyperparameters, training state and update rule."""

from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from tallyfit.operators.batches import BatchConfig
from tallyfit.operators.cross_products import CrossProducts
from tallyfit.operators.losses import PENALTIES


class BatchSums(NamedTuple):
    """Row count, total loss and total loss gradient of a batch."""

    rows: int
    loss: float
    gradient: np.ndarray

    @classmethod
    def of_squared_loss(
        cls, cross_products: CrossProducts, weights: np.ndarray
    ) -> "BatchSums":
        """Compute the squared-loss sums at ``weights`` from the batch's cross products."""
        return cls(
            cross_products.n,
            cross_products.squared_error(weights),
            cross_products.gradient(weights),
        )


class StepRecord(NamedTuple):
    """Metrics for one iteration, recorded before the weight update. Iterations are 1-based."""

    iteration: int
    batch_no: int
    batch_rows: int
    loss: float
    penalty: float
    objective: float


@dataclass
class Descent:
    """Hyperparameters and state of one gradient descent run. Full-batch unless ``batching`` is set.

    Minimises the mean loss plus the penalty, with each weight's penalty scaled by
    ``penalty_weights``. Stops early when the norm of the gradient, summed over the batch, falls
    below ``tolerance``.
    """

    weights: np.ndarray
    step_size: float
    max_steps: int
    loss: str = "MSE"
    penalty: str = "none"
    penalty_weights: float | np.ndarray = 1.0
    batching: BatchConfig | None = None
    tolerance: float = 0.0
    step: int = 0
    converged: bool = False
    history: list[StepRecord] = field(default_factory=list)

    @property
    def diverged(self) -> bool:
        """Whether a weight has stopped being finite."""
        return not np.isfinite(self.weights).all()

    @property
    def finished(self) -> bool:
        """Whether the run has reached ``max_steps``, converged or diverged."""
        return self.step >= self.max_steps or self.converged or self.diverged

    def batch_no(self, step: int, num_rows: int) -> int:
        """Return the index of the batch used at ``step`` for a table of ``num_rows`` rows."""
        return step % self.batching.batch_count(num_rows) if self.batching else 0

    def direction(self, weights: np.ndarray, batch_sums: BatchSums) -> np.ndarray:
        """Return the gradient of the penalised mean loss, given the batch sums at ``weights``."""
        penalty_gradient = PENALTIES[self.penalty].slope(weights)
        return (
            batch_sums.gradient / batch_sums.rows
            + self.penalty_weights * penalty_gradient
        )

    def advance(self, batch_no: int, batch_sums: BatchSums) -> None:
        """Run one iteration, given the batch sums at the current weights."""
        penalty_terms = PENALTIES[self.penalty].value(self.weights)
        loss = batch_sums.loss / batch_sums.rows
        penalty = float(np.sum(self.penalty_weights * penalty_terms))
        self.history.append(
            StepRecord(
                self.step + 1, batch_no, batch_sums.rows, loss, penalty, loss + penalty
            )
        )
        gradient = self.direction(self.weights, batch_sums)
        if batch_sums.rows * np.linalg.norm(gradient) < self.tolerance:
            self.converged = True
        else:
            self.weights = self.weights - self.step_size * gradient
            self.step += 1
