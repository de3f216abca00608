"""Loss functions for residuals and regularisation penalties for weights, keyed by name."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class CostFunction(NamedTuple):
    """An elementwise cost function and its derivative. The subgradient of ``abs`` at 0 is set to 0."""

    value: Callable[[np.ndarray], np.ndarray]
    slope: Callable[[np.ndarray], np.ndarray]


_ZERO_COST = CostFunction(np.zeros_like, np.zeros_like)
_ABSOLUTE_COST = CostFunction(np.abs, np.sign)
_SQUARED_COST = CostFunction(np.square, lambda values: 2.0 * values)

LOSSES = {"MSE": _SQUARED_COST, "MAE": _ABSOLUTE_COST}
PENALTIES = {"none": _ZERO_COST, "l1": _ABSOLUTE_COST, "l2": _SQUARED_COST}
