"""Fixed-step gradient descent for linear models, using the full table or cyclic mini-batches.

Each step depends on the previous one, so a naive implementation runs one Spark job per step. Two
optimizations produce the same steps in far fewer jobs, shared across fits on the same table:

* Squared loss needs only each batch's cross products, which are computed in a single pass.
* For absolute loss, each pass speculatively evaluates many future steps at predicted weights. The
  resulting gradients refine the predictions, and a step is committed once its prediction matches
  the actual weights. The gradient changes only when a residual changes sign, so a few passes commit
  hundreds of steps. This is Picard iteration; every pass commits at least one step, so it always
  terminates.

When a single batch saturates the cluster and is used only a few times, speculation would read more
data. In that case, or when speculation fails to converge, the rows are partitioned by batch and
each step reads only its own batch. Training rows are never collected to the driver.
"""

from tallyfit.operators.descent.solver import descend, descend_on_totals
from tallyfit.operators.descent.state import Descent, StepRecord

__all__ = ["Descent", "StepRecord", "descend", "descend_on_totals"]
