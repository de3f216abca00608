"""General helpers for building expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` to block predicate pushdown through a ``select`` or ``withColumn``.

    Catalyst pushes a filter below a projection by inlining the projected expression, which repeats
    an expensive parse for every reference. A filter on a generator's output is not pushed down.
    """
    return explode(array(expr))
