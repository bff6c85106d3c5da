"""Helpers that control when column expressions are evaluated."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression to block predicate pushdown without changing its value.

    The optimiser pushes a filter below a projection by inlining the expression, which would
    parse a message once per predicate. It never inlines nondeterministic expressions such as
    ``spark_partition_id``.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
