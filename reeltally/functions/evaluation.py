"""Helpers that control how often an expression is evaluated."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_optimizer_barrier(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once. Select the result as a top-level column.

    The optimizer inlines a plain expression into every filter that references it, but does not inline a generator.
    """
    return explode(array(expression))
