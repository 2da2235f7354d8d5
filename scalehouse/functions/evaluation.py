"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator to block predicate pushdown.

    Otherwise the optimizer inlines the expression at every reference to the column in a downstream filter.
    """
    return explode(array(expr))
