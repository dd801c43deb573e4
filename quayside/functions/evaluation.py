"""Helpers for controlling where Spark evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` in a single-row generator so it is evaluated once. Use directly in `select` or `withColumn`.

    The optimizer inlines a plain expression into every filter and projection that references it, but a
    generator acts as an optimization barrier. Code generation still applies.
    """
    return explode(array(expr))
