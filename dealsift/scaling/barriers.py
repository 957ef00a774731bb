"""Optimizer and codegen barriers that keep long chains of expensive column expressions fast.

Each barrier works by exploding an array of at most one element.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, but prevent predicate pushdown.

    The optimizer pushes a regular filter towards the scan and inlines the expressions of the columns it
    references. For columns parsed from text, this means parsing every row two or more times.
    """
    return rows.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def method_break(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, forcing downstream expressions into a separate generated method.

    Whole-stage codegen fuses adjacent projections into one Java method, and the JVM does not JIT-compile methods
    over 8,000 bytes. A few dozen regex patterns reach that limit and then run several times slower.
    """
    return filter_without_pushdown(rows, lit(True))
