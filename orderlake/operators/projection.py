"""Projections that avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(frame: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each new column is evaluated exactly once per row.

    Catalyst inlines a column's expression into every filter that references it, which can mean
    parsing the same JSON repeatedly. A generator acts as an optimization barrier to prevent this.
    """
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return frame.select("*", F.inline(F.array(struct_col)))
