"""Attach table-level aggregates to detail rows.

The aggregates are scalar subqueries: Spark evaluates each once and sends the single-row result to
every task, avoiding a join or an unpartitioned window.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_grand_total(df: DataFrame, agg_expr: Column, output_col: str) -> DataFrame:
    """Evaluate ``agg_expr`` over the whole DataFrame and add the result to every row."""
    return df.withColumn(output_col, df.agg(agg_expr).scalar())


def attach_kpis(kpis: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Prepend the columns of the single-row ``kpis`` to every row of ``breakdown``."""
    kpi_struct = kpis.select(F.struct("*")).scalar()
    return breakdown.withColumn("_kpis", kpi_struct).select(
        "_kpis.*", *breakdown.columns
    )


def attach_kpis_outer(kpis: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Like :func:`attach_kpis`, but return one null-padded row if ``breakdown`` is empty."""
    padding = (
        breakdown.sparkSession.range(1, numPartitions=1)
        .filter(~breakdown.exists())
        .select()
    )
    return attach_kpis(kpis, breakdown.unionByName(padding, allowMissingColumns=True))


def combine_kpis(*kpi_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    return reduce(attach_kpis, kpi_dfs)
