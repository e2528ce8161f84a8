"""Aggregate expressions whose result types match the published table schemas."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.cleaning import as_column
from orderlake.schemas import MONEY_TOTAL


def money_sum(amount: Column | str = "total_amount") -> Column:
    """Return the exact sum of an amount, or null if there are no rows."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_mean(amount: Column | str = "total_amount") -> Column:
    """Compute the mean of an amount from its exact sum; ``avg`` would keep only six decimals."""
    return safe_divide(F.sum(amount), F.count(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def zero_if_null(value: Column | str) -> Column:
    """Replace a null count or sum with 0."""
    return F.coalesce(value, F.lit(0))
