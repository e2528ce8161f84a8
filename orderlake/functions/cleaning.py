"""Parsing and cleaning of free-text dates and floating-point numbers in source documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import MONEY


def as_column(value: Column | str) -> Column:
    """Return a ``Column`` given either a column or its name."""
    return F.col(value) if isinstance(value, str) else value


def read_date(text: Column | str) -> Column:
    """Parse ``yyyy``, ``yyyy-M`` or ``yyyy-M-d``, ignoring padding and any time of day.

    Other formats and invalid dates return null. So do years outside 1 to 9999: Spark would parse a
    misplaced postcode as a year, extending every calendar report over millions of days.
    """
    parsed_date = as_column(text).try_cast("date")
    return F.when(parsed_date.between("0001-01-01", "9999-12-31"), parsed_date)


def to_cents(amount: Column | str) -> Column:
    """Round an amount to cents, half away from zero; null if NaN, infinite or too large."""
    return as_column(amount).try_cast(MONEY)


def read_money(amount: Column | str) -> Column:
    """Round an amount to cents, defaulting to 0 if it is missing or invalid."""
    return F.coalesce(to_cents(amount), F.lit(0).cast(MONEY))


def read_item(item: Column) -> Column:
    """Clean the numeric fields of one element of an order's ``items``."""
    return F.struct(
        item["product_id"].alias("product_id"),
        F.coalesce(item["quantity"], F.lit(0)).alias("quantity"),
        read_money(item["unit_price"]).alias("unit_price"),
    )
