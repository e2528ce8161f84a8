"""Business definitions that several tables share, as expressions over cleaned columns."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status values from the source system. Comparisons are case- and whitespace-sensitive.
SHIPPED = "Shipped"
CANCELLED = "Cancelled"
FULFILLED_STATUSES = ("Shipped", "Completed")
BACKLOG_STATUSES = ("Pending", "Processing")


def has_status(statuses: Sequence[str]) -> Column:
    """Return whether ``status`` is in ``statuses``; a null status returns false, not null."""
    return F.coalesce(F.col("status").isin(*statuses), F.lit(False))


def full_name() -> Column:
    """Concatenate first and last name with a space, skipping nulls."""
    return F.concat_ws(" ", "first_name", "last_name")


def days_to_ship() -> Column:
    """Return days from order to shipment; null if either date is null, negative if reversed."""
    return F.datediff("shipping_date", "order_date")


def days_until(as_of: date | None, start_date: Column | str) -> Column:
    """Return the days from ``start_date`` to ``as_of``, or to today if ``as_of`` is None."""
    return F.datediff(F.lit(as_of) if as_of else F.current_date(), start_date)


def line_revenue() -> Column:
    """Return an order line's revenue: quantity times unit price."""
    return F.col("quantity") * F.col("unit_price")


def order_month() -> Column:
    """Truncate ``order_date`` to the first day of the month."""
    return F.trunc("order_date", "month").alias("order_month")


def order_year() -> Column:
    """Return the calendar year of ``order_date``."""
    return F.year("order_date").alias("year")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
