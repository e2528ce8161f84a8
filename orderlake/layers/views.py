"""Base views for reports and models, derived directly from bronze documents.

Each reads only the columns it needs. Most skip ``items``, the largest column of an order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.layers import silver
from orderlake.operators.skew import find_hot_keys, salted_join
from orderlake.operators.versions import last_per_key
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.documents import with_oid


def distinct_orders(order_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate orders, keeping one row for each distinct version of an ``order_id``."""
    return silver.clean_order_fields(order_docs).select(*ORDER_FIELDS, *keep).distinct()


def current_orders(order_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest document per ``order_id``, with its ``oid`` and a ``document_count``."""
    cleaned = silver.clean_order_fields(with_oid(order_docs)).filter(
        F.col("order_id").isNotNull()
    )
    versions = cleaned.select(*ORDER_FIELDS, "oid", *keep)
    return last_per_key(versions, "order_id", ["oid"], document_count=F.count("*"))


def current_customers(customer_docs: DataFrame, *fields: str) -> DataFrame:
    """Select the given fields, such as ``address.state``, from each customer's latest document."""
    valid_customers = with_oid(customer_docs).filter(F.col("customer_id").isNotNull())
    versions = valid_customers.select("customer_id", "oid", *fields)
    return last_per_key(versions, "customer_id", ["oid"]).drop("oid")


def with_customer_state(order_docs: DataFrame, customer_docs: DataFrame) -> DataFrame:
    """Add the customer's current ``state`` to order documents, or null if unmatched."""
    return _join_customer_attributes(
        order_docs, current_customers(customer_docs, "address.state")
    )


def lines_with_state(order_docs: DataFrame, customer_docs: DataFrame) -> DataFrame:
    """Return deduplicated order lines with the customer's current ``state``."""
    return salted_join(
        silver.order_lines(order_docs),
        current_customers(customer_docs, "address.state"),
        ["customer_id"],
        "left",
        hot=find_hot_keys(order_docs, ["customer_id"]),
    )


def with_customer_region(
    order_docs: DataFrame, customer_docs: DataFrame, state_regions: DataFrame
) -> DataFrame:
    """Add the customer's current sales ``region`` to order documents, or null if unmatched."""
    return _join_customer_attributes(
        order_docs, customer_regions(customer_docs, state_regions)
    )


def customer_regions(customer_docs: DataFrame, state_regions: DataFrame) -> DataFrame:
    """Return the sales ``region`` per ``customer_id``, or null outside the sales territories."""
    customer_states = current_customers(customer_docs, "address.state")
    return silver.with_region(customer_states, state_regions).drop("state")


def _join_customer_attributes(
    order_docs: DataFrame, customer_attributes: DataFrame
) -> DataFrame:
    return salted_join(
        order_docs, customer_attributes, ["customer_id"], "left", spread_by=["_id"]
    )
