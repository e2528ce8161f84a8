"""Document validation rules and the job that quarantines invalid documents."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.cleaning import read_date
from orderlake.functions.derived import (
    FULFILLED_STATUSES,
    days_until,
    has_status,
    matching_condition_names,
)
from orderlake.plans.lake import Lake

_EMAIL_PATTERN = r"\A[^@ ]+@[^@ ]+\z"
_ZIP_PATTERN = r"\A[0-9]{5}(-[0-9]{4})?\z"


def build_order_rules() -> dict[str, Column]:
    """Map each order rule's name to its violation condition."""
    order_date = read_date("order_date")
    shipping_date = read_date("shipping_date")
    return {
        "missing_order_id": _is_blank("order_id"),
        "missing_customer_id": _is_blank("customer_id"),
        "missing_status": _is_blank("status"),
        "bad_order_date": order_date.isNull(),
        "bad_shipping_date": F.col("shipping_date").isNotNull()
        & shipping_date.isNull(),
        "shipped_before_ordered": shipping_date < order_date,
        "fulfilled_without_date": has_status(FULFILLED_STATUSES)
        & F.col("shipping_date").isNull(),
        "no_items": F.col("items").isNull() | (F.size("items") == 0),
        "bad_item": F.exists("items", _is_invalid_item),
        "bad_total": _is_invalid_amount(F.col("total_amount")),
    }


def build_customer_rules(
    is_known_state: Column, as_of: date | None = None
) -> dict[str, Column]:
    """Map each customer rule's name to its violation condition."""
    has_address = F.col("address").isNotNull()
    registration_date = read_date("registration_date")
    return {
        "missing_customer_id": _is_blank("customer_id"),
        "missing_name": _is_blank("first_name") & _is_blank("last_name"),
        "bad_email": _fails(F.col("email").rlike(_EMAIL_PATTERN)),
        "missing_address": ~has_address,
        "unknown_state": has_address & ~is_known_state,
        "bad_zip": has_address & _fails(F.col("address.zip").rlike(_ZIP_PATTERN)),
        "bad_registration_date": registration_date.isNull(),
        "future_registration": days_until(as_of, registration_date) < 0,
    }


def check_orders(order_docs: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the rules each order document violates."""
    return _with_broken_rules(order_docs, build_order_rules())


def check_customers(
    customer_docs: DataFrame, state_regions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add a ``broken_rules`` column listing the rules each customer document violates."""
    known_states = state_regions.select(F.col("state").alias("_known_state"))
    joined_df = customer_docs.join(
        known_states, F.col("address.state") == F.col("_known_state"), "left"
    )
    rules = build_customer_rules(F.col("_known_state").isNotNull(), as_of)
    return _with_broken_rules(joined_df, rules).drop("_known_state")


def quarantine(
    lake: Lake, checked_df: DataFrame, valid_table: str, invalid_table: str
) -> DataFrame:
    """Write each document to either ``valid_table`` or ``invalid_table`` and return the latter."""
    is_valid = F.size("broken_rules") == 0
    valid_df = checked_df.filter(is_valid).drop("broken_rules")
    invalid_df = checked_df.filter(~is_valid)
    return lake.write_all(**{valid_table: valid_df, invalid_table: invalid_df})[
        invalid_table
    ]


def explode_violations(checked_df: DataFrame, business_key: str) -> DataFrame:
    """Return one row per document and violated rule."""
    return checked_df.select(
        "_id.oid", business_key, F.explode("broken_rules").alias("rule_name")
    )


def _with_broken_rules(documents: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    return documents.withColumn("broken_rules", matching_condition_names(rules))


def _fails(condition: Column) -> Column:
    """Return true where the condition is false or null, so missing values fail the check."""
    return ~F.coalesce(condition, F.lit(False))


def _is_blank(col_name: str) -> Column:
    return _fails(F.col(col_name) != "")


def _is_invalid_amount(amount: Column) -> Column:
    # Spark sorts NaN above infinity, so the upper bound excludes both.
    return _fails((amount >= 0) & (amount < float("inf")))


def _is_invalid_item(item: Column) -> Column:
    is_invalid_quantity = _fails(item["quantity"] >= 1)
    return (
        item["product_id"].isNull()
        | is_invalid_quantity
        | _is_invalid_amount(item["unit_price"])
    )
