"""Detect duplicates that full-row deduplication misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.cleaning import read_item
from orderlake.functions.derived import matching_condition_names
from orderlake.operators.skew import salted_join
from orderlake.scratch import materialize


def find_conflicting_versions(records: DataFrame, business_key: str) -> DataFrame:
    """Return business keys with multiple versions, and the fields that differ between them.

    ``records`` must already be distinct.
    """

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    fields = sorted(set(records.columns) - {business_key})
    conflicts = matching_condition_names({name: has_conflict(name) for name in fields})
    return (
        records.filter(F.col(business_key).isNotNull())
        .groupBy(F.col(business_key).alias("business_id"))
        .agg(
            F.count("*").alias("versions"),
            F.array_join(conflicts, ",").alias("differing_fields"),
        )
        .filter(F.col("versions") > 1)
    )


def find_duplicate_orders(current_orders: DataFrame) -> DataFrame:
    """Return orders that match an earlier stored order on customer, date, total and items.

    Item ordering is ignored.
    """
    match_cols = ["customer_id", "order_date", "total_amount"]
    content = F.struct(
        *match_cols, F.sort_array(F.transform("items", read_item)).alias("items")
    )
    candidates = current_orders.dropna(subset=match_cols).filter(F.size("items") > 0)
    # Use a cryptographic digest instead of the item list to reduce the size of both shuffles.
    digest = F.unhex(F.sha2(F.to_json(content), 256)).alias("digest")
    orders = materialize(candidates.select("order_id", "oid", *match_cols, digest))
    originals = (
        orders.groupBy("digest")
        .agg(
            F.min_by("order_id", "oid").alias("original_order_id"),
            F.count("*").alias("alike"),
        )
        .filter(F.col("alike") > 1)
    )
    return (
        salted_join(orders, originals, ["digest"], spread_by=["oid"])
        .filter(F.col("order_id") != F.col("original_order_id"))
        .select("order_id", "original_order_id", *match_cols)
    )
