"""Reconciliation checks across order totals, layers and copies of the data."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.aggregates import money_sum, zero_if_null
from orderlake.functions.cleaning import read_date, read_item, read_money
from orderlake.functions.derived import matching_condition_names, order_month
from orderlake.layers import silver
from orderlake.operators.projection import with_computed_columns
from orderlake.operators.skew import salted_join
from orderlake.schemas import MONEY_TOTAL, ORDER_DOCUMENT, ORDER_FIELDS, get_body_schema
from orderlake.scratch import materialize
from orderlake.sources import exports


def find_mismatched_totals(
    order_docs: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return documents whose charged total and item sum differ by more than ``tolerance``."""
    line_total = F.aggregate(
        F.transform("items", read_item),
        F.lit(0).cast(MONEY_TOTAL),
        lambda total, item: total + item["quantity"] * item["unit_price"],
    )
    totals_df = with_computed_columns(
        order_docs.filter(F.size("items") > 0), line_total=line_total
    )
    charged_total = read_money("total_amount")
    return totals_df.select(
        "_id.oid",
        "order_id",
        F.size("items").alias("line_count"),
        charged_total.alias("total_amount"),
        "line_total",
        (charged_total - F.col("line_total")).alias("difference"),
    ).filter(F.abs("difference") > tolerance)


def reconcile_layer_totals(order_docs: DataFrame, customers: DataFrame) -> DataFrame:
    """Return monthly counts and amounts for documents, orders, unmatched orders and detail rows.

    Avoids a row-level join to the silver ``customers``: each customer's detail row count is
    their order count multiplied by their number of customer records.
    """
    orders = silver.clean_order_fields(order_docs).groupBy(*ORDER_FIELDS).count()
    customer_totals = orders.groupBy("customer_id", order_month()).agg(
        F.sum("count").alias("documents"),
        money_sum(F.col("count") * F.col("total_amount")).alias("document_amount"),
        F.count("*").alias("orders"),
        money_sum().alias("amount"),
    )
    record_counts = customers.groupBy("customer_id").agg(F.count("*").alias("records"))
    match_count = zero_if_null("records")
    unmatched_flag = (match_count == 0).cast("int")
    return (
        customer_totals.join(record_counts, "customer_id", "left")
        .groupBy("order_month")
        .agg(
            F.sum("documents").alias("documents"),
            money_sum("document_amount").alias("document_amount"),
            F.sum("orders").alias("order_count"),
            money_sum("amount").alias("order_amount"),
            F.sum(unmatched_flag * F.col("orders")).alias("unmatched_orders"),
            money_sum(unmatched_flag * F.col("amount")).alias("unmatched_amount"),
            F.sum(match_count * F.col("orders")).alias("detail_rows"),
            money_sum(match_count * F.col("amount")).alias("detail_amount"),
        )
    )


def find_export_differences(
    export_lines: DataFrame, order_docs: DataFrame
) -> DataFrame:
    """Return exported orders that are ``missing`` from the collection or whose copy ``differs``."""
    fields = get_body_schema(ORDER_DOCUMENT).names
    classified_df = exports.classify_lines(export_lines, ORDER_DOCUMENT)
    accepted_df = classified_df.filter(F.col("outcome") == exports.OK)
    export_df = materialize(
        accepted_df.select("line_id", "oid", F.struct(*fields).alias("exported"))
    )
    collection_df = order_docs.select("_id.oid", F.struct(*fields).alias("landed"))

    def field_differs(name: str) -> Column:
        read_field = read_date if name in silver.ORDER_DATES else F.col
        return ~read_field(f"exported.{name}").eqNullSafe(read_field(f"landed.{name}"))

    differing_fields = matching_condition_names(
        {name: field_differs(name) for name in fields}
    )
    is_matched = F.col("landed").isNotNull()
    comparison_df = salted_join(
        export_df, collection_df, ["oid"], "left", spread_by=["line_id"]
    ).select(
        "line_id",
        "oid",
        F.when(is_matched, "differs").otherwise("missing").alias("outcome"),
        F.when(is_matched, F.array_join(differing_fields, ",")).alias(
            "differing_fields"
        ),
    )
    return comparison_df.filter(~F.col("differing_fields").eqNullSafe(""))


def find_unmatched_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer ids found in only one of the inputs, which an inner join would drop."""
    order_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"), money_sum().alias("total_sales")
    )
    known_ids = (
        customers.select("customer_id", F.lit(True).alias("is_known"))
        .dropna()
        .distinct()
    )
    is_unknown = F.col("is_known").isNull()
    return (
        order_totals.join(known_ids, "customer_id", "full")
        .filter(is_unknown | F.col("order_count").isNull())
        .select(
            "customer_id",
            F.when(is_unknown, "unknown_customer")
            .otherwise("no_orders")
            .alias("problem"),
            "order_count",
            "total_sales",
        )
        .fillna(0)
    )
