"""Test on synthetic data that gold counts distinct orders exactly without a shuffle per table."""

from orderlake.layers import silver
from orderlake.operators.skew import HOT_ROWS_SETTING
from orderlake.plans.lake import Lake
from orderlake.plans.refresh import publish_gold
from tests.building import LARGE_DATA_SETTINGS, customer, frame, order, settings, stored
from tests.comparing import assert_rows
from tests.measuring import measure_shuffle


def test_gold_tables_share_duplicate_order_id_detection(spark):
    num_orders, lake = 5_000, Lake.scratch(spark)
    order_docs = stored(
        *(order(f"O{n}") for n in range(num_orders)),
        order("O0", status="Shipped"),
        order("O1", "C2", order_date="2023-05-01"),
        order("only version", "C2"),
        order(None),
    )
    customer_docs = stored(
        customer("C1"), customer("C2", phone="1"), customer("C2", phone="2")
    )
    order_lines, customers = lake.write_all(
        silver_orders=silver.silver_orders(frame(spark, "order_docs", order_docs)),
        silver_customers=silver.silver_customers(
            frame(spark, "customer_docs", customer_docs)
        ),
    ).values()
    with settings(
        spark, LARGE_DATA_SETTINGS | {HOT_ROWS_SETTING: str(10 * num_orders)}
    ):
        shuffle_metrics = measure_shuffle(
            spark, lambda: publish_gold(lake, order_lines, customers)
        )

    def read_counts(table_name: str, *keys: str):
        return lake.read(table_name).select(*keys, "total_orders").distinct()

    for table_name in (
        "gold_orders_analytics",
        "gold_sales_metrics",
        "gold_regional_sales",
    ):
        assert_rows(read_counts(table_name), [(num_orders + 1,)])
    assert_rows(
        read_counts("sales_by_customer", "customer_id"), [("C1", num_orders), ("C2", 2)]
    )
    assert_rows(
        read_counts("sales_trend_monthly", "month"), [(1, num_orders + 1), (5, 1)]
    )
    assert_rows(
        read_counts("sales_trend_yearly", "year"), [(2024, num_orders + 1), (2023, 1)]
    )
    # Five shuffles: rollup, join, clustering, and one duplicate check each on orders and details.
    assert shuffle_metrics.rows < 5.5 * num_orders
