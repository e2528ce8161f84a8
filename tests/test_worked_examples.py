"""Test silver and gold against hand-computed results. All customer data is fictional."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.layers import gold, kpis, silver
from orderlake.layers.mode import Mode
from tests.building import customer, frame, order, stored
from tests.comparing import assert_rows


@pytest.fixture(scope="module")
def one_order(spark):
    items = [("P001", 2, 50.0), ("P002", 3, 50.25)]
    document = order(
        "O1001", "C123", items, "2023-08-15", "2023-08-20", "Shipped", 250.75
    )
    return frame(spark, "order_docs", stored(document))


@pytest.fixture(scope="module")
def edge_orders(spark):
    items = [("P1", 2, 10.0), ("P2", 1, 5.5)]
    duplicate_order = order(
        "O1", "C1", items, "2023-01-10", "2023-01-13", "Shipped", 25.5
    )
    documents = stored(
        duplicate_order,
        duplicate_order,
        order(
            "O2", "C2", [("P1", 1, 10.0)], "2023-02-01", "2023-02-11", "Completed", 10.0
        ),
        order("O3", "C1", [("P3", 4, 2.25)] * 2, "2023-02-20", None, "Pending", 18.0),
        order("O4", "C2", [], "2024-01-05", None, "Cancelled", 7.0),
        order("O5", "C9", [("P2", None, 5.5)], "n/a", "2024-03-02", "shipped", None),
        order(
            "O6", "C3", [("P1", 3, 10.0)], "2024-03-10", "2024-03-09", "Shipped", 30.0
        ),
        order("O7", "C3", None, "2024-03-15", None, None, 1.0),
    )
    return frame(spark, "order_docs", documents)


@pytest.fixture(scope="module")
def edge_customers(spark):
    documents = stored(
        customer("C1"),
        customer("C1"),
        customer(
            "C2", "Bo", None, None, None, ("2 Ash St", "Austin", "TX", "73301"), "2021"
        ),
        customer("C3", None, None, address=None, registration_date="unknown"),
        customer("C4", "Di", "Wu", registration_date="2022-01-01"),
    )
    return silver.silver_customers(frame(spark, "customer_docs", documents))


@pytest.mark.parametrize("mode", list(Mode))
def test_customer_orders_joins_customer_to_every_order_line(spark, one_order, mode):
    contact = ("jane.smith@example.com", "555-1234")
    address = ("123 Elm Street", "Springfield", "IL", "62704")
    documents = stored(
        customer("C123", "Jane", "Smith", *contact, address, "2020-05-10")
    )
    customers = silver.silver_customers(frame(spark, "customer_docs", documents))
    shared_values = (
        *(date(2023, 8, 15), date(2023, 8, 20), "Shipped", Decimal("250.75"), 5),
        *(
            contact[0],
            "Jane",
            "Smith",
            contact[1],
            *address,
            date(2020, 5, 10),
            "Jane Smith",
        ),
    )
    assert_rows(
        silver.customer_orders(silver.silver_orders(one_order, mode), customers),
        [
            ("C123", "O1001", "P001", 2, Decimal("50.00"), *shared_values),
            ("C123", "O1001", "P002", 3, Decimal("50.25"), *shared_values),
        ],
    )


def test_literal_mode_overcounts_single_order(one_order):
    lines = silver.silver_orders(one_order, Mode.LITERAL)
    doubled_total = Decimal("501.50")
    assert_rows(
        gold.orders_analytics(lines, Mode.LITERAL),
        [(doubled_total, 5, 501.5, 5, 1, 10, 5, "Shipped", 2)],
    )
    overall_metrics = (Decimal("1003.00"), 1, 1003.0, 5, 10.0, 100.0, 5.0)
    assert_rows(
        gold.sales_metrics(lines, lines, Mode.LITERAL),
        [
            (*overall_metrics, "P001", doubled_total),
            (*overall_metrics, "P002", doubled_total),
        ],
    )


def test_documented_mode_counts_single_order_once(one_order):
    lines = silver.silver_orders(one_order)
    overall_metrics = (Decimal("250.75"), 1, 250.75, 5, 5.0, 100.0, 5.0)
    assert_rows(
        gold.sales_metrics(kpis.order_rollup(lines), lines),
        [
            (*overall_metrics, "P001", Decimal("100.00")),
            (*overall_metrics, "P002", Decimal("150.75")),
        ],
    )


def test_literal_mode_on_edge_cases(edge_orders):
    lines = silver.silver_orders(edge_orders, Mode.LITERAL)
    overall_metrics = (Decimal("109.00"), 11, 21.8, 2.2, 5, 108, 3.75)
    status_counts = {"Shipped": 3, "Completed": 1, "Pending": 1, "shipped": 1}
    analytics = gold.orders_analytics(lines, Mode.LITERAL)
    assert_rows(
        analytics, [(*overall_metrics, *entry) for entry in status_counts.items()]
    )

    overall_metrics = (Decimal("654.00"), 5, 130.8, 11, 21.6, 400 / 6, 5 / 3)
    revenue = {
        "P1": Decimal("327.00"),
        "P2": Decimal("218.00"),
        "P3": Decimal("109.00"),
    }
    metrics = gold.sales_metrics(lines, lines, Mode.LITERAL)
    assert_rows(metrics, [(*overall_metrics, *entry) for entry in revenue.items()])


def test_documented_mode_on_edge_cases(edge_orders, edge_customers):
    lines = silver.silver_orders(edge_orders)
    orders = kpis.order_rollup(lines)
    overall_metrics = (Decimal("91.50"), 7, 91.5 / 7, 11, 11 / 7, 300 / 7, 1.0)
    revenue = {"P1": Decimal("60.00"), "P2": Decimal("5.50"), "P3": Decimal("9.00")}
    metrics = gold.sales_metrics(orders, lines)
    assert_rows(metrics, [(*overall_metrics, *entry) for entry in revenue.items()])
    assert_rows(
        gold.sales_trend_yearly(orders),
        [
            (2023, Decimal("53.50"), 3),
            (2024, Decimal("38.00"), 3),
            (None, Decimal("0.00"), 1),
        ],
    )
    regional_sales = gold.regional_sales(gold.order_details(orders, edge_customers))
    assert_rows(
        regional_sales.select("region", "total_sales", "total_orders"),
        [
            ("MA", Decimal("43.50"), 2),
            ("TX", Decimal("17.00"), 2),
            (None, Decimal("31.00"), 2),
        ],
    )


def test_customer_kpis(edge_customers):
    assert_rows(
        gold.customer_kpis(edge_customers, date(2025, 1, 1)),
        [(4, 4384 / 3, date(2020, 1, 1), date(2022, 1, 1))],
    )


def test_tenure_end_date_defaults_to_current_date(edge_customers):
    expected_tenure = 4384 / 3 + (date.today() - date(2025, 1, 1)).days
    tenure = gold.customer_kpis(edge_customers).first().average_tenure
    assert tenure == pytest.approx(expected_tenure, abs=1.01)


def test_sales_metrics_returns_one_row_when_orders_have_no_products(spark):
    lines = silver.silver_orders(frame(spark, "order_docs", stored(order(items=[]))))
    assert_rows(
        gold.sales_metrics(kpis.order_rollup(lines), lines),
        [(Decimal("10.00"), 1, 10.0, 0, 0.0, 0.0, None, None, None)],
    )


def test_literal_mode_item_total_is_exact_beyond_64_bits(spark):
    documents = frame(spark, "order_docs", stored(*(order(f"O{i}") for i in range(3))))
    lines = silver.silver_orders(documents, Mode.LITERAL).withColumn(
        "item_count", F.lit(2**62 + 1)
    )
    totals = gold.orders_analytics(lines, Mode.LITERAL).select("total_items_all_orders")
    assert_rows(totals, [(3 * (2**62 + 1),)])
