"""Verify that queries with a reference SQL statement return the same result as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from orderlake import catalog
from tests.building import LARGE_DATA_SETTINGS, settings
from tests.comparing import assert_matches_sql

QUERIES = catalog.queries()

SAMPLE_DATA_QUERIES = (
    "full_refresh",
    "full_refresh_literal",
    "customer_order_sequence",
    "order_status_transitions",
    "order_value_outliers",
    "product_pair_affinity",
)
EMPTY_INPUT_QUERIES = (
    "full_refresh",
    "gold_sales_metrics",
    "gold_sales_metrics_literal",
    "gold_orders_analytics_literal",
    "profile_silver_orders",
    "daily_sales_rolling",
    "product_abc_classes",
    "restate_monthly_sales",
    "stream_silver_orders",
)
CASES = [
    *((name, "awkward") for name in catalog.list_queries_with_sql()),
    *((name, "sample") for name in SAMPLE_DATA_QUERIES),
    *((name, "empty") for name in EMPTY_INPUT_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, awkward_shop, small_shop, empty_shop
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since planning dominates small query runtimes."""
    dataset_paths = {"awkward": awkward_shop, "sample": small_shop, "empty": empty_shop}

    def compare_with_sql(name: str, dataset: str) -> None:
        session = spark.newSession()
        with settings(session, LARGE_DATA_SETTINGS if dataset == "awkward" else {}):
            assert_matches_sql(
                QUERIES[name](session, dataset_paths[dataset]),
                dataset_paths[dataset],
                name,
            )

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in selected]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_every_reference_sql_statement_has_a_documented_query():
    assert set(catalog.list_queries_with_sql()) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
