"""Test that sketches meet their error bounds and basket mining is exact regardless of tiling."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.analytics import baskets, queries, sketches
from tests.building import frame, order, stored
from tests.comparing import assert_rows, run_sql


def run_exact_query(data_dir: str, sql: str) -> list[tuple]:
    rows = run_sql(data_dir, catalog.with_shared_definitions(sql)).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(params=["awkward_shop", "medium_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customers(spark, shop):
    active_customers = defaultdict(set)
    orders = run_exact_query(
        shop, "SELECT state, order_date, customer_id FROM placed_orders"
    )
    for state, order_date, customer_id in orders:
        if order_date and customer_id is not None:
            for period in (f"{order_date:%Y-%m}", f"{order_date:%Y}", "all"):
                active_customers[state, period].add(customer_id)
    estimates = queries.approx_active_customers(spark, shop).collect()
    assert {(state, period) for state, period, _ in estimates} == set(active_customers)
    for state, period, estimate in estimates:
        assert estimate == pytest.approx(len(active_customers[state, period]), rel=0.03)


def test_order_value_quantiles(spark, shop):
    sql = "SELECT state, list_sort(list(total_amount)) FROM placed_orders GROUP BY 1"
    amounts_by_state = dict(run_exact_query(shop, sql))
    for state, count, *estimates in queries.approx_order_value_quantiles(
        spark, shop
    ).collect():
        amounts = amounts_by_state.pop(state)
        tolerance = 0.001 * count + 1
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            first = bisect_left(amounts, estimate) + 1
            last = bisect_right(amounts, estimate)
            assert (
                first <= last
                and first - tolerance <= quantile * count <= last + tolerance
            )
    assert not amounts_by_state


def assert_best_sellers(actual_df, counts: Counter) -> None:
    totals = Counter()
    for (year, _), count in counts.items():
        totals[year] += count
    rows_by_key = {(row.year, row.product_id): row for row in actual_df.collect()}
    assert {key for key in counts if counts[key] >= 0.005 * totals[key[0]]} <= set(
        rows_by_key
    )
    for key, row in rows_by_key.items():
        assert (
            row.year_items == totals[row.year] and counts[key] >= 0.004 * row.year_items
        )
        assert abs(row.estimated_items - counts[key]) <= 0.001 * row.year_items


def test_best_sellers(spark, shop):
    items = run_exact_query(shop, "SELECT year(order_date), Product_id FROM all_lines")
    counts = Counter(item for item in items if None not in item)
    assert_best_sellers(queries.approx_best_sellers(spark, shop), counts)


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product = F.when(F.col("id") % 200 == 0, "often").otherwise(
        F.col("id").cast("string")
    )
    documents = spark.range(100_000).select(
        F.lit("2024").alias("order_date"),
        F.array(F.struct(product.alias("product_id"))).alias("items"),
    )
    counts = Counter(
        (2024, "often" if n % 200 == 0 else str(n)) for n in range(100_000)
    )
    assert_best_sellers(sketches.best_sellers(documents), counts)


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(3, 4), (3, 18), (1, 4)])
def test_pair_counts_are_exact_with_deferred_and_tiled_baskets(
    spark, min_baskets, tile_size
):
    rng = Random(4)
    products = [f"P{i}" for i in range(24)]
    contents = [rng.sample(products, size) for size in [24, 20, 15, 9, *[1, 2, 3] * 15]]
    order_items = [[(name, 1, 1.0) for name in names] for names in contents]
    documents = stored(
        *(order(f"O{i}", items=items) for i, items in enumerate(order_items))
    )
    pair_counts = Counter(
        pair for names in contents for pair in combinations(sorted(names), 2)
    )
    order_baskets = baskets.Baskets.of_orders(frame(spark, "order_docs", documents))
    pairs = baskets.compute_pair_affinity(order_baskets, min_baskets, tile_size)
    assert_rows(
        pairs.select("product_a", "product_b", "pair_baskets"),
        [(*pair, count) for pair, count in pair_counts.items() if count >= min_baskets],
    )
