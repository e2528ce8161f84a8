"""Test that the physical plans scale to a large cluster."""

import pytest
from pyspark.sql import functions as F

from orderlake import catalog
from orderlake.analytics import baskets
from orderlake.changes import followers
from orderlake.changes.mirror import DocumentMirror
from orderlake.layers import silver, views
from orderlake.schemas import ORDER_DOCUMENT
from orderlake.sources import exports
from orderlake.sources.inference import conform_to_schema
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.shop import Shop
from tests.building import LARGE_DATA_SETTINGS, make_change, frame, settings
from tests.comparing import assert_rows, get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "attach_kpis",
        "attach_kpis_outer",
        "combine_kpis",
        "with_grand_total",
        "with_item_count_literal",
        "sales_cube",
        "daily_sales_rolling",
        "open_order_backlog",
        "export_field_census",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_shop, name):
    plan = get_physical_plan(catalog.queries()[name](spark, small_shop))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "InPandas",
        "InArrow",
    ):
        assert operator not in plan


def test_silver_orders_uses_single_shuffle(spark, small_shop):
    assert (
        get_physical_plan(
            silver.silver_orders(Shop(spark, small_shop).order_docs)
        ).count("Exchange")
        == 1
    )


def test_order_level_reports_prune_items_column(spark, small_shop):
    assert "items" not in get_physical_plan(
        views.distinct_orders(Shop(spark, small_shop).order_docs)
    )


@pytest.mark.parametrize(
    "name",
    [
        "order_kpi_total_revenue",
        "order_kpi_average_order_value",
        "order_kpi_total_orders",
        "order_kpi_average_fulfillment_time",
        "sales_kpi_total_sales",
        "sales_kpi_total_orders",
        "sales_kpi_average_order_value",
        "sales_kpi_order_fulfillment_rate",
        "sales_kpi_average_shipping_time",
    ],
)
def test_order_level_kpis_do_not_explode_items(spark, small_shop, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(catalog.queries()[name](spark, small_shop))
    assert not any(token in plan for token in ("items", "Generate", "Window"))


def test_small_change_batch_avoids_full_table_scan(spark, tmp_path):
    row_id, num_docs = F.col("id"), 400_000
    documents = spark.range(num_docs).select(
        F.struct(F.lower(F.lpad(F.hex(row_id), 24, "0")).alias("oid")).alias("_id"),
        F.concat(F.lit("O"), row_id % (num_docs // 2)).alias("order_id"),
    )
    documents = conform_to_schema(documents, ORDER_DOCUMENT)
    order_lines = followers.IncrementalSilverTable(
        spark, f"{tmp_path}/silver", followers.ORDER_LINES_SPEC
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2000"}):
        mirror = DocumentMirror(f"{tmp_path}/bronze", documents, [order_lines])
    changes = [make_change(n, "delete", 19_000 * n, hour=0) for n in range(10)]
    scanned_rows = count_scanned_rows(
        spark, lambda: mirror.apply(frame(spark, "order_changes", changes))
    )
    assert 0 < scanned_rows < 0.2 * num_docs
    assert (
        mirror.documents().count() == num_docs - 10
        and order_lines.read().count() == num_docs // 2
    )


def count_scanned_rows(spark, action) -> int:
    """Run the action and return the number of rows read from storage across all its stages."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("measured"))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    status_store = sc._jsc.sc().statusStore()
    return sum(status_store.lastStageAttempt(stage).inputRecords() for stage in stages)


def test_large_basket_expansion_is_distributed_across_tasks(spark, monkeypatch):
    # All 4,000 products are frequent, but only three co-occur outside the large basket.
    single_item = [
        (f"{n}-{copy}", f"P{n:04}") for n in range(4_000) for copy in range(2)
    ]
    multi_item = [
        (f"set-{copy}", name)
        for copy in range(2)
        for name in ("P0000", "P3999", "a,\\")
    ]
    large_basket = [
        ("huge", product)
        for product in {product for _, product in single_item + multi_item}
    ]
    basket_items = frame(
        spark, "basket string, product string", single_item + multi_item + large_basket
    )
    partition_stats = []
    original_count = baskets._count

    def count_spy(candidates):
        sizes = [
            row[1]
            for row in candidates.groupBy(F.spark_partition_id()).count().collect()
        ]
        partition_stats.append((sum(sizes), max(sizes, default=0)))
        return original_count(candidates)

    monkeypatch.setattr(baskets, "_count", count_spy)
    itemsets = baskets.find_frequent_itemsets(
        baskets.Baskets(basket_items, 8_003), min_baskets=3, min_support=0
    )
    escaped = r"a\,\\"
    expected = [
        "P0000,P3999",
        f"P0000,{escaped}",
        f"P3999,{escaped}",
        f"P0000,P3999,{escaped}",
    ]
    assert_rows(
        itemsets.where("set_size > 1").select("products", "baskets"),
        [(s, 3) for s in expected],
    )
    (num_pairs, max_partition_size), *_ = partition_stats
    assert num_pairs > 8_000_000 and max_partition_size < num_pairs / 4


def test_status_filter_is_pushed_down_to_scan(spark, small_shop):
    plan = get_physical_plan(
        catalog.queries()["shipping_time_percentiles"](spark, small_shop)
    )
    assert "EqualTo(status,Shipped)" in plan


def test_top_products_applies_window_limit_before_shuffle(spark, small_shop):
    plan = get_physical_plan(
        catalog.queries()["top_products_by_state"](spark, small_shop)
    )
    assert "row_number(), 10, Partial" in plan


def test_outcome_filter_does_not_reparse_lines(spark, small_shop):
    classified_df = exports.classify_lines(
        Shop(spark, small_shop).order_export, ORDER_DOCUMENT
    )
    accepted_df = exports.get_accepted_documents(classified_df, ORDER_DOCUMENT)
    assert get_physical_plan(accepted_df).count("regexp_replace") == 1


def test_keyed_table_read_uses_aqe_skew_join(spark, tmp_path):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(40_000, numPartitions=4).select(
        key, F.xxhash64("id").alias("value")
    )
    table = KeyedTable(spark, str(tmp_path), df.schema, "key")
    table.create(df)
    table.upsert(1, df.where("key = 1"))
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, LARGE_DATA_SETTINGS | skew_join_conf):
        current_df = table.read()
        assert len(current_df.collect()) == 40_000
        assert "skew=true" in get_physical_plan(current_df)
