"""Test on synthetic orders that a refresh minimizes shuffle volume and storage size."""

import pytest
from pyspark.sql import functions as F

from orderlake.layers import silver
from orderlake.operators.layout import cluster
from orderlake.plans.lake import Lake
from orderlake.sources import files
from tests.building import LARGE_DATA_SETTINGS, frame, order, settings, stored
from tests.comparing import assert_rows
from tests.measuring import measure_shuffle


def test_documents_with_unique_order_id_are_not_shuffled(spark, as_if_large):
    def make_items(index: int) -> list[tuple]:
        return [
            (f"P{index * line % 9973}", line, index * line / 7) for line in range(1, 5)
        ]

    orders = [
        order(f"O{n}", f"C{n % 997}", make_items(n), total_amount=n / 7)
        for n in range(5_000)
    ]
    documents = frame(spark, "order_docs", stored(*orders, *orders[:50]))
    full_shuffle = measure_shuffle(
        spark, documents.drop("_id").repartition("order_id").toArrow
    )
    silver_shuffle = measure_shuffle(
        spark, lambda: silver.silver_orders(documents).toArrow()
    )
    assert silver_shuffle.size < full_shuffle.size / 2
    assert silver.silver_orders(documents).count() == 20_000


@pytest.mark.parametrize("words", [1, 1_000_000], ids=["full filter", "sparse filter"])
def test_order_lines_are_exact_for_unique_and_duplicate_order_ids(
    spark, monkeypatch, words
):
    monkeypatch.setattr("orderlake.operators.key_filter.MAX_WORDS", words)
    max_int = 2**31 - 1
    documents = stored(
        order(
            "equal once cleaned",
            items=[("P1", 2, 1.001), ("P1", 2, 1.0), ("P2", 3, 1.0)],
        ),
        order("blank", items=[None, (None, None, float("nan")), (None, 0, 0.0)]),
        order("empty", items=[]),
        order(None, items=None),
        order("huge", items=[("P1", max_int, 1.0), ("P2", max_int, 1.0)]),
        order("long", items=[("P1", 1, 1.0), ("P2", 1, 1.0)] * 50),
        *(order(f"O{n}", items=[("P1", 1, 1.0)]) for n in range(99)),
        *(order(f"O{n}", items=[("P1", 1, 1.0), ("P2", 4, 1.0)]) for n in range(99)),
    )
    expected = [("blank", None, 0), ("empty", None, 0), (None, None, 0)]
    item_counts = {"equal once cleaned": 5, "huge": 2 * max_int, "long": 2}
    item_counts |= {f"O{n}": 5 for n in range(99)}
    expected += [
        (order_id, product, n)
        for order_id, n in item_counts.items()
        for product in ("P1", "P2")
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        order_lines = silver.silver_orders(frame(spark, "order_docs", documents))
        assert_rows(
            order_lines.select("order_id", "Product_id", "item_count"), expected
        )


def test_clustering_adds_minimal_shuffle_overhead(spark):
    df = spark.range(50_000).withColumn("key", F.col("id") % 100)
    baseline = measure_shuffle(spark, df.repartitionByRange(4, "key").toArrow)
    assert (
        measure_shuffle(spark, cluster(df, ["key"], 4).toArrow).size
        < 1.1 * baseline.size
    )


def test_tables_default_to_zstd_unless_session_sets_codec(spark):
    def write_and_detect_codec() -> str:
        df = Lake.scratch(spark).write("bronze_orders", spark.range(9, numPartitions=1))
        return files.detect_parquet_codec(spark, df.inputFiles()[0])

    assert write_and_detect_codec() == "zstd"
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_detect_codec() == "snappy"
