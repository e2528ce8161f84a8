"""Tests for data sources, table storage, full refresh and table maintenance."""

import csv
import json
import math
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from orderlake import scratch
from orderlake.layers import silver
from orderlake.layers.mode import Mode
from orderlake.plans import extract, maintenance, queries
from orderlake.plans.lake import Lake
from orderlake.plans.refresh import refresh
from orderlake.quality import validation
from orderlake.sources import csv_files
from orderlake.sources.documents import Source, scan_orders
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.shop import SNAPSHOT_DATE, Shop
from orderlake.sources.tables import overwrite_table
from tests.brute_force import read_table_rows
from tests.building import customer, frame, oid, order, settings, stored
from tests.comparing import assert_matches_sql, assert_rows, assert_same_rows, rows_of


def test_failed_refresh_recovers_on_rerun(spark, small_shop, awkward_shop, monkeypatch):
    lake = Lake(spark, scratch.new_scratch_path(spark, "lake"), "orc")
    original_write = Lake.write

    def run_refresh(data_dir: str):
        shop = Shop(spark, data_dir)
        return refresh(
            lake, shop.order_source, shop.customer_source, Mode.LITERAL, SNAPSHOT_DATE
        )

    def fail_silver_write(self, name, df):
        failing_df = df.withColumn("stop", F.raise_error("stopped").cast("int"))
        return original_write(self, name, failing_df if name == "silver_orders" else df)

    run_refresh(small_shop)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Lake, "write", fail_silver_write)
        run_refresh(awkward_shop)
    result = run_refresh(awkward_shop)
    assert_matches_sql(result.summary(), awkward_shop, "full_refresh_literal")
    assert result.customer_kpis["total_customers"] == 50


def test_refresh_sorts_gold_tables_by_key_and_rejects_mode_change(spark, small_shop):
    lake = Lake.scratch(spark)
    shop = Shop(spark, small_shop)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        tables = refresh(lake, shop.order_source, shop.customer_source).tables
    sort_keys = {
        "gold_sales_metrics": "product_id",
        "gold_orders_analytics": "status",
        "gold_order_details": "order_date",
        "gold_regional_sales": "region",
    }
    for name, key in sort_keys.items():
        files = sorted(tables[name].inputFiles())
        values = [
            x
            for file in files
            for x in pq.read_table(file)[key].drop_null().to_pylist()
        ]
        assert len(files) > 1 and values == sorted(values)
    with pytest.raises(ValueError, match="give it its own lake"):
        refresh(lake, shop.order_source, shop.customer_source, Mode.LITERAL)
    assert (
        lake.read("bronze_orders").inputFiles() == tables["bronze_orders"].inputFiles()
    )


@pytest.mark.parametrize("fmt", ["parquet", "json"])
def test_refresh_keeps_undeclared_fields_in_bronze_but_not_silver(spark, tmp_path, fmt):
    orders = frame(spark, "order_docs", stored(order("O1"), order("O2", items=[None])))
    items_with_note = F.transform(
        "items", lambda item: item.withField("note", F.lit("gift"))
    )
    evolved_orders = orders.withColumns(
        {"items": items_with_note, "item": F.lit("clashes with a working column")}
    )
    customers = frame(spark, "customer_docs", stored(customer()))
    evolved_customers = customers.withColumn(
        "address", F.col("address").withField("floor", F.lit(3))
    )
    # Only the second file has the new fields.
    orders.filter("order_id = 'O2'").write.save(f"{tmp_path}/orders", fmt)
    evolved_orders.filter("order_id = 'O1'").write.save(
        f"{tmp_path}/orders", fmt, "append"
    )
    evolved_customers.write.save(f"{tmp_path}/customers", fmt)
    sources = (Source(f"{tmp_path}/{name}", fmt) for name in ("orders", "customers"))
    tables = refresh(Lake.scratch(spark), *sources, Mode.LITERAL).tables
    bronze_df = tables["bronze_orders"].selectExpr(
        "order_id", "items[0].note", "item IS NULL"
    )
    assert_rows(bronze_df, [("O1", "gift", False), ("O2", None, True)])
    assert_rows(tables["bronze_customers"].select("address.floor"), [(3,)])
    lines = silver.silver_orders(orders, Mode.LITERAL)
    silver_customers = silver.silver_customers(customers)
    expected = silver.customer_orders(lines, silver_customers)
    assert_same_rows(rows_of(tables["customer_orders"]), rows_of(expected))


def test_validation_writes_each_document_to_exactly_one_table(spark, awkward_shop):
    lake = Lake.scratch(spark)
    shop = Shop(spark, awkward_shop)
    customers = validation.check_customers(
        shop.customer_docs, shop.state_regions, SNAPSHOT_DATE
    )
    results = {"order": validation.check_orders(shop.order_docs), "customer": customers}
    for entity, checked_df in results.items():
        table_names = f"valid_{entity}s", f"invalid_{entity}s"
        validation.quarantine(lake, checked_df, *table_names)
        valid, invalid = (rows_of(lake.read(name)) for name in table_names)
        assert valid and invalid and all(row.pop("broken_rules") for row in invalid)
        assert_same_rows(
            valid + invalid, read_table_rows(awkward_shop, f"{entity}_docs")
        )


def test_extract_writes_documents_of_sampled_customers_unchanged(spark, awkward_shop):
    lake = Lake.scratch(spark)
    shop = Shop(spark, awkward_shop)
    report = extract.write_extract(
        lake, shop.order_docs, shop.customer_docs, 0.4, seed=1
    )
    sampled_ids = {row.customer_id for row in report.collect()}
    for name, source in (
        ("bronze_orders", "order_docs"),
        ("bronze_customers", "customer_docs"),
    ):
        expected = [
            row
            for row in read_table_rows(awkward_shop, source)
            if row["customer_id"] in sampled_ids
        ]
        assert expected
        assert_same_rows(rows_of(lake.read(name)), expected)


def test_compaction_rejects_overwriting_its_source_table(spark, tmp_path):
    path = f"{tmp_path}/a table"
    table = overwrite_table(spark.range(3), path)
    with pytest.raises(ValueError, match="while reading"):
        maintenance.compact_table(spark, path, f"file://{path}/")
    assert table.count() == 3


def test_overwrite_rejects_directory_with_non_table_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="notes.txt is not part of a table"):
        overwrite_table(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_mongodb_string_ids_are_converted_to_structs(spark, tmp_path, monkeypatch):
    # The MongoDB connector is not installed, so stub it with JSON files containing string IDs.
    (tmp_path / "orders.json").write_text(json.dumps({"_id": oid(0), **order()}))
    original_format = DataFrameReader.format
    monkeypatch.setattr(
        DataFrameReader, "format", lambda reader, _: original_format(reader, "json")
    )
    assert rows_of(scan_orders(spark, Source(str(tmp_path), "mongodb"))) == stored(
        order()
    )


def test_source_repr_omits_options():
    # Dummy password used only for this test.
    assert "sesame" not in repr(Source(fmt="mongodb", options={"password": "sesame"}))


def test_csv_export_uses_standard_dialect(spark, tmp_path):
    (document,) = stored(order(status=' a "b",\n'))
    csv_files.export_csv(frame(spark, "order_docs", [document]), str(tmp_path))
    with next(tmp_path.glob("*.csv")).open(newline="") as file:
        (row,) = csv.DictReader(file)
    assert list(row) == list(document)
    assert row["status"] == document["status"]
    assert all(json.loads(row[name]) == document[name] for name in ("_id", "items"))


@pytest.mark.parametrize(
    ("fragments", "codec"), [(60, "snappy"), (1, "snappy"), (60, "zstd")]
)
def test_compaction_bounds_file_count_and_size(spark, tmp_path, fragments, codec):
    def get_file_sizes(name: str) -> list[int]:
        return [file.stat().st_size for file in (tmp_path / name).glob("*.parquet")]

    df = spark.range(12_000, numPartitions=fragments).withColumn(
        "text", F.sha1(F.hex("id"))
    )
    df.write.parquet(f"{tmp_path}/source", compression=codec)
    target_bytes = 150_000
    for source, dest in (("source", "once"), ("once", "twice")):
        paths = f"{tmp_path}/{source}", f"{tmp_path}/{dest}"
        table = maintenance.compact_table(spark, *paths, target_bytes)
        assert len(get_file_sizes(dest)) <= math.ceil(
            sum(get_file_sizes(source)) / target_bytes
        )
        assert max(get_file_sizes(dest)) <= 2 * target_bytes
    assert len(get_file_sizes("twice")) <= len(get_file_sizes("once"))
    assert_same_rows(rows_of(table), rows_of(df))


def test_compaction_preserves_partition_directories_and_sort_order(spark, tmp_path):
    text = F.sha2(F.floor(F.col("id") / 50).cast("string"), 512)
    df = spark.range(40_000, numPartitions=1).select(
        F.lpad(F.col("id") % 2, 2, "0"), text
    )
    df.toDF("month", "text").write.partitionBy("month").parquet(f"{tmp_path}/source")
    file_counts = []
    for source, dest in (("source", "once"), ("once", "twice")):
        paths = f"{tmp_path}/{source}", f"{tmp_path}/{dest}"
        table = maintenance.compact_table(spark, *paths, 40_000)
        file_counts.append(len(list(tmp_path.glob(f"{dest}/month=0[01]/*.parquet"))))
    assert file_counts == [6, 6] and table.count() == 40_000


def compute_file_scan_ratio(lines, key: str) -> float:
    ranges = lines.dropna(subset=key).groupby("file_no")[key].agg(["min", "max"])
    values = lines[key].dropna().unique()
    files_scanned = sum(
        ((ranges["min"] <= value) & (value <= ranges["max"])).sum() for value in values
    )
    return files_scanned / len(values) / lines["file_no"].nunique()


def test_single_key_zorder_splits_only_the_skewed_value(spark, tmp_path):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("key")
    spark.range(4000).select(skewed_key, "id").write.parquet(f"{tmp_path}/source")
    table = maintenance.zorder_table(
        spark, f"{tmp_path}/source", f"{tmp_path}/copy", ["key"], 8
    )
    file_stats = (
        maintenance.compute_file_stats(table, ["key"]).orderBy("file").collect()
    )
    assert len(file_stats) == 8 and max(stats.rows for stats in file_stats) < 800
    assert all(
        prev.max_key <= curr.min_key for prev, curr in zip(file_stats, file_stats[1:])
    )


def test_extract_samples_about_ten_percent_of_customers_with_all_documents(
    spark, medium_shop
):
    ids_by_table = [
        [row["customer_id"] for row in read_table_rows(medium_shop, table)]
        for table in ("customer_docs", "order_docs")
    ]
    population_size = len(set(ids_by_table[0] + ids_by_table[1]) - {None})
    sample = queries.sample_customers_with_orders(spark, medium_shop).collect()
    assert (
        abs(len(sample) - population_size / 10) <= 1.2 * math.sqrt(population_size) + 1
    )
    for customer_id, *document_counts in sample:
        assert document_counts == [ids.count(customer_id) for ids in ids_by_table]
    customers = Shop(spark, medium_shop).customer_docs
    assert customers.filter(
        extract.is_sampled(0.1, 42) & ~extract.is_sampled(0.2, 42)
    ).isEmpty()


@pytest.mark.parametrize(
    ("merge_every", "other_rows", "second_version", "superseded"),
    [(16, 0, "increment", 0), (2, 0, "snapshot", 2), (2, 5000, "increment", 1)],
)
def test_keyed_table_versions(
    spark, tmp_path, merge_every, other_rows, second_version, superseded
):
    def make_df(*pairs):
        return frame(spark, "key string, value int", list(pairs))

    filler_rows = [(f"other {i}", i) for i in range(other_rows)]
    table = KeyedTable(spark, str(tmp_path), make_df().schema, "key", merge_every)
    assert table.version() is None and table.read().isEmpty()
    table.replace_all(
        0, make_df(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 0), *filler_rows)
    )
    table.upsert(1, make_df(("a", 5), ("d", 1)))
    table.replace_keys(2, make_df(("a", 0), ("b", 0)), make_df(("b", 6), ("b", 7)))
    table.append(3, make_df(("lost", 0)))
    table.append(3, make_df(("c", 8)))
    assert_rows(
        table.read(as_of=1), [("a", 5), ("b", 3), ("c", 4), ("d", 1), *filler_rows]
    )

    table.upsert(4, make_df(("c", 9)))
    next(tmp_path.glob("*4-*/_SUCCESS")).unlink()
    assert table.version() == 3 and list(tmp_path.glob(f"*2-{second_version}"))
    assert_rows(
        table.read(), [("b", 6), ("b", 7), ("c", 4), ("c", 8), ("d", 1), *filler_rows]
    )
    assert len(table.superseded_folders()) == superseded
    with pytest.raises(ValueError, match="past version 1"):
        table.append(1, make_df())
