"""Test clustering when output files contain more rows than a task can sort in memory."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.plans import maintenance
from orderlake.plans.lake import Lake
from orderlake.session import clone_session
from tests.building import settings
from tests.comparing import assert_same_rows, rows_of
from tests.measuring import measure_shuffle


@pytest.fixture
def little_memory(spark) -> Iterator[None]:
    """Force sorts to spill to disk at 1.2 million rows."""
    conf = spark._jsc.sc().conf()
    key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    conf.set(key, "1200000")
    yield
    conf.remove(key)


def test_optimizing_into_few_files_does_not_spill(spark, tmp_path, little_memory):
    lake = Lake(spark, str(tmp_path))
    name = "silver_orders"
    size = 3_000_000
    spark.range(size).select((F.col("id") * 7 % size).alias("key")).write.parquet(
        lake.path(name)
    )
    metrics = measure_shuffle(
        spark, lambda: maintenance.optimize_lake(lake, {name: ["key"]}, 2)
    )
    assert metrics.spilled == 0 and size <= metrics.rows < 1.01 * size
    files = sorted(Path(lake.path(name)).glob("*.parquet"))
    assert len(files) == 2
    assert np.array_equal(pq.read_table(files)["key"], np.arange(size))


@pytest.mark.parametrize("limit", ["_SORT_ROWS", "_SORT_BYTES"])
def test_null_hot_and_duplicate_keys_stay_sorted_across_ranges(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(maintenance, limit, 1_000)
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 500).when(id_col % 7 > 0, id_col * 13 % 997)
    base_df = spark.range(9_000).withColumn("key", key)
    df = base_df.union(base_df)
    df.write.parquet(f"{tmp_path}/source", compression="gzip")
    table = maintenance.zorder_table(
        spark, f"{tmp_path}/source", f"{tmp_path}/copy", ["key"], 4
    )
    files = sorted(tmp_path.glob("copy/*.gz.parquet"))
    assert (
        len(files) == 4
        and max(pq.read_metadata(file).num_rows for file in files) < 6_000
    )
    keys = pq.read_table(files)["key"].fill_null(-1).to_pylist()
    assert keys == sorted(keys)
    assert table.sparkSession is spark
    assert_same_rows(rows_of(table), rows_of(df))


def test_zorder_enables_data_skipping_on_both_keys_for_large_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(maintenance, "_SORT_ROWS", 400)
    df = spark.range(128**2).selectExpr("id % 128 AS x", "id DIV 128 AS y")
    keys = ["x", "y"]
    df.write.parquet(f"{tmp_path}/source")
    table = maintenance.zorder_table(
        spark, f"{tmp_path}/source", f"{tmp_path}/copy", keys, 16
    )
    file_assignments = maintenance.with_file_number(table).toArrow().to_pandas()
    assert file_assignments["file_no"].nunique() == 16
    assert all(
        file_assignments.groupby(key)["file_no"].nunique().mean() < 8 for key in keys
    )
    assert_same_rows(rows_of(table), rows_of(df))


def test_cloned_session_inherits_config_without_modifying_original(spark):
    tz_key = "spark.sql.session.timeZone"
    aqe_key = "spark.sql.adaptive.enabled"
    with settings(spark, {tz_key: "Asia/Tokyo"}):
        cloned = clone_session(spark, {aqe_key: "false"})
    assert (cloned.conf.get(tz_key), cloned.conf.get(aqe_key)) == (
        "Asia/Tokyo",
        "false",
    )
    assert spark.conf.get(aqe_key) == "true"
