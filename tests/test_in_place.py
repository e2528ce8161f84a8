"""Test recovery of lake erasure and optimization after each step. Customer data is synthetic."""

import itertools
import shutil
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake import parallel
from orderlake.changes import erasure
from orderlake.plans import maintenance
from orderlake.plans.lake import Lake
from orderlake.plans.refresh import refresh
from orderlake.sources import files
from orderlake.sources.shop import Shop
from tests.building import customer, frame, order, stored, write_shop
from tests.comparing import assert_rows, assert_same_rows, rows_of


def stop(
    job: Callable[[], object], module, step: str, call_number: int, table: str
) -> None:
    """Run a job and interrupt it after the nth call (1-based) to `step` on `table`."""
    original = getattr(module, step)
    call_counter = itertools.count(1)

    def inject_failure(first_arg, path: str, *args, **kwargs):
        result = original(first_arg, path, *args, **kwargs)
        if table in path and next(call_counter) == call_number:
            raise InterruptedError
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, inject_failure)
        job()


def read_parquet_as_text(root_dir: Path) -> str:
    return str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in root_dir.rglob("*.parquet")
        ]
    )


@pytest.fixture(scope="module")
def three_customers(spark, tmp_path_factory) -> Path:
    """Build a lake and optimize one table, leaving its superseded files on disk."""
    root_dir = tmp_path_factory.mktemp("three-customers")
    customers = (
        customer(f"C{n}", f"Name{n}", email=f"c{n}@x.test") for n in (1, 1, 2, 3)
    )
    orders = (order(f"O{n}", f"C{n}") for n in (1, 2, 3))
    write_shop(root_dir, customer_docs=stored(*customers), order_docs=stored(*orders))
    shop = Shop(spark, str(root_dir))
    lake = Lake(spark, f"{root_dir}/lake")
    refresh(lake, shop.order_source, shop.customer_source)
    maintenance.optimize_lake(lake, {"silver_customers": ["customer_id"]})
    return root_dir / "lake"


@pytest.mark.parametrize(
    ("module", "step", "call"),
    [
        (erasure, "overwrite_table", 1),
        (erasure, "overwrite_table", 2),
        (files, "move", 1),
        (files, "move", 2),
        (files, "mark", 1),
    ],
    ids=["copied", "emptied", "moved away", "moved in", "marked"],
)
def test_resumed_and_subsequent_erasures_leave_no_residual_pii(
    spark, three_customers, tmp_path, module, step, call
):
    def erase(number: int):
        ids = frame(spark, "customer_id string", [(f"C{number}",)])
        return erasure.erase_customers(lake, ids, f"request-{number}")

    lake = Lake(spark, str(shutil.copytree(three_customers, tmp_path / "lake")))
    original_rows = rows_of(lake.read("customer_orders"))
    stop(lambda: erase(1), module, step, call, "customer_orders")
    with pytest.raises(RuntimeError, match="finish the stopped erasure request-1"):
        erase(2)
    assert_rows(erase(1), [("C1", 2, 1, 1)])
    erase(2)

    null_pii = dict.fromkeys(erasure.PII_COLUMNS["customer_orders"])
    expected = [
        row if row["customer_id"] == "C3" else row | null_pii for row in original_rows
    ]
    assert_same_rows(rows_of(lake.read("customer_orders")), expected)
    assert_rows(lake.read("bronze_customers").select("email"), [("c3@x.test",)])
    text = read_parquet_as_text(tmp_path)
    assert not any(
        value in text for value in ("c1@x.test", "c2@x.test", "Name1", "Name2")
    )


@pytest.mark.parametrize(("step", "call"), [("mark", 1), ("move", 1), ("move", 2)])
def test_resumed_optimization_preserves_paths_and_rows(
    spark, tmp_path, monkeypatch, step, call
):
    lake = Lake(spark, str(tmp_path))
    id_col = F.col("id")
    month = F.when(id_col % 3 > 0, "01").alias("month")
    df = spark.range(6_000, numPartitions=6).select(
        "id", (id_col * 7 % 900).alias("key"), month
    )
    df.write.partitionBy("month").parquet(lake.path("customer_orders"))

    def optimize() -> list[Path]:
        maintenance.optimize_lake(lake, {"customer_orders": ["key"]}, max_files=3)
        return sorted(Path(lake.path("customer_orders")).rglob("*.parquet"))

    monkeypatch.setattr(parallel, "ACTIONS_AT_ONCE", 1)
    stop(optimize, files, step, call, "customer_orders")
    if step == "mark":
        assert lake.read("customer_orders").count() == 6_000
        with pytest.raises(RuntimeError, match="finish optimizing"):
            erasure.erase_customers(lake, df, "request-1")
    data_files = optimize()
    assert optimize() == data_files
    partition_dirs = [file.parent.name for file in data_files]
    assert partition_dirs == ["month=01"] * 3 + ["month=__HIVE_DEFAULT_PARTITION__"] * 2
    keys = pq.read_table(data_files[:3])["key"].to_pylist()
    assert keys == sorted(keys)
    expected = df.withColumn("month", F.col("month").cast("int"))
    assert_same_rows(rows_of(lake.read("customer_orders")), rows_of(expected))
