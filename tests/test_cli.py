"""End-to-end tests for each CLI command, using synthetic customer data."""

import json

import pytest

from orderlake.cli import main
from orderlake.streaming.tables import ExportToBronze, NewOrderLines
from tests.building import make_change, customer, order, stored, write_rows, write_shop


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to the test shop directory and returns stdout."""
    write_shop(tmp_path, order_docs=stored(order()), customer_docs=stored(customer()))
    changes = [make_change(1, "insert", 7, 0, order("O2"))]
    write_rows(tmp_path / "inbox" / "0.parquet", "order_changes", changes)

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_refresh_then_maintain_export_and_erase(spark, run, tmp_path):
    source_args = "--orders @/order_docs.parquet --customers @/customer_docs.parquet"
    assert "gold_sales_metrics" in run(
        f"refresh {source_args} --lake @/lake --mode literal"
    )
    run("compact --table @/lake/silver/customer_orders --output @/compact")
    assert "min_status" in run(
        "zorder --table @/compact --output @/clustered --by status zip"
    )
    table_args = "--table customer_orders zip --table bronze_orders"
    assert "max_zip" in run(f"optimize --lake @/lake {table_args}")
    run("export-csv --table @/clustered --output @/csv")
    assert "Ana Ruiz" in next(tmp_path.glob("csv/*.csv")).read_text()

    (tmp_path / "ids.txt").write_text("C1\n")
    run("erase --lake @/lake --ids @/ids.txt --request first")
    assert spark.read.parquet(f"{tmp_path}/lake/silver/silver_customers").isEmpty()


def test_refresh_with_schema_inference_preserves_undeclared_fields(
    spark, run, tmp_path
):
    for name, document in (
        ("orders", order() | {"coupon": "X"}),
        ("customers", customer()),
    ):
        (tmp_path / name).mkdir()
        (tmp_path / name / "0.jsonl").write_text(json.dumps(stored(document)[0]))
    source_args = "--source-format json --orders @/orders --customers @/customers"
    run(f"refresh {source_args} --infer-schema --lake @/lake --mode literal")
    assert (
        spark.read.parquet(f"{tmp_path}/lake/bronze/bronze_orders").first().coupon
        == "X"
    )


def test_publishes_gold_from_cdc_tables(spark, run, tmp_path):
    run(
        "apply-changes orders --documents @/order_docs.parquet --changes @/inbox --live @/live"
    )
    with pytest.raises(SystemExit, match="both collections"):
        run("publish --live @/live --lake @/lake")
    feed_args = (
        "--documents @/customer_docs.parquet --changes @/customer_changes.parquet"
    )
    run(f"apply-changes customers {feed_args} --live @/live")
    run("publish --live @/live --lake @/lake")
    assert (
        spark.read.parquet(f"{tmp_path}/lake/gold/gold_regional_sales")
        .first()
        .total_orders
        == 2
    )


def test_stream_commands(spark, run, tmp_path):
    run("follow-feed order-lines --shop @ --inbox @/inbox --output @/lines")
    assert NewOrderLines(spark, f"{tmp_path}/lines").result().first().order_id == "O2"

    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "0.jsonl").write_text(json.dumps(stored(order())[0]))
    run("follow-exports --inbox @/exports --output @/bronze")
    assert ExportToBronze(spark, f"{tmp_path}/bronze").result().first().order_id == "O1"


def test_query(run):
    assert "10.00" in run("query sales_kpi_total_sales --shop @ --output @/result")
