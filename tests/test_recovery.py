"""Test that feed jobs produce the same tables after failures, replays and out-of-order data."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from orderlake.changes import followers
from orderlake.changes.history import AddressHistory
from orderlake.changes.mirror import DocumentMirror
from orderlake.changes.restatement import MonthlyLedger
from orderlake.schemas import ORDER_DOCUMENT
from orderlake.sources import exports
from orderlake.sources.keyed_table import KeyedTable
from orderlake.sources.shop import Shop
from orderlake.streaming import feeds
from orderlake.streaming.deadlines import ShippingDeadlines
from orderlake.streaming.queries import stream_export_to_bronze
from orderlake.streaming.tables import ExportToBronze
from orderlake.streaming.totals import HourlyOrders, LiveStatusTotals, RegionalSales
from tests.brute_force import classify_export, read_table_rows
from tests.building import (
    make_change,
    customer,
    frame,
    order,
    settings,
    stored,
    write_rows,
    write_shop,
)
from tests.comparing import assert_matches_sql, assert_rows, assert_same_rows, rows_of


@contextmanager
def stopping(table_name: str, after_writing: bool) -> Iterator[None]:
    """Inject a failure just before or after the named table is written and assert it is raised."""
    original_write = KeyedTable._write

    def failing_write(table, *args):
        if after_writing or not table.path.endswith(table_name):
            original_write(table, *args)
        if table.path.endswith(table_name):
            raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(KeyedTable, "_write", failing_write)
        yield


def split_rows_randomly(
    data_dir: str, table_name: str
) -> tuple[list[dict], list[dict]]:
    rows = read_table_rows(data_dir, table_name)
    Random(3).shuffle(rows)
    return rows[::2], rows[1::2]


def test_incremental_silver_recovers_after_failure_and_replay(
    spark, awkward_shop, tmp_path
):
    order_lines = followers.IncrementalSilverTable(
        spark, f"{tmp_path}/silver", followers.ORDER_LINES_SPEC
    )

    def apply_changes(rows: list[dict]) -> DocumentMirror:
        mirror = DocumentMirror(
            f"{tmp_path}/bronze", Shop(spark, awkward_shop).order_docs, [order_lines]
        )
        mirror.apply(frame(spark, "order_changes", rows))
        return mirror

    first_batch, second_batch = split_rows_randomly(awkward_shop, "order_changes")
    with stopping("bronze", after_writing=False):
        apply_changes(second_batch)
    apply_changes(first_batch)
    mirror = apply_changes(second_batch + first_batch)
    assert_matches_sql(mirror.documents(), awkward_shop, "merge_order_changes")
    assert_matches_sql(order_lines.read(), awkward_shop, "incremental_silver_orders")


def test_batch_writes_only_affected_orders(spark, tmp_path):
    documents = stored(order("O1"), order("O1", items=[("P2", 5, 1.0)]), order("O2"))
    order_lines = followers.IncrementalSilverTable(
        spark, f"{tmp_path}/silver", followers.ORDER_LINES_SPEC
    )
    mirror = DocumentMirror(
        f"{tmp_path}/bronze", frame(spark, "order_docs", documents), [order_lines]
    )
    mirror.apply(frame(spark, "order_changes", [make_change(1, "delete", 1, hour=0)]))
    increment = pq.read_table(next(tmp_path.glob("silver/*increment")))
    assert increment["order_id"].drop_null().to_pylist() == ["O1"]
    assert_rows(
        order_lines.read().select("order_id", "item_count"), [("O1", 1), ("O2", 1)]
    )


def test_address_history_applies_late_arriving_changes(spark, awkward_shop, tmp_path):
    def apply_changes(rows: list[dict]) -> AddressHistory:
        history = AddressHistory(str(tmp_path), Shop(spark, awkward_shop).customer_docs)
        history.apply(frame(spark, "customer_changes", rows))
        return history

    first_batch, second_batch = split_rows_randomly(awkward_shop, "customer_changes")
    with stopping("address_steps", after_writing=False):
        apply_changes(second_batch)
    apply_changes(first_batch)
    assert_matches_sql(
        apply_changes(second_batch + first_batch[:9]).read(),
        awkward_shop,
        "customer_address_history",
    )


@pytest.mark.parametrize(
    ("name", "table", "new_job"),
    [
        (
            "stream_hourly_orders",
            "hourly_orders",
            lambda shop, path: HourlyOrders(shop.spark, path),
        ),
        (
            "stream_shipping_deadlines",
            "alerts",
            lambda shop, path: ShippingDeadlines(shop.spark, path),
        ),
        (
            "stream_status_totals",
            "status_totals",
            lambda shop, path: LiveStatusTotals(shop.spark, path, shop.order_docs),
        ),
        (
            "stream_regional_sales",
            "regional_sales",
            lambda shop, path: RegionalSales(
                shop.spark, path, shop.customer_source, shop.state_regions
            ),
        ),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, awkward_shop, tmp_path, name, table, new_job
):
    def run_job():
        job = new_job(Shop(spark, awkward_shop), f"{tmp_path}/job")
        return job.catch_up(feeds.stream_order_changes(spark, f"{tmp_path}/inbox", 1))

    for index, rows in enumerate(split_rows_randomly(awkward_shop, "order_changes")):
        write_rows(tmp_path / "inbox" / f"{index}.parquet", "order_changes", rows)
    with stopping(table, after_writing=True):
        run_job()
    assert_matches_sql(run_job(), awkward_shop, name)


def ingest_changes(job, input_dir: Path, *changes: dict):
    write_rows(
        input_dir / f"{len(list(input_dir.glob('*')))}.parquet",
        "order_changes",
        list(changes),
    )
    return job.catch_up(feeds.stream_order_changes(job.spark, str(input_dir), 1))


def test_regional_sales_reflect_address_change_between_batches(spark, tmp_path):
    def write_customer_in_state(state: str) -> Shop:
        regions = [{"state": "MA", "region": "East"}, {"state": "CA", "region": "West"}]
        documents = stored(customer(address=("1 Oak St", "Salem", state, "01970")))
        return Shop(
            spark, write_shop(tmp_path, customer_docs=documents, state_regions=regions)
        )

    shop = write_customer_in_state("MA")
    job = RegionalSales(
        spark, f"{tmp_path}/job", shop.customer_source, shop.state_regions
    )
    ingest_changes(job, tmp_path / "inbox", make_change(1, "insert", 1, 0, order("O1")))
    write_customer_in_state("CA")
    totals = ingest_changes(
        job, tmp_path / "inbox", make_change(2, "insert", 2, 1, order("O2"))
    )
    assert_rows(totals.select("region", "order_count"), [("East", 1), ("West", 1)])


def test_redelivered_late_change_is_recorded_once(spark, tmp_path):
    job = HourlyOrders(spark, f"{tmp_path}/job")
    on_time, late = (
        make_change(delay, "insert", delay, 0, order(), delay) for delay in (24, 25)
    )
    ingest_changes(job, tmp_path / "inbox", on_time, late)
    ingest_changes(job, tmp_path / "inbox", late)
    assert rows_of(job.late_changes.read()) == [late]


def test_alert_fires_after_deadline_and_is_retracted_by_late_arriving_update(
    spark, tmp_path
):
    job = ShippingDeadlines(spark, f"{tmp_path}/job")
    input_dir = tmp_path / "inbox"
    unrelated = [make_change(hour, "update", 9, hour) for hour in (168, 169)]
    assert ingest_changes(
        job, input_dir, make_change(1, "insert", 1, 0, order()), unrelated[0]
    ).isEmpty()
    assert ingest_changes(job, input_dir, unrelated[1]).count() == 1
    assert ingest_changes(
        job, input_dir, make_change(2, "update", 1, 168, order(status="Shipped"))
    ).isEmpty()


def get_current_export_rows(data_dir: str) -> list[dict]:
    latest_by_oid = {}
    lines = classify_export(data_dir, "order_export", ORDER_DOCUMENT)
    for line in sorted(lines, key=lambda line: line["line_id"]):
        if line.pop("outcome") == "ok":
            previous = latest_by_oid.get(line["oid"], {"deliveries": 0})
            latest_by_oid[line["oid"]] = {
                "oid": None,
                **line,
                "deliveries": previous["deliveries"] + 1,
            }
    return list(latest_by_oid.values())


def test_export_stream_keeps_latest_record_per_document(spark, small_shop):
    bronze_df = stream_export_to_bronze(spark, small_shop)
    assert_same_rows(rows_of(bronze_df), get_current_export_rows(small_shop))


def test_export_stream_counts_each_line_exactly_once_after_failure(
    spark, awkward_shop, tmp_path
):
    export_df = Shop(spark, awkward_shop).order_export
    input_dir = exports.restore_files(export_df, f"{tmp_path}/inbox", numbered=True)
    stream = exports.stream_lines(spark, input_dir, 2, numbered=True)
    job = ExportToBronze(spark, f"{tmp_path}/job")
    with stopping("bronze_orders", after_writing=True):
        job.catch_up(stream)
    expected = get_current_export_rows(awkward_shop)
    assert_same_rows(rows_of(job.catch_up(stream)), expected)
    num_accepted = sum(row["deliveries"] for row in expected)
    assert job.quarantine.read().count() == export_df.count() - num_accepted


def test_unnumbered_exports_are_ordered_by_batch_file_name_and_line(spark, tmp_path):
    def write_export_file(name: str, num_lines: int) -> None:
        lines = (
            json.dumps(stored(order(status=f"{name}{n}"))[0]) for n in range(num_lines)
        )
        (tmp_path / "inbox" / f"{name}.jsonl").write_text("\n".join(lines))

    (tmp_path / "inbox").mkdir()
    job = ExportToBronze(spark, f"{tmp_path}/job")
    stream = exports.stream_lines(spark, f"{tmp_path}/inbox", 10)
    write_export_file("c", 40)
    write_export_file("b", 60)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert_rows(job.catch_up(stream).select("status", "deliveries"), [("c39", 100)])
    write_export_file("a", 1)
    assert_rows(job.catch_up(stream).select("status", "deliveries"), [("a0", 101)])


def test_restatement_rewrites_only_affected_months_and_drops_empty_ones(
    spark, tmp_path
):
    monthly_orders = [
        order(f"O{month}", order_date=f"2024-{month}") for month in (1, 2)
    ]
    documents = frame(spark, "order_docs", stored(*monthly_orders))
    date_change = make_change(
        1, "update", 1, 0, order("O2", order_date=None, total_amount=4.0)
    )
    ledger = MonthlyLedger(spark, str(tmp_path))
    ledger.publish(documents)
    with pytest.raises(ValueError, match="revision 1 has not been stored"):
        ledger.restate(2, documents, frame(spark, "order_changes", [date_change]))
    initial_files = set(tmp_path.rglob("*.parquet"))
    files_per_run = []
    for _ in range(2):
        ledger.publish(documents)
        ledger.restate(1, documents, frame(spark, "order_changes", [date_change]))
        files_per_run.append(set(tmp_path.rglob("*.parquet")))
    assert initial_files < files_per_run[0] == files_per_run[1]
    assert len(list(tmp_path.glob("orders/*/*2024-01"))) == 1
    assert_rows(
        ledger.restatements(1), [(2024, 2, 10, 0, 1, 0), (None, None, 0, 4, 0, 1)]
    )
    orders = ledger.orders.read().select("order_id", "period")
    assert_rows(orders, [("O1", "2024-01"), ("O2", "undated")])
