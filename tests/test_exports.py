"""Test JSON export ingestion. The corrupt lines are synthetic."""

import json
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.types import StructType

from orderlake.layers import silver
from orderlake.plans import ingest, queries
from orderlake.plans.lake import Lake
from orderlake.quality import profiling, reconciliation
from orderlake.quality.queries import export_field_census
from orderlake.schemas import (
    CUSTOMER_DOCUMENT,
    EXPORT_LINE,
    ORDER_DOCUMENT,
    SILVER_ORDER_LINE,
)
from orderlake.sources import exports, inference
from orderlake.sources.documents import Source, scan_orders
from tests import brute_force
from tests.building import export, frame, oid, order, stored, write_shop
from tests.comparing import assert_matches_sql, assert_rows, assert_same_rows, rows_of


def write_lines(export_dir: Path, *lines: str | dict) -> str:
    export_dir.mkdir()
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    (export_dir / "orders.jsonl").write_text("".join(f"{text}\n" for text in texts))
    return str(export_dir)


@pytest.fixture(params=["awkward_shop", "small_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_order_export_parsing_matches_python_reference(spark, shop):
    expected = brute_force.classify_export(shop, "order_export", ORDER_DOCUMENT)
    assert_same_rows(rows_of(queries.ingest_order_export(spark, shop)), expected)


def test_customer_export_parsing_matches_python_reference(spark, shop):
    expected = brute_force.classify_export(shop, "customer_export", CUSTOMER_DOCUMENT)
    assert_same_rows(rows_of(queries.ingest_customer_export(spark, shop)), expected)


def test_parsing_with_single_character_corruption_matches_python_reference(
    spark, small_shop
):
    rng, corrupt = Random(7), []
    for row in rng.choices(
        brute_force.read_table_rows(small_shop, "order_export"), k=5000
    ):
        line, char = row["raw_line"], rng.choice('"\\{}[],:~ \t0-.e$\0')
        pos = rng.randint(0, len(line))
        corrupt.append(line[:pos] + char + line[pos + rng.randint(0, 1) :])
    classified = exports.classify_lines(
        frame(spark, EXPORT_LINE, export(corrupt)), ORDER_DOCUMENT
    )
    expected = [
        (line, *brute_force.classify(line, ORDER_DOCUMENT).values()) for line in corrupt
    ]
    assert_rows(classified.drop("line_id", "file_name"), expected)


def test_classifies_edge_case_lines(spark):
    def make_line(fields: str) -> str:
        return f'{{"_id": {{"$oid": "a"}}, {fields}}}'

    outcomes = {
        make_line('"items": [{"quantity": 2.0}, null, {}]'): "ok",
        make_line('"total_amount": {"$numberDouble": "-Infinity"}'): "ok",
        make_line(r'"status": "~{\":\"", "seal": 1'): "ok",
        make_line(f'"notes": "{r"x\n" * 50_000}"'): "ok",
        make_line(r'"order_date": { "\u0024dat\u0065" : "2024" }'): "ok",
        make_line('"items": [{"$date": 5}, {"$date": "2024", "zone": 0}]'): "ok",
        make_line('"items": [{"quantity": 2.5}]'): "wrong_type",
        make_line(
            '"items": [{"quantity": {"$numberLong": "2147483648"}}]'
        ): "wrong_type",
        make_line('"items": [{"$date": "2024-01-01"}]'): "wrong_type",
        make_line('"items": ""'): "wrong_type",
        make_line('"total_amount": "5"'): "wrong_type",
        make_line('"total_amount": {"$numberDouble": "5d"}'): "wrong_type",
        make_line('"order_date": {"$date": "2024", "$numberInt": "1"}'): "wrong_type",
        make_line('"order_date": {"$date": {"$numberLong": "0"}}'): "wrong_type",
        make_line('"status": true'): "wrong_type",
        '{"_id": "a", "items": 5}': "no_id",
        '{"_id": {"$oid": 5}}': "no_id",
        '{"_id": {"$oid": 5, "oid": ""}}': "ok",
        make_line('"total_amount": NaN'): "malformed",
        make_line('{"$date": "status"}: "Shipped"'): "malformed",
        make_line('"total_amount": 01'): "malformed",
        make_line('"items": 5') + ', {"seal": true}]}': "malformed",
        make_line('"a": 1') + '], "values": [{}': "malformed",
    }
    lines = frame(spark, EXPORT_LINE, export(list(outcomes)))
    classified = exports.classify_lines(lines, ORDER_DOCUMENT)
    assert_rows(classified.select("raw_line", "outcome"), outcomes.items())


def test_ingest_overwrites_bronze_and_quarantines_invalid_lines_unchanged(
    spark, tmp_path
):
    lake = Lake.scratch(spark)
    first, second = stored(order("O1"), order("O2"))
    ingest.ingest_export(
        lake, ingest.ORDERS, write_lines(tmp_path / "old", first, "old junk")
    )
    ingest.ingest_export(
        lake, ingest.ORDERS, write_lines(tmp_path / "new", second, ' {"a\t', "{}")
    )
    assert rows_of(lake.read("bronze_orders")) == [second]
    file_uri = f"file:{tmp_path}/new/orders.jsonl"
    rejected = [(file_uri, ' {"a\t', "malformed"), (file_uri, "{}", "no_id")]
    assert_rows(lake.read("rejected_order_lines"), rejected)


def test_quarantined_lines_preserve_archived_file_name(spark, tmp_path):
    names = ["a b.jsonl", "a-b.jsonl", "é/\t\n%+", "", "x" * 300 + "1", "x" * 300 + "2"]
    archived = [
        (line_id, name, f"bad\t{line_id}") for line_id, name in enumerate(names)
    ]
    export_dir = exports.restore_files(
        frame(spark, EXPORT_LINE, archived), f"{tmp_path}/in", True
    )
    result = ingest.ingest_export(
        Lake.scratch(spark), ingest.ORDERS, export_dir, numbered=True
    )
    assert_rows(result.tables["rejected_order_lines"].drop("reason"), archived)


def test_json_scan_raises_on_invalid_line(spark, tmp_path):
    documents = stored(order())
    valid_source = Source(write_lines(tmp_path / "good", *documents, ""), "json")
    assert rows_of(scan_orders(spark, valid_source)) == documents
    with pytest.raises(Exception, match="no_id line in"):
        scan_orders(
            spark, Source(write_lines(tmp_path / "bad", "{}"), "json")
        ).collect()


def test_refresh_from_export_matches_refresh_from_valid_lines(
    spark, awkward_shop, tmp_path
):
    def get_valid_documents(table: str, schema) -> list[dict]:
        lines = brute_force.classify_export(awkward_shop, table, schema)
        return [
            {"_id": {"oid": line["oid"]}, **line}
            for line in lines
            if line["outcome"] == "ok"
        ]

    reference_shop = write_shop(
        tmp_path,
        order_docs=get_valid_documents("order_export", ORDER_DOCUMENT),
        customer_docs=get_valid_documents("customer_export", CUSTOMER_DOCUMENT),
    )
    result = queries.full_refresh_from_export(spark, awkward_shop)
    assert_matches_sql(result, reference_shop, "gold_regional_sales")


def test_field_profile_matches_python_reference(spark, shop):
    expected = [
        (collection, *field_stats)
        for collection, table in (
            ("orders", "order_export"),
            ("customers", "customer_export"),
        )
        for field_stats in brute_force.profile_export_fields(shop, table)
    ]
    assert_rows(export_field_census(spark, shop), expected)


def test_field_profile_handles_deep_nesting_and_preserves_keys(spark):
    line = r'{"k1 \": -2": ' + "[" * 60 + '-1.5e3, ":"' + "]" * 60 + "}"
    profile_df = profiling.field_census(frame(spark, EXPORT_LINE, export([line])))
    path = 'k1 ": -2' + "[]" * 60
    leaves_df = profile_df.filter("json_type != 'array'").select(
        "field_path", "json_type"
    )
    assert_rows(leaves_df, [(path, "number"), (path, "string")])


@pytest.mark.usefixtures("as_if_large")
def test_export_differences(spark):
    nan = float("nan")
    items = [("P1", 1, 1.0), ("P2", 1, 1.0)]
    ingested = stored(
        order(total_amount=nan), order(items=items), order(items=[]), order()
    )
    exported = stored(
        order(
            order_date={"$date": "2024-1-10T05:00:00Z"},
            total_amount={"$numberDouble": "NaN"},
        ),
        order(items=items[::-1], shipping_date="unreadable"),
        order(items=None, status="pending", total_amount=10.001),
        order(status=5),
        order(),
    )
    lines = export([json.dumps(doc) for doc in exported + exported[4:] * 20])
    differences = reconciliation.find_export_differences(
        frame(spark, EXPORT_LINE, lines), frame(spark, "order_docs", ingested)
    )
    expected = [
        (oid(1), "differs", "items"),
        (oid(2), "differs", "items,status,total_amount"),
    ]
    assert_rows(
        differences.drop("line_id"), expected + [(oid(4), "missing", None)] * 21
    )


def test_schema_drift_is_preserved_in_bronze_and_leaves_silver_schema_unchanged(
    spark, tmp_path
):
    baseline, drifted = stored(
        order("O1", order_date={"$date": "2024-01-10T00:00:00Z"})
        | {"coupon": {"code": "X"}},
        order(2, total_amount={"$numberDecimal": "7.5"})
        | {"items": {"a": "b"}, "odd key": 1},
    )
    export_dir = write_lines(
        tmp_path / "export", baseline | {"_id": {"$oid": "a"}}, drifted, "["
    )
    tables = ingest.ingest_inferred(Lake.scratch(spark), ingest.ORDERS, export_dir)
    select_exprs = (
        "_id.oid",
        "to_json(order_id)",
        "coupon.code",
        "to_json(_other_fields)",
    )
    assert_rows(
        tables["bronze_orders"].selectExpr(*select_exprs),
        [("a", '"O1"', "X", "{}"), (oid(1), "2", None, '{"odd key":1}')],
    )
    lines = tables["silver_orders"]
    assert lines.schema == SILVER_ORDER_LINE
    assert_rows(
        lines.selectExpr(
            "order_id", "Product_id", "string(order_date)", "double(total_amount)"
        ),
        [("O1", "P1", "2024-01-10", 10.0), ("2", None, "2024-01-10", 7.5)],
    )
    assert_rows(tables["rejected_order_lines"].drop("file_name"), [("[", "malformed")])


def test_silver_is_unaffected_by_extra_field_count_or_case(spark, tmp_path):
    documents = stored(*(order(f"O{i}", shipping_date="2024-02") for i in range(3)))
    extra_fields = {f"a{i}": i for i in range(600)} | {"Status": "other"}
    wide_docs = (
        doc | extra_fields | {"seen_by": {f"user{n}_{k}": True for k in range(400)}}
        for n, doc in enumerate(documents)
    )
    export_dir = write_lines(tmp_path / "export", *wide_docs)
    tables = ingest.ingest_inferred(Lake.scratch(spark), ingest.ORDERS, export_dir)
    expected = silver.silver_orders(frame(spark, "order_docs", documents))
    assert_same_rows(rows_of(tables["silver_orders"]), rows_of(expected))
    bronze = tables["bronze_orders"]
    (other_keys,) = bronze.selectExpr("map_keys(_other_fields)").first()
    assert {*extra_fields, "seen_by"} <= {
        *bronze.columns,
        *other_keys,
    } and "Status" in other_keys


def test_object_with_high_cardinality_keys_is_stored_as_variant(spark):
    lines = [
        json.dumps({"a": {"plain": [{"b": 1}], "by_id": {f"k{n}": n}}})
        for n in range(30)
    ]
    parsed = inference.parse_unwrapped(frame(spark, EXPORT_LINE, export(lines)))
    table = inference.to_columns(parsed, StructType(), max_fields=20)
    assert table.dtypes[0] == (
        "a",
        "struct<by_id:variant,plain:array<struct<b:bigint>>>",
    )
    assert_rows(
        table.selectExpr("to_json(a.by_id)"), [(f'{{"k{n}":{n}}}',) for n in range(30)]
    )


def test_schema_inference_ingests_every_json_object(spark, awkward_shop):
    lines = brute_force.classify_export(awkward_shop, "order_export", ORDER_DOCUMENT)
    n_valid = sum(line["outcome"] != "malformed" for line in lines)
    report = rows_of(queries.ingest_with_inferred_schema(spark, awkward_shop))
    rows = {column["table_name"]: column["row_count"] for column in report}
    assert (rows["bronze_orders"], rows["rejected_order_lines"]) == (
        n_valid,
        len(lines) - n_valid,
    )
