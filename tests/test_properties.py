"""Property-based tests that check invariants on generated inputs."""

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st

from orderlake.functions.aggregates import money_sum
from orderlake.functions.cleaning import read_date, read_money
from orderlake.layers import gold, kpis, silver
from orderlake.scratch import materialize, new_scratch_path
from orderlake.sources import csv_files
from tests import awkward_shop as awkward
from tests.building import frame, order, stored
from tests.comparing import assert_rows, assert_same_rows, rows_of

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
more_examples = settings(few_examples, max_examples=12)

items = st.tuples(
    *map(st.sampled_from, (awkward.PRODUCTS, awkward.QUANTITIES, awkward.AMOUNTS))
)
orders = st.builds(
    order,
    order_id=st.sampled_from(["O1", "O2", "O3", None]),
    customer_id=st.sampled_from(awkward.CUSTOMERS),
    items=st.none() | st.lists(items, max_size=3),
    order_date=st.sampled_from(awkward.DATES),
    total_amount=st.sampled_from(awkward.AMOUNTS),
)
half_cents = st.integers(-(10**9), 10**9).map(lambda count: count / 200)
texts = st.none() | st.text(
    st.characters(codec="utf-8") | st.sampled_from(',"\\\r\n #\0')
)


@more_examples
@given(st.lists(st.floats() | half_cents, min_size=50))
def test_read_money_rounds_shortest_decimal_repr_to_cents(spark, amounts):
    def round_to_cents(amount: float) -> Decimal:
        sanitized = Decimal(
            repr(amount) if math.isfinite(amount) and abs(amount) < 1e16 else 0
        )
        return sanitized.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0

    df = frame(spark, "n int, amount double", list(enumerate(amounts)))
    assert_rows(
        df.select("n", read_money("amount")), enumerate(map(round_to_cents, amounts))
    )


@more_examples
@given(
    st.lists(st.dates(), min_size=20),
    st.sampled_from(["", "T00:00:00+14:00", " noon", "\n"]),
)
def test_read_date_ignores_time_suffix(spark, dates, suffix):
    date_strings = [f" {day.year:04}-{day.month}-{day.day}{suffix}" for day in dates]
    df = frame(spark, "n int, day string", list(enumerate(date_strings)))
    assert_rows(df.select("n", read_date("day")), enumerate(dates))


@more_examples
@given(
    st.lists(
        st.tuples(texts, texts, st.none() | st.floats(), st.none() | st.lists(texts))
    )
)
@example(
    [
        (None, None, None, None),
        ("", "", math.inf, []),
        ("#", "\r", -math.inf, [None, ""]),
    ]
)
@example(
    [
        ("a", "b", 1e-320, ["\\"]),
        ("\0", '""', math.nan, ["\r\n"]),
        (" ", "\\", 0.0, [" "]),
    ]
)
def test_csv_round_trip_is_lossless(spark, rows):
    df = frame(spark, "a string, b string, amount double, list array<string>", rows)
    csv_dir = new_scratch_path(spark, "csv")
    csv_files.export_csv(df, csv_dir)
    assert_rows(csv_files.read_csv(spark, csv_dir, df.schema), rows)


@few_examples
@given(st.lists(orders, min_size=4, max_size=12))
def test_duplicate_documents_do_not_change_order_lines(spark, documents):
    expected = silver.silver_orders(frame(spark, "order_docs", stored(*documents)))
    actual = silver.silver_orders(
        frame(spark, "order_docs", stored(*documents, *documents[::2]))
    )
    assert_same_rows(rows_of(actual), rows_of(expected))


@few_examples
@given(st.lists(orders, min_size=4, max_size=12))
def test_every_breakdown_sums_to_total_sales(spark, documents):
    order_lines = silver.silver_orders(frame(spark, "order_docs", stored(*documents)))
    rollup_df = materialize(kpis.order_rollup(order_lines))
    total = kpis.compute_kpis(rollup_df, kpis.sales_kpis()).first().total_sales
    for breakdown in (
        gold.sales_by_customer,
        gold.sales_trend_monthly,
        gold.sales_trend_yearly,
    ):
        assert breakdown(rollup_df).agg(money_sum("total_sales")).first()[0] == total
