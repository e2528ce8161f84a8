"""Silver layer: flattened, typed and deduplicated order lines and customer records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.aggregates import zero_if_null
from orderlake.functions.cleaning import read_date, read_item, to_cents
from orderlake.functions.derived import full_name
from orderlake.layers.mode import Mode
from orderlake.operators.key_filter import KeyFilter
from orderlake.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_broadcastable,
    salted_join,
)
from orderlake.operators.totals import with_grand_total
from orderlake.schemas import ORDER_FIELDS

ORDER_DATES = ("order_date", "shipping_date")

LINE_COLUMNS = (
    "order_id",
    "customer_id",
    "Product_id",
    "quantity",
    "unit_price",
    "order_date",
    "shipping_date",
    "status",
    "total_amount",
)

# array_distinct compares items pairwise, so longer arrays are cheaper to deduplicate by shuffling.
_MAX_ITEMS_WITHOUT_SHUFFLE = 64


def normalize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as dates. Unparseable values become null."""
    return df.withColumns({name: read_date(name) for name in columns})


def normalize_money(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert floating-point amounts to exact cent precision. NaN and infinity become null."""
    return df.withColumns({name: to_cents(name) for name in columns})


def fill_numeric_nulls(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fill null and NaN with 0 in the given columns (default: all), skipping non-numeric ones."""
    return df.fillna(0, columns and list(columns))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal."""
    return df.distinct()


def clean_order_fields(orders: DataFrame) -> DataFrame:
    """Normalize order dates and totals. Run before exploding to avoid repeating this per line."""
    with_dates = normalize_dates(orders, ORDER_DATES)
    return fill_numeric_nulls(normalize_money(with_dates, ["total_amount"]))


def explode_items(orders: DataFrame, mode: Mode = Mode.DOCUMENTED) -> DataFrame:
    """Explode to one row per ``item``. Orders without items keep one row, except in literal mode."""
    explode = F.explode if Mode(mode) is Mode.LITERAL else F.explode_outer
    return orders.withColumn("item", explode("items")).drop("items")


def project_order_lines(exploded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``item`` struct into top-level columns and drop the document ID."""
    item = F.col("item")
    item_columns = {
        name: item[name.lower()] for name in ("Product_id", "quantity", "unit_price")
    }
    return exploded.withColumns(item_columns).select(*LINE_COLUMNS, *keep)


def to_lines(
    cleaned: DataFrame, mode: Mode = Mode.DOCUMENTED, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert :func:`clean_order_fields` output to cleaned order lines, keeping duplicates."""
    lines = project_order_lines(explode_items(cleaned, mode), keep)
    # Leave order-level columns unchanged so Spark can preserve any partitioning on them.
    return fill_numeric_nulls(
        normalize_money(lines, ["unit_price"]), ["quantity", "unit_price"]
    )


def with_item_count(lines: DataFrame, mode: Mode = Mode.DOCUMENTED) -> DataFrame:
    """Add ``item_count``: the total quantity per order, or table-wide in literal mode."""
    if Mode(mode) is Mode.LITERAL:
        return with_grand_total(lines, F.sum("quantity"), "item_count")
    hot_keys = find_hot_keys(lines, ORDER_FIELDS)
    non_hot_lines = _with_window_item_count(
        _repartition_by_order(lines.filter(~hot_keys.holds_row))
    )
    return (
        non_hot_lines.unionByName(
            _with_hot_key_item_count(lines.filter(hot_keys.holds_row))
        )
        if hot_keys
        else non_hot_lines
    )


def _repartition_by_order(cleaned: DataFrame) -> DataFrame:
    """Repartition by a hash of the order fields, which is also faster to sort than strings."""
    return cleaned.withColumn("_order", F.xxhash64(*ORDER_FIELDS)).repartition("_order")


def _with_window_item_count(lines: DataFrame) -> DataFrame:
    order_window = Window.partitionBy("_order", *ORDER_FIELDS)
    return lines.withColumn("item_count", F.sum("quantity").over(order_window)).drop(
        "_order"
    )


def _with_hot_key_item_count(lines: DataFrame) -> DataFrame:
    """Add ``item_count`` for hot keys, broadcasting the totals to avoid shuffling skewed lines."""
    keyed = lines.withColumn("_order", F.struct(*ORDER_FIELDS))
    item_counts = keyed.groupBy("_order").agg(F.sum("quantity").alias("item_count"))
    return keyed.join(F.broadcast(item_counts), "_order").drop("_order")


def silver_orders(bronze: DataFrame, mode: Mode = Mode.DOCUMENTED) -> DataFrame:
    """Build cleaned, deduplicated order lines with ``item_count``.

    Duplicate lines are removed within and across documents. All distinct versions of an order are
    retained. ``bronze`` is scanned more than once, so it must be stored or materialized.
    """
    if Mode(mode) is Mode.LITERAL:
        return dedupe_rows(
            with_item_count(to_lines(clean_order_fields(bronze), mode), mode)
        )
    single_doc_lines, shuffled_lines, hot_lines = _split_and_dedupe_lines(bronze)
    return _union(
        _with_window_item_count(shuffled_lines),
        hot_lines and _with_hot_key_item_count(hot_lines),
        single_doc_lines,
    )


def order_lines(bronze: DataFrame) -> DataFrame:
    """Return the same lines as :func:`silver_orders`, without ``item_count``."""
    single_doc_lines, shuffled_lines, hot_lines = _split_and_dedupe_lines(bronze)
    return _union(
        shuffled_lines.drop("_order"),
        hot_lines,
        single_doc_lines and single_doc_lines.drop("item_count"),
    )


def _union(*dfs: DataFrame | None) -> DataFrame:
    return reduce(DataFrame.unionByName, (df for df in dfs if df is not None))


def _build_single_document_lines(cleaned: DataFrame) -> DataFrame:
    """Build deduplicated lines with ``item_count`` for orders that have only one document."""
    deduped = cleaned.withColumn(
        "items", F.array_distinct(F.transform("items", read_item))
    )
    total_quantity = F.aggregate(
        "items", F.lit(0).cast("bigint"), lambda acc, item: acc + item["quantity"]
    )
    return to_lines(
        deduped.withColumn("item_count", zero_if_null(total_quantity)),
        keep=["item_count"],
    )


def _split_and_dedupe_lines(
    bronze: DataFrame,
) -> tuple[DataFrame | None, DataFrame, DataFrame | None]:
    """Return deduplicated lines split into single-document, shuffled and hot-key orders.

    Single-document orders need no shuffle, though identifying them is not worth the cost for small
    tables. For the rest, shuffling the documents once before exploding covers both deduplication
    and the per-order item count.
    """
    cleaned = clean_order_fields(bronze)
    single_doc_lines = None
    hot_keys = find_hot_keys(cleaned, ORDER_FIELDS)
    if not is_broadcastable(bronze):
        flagged = KeyFilter.of(cleaned, ORDER_FIELDS, min_rows=2).mark(
            cleaned, "_shared"
        )
        needs_shuffle = F.col("_shared") | (
            zero_if_null(F.array_size("items")) > _MAX_ITEMS_WITHOUT_SHUFFLE
        )
        cleaned = flagged.filter(needs_shuffle)
        single_doc_lines = _build_single_document_lines(flagged.filter(~needs_shuffle))
    shuffled_lines = to_lines(
        _repartition_by_order(cleaned.filter(~hot_keys.holds_row)), keep=["_order"]
    )
    hot_lines = (
        dedupe_rows(to_lines(cleaned.filter(hot_keys.holds_row))) if hot_keys else None
    )
    return single_doc_lines, dedupe_rows(shuffled_lines), hot_lines


def flatten_address(customers: DataFrame) -> DataFrame:
    """Flatten the ``address`` struct into top-level columns and drop the document ID."""
    contact_columns = ("customer_id", "email", "first_name", "last_name", "phone")
    return customers.select(*contact_columns, "address.*", "registration_date")


def silver_customers(bronze: DataFrame) -> DataFrame:
    """Flatten and deduplicate customers, retaining all distinct records per ``customer_id``."""
    return dedupe_rows(normalize_dates(flatten_address(bronze), ["registration_date"]))


def with_customer_name(df: DataFrame) -> DataFrame:
    """Add ``Customer_name``, which is an empty string if both name parts are missing."""
    return df.withColumn("Customer_name", full_name())


def with_region(
    customers: DataFrame, state_regions: DataFrame | None = None
) -> DataFrame:
    """Add ``region`` from the ``state_regions`` lookup, or use ``state`` if no lookup is given."""
    if state_regions is None:
        return customers.withColumn("region", F.col("state"))
    return customers.join(state_regions, "state", "left").select(
        *customers.columns, "region"
    )


def join_customers(
    orders: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner join materialized orders or lines to every matching customer record."""
    return salted_join(orders, customers, ["customer_id"], hot=hot_keys)


def customer_orders(
    lines: DataFrame, customers: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Enrich silver order lines with customer details and full name."""
    return with_customer_name(join_customers(lines, customers, hot_keys))
