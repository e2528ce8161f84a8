"""Build and maintain a lake of order and customer tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from orderlake import catalog, schemas
from orderlake.changes import erasure, followers
from orderlake.changes.mirror import DocumentMirror
from orderlake.layers.mode import Mode
from orderlake.plans import maintenance, refresh
from orderlake.plans.lake import Lake, compute_control_totals
from orderlake.session import build_session
from orderlake.sources import csv_files, exports
from orderlake.sources.documents import Source, scan_documents
from orderlake.sources.shop import Shop
from orderlake.sources.tables import overwrite_table, read_table
from orderlake.streaming import feeds
from orderlake.streaming.deadlines import ShippingDeadlines
from orderlake.streaming.tables import ExportToBronze, NewOrderLines
from orderlake.streaming.totals import HourlyOrders, LiveStatusTotals, RegionalSales

_COLLECTIONS = {
    "orders": (schemas.ORDER_DOCUMENT, followers.ORDER_LINES_SPEC),
    "customers": (schemas.CUSTOMER_DOCUMENT, followers.CUSTOMER_RECORDS_SPEC),
}

_FEED_JOBS = {
    "order-lines": lambda shop, folder: NewOrderLines(shop.spark, folder),
    "hourly-orders": lambda shop, folder: HourlyOrders(shop.spark, folder),
    "deadlines": lambda shop, folder: ShippingDeadlines(shop.spark, folder),
    "status-totals": lambda shop, folder: LiveStatusTotals(
        shop.spark, folder, shop.order_docs
    ),
    "regional-sales": lambda shop, folder: RegionalSales(
        shop.spark, folder, shop.customer_source, shop.state_regions
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild every bronze, silver and gold table from the two collections."""

    def build_source(location: str) -> Source:
        options = dict(args.option)
        if args.source_format == "mongodb":
            return Source(fmt="mongodb", options=options | {"collection": location})
        return Source(location, args.source_format, options)

    lake = Lake(spark, args.lake, args.format)
    if args.source_format == "json":
        result = refresh.refresh_from_export(
            lake, args.orders, args.customers, args.mode, args.as_of, args.infer_schema
        )
    else:
        orders = build_source(args.orders)
        customers = build_source(args.customers)
        result = refresh.refresh(lake, orders, customers, args.mode, args.as_of)
    result.summary().show(len(result.tables), truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of a table with files near the target size."""
    target_bytes = args.file_mib * 2**20
    compacted = maintenance.compact_table(
        spark, args.table, args.output, target_bytes, args.format
    )
    maintenance.compute_file_stats(compacted).show(truncate=False)


def _zorder(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of a table Z-ordered by one or more columns."""
    clustered = maintenance.zorder_table(
        spark, args.table, args.output, args.by, args.files, args.format
    )
    maintenance.compute_file_stats(clustered, args.by).drop("file").show(truncate=False)


def _optimize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact and cluster lake tables in place."""
    lake = Lake(spark, args.lake, args.format)
    maintenance.optimize_lake(
        lake, {name: keys for name, *keys in args.table}, args.files
    )
    for name, *keys in args.table:
        maintenance.compute_file_stats(lake.read(name), keys).drop("file").show(
            truncate=False
        )


def _export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table as CSV, with nested columns as JSON text."""
    csv_files.export_csv(read_table(spark, args.table, args.format), args.output)


def _apply_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a batch of a change feed into a collection's bronze and silver tables."""
    doc_schema, _ = _COLLECTIONS[args.collection]
    documents = scan_documents(spark, Source(args.documents), doc_schema)
    silver = _open_incremental_silver(spark, args.live, args.collection)
    mirror = DocumentMirror(
        f"{args.live}/bronze_{args.collection}", documents, [silver]
    )
    mirror.apply(
        read_table(spark, args.changes, schema=schemas.build_change_schema(doc_schema))
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the gold tables from the silver tables maintained by apply-changes."""
    order_lines, customers = (
        _open_incremental_silver(spark, args.live, name) for name in _COLLECTIONS
    )
    if not (order_lines.exists() and customers.exists()):
        raise SystemExit(f"run apply-changes on {args.live} for both collections first")
    lake = Lake(spark, args.lake, args.format)
    tables = refresh.publish_gold(
        lake, order_lines.read(), customers.read(), as_of=args.as_of
    )
    compute_control_totals(tables).show(truncate=False)


def _open_incremental_silver(
    spark: SparkSession, folder: str, collection: str
) -> followers.IncrementalSilverTable:
    _, spec = _COLLECTIONS[collection]
    return followers.IncrementalSilverTable(
        spark, f"{folder}/silver_{collection}", spec
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the personal data of the customers listed in a text file, one id per line."""
    ids = (
        spark.read.text(args.ids)
        .toDF("customer_id")
        .filter("customer_id != ''")
        .distinct()
    )
    erasure.erase_customers(
        Lake(spark, args.lake, args.format), ids, args.request
    ).show()


def _follow_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the order changes that arrive in a folder."""
    job = _FEED_JOBS[args.job](Shop(spark, args.shop), args.output)
    stream = feeds.stream_order_changes(spark, args.inbox, args.files_per_batch)
    job.start(stream, args.every).awaitTermination()


def _follow_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream JSON-lines export files into bronze as they arrive in a folder."""
    stream = exports.stream_lines(spark, args.inbox, args.files_per_batch)
    ExportToBronze(spark, args.output).start(stream, args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a shop folder, and show or store its result."""
    result = catalog.queries()[args.name](spark, args.shop)
    if args.output:
        result = overwrite_table(result, args.output, args.format)
    result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        cmd.set_defaults(run=handler)
        for option in required_options:
            cmd.add_argument(f"--{option}", required=True)
        return cmd

    refresh_cmd = add_command("refresh", _refresh, "orders", "customers", "lake")
    refresh_cmd.add_argument(
        "--source-format", default="parquet", help="parquet, json, mongodb, ..."
    )
    refresh_cmd.add_argument(
        "--option", nargs=2, action="append", default=[], help="for the reader"
    )
    refresh_cmd.add_argument(
        "--infer-schema", action="store_true", help="keep undeclared JSON fields"
    )
    refresh_cmd.add_argument(
        "--mode", type=Mode, choices=list(Mode), default=Mode.DOCUMENTED
    )

    publish_cmd = add_command("publish", _publish, "live", "lake")
    for cmd in (refresh_cmd, publish_cmd):
        cmd.add_argument(
            "--as-of", type=date.fromisoformat, help="for tenure; default today"
        )

    compact_cmd = add_command("compact", _compact, "table", "output")
    compact_cmd.add_argument(
        "--file-mib", type=int, default=maintenance.TARGET_FILE_BYTES // 2**20
    )

    zorder_cmd = add_command("zorder", _zorder, "table", "output")
    zorder_cmd.add_argument("--by", nargs="+", required=True)
    zorder_cmd.add_argument("--files", type=int)

    optimize_cmd = add_command("optimize", _optimize, "lake")
    optimize_cmd.add_argument(
        "--table", nargs="+", action="append", required=True, metavar=("NAME", "KEY")
    )
    optimize_cmd.add_argument(
        "--files", type=int, help="at most so many in a partition"
    )

    export_cmd = add_command("export-csv", _export_csv, "table", "output")
    erase_cmd = add_command("erase", _erase, "lake", "ids", "request")

    apply_changes_cmd = add_command(
        "apply-changes", _apply_changes, "documents", "changes", "live"
    )
    apply_changes_cmd.add_argument("collection", choices=_COLLECTIONS)

    follow_feed_cmd = add_command(
        "follow-feed", _follow_feed, "shop", "inbox", "output"
    )
    follow_feed_cmd.add_argument("job", choices=_FEED_JOBS)
    for cmd in (
        follow_feed_cmd,
        add_command("follow-exports", _follow_exports, "inbox", "output"),
    ):
        cmd.add_argument(
            "--every", help='such as "1 minute"; without it, stop when caught up'
        )
        cmd.add_argument("--files-per-batch", type=int, default=1000)

    query_cmd = add_command("query", _query, "shop")
    query_cmd.add_argument("name", choices=catalog.queries(), metavar="name")
    query_cmd.add_argument("--output")
    query_cmd.add_argument("--rows", type=int, default=20)
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in catalog.queries().items()
    )

    for cmd in (
        refresh_cmd,
        publish_cmd,
        compact_cmd,
        zorder_cmd,
        optimize_cmd,
        export_cmd,
        erase_cmd,
        query_cmd,
    ):
        cmd.add_argument(
            "--format", default="parquet", help="of tables: parquet, orc, delta, ..."
        )
    return parser
