"""Alerts for new orders that are not fulfilled, cancelled or deleted by their deadline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.changes import feed
from orderlake.changes.feed import CHANGE_ORDER
from orderlake.functions.derived import CANCELLED, FULFILLED_STATUSES
from orderlake.operators.skew import KeySet, salted_join
from orderlake.operators.versions import first_per_key
from orderlake.parallel import run_concurrently
from orderlake.scratch import materialize
from orderlake.streaming.job import VersionedStreamJob

_EVENT_SCHEMA = (
    "doc_oid string, changed_at timestamp_ntz, change_id bigint, order_id string,"
    " customer_id string, opens boolean, closes boolean"
)
_WATCHLIST_SCHEMA = (
    "doc_oid string, order_id string, customer_id string, placed_at timestamp_ntz,"
    " deadline timestamp_ntz, closed_at timestamp_ntz"
)


class ShippingDeadlines(VersionedStreamJob):
    """Maintains a table of orders that missed their shipping deadline.

    The current event time is the maximum ``changed_at`` seen. Orders not known to have closed on
    time stay on a watchlist and trigger an alert once event time passes their deadline, even if
    they never change again. Open and close events are also stored, so that a late-arriving event
    can move a deadline or retract an alert.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sla: timedelta = timedelta(hours=168)
    ):
        super().__init__(spark, folder)
        self._allowed = sla
        self._clock = self.table("clock", "changed_at timestamp_ntz")
        self._events = self.table("events", _EVENT_SCHEMA, cluster_by="doc_oid")
        self._watched = self.table(
            "watched_orders", _WATCHLIST_SCHEMA, key="doc_oid", cluster_by="deadline"
        )
        self._alerts = self.table("alerts", _WATCHLIST_SCHEMA, key="doc_oid")

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_close_event = feed.is_delete() | F.col("full_document.status").isin(
            *FULFILLED_STATUSES, CANCELLED
        )
        return stream.select(
            "doc_oid",
            *CHANGE_ORDER,
            "full_document.order_id",
            "full_document.customer_id",
            feed.is_insert().alias("opens"),
            is_close_event.alias("closes"),
        )

    def store(self, batch: DataFrame, version: int) -> None:
        event_times = self._clock.read(as_of=version - 1).union(
            batch.select("changed_at")
        )
        max_event_time = event_times.agg(F.max("changed_at").alias("changed_at"))
        events = batch.filter("opens OR closes")
        *_, changed_ids = run_concurrently(
            self.spark,
            lambda: self._clock.replace_all(version, max_event_time),
            lambda: self._events.append(version, events),
            lambda: materialize(events.select("doc_oid").distinct()),
        )
        changed_key_set = KeySet(changed_ids, "doc_oid")
        history = self._events.read(as_of=version, only=changed_key_set)
        watchlist_updates = materialize(self._not_closed_in_time(materialize(history)))

        watchlist = self._watched.read(as_of=version - 1)
        pending = changed_key_set.drop(
            watchlist.filter(F.col("deadline") >= self._time(version - 1))
        )
        overdue = watchlist_updates.union(pending).filter(
            F.col("deadline") < self._time(version)
        )
        run_concurrently(
            self.spark,
            lambda: self._watched.replace_keys(version, changed_ids, watchlist_updates),
            lambda: self._alerts.replace_keys(version, changed_ids, overdue),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _time(self, version: int) -> Column:
        """Return the event time as of ``version`` as a literal column.

        Unlike a subquery, a literal lets Spark push the deadline filter down to the watchlist scan.
        """
        clock_row = (
            self._clock.read(as_of=version)
            .select(F.col("changed_at").cast("string"))
            .first()
        )
        return F.lit(clock_row and clock_row[0]).cast("timestamp_ntz")

    def _not_closed_in_time(self, history: DataFrame) -> DataFrame:
        placed_orders = first_per_key(
            history.filter("opens"), "doc_oid", CHANGE_ORDER
        ).select(
            "doc_oid",
            "order_id",
            "customer_id",
            F.col("changed_at").alias("placed_at"),
            (F.col("changed_at") + self._allowed).alias("deadline"),
        )
        events = salted_join(
            history.drop("order_id", "customer_id"), placed_orders, ["doc_oid"]
        )
        is_valid_close = F.col("closes") & (F.col("changed_at") >= F.col("placed_at"))
        closed_at = F.min(F.when(is_valid_close, F.col("changed_at"))).alias(
            "closed_at"
        )
        orders = events.groupBy(*placed_orders.columns).agg(closed_at)
        return orders.filter("closed_at IS NULL OR closed_at > deadline")
