"""Document history: SCD Type 2 addresses, as-of attribution and status transitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.changes import feed
from orderlake.changes.feed import CHANGE_ORDER
from orderlake.operators.ordered import (
    previous_non_null,
    next_value,
    running_sum,
    with_window_measures,
)
from orderlake.operators.skew import KeySet, salted_join
from orderlake.operators.temporal import as_of_join, build_max_timeline
from orderlake.schemas import ADDRESS_FIELDS
from orderlake.scratch import materialize
from orderlake.sources.keyed_table import KeyedTable

_TRACKED_ADDRESS_FIELDS = (
    "customer_id",
    *(f"address.{name}" for name in ADDRESS_FIELDS),
)


def to_change_events(
    effective_changes: DataFrame, tracked_fields: Sequence[str]
) -> DataFrame:
    """Pack each change's tracked fields into the ``held`` struct, which is null for a delete."""
    tracked_values = F.when(~F.col("deleted"), F.struct(*tracked_fields)).alias("held")
    return effective_changes.select("oid", *CHANGE_ORDER, tracked_values)


def build_scd2_history(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows, one per maximal interval a document exists with the same ``held``.

    ``version`` starts at 1 for each document, and ``next_held`` is the value after the interval.
    """
    previous = previous_non_null(F.struct("held"))
    with_previous = with_window_measures(
        events.distinct(), ["oid"], CHANGE_ORDER, before=previous
    )
    change_points = with_previous.filter(
        ~F.col("held").eqNullSafe(F.col("before.held"))
    ).drop("before")
    not_deleted = F.col("held").isNotNull()
    versions = with_window_measures(
        change_points,
        ["oid"],
        CHANGE_ORDER,
        version=running_sum(not_deleted.cast("int")),
        end=next_value(F.struct("changed_at", "held")),
    )
    return versions.filter(not_deleted).select(
        "oid",
        F.col("version").cast("int"),
        "held",
        F.col("changed_at").alias("valid_from"),
        F.col("end.changed_at").alias("valid_to"),
        F.col("end.held").alias("next_held"),
    )


class AddressHistory:
    """An SCD Type 2 history of each customer document's address, maintained from the feed.

    A late-arriving change can split or merge stored versions, so change events are stored alongside
    the history and an affected document's versions are recomputed from all its events.
    """

    def __init__(self, folder: str, customer_docs: DataFrame):
        """Open the history, initializing it with one current version per document if it is new."""
        spark = customer_docs.sparkSession
        events = to_change_events(
            feed.snapshot_to_changes(customer_docs), _TRACKED_ADDRESS_FIELDS
        )
        versions = events.select(
            "oid",
            F.lit(1).alias("version"),
            "held.*",
            *(
                F.lit(None).cast("timestamp_ntz").alias(name)
                for name in ("valid_from", "valid_to")
            ),
        )
        self._steps = KeyedTable(
            spark, f"{folder}/address_steps", events.schema, cluster_by="oid"
        )
        self._versions = KeyedTable(
            spark, f"{folder}/address_history", versions.schema, key="oid"
        )
        self._versions.create(versions)
        self._steps.create(events)

    def apply(self, changes: DataFrame) -> None:
        """Recompute the versions of the documents affected by one batch of changes."""
        version = self._steps.version() + 1
        new_events = materialize(
            to_change_events(
                feed.get_effective_changes(changes), _TRACKED_ADDRESS_FIELDS
            ).distinct()
        )
        affected_ids = new_events.select("oid").distinct()
        stored_events = self._steps.read(only=KeySet(new_events, "oid"))
        rebuilt_history = build_scd2_history(
            stored_events.unionByName(new_events)
        ).select("*", "held.*")
        self._versions.replace_keys(version, affected_ids, rebuilt_history)
        self._steps.append(version, new_events)

    def read(self) -> DataFrame:
        """Read the stored history. ``valid_to`` is null for current versions."""
        return self._versions.read()


def build_state_timeline(
    customer_docs: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Build a timeline of the address state in each ``customer_id``'s newest existing document.

    ``value.state`` is effective from ``since``.
    """
    tracked_fields = ("customer_id", "address.state")
    events = to_change_events(
        feed.snapshot_to_changes(customer_docs), tracked_fields
    ).unionByName(
        to_change_events(feed.get_effective_changes(customer_changes), tracked_fields)
    )
    value = F.struct("oid", "held.state").alias("value")
    intervals = build_scd2_history(events).select(
        "held.customer_id", "valid_from", "valid_to", value
    )
    return build_max_timeline(
        intervals.filter(F.col("customer_id").isNotNull()), "customer_id"
    )


def with_state_at_order_time(
    orders: DataFrame, customer_docs: DataFrame, customer_changes: DataFrame
) -> DataFrame:
    """Add the customer's state as of ``placed_at`` (``state_then``) and after all changes."""
    timeline = materialize(build_state_timeline(customer_docs, customer_changes))
    latest_state = F.max_by("value.state", F.struct("since")).alias("state_now")
    current_states = timeline.groupBy("customer_id").agg(latest_state)
    with_current_state = salted_join(
        materialize(orders), current_states, ["customer_id"], "left"
    )
    enriched = as_of_join(
        with_current_state, timeline, "customer_id", "placed_at", "then"
    )
    return enriched.select(
        *orders.columns, F.col("then.state").alias("state_then"), "state_now"
    )


def status_transitions(order_changes: DataFrame) -> DataFrame:
    """Aggregate transition counts and durations in hours for each pair of statuses."""
    upserts = feed.get_effective_changes(order_changes).filter(~F.col("deleted"))
    transitions = build_scd2_history(to_change_events(upserts, ["status"])).filter(
        F.col("valid_to").isNotNull()
    )
    hours = _seconds_between("valid_from", "valid_to") / 3600
    return transitions.groupBy(
        F.col("held.status").alias("from_status"),
        F.col("next_held.status").alias("to_status"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("oid").alias("documents"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def _seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two timestamp columns.

    Subtraction, unlike ``timestamp_diff``, is independent of the session time zone.
    """
    return (F.col(end_col) - F.col(start_col)).cast("decimal(24,6)").cast("double")
