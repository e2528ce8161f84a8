"""Aggregation modes supported by the silver and gold tables."""

from enum import StrEnum


class Mode(StrEnum):
    """How order lines are aggregated into metrics. Gold must use the same mode as its silver input.

    ``DOCUMENTED`` follows the business definitions: each order total is counted once, and orders
    without items are included.

    ``LITERAL`` aggregates directly at the line grain. Each order is counted once per line,
    ``item_count`` is the table-wide quantity, and grand totals are summed again over every line.
    This intentionally overstates sales to reproduce previously published metrics.
    """

    DOCUMENTED = "documented"
    LITERAL = "literal"
