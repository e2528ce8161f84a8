"""The ready-made queries by name, and the SQL that states what each should return.

The SQL is written for DuckDB, over the shop's tables as views of the same names. It is the
plainest statement of a result, with no regard for scale, and the tests hold the queries to it.
"""

import importlib
import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "layers.queries",
    "layers.kpi_queries",
    "quality.queries",
    "changes.queries",
    "streaming.queries",
    "analytics.queries",
    "models.queries",
)

_PACKAGE = Path(__file__).parent

_DATE_PATTERN = r"(?s)^\s*(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[T ].*)?)?)?\s*$"


def queries() -> dict[str, Query]:
    """Every ready-made query. Each takes a session and the path of a shop folder."""
    modules = (importlib.import_module(f"orderlake.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    """The names of the queries whose result SQL can state."""
    return sorted(path.stem for path in _PACKAGE.glob("*/sql/*.sql"))


def get_expected_sql(name: str) -> str:
    """The self-contained statement of a query's result."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return with_shared_definitions(path.read_text())


def with_shared_definitions(statement: str) -> str:
    """Put the shared definitions before a statement, and spell out their shorthands."""
    text = f"{(_PACKAGE / 'definitions.sql').read_text()}SELECT * FROM (\n{statement})"
    text = re.sub(r"read_date\(([\w.]+)\)", lambda call: _parse_date_sql(call[1]), text)
    return re.sub(
        r"read_money\(([\w.]+)\)", lambda call: _parse_money_sql(call[1]), text
    )


def _parse_date_sql(column: str) -> str:
    year, month, day = (
        f"TRY_CAST(regexp_extract({column}, '{_DATE_PATTERN}', {group}) AS INTEGER)"
        for group in (1, 2, 3)
    )
    text = f"printf('%04d-%d-%d', nullif({year}, 0), coalesce({month}, 1), coalesce({day}, 1))"
    return f"TRY_CAST({text} AS DATE)"


def _parse_money_sql(column: str) -> str:
    return f"coalesce(TRY_CAST({column}::VARCHAR AS DECIMAL(18, 2)), 0)"
