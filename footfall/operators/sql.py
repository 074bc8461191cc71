"""Run ad hoc and dashboard SQL queries against ingested tables."""

import threading
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footfall.session import configured
from footfall.sources.tables import Table

# Dashboards use ANSI double-quoted identifiers. By default Spark silently parses "user" as a string literal.
_ANSI_QUOTING_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}

# Settings are session-wide, so queries are parsed one at a time. They still execute concurrently.
_PARSE_LOCK = threading.Lock()


def run_sql(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, Table],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run one query against the currently committed rows of ``tables``, each aliased by its key.

    The aliases are scoped to this query, so users who share a session cannot interfere with each other.
    Statements that would modify a table fail to parse. ``parameters`` are bound to markers like ``:day``.
    Identifiers may use double quotes or backticks; string literals use single quotes.
    """
    for table in tables.values():
        spark.catalog.refreshTable(table.name)
    ctes = ", ".join(
        f"`{alias}` AS (TABLE {table.name})" for alias, table in tables.items()
    )
    query = f"(\n{text.strip().rstrip(';')}\n)"
    return run_ansi_sql(spark, f"WITH {ctes} {query}" if ctes else query, parameters)


def run_ansi_sql(
    spark: SparkSession, text: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Call ``spark.sql`` with ANSI mode and double-quoted identifiers enabled."""
    with _PARSE_LOCK, configured(spark, _ANSI_QUOTING_SETTINGS):
        return spark.sql(text, args=dict(parameters or {}))
