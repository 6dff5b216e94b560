"""Look up predefined queries by name, along with their equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aerostrata.queries import (
    cleaning,
    collection,
    geography,
    learning,
    loading,
    quality,
    reports,
    runs,
    series,
    statistics,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (collection, cleaning, loading, upkeep, runs, streams)
_ANALYSIS_MODULES = (reports, quality, series, statistics, geography, learning)


def all_queries() -> dict[str, Query]:
    """Return every public function in the query modules whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_ANALYSIS_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql(query: Query) -> str | None:
    """Return a single DuckDB SELECT over the input tables equivalent to ``query``, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.exists():
        return None
    views_path = Path(__file__).with_name("shared_views.sql")
    return f"{views_path.read_text('utf-8')}SELECT * FROM (\n{sql_path.read_text('utf-8')})"
