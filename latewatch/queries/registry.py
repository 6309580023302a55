"""Registry for looking up queries by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from latewatch.queries import evaluation, features, ingest, live, reports, scenarios


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (ingest, features, reports, evaluation, scenarios, live)
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
