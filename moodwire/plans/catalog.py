"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodwire.plans import (
    authors,
    dashboard,
    ingestion,
    learning,
    messages,
    recovery,
    scoring,
    service,
    terms,
    viewers,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    recovery,
    warehouse,
    messages,
    scoring,
    viewers,
    dashboard,
    service,
    authors,
    terms,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
