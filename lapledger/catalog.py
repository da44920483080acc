"""Registry of built-in queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "lapledger.plans.queries",
    "lapledger.plans.steps",
    "lapledger.sources.queries",
    "lapledger.streaming.queries",
    "lapledger.maintenance.queries",
    "lapledger.monitoring.queries",
    "lapledger.analytics.queries",
    "lapledger.models.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return all functions in the query modules with the signature ``(spark, folder)``, keyed by name."""
    return {
        name: function
        for module in map(import_module, _QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }


def load_expected_sql(query: Query) -> str | None:
    """Load the DuckDB SQL for the query's expected result, or return None for approximate queries and models.

    Reads ``sql/<name>.sql`` from the query's package and prepends the shared definitions. The SQL runs
    against views named after the tables.
    """
    package = inspect.getmodule(query).__package__
    if (
        not package
        or not (
            sql_file := resources.files(package) / "sql" / f"{query.__name__}.sql"
        ).is_file()
    ):
        return None
    shared_sql_file = (
        resources.files("lapledger.sources") / "sql" / "shared_definitions.sql"
    )
    return f"{shared_sql_file.read_text('utf-8')}\nSELECT * FROM (\n{sql_file.read_text('utf-8')})"
