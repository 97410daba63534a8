"""The ready-made queries, each a function of a session and a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "history",
    "explore",
    "market",
    "places",
    "identity",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """The public functions of every package's `queries` module, by name."""
    modules = [import_module(f"lotledger.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """The query's result stated in plain DuckDB SQL, to check it against; None if it has no such form."""
    statement = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
