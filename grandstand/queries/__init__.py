"""Ready-made runs of every job and report on a folder of recorded tables.

Each is a function of ``(spark, sf_dir)``, where ``sf_dir`` holds the tables as ``NAME.parquet``.
Jobs write to a new folder below ``spark.checkpoint.dir`` and return what they stored.

Where SQL can state the result of a function ``name``, the constant ``NAME_SQL`` beside it does so
for DuckDB, as directly as possible and with no regard for scale. The tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grandstand.queries import (
    audience,
    counting,
    delivery,
    events,
    health,
    incidents,
    ingest,
    live,
    models,
    relay,
    subscribers,
)

_QUERY_MODULES = (
    ingest,
    events,
    counting,
    live,
    relay,
    delivery,
    health,
    incidents,
    audience,
    subscribers,
    models,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def stated_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(
        inspect.getmodule(catalog()[query_name]), f"{query_name.upper()}_SQL", None
    )
