"""Named queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

Queries that write output use a new scratch directory under ``spark.checkpoint.dir``. Where a query
can be expressed in plain SQL, an adjacent ``<QUERY>_SQL`` constant holds a DuckDB reference
implementation, which is not designed to scale. The tests compare the two results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "trip_quality",
    "trip_reports",
    "trip_rankings",
    "trip_tiers",
    "trip_views",
    "trip_jobs",
    "zone_files",
    "layouts",
    "streams",
    "census_files",
    "census_profiles",
    "census_features",
    "income_models",
    "scores",
    "gradients",
    "matrices",
)


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
