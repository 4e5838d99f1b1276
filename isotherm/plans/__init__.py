"""Self-contained entry points that run each job on a dataset directory (see `sources.dataset`).

Each plan is a function of `(spark, data_dir)` that returns a DataFrame. Plans that write use a new
directory under `spark.checkpoint.dir` and never modify the dataset. `sql/` contains DuckDB
reference queries for most plans; the tests compare the results of the two.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PLAN_MODULES = (
    "responses",
    "publishing",
    "storing",
    "upkeep",
    "auditing",
    "climate",
    "live",
    "learning",
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _PLAN_MODULES
    ]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
