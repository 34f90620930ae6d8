"""Built-in reports and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the lender's tables as ``<name>.parquet``. Queries that also write outputs use a
new directory under ``spark.checkpoint.dir``. To set the output path, call the job in
:mod:`creditloom.plans` or :mod:`creditloom.streaming`, or use the command line.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        queries |= dict(inspect.getmembers(module, _is_query))
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return member.__annotations__ == {
        "spark": SparkSession,
        "data_dir": str,
        "return": DataFrame,
    }
