"""Look up and run queries by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lacuna.plans import (
    database,
    diagnosis,
    drift,
    files,
    imputation,
    prediction,
    preparation,
    series,
    streams,
    whole_jobs,
)
from lacuna.sources.files import require_safe_overwrite

_MODULES = (
    files,
    whole_jobs,
    database,
    diagnosis,
    preparation,
    imputation,
    drift,
    prediction,
    series,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if not name.startswith("_")
        and getattr(member, "__module__", None) == module.__name__
    }


def run_query(
    spark: SparkSession, name: str, folder: str, output: str | None = None
) -> DataFrame:
    """Run a query on a folder of tables and, if ``output`` is given, write the result there as Parquet."""
    result = named_queries()[name](spark, folder)
    if output is None:
        return result
    require_safe_overwrite(spark, output)
    result.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
