"""Read and write Parquet tables by name. For atomic multi-table writes, see :mod:`lacuna.sources.snapshots`."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lacuna.session import run_concurrently
from lacuna.sources.files import require_safe_overwrite
from lacuna.sources.workspace import get_shared_folder


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.parquet(table_path(folder, name))


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    require_safe_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), within: str | None = None
) -> DataFrame:
    """Stage an intermediate result as Parquet in the shared directory, or in the scratch directory ``within``.

    Unlike a checkpoint, the output is compressed and supports column pruning.
    """
    return write_table(
        df,
        within or get_shared_folder(df.sparkSession),
        f"stage-{uuid.uuid4().hex}",
        partition_by,
    )


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently and return DataFrames backed by the written files."""
    written_dfs = run_concurrently(
        spark, *(partial(write_table, df, folder, name) for name, df in tables.items())
    )
    return dict(zip(tables, written_dfs))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. Uses Arrow so that the plan needs no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
