"""Fit and save the boosted imputer once, then apply it to later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.imputation.boosted import BoostedImputer
from lacuna.jobs.ingest import ingest_customer_files, without_position
from lacuna.sources.tables import write_table


def fit_imputer(spark: SparkSession, table: str, key: str, imputer: str) -> DataFrame:
    """Fit a model per feature of a Parquet table, save to the ``imputer`` folder, and return the medians and modes."""
    model = BoostedImputer.fit(spark.read.parquet(table), key)
    model.save(imputer)
    return model.fills


def apply_imputer(
    spark: SparkSession, source: str, imputer: str, output: str
) -> DataFrame:
    """Ingest raw customer files, apply a saved imputer, and write and return the ``completed`` table."""
    records = without_position(ingest_customer_files(spark, source, output))
    return write_table(
        BoostedImputer.load(spark, imputer).complete(records, "customer_id"),
        output,
        "completed",
    )
