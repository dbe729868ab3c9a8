"""Queries that validate, load, upsert and report on relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.jobs import trial_reports
from lacuna.jobs.database import (
    REPORTS,
    export_sql,
    publish_with_quarantine,
    build_raw_tables,
)
from lacuna.jobs.deliveries import ImputedStore, ReadingStore
from lacuna.operators.changes import changed_cells, revised_rows
from lacuna.operators.constraints import all_foreign_key_violations, all_key_violations
from lacuna.operators.relational import join_on_key
from lacuna.operators.slicing import with_row_id
from lacuna.plans import inputs
from lacuna.schemas.climate import ARRIVAL_ORDER, FEED_LAYOUT, VARIABLES
from lacuna.schemas.trial import (
    CONSTRAINTS,
    CUSTOMERS,
    FEATURES,
    IMPUTED,
    METHODS,
    RESULTS,
    STAGED_NAMES,
)
from lacuna.sources.buckets import Table
from lacuna.sources.snapshots import Snapshot
from lacuna.sources.tables import write_tables
from lacuna.sources.workspace import materialize, new_temp_path
from lacuna.streaming.replay import split_batches_by_time

# Pre-aggregate both sides per customer to avoid join fan-out when a customer has many results.
SATISFACTION_CHANGE_BY_METHOD = """
WITH raw AS (
    SELECT customer_id, count(*) AS n, count(change) AS known, sum(change) AS total
    FROM (SELECT *, customer_satisfaction_after - customer_satisfaction_before AS change FROM intervention_results)
    GROUP BY customer_id),
imputed AS (
    SELECT customer_id, method_id, count(*) AS n, count(change) AS known, sum(change) AS total
    FROM (
        SELECT *, customer_satisfaction_after - customer_satisfaction_before AS change
        FROM imputed_intervention_results)
    GROUP BY customer_id, method_id),
totals AS (
    SELECT method_id, group_name, count(*) AS customers, sum(raw.n * imputed.n) AS matches,
        try_divide(sum(raw.total * imputed.n), sum(raw.known * imputed.n)) AS raw_satisfaction_change,
        try_divide(sum(imputed.total * raw.n), sum(imputed.known * raw.n)) AS imputed_satisfaction_change
    FROM customers JOIN raw USING (customer_id) JOIN imputed USING (customer_id)
    GROUP BY method_id, group_name)
SELECT method_name, totals.* EXCEPT (method_id) FROM totals JOIN imputation_methods USING (method_id)
ORDER BY method_name, group_name
"""


def normalize_customer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Assign IDs to the flat records, write them as customer and result tables, and return the two joined."""
    records_with_ids = materialize(
        with_row_id(inputs.records(spark, folder), [inputs.RECORD_KEY], "customer_id")
    )
    tables = write_tables(
        spark, build_raw_tables(records_with_ids), new_temp_path(spark, "normalized")
    )
    return join_on_key(list(tables.values()), "customer_id").select(
        "customer_id", "result_id", *FEATURES
    )


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys and null keys in the staged tables."""
    violations = all_key_violations(
        inputs.read_staged_tables(spark, folder, CUSTOMERS, RESULTS, IMPUTED),
        CONSTRAINTS,
    )
    return violations.replace(STAGED_NAMES, subset=["table_name"])


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys in the staged tables."""
    violations = all_foreign_key_violations(
        inputs.read_staged_tables(spark, folder), CONSTRAINTS
    )
    return violations.replace(STAGED_NAMES, subset=["table_name"])


def publish_checked_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged rows that satisfy the constraints and return each table's row counts by outcome."""
    return publish_with_quarantine(
        inputs.read_staged_tables(spark, folder), new_temp_path(spark, "published")
    )


def export_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the validated tables, then export a SQL report of satisfaction change by method and group."""
    database = inputs.published(spark, folder)
    return export_sql(
        spark, database, SATISFACTION_CHANGE_BY_METHOD, new_temp_path(spark, "report")
    )


def published_sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the validated tables, then compute average sales per segment using a shuffle-free bucketed join."""
    tables = _load_published_tables(spark, folder)
    return trial_reports.sales_change_by_segment(tables[CUSTOMERS], tables[RESULTS])


def published_fills(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the validated tables, then join them to list each method's imputed value for every missing measure."""
    tables = _load_published_tables(spark, folder)
    imputed_results = trial_reports.with_method_names(tables[IMPUTED], tables[METHODS])
    return trial_reports.get_imputed_measures(
        tables[CUSTOMERS], tables[RESULTS], imputed_results
    )


def upsert_imputed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert one batch per imputation method, replay the first batch and return the stored table."""
    methods_df, imputed_df = inputs.read_staged_tables(
        spark, folder, METHODS, IMPUTED
    ).values()
    store = ImputedStore(methods_df, new_temp_path(spark, "imputed-store"))
    method_ids = sorted(
        row.method_id for row in methods_df.select("method_id").collect()
    )
    for method_id in method_ids + method_ids[:1]:
        store.deliver(
            imputed_df.filter(F.col("method_id") == method_id), f"method_{method_id}"
        )
    store.deliver(
        imputed_df.filter(F.isnull("method_id") | ~F.col("method_id").isin(method_ids)),
        "no_method",
    )
    return store.table.read()


def upsert_climate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the readings in several batches, replay the first batch and return the stored series."""
    store = ReadingStore(spark, new_temp_path(spark, "reading-store"))
    batches = list(
        enumerate(split_batches_by_time(inputs.readings(spark, folder), "received_at"))
    )
    for batch_id, batch_df in batches + batches[:1]:
        store.deliver(batch_df, f"delivery_{batch_id}")
    return store.table.read()


def corrected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each reading's first and latest versions and list the values that were filled, blanked or altered."""
    readings_df = inputs.readings(spark, folder).filter(F.isnotnull(FEED_LAYOUT.time))
    changes = changed_cells(
        revised_rows(readings_df, [*FEED_LAYOUT.keys, FEED_LAYOUT.time], ARRIVAL_ORDER),
        VARIABLES,
        "double",
    )
    return changes.select(
        "key.*",
        F.col("column_name").alias("variable"),
        "change",
        "old_value",
        "new_value",
    )


def customers_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the customer count for each trial group."""
    return _export_report(spark, folder, "query_1", CUSTOMERS)


def sales_change_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return each segment's average sales before and after the trial, and the average change."""
    return _export_report(spark, folder, "query_2", CUSTOMERS, RESULTS)


def purchase_counts_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return purchase and non-purchase counts for each trial group."""
    return _export_report(spark, folder, "query_3", CUSTOMERS, RESULTS)


def rows_missing_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the first 20 records with a missing post-trial satisfaction score."""
    return _export_report(spark, folder, "query_4", CUSTOMERS, RESULTS)


def raw_vs_imputed_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the first 20 missing satisfaction scores with their GBT-imputed values."""
    return _export_report(
        spark, folder, "query_5", CUSTOMERS, RESULTS, METHODS, IMPUTED
    )


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each imputed dataset preserved the observed values and filled the missing ones."""
    customers, results = inputs.read_staged_tables(
        spark, folder, CUSTOMERS, RESULTS
    ).values()
    return trial_reports.imputation_audit(
        customers, results, inputs.read_imputed_results(spark, folder)
    )


def sales_change_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sales change per segment across imputation methods."""
    customers, results = inputs.read_staged_tables(
        spark, folder, CUSTOMERS, RESULTS
    ).values()
    return trial_reports.sales_change_by_method(
        customers, results, inputs.read_imputed_results(spark, folder)
    )


def _load_published_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    return Snapshot.open(spark, inputs.published(spark, folder)).stored


def _export_report(
    spark: SparkSession, folder: str, report: str, *tables: str
) -> DataFrame:
    return REPORTS[report].export(
        inputs.read_staged_tables(spark, folder, *tables),
        new_temp_path(spark, "report"),
    )
