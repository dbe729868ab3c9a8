"""Load the trial's four keyed tables with constraint validation, and export the standard reports.

Raw and imputed values are stored in separate tables, so the original missing values stay visible.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.columns import is_missing, alias_columns
from lacuna.jobs import trial_reports as reports
from lacuna.jobs.handover import read_completed_copy
from lacuna.jobs.ingest import ingest_customer_files
from lacuna.jobs.notes import write_notes
from lacuna.operators import constraints
from lacuna.operators.changes import change_counts, changed_rows
from lacuna.operators.ordering import report_order
from lacuna.operators.relational import join_on_key, normalize_entities
from lacuna.operators.reshape import nan_to_null, union_with_label
from lacuna.schemas.trial import (
    CONSTRAINTS,
    CUSTOMERS,
    FEATURES,
    IMPUTED,
    METHODS,
    RAW_TABLES,
    RESULTS,
)
from lacuna.session import run_concurrently
from lacuna.sources.buckets import Table
from lacuna.sources.csv import export
from lacuna.sources.snapshots import Snapshot, publish_tables
from lacuna.sources.tables import create_literal_table, write_table
from lacuna.sources.versions import VersionHistory

Tables = Mapping[str, DataFrame]

STORED_METHOD = "gbt"
QUARANTINE = "quarantine"


class Report(NamedTuple):
    """A standard report definition: its output folder, query function and export sort order."""

    folder: str
    compute: Callable[[Mapping[str, Table]], DataFrame]
    order: Sequence[str] = ()
    descending: Sequence[str] = ()

    def export(self, tables: Mapping[str, Table], output: str) -> DataFrame:
        return export(
            self.compute(tables),
            f"{output}/{self.folder}",
            report_order(self.order, self.descending),
        )


REPORTS = {
    "query_1": Report(
        "query_1_customers_by_group",
        lambda tables: reports.customers_by_group(tables[CUSTOMERS]),
        order=["customers", "group_name"],
        descending=["customers"],
    ),
    "query_2": Report(
        "query_2_sales_change_by_segment",
        lambda tables: reports.sales_change_by_segment(
            tables[CUSTOMERS], tables[RESULTS]
        ),
        order=["avg_sales_change", "customer_segment"],
        descending=["avg_sales_change"],
    ),
    "query_3": Report(
        "query_3_purchase_counts_by_group",
        lambda tables: reports.purchase_counts_by_group(
            tables[CUSTOMERS], tables[RESULTS]
        ),
        order=["group_name", "purchase_made"],
    ),
    "query_4": Report(
        "query_4_rows_with_missing_satisfaction_after",
        lambda tables: reports.rows_missing_value(tables[CUSTOMERS], tables[RESULTS]),
    ),
    "query_5": Report(
        "query_5_raw_null_vs_imputed_values",
        lambda tables: reports.raw_vs_imputed(
            tables[CUSTOMERS],
            tables[RESULTS],
            reports.with_method_names(tables[IMPUTED], tables[METHODS]),
            STORED_METHOD,
        ),
    ),
}


def run_customer_database(
    spark: SparkSession, source: str, completed_copy: str, output: str
) -> DataFrame:
    """Load raw customer files and their stored imputed copy, then export the reports and notes.

    Returns one row per customer, joined from the published tables.
    """
    snapshot = load_database(spark, source, completed_copy, output)
    tables = snapshot.stored
    export_reports(tables, output)
    write_notes(
        spark,
        output,
        {"Rows per table": dict(constraints.table_row_counts(snapshot).collect())},
    )
    output_cols = F.col("method").alias("method_name"), F.col(
        reports.SATISFACTION
    ).alias(f"imputed_{reports.SATISFACTION}")
    copies = reports.with_method_names(tables[IMPUTED], tables[METHODS])
    imputed = copies.transform(
        lambda df: df.select("customer_id", "imputed_result_id", *output_cols)
    )
    return join_on_key(
        [tables[CUSTOMERS], tables[RESULTS], imputed], "customer_id"
    ).select(
        "customer_id",
        "result_id",
        "imputed_result_id",
        "method_name",
        *FEATURES,
        f"imputed_{reports.SATISFACTION}",
    )


def load_database(
    spark: SparkSession, source: str, completed_copy: str, output: str
) -> Snapshot:
    """Ingest raw customer files and publish them with the imputed copy read by :func:`read_completed_copy`.

    A copy with more records than there are customers violates a foreign key and is rejected.
    """
    records = ingest_customer_files(spark, source, output)
    return publish_database(
        records, {STORED_METHOD: read_completed_copy(spark, completed_copy)}, output
    )


def export_sql(
    spark: SparkSession,
    database: str,
    sql: str,
    output: str,
    version: int | None = None,
) -> DataFrame:
    """Run a query over the four tables published in ``database``, export its result as CSV, and return it.

    Only read-only queries are accepted. All tables come from the same snapshot: the latest, or ``version``.
    """
    return export(Snapshot.open(spark, database, version).query(sql), output)


def build_raw_tables(records: DataFrame) -> dict[str, DataFrame]:
    """Normalize flat records with a ``customer_id`` into the customer and result tables."""
    return normalize_entities(nan_to_null(records), "customer_id", RAW_TABLES)


def build_imputed_version_tables(
    spark: SparkSession, copies: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the method and imputed result tables from imputed copies. With one copy, row ids equal customer ids."""
    methods = create_literal_table(
        spark, enumerate(copies, start=1), "method_id bigint, method_name string"
    )
    method_id = F.array_position(F.lit(list(copies)), F.col("method"))
    row_id = (F.col("customer_id") - 1) * len(copies) + method_id
    imputed_df = union_with_label(copies, "method").select(
        row_id.alias("imputed_result_id"),
        method_id.alias("method_id"),
        "customer_id",
        *FEATURES,
    )
    return {METHODS: methods, IMPUTED: nan_to_null(imputed_df)}


def publish_database(
    records: DataFrame, copies: Mapping[str, DataFrame], output: str
) -> Snapshot:
    """Split flat records and their imputed copies into the four tables and publish via :func:`replace_database`."""
    return replace_database(
        build_raw_tables(records)
        | build_imputed_version_tables(records.sparkSession, copies),
        output,
    )


def replace_database(
    tables: Tables, location: str, on_written: Callable[[str], None] | None = None
) -> Snapshot:
    """Atomically replace the four tables, bucketed by customer.

    Raises before writing anything if a constraint would be violated. After a failure at any later point, readers still
    see the previous snapshot, and the call is safe to retry.
    """
    ordered_tables = {name: nan_to_null(tables[name]) for name in CONSTRAINTS}
    constraints.require_valid(ordered_tables, CONSTRAINTS)
    return publish_tables(
        tables[CUSTOMERS].sparkSession,
        ordered_tables,
        location,
        reports.KEY,
        on_written,
    )


def restore_database(spark: SparkSession, database: str, version: int) -> DataFrame:
    """Restore an earlier version and return its :func:`database_profile`."""
    VersionHistory(spark, database).restore(version)
    return database_profile(spark, database)


def database_profile(
    spark: SparkSession, database: str, version: int | None = None
) -> DataFrame:
    """Return ``rows``, ``missing_cells`` and the primary key range for each ``table_name`` in a snapshot."""

    def profile_table(table: DataFrame, key: str) -> DataFrame:
        missing_cells = sum(
            F.count_if(is_missing(table, name)) for name in table.columns
        )
        metrics = {
            "rows": F.count("*"),
            "missing_cells": missing_cells,
            "min_key": F.min(key),
            "max_key": F.max(key),
        }
        return table.agg(*alias_columns(metrics))

    tables = Snapshot.open(spark, database, version)
    return union_with_label(
        {
            name: profile_table(tables[name], CONSTRAINTS[name].primary_key)
            for name in tables
        },
        "table_name",
    )


def database_changes(
    spark: SparkSession,
    database: str,
    output: str,
    since: int | None = None,
    version: int | None = None,
) -> DataFrame:
    """Diff two snapshots to show what changed, and therefore what restoring the earlier one would undo.

    Compares ``version`` (default: latest) with ``since`` (default: the preceding version; 0 is an empty database).
    Each table's :func:`changed_rows` are stored as ``<table>_changes``. Returns their counts per ``table_name``.
    """
    snapshot = Snapshot.open(spark, database, version)
    since = snapshot.version.number - 1 if since is None else since
    baseline = dict(Snapshot.open(spark, database, since)) if since else {}

    def diff_table(name: str, table: DataFrame) -> DataFrame:
        changes = changed_rows(
            baseline.get(name, table.limit(0)), table, [CONSTRAINTS[name].primary_key]
        )
        return change_counts(write_table(changes, output, f"{name}_changes"))

    counts = run_concurrently(
        spark, *(partial(diff_table, name, table) for name, table in snapshot.items())
    )
    return union_with_label(dict(zip(snapshot, counts)), "table_name")


def get_valid_tables(staged: Tables) -> dict[str, DataFrame]:
    """Filter each staged table to the rows that satisfy the constraints."""
    return {
        name: constraints.accepted_rows(df)
        for name, df in _screen_staged_tables(staged).items()
    }


def publish_with_quarantine(staged: Tables, output: str) -> DataFrame:
    """Replace the four tables with the valid staged rows, quarantine the rest, and return the validation counts."""
    spark = staged[CUSTOMERS].sparkSession
    validated = _screen_staged_tables(staged)
    accepted = {name: constraints.accepted_rows(df) for name, df in validated.items()}
    snapshot, _ = run_concurrently(
        spark,
        lambda: publish_tables(spark, accepted, output, reports.KEY),
        lambda: write_table(constraints.quarantine(validated), output, QUARANTINE),
    )
    row_counts = constraints.table_row_counts(snapshot).withColumnRenamed(
        "rows", "published_rows"
    )
    return constraints.validation_counts(validated).join(row_counts, "table_name")


def export_reports(tables: Mapping[str, Table], output: str) -> None:
    """Write the five standard reports as CSV."""
    exports = [partial(report.export, tables, output) for report in REPORTS.values()]
    run_concurrently(tables[METHODS].sparkSession, *exports)


def _screen_staged_tables(staged: Tables) -> dict[str, DataFrame]:
    return constraints.validate_tables(
        {name: staged[name] for name in CONSTRAINTS}, CONSTRAINTS
    )
