"""Reports over the trial's published or staged keyed tables.

Staged tables may have duplicate keys on both sides of a join, and every matching pair counts. To keep the cost of a
skewed key linear rather than quadratic, each side is pre-aggregated to counts and sums per key, which are then
multiplied. Published tables are bucketed by that key, so neither step needs a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import is_missing, alias_columns, present, explode_records
from lacuna.operators.drift import OBSERVED_ONLY, observed_value
from lacuna.operators.joins import Lookup
from lacuna.operators.relational import join_first_n, join_on_key
from lacuna.operators.reshape import nan_to_null
from lacuna.schemas.trial import CUSTOMER_FEATURES, FEATURES, MEASURES, RESULT_FEATURES
from lacuna.sources.buckets import Table, all_rows

KEY = "customer_id"
SATISFACTION = "customer_satisfaction_after"
SPOT_CHECK_ROWS = 20


def with_method_names(imputed: Table, methods: DataFrame) -> Table:
    """Add the method name to imputed rows as ``method``, dropping rows with an unknown method."""
    method_lookup = Lookup.of(methods.withColumnRenamed("method_name", "method"))
    return imputed.transform(
        lambda df: method_lookup.attach_to(df, ["method_id"], "inner")
    )


def customers_by_group(customers: Table) -> DataFrame:
    """Count customers per trial group, including the null group."""
    return (
        all_rows(customers).groupBy("group_name").agg(F.count("*").alias("customers"))
    )


def sales_change_by_segment(customers: Table, results: Table) -> DataFrame:
    """Compute average sales and the average sales change per segment.

    The change only covers results with both sales values, so it may differ from the difference of the averages.
    """
    return _sales_by_segment(customers, results).drop("pairs")


def purchase_counts_by_group(customers: Table, results: Table) -> DataFrame:
    """Count results per trial group and purchase flag, where both are non-null."""
    join_inputs = [
        _count_by_customer_value(customers, "group_name", "members"),
        _count_by_customer_value(results, "purchase_made", "count"),
    ]
    match_count = F.sum(F.col("members") * F.col("count")).alias("rows")
    return (
        join_on_key(join_inputs, KEY)
        .groupBy("group_name", "purchase_made")
        .agg(match_count)
    )


def rows_missing_value(
    customers: Table,
    results: Table,
    column: str = SATISFACTION,
    n: int = SPOT_CHECK_ROWS,
) -> DataFrame:
    """Return the first ``n`` joined customer and result records where the result's ``column`` is missing."""

    def filter_missing(df: DataFrame) -> DataFrame:
        return nan_to_null(
            df.filter(is_missing(df, column)).select(KEY, *RESULT_FEATURES)
        )

    customer_features = customers.transform(
        lambda df: df.select(KEY, *CUSTOMER_FEATURES)
    )
    return join_first_n([customer_features, results.transform(filter_missing)], KEY, n)


def raw_vs_imputed(
    customers: Table,
    results: Table,
    imputed: Table,
    method: str,
    column: str = SATISFACTION,
    n: int = SPOT_CHECK_ROWS,
) -> DataFrame:
    """Return the first ``n`` missing values of a result column alongside the values imputed by ``method``."""

    def select_missing(df: DataFrame) -> DataFrame:
        return df.filter(is_missing(df, column)).select(
            KEY, present(df, column).alias(f"raw_{column}")
        )

    def select_imputed(df: DataFrame) -> DataFrame:
        imputed_value = present(df, column).alias(f"{method}_imputed_{column}")
        return df.filter(F.col("method") == method).select(KEY, imputed_value)

    customer_keys = customers.transform(lambda df: df.select(KEY))
    return join_first_n(
        [
            customer_keys,
            results.transform(select_missing),
            imputed.transform(select_imputed),
        ],
        KEY,
        n,
    )


def get_imputed_measures(customers: Table, results: Table, imputed: Table) -> DataFrame:
    """Return the imputed value (``fill``) for each result's missing measures, once per imputed row of its customer."""
    missing_measures = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in MEASURES))
    )
    imputed_values = F.create_map(
        *(expr for name in MEASURES for expr in (F.lit(name), F.col(name)))
    ).alias("fills")
    join_inputs = [
        customers.transform(lambda df: df.select(KEY, "group_name")),
        results.transform(
            lambda df: nan_to_null(df).select(
                KEY, "result_id", F.explode(missing_measures).alias("feature")
            )
        ),
        imputed.transform(
            lambda df: nan_to_null(df).select(
                KEY, "imputed_result_id", "method", imputed_values
            )
        ),
    ]
    id_cols = [KEY, "result_id", "imputed_result_id", "group_name", "method", "feature"]
    return join_on_key(join_inputs, KEY).select(
        *id_cols, F.col("fills")[F.col("feature")].alias("fill")
    )


def sales_change_by_method(
    customers: DataFrame, results: DataFrame, imputed: DataFrame
) -> DataFrame:
    """Compute the average sales change per method and segment, and its difference from the observed average."""
    observed_stats = _sales_by_segment(customers, results).withColumn(
        "method", F.lit(OBSERVED_ONLY)
    )
    change = _sales_columns(imputed)["change"]
    imputed_stats = (
        imputed.dropna(subset=["customer_segment"])
        .groupBy("method", "customer_segment")
        .agg(F.count(change).alias("pairs"), F.avg(change).alias("avg_sales_change"))
    )
    difference = F.col("avg_sales_change") - observed_value(
        "avg_sales_change", ["customer_segment"]
    )
    return imputed_stats.unionByName(
        observed_stats.select(*imputed_stats.columns)
    ).withColumn("difference_from_observed", difference)


def imputation_audit(
    customers: DataFrame, results: DataFrame, imputed: DataFrame
) -> DataFrame:
    """Count the values that were ``kept``, ``changed``, ``filled`` or are ``still_missing``, per method and feature."""
    raw_counts = _count_non_null_features(
        customers, CUSTOMER_FEATURES, "customers"
    ).join(_count_non_null_features(results, RESULT_FEATURES, "results"), KEY)
    # Per customer, count the joined customer-result pairs and use the join fan-out to count those with each feature.
    fanout = {
        name: F.col("results" if name in CUSTOMER_FEATURES else "customers")
        for name in FEATURES
    }
    pair_count = F.col("customers") * F.col("results")

    def build_audit_metrics(name: str) -> dict[str, Column]:
        raw_non_null = F.col(f"held_{name}") * fanout[name]
        imputed_non_null = F.col(f"copy_held_{name}")
        return {
            "feature": F.lit(name),
            "observed": F.sum(raw_non_null * F.col("copies")),
            "filled": F.sum((pair_count - raw_non_null) * imputed_non_null),
            "still_missing": F.sum(
                (pair_count - raw_non_null) * (F.col("copies") - imputed_non_null)
            ),
        }

    joined_df = _count_non_null_features(
        imputed, FEATURES, "copies", ["method"], "copy_held_"
    ).join(raw_counts, KEY)
    totals = joined_df.groupBy("method").agg(
        explode_records(map(build_audit_metrics, FEATURES))
    )

    join_keys = [KEY, "feature", "number", "text"]
    raw_cells = _unpivot_non_null_cells(customers, CUSTOMER_FEATURES).unionByName(
        _unpivot_non_null_cells(results, RESULT_FEATURES)
    )
    cell_fanout = F.when(
        F.col("feature").isin(CUSTOMER_FEATURES), F.col("results")
    ).otherwise(F.col("customers"))
    weighted_counts = (
        raw_cells.groupBy(*join_keys)
        .count()
        .join(raw_counts, KEY)
        .select(*join_keys, (F.col("count") * cell_fanout).alias("raw"))
    )
    unchanged_cells = (
        _unpivot_non_null_cells(imputed, FEATURES, "method")
        .groupBy(*join_keys, "method")
        .count()
        .join(weighted_counts, join_keys)
    )
    unchanged_counts = unchanged_cells.groupBy("method", "feature").agg(
        F.sum(F.col("raw") * F.col("count")).alias("kept")
    )

    kept_count = F.zeroifnull("kept")
    return totals.join(unchanged_counts, ["method", "feature"], "left").select(
        "method",
        "feature",
        kept_count.alias("kept"),
        (F.col("observed") - kept_count).alias("changed"),
        "filled",
        "still_missing",
    )


def _sales_columns(df: DataFrame) -> dict[str, Column]:
    before = present(df, "sales_before")
    after = present(df, "sales_after")
    return {"before": before, "after": after, "change": after - before}


def _count_by_customer_value(table: Table, column: str, count_alias: str) -> Table:
    """Count rows per customer and non-null value of ``column``."""
    return table.transform(
        lambda df: df.dropna(subset=[column])
        .groupBy(KEY, column)
        .agg(F.count("*").alias(count_alias))
    )


def _sales_by_segment(customers: Table, results: Table) -> DataFrame:
    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        return df.groupBy(KEY).agg(
            *(
                F.sum(value).alias(f"{name}_sum")
                for name, value in _sales_columns(df).items()
            ),
            *(
                F.count(value).alias(f"{name}_count")
                for name, value in _sales_columns(df).items()
            ),
        )

    def weighted_sum(column: str) -> Column:
        return F.sum(F.col("count") * F.col(column))

    averages = {
        f"avg_sales_{name}": F.try_divide(
            weighted_sum(f"{name}_sum"), weighted_sum(f"{name}_count")
        )
        for name in ("before", "after", "change")
    }
    joined_df = join_on_key(
        [
            _count_by_customer_value(customers, "customer_segment", "count"),
            results.transform(aggregate_by_customer),
        ],
        KEY,
    )
    return joined_df.groupBy("customer_segment").agg(
        *alias_columns(averages), weighted_sum("change_count").alias("pairs")
    )


def _count_non_null_features(
    table: DataFrame,
    features: list[str],
    count_alias: str,
    group_cols: Sequence[str] = (),
    prefix: str = "held_",
) -> DataFrame:
    """Count rows and each feature's non-missing values, grouped by customer and ``group_cols``."""
    non_null_counts = (
        F.count(present(table, name)).alias(prefix + name) for name in features
    )
    return table.groupBy(KEY, *group_cols).agg(
        F.count("*").alias(count_alias), *non_null_counts
    )


def _unpivot_non_null_cells(
    table: DataFrame, features: list[str], *id_cols: str
) -> DataFrame:
    """Unpivot the features to one row per non-missing cell.

    Whichever of ``number`` and ``text`` does not apply is set to a constant, so both can be used as join keys.
    """
    cells = (
        {
            "feature": F.lit(name),
            "number": present(table, name) if name in MEASURES else F.lit(0.0),
            "text": F.lit("") if name in MEASURES else F.col(name),
        }
        for name in features
    )
    return table.select(KEY, *id_cols, explode_records(cells)).dropna(
        subset=["number", "text"]
    )
