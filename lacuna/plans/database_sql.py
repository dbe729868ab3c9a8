"""DuckDB reference SQL for the queries on relational tables."""

from lacuna.plans.shared_sql import (
    IMPUTED_WITH_METHOD,
    IMPUTED,
    READINGS,
    RECORDS,
    RESULTS,
    format_each,
    union_all_sql,
)
from lacuna.schemas.climate import VARIABLES
from lacuna.schemas.trial import FEATURES, MEASURES

_FEATURES = format_each("{0}", FEATURES)
_CUSTOMER_RESULTS = (
    f"(SELECT * FROM staged_customers JOIN {RESULTS} USING (customer_id))"
)
_PRIMARY_KEYS = [
    ("staged_customers", "customer_id"),
    ("staged_results", "result_id"),
    ("staged_imputed", "imputed_result_id"),
]
_FOREIGN_KEYS = [
    ("staged_results", "customer_id", "staged_customers"),
    ("staged_imputed", "customer_id", "staged_customers"),
    ("staged_imputed", "method_id", "imputation_methods"),
]
_KEY_COUNTS = """
    SELECT '{0[0]}' AS table_name, '{0[1]}' AS column_name, {0[1]} AS key_value, count(*) AS rows FROM {0[0]}"""

NORMALIZE_CUSTOMER_TABLES = f"""
SELECT row_number() OVER (ORDER BY row_id) AS customer_id, customer_id AS result_id, {_FEATURES} FROM {RECORDS}
"""

KEY_VIOLATIONS = f"""
SELECT table_name, column_name, 'duplicate_key' AS violation, key_value, "rows"
FROM {union_all_sql(_KEY_COUNTS + " GROUP BY ALL", _PRIMARY_KEYS)} WHERE key_value IS NOT NULL AND "rows" > 1
UNION ALL
SELECT table_name, column_name, 'null_value', key_value, "rows"
FROM {union_all_sql(_KEY_COUNTS + " GROUP BY ALL", _PRIMARY_KEYS + _FOREIGN_KEYS)} WHERE key_value IS NULL
"""

FOREIGN_KEY_VIOLATIONS = f"""
SELECT * FROM {union_all_sql(_KEY_COUNTS + " ANTI JOIN {0[2]} USING ({0[1]}) GROUP BY ALL", _FOREIGN_KEYS)}
WHERE key_value IS NOT NULL
"""

_LOAD_COUNTS = """
    SELECT '{0[0]}' AS table_name, s AS staged_rows, s - d AS repeated_rows, d - k AS key_rejects,
        k - p AS reference_rejects, p AS published_rows
    FROM (SELECT (SELECT count(*) FROM {0[1]}) AS s, (SELECT count(*) FROM (SELECT DISTINCT * FROM {0[1]})) AS d,
        (SELECT count(*) FROM {0[2]}) AS k, (SELECT count(*) FROM {0[0]}) AS p)"""
_LOAD_STAGES = [
    ("customers", "staged_customers", "customers"),
    ("intervention_results", "results", "keyed_results"),
    ("imputation_methods", "imputation_methods", "imputation_methods"),
    ("imputed_intervention_results", "imputed", "keyed_imputed"),
]
_UNIQUE_KEY_ROWS = "(FROM (SELECT DISTINCT * FROM {0}) WHERE {1} IS NOT NULL QUALIFY count(*) OVER (PARTITION BY {1}) = 1)"

_PUBLISHED_CTES = f"""
WITH results AS {RESULTS}, imputed AS {IMPUTED},
customers AS {_UNIQUE_KEY_ROWS.format("staged_customers", "customer_id")},
keyed_results AS {_UNIQUE_KEY_ROWS.format("results", "result_id")},
keyed_imputed AS {_UNIQUE_KEY_ROWS.format("imputed", "imputed_result_id")},
intervention_results AS (SELECT * FROM keyed_results SEMI JOIN customers USING (customer_id)),
imputed_intervention_results AS (
    SELECT * FROM keyed_imputed SEMI JOIN customers USING (customer_id) SEMI JOIN imputation_methods USING (method_id))
"""

PUBLISH_CHECKED_TABLES = (
    f"{_PUBLISHED_CTES} SELECT * FROM {union_all_sql(_LOAD_COUNTS, _LOAD_STAGES)}"
)

EXPORT_SQL_REPORT = f"""{_PUBLISHED_CTES}
SELECT method_name, c.group_name, count(DISTINCT customer_id) AS customers, count(*) AS matches,
    avg(r.customer_satisfaction_after - r.customer_satisfaction_before) AS raw_satisfaction_change,
    avg(i.customer_satisfaction_after - i.customer_satisfaction_before) AS imputed_satisfaction_change
FROM customers c JOIN intervention_results r USING (customer_id)
    JOIN imputed_intervention_results i USING (customer_id) JOIN imputation_methods USING (method_id)
GROUP BY ALL
"""

PUBLISHED_SALES_BY_SEGMENT = f"""{_PUBLISHED_CTES}
SELECT customer_segment, avg(sales_before) AS avg_sales_before, avg(sales_after) AS avg_sales_after,
    avg(sales_after - sales_before) AS avg_sales_change
FROM customers JOIN intervention_results USING (customer_id) WHERE customer_segment IS NOT NULL GROUP BY ALL
"""

_FILLS = """
    SELECT customer_id, result_id, imputed_result_id, c.group_name, method_name AS method, '{0}' AS feature,
        i.{0} AS fill
    FROM customers c JOIN intervention_results r USING (customer_id)
        JOIN imputed_intervention_results i USING (customer_id) JOIN imputation_methods USING (method_id)
    WHERE r.{0} IS NULL"""

PUBLISHED_FILLS = f"{_PUBLISHED_CTES} SELECT * FROM {union_all_sql(_FILLS, MEASURES)}"

UPSERT_IMPUTED_VERSIONS = f"""
SELECT method_id, customer_id, method_name, imputed_result_id, {_FEATURES}
FROM {IMPUTED_WITH_METHOD} WHERE customer_id IS NOT NULL AND imputed_result_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY method_id, customer_id ORDER BY imputed_result_id DESC, {format_each("{0} DESC NULLS LAST", FEATURES)}) = 1
"""

UPSERT_CLIMATE_READINGS = f"""
SELECT station_id, split, observed_at, reading_id, {format_each("{0}", VARIABLES)}, received_at
FROM {READINGS} WHERE observed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, split, observed_at ORDER BY received_at DESC, reading_id DESC) = 1
"""

_DELIVERED_VALUES = union_all_sql(
    f"SELECT *, '{{0}}' AS variable, {{0}} AS value FROM {READINGS}", VARIABLES
)

CORRECTED_READINGS = f"""
SELECT station_id, split, observed_at, variable,
    CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'blanked' ELSE 'altered' END AS change,
    old_value, new_value
FROM (
    SELECT station_id, split, observed_at, variable,
        first(value ORDER BY received_at, reading_id) AS old_value,
        last(value ORDER BY received_at, reading_id) AS new_value
    FROM {_DELIVERED_VALUES} WHERE observed_at IS NOT NULL GROUP BY ALL)
WHERE old_value IS DISTINCT FROM new_value
"""

CUSTOMERS_BY_GROUP = (
    "SELECT group_name, count(*) AS customers FROM staged_customers GROUP BY ALL"
)

SALES_CHANGE_BY_SEGMENT = f"""
SELECT customer_segment, {format_each("avg(sales_{0}) AS avg_sales_{0}", ["before", "after", "change"])}
FROM (SELECT *, sales_after - sales_before AS sales_change FROM {_CUSTOMER_RESULTS})
WHERE customer_segment IS NOT NULL GROUP BY ALL
"""

PURCHASE_COUNTS_BY_GROUP = f"""
SELECT group_name, purchase_made, count(*) AS rows
FROM {_CUSTOMER_RESULTS} WHERE group_name IS NOT NULL AND purchase_made IS NOT NULL GROUP BY ALL
"""

ROWS_MISSING_SATISFACTION = f"""
SELECT customer_id, {_FEATURES} FROM {_CUSTOMER_RESULTS} WHERE customer_satisfaction_after IS NULL
ORDER BY ALL NULLS FIRST LIMIT 20
"""

RAW_VS_IMPUTED_SATISFACTION = f"""
SELECT customer_id, NULL::DOUBLE AS raw_customer_satisfaction_after,
    copies.customer_satisfaction_after AS gbt_imputed_customer_satisfaction_after
FROM {_CUSTOMER_RESULTS} matches JOIN {IMPUTED_WITH_METHOD} copies USING (customer_id)
WHERE method = 'gbt' AND matches.customer_satisfaction_after IS NULL
ORDER BY ALL NULLS FIRST LIMIT 20
"""

_AUDIT = f"""
    SELECT method, '{{0}}' AS feature,
        count(*) FILTER (raw.{{0}} = copy.{{0}}) AS kept,
        count(*) FILTER (raw.{{0}} IS NOT NULL AND raw.{{0}} IS DISTINCT FROM copy.{{0}}) AS changed,
        count(*) FILTER (raw.{{0}} IS NULL AND copy.{{0}} IS NOT NULL) AS filled,
        count(*) FILTER (raw.{{0}} IS NULL AND copy.{{0}} IS NULL) AS still_missing
    FROM {_CUSTOMER_RESULTS} raw JOIN {IMPUTED_WITH_METHOD} copy USING (customer_id) GROUP BY ALL"""

IMPUTATION_AUDIT = f"SELECT * FROM {union_all_sql(_AUDIT, FEATURES)}"

SALES_CHANGE_BY_METHOD = f"""
WITH changes AS (
    SELECT method, customer_segment, count(sales_after - sales_before) AS pairs,
        avg(sales_after - sales_before) AS avg_sales_change
    FROM (SELECT *, 'observed_only' AS method FROM {_CUSTOMER_RESULTS} UNION ALL BY NAME SELECT * FROM {IMPUTED_WITH_METHOD})
    WHERE customer_segment IS NOT NULL GROUP BY ALL)
SELECT changes.*, changes.avg_sales_change - observed.avg_sales_change AS difference_from_observed
FROM changes LEFT JOIN (SELECT * FROM changes WHERE method = 'observed_only') observed USING (customer_segment)
"""
