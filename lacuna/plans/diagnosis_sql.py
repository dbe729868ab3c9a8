"""DuckDB SQL for the missingness diagnosis queries."""

from lacuna.plans.shared_sql import (
    MEASURE_CELLS,
    READINGS,
    RECORD_MISSING_FLAGS,
    RECORDS,
    RESPONSE_FEATURES,
    RESPONSE_NUMERIC_FEATURES,
    RESPONSE_TEXT_FEATURES,
    RESPONSES,
    TEXT_CELLS,
    cells,
    chi_square_tail_sql,
    correlation,
    format_each,
    union_all_sql,
)
from lacuna.schemas.climate import VARIABLES
from lacuna.schemas.trial import FEATURES, MEASURES

_PAIR = "missing_feature, comparison_feature"
_RESPONSE_MISSING_FLAGS = union_all_sql(
    f"SELECT response_id AS row_id, '{{0}}' AS feature, {{0}} IS NULL AS missing FROM {RESPONSES}",
    RESPONSE_FEATURES,
)
_RESPONSE_NUMERIC_CELLS = cells(
    RESPONSES, RESPONSE_NUMERIC_FEATURES, "response_id AS row_id"
)
_RESPONSE_TEXT_CELLS = cells(RESPONSES, RESPONSE_TEXT_FEATURES, "response_id AS row_id")


def missing_counts_sql(table: str) -> str:
    """Build SQL for the row count, missing count and missing percentage of each trial feature."""
    stats_template = """
        SELECT '{0}' AS feature, count(*) AS rows, count(*) - count({0}) AS missing_count,
            100 * missing_count / nullif(count(*), 0) AS missing_percent
        FROM source"""
    return f"WITH source AS {table} SELECT * FROM {union_all_sql(stats_template, FEATURES)}"


def _split_by_missingness_sql(missing_flags: str, value_cells: str) -> str:
    return f"""(
        SELECT gaps.feature AS missing_feature, other.feature AS comparison_feature, missing AS second, value
        FROM {missing_flags} gaps JOIN {value_cells} other USING (row_id) WHERE gaps.feature <> other.feature)"""


def _categories_by_missingness_sql(missing_flags: str, text_cells: str) -> str:
    return f"(SELECT * EXCLUDE (value), coalesce(value, 'Missing') AS category FROM {_split_by_missingness_sql(missing_flags, text_cells)})"


def _mann_whitney_sql(samples: str, group_by: str) -> str:
    return f"""(
    WITH ranked AS (
        SELECT *, count(*) OVER (PARTITION BY {group_by}, value)::DOUBLE AS tied,
            rank() OVER (PARTITION BY {group_by} ORDER BY value) + (tied - 1) / 2 AS midrank
        FROM {samples} WHERE value IS NOT NULL),
    sums AS (
        SELECT {group_by}, count(*) FILTER (NOT second) AS n1, count(*) FILTER (second) AS n2, count(*) AS n,
            avg(value) FILTER (NOT second) AS mean_1, avg(value) FILTER (second) AS mean_2,
            sum(midrank) FILTER (NOT second) - n1 * (n1 + 1) / 2 AS u_statistic,
            sum(tied * tied - 1) AS ties, min(value) < max(value) AS varies
        FROM ranked GROUP BY {group_by} HAVING n1 > 0 AND n2 > 0),
    scored AS (
        SELECT *, CASE WHEN varies THEN pow(greatest(abs(u_statistic - n1 * n2 / 2) - 0.5, 0), 2)
            / (n1 * n2 / 12 * (n + 1 - ties / (n * (n - 1)))) ELSE 0 END AS z_squared
        FROM sums)
    SELECT *, {chi_square_tail_sql("z_squared", "1")} AS p_value FROM scored)"""


def _chi_square_sql(table: str, group_by: str, x_col: str, y_col: str) -> str:
    return f"""(
    WITH source AS {table},
    grid AS (
        SELECT {group_by}, {x_col}, {y_col}, total, coalesce(observed, 0) AS observed, across * down / total AS expected
        FROM (SELECT {group_by}, count(*) AS total FROM source GROUP BY ALL)
        JOIN (SELECT {group_by}, {x_col}, count(*) AS across FROM source GROUP BY ALL) USING ({group_by})
        JOIN (SELECT {group_by}, {y_col}, count(*) AS down FROM source GROUP BY ALL) USING ({group_by})
        LEFT JOIN (SELECT {group_by}, {x_col}, {y_col}, count(*) AS observed FROM source GROUP BY ALL)
            USING ({group_by}, {x_col}, {y_col})),
    tested AS (
        SELECT {group_by}, total AS rows, (count(DISTINCT {x_col}) - 1) * (count(DISTINCT {y_col}) - 1) AS dof,
            CASE WHEN count(*) = 4 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
                ELSE sum(pow(observed - expected, 2) / expected) END AS statistic
        FROM grid GROUP BY {group_by}, total HAVING dof > 0)
    SELECT *, {chi_square_tail_sql("statistic", "dof")} AS p_value FROM tested)"""


MISSING_SUMMARY = f"""
SELECT * EXCLUDE ("rows"), row_number() OVER (ORDER BY missing_count DESC, feature)::INT AS position
FROM ({missing_counts_sql(RECORDS)})
"""

_MISSING_COUNTS_BY_COLUMN = union_all_sql(
    f"SELECT '{{0}}' AS column_name, count(*) - count({{0}}) AS missing_count, count(*) AS table_rows FROM {RESPONSES}",
    ["response_id", "submitted_on", *RESPONSE_FEATURES],
)

COLUMN_PROFILE = f"""
SELECT column_name, (cid + 1)::INT AS position,
    CASE WHEN column_name = 'response_id' THEN 'key' WHEN type = 'VARCHAR' THEN 'categorical'
        WHEN type = 'DATE' THEN 'excluded' ELSE 'numeric' END AS role,
    missing_count, missing_count > 0 AS incomplete, table_rows, count(*) OVER ()::INT AS table_columns,
    sum(missing_count) OVER ()::BIGINT AS table_missing_cells
FROM {_MISSING_COUNTS_BY_COLUMN} JOIN pragma_table_info('customer_survey') ON name = column_name
"""

MISSING_INDICATORS = f"SELECT row_id, {format_each('({0} IS NULL)::INT AS is_missing_{0}', FEATURES)} FROM {RECORDS}"

COMPLETE_CASES = (
    f"SELECT * FROM {RECORDS} WHERE {format_each('{0} IS NOT NULL', MEASURES, ' AND ')}"
)

_ALL_PAIRS = "(SELECT unnest({0}) AS feature_1), (SELECT unnest({0}) AS feature_2)"

MISSINGNESS_CORRELATION = f"""
WITH gaps AS {_RESPONSE_MISSING_FLAGS},
found AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2,
        {correlation("a.missing::INT", "b.missing::INT")} AS correlation
    FROM gaps a JOIN gaps b USING (row_id) GROUP BY ALL)
SELECT * FROM (FROM {_ALL_PAIRS.format(RESPONSE_FEATURES)}) LEFT JOIN found USING (feature_1, feature_2)
"""

PAIRWISE_CORRELATION = f"""
WITH numbers AS {_RESPONSE_NUMERIC_CELLS},
found AS (
    SELECT a.feature AS feature_1, b.feature AS feature_2, count(a.value + b.value) AS pairs,
        {correlation("a.value", "b.value")} AS correlation
    FROM numbers a JOIN numbers b USING (row_id) GROUP BY ALL)
SELECT * REPLACE (coalesce(pairs, 0) AS pairs)
FROM (FROM {_ALL_PAIRS.format(RESPONSE_NUMERIC_FEATURES)} WHERE feature_1 < feature_2)
LEFT JOIN found USING (feature_1, feature_2)
"""

OBSERVED_VS_MISSING_NUMERIC = f"""
SELECT {_PAIR}, mean_1 AS observed_mean, mean_2 AS missing_mean, mean_2 - mean_1 AS mean_difference,
    u_statistic, p_value AS mann_whitney_p_value
FROM {_mann_whitney_sql(_split_by_missingness_sql(RECORD_MISSING_FLAGS, MEASURE_CELLS), _PAIR)}
"""

OBSERVED_VS_MISSING_CATEGORICAL = f"""
WITH labelled AS {_categories_by_missingness_sql(RECORD_MISSING_FLAGS, TEXT_CELLS)},
counts AS (
    SELECT {_PAIR}, category, count(*) FILTER (NOT second) AS observed_count, count(*) FILTER (second) AS missing_count
    FROM labelled GROUP BY ALL)
SELECT counts.*,
    {format_each(f"{{0}}_count / sum({{0}}_count) OVER (PARTITION BY {_PAIR}) AS {{0}}_share", ["observed", "missing"])},
    missing_share - observed_share AS share_difference, p_value AS chi_square_p_value
FROM counts JOIN {_chi_square_sql("(FROM labelled)", _PAIR, "second", "category")} USING ({_PAIR})
"""

WIDE_MISSINGNESS_TESTS = f"""
SELECT {_PAIR}, 'mann_whitney' AS test, u_statistic AS statistic, p_value
FROM {_mann_whitney_sql(_split_by_missingness_sql(_RESPONSE_MISSING_FLAGS, _RESPONSE_NUMERIC_CELLS), _PAIR)}
UNION ALL
SELECT {_PAIR}, 'chi_square', statistic, p_value
FROM {_chi_square_sql(_categories_by_missingness_sql(_RESPONSE_MISSING_FLAGS, _RESPONSE_TEXT_CELLS), _PAIR, "second", "category")}
"""

_SPLIT_SAMPLES = cells(
    f"(FROM {READINGS} WHERE split IN ('train', 'test'))",
    VARIABLES,
    "station_id, split = 'test' AS second",
)

SPLIT_SHIFT_RANK_TEST = f"""
SELECT station_id, feature AS variable, n1 AS train_count, n2 AS test_count, u_statistic, p_value
FROM {_mann_whitney_sql(_SPLIT_SAMPLES, "station_id, feature")}
"""

_KNOWN_PURCHASES = "(FROM intervention_rows WHERE customer_segment || group_name || purchase_made IS NOT NULL)"

GROUP_PURCHASE_CHI_SQUARE = f"""
SELECT * FROM {_chi_square_sql(_KNOWN_PURCHASES, "customer_segment", "group_name", "purchase_made")}
"""
