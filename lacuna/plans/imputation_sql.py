"""DuckDB SQL for the deterministic imputers. The KNN donor search is brute force over all row pairs."""

from lacuna.plans.preparation_sql import codes
from lacuna.plans.shared_sql import (
    MEASURE_CELLS,
    RECORDS,
    RESPONSE_NUMERIC_FEATURES,
    RESPONSE_TEXT_FEATURES,
    RESPONSES,
    TEXT_CELLS,
    format_each,
)
from lacuna.schemas.trial import FEATURES, MEASURES, TEXT_FEATURES


def _impute_median_mode_sql(
    table: str, numeric_cols: list[str], categorical_cols: list[str]
) -> str:
    mode_template = "SELECT {0} FROM source WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1"
    return f"""
    WITH source AS {table}
    SELECT * REPLACE (
        {format_each("coalesce({0}, (SELECT median({0}) FROM source)) AS {0}", numeric_cols)},
        {format_each(f"coalesce({{0}}, ({mode_template})) AS {{0}}", categorical_cols)})
    FROM source"""


IMPUTE_MEDIAN_MODE = _impute_median_mode_sql(RECORDS, MEASURES, TEXT_FEATURES)

IMPUTE_ANY_SCHEMA = _impute_median_mode_sql(
    RESPONSES, RESPONSE_NUMERIC_FEATURES, RESPONSE_TEXT_FEATURES
)

_DONOR_CTES = f"""
codes AS {codes(TEXT_CELLS)},
cells AS (
    SELECT * FROM {MEASURE_CELLS}
    UNION ALL SELECT row_id, feature, code FROM {TEXT_CELLS} LEFT JOIN codes USING (feature, value)),
scaling AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS scale
    FROM cells GROUP BY ALL),
points AS (
    SELECT row_id, {format_each("max((value - mean) / scale) FILTER (feature = '{0}') AS {0}", FEATURES)}
    FROM cells JOIN scaling USING (feature) GROUP BY ALL),
placed AS MATERIALIZED (SELECT * FROM cells JOIN points USING (row_id)),
pairs AS (
    SELECT a.row_id, feature, b.row_id AS donor_row_id, b.value, sqrt(
        7 / nullif({format_each("(a.{0} + b.{0} IS NOT NULL)::INT", FEATURES, " + ")}, 0)
        * ({format_each("coalesce((a.{0} - b.{0}) * (a.{0} - b.{0}), 0)", FEATURES, " + ")})) AS distance
    FROM placed a JOIN placed b USING (feature) WHERE a.value IS NULL AND b.value IS NOT NULL),
donors AS (
    SELECT *, row_number() OVER (PARTITION BY row_id, feature ORDER BY round(distance, 9), donor_row_id) AS donor_rank
    FROM pairs WHERE distance IS NOT NULL QUALIFY donor_rank <= 5)"""

NEAREST_DONORS = f"""
WITH {_DONOR_CTES}
SELECT row_id, feature, donor_rank::INT AS donor_rank, donor_row_id, distance FROM donors
"""

_KNN_COLUMNS = ", ".join(
    f"max({'estimate' if name in MEASURES else 'codes.value'}) FILTER (completed.feature = '{name}') AS {name}"
    for name in FEATURES
)

IMPUTE_KNN = f"""
WITH {_DONOR_CTES},
fills AS (
    SELECT row_id, feature,
        coalesce(avg(value) FILTER (distance = 0), sum(value / distance) / sum(1 / distance)) AS fill
    FROM donors GROUP BY ALL),
completed AS (
    SELECT row_id, feature, coalesce(value, fill, mean) AS estimate
    FROM cells JOIN scaling USING (feature) LEFT JOIN fills USING (row_id, feature))
SELECT row_id, {_KNN_COLUMNS}
FROM completed LEFT JOIN codes ON codes.feature = completed.feature AND code = round_even(round(estimate, 11), 0)
GROUP BY ALL
"""
