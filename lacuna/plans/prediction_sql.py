"""DuckDB SQL for the evaluation metric queries."""

from lacuna.plans.shared_sql import (
    MEASURE_CELLS,
    RECORD_MISSING_FLAGS,
    RECORDS,
    union_all_sql,
)
from lacuna.schemas.trial import FEATURES, MEASURES


def _feature_pairs_sql(alias: str, other_features: list[str]) -> str:
    return f"""(
        FROM (SELECT unnest({FEATURES}) AS missing_feature), (SELECT unnest({other_features}) AS {alias})
        WHERE missing_feature <> {alias})"""


MAJORITY_BASELINE = f"""
WITH sizes AS (
    SELECT feature AS missing_feature, count(*) AS n, count(*) FILTER (missing) AS m, (n + 3) // 4 AS test_rows,
        (2 * test_rows * m + n) // (2 * n) AS test_missing, m - test_missing AS ones, n - test_rows - ones AS zeros,
        CASE WHEN least(ones, zeros, test_missing, test_rows - test_missing) > 0 THEN 1::DOUBLE END AS defined
    FROM {RECORD_MISSING_FLAGS} GROUP BY feature HAVING m > 0)
SELECT missing_feature, (ones > zeros)::INT AS predicted_label, test_rows, test_missing,
    defined * CASE WHEN ones > zeros THEN test_missing ELSE test_rows - test_missing END / test_rows AS accuracy,
    defined / 2 AS balanced_accuracy, defined / 2 AS roc_auc, defined * test_missing / test_rows AS average_precision
FROM sizes
"""

RANKING_METRICS = f"""
WITH scored AS (
    SELECT gaps.feature AS missing_feature, scores.feature AS score_feature, missing,
        count(*) FILTER (NOT missing) OVER rising
            - count(*) FILTER (NOT missing) OVER (PARTITION BY gaps.feature, scores.feature, value) / 2 AS beaten,
        avg(missing::INT) OVER falling AS precision
    FROM {RECORD_MISSING_FLAGS} gaps JOIN {MEASURE_CELLS} scores USING (row_id) WHERE value IS NOT NULL
    WINDOW rising AS (PARTITION BY gaps.feature, scores.feature ORDER BY value),
        falling AS (PARTITION BY gaps.feature, scores.feature ORDER BY value DESC))
SELECT missing_feature, score_feature, count(missing) AS rows, count(*) FILTER (missing) AS positives,
    avg(beaten) FILTER (missing) / nullif(count(*) FILTER (NOT missing), 0) AS roc_auc,
    CASE WHEN bool_or(NOT missing) THEN avg("precision") FILTER (missing) END AS average_precision
FROM {_feature_pairs_sql("score_feature", MEASURES)} LEFT JOIN scored USING (missing_feature, score_feature) GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
WITH gaps AS {RECORD_MISSING_FLAGS},
guesses AS (
    SELECT a.feature AS missing_feature, b.feature AS predictor_feature, a.missing, (a.missing = b.missing)::INT AS hit
    FROM gaps a JOIN gaps b USING (row_id))
SELECT missing_feature, predictor_feature, avg(hit) AS accuracy,
    list_avg([avg(hit) FILTER (missing), avg(hit) FILTER (NOT missing)]) AS balanced_accuracy
FROM {_feature_pairs_sql("predictor_feature", FEATURES)} LEFT JOIN guesses USING (missing_feature, predictor_feature) GROUP BY ALL
"""

_ERRORS = union_all_sql(
    f"SELECT '{{0}}_after' AS feature, customer_segment, {{0}}_after - {{0}}_before AS miss FROM {RECORDS}",
    ["sales", "customer_satisfaction"],
)

REGRESSION_ERRORS = f"""
SELECT feature, customer_segment, count(miss) AS pairs, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM {_ERRORS} GROUP BY ALL
"""
