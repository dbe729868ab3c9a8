"""DuckDB SQL for the queries that measure drift between observed and imputed data."""

from lacuna.plans.shared_sql import IMPUTED_WITH_METHOD, RESULTS, cells, correlation
from lacuna.schemas.trial import CUSTOMER_FEATURES, MEASURES, TEXT_FEATURES

_OBSERVED = "'observed_only' AS method"
_OBSERVED_AND_IMPUTED = f"(SELECT *, {_OBSERVED} FROM {RESULTS} UNION ALL BY NAME SELECT * FROM {IMPUTED_WITH_METHOD})"
_VALUES = cells(_OBSERVED_AND_IMPUTED, MEASURES, "method")


def density_curves_sql(value_cells: str, group_by: str) -> str:
    """Build SQL for an exact Gaussian KDE per group, evaluating every value's kernel at every grid point."""
    return f"""
    WITH present AS (SELECT * FROM {value_cells} WHERE value IS NOT NULL),
    grid AS (
        SELECT {group_by}, h, point::INT AS point, low + point * ((high - low) / 199) AS x
        FROM (
            SELECT {group_by}, min(value) AS low, max(value) AS high, stddev_samp(value) * pow(count(*), -0.2) AS h
            FROM present GROUP BY ALL HAVING low < high),
            range(200) points(point))
    SELECT {group_by}, point, x, avg(exp(-pow((x - value) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS density
    FROM grid JOIN present USING ({group_by}) GROUP BY {group_by}, point, x, h"""


NUMERIC_DISTRIBUTION = f"""
SELECT feature, method, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
    count(*) - count(value) AS missing_count
FROM {_VALUES} GROUP BY ALL
"""

CATEGORICAL_DISTRIBUTION = f"""
WITH texts AS (
    FROM {cells("staged_customers", CUSTOMER_FEATURES, _OBSERVED)}
    UNION ALL FROM {cells("staged_results", ["purchase_made"], _OBSERVED)}
    UNION ALL FROM {cells(IMPUTED_WITH_METHOD, TEXT_FEATURES, "method")}),
totals AS (
    SELECT feature, method, count(value) AS present, count(*) - count(value) AS missing_count FROM texts GROUP BY ALL)
SELECT feature, method, value AS category, count(*) / present AS proportion, missing_count
FROM texts JOIN totals USING (feature, method) WHERE value IS NOT NULL
GROUP BY feature, method, value, present, missing_count
"""

_CORRELATIONS = " UNION ALL ".join(
    f"SELECT method, '{a}' AS feature_1, '{b}' AS feature_2, {correlation(a, b)} AS r FROM versions GROUP BY ALL"
    for a in MEASURES
    for b in MEASURES
    if a < b
)

CORRELATION_PRESERVATION = f"""
WITH versions AS {_OBSERVED_AND_IMPUTED}, correlations AS ({_CORRELATIONS})
SELECT imputed.method, feature_1, feature_2, observed.r AS observed_correlation, imputed.r AS imputed_correlation,
    abs(imputed.r - observed.r) AS absolute_change
FROM correlations imputed
LEFT JOIN (FROM correlations WHERE method = 'observed_only') observed USING (feature_1, feature_2)
WHERE imputed.method <> 'observed_only'
"""

METHOD_DRIFT_SUMMARY = f"""
WITH means AS ({NUMERIC_DISTRIBUTION}),
shifts AS (
    SELECT imputed.method, avg(abs(imputed.mean - observed.mean)) AS mean_absolute_mean_change
    FROM means imputed LEFT JOIN (FROM means WHERE method = 'observed_only') observed USING (feature)
    WHERE imputed.method <> 'observed_only' GROUP BY ALL),
distortions AS (
    SELECT method, avg(absolute_change) AS mean_absolute_correlation_change
    FROM ({CORRELATION_PRESERVATION}) GROUP BY ALL)
SELECT *, row_number() OVER (ORDER BY mean_absolute_correlation_change NULLS LAST, method)::INT AS position
FROM shifts JOIN distortions USING (method)
"""

DENSITY_HISTOGRAM = f"""
WITH present AS (SELECT * FROM {_VALUES} WHERE value IS NOT NULL),
extents AS (
    SELECT feature, method, count(*) AS n, min(value) AS low, max(value) AS high, high - low AS span,
        quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
        least(greatest(2 * iqr / pow(n, 1 / 3), span / (2 * sqrt(n))), span / (log2(n) + 1)) AS width,
        CASE WHEN span = 0 THEN 1 ELSE ceil(span / width)::INT END AS bins
    FROM present GROUP BY feature, method),
edges AS (
    SELECT *, CASE WHEN span = 0 THEN low - 0.5 ELSE low + bin * (span / bins) END AS lower_edge,
        CASE WHEN span = 0 THEN low + 0.5 WHEN bin = bins - 1 THEN high
            ELSE low + (bin + 1) * (span / bins) END AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM extents))
SELECT e.feature, e.method, bin::INT AS bin, lower_edge, upper_edge, count(value) AS value_count,
    count(value) / (n * (upper_edge - lower_edge)) AS density
FROM edges e LEFT JOIN present p
    ON p.feature = e.feature AND p.method = e.method AND value >= lower_edge AND (value < upper_edge OR bin = bins - 1)
GROUP BY e.feature, e.method, bin, lower_edge, upper_edge, n
"""

DENSITY_CURVE = density_curves_sql(_VALUES, "feature, method")
