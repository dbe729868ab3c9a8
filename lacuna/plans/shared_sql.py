"""Shared DuckDB SQL fragments for the named queries.

The SQL is written for clarity rather than speed: it uses all-pairs joins and full sorts of each group, so it shares
none of the optimizations in the Spark plans.
"""

from __future__ import annotations

from collections.abc import Iterable

from lacuna.schemas.climate import VARIABLES
from lacuna.schemas.trial import FEATURES, MEASURES, TEXT_FEATURES

RESPONSE_NUMERIC_FEATURES = [
    *(f"rating_{number:02}" for number in range(1, 13)),
    "visit_count",
    "wait_minutes",
    "basket_value",
    "yearly_spend",
    "newsletter",
    "form_version",
    "legacy_score",
]
RESPONSE_TEXT_FEATURES = ["channel", "device", "town", "legacy_code", "remark"]
RESPONSE_FEATURES = [*RESPONSE_NUMERIC_FEATURES, *RESPONSE_TEXT_FEATURES]

# Number of (preceding, following) rows for each centred window size.
WINDOW_FRAMES = {7: (3, 3), 14: (7, 6), 30: (15, 14)}


def format_each(template: str, names: Iterable[object], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results."""
    return separator.join(template.format(name) for name in names)


def union_all_sql(template: str, names: Iterable[object]) -> str:
    """Build a UNION ALL subquery with one SELECT per name."""
    return f"({format_each(template, names, ' UNION ALL ')})"


def nan_to_null_sql(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that casts the given columns to double and replaces NaN with null."""
    replacements = format_each(
        "CASE WHEN NOT isnan({0}::DOUBLE) THEN {0}::DOUBLE END AS {0}", columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def cells(table: str, columns: Iterable[str], id_columns: str) -> str:
    """Build a subquery that unpivots the given columns into ``feature`` and ``value`` pairs."""
    return union_all_sql(
        f"SELECT {id_columns}, '{{0}}' AS feature, {{0}} AS value FROM {table}", columns
    )


def centred_mean_sql(value: str, size: int, window_spec: str) -> str:
    """Build a centred moving average expression that is null unless the frame has ``size`` non-null values."""
    frame = f"({window_spec} ROWS BETWEEN {WINDOW_FRAMES[size][0]} PRECEDING AND {WINDOW_FRAMES[size][1]} FOLLOWING)"
    return f"CASE WHEN count({value}) OVER {frame} = {size} THEN avg({value}) OVER {frame} END"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation over pairwise-complete rows, null if either column is constant in those rows."""
    has_variance = (
        "min({0}) FILTER ({1} IS NOT NULL) < max({0}) FILTER ({1} IS NOT NULL)"
    )
    return f"CASE WHEN {has_variance.format(x, y)} AND {has_variance.format(y, x)} THEN corr({x}, {y}) END"


def chi_square_tail_sql(statistic: str, dof: str) -> str:
    """Build the chi-square upper-tail probability from the power series of the lower incomplete gamma function."""
    a, x = f"({dof} / 2)", f"({statistic} / 2)"
    term = f"exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))"
    return f"""CASE WHEN {x} <= 0 THEN 1 WHEN {x} > 2 * {a} + 100 THEN 0
        ELSE greatest(0, 1 - list_sum(list_transform(range((2 * {x})::BIGINT + 200), lambda k: {term}))) END"""


RECORDS = nan_to_null_sql("intervention_rows", MEASURES)
RESPONSES = nan_to_null_sql("customer_survey", RESPONSE_NUMERIC_FEATURES)
READINGS = nan_to_null_sql("climate_readings", VARIABLES)
RESULTS = nan_to_null_sql("staged_results", MEASURES)
IMPUTED = nan_to_null_sql("staged_imputed", MEASURES)
IMPUTED_WITH_METHOD = f"(SELECT *, method_name AS method FROM {IMPUTED} JOIN imputation_methods USING (method_id))"

MEASURE_CELLS = cells(RECORDS, MEASURES, "row_id")
TEXT_CELLS = cells(RECORDS, TEXT_FEATURES, "row_id")
RECORD_MISSING_FLAGS = union_all_sql(
    f"SELECT row_id, '{{0}}' AS feature, {{0}} IS NULL AS missing FROM {RECORDS}",
    FEATURES,
)
