"""DuckDB SQL for the encoding, scaling and binning queries."""

from lacuna.plans.shared_sql import (
    MEASURE_CELLS,
    READINGS,
    RECORDS,
    RESPONSE_NUMERIC_FEATURES,
    RESPONSE_TEXT_FEATURES,
    RESPONSES,
    TEXT_CELLS,
    cells,
    format_each,
)
from lacuna.schemas.climate import VARIABLES
from lacuna.schemas.trial import MEASURES, TEXT_FEATURES


def codes(text_cells: str) -> str:
    """Build a subquery that assigns a zero-based ordinal code to each feature's distinct non-null values."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
        FROM (SELECT DISTINCT feature, value FROM {text_cells} WHERE value IS NOT NULL))"""


def _modes_sql(text_cells: str) -> str:
    return f"""(
        SELECT feature, value AS fill FROM {text_cells} WHERE value IS NOT NULL GROUP BY feature, value
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) = 1)"""


_RESPONSE_ID_COLUMNS = "response_id, submitted_on < DATE '2017-01-01' AS training"
_RESPONSE_TEXT_CELLS = cells(RESPONSES, RESPONSE_TEXT_FEATURES, _RESPONSE_ID_COLUMNS)

CATEGORY_DICTIONARY = (
    f"SELECT feature, value AS category, code FROM {codes(_RESPONSE_TEXT_CELLS)}"
)

ORDINAL_ENCODE = f"""
SELECT response_id, {format_each("max(code) FILTER (feature = '{0}') AS {0}_code", RESPONSE_TEXT_FEATURES)}
FROM {_RESPONSE_TEXT_CELLS} LEFT JOIN {codes(_RESPONSE_TEXT_CELLS)} USING (feature, value) GROUP BY ALL
"""

_Z_SCORE = """
    ({0} - avg({0}) FILTER (training) OVER station) / CASE
        WHEN min({0}) FILTER (training) OVER station = max({0}) FILTER (training) OVER station THEN 1
        ELSE stddev_pop({0}) FILTER (training) OVER station END"""

STANDARDIZE_READINGS = f"""
SELECT reading_id, station_id, split, {format_each(_Z_SCORE + " AS {0}_z", VARIABLES)}
FROM (SELECT *, split = 'train' AS training FROM {READINGS}) WINDOW station AS (PARTITION BY station_id)
"""

PREPARE_MODEL_FEATURES = f"""
WITH numbers AS {cells(RESPONSES, RESPONSE_NUMERIC_FEATURES, _RESPONSE_ID_COLUMNS)}, texts AS {_RESPONSE_TEXT_CELLS},
filled AS (
    SELECT * REPLACE (coalesce(value, fill) AS value)
    FROM numbers JOIN (SELECT feature, median(value) AS fill FROM numbers WHERE training GROUP BY ALL) USING (feature)
    WHERE fill IS NOT NULL),
entries AS (
    SELECT response_id, training, feature, '' AS category, {_Z_SCORE.format("value")} AS value
    FROM filled WINDOW station AS (PARTITION BY feature)
    UNION ALL
    SELECT response_id, training, feature, coalesce(value, fill), 1
    FROM texts JOIN {_modes_sql("(FROM texts WHERE training)")} USING (feature)),
slots AS (
    SELECT *, row_number() OVER (
        ORDER BY list_position({RESPONSE_NUMERIC_FEATURES + RESPONSE_TEXT_FEATURES}, feature), category) - 1 AS slot
    FROM (SELECT DISTINCT feature, category FROM entries WHERE training))
SELECT response_id, feature, slot, value FROM entries JOIN slots USING (feature, category)
"""

PREPARE_TREE_FEATURES = f"""
WITH texts AS {TEXT_CELLS},
entries AS (
    SELECT row_id, feature, 0 AS code, coalesce(value, median(value) OVER (PARTITION BY feature)) AS value
    FROM {MEASURE_CELLS} WHERE feature <> 'sales_after'
    UNION ALL
    SELECT row_id, feature, code, (coalesce(texts.value, fill) = codes.value)::DOUBLE
    FROM texts JOIN {_modes_sql("texts")} USING (feature) JOIN {codes("texts")} codes USING (feature)),
lists AS (
    SELECT row_id, list(value ORDER BY list_position({MEASURES + TEXT_FEATURES}, feature), code) AS features
    FROM entries WHERE value IS NOT NULL GROUP BY ALL)
SELECT row_id, sales_after AS label, coalesce(features, []) AS features FROM {RECORDS} LEFT JOIN lists USING (row_id)
"""

QUANTILE_BINS = f"""
WITH present AS (SELECT * FROM {MEASURE_CELLS} WHERE value IS NOT NULL),
positions AS (
    SELECT *, (len(sorted) - 1) * k // 5 + 1 AS whole, (len(sorted) - 1) * k % 5 / 5 AS part
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM present GROUP BY ALL), range(6) steps(k)),
edges AS (
    SELECT feature, list(DISTINCT edge ORDER BY edge) AS edges
    FROM (SELECT feature, sorted[whole] + coalesce(sorted[whole + 1] - sorted[whole], 0) * part AS edge FROM positions)
    GROUP BY ALL),
binned AS (
    SELECT *, greatest(len(list_filter(edges, lambda edge: edge < value)) - 1, 0)::INT AS bin
    FROM present JOIN edges USING (feature))
SELECT feature, row_id, value, bin, edges[bin + 1] AS lower_edge, coalesce(edges[bin + 2], lower_edge) AS upper_edge
FROM binned
"""

RESTORE_SCALED_VALUES = f"""
WITH codes AS {codes(_RESPONSE_TEXT_CELLS)},
coded AS (
    SELECT response_id, true AS training, feature, value FROM {cells(RESPONSES, RESPONSE_NUMERIC_FEATURES, "response_id")}
    UNION ALL
    SELECT response_id, true, feature, code FROM {_RESPONSE_TEXT_CELLS} LEFT JOIN codes USING (feature, value)),
scaled AS (
    SELECT response_id, feature, coalesce(value, avg(value) OVER station) AS number,
        coalesce({_Z_SCORE.format("value")}, 0 * number) AS z
    FROM coded WINDOW station AS (PARTITION BY feature))
SELECT response_id, scaled.feature, z,
    CASE WHEN code IS NULL THEN number END AS restored_number, value AS restored_text
FROM scaled LEFT JOIN codes ON codes.feature = scaled.feature AND code = round_even(number, 0)
"""
