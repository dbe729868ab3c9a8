"""DuckDB SQL for the CSV queries."""

from lacuna.functions.csv_fields import MISSING_TOKENS
from lacuna.plans.shared_sql import RESPONSE_TEXT_FEATURES, format_each
from lacuna.schemas.climate import VARIABLES
from lacuna.schemas.trial import FEATURES, MEASURES

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_MISSING_TOKEN_LITERALS = format_each("'{0}'", MISSING_TOKENS)
_IS_NUMBER = (
    r"(regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    " AND coalesce(isfinite(try_cast({0} AS DOUBLE)), false))"
)


def _split_fields_sql(table: str) -> str:
    return f"""(
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
        FROM {table}
        WHERE line_text <> '' AND regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*'))"""


def _parse_lines_sql(table: str, columns: list[str], numeric_cols: list[str]) -> str:
    field_exprs = ", ".join(
        f"CASE WHEN fields[{position}] NOT IN ({_MISSING_TOKEN_LITERALS}) THEN fields[{position}] END AS {name}"
        for position, name in enumerate(columns, start=1)
    )
    return f"""(
        SELECT * EXCLUDE (line_text, fields) REPLACE ({format_each("try_cast({0} AS DOUBLE) AS {0}", numeric_cols)})
        FROM (SELECT *, {field_exprs} FROM {_split_fields_sql(table)} WHERE line_no <> 1 AND len(fields) <= {len(columns)})
        WHERE {format_each(f"({{0}} IS NULL OR {_IS_NUMBER})", numeric_cols, " AND ")})"""


INGEST_INTERVENTION_CSV = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS customer_id, *
FROM {_parse_lines_sql("intervention_csv", FEATURES, MEASURES)}
"""

INGEST_CLIMATE_CSV = f"""
SELECT * REPLACE (try_cast(date AS DATE) AS date)
FROM {_parse_lines_sql("climate_csv", ["date", *VARIABLES], VARIABLES)}
WHERE date IS NULL OR (length(date) = 10 AND try_cast(date AS DATE)::VARCHAR = date)
"""

INFER_CSV_ROLES = f"""
WITH lines AS {_split_fields_sql("intervention_csv")},
headings AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name
    FROM lines WHERE line_no = 1),
kinds AS (
    SELECT h.file_name, position, column_name, CASE
        WHEN line_no IS NULL THEN 'none'
        WHEN coalesce(fields[position] IN ({_MISSING_TOKEN_LITERALS}), true) THEN 'missing'
        WHEN {_IS_NUMBER.format("fields[position]")} THEN 'numeric'
        ELSE 'text' END AS kind
    FROM headings h LEFT JOIN lines l ON l.file_name = h.file_name AND line_no <> 1 AND len(fields) <= width)
SELECT file_name, position::INT AS position, column_name,
    CASE WHEN bool_or(kind = 'text') THEN 'categorical' ELSE 'numeric' END AS role,
    {format_each("count(*) FILTER (kind = '{0}') AS {0}_count", ["missing", "numeric", "text"])}
FROM kinds GROUP BY ALL
"""

_FLOAT_COLUMNS = ["wait_minutes", "basket_value", "form_version", "legacy_score"]

EXPORT_CSV_ROUND_TRIP = f"""
SELECT * REPLACE (
    {format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", _FLOAT_COLUMNS)},
    {format_each("nullif({0}, '') AS {0}", RESPONSE_TEXT_FEATURES)})
FROM customer_survey
"""
