"""Synthetic edge-case variants of the sample tables."""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

import duckdb

# Simulate skew: one hot key or record covers a third of the rows. Some columns are constant, all null or malformed.
EDGE_CASE_STATEMENTS = {
    "intervention_rows": """
        SELECT row_id,
            CASE WHEN hot THEN 'Treated' WHEN row_id % 50 = 1 THEN '' ELSE group_name END AS group_name,
            CASE WHEN hot THEN NULL WHEN row_id % 97 = 1 THEN '😀' WHEN row_id % 97 = 2 THEN 'ﬀ'
                ELSE customer_segment END AS customer_segment,
            CASE WHEN hot THEN 150 WHEN row_id % 101 = 1 THEN 1e9 WHEN row_id % 101 = 2 THEN -0.0::DOUBLE
                ELSE sales_before END AS sales_before,
            CASE WHEN hot THEN 'NaN'::DOUBLE ELSE sales_after END AS sales_after,
            customer_satisfaction_before * 0 + 0.1 AS customer_satisfaction_before,
            NULL::DOUBLE AS customer_satisfaction_after,
            CASE WHEN hot THEN 'No' ELSE purchase_made END AS purchase_made
        FROM (SELECT *, row_id % 3 = 0 AS hot FROM source)""",
    "intervention_csv": """
        FROM source UNION ALL
        SELECT 'b.csv', generate_subscripts(lines, 1), unnest(lines) FROM (SELECT [
            'Group,"Seg,ment",a,b,c,d,e', 'x,y,1e999', 'x,y,Infinity', 'x,y,1d', 'x,y,0x10', 'x,y, +.5 ,5.,-1E-2',
            'x,y, ', 'x, NA,"NA"', '"a""b","",1', 'a"b,c', '"a"b,c', '"a, "', '"open', ',,,,,,', ',,,,,,,', ' ', ''
        ] AS lines) UNION ALL
        VALUES ('no header.csv', 2, 'x,y,1'), ('bad header.csv', 1, 'a"'), ('only header.csv', 1, 'a,b')""",
    "customer_survey": """
        SELECT * REPLACE (
            CASE WHEN response_id % 3 = 0 THEN 'Hot' WHEN response_id % 40 = 1 THEN '' ELSE town END AS town,
            CASE WHEN response_id % 7 = 0 THEN NULL ELSE submitted_on END AS submitted_on)
        FROM source""",
    "staged_customers": """
        SELECT * REPLACE (CASE WHEN customer_id % 3 = 0 THEN 7 ELSE customer_id END AS customer_id) FROM source
        UNION ALL FROM source WHERE customer_id % 11 = 1 UNION ALL VALUES (NULL, '', NULL)""",
    "staged_results": """
        SELECT * REPLACE (
            CASE WHEN customer_id % 3 = 0 THEN 7 ELSE customer_id END AS customer_id,
            customer_satisfaction_before * 0 + 0.1 AS customer_satisfaction_before)
        FROM (FROM source UNION ALL FROM source WHERE result_id % 13 = 1)""",
    "imputation_methods": "FROM source",
    "staged_imputed": """
        SELECT * REPLACE (
            CASE WHEN customer_id % 3 = 0 THEN 7 ELSE customer_id END AS customer_id,
            CASE WHEN imputed_result_id % 9 = 0 THEN 5 ELSE imputed_result_id END AS imputed_result_id,
            CASE WHEN method_id = 3 THEN NULL ELSE sales_after END AS sales_after)
        FROM source""",
    "climate_readings": """
        SELECT * REPLACE (
            CASE WHEN reading_id % 3 = 0 THEN 1 ELSE station_id END AS station_id,
            CASE WHEN reading_id % 61 = 0 THEN NULL WHEN reading_id % 30 = 0 THEN TIMESTAMP '2015-06-30 23:59:59.5'
                ELSE observed_at END AS observed_at,
            CASE WHEN year(observed_at) = 2014 THEN NULL ELSE humidity END AS humidity,
            meanpressure * 0 + 1013.1 AS meanpressure)
        FROM source""",
    "climate_csv": """
        FROM source UNION ALL
        SELECT 1, 'train', generate_subscripts(lines, 1), unnest(lines) FROM (SELECT [
            'date', '2015-02-29,1', '2016-02-29,1', '2015-1-01,1', ' 2015-01-01,1',
            '"2015-01-02",1', 'NA,1', '2015-01-03x', '#N/A,1,2,99,4'
        ] AS lines)""",
}

EMPTY_TABLE_STATEMENTS = dict.fromkeys(EDGE_CASE_STATEMENTS, "FROM source LIMIT 0")


def derive_tables(
    source_dir: str, statements: Mapping[str, str], target_dir: Path
) -> str:
    """Write each statement's result to Parquet, exposing the sample table of the same name as the ``source`` view."""
    with duckdb.connect() as conn:
        for table_name, statement in statements.items():
            conn.execute(
                f"CREATE OR REPLACE VIEW source AS FROM read_parquet('{source_dir}/{table_name}.parquet')"
            )
            conn.execute(f"COPY ({statement}) TO '{target_dir}/{table_name}.parquet'")
    return str(target_dir)
