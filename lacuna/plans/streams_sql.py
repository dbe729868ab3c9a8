"""DuckDB SQL for the final output of the streaming jobs after all input has been processed."""

from lacuna.plans.database_sql import UPSERT_CLIMATE_READINGS
from lacuna.plans.diagnosis_sql import missing_counts_sql
from lacuna.plans.files_sql import INGEST_INTERVENTION_CSV
from lacuna.plans.series_sql import wind_averages_sql
from lacuna.plans.shared_sql import READINGS, cells, format_each
from lacuna.schemas.climate import VARIABLES

STREAM_CSV_MISSING_SUMMARY = missing_counts_sql(f"({INGEST_INTERVENTION_CSV})")

STREAM_DAILY_MISSINGNESS = f"""
SELECT observed_at::DATE AS observed_on, feature AS variable, count(*) AS readings,
    count(*) - count(value) AS missing_count, 100 * missing_count / count(*) AS missing_percent
FROM {cells(READINGS, VARIABLES, "observed_at")} WHERE observed_at IS NOT NULL GROUP BY observed_on, variable
"""

STREAM_IMPUTE_READINGS = f"""
WITH medians AS (
    SELECT station_id, {format_each("median({0}) AS {0}", VARIABLES)} FROM {READINGS} WHERE split = 'train' GROUP BY ALL)
SELECT reading_id, station_id, split, observed_at, {format_each("coalesce(feed.{0}, medians.{0}) AS {0}", VARIABLES)},
    {format_each("(feed.{0} IS NULL AND medians.{0} IS NOT NULL)::INT", VARIABLES, " + ")} AS filled_cells
FROM {READINGS} feed LEFT JOIN medians USING (station_id)
"""

STREAM_WIND_SMOOTHING = f"""
SELECT station_id, split, observed_at, wind_speed,
    {wind_averages_sql("PARTITION BY station_id, split ORDER BY observed_at")}
FROM ({UPSERT_CLIMATE_READINGS})
"""
