"""DuckDB SQL for the output of the two climate jobs. The other jobs' results depend on trained models."""

from lacuna.plans.files_sql import INGEST_CLIMATE_CSV
from lacuna.plans.series_sql import screening, smoothing

_DAILY_READINGS = f"(SELECT * FROM ({INGEST_CLIMATE_CSV}) WHERE date IS NOT NULL)"

CLIMATE_SCREENING_JOB = screening(
    f"(SELECT * FROM {_DAILY_READINGS} WHERE split = 'train')", "date, line_no"
)

WIND_SMOOTHING_JOB = f"""
SELECT * EXCLUDE (variable) FROM ({smoothing(_DAILY_READINGS, "date, line_no")}) WHERE variable = 'wind_speed'
"""
