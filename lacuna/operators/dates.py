"""Parse dates of unknown format by inferring the format from all values in a group, such as a file.

A single value can be ambiguous: ``03/04/2015`` may be in March or April. Inferring from the first value, or per value,
would silently mix the two, so the format that parses the most values is used and groups with a tie are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions.columns import column, projection_barrier
from lacuna.functions.dates import DATE_FORMATS, parse_time
from lacuna.operators.joins import join_lookup

DATE_FORM = "date_form"
DATE_STATUS = "date_status"
PARSED_AT = "parsed_at"
DATE_FAULT = "date_fault"
MISSING = "missing"
REFUSED = "refused"
INVALID = "invalid"
PARSED = "parsed"


def infer_date_formats(
    df: DataFrame,
    name: str,
    by: Sequence[str] = (),
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Infer a text column's date format per group, trying every format on every value in a single aggregation.

    Counts are partially aggregated before the shuffle. Returns each group's non-null count (``date_values``), the best
    format's match count (``fitting_values``), whether any values include a time (``have_times``), and the format
    (``date_form``). The format is null if none matches or several tie, with the reason in ``date_fault``.
    """
    text, formats = column(name), list(dict.fromkeys(formats))
    matches = [
        F.struct(
            F.count(parse_time(text, fmt)).alias("count"), F.lit(fmt).alias("form")
        )
        for fmt in formats
    ]
    counts_df = df.groupBy(*by).agg(
        F.count(text).alias("date_values"),
        (F.count_if(text.contains(":")) > 0).alias("have_times"),
        F.array(*matches).alias("_fits"),
    )
    max_matches = F.array_max(F.col("_fits")["count"])
    best_formats = F.filter(
        "_fits", lambda x: (x["count"] == max_matches) & (max_matches > 0)
    )["form"]
    error = F.when(
        F.size(best_formats) > 1,
        F.concat(F.lit("ambiguous between "), F.array_join(best_formats, " and ")),
    )
    result_cols = {
        "fitting_values": max_matches,
        DATE_FORM: F.when(F.size(best_formats) == 1, F.get(best_formats, 0)),
        DATE_FAULT: error.when(
            (max_matches == 0) & (F.col("date_values") > 0), "no known form fits"
        ),
    }
    return counts_df.withColumns(result_cols).drop("_fits")


def parse_dates(
    df: DataFrame,
    name: str,
    inferred_df: DataFrame,
    by: Sequence[str] = (),
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse a text column using each group's format from :func:`infer_date_formats`.

    Adds ``date_form``, ``parsed_at`` and ``date_status``: ``missing`` for null, ``refused`` if the group has no format,
    ``invalid`` if the value does not match the format, otherwise ``parsed``. ``date_fault`` gives the reason for
    ``refused`` and ``invalid`` values.
    """
    text, format_col = column(name), F.col(DATE_FORM)
    parsed = F.coalesce(
        *(F.when(format_col == fmt, parse_time(text, fmt)) for fmt in formats)
    )
    joined_df = join_lookup(df, inferred_df.select(*by, DATE_FORM, DATE_FAULT), by)
    status = (
        F.when(text.isNull(), MISSING)
        .when(format_col.isNull(), REFUSED)
        .when(F.isnull(PARSED_AT), INVALID)
    )
    error = F.when(status == REFUSED, F.col(DATE_FAULT)).when(
        status == INVALID, F.concat(F.lit("not "), format_col)
    )
    parsed_df = joined_df.select("*", projection_barrier(**{PARSED_AT: parsed}))
    return parsed_df.withColumns(
        {DATE_STATUS: status.otherwise(PARSED), DATE_FAULT: error}
    )
