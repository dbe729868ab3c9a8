"""Column expressions for strict date and time parsing, with no trimming, rollover or time zone conversion."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")

_PARTS = ("yyyy", "MM", "dd")
_TIME = r"[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"


def parse_time(text: Column, fmt: str) -> Column:
    """Parse text as ``timestamp_ntz``, returning null unless it is a valid date that matches ``fmt`` exactly.

    The format combines ``yyyy``, ``MM`` and ``dd`` with any separators. A space or ``T`` and a time may follow the
    date: ``HH:mm``, or ``HH:mm:ss`` with up to six fractional digits. The time defaults to midnight.
    """
    if sorted(re.findall(r"y+|M+|d+|[^\W_]", fmt)) != sorted(_PARTS):
        raise ValueError(
            f"{fmt!r} must hold yyyy, MM and dd once each, and no other letter or digit."
        )
    date_pattern = re.sub("[yMd]", r"\\d", re.escape(fmt))
    year, month, day = (
        F.substring(text, fmt.index(part) + 1, len(part)) for part in _PARTS
    )
    iso_text = F.concat(
        F.concat_ws("-", year, month, day), F.substr(text, F.lit(len(fmt) + 1))
    )
    return F.when(
        text.rlike(rf"\A{date_pattern}(?:{_TIME})?\z") & (year != "0000"),
        iso_text.try_cast("timestamp_ntz"),
    )
