"""Column expressions used across the models; all are Spark built-ins."""

from lookthrough.functions.keys import surrogate_key
from lookthrough.functions.dates import (
    date_key,
    end_of_utc_day,
    quarter_end,
    quarter_start,
    utc_date,
)
from lookthrough.functions.text import null_placeholders, standardize_country
from lookthrough.functions.numeric import round_half_away, safe_ratio, scaled_ratio

__all__ = [
    "surrogate_key",
    "date_key",
    "end_of_utc_day",
    "quarter_end",
    "quarter_start",
    "utc_date",
    "null_placeholders",
    "standardize_country",
    "round_half_away",
    "safe_ratio",
    "scaled_ratio",
]
