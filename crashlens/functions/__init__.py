"""Column-level helpers built from Spark's own functions (no Python UDFs)."""

from crashlens.functions.codes import integer_part, is_numeric_code, zip_format
from crashlens.functions.text import contains_any, normalize_missing
from crashlens.functions.time import day_start_micros, lag_days, utc_date

__all__ = [
    "contains_any", "day_start_micros", "integer_part", "is_numeric_code",
    "lag_days", "normalize_missing", "utc_date", "zip_format",
]
