"""Classifying coded text: numeric plate-state codes and zip formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric code: optional sign, digits, optionally a point and digits,
# surrounded by optional white space.
NUMERIC_CODE = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
FIVE_DIGIT = r"^[0-9]{5}\z"
ZIP_PLUS_FOUR = r"^[0-9]{5}-[0-9]{4}\z"
PADDED_ZIP = r"^\s*([0-9]{5}|[0-9]{5}-[0-9]{4})\s*$"


def integer_part(value: Column) -> Column:
    """Integer part of a numeric code when it fits a 32-bit int, else NULL.

    ``'98.0'`` gives 98, ``' 5'`` gives 5, ``'TX'`` and NULL give NULL, and
    a code too large for an int gives NULL. This is the lenient cast the
    analyses rely on; it never raises, whatever the ANSI setting.
    """
    digits = F.regexp_extract(value, r"^\s*([+-]?[0-9]+)", 1)
    return F.when(value.rlike(NUMERIC_CODE), digits.try_cast("int"))


def is_numeric_code(value: Column) -> Column:
    """True for numeric codes whose integer part fits an int; NULL gives false."""
    return F.coalesce(integer_part(value).isNotNull(), F.lit(False))


def zip_format(zip_code: Column) -> Column:
    """Format class of a driver zip code.

    ``null``, ``five_digit`` (exactly five ASCII digits), ``zip_plus_four``
    (five digits, hyphen, four digits), ``padded`` (either form with white
    space around it), ``placeholder`` (exactly ``NA``) or ``other``.
    """
    return (F.when(zip_code.isNull(), "null")
            .when(zip_code.rlike(FIVE_DIGIT), "five_digit")
            .when(zip_code.rlike(ZIP_PLUS_FOUR), "zip_plus_four")
            .when(zip_code.rlike(PADDED_ZIP), "padded")
            .when(zip_code == "NA", "placeholder")
            .otherwise("other"))
