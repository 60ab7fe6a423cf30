"""Text helpers: missing-value tokens and substring tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.schema import MISSING_TOKENS


def normalize_missing(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn text values that equal a missing-value token into NULL.

    Only string columns change; matching is exact (no trimming, case counts),
    so ``NONE`` and ``' NA'`` stay. Column order, names and types are kept.
    """
    token_list = list(tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c.isin(token_list), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def contains_any(term: str, *columns: str) -> Column:
    """True when any of the columns contains ``term`` (case-sensitive).

    A NULL column does not block the others; all NULL gives NULL, which a
    filter treats as false.
    """
    return reduce(lambda a, b: a | b, [F.col(c).contains(term) for c in columns])
