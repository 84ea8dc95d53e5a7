"""Row filters and array expansion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value``; null never matches.  Pushed down to Parquet scans."""
    return df.where(F.col(column) == F.lit(value))


def filter_compound(df: DataFrame, equal: Mapping[str, object], not_equal: Mapping[str, object]) -> DataFrame:
    """AND of ``column = value`` and ``column != value`` tests; a null fails both kinds."""
    cond = F.lit(True)
    for column, value in equal.items():
        cond = cond & (F.col(column) == F.lit(value))
    for column, value in not_equal.items():
        cond = cond & (F.col(column) != F.lit(value))
    return df.where(cond)


def explode_array(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row per array element beside all parent columns; a null or empty array gives no row."""
    return df.select("*", F.explode(F.col(column)).alias(alias))
