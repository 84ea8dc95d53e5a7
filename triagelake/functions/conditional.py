"""Conditional counting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_value(col: Column, mapping: dict, default=0) -> Column:
    """Map values equal to a key (null-safe) to its value, anything else to ``default``."""
    out = None
    for key, value in mapping.items():
        cond = col.eqNullSafe(F.lit(key))
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def flag_count(flag: Column, value: bool) -> Column:
    """Aggregate: rows whose boolean flag equals ``value``; nulls count in neither."""
    return F.count_if(flag if value else ~flag)
