"""Duplicate removal by key.

All variants aggregate instead of ranking inside a window: ``min`` over a
struct is a partial (map-side) aggregate, so a key with millions of copies is
reduced before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"
_PICK = "__pick"


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def deduplicate(df: DataFrame, keys: Sequence[Column | str],
                order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """One row per key.

    With ``order_by`` the first row by that ordering is kept (ascending, nulls
    first; the whole row breaks remaining ties), whatever the partitioning.
    Without it the smallest whole row is kept, which also makes exact repeats
    collapse deterministically.  Keys are expressions; rows with a null key
    form one group.
    """
    columns = df.columns
    key_cols = [c.alias(f"__k{i}") for i, c in enumerate(_as_cols(keys))]
    order = _as_cols(order_by or [])
    pick = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                    F.struct(*[F.col(c) for c in columns]).alias(_ROW))
    return (df.groupBy(*key_cols)
              .agg(F.min(pick).alias(_PICK))
              .select(*[F.col(_PICK).getField(_ROW).getField(c).alias(c) for c in columns]))


def deduplicate_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, any one of its rows (``dropDuplicates``: a partial ``first`` aggregate)."""
    return df.dropDuplicates(list(keys))
