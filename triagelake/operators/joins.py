"""Joining facts to small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side, in rows and in estimated bytes, that is shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


# Assumed widths, in bytes, of variable-width values when estimating a row.
_TEXT_BYTES = 20
_ELEMENTS = 4


def _width(data_type: T.DataType) -> int:
    if isinstance(data_type, T.StructType):
        return sum(_width(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _ELEMENTS * _width(data_type.elementType)
    if isinstance(data_type, T.MapType):
        return _ELEMENTS * (_width(data_type.keyType) + _width(data_type.valueType))
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return _TEXT_BYTES
    if isinstance(data_type, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(data_type, T.ShortType):
        return 2
    if isinstance(data_type, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    return 8


def estimated_row_bytes(df: DataFrame) -> int:
    """A size estimate of one row of ``df``'s schema."""
    return _width(df.schema)


def fits_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``dim``, once counted, is within the row and estimated-byte bounds."""
    n = dim.count()
    return n <= max_rows and n * estimated_row_bytes(dim) <= max_bytes


def sized_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                    max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``dim`` for a broadcast join only after counting it.

    The side is broadcast when its row count, and that count times the
    schema's estimated row width, are within the bounds.  Beyond them the
    frame is returned unmarked and Spark plans a shuffle join (with adaptive
    skew handling) instead.
    """
    return F.broadcast(dim) if fits_broadcast(dim, max_rows, max_bytes) else dim
