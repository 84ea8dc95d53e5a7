"""Text normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# ASCII white space removed at both ends of categorical and name values.
WHITESPACE = " \t\n\r\f\u000b"


def trim_whitespace(col: Column) -> Column:
    """Remove ASCII white space at both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalize_category(col: Column) -> Column:
    """Trim white space at both ends and lower-case; null when null or empty after trimming."""
    value = F.lower(trim_whitespace(col))
    return F.when(value == F.lit(""), F.lit(None).cast("string")).otherwise(value)


@pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normalisation, Arrow-batched (Spark has no built-in for it)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalize_name(col: Column) -> Column:
    """NFC-normalise, trim white space at both ends and lower-case a person's name."""
    return F.lower(trim_whitespace(nfc(col)))
