"""Data-quality checks.

Every check returns rows of ``check, column, element_count, unexpected_count,
unexpected_percent, success``.  Checks never raise on bad data; a failed check
is a row with ``success`` false.  Several checks of one kind share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triagelake.functions.time import parse_instant, utc_text

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType(), True),
    T.StructField("column", T.StringType(), True),
    T.StructField("element_count", T.LongType(), True),
    T.StructField("unexpected_count", T.LongType(), True),
    T.StructField("unexpected_percent", T.DoubleType(), True),
    T.StructField("success", T.BooleanType(), True),
])

# Shape of a curated timestamp's text: date, white space, time (unanchored).
DATETIME_TEXT_PATTERN = r"\d{4}-\d{2}-\d{2}\s\d{2}(:)\d{2}(:)\d{2}"


def percent(unexpected: Column, denominator: Column) -> Column:
    """100 x unexpected / denominator rounded half up to 2 places; null when the denominator is 0."""
    return F.when(denominator == 0, F.lit(None).cast("double")).otherwise(
        F.round(F.lit(100.0) * unexpected / denominator, 2))


def _report(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields])


def _has_column(df: DataFrame, name: str) -> bool:
    return any(f.name == name for f in df.schema.fields)


def check_columns_exist(spark: SparkSession, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: success when ``df`` has a column of that exact name.  No scan."""
    rows = [("exists", c, None, None, None, _has_column(df, c)) for c in columns]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def not_null_counters(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Aggregate columns ``__n`` and ``__null_<i>`` for the columns ``df`` has."""
    present = [c for c in columns if _has_column(df, c)]
    return [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(present)]


def not_null_report(wide: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report rows from a one-row frame of :func:`not_null_counters`."""
    present = [c for c in columns if _has_column(df, c)]
    entries = []
    for c in columns:
        if c in present:
            i = present.index(c)
            entries.append(F.struct(F.lit(c).alias("column"), F.col("__n").alias("element_count"),
                                    F.col(f"__null_{i}").alias("unexpected_count")))
        else:
            entries.append(F.struct(F.lit(c).alias("column"), F.lit(None).cast("long").alias("element_count"),
                                    F.lit(None).cast("long").alias("unexpected_count")))
    rows = wide.select(F.inline(F.array(*entries)))
    return _report(rows.select(
        F.lit("not_null").alias("check"), "column", "element_count", "unexpected_count",
        percent(F.col("unexpected_count"), F.col("element_count")).alias("unexpected_percent"),
        F.coalesce(F.col("unexpected_count") == 0, F.lit(False)).alias("success")))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, null values out of all rows, in one aggregate for all columns.

    A column the frame lacks gives a failing row with null counts.
    """
    return not_null_report(df.agg(*not_null_counters(df, columns)), df, columns)


def _single(check: str, column: str, total: Column, unexpected: Column, nonnull: Column):
    return (F.lit(check).alias("check"), F.lit(column).alias("column"),
            total.alias("element_count"), unexpected.alias("unexpected_count"),
            percent(unexpected, nonnull).alias("unexpected_percent"),
            (unexpected == 0).alias("success"))


def regex_counters(df: DataFrame, column: str, pattern: str = DATETIME_TEXT_PATTERN) -> list[Column]:
    """Aggregate columns ``__rx_n``, ``__rx_nn`` and ``__rx_bad`` of :func:`check_regex`."""
    is_timestamp = isinstance(df.schema[column].dataType, (T.TimestampType, T.TimestampNTZType))
    text = utc_text(F.col(column)) if is_timestamp else F.col(column).cast("string")
    return [F.count(F.lit(1)).alias("__rx_n"), F.count(text).alias("__rx_nn"),
            F.count_if(text.isNotNull() & ~text.rlike(pattern)).alias("__rx_bad")]


def regex_report(wide: DataFrame, column: str, check: str = "regex") -> DataFrame:
    """The report row from a one-row frame of :func:`regex_counters`."""
    return _report(wide.select(*_single(check, column, F.col("__rx_n"), F.col("__rx_bad"), F.col("__rx_nn"))))


def check_regex(df: DataFrame, column: str, pattern: str = DATETIME_TEXT_PATTERN,
                check: str = "regex") -> DataFrame:
    """Non-null values whose text lacks the (unanchored) pattern; percent over non-null values."""
    return regex_report(df.agg(*regex_counters(df, column, pattern)), column, check)


def observed_report(spark: SparkSession, metrics: dict, df: DataFrame, columns: Sequence[str],
                    regex_column: str) -> DataFrame:
    """Not-null and regex report rows from counters observed while ``df`` was written.

    ``metrics`` holds the values of :func:`not_null_counters` and
    :func:`regex_counters`, e.g. from an ``Observation``; the report rows are
    computed from them with the same expressions as the scanning checks.
    """
    names = sorted(metrics)
    wide = spark.createDataFrame([tuple(int(metrics[n]) for n in names)],
                                 T.StructType([T.StructField(n, T.LongType()) for n in names]))
    return not_null_report(wide, df, columns).unionByName(regex_report(wide, regex_column))


def check_timestamp_format(df: DataFrame, text: Column, column: str) -> DataFrame:
    """Non-null texts that are not valid ISO 8601 date-times with an offset (impossible dates included)."""
    wide = df.agg(F.count(F.lit(1)).alias("n"), F.count(text).alias("nn"),
                  F.count_if(text.isNotNull() & parse_instant(text).isNull()).alias("bad"))
    return _report(wide.select(*_single("timestamp_format", column, F.col("n"), F.col("bad"), F.col("nn"))))


def check_unique(df: DataFrame, key: Column, column: str) -> DataFrame:
    """Rows whose non-null key occurs in more than one row; every copy counts.

    Keys are counted with a partial aggregate, then the per-key counts are
    summed, so a heavily repeated key costs no more than a unique one.
    """
    per_key = df.groupBy(key.alias("__k")).agg(F.count(F.lit(1)).alias("c"))
    wide = per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("__k").isNotNull(), F.col("c"))), F.lit(0)).alias("nn"),
        F.coalesce(F.sum(F.when(F.col("__k").isNotNull() & (F.col("c") > 1), F.col("c"))), F.lit(0)).alias("bad"))
    return _report(wide.select(*_single("unique", column, F.col("n"), F.col("bad"), F.col("nn"))))


def value_report(check: str, column: str, counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of ``n, nn, bad`` into a report row."""
    return _report(counts.select(*_single(check, column, F.col("n"), F.col("bad"), F.col("nn"))))
