"""Timestamp parsing, zone shifts and calendar buckets.

Timestamps are Spark ``TIMESTAMP`` values (instants).  Reports bucket them by
their UTC wall clock; to stay independent of ``spark.sql.session.timeZone`` the
wall clock is built as a ``TIMESTAMP_NTZ`` from the instant's microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from triagelake.schemas import CURATED_ZONE

# ISO 8601 date-time with an optional fraction (up to nanoseconds) and a
# mandatory 'Z' or numeric offset: '+00:00' style first, then '+0000' and '+00'.
ISO_INSTANT_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XX",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X",
)

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(
    text: Column | str,
    formats: Sequence[str] = ISO_INSTANT_FORMATS,
    strict: bool = False,
) -> Column:
    """Parse ISO 8601 text into an instant; null when absent or invalid.

    Each format is tried in turn.  Impossible dates such as 30 February and
    text without an offset do not parse.  With ``strict`` a non-null text that
    matches no format raises an error instead of giving null.
    """
    text = _col(text)
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])
    if not strict:
        return parsed
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not an ISO 8601 date-time: "), text))
                  ).otherwise(parsed)


def shift_timezone(instant: Column | str, zone: str = CURATED_ZONE) -> Column:
    """Move an instant so that, read in UTC, it shows the wall clock of ``zone``."""
    return F.from_utc_timestamp(_col(instant), zone)


def unshift_timezone(shifted: Column | str, zone: str = CURATED_ZONE) -> Column:
    """Inverse of :func:`shift_timezone`: back from a zone's wall clock to the instant."""
    return F.to_utc_timestamp(_col(shifted), zone)


def utc_wall_clock(instant: Column | str) -> Column:
    """The instant's UTC wall clock as ``TIMESTAMP_NTZ``, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)),
                           F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def utc_date(instant: Column | str) -> Column:
    """Calendar date of the instant read in UTC."""
    return F.to_date(utc_wall_clock(instant))


def utc_hour(instant: Column | str) -> Column:
    """Hour of day 0-23 of the instant read in UTC."""
    return F.hour(utc_wall_clock(instant))


def month_bucket(instant: Column | str) -> Column:
    """``yyyy-MM`` month of the instant read in UTC; null for null."""
    return F.date_format(utc_wall_clock(instant), "yyyy-MM")


def utc_text(instant: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` text in UTC, trailing zeros of the fraction dropped."""
    return utc_wall_clock(instant).cast("string")


def time_of_day(instant: Column | str) -> Column:
    """The UTC text from its 11th character on, so it starts with a space: ``' 21:07:03.41'``."""
    return F.substr(utc_text(instant), F.lit(11))


def insert_time_from_object_id(object_id: Column | str) -> Column:
    """Insert time of a document: the first 8 hex digits of its object id, as epoch seconds."""
    seconds = F.conv(F.substring(_col(object_id), 1, 8), 16, 10).cast("long")
    return F.timestamp_seconds(seconds)


def parse_timestamp(text: Column | str, formats: Sequence[str] = ISO_INSTANT_FORMATS,
                    strict: bool = False) -> Column:
    """Alias of :func:`parse_instant` for callers that think of the result as a timestamp."""
    return parse_instant(text, formats, strict)
