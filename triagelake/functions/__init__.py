"""Column expressions used by the refinement and the reports.

Every function here takes and returns :class:`pyspark.sql.Column` objects made
of Spark built-ins, so they stay inside whole-stage code generation and give
the same result whatever the session time zone.
"""

from triagelake.functions.answers import answer_by_name, answer_by_position, extract_answer
from triagelake.functions.conditional import decode_value, flag_count
from triagelake.functions.text import normalize_category, normalize_name, trim_whitespace
from triagelake.functions.time import (
    ISO_INSTANT_FORMATS,
    insert_time_from_object_id,
    month_bucket,
    parse_instant,
    parse_timestamp,
    shift_timezone,
    time_of_day,
    unshift_timezone,
    utc_date,
    utc_hour,
    utc_text,
    utc_wall_clock,
)

__all__ = [
    "ISO_INSTANT_FORMATS",
    "answer_by_name",
    "answer_by_position",
    "decode_value",
    "extract_answer",
    "flag_count",
    "insert_time_from_object_id",
    "month_bucket",
    "normalize_category",
    "normalize_name",
    "parse_instant",
    "parse_timestamp",
    "shift_timezone",
    "time_of_day",
    "trim_whitespace",
    "unshift_timezone",
    "utc_date",
    "utc_hour",
    "utc_text",
    "utc_wall_clock",
]
