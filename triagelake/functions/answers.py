"""Reading triage answers out of the ``questions`` array.

Each element of ``questions`` is an object naming one answer; as a Spark struct
it carries both answer fields, the one it does not name being null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def answer_by_position(questions: Column | str, field: str, position: int) -> Column:
    """The field of the element at a zero-based position; null when absent, never an error."""
    return F.get(_col(questions).getField(field), F.lit(position))


def answer_by_name(questions: Column | str, field: str) -> Column:
    """The first non-null value of the field among the elements, in order; null when none."""
    return F.get(F.array_compact(_col(questions).getField(field)), F.lit(0))


def extract_answer(questions: Column | str, field: str, position: int | None = None) -> Column:
    """An answer by zero-based position when given, else the first element naming it."""
    if position is None:
        return answer_by_name(questions, field)
    return answer_by_position(questions, field, position)
