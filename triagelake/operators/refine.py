"""Flattening raw session documents into the curated 14-column row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.functions.answers import answer_by_name, answer_by_position
from triagelake.functions.time import parse_instant, shift_timezone
from triagelake.schemas import CURATED_ZONE, GOLD_SCHEMA

DAYS = "Quantos_dias_suspeitando_covid"
CONTACT = "Teve_contato_com_alguem_de_covid"

# Position of each answer in ``questions`` as the chatbot asks them:
# the contact question first, then the number of days.
ANSWER_POSITIONS = {CONTACT: 0, DAYS: 1}


def object_id() -> Column:
    """``_id.$oid`` of a document."""
    return F.col("_id").getField("$oid")


def created_instant() -> Column:
    """``created_at.$date`` parsed as an ISO 8601 instant; null when absent or invalid."""
    return parse_instant(F.col("created_at").getField("$date"))


def unwrap_extended_json(df: DataFrame, zone: str = CURATED_ZONE) -> DataFrame:
    """Lift ``_id.$oid`` and ``created_at.$date`` to ``mongo_id`` and ``created_at_utc``.

    ``created_at_utc`` is the creation instant moved to the wall clock of
    ``zone`` (read in UTC it shows that zone's local time).  The wrapper
    structs are dropped.
    """
    return (df.withColumns({
        "mongo_id": object_id(),
        "created_at_utc": shift_timezone(created_instant(), zone),
    }).drop("_id", "created_at"))


def answer(field: str, by: str = "position") -> Column:
    """One triage answer, read by position or by field name."""
    if by == "position":
        return answer_by_position("questions", field, ANSWER_POSITIONS[field])
    if by == "name":
        return answer_by_name("questions", field)
    raise ValueError(f"answers are read by 'position' or 'name', not {by!r}")


def curated_projection(df: DataFrame, answers: str = "position") -> DataFrame:
    """Select, name, type and order the 14 curated columns; other fields are dropped.

    ``answers='position'`` reads the days answer from element 1 and the contact
    answer from element 0 of ``questions``; ``answers='name'`` takes the first
    element that names each answer.
    """
    exprs = []
    for field in GOLD_SCHEMA.fields:
        if field.name in ANSWER_POSITIONS:
            value = answer(field.name, answers)
        else:
            value = F.col(field.name)
        exprs.append(value.cast(field.dataType).alias(field.name))
    return df.select(*exprs)


def refine_documents(df: DataFrame, zone: str = CURATED_ZONE, answers: str = "position") -> DataFrame:
    """Raw documents to curated rows: one row per document, text kept exactly."""
    return curated_projection(unwrap_extended_json(df, zone), answers)


def conform_to_gold(df: DataFrame) -> DataFrame:
    """Fit a frame to the gold schema: missing columns become null, extras are dropped."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in GOLD_SCHEMA.fields
    ])

