"""Predicting a session's diagnosis from its symptoms and triage answers.

Features are built with built-in column expressions (no UDF): one indicator
per known symptom after trimming and lower-casing, the contact answer and
the number of days, both read by field name.  A multinomial logistic
regression is trained with Spark ML on the published sessions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triagelake.functions.text import normalize_category
from triagelake.schemas import DIAGNOSTICS, SYMPTOMS

# Curated columns the features are built from.
FEATURE_COLUMNS = ("symptoms", "Quantos_dias_suspeitando_covid", "Teve_contato_com_alguem_de_covid")


def _contact() -> Column:
    return F.col("Teve_contato_com_alguem_de_covid")


def _days() -> Column:
    return F.col("Quantos_dias_suspeitando_covid")


def feature_array(rows: DataFrame) -> Column:
    """The classifier's input features of each row as an array of doubles."""
    symptoms = F.transform(F.coalesce(F.col("symptoms"), F.array().cast("array<string>")),
                           lambda s: normalize_category(s))
    values = [F.coalesce(F.array_contains(symptoms, F.lit(s)), F.lit(False)).cast("double") for s in SYMPTOMS]
    values += [
        (_contact().eqNullSafe(F.lit(True))).cast("double"),
        (_contact().eqNullSafe(F.lit(False))).cast("double"),
        F.coalesce(_days().cast("double"), F.lit(0.0)) / F.lit(30.0),
        _days().isNull().cast("double"),
        F.size(F.array_distinct(F.array_compact(symptoms))).cast("double") / F.lit(5.0),
    ]
    return F.array(*values)


def feature_vector(rows: DataFrame) -> Column:
    """The classifier's input features as an ML vector."""
    return array_to_vector(feature_array(rows))


def label_index() -> Column:
    """0-based index of the diagnosis among the known values; null for any other value."""
    position = F.array_position(F.array(*[F.lit(d) for d in DIAGNOSTICS]), F.col("diagnostic"))
    return F.when(position > 0, (position - 1).cast("double"))


def train(curated: DataFrame, max_iter: int = 100) -> LogisticRegressionModel:
    """Fit on curated rows whose diagnosis is one of the known values.

    All features are discrete, so training rows are first counted per
    distinct (features, label) and the model is fitted on those counts as
    weights: the same objective, but every optimiser pass reads a table of a
    few thousand rows instead of the whole history.
    """
    data = (curated.select(feature_array(curated).alias("f"), label_index().alias("label"))
                   .where(F.col("label").isNotNull())
                   .groupBy("f", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
                   .select(array_to_vector("f").alias("features"), "label", "weight"))
    lr = LogisticRegression(family="multinomial", maxIter=max_iter, regParam=1e-4, weightCol="weight")
    return lr.fit(data)


def predict(model: LogisticRegressionModel, curated: DataFrame) -> DataFrame:
    """``mongo_id`` and ``predicted``, one of the known diagnoses, for each row."""
    scored = model.transform(curated.select("mongo_id", feature_vector(curated).alias("features")))
    names = F.array(*[F.lit(d) for d in DIAGNOSTICS])
    return scored.select("mongo_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"))
