"""Volume with all subtotals, and sets of symptoms that go with a diagnosis."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagelake.functions.text import trim_whitespace
from triagelake.workspace import write_and_read


def volume_with_subtotals(gold: DataFrame) -> DataFrame:
    """Distinct sessions and users by client, channel and diagnosis, with every subtotal and the grand total.

    ``by_client``, ``by_channel`` and ``by_diagnostic`` tell a subtotal from a null value.  The
    different values that an id has are gathered first.  So each id names its groups once, and these
    are merely counted: no task remembers the ids of a group.
    """
    keys = {"client_id": "by_client", "channel": "by_channel", "diagnostic": "by_diagnostic"}
    ids = [gold.select(F.lit(session).alias("session"), F.col(c).alias("id"), F.struct(*keys).alias("values"))
           for session, c in ((True, "mongo_id"), (False, "user_ID"))]
    held = ids[0].union(ids[1].where("id is not null")).groupBy("session", "id").agg(F.collect_set("values").alias("held"))
    group = lambda some: lambda values: F.struct(
        *[F.lit(c in some).alias(flag) for c, flag in keys.items()],
        *[(values[c] if c in some else F.lit(None).cast("string")).alias(c) for c in keys])
    groups = [F.array_distinct(F.transform("held", group(some))) for n in range(4) for some in combinations(keys, n)]
    number = lambda session: F.count(F.when(F.col("session") == session, F.col("id")))
    return (held.select("session", "id", F.inline(F.concat(*groups))).groupBy(*keys.values(), *keys)
                .agg(number(True).alias("sessions"), number(False).alias("users")))


def symptom_set_rules(gold: DataFrame, min_share: str = "0.01") -> DataFrame:
    """Sets of symptoms with the diagnoses they go with, in at least ``min_share`` of all cases.

    ``confidence`` is the share of the set's cases with the diagnosis, and ``lift`` compares it with
    the diagnosis's share of all cases.
    """
    symptom = F.transform("symptoms", lambda s: F.lower(trim_whitespace(s)))
    clean = F.filter(F.array_sort(F.array_distinct(F.coalesce(symptom, F.array().cast("array<string>")))), lambda s: s != "")
    cases = (gold.where(F.col("diagnostic").isNotNull()).select("mongo_id", "diagnostic", clean.alias("symptoms")).distinct()
                 .select(F.array_append(F.transform("symptoms", lambda s: F.concat(F.lit("s"), s)), F.concat(F.lit("d"), "diagnostic")).alias("items")))
    cases = write_and_read(cases, "symptom_cases")
    total = cases.count()
    if not total:
        return cases.sparkSession.createDataFrame([], "symptoms array<string>, diagnostic string, sessions long, confidence double, lift double")
    # a little below the bound, which is then applied exactly
    found = FPGrowth(itemsCol="items", minSupport=float(min_share) * (1 - 1e-9)).fit(cases).freqItemsets
    part = lambda kind: F.transform(F.filter("items", lambda i: i.startswith(kind)), lambda i: F.substr(i, F.lit(2)))
    sets = write_and_read(found.select(F.array_sort(part("s")).alias("symptoms"), F.get(part("d"), F.lit(0)).alias("diagnostic"), "freq"),
                          "frequent_sets")
    with_set = sets.where("diagnostic is null").select("symptoms", F.col("freq").alias("of_set"))
    with_diagnosis = sets.where("size(symptoms) = 0").select("diagnostic", F.col("freq").alias("of_diagnosis"))
    confidence = F.col("freq") / F.col("of_set")
    return (sets.where((F.size("symptoms") > 0) & (F.col("freq") >= F.lit(min_share).cast("decimal(20,10)") * total))
                .join(with_set, "symptoms").join(with_diagnosis, "diagnostic")
                .select("symptoms", "diagnostic", F.col("freq").alias("sessions"), confidence.alias("confidence"),
                        (confidence / (F.col("of_diagnosis") / total)).alias("lift")))
