"""What the sessions tell about the epidemic and the demand for care: daily incidence, changes of
diagnosis, waits for a human and expected volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triagelake.functions.time import utc_date, utc_hour
from triagelake.operators.refine import created_instant, object_id


def daily_incidence(gold: DataFrame, diagnostic: str = "covid") -> DataFrame:
    """Per calendar day the diagnosed sessions, those with ``diagnostic``, and seven-day figures.

    Days without sessions have a row too.  The windows run over one row per day, never over
    sessions.
    """
    sessions = (gold.where(F.col("created_at_utc").isNotNull())
                    .groupBy(utc_date("created_at_utc").alias("day"), "mongo_id")
                    .agg(F.count("diagnostic").alias("any"), F.count_if(F.col("diagnostic") == diagnostic).alias("same")))
    known = F.col("mongo_id").isNotNull()
    daily = sessions.groupBy("day").agg(F.count_if(known & (F.col("any") > 0)).alias("diagnosed"),
                                        F.count_if(known & (F.col("same") > 0)).alias("cases"))
    by_day = Window.orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day")
    calendar = (daily.withColumn("until", until)
                     .select("diagnosed", "cases", F.col("day").alias("seen"), F.explode(F.sequence("day", "until")).alias("day"))
                     .select("day", *[F.when(F.col("day") == F.col("seen"), F.col(c)).otherwise(0).alias(c)
                                      for c in ("diagnosed", "cases")]))
    week = by_day.rowsBetween(-6, 0)
    full = F.row_number().over(by_day) > 6
    cases, diagnosed = F.sum("cases").over(week), F.sum("diagnosed").over(week)
    return calendar.select("day", "diagnosed", "cases", F.when(full, cases / 7.0).cast("double").alias("cases_7d"),
                           F.when(full & (diagnosed > 0), cases / F.nullif(diagnosed, F.lit(0))).alias("share_7d"))


def diagnosis_transitions(gold: DataFrame) -> DataFrame:
    """How often one diagnosis follows another in a user's next session, and after how long."""
    keys = ["user_ID", "mongo_id", "created_at_utc", "diagnostic"]
    order = Window.partitionBy("user_ID").orderBy("created_at_utc", "mongo_id", "diagnostic")
    micros = F.unix_micros("created_at_utc")
    steps = (gold.select(*keys).dropna().distinct()
                 .select("user_ID", F.lag("diagnostic").over(order).alias("from_diagnostic"),
                         F.col("diagnostic").alias("to_diagnostic"), (micros - F.lag(micros).over(order)).alias("gap"))
                 .where(F.col("from_diagnostic").isNotNull()))
    pair = ["from_diagnostic", "to_diagnostic"]
    per_user = steps.groupBy(*pair, "user_ID").agg(F.count("*").alias("n"), F.sum(F.col("gap").cast("double")).alias("gap"))
    total = F.sum("transitions").over(Window.partitionBy("from_diagnostic"))
    return (per_user.groupBy(*pair).agg(F.sum("n").alias("transitions"), F.count("*").alias("users"), F.sum("gap").alias("gap"))
                    .select(*pair, "transitions", "users", (F.col("transitions") / total).alias("share"),
                            (F.col("gap") / F.col("transitions") / 3.6e9).alias("mean_gap_hours")))


def expected_volume(gold: DataFrame, days: int = 28, history: int = 56) -> DataFrame:
    """Expected sessions of each of the ``days`` after the newest one, on the line through the last ``history`` days.

    The newest day is left out of the fit, since it's usually incomplete.  With too few days for a
    line, their mean is expected.
    """
    daily = (gold.where(F.col("created_at_utc").isNotNull())
                 .groupBy(utc_date("created_at_utc").alias("day")).agg(F.countDistinct("mongo_id").alias("n")))
    newest = F.max("day").over(Window.partitionBy())
    ago = F.date_diff("day", "newest")
    fitted = (daily.withColumn("newest", newest).where(ago >= -history)
                   .select("newest", F.when(ago < 0, F.col("n")).cast("double").alias("n"), ago.cast("double").alias("at"))
                   .groupBy("newest").agg(F.regr_slope("n", "at").alias("slope"), F.regr_intercept("n", "at").alias("level"),
                                          F.avg("n").alias("mean")))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead"))
    return ahead.select(F.date_add("newest", F.col("ahead")).alias("day"), F.greatest(
        F.lit(0.0), F.coalesce(F.col("level") + F.col("slope") * F.col("ahead"), "mean", F.lit(0.0))).alias("expected"))


def handoff_waits(docs: DataFrame, handoffs: DataFrame) -> DataFrame:
    """Per hour of day (UTC+3) in which sessions start: those handed over, and how long they waited for a human.

    The 90th percentile is exact: whole seconds are counted first, and only the waits within the
    second that holds it are ranked.
    """
    starts = (docs.select(object_id().alias("mongo_id"), created_instant().alias("start")).dropna()
                  .groupBy("mongo_id").agg(F.min("start").alias("start")))
    answers = handoffs.where(F.col("mongo_id").isNotNull()).groupBy("mongo_id").agg(F.min("handed_at").alias("answer"))
    waits = starts.join(answers, "mongo_id").select(
        utc_hour(F.col("start") + F.expr("interval 3 hours")).alias("hour"),
        (F.unix_micros("answer") - F.unix_micros("start")).alias("wait"))
    counted = waits.groupBy("hour", "wait").agg(F.count("*").alias("n"))
    totals = counted.groupBy("hour").agg(
        F.sum("n").alias("handed"), F.coalesce(F.sum(F.when(F.col("wait").isNull(), F.col("n"))), F.lit(0)).alias("unanswered"),
        (F.sum(F.col("wait").cast("double") * F.col("n")) / F.sum(F.when(F.col("wait").isNotNull(), F.col("n"))) / 1e6).alias("mean_wait"))
    answered = counted.where(F.col("wait").isNotNull()).withColumn("second", F.floor(F.col("wait") / 1_000_000))
    by_second = Window.partitionBy("hour").orderBy("second")
    upto = F.sum("n").over(by_second)
    rank = F.expr("(9 * sum(n) over (partition by hour) + 9) div 10")  # the smallest whole number from 90% on
    seconds = (answered.groupBy("hour", "second").agg(F.sum("n").alias("n"))
                       .select("hour", "second", (upto - F.col("n")).alias("before"), upto.alias("upto"), rank.alias("rank"))
                       .where("before < rank and rank <= upto"))
    within = F.sum("n").over(Window.partitionBy("hour").orderBy("wait"))
    p90 = (answered.join(F.broadcast(seconds), ["hour", "second"])
                   .select("hour", "wait", "rank", (F.col("before") + within).alias("upto"))
                   .where("upto >= rank").groupBy("hour").agg((F.min("wait") / 1e6).alias("p90_wait")))
    return totals.join(F.broadcast(p90), "hour", "left").select("hour", "handed", "unanswered", "mean_wait", "p90_wait")


def wave_onsets(gold: DataFrame, diagnostic: str = "covid", baseline: int = 28, drift: float = 0.5, alarm: float = 5.0) -> DataFrame:
    """Per client the day on which daily cases have clearly risen, and the day on which the rise began.

    Cases above those of the first ``baseline`` days, in standard deviations and less ``drift``, add up
    and never fall below zero; the alarm comes when they reach ``alarm``.
    """
    dated = gold.where(F.col("created_at_utc").isNotNull()).withColumn("day", utc_date("created_at_utc"))
    first, last = (F.lit(day) for day in dated.agg(F.min("day"), F.max("day")).first())
    daily = (dated.where(F.col("client_id").isNotNull() & (F.col("diagnostic") == diagnostic))
                  .groupBy("client_id", "day").agg(F.countDistinct("mongo_id").alias("cases")))
    calendar = daily.select("client_id").distinct().select("client_id", F.explode(F.sequence(first.cast("date"), last.cast("date"))).alias("day"))
    number = F.date_diff("day", first)
    whole, by_day = Window.partitionBy("client_id"), Window.partitionBy("client_id").orderBy("day")
    early = F.when(number < baseline, F.col("cases"))
    rise = (F.col("cases") - F.avg(early).over(whole)) / F.greatest(F.stddev_pop(early).over(whole), F.lit(1.0)) - drift
    steps = (calendar.join(daily, ["client_id", "day"], "left").fillna(0, ["cases"])
                     .withColumn("rise", rise).where(number >= baseline)
                     .withColumn("sum", F.sum("rise").over(by_day)))
    above = F.round(F.col("sum") - F.least(F.lit(0.0), F.min("sum").over(by_day)), 6)
    steps = steps.withColumn("above", above)
    start = F.coalesce(F.date_add(F.max(F.when(F.col("above") <= 0, F.col("day"))).over(by_day), 1), F.date_add(first, baseline))
    return (steps.withColumn("wave_start", start).where(F.col("above") >= alarm).groupBy("client_id")
                 .agg(F.min(F.struct("day", "wave_start")).alias("x"))
                 .select("client_id", "x.wave_start", F.col("x.day").alias("alarm_day")))


def queue_peaks(docs: DataFrame, handoffs: DataFrame) -> DataFrame:
    """Per hour the most users who waited for a human at once, and how many waited on average.

    Users join the queue when their session starts and leave it with the first answer.  Changes are
    added up within each hour, on top of what the hours before left: only one row per hour passes
    through a single task.
    """
    starts = (docs.select(object_id().alias("mongo_id"), created_instant().alias("start")).dropna()
                  .groupBy("mongo_id").agg(F.unix_micros(F.min("start")).alias("start")))
    answers = handoffs.dropna(subset=["mongo_id", "handed_at"]).groupBy("mongo_id").agg(F.unix_micros(F.min("handed_at")).alias("answer"))
    hour = 3_600_000_000
    moves = (starts.join(answers, "mongo_id").where("answer > start")
                   .select(F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                            F.struct(F.col("answer").alias("at"), F.lit(-1).alias("change")))))
                   .withColumn("hour", F.floor(F.col("at") / hour))
                   .groupBy("hour", "at").agg(F.sum("change").alias("change")))
    by_hour = Window.orderBy("hour")
    hours = (moves.groupBy("hour").agg(F.sum("change").alias("change"))
                  .withColumns({"left": F.sum("change").over(by_hour), "next": F.coalesce(F.lead("hour").over(by_hour), F.col("hour") + 1)}))
    # each hour begins with those whom the hour before left waiting
    begun = hours.select("hour", (F.col("left") - F.col("change")).alias("waiting"), "left", F.explode(F.sequence("hour", F.col("next") - 1)).alias("of"))
    opening = begun.select(F.col("of").alias("hour"), (F.col("of") * hour).alias("at"),
                           F.when(F.col("of") == F.col("hour"), F.col("waiting")).otherwise(F.col("left")).alias("change"))
    by_time = Window.partitionBy("hour").orderBy("at")
    counted = (moves.union(opening).groupBy("hour", "at").agg(F.sum("change").alias("change"))
                    .select("hour", F.sum("change").over(by_time).alias("waiting"),
                            (F.coalesce(F.lead("at").over(by_time), (F.col("hour") + 1) * hour) - F.col("at")).alias("lasts")))
    return (counted.groupBy("hour").agg(F.max("waiting").alias("peak"), (F.sum(F.col("waiting") * F.col("lasts")) / hour).alias("mean_waiting"))
                   .where("peak > 0").select(F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), "peak", "mean_waiting"))
