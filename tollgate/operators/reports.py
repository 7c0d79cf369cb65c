"""Reports over the star: usage, spend, block rates, offenders, outliers and trends.

Inputs are star tables (``audit_events`` with a timestamp_ntz ``event_timestamp`` and a
decimal ``cost_usd``, plus ``users``/``departments``/``pii_events``).  Money is summed
exactly and every rounding is half up from the exact value.

Plans aggregate events on their own keys before joining dimensions, so a join only sees
one row per key; dimension joins are left to adaptive execution, which broadcasts a side
only once its measured size is under the threshold.  No report uses an unpartitioned
window over data that grows with the log: top-k cuts use ``orderBy().limit()`` and ranks are
taken after the cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.money import ratio_half_up, round_money, to_micros
from tollgate.functions.text import fold

BLOCKED = "BLOCKED"
CLEARED = "CLEARED"


def _is_blocked():
    return F.col("routing_decision") == F.lit(BLOCKED)


def _day():
    return F.to_date("event_timestamp").alias("event_date")


def _month():
    return F.date_format("event_timestamp", "yyyy-MM").alias("month")


def daily_usage(events: DataFrame) -> DataFrame:
    """Per calendar day: requests, tokens and spend (to 2 places), newest day first."""
    return (events.groupBy(_day())
                  .agg(F.count(F.lit(1)).alias("total_requests"),
                       F.sum(F.col("prompt_tokens") + F.col("response_tokens")).alias("total_tokens"),
                       F.sum("cost_usd").alias("_cost"))
                  .select("event_date", "total_requests",
                          F.col("total_tokens").cast("long").alias("total_tokens"),
                          round_money("_cost", 2).alias("total_cost"))
                  .orderBy(F.col("event_date").desc()))


def _by_department_id(events: DataFrame) -> DataFrame:
    return (events.groupBy("department_id")
                  .agg(F.count(F.lit(1)).alias("_events"),
                       F.count_if(_is_blocked()).alias("_blocked"),
                       F.sum("cost_usd").alias("_cost")))


def top_blocked_departments(events: DataFrame, departments: DataFrame, k: int = 5) -> DataFrame:
    """Departments (by name) with the most blocked events: totals and block rate, top ``k``."""
    per_name = (_by_department_id(events)
                .join(departments.select("department_id", "department_name"), "department_id")
                .groupBy("department_name")
                .agg(F.sum("_events").alias("total_events"), F.sum("_blocked").alias("blocked_count")))
    return (per_name.select("department_name",
                            F.col("total_events").cast("long").alias("total_events"),
                            F.col("blocked_count").cast("long").alias("blocked_count"),
                            ratio_half_up("blocked_count", "total_events", 2, 100).alias("block_rate_pct"))
                    .orderBy(F.col("blocked_count").desc(), F.col("department_name").asc())
                    .limit(k))


def _spend_by_user_department(events: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    pre = events.groupBy("user_id", "department_id").agg(F.sum("cost_usd").alias("_cost"))
    return (pre.join(users.select("user_id", "username"), "user_id")
               .join(departments.select("department_id", "department_name"), "department_id")
               .groupBy("username", "department_name").agg(F.sum("_cost").alias("_spend")))


def cost_per_user_ranked(events: DataFrame, users: DataFrame, departments: DataFrame,
                         k: int = 20) -> DataFrame:
    """Top ``k`` spenders by (username, event department) with rank and the mean over all.

    The rank of a row depends only on rows with a larger sum, which all sit before it in
    the top-k, so ranking after the cut is exact and runs on ``k`` rows only.
    """
    spend = _spend_by_user_department(events, users, departments)
    # Sum and count of all groups as one scalar subquery; the mean is rounded exactly.
    totals = spend.select(F.struct(to_micros(F.sum("_spend")).alias("s"),
                                   F.count(F.lit(1)).alias("n"))).scalar()
    mean_cost = ratio_half_up(totals["s"], totals["n"] * F.lit(100), 0) / F.lit(10000.0)
    top = spend.orderBy(F.col("_spend").desc(), "username", "department_name").limit(k)
    ranked = top.withColumn("spend_rank", F.rank().over(Window.orderBy(F.col("_spend").desc())))
    return (ranked.select("username", "department_name",
                          round_money("_spend", 4).alias("total_cost"),
                          F.col("spend_rank").cast("int").alias("spend_rank"),
                          mean_cost.alias("avg_user_cost"))
                  .orderBy("spend_rank", "username", "department_name"))


def block_ratio_by_pii_type(pii: DataFrame, events: DataFrame) -> DataFrame:
    """Per PII type: label rows on existing events, those on blocked events, and the share."""
    return block_ratio(pii.select("event_id", "pii_type").join(
        events.select("event_id", "routing_decision"), "event_id"))


def block_ratio(labels: DataFrame) -> DataFrame:
    """Per PII type: label rows, those on blocked events, and the share.

    ``labels`` has one row per label, with the ``routing_decision`` of its event."""
    per_type = labels.groupBy("pii_type").agg(F.count(F.lit(1)).alias("total_matches"),
                                              F.count_if(_is_blocked()).alias("blocked_matches"))
    return (per_type.withColumn("block_pct", ratio_half_up("blocked_matches", "total_matches", 2, 100))
                    .orderBy(F.col("block_pct").desc(), "pii_type"))


def department_report(events: DataFrame, departments: DataFrame) -> DataFrame:
    """Events, blocked events, block rate and exact spend per department name."""
    per_name = (_by_department_id(events)
                .join(departments.select("department_id", "department_name"), "department_id")
                .groupBy("department_name")
                .agg(F.sum("_events").cast("long").alias("total_events"),
                     F.sum("_blocked").cast("long").alias("blocked_count"),
                     F.coalesce(F.sum("_cost"), F.lit(0)).cast("decimal(28,6)").alias("total_cost")))
    return per_name.select("department_name", "total_events", "blocked_count",
                           ratio_half_up("blocked_count", "total_events", 2, 100).alias("block_rate_pct"),
                           "total_cost")


def department_monitor(events: DataFrame, days: int = 7, factor: int = 2) -> DataFrame:
    """Spend and blocked prompts per department and day, with an alert when either is above
    ``factor`` times its mean over the ``days`` calendar days before.

    Days without events count as 0.  Means and alerts are null while the events don't reach back
    far enough.  Alerts compare exact values.
    """
    daily = (events.groupBy("department_id", _day())
                   .agg(F.sum("cost_usd").alias("_cost"), F.count_if(_is_blocked()).alias("blocked_count"))
                   .withColumn("_day", F.unix_date("event_date")))
    start = events.select(F.unix_date(F.to_date(F.min("event_timestamp")))).scalar()
    before = Window.partitionBy("department_id").orderBy("_day").rangeBetween(-days, -1)
    known = F.col("_day") - days >= start
    sum_before = lambda value: F.when(known, F.coalesce(F.sum(value).over(before), F.lit(0)))
    micros = (daily.withColumn("_micros", to_micros("_cost"))
                   .withColumn("_micros_before", sum_before("_micros"))
                   .withColumn("_blocked_before", sum_before("blocked_count")))
    return micros.select(
        "department_id", "event_date", round_money("_cost", 4).alias("total_cost"), "blocked_count",
        ratio_half_up("_micros_before", F.lit(days * 1_000_000), 4).alias("avg_cost_7d"),
        ratio_half_up("_blocked_before", F.lit(days), 2).alias("avg_blocked_7d"),
        (days * F.col("_micros") > factor * F.col("_micros_before")).alias("cost_alert"),
        (days * F.col("blocked_count") > factor * F.col("_blocked_before")).alias("blocked_alert"))


def pii_rate(events: DataFrame) -> DataFrame:
    """Per department id: events, flagged events and the flagged fraction (3 places)."""
    per = events.groupBy("department_id").agg(F.count(F.lit(1)).alias("total_events"),
                                              F.sum("pii_detected").cast("long").alias("pii_events"))
    return (per.withColumn("pii_rate", ratio_half_up("pii_events", "total_events", 3))
               .orderBy(F.col("pii_rate").desc(), "department_id"))


DEFAULT_AS_OF = dt.datetime(2026, 10, 1)


def repeat_offenders(events: DataFrame, users: DataFrame, departments: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF, days: int = 7,
                     more_than: int = 3) -> DataFrame:
    """(username, department) groups with more than ``more_than`` blocked events at or after
    ``as_of`` minus ``days`` (no upper bound)."""
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    recent = events.filter(_is_blocked() & (F.col("event_timestamp") >= cutoff))
    pre = recent.groupBy("user_id", "department_id").agg(F.count(F.lit(1)).alias("_n"))
    per = (pre.join(users.select("user_id", "username"), "user_id")
              .join(departments.select("department_id", "department_name"), "department_id")
              .groupBy("username", "department_name").agg(F.sum("_n").cast("long").alias("blocked_count")))
    return (per.filter(F.col("blocked_count") > more_than)
               .orderBy(F.col("blocked_count").desc(), "username", "department_name"))


def _outliers(events: DataFrame, factor: int = 2) -> DataFrame:
    """Events whose cost is strictly above ``factor`` times their department's mean cost,
    the mean taken over every event of the department.  Per-department sums and counts are
    joined back instead of a window, so a large department is not one task."""
    stats = events.groupBy("department_id").agg(F.sum("cost_usd").alias("_sum"),
                                                F.count(F.lit(1)).alias("_n"))
    return (events.join(stats, "department_id")
                  .filter(F.col("cost_usd") * F.col("_n") > F.lit(factor) * F.col("_sum")))


def _outlier_columns(outliers: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    joined = (outliers.join(users.select("user_id", "username"), "user_id")
                      .join(departments.select("department_id", "department_name"), "department_id"))
    multiple = ratio_half_up(to_micros("cost_usd") * F.col("_n"), to_micros("_sum"), 2)
    return joined.select(
        "department_name", "username", "event_id",
        round_money("cost_usd", 4).alias("cost_usd"),
        ratio_half_up(to_micros("_sum"), F.col("_n") * F.lit(100), 0).alias("_avg_units"),
        multiple.alias("multiple_of_avg"))


def cost_outliers_all(events: DataFrame, users: DataFrame, departments: DataFrame) -> DataFrame:
    """Every event above twice its department's mean cost, with rounded cost, mean and
    multiple; unmatched users or departments drop (inner joins)."""
    cols = _outlier_columns(_outliers(events), users, departments)
    return cols.select("department_name", "username", "event_id", "cost_usd",
                       (F.col("_avg_units") / F.lit(10000.0)).alias("dept_avg_cost"),
                       "multiple_of_avg")


def cost_outliers(events: DataFrame, users: DataFrame, departments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` outliers with the largest rounded multiple of their department mean."""
    return (cost_outliers_all(events, users, departments)
            .orderBy(F.col("multiple_of_avg").desc(), F.col("event_id").asc(),
                     "username", "department_name")
            .limit(k))


def cost_outlier_sample(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` outliers with the smallest event ids, unrounded, without joins."""
    out = _outliers(events).select(
        "event_id", "department_id", F.col("cost_usd").cast("double").alias("cost_usd"),
        (F.col("_sum") / F.col("_n")).cast("double").alias("dept_avg_cost"))
    return out.orderBy("event_id", "cost_usd").limit(k)


def pii_rate_mom_trend(events: DataFrame) -> DataFrame:
    """Monthly flagged share in percent (2 places), previous present month and change."""
    per = events.groupBy(_month()).agg(F.count(F.lit(1)).alias("total_events"),
                                       F.sum("pii_detected").alias("_flagged"))
    # Rates in whole hundredths so that the change is exact on the rounded values.
    hundredths = ratio_half_up("_flagged", "total_events", 0, 10000)
    # One row per month with events: a small table whatever the log size.
    w = Window.orderBy("month")
    trend = (per.withColumn("_r", hundredths.cast("long"))
                .withColumn("_prev", F.lag("_r").over(w)))
    return (trend.select("month", "total_events",
                         (F.col("_r") / F.lit(100.0)).alias("pii_rate_pct"),
                         (F.col("_prev") / F.lit(100.0)).alias("prev_month_rate"),
                         ((F.col("_r") - F.col("_prev")) / F.lit(100.0)).alias("delta"))
                 .orderBy("month"))


def monthly_cost_trend(events: DataFrame) -> DataFrame:
    """Monthly spend to the cent, the previous present month's spend and the change."""
    per = events.groupBy(_month()).agg(F.count(F.lit(1)).alias("total_events"),
                                       F.sum("cost_usd").alias("_cost"))
    cents = F.round(F.col("_cost"), 2)
    w = Window.orderBy("month")
    trend = per.withColumn("_c", cents).withColumn("_prev", F.lag("_c").over(w))
    return (trend.select("month", "total_events",
                         F.col("_c").cast("double").alias("total_cost"),
                         F.col("_prev").cast("double").alias("prev_month_cost"),
                         (F.col("_c") - F.col("_prev")).cast("double").alias("delta"))
                 .orderBy("month"))


def cost_per_department(events: DataFrame, departments: DataFrame) -> DataFrame:
    """Per department name: events and spend (4 places), by unrounded spend descending."""
    per_name = (_by_department_id(events)
                .join(departments.select("department_id", "department_name"), "department_id")
                .groupBy("department_name")
                .agg(F.sum("_events").cast("long").alias("total_events"), F.sum("_cost").alias("_cost")))
    return (per_name.orderBy(F.col("_cost").desc(), "department_name")
                    .select("department_name", "total_events", round_money("_cost", 4).alias("total_cost")))


def cost_by_role(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per staff role (null is one of its own): events, spend (4 places) and block rate.

    A user listed under several roles counts for each of them; unlisted users are left out."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_events"), F.sum("cost_usd").alias("_cost"),
        F.count_if(_is_blocked()).alias("_blocked"))
    per_role = (per_user.join(users.select("user_id", "role").distinct(), "user_id").groupBy("role")
                .agg(F.sum("_events").cast("long").alias("total_events"), F.sum("_cost").alias("_cost"),
                     F.sum("_blocked").cast("long").alias("blocked_count")))
    return per_role.select("role", "total_events", round_money("_cost", 4).alias("total_cost"),
                           "blocked_count",
                           ratio_half_up("blocked_count", "total_events", 2, 100).alias("block_rate_pct"))


def daily_block_ratio(events: DataFrame) -> DataFrame:
    """Per day, ascending: events, blocked, cleared, anything else, and the block rate."""
    per = events.groupBy(_day()).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_is_blocked()).alias("blocked"),
        F.count_if(F.col("routing_decision") == F.lit(CLEARED)).alias("cleared"))
    return (per.select("event_date", "total_events", "blocked", "cleared",
                       (F.col("total_events") - F.col("blocked") - F.col("cleared")).alias("other"),
                       ratio_half_up("blocked", "total_events", 2, 100).alias("block_rate_pct"))
               .orderBy("event_date"))


def cost_quantiles_by_department(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per department id: events and approximate p50/p90/p99 of cost.

    ``percentile_approx`` keeps a mergeable sketch per department (partial aggregation, no
    sort of the department's rows); its rank error is at most ``1/accuracy`` of the count,
    and it is exact while a department holds fewer values than the sketch keeps.
    """
    cost = F.col("cost_usd").cast("double")
    q = F.percentile_approx(cost, [0.5, 0.9, 0.99], accuracy)
    per = events.groupBy("department_id").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return per.select("department_id", "events", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def blocked_share_by_hour(events: DataFrame) -> DataFrame:
    """Per weekday (0 = Monday) and hour of day of the event time: events, blocked events and
    the blocked share in percent (2 places), to see when personal data is pasted most."""
    per = events.groupBy(F.weekday("event_timestamp").alias("weekday"),
                         F.hour("event_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_events"), F.count_if(_is_blocked()).alias("blocked"))
    return (per.select(F.col("weekday").cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour"),
                       "total_events", "blocked",
                       ratio_half_up("blocked", "total_events", 2, 100).alias("block_rate_pct"))
               .orderBy("weekday", "hour"))


def monthly_chargeback(log: DataFrame, departments: DataFrame) -> DataFrame:
    """Requests, tokens and exact cost per month and the department that pays for them.

    ``log`` has department (as callers typed it), timestamp, total_tokens and cost_usd.  Texts that differ
    from a department's name in case or white space only are billed to it; of several such departments the
    smallest id pays.  What no department pays for has a null department_id and cost_center.
    """
    per_text = log.groupBy(F.date_format("timestamp", "yyyy-MM").alias("month"), "department").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("total_tokens").alias("tokens"), F.sum("cost_usd").alias("cost"))
    payers = (departments.groupBy(fold("department_name").alias("folded"))
              .agg(F.min(F.struct("department_id", "cost_center")).alias("payer")))
    billed = per_text.withColumn("folded", fold("department")).join(payers, "folded", "left")
    return billed.groupBy("month", "payer.department_id", "payer.cost_center").agg(
        F.sum("requests").alias("requests"), F.coalesce(F.sum("tokens"), F.lit(0)).cast("long").alias("total_tokens"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,6)").alias("total_cost"))
