"""Audience over time: rolling active visitors, first visits and cookie cohorts.

All three start from distinct (visitor, day) or (visitor, week) pairs, so a
visitor's share of the work is bounded by the number of days it was active,
however many views it made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.operators.coverage import greedy_cover
from pvlake.functions.time import view_date, week_monday


def _active_days(pageviews: DataFrame) -> DataFrame:
    return (
        pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull())
        .select("guid", view_date("timeCreate").alias("view_date"))
        .distinct()
    )


def rolling_active_visitors(pageviews: DataFrame, windows: tuple[int, int] = (7, 28)) -> DataFrame:
    """Per view date: distinct visitors that day (dau), in the last 7 (wau) and 28 (mau) days.

    Each active day of a visitor covers the next ``n`` days up to the day
    before its next active day, so every visitor adds one interval per
    window instead of being copied onto every covered day.  The intervals
    become +1/-1 marks per date, and a running sum over the (few thousand)
    calendar dates turns them into counts.
    """
    week, month = windows
    days = _active_days(pageviews).withColumn(
        "_next", F.lead("view_date").over(Window.partitionBy("guid").orderBy("view_date"))
    )
    nxt = F.col("_next")

    def end(n: int):
        limit = F.date_add("view_date", n)
        return F.when(nxt.isNull(), limit).otherwise(F.least(limit, nxt))

    marks = days.select(
        F.inline(F.array(
            F.struct(F.col("view_date").alias("d"), F.lit(1).alias("w"), F.lit(1).alias("m")),
            F.struct(end(week).alias("d"), F.lit(-1).alias("w"), F.lit(0).alias("m")),
            F.struct(end(month).alias("d"), F.lit(0).alias("w"), F.lit(-1).alias("m")),
        ))
    )
    by_date = marks.groupBy("d").agg(F.sum("w").alias("w"), F.sum("m").alias("m"), F.count_if(F.col("w") > 0).alias("dau"))
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    rolling = by_date.select(
        F.col("d").alias("view_date"), "dau",
        F.sum("w").over(running).alias("wau"),
        F.sum("m").over(running).alias("mau"),
    )
    return rolling.where("dau > 0").select(
        "view_date", "dau", F.col("wau").cast("long"), F.col("mau").cast("long")
    )


def new_vs_returning_daily(pageviews: DataFrame) -> DataFrame:
    """Per view date and domain: visitors on their first day overall versus returning ones."""
    visits = (
        pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull())
        .select("guid", view_date("timeCreate").alias("view_date"), "domain")
        .distinct()
    )
    first = F.min("view_date").over(Window.partitionBy("guid"))
    return (
        visits.withColumn("_first", first)
        .groupBy("view_date", "domain")
        .agg(
            F.count_if(F.col("_first") == F.col("view_date")).alias("new_visitors"),
            F.count_if(F.col("_first") != F.col("view_date")).alias("returning_visitors"),
        )
    )


def cookie_cohort_retention(pageviews: DataFrame) -> DataFrame:
    """Visitors by the week their cookie was made, counted in each week they viewed pages.

    ``cohort_week`` is the Monday of the visitor's earliest cookie time and
    ``week_offset`` the whole weeks from it to the Monday of the view.
    """
    weeks = (
        pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull()
                        & F.col("cookieCreate").isNotNull())
        .groupBy("guid", week_monday("timeCreate").alias("view_week"))
        .agg(F.min("cookieCreate").alias("_cookie"))
    )
    cohort = week_monday(F.min("_cookie").over(Window.partitionBy("guid")))
    return (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", (F.date_diff("view_week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )


def audience_reach_plan(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` domains on which an advertiser reaches the most visitors together.

    Domains are chosen one after another, each adding the most visitors that
    were seen on none of those before it; ties go to the lesser name.
    ``visitors`` are all of a domain's, ``new_visitors`` those it adds,
    ``reached`` those seen on any domain so far and ``share`` their percentage
    of all visitors.
    """
    seen = pageviews.where("guid IS NOT NULL AND domain IS NOT NULL").select("guid", "domain")
    plan = greedy_cover(seen, "domain", "guid", k)
    return plan.select("step", "domain", F.col("members").alias("visitors"), F.col("added").alias("new_visitors"),
                       F.col("covered").alias("reached"), (100 * F.col("covered") / F.col("total")).alias("share"))


ROLLING_ACTIVE_VISITORS_SQL = """
WITH a AS (
  SELECT DISTINCT guid, CAST(timezone('UTC', timeCreate) AS DATE) AS d
  FROM pageviews WHERE guid IS NOT NULL AND timeCreate IS NOT NULL
), days AS (SELECT DISTINCT d FROM a)
SELECT days.d AS view_date,
       (SELECT count(DISTINCT guid) FROM a WHERE a.d = days.d) AS dau,
       (SELECT count(DISTINCT guid) FROM a WHERE a.d BETWEEN days.d - 6 AND days.d) AS wau,
       (SELECT count(DISTINCT guid) FROM a WHERE a.d BETWEEN days.d - 27 AND days.d) AS mau
FROM days
"""

NEW_VS_RETURNING_DAILY_SQL = """
WITH v AS (
  SELECT DISTINCT guid, CAST(timezone('UTC', timeCreate) AS DATE) AS view_date, domain
  FROM pageviews WHERE guid IS NOT NULL AND timeCreate IS NOT NULL
), f AS (SELECT guid, min(view_date) AS first_date FROM v GROUP BY guid)
SELECT v.view_date, v.domain,
       count(*) FILTER (WHERE f.first_date = v.view_date) AS new_visitors,
       count(*) FILTER (WHERE f.first_date <> v.view_date) AS returning_visitors
FROM v JOIN f USING (guid) GROUP BY 1, 2
"""

COOKIE_COHORT_RETENTION_SQL = """
WITH r AS (
  SELECT guid, timezone('UTC', timeCreate) AS t, timezone('UTC', cookieCreate) AS c
  FROM pageviews WHERE guid IS NOT NULL AND timeCreate IS NOT NULL AND cookieCreate IS NOT NULL
), k AS (SELECT guid, CAST(date_trunc('week', min(c)) AS DATE) AS cohort_week FROM r GROUP BY guid)
SELECT k.cohort_week,
       CAST((CAST(date_trunc('week', r.t) AS DATE) - k.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(DISTINCT r.guid) AS visitors
FROM r JOIN k USING (guid) GROUP BY 1, 2
"""
