"""Outages and surges: each domain's daily page views against the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.time import view_date

BASE_DAYS = 7


def traffic_anomalies(pageviews: DataFrame, days: int = BASE_DAYS) -> DataFrame:
    """Per domain and date: views, their mean over the ``days`` dates before, and the distance in deviations.

    Dates without rows count as 0 views. A domain has a row for every date up
    to the latest one in the table that follows a date with views by ``days``
    or less, so one that falls silent stays in the report for a while. The
    score is NULL if the dates before had equal counts.

    Page views are counted by domain and date first. Every count is then
    handed to the dates whose baseline it belongs to, so gaps need no
    calendar. Sums stay whole numbers until the end, so equal counts give a
    deviation of exactly 0.
    """
    dated = pageviews.where("timeCreate IS NOT NULL")
    counts = dated.groupBy("domain", view_date("timeCreate").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    latest = counts.agg(F.max("date")).scalar()
    n = F.col("n").cast("decimal(19,0)")
    handed = counts.select("domain", "date", n.alias("n"), F.explode(F.sequence(F.lit(0), F.lit(days))).alias("after"))
    before = F.col("after") > 0
    sums = handed.groupBy("domain", F.date_add("date", F.col("after")).alias("view_date")).agg(
        F.sum(F.when(~before, F.col("n"))).cast("long").alias("views"), F.count_if(before).alias("active"),
        F.sum(F.when(before, F.col("n"))).alias("total"), F.sum(F.when(before, F.col("n") * F.col("n"))).alias("squares"),
    )
    expected = F.col("total").cast("double") / days
    spread = (days * F.col("squares") - F.col("total") * F.col("total")).cast("double")
    views = F.coalesce("views", F.lit(0))
    return sums.where((F.col("active") > 0) & (F.col("view_date") <= latest)).select(
        "domain", "view_date", views.alias("views"), expected.alias("expected"),
        F.when(spread > 0, (views - expected) / (F.sqrt(spread) / days)).alias("score"),
    )


TRAFFIC_ANOMALIES_SQL = """
WITH c AS (
  SELECT domain, CAST(timezone('UTC', timeCreate) AS DATE) AS d, count(*) AS n
  FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT DISTINCT domain, CAST(d + o AS DATE) AS view_date FROM c, (SELECT CAST(unnest(range(1, 8)) AS INTEGER) AS o)
  WHERE d + o <= (SELECT max(d) FROM c)
), b AS (
  SELECT r.domain, r.view_date, o, coalesce(c.n, 0) AS n
  FROM r CROSS JOIN (SELECT CAST(unnest(range(0, 8)) AS INTEGER) AS o)
  LEFT JOIN c ON c.domain IS NOT DISTINCT FROM r.domain AND c.d = r.view_date - o
)
SELECT domain, view_date, CAST(sum(n) FILTER (o = 0) AS BIGINT) AS views, avg(n) FILTER (o > 0) AS expected,
       (sum(n) FILTER (o = 0) - avg(n) FILTER (o > 0)) / nullif(stddev_pop(n) FILTER (o > 0), 0) AS score
FROM b GROUP BY domain, view_date
"""
