"""Visitor reports: favourite pages, shared addresses, young cookies, profiles.

Per-visitor reports first aggregate on (visitor, value) with a map-side
partial step, so a crawler guid holding a large share of all rows is
reduced to one row per value before any per-visitor shuffle.  Distinct
counts use Spark's distinct aggregation, which deduplicates (key, guid)
pairs before the final count and so spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.time import cookie_age, minute_start, view_date
from pvlake.operators.ranking import keep_max_ties

# Cookie age limits in seconds: the standard young-cookie limit, 30 x 60000
# (about 20.8 days), and a strict 30 minutes.
YOUNG_COOKIE_SECONDS = 1_800_000
THIRTY_MINUTES = 1_800


def favourite_domain(pageviews: DataFrame) -> DataFrame:
    """Each visitor's most viewed domain, every tied domain kept.

    Rows without a guid take no part; a NULL domain is a value and can win.
    """
    counts = pageviews.where(F.col("guid").isNotNull()).groupBy("guid", "domain").count()
    return keep_max_ties(counts, ["guid"], "count").select("guid", "domain")


def favourite_domain_sql(pageviews: DataFrame) -> DataFrame:
    """Each visitor's most viewed domain, written as SQL over temporary views.

    Views per (guid, domain) and each guid's largest count are registered as
    views and joined on (guid, count).  The result equals
    ``favourite_domain``; the window form avoids the second aggregation and
    the join, so prefer it for large tables.
    """
    spark = pageviews.sparkSession
    name = f"pageview_domain_counts_{id(pageviews)}"
    pageviews.where(F.col("guid").isNotNull()).groupBy("guid", "domain").count().createOrReplaceTempView(name)
    spark.sql(f"SELECT guid, max(count) AS count FROM {name} GROUP BY guid").createOrReplaceTempView(f"{name}_max")
    favourites = spark.sql(
        f"SELECT c.guid, c.domain FROM {name} c JOIN {name}_max m ON c.guid = m.guid AND c.count = m.count"
    )
    for view in (name, f"{name}_max"):  # the result holds their plans and needs the names no more
        spark.catalog.dropTempView(view)
    return favourites


def favourite_domain_daily(pageviews: DataFrame) -> DataFrame:
    """Each visitor's most viewed domain on each UTC day, ties kept."""
    counts = (
        pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull())
        .groupBy("guid", view_date("timeCreate").alias("view_date"), "domain")
        .count()
    )
    return keep_max_ties(counts, ["guid", "view_date"], "count").select("guid", "view_date", "domain")


def favourite_url_daily(pageviews: DataFrame) -> DataFrame:
    """Each visitor's most viewed page (domain and path) on each UTC day, ties kept.

    A crawler that opens every page once has only ties, so the largest count
    is joined back, which adaptive execution can split, instead of ranking
    all its pages in one task.
    """
    counts = (
        pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull())
        .groupBy("guid", view_date("timeCreate").alias("view_date"), "domain", "path")
        .count()
    )
    largest = counts.groupBy("guid", "view_date").agg(F.max("count").alias("count"))
    return counts.join(largest, ["guid", "view_date", "count"]).select("guid", "view_date", "domain", "path")


def shared_ips(pageviews: DataFrame) -> DataFrame:
    """Exact number of distinct visitors per IP address, largest first.

    A NULL ip is a group; an ip seen only without guids counts 0.  Ties are
    ordered by ip, NULL last.
    """
    return (
        pageviews.groupBy("ip").agg(F.count_distinct("guid").alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("ip"))
    )


def young_cookies(pageviews: DataFrame, max_age_seconds: int = YOUNG_COOKIE_SECONDS) -> DataFrame:
    """Page views whose cookie was younger than ``max_age_seconds`` at view time.

    One row per view, repeats kept; negative ages (cookie after view) and
    NULL guids stay; rows missing either time are left out.  No shuffle.
    """
    return (
        pageviews.select("guid", cookie_age().alias("duration"))
        .where(F.col("duration") < max_age_seconds)
    )


def young_cookie_visitors(pageviews: DataFrame, max_age_seconds: int = YOUNG_COOKIE_SECONDS) -> DataFrame:
    """Per domain: distinct visitors, and those with at least one young-cookie view there."""
    young = F.coalesce(cookie_age() < max_age_seconds, F.lit(False))
    return pageviews.groupBy("domain").agg(
        F.count_distinct("guid").alias("visitors"),
        F.count_distinct(F.when(young, F.col("guid"))).alias("young_visitors"),
    )


def visitor_summary(pageviews: DataFrame) -> DataFrame:
    """One profile row per visitor: views, domains, addresses, first/last view, active days."""
    return (
        pageviews.where(F.col("guid").isNotNull())
        .groupBy("guid")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("domain").alias("domains"),
            F.count_distinct("ip").alias("ips"),
            F.min("timeCreate").alias("first_seen"),
            F.max("timeCreate").alias("last_seen"),
            F.count_distinct(view_date("timeCreate")).alias("active_days"),
        )
    )


def cross_domain_visitors(pageviews: DataFrame) -> DataFrame:
    """How many visitors view exactly n distinct non-NULL domains, for each n."""
    per_visitor = (
        pageviews.where(F.col("guid").isNotNull())
        .groupBy("guid").agg(F.count_distinct("domain").alias("domains"))
    )
    return per_visitor.groupBy("domains").agg(F.count(F.lit(1)).alias("visitors"))


def bot_candidates(pageviews: DataFrame, min_views_per_minute: int = 20) -> DataFrame:
    """Visitors with at least ``min_views_per_minute`` views in one clock minute.

    ``peak_minute`` is the earliest minute reaching the visitor's peak,
    ``busy_minutes`` the minutes at or above the threshold, ``views`` all of
    the visitor's timed views.
    """
    per_minute = (
        pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull())
        .groupBy("guid", minute_start("timeCreate").alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_visitor = per_minute.groupBy("guid").agg(
        F.max("n").alias("peak_views"),
        F.min(F.struct(-F.col("n"), F.col("minute"))).getField("minute").alias("peak_minute"),
        F.count_if(F.col("n") >= min_views_per_minute).alias("busy_minutes"),
        F.sum("n").alias("views"),
    )
    return per_visitor.where(F.col("peak_views") >= min_views_per_minute).select(
        "guid", "peak_minute", "peak_views", "busy_minutes", "views"
    )


FAVOURITE_DOMAIN_SQL = """
WITH c AS (SELECT guid, domain, count(*) AS n FROM pageviews WHERE guid IS NOT NULL GROUP BY 1, 2)
SELECT guid, domain FROM c WHERE n = (SELECT max(n) FROM c m WHERE m.guid = c.guid)
"""

FAVOURITE_DOMAIN_DAILY_SQL = """
WITH c AS (
  SELECT guid, CAST(timezone('UTC', timeCreate) AS DATE) AS view_date, domain, count(*) AS n
  FROM pageviews WHERE guid IS NOT NULL AND timeCreate IS NOT NULL GROUP BY 1, 2, 3
)
SELECT guid, view_date, domain FROM c
WHERE n = (SELECT max(n) FROM c m WHERE m.guid = c.guid AND m.view_date = c.view_date)
"""

FAVOURITE_URL_DAILY_SQL = """
WITH c AS (
  SELECT guid, CAST(timezone('UTC', timeCreate) AS DATE) AS view_date, domain, path, count(*) AS n
  FROM pageviews WHERE guid IS NOT NULL AND timeCreate IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT guid, view_date, domain, path FROM c
WHERE n = (SELECT max(n) FROM c m WHERE m.guid = c.guid AND m.view_date = c.view_date)
"""

SHARED_IPS_SQL = """
SELECT ip, count(DISTINCT guid) AS "count" FROM pageviews
GROUP BY ip ORDER BY "count" DESC, ip ASC NULLS LAST
"""

YOUNG_COOKIES_SQL = """
SELECT guid, epoch_us(timeCreate) // 1000000 - epoch_us(cookieCreate) // 1000000 AS duration
FROM pageviews
WHERE epoch_us(timeCreate) // 1000000 - epoch_us(cookieCreate) // 1000000 < 1800000
"""

YOUNG_COOKIES_30MIN_SQL = """
SELECT guid, epoch_us(timeCreate) // 1000000 - epoch_us(cookieCreate) // 1000000 AS duration
FROM pageviews
WHERE epoch_us(timeCreate) // 1000000 - epoch_us(cookieCreate) // 1000000 < 1800
"""

YOUNG_COOKIE_VISITORS_SQL = """
SELECT domain, count(DISTINCT guid) AS visitors,
       count(DISTINCT guid) FILTER (
         WHERE epoch_us(timeCreate) // 1000000 - epoch_us(cookieCreate) // 1000000 < 1800000
       ) AS young_visitors
FROM pageviews GROUP BY domain
"""

VISITOR_SUMMARY_SQL = """
SELECT guid, count(*) AS views, count(DISTINCT domain) AS domains, count(DISTINCT ip) AS ips,
       min(timeCreate) AS first_seen, max(timeCreate) AS last_seen,
       count(DISTINCT CAST(timezone('UTC', timeCreate) AS DATE)) AS active_days
FROM pageviews WHERE guid IS NOT NULL GROUP BY guid
"""

CROSS_DOMAIN_VISITORS_SQL = """
WITH v AS (SELECT guid, count(DISTINCT domain) AS n FROM pageviews WHERE guid IS NOT NULL GROUP BY guid)
SELECT n AS domains, count(*) AS visitors FROM v GROUP BY n
"""

BOT_CANDIDATES_SQL = """
WITH m AS (
  SELECT guid, date_trunc('minute', timezone('UTC', timeCreate)) AS minute, count(*) AS n
  FROM pageviews WHERE guid IS NOT NULL AND timeCreate IS NOT NULL GROUP BY 1, 2
), v AS (
  SELECT guid, max(n) AS peak_views, arg_min(minute, (-n, minute)) AS peak_minute,
         count(*) FILTER (WHERE n >= 20) AS busy_minutes, sum(n) AS views
  FROM m GROUP BY guid
)
SELECT guid, timezone('UTC', peak_minute) AS peak_minute, peak_views, busy_minutes, CAST(views AS BIGINT) AS views
FROM v WHERE peak_views >= 20
"""
