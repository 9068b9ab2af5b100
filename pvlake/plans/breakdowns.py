"""Traffic broken down by time, content, device, place, campaign and network.

Each breakdown is a single grouped aggregation (plus, for shares, a
per-group total joined on the group key or taken in the same pass), so the
cost is one scan and one shuffle of partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.time import cookie_age, hour_start, view_date

WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]

# Cookie-age bands in seconds: (label, lower bound inclusive), ascending.
AGE_BANDS: list[tuple[str, int]] = [
    ("<30m", 0),
    ("30m-1d", 1_800),
    ("1d-7d", 86_400),
    ("7d-30d", 604_800),
    ("30d+", 2_592_000),
]

MAX_IPV4 = 4_294_967_295


def _views_visitors() -> list[Column]:
    return [F.count(F.lit(1)).alias("views"), F.count_distinct("guid").alias("visitors")]


def _timed(pageviews: DataFrame) -> DataFrame:
    return pageviews.where(F.col("timeCreate").isNotNull())


def daily_traffic(pageviews: DataFrame) -> DataFrame:
    """Per UTC day: views, distinct visitors, distinct addresses and distinct domains."""
    return _timed(pageviews).groupBy(view_date("timeCreate").alias("view_date")).agg(
        *_views_visitors(),
        F.count_distinct("ip").alias("ips"),
        F.count_distinct("domain").alias("domains"),
    )


def domain_daily_traffic(pageviews: DataFrame) -> DataFrame:
    """Per UTC day and domain: views, views with a guid, distinct visitors."""
    return _timed(pageviews).groupBy(view_date("timeCreate").alias("view_date"), "domain").agg(
        F.count(F.lit(1)).alias("views"),
        F.count("guid").alias("views_with_guid"),
        F.count_distinct("guid").alias("visitors"),
    )


def hourly_domain_views(pageviews: DataFrame) -> DataFrame:
    """Per UTC clock hour and domain: views and distinct visitors."""
    return _timed(pageviews).groupBy(hour_start("timeCreate").alias("hour_start"), "domain").agg(
        *_views_visitors()
    )


def category_breakdown(pageviews: DataFrame) -> DataFrame:
    """Per domain and content category: views, visitors and share of the domain's views.

    The domain total is a window sum over the already aggregated pairs, so it
    costs no second scan.
    """
    per_pair = pageviews.groupBy("domain", "category").agg(*_views_visitors())
    domain_views = F.sum("views").over(Window.partitionBy("domain"))
    return per_pair.withColumn("share", F.col("views") / domain_views * 100)


def device_breakdown(pageviews: DataFrame) -> DataFrame:
    """Per browser and OS code: views, visitors and share of all views."""
    total = pageviews.agg(F.count(F.lit(1))).scalar()
    return (
        pageviews.groupBy("browserCode", "osCode").agg(*_views_visitors())
        .withColumn("share", F.col("views") / total * 100)
    )


def views_rollup(pageviews: DataFrame) -> DataFrame:
    """Views and visitors per (region, location), per region and in total.

    ``level`` tells the kinds apart, so a real NULL location is not mistaken
    for a subtotal.  One ``ROLLUP`` aggregation.
    """
    rolled = pageviews.rollup("geographic", "locId").agg(
        *_views_visitors(), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("location"))
        .when(F.col("_gid") == 1, F.lit("region"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "geographic", "locId", "views", "visitors")


def weekday_hour_pivot(pageviews: DataFrame) -> DataFrame:
    """Per domain and UTC hour of day, view counts for each weekday as columns mon..sun."""
    ts = F.col("timeCreate")
    # weekday(): 0 = Monday .. 6 = Sunday.
    day = F.weekday(ts)
    return _timed(pageviews).groupBy("domain", F.hour(ts).alias("hour")).agg(
        *[F.count_if(day == i).alias(name) for i, name in enumerate(WEEKDAYS)]
    )


def campaign_reach_frequency(pageviews: DataFrame, min_frequency: int = 3) -> DataFrame:
    """Per campaign: impressions, reach, views per reached visitor, visitors seen 3+ times."""
    per_visitor = (
        pageviews.where(F.col("cId").isNotNull())
        .groupBy("cId", "guid").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_visitor.groupBy("cId").agg(
        F.sum("n").alias("impressions"),
        F.count("guid").alias("reach"),
        F.try_divide(F.sum(F.when(F.col("guid").isNotNull(), F.col("n"))).cast("double"),
                     F.count("guid")).alias("frequency"),
        F.count_if(F.col("guid").isNotNull() & (F.col("n") >= min_frequency)).alias("reach_3plus"),
    ).select("cId", F.col("impressions").cast("long"), "reach", "frequency", "reach_3plus")


def site_campaign_matrix(pageviews: DataFrame) -> DataFrame:
    """Per (siteId, cId) pair: views and distinct visitors."""
    return pageviews.groupBy("siteId", "cId").agg(*_views_visitors())


def subnet(ip: Column) -> Column:
    """'a.b.c.0/24' of an unsigned 32-bit IPv4 address."""
    octets = [F.shiftright(ip, s).bitwiseAND(255).cast("string") for s in (24, 16, 8)]
    return F.concat_ws(".", *octets, F.lit("0/24"))


def subnet_traffic(pageviews: DataFrame) -> DataFrame:
    """Per /24 IPv4 subnet: views, distinct addresses and distinct visitors."""
    valid = pageviews.where(F.col("ip").between(0, MAX_IPV4))
    return valid.groupBy(subnet(F.col("ip")).alias("subnet")).agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("ip").alias("ips"),
        F.count_distinct("guid").alias("visitors"),
    )


def age_band(age: Column) -> Column:
    """Label of the cookie-age band an age in seconds falls in."""
    band = F.when(age < 0, F.lit("negative"))
    for label, low in reversed(AGE_BANDS):
        band = band.when(age >= low, F.lit(label))
    return band


def cookie_age_buckets(pageviews: DataFrame) -> DataFrame:
    """Per domain and cookie-age band: views."""
    aged = pageviews.select("domain", cookie_age().alias("age")).where(F.col("age").isNotNull())
    return aged.groupBy("domain", age_band(F.col("age")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("views")
    )


def new_visitor_share_daily(pageviews: DataFrame) -> DataFrame:
    """Per UTC day: views, views with a cookie made that same day, and their share."""
    same_day = view_date("cookieCreate") == view_date("timeCreate")
    return (
        _timed(pageviews)
        .groupBy(view_date("timeCreate").alias("view_date"))
        .agg(F.count(F.lit(1)).alias("views"),
             F.count_if(F.coalesce(same_day, F.lit(False))).alias("new_views"))
        .withColumn("share", F.col("new_views") / F.col("views") * 100)
    )


DAILY_TRAFFIC_SQL = """
SELECT CAST(timezone('UTC', timeCreate) AS DATE) AS view_date, count(*) AS views,
       count(DISTINCT guid) AS visitors, count(DISTINCT ip) AS ips, count(DISTINCT domain) AS domains
FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1
"""

DOMAIN_DAILY_TRAFFIC_SQL = """
SELECT CAST(timezone('UTC', timeCreate) AS DATE) AS view_date, domain, count(*) AS views,
       count(guid) AS views_with_guid, count(DISTINCT guid) AS visitors
FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1, 2
"""

HOURLY_DOMAIN_VIEWS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', timeCreate))) AS hour_start, domain,
       count(*) AS views, count(DISTINCT guid) AS visitors
FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_BREAKDOWN_SQL = """
SELECT domain, category, count(*) AS views, count(DISTINCT guid) AS visitors,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY domain) * 100 AS share
FROM pageviews GROUP BY 1, 2
"""

DEVICE_BREAKDOWN_SQL = """
SELECT browserCode, osCode, count(*) AS views, count(DISTINCT guid) AS visitors,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM pageviews) * 100 AS share
FROM pageviews GROUP BY 1, 2
"""

VIEWS_ROLLUP_SQL = """
SELECT 'location' AS level, geographic, locId, count(*) AS views, count(DISTINCT guid) AS visitors
FROM pageviews GROUP BY 2, 3
UNION ALL
SELECT 'region', geographic, NULL, count(*), count(DISTINCT guid) FROM pageviews GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, count(*), count(DISTINCT guid) FROM pageviews
"""

WEEKDAY_HOUR_PIVOT_SQL = """
SELECT domain, CAST(hour(timezone('UTC', timeCreate)) AS INTEGER) AS hour,
       count(*) FILTER (WHERE isodow(timezone('UTC', timeCreate)) = 1) AS mon,
       count(*) FILTER (WHERE isodow(timezone('UTC', timeCreate)) = 2) AS tue,
       count(*) FILTER (WHERE isodow(timezone('UTC', timeCreate)) = 3) AS wed,
       count(*) FILTER (WHERE isodow(timezone('UTC', timeCreate)) = 4) AS thu,
       count(*) FILTER (WHERE isodow(timezone('UTC', timeCreate)) = 5) AS fri,
       count(*) FILTER (WHERE isodow(timezone('UTC', timeCreate)) = 6) AS sat,
       count(*) FILTER (WHERE isodow(timezone('UTC', timeCreate)) = 7) AS sun
FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1, 2
"""

CAMPAIGN_REACH_FREQUENCY_SQL = """
WITH v AS (SELECT cId, guid, count(*) AS n FROM pageviews WHERE cId IS NOT NULL GROUP BY 1, 2)
SELECT cId, CAST(sum(n) AS BIGINT) AS impressions, count(guid) AS reach,
       CAST(sum(n) FILTER (WHERE guid IS NOT NULL) AS DOUBLE) / nullif(count(guid), 0) AS frequency,
       count(*) FILTER (WHERE guid IS NOT NULL AND n >= 3) AS reach_3plus
FROM v GROUP BY cId
"""

SITE_CAMPAIGN_MATRIX_SQL = """
SELECT siteId, cId, count(*) AS views, count(DISTINCT guid) AS visitors FROM pageviews GROUP BY 1, 2
"""

SUBNET_TRAFFIC_SQL = """
SELECT concat(ip // 16777216, '.', (ip // 65536) % 256, '.', (ip // 256) % 256, '.0/24') AS subnet,
       count(*) AS views, count(DISTINCT ip) AS ips, count(DISTINCT guid) AS visitors
FROM pageviews WHERE ip BETWEEN 0 AND 4294967295 GROUP BY 1
"""

COOKIE_AGE_BUCKETS_SQL = """
WITH a AS (
  SELECT domain, epoch_us(timeCreate) // 1000000 - epoch_us(cookieCreate) // 1000000 AS age
  FROM pageviews WHERE timeCreate IS NOT NULL AND cookieCreate IS NOT NULL
)
SELECT domain,
       CASE WHEN age < 0 THEN 'negative' WHEN age < 1800 THEN '<30m' WHEN age < 86400 THEN '30m-1d'
            WHEN age < 604800 THEN '1d-7d' WHEN age < 2592000 THEN '7d-30d' ELSE '30d+' END AS bucket,
       count(*) AS views
FROM a GROUP BY 1, 2
"""

NEW_VISITOR_SHARE_DAILY_SQL = """
SELECT CAST(timezone('UTC', timeCreate) AS DATE) AS view_date, count(*) AS views,
       count(*) FILTER (WHERE CAST(timezone('UTC', cookieCreate) AS DATE)
                              = CAST(timezone('UTC', timeCreate) AS DATE)) AS new_views,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', cookieCreate) AS DATE)
                                   = CAST(timezone('UTC', timeCreate) AS DATE)) AS DOUBLE) / count(*) * 100 AS share
FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1
"""
