"""What became of the ads on viewed pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.operators.timelines import as_of, number_in_time
from pvlake.plans.traffic import credited, matching_addresses


def ad_view_counts(ad_events: DataFrame) -> DataFrame:
    """Per site and campaign: ads viewed, scrolled past and never reached.

    An ad may be reported several times. It counts once, by the furthest it
    got: viewed, else scrolled past, else unreached; an ad whose reports name
    no action counts in ``ads`` only. ``view_rate`` is the share of viewed
    ads among those viewed or scrolled past, NULL if there are none. A NULL
    site or campaign is a group of its own.
    """
    ads = ad_events.groupBy("adId").agg(
        F.max("siteId").alias("siteId"),
        F.max("cId").alias("cId"),
        F.max(
            F.when(F.col("action") == "view", 3).when(F.col("action") == "scroll", 2)
            .when(F.col("action") == "unreached", 1)
        ).alias("reached"),
    )
    counts = ads.groupBy("siteId", "cId").agg(
        F.count(F.lit(1)).alias("ads"),
        F.count_if(F.col("reached") == 3).alias("viewed"),
        F.count_if(F.col("reached") == 2).alias("scrolled_past"),
        F.count_if(F.col("reached") == 1).alias("unreached"),
    )
    seen = F.col("viewed") + F.col("scrolled_past")
    return counts.withColumn("view_rate", F.when(seen > 0, F.col("viewed") / seen))


def _outcome() -> list[Column]:
    """Over an ad's reports: whether it was viewed, and whether it was scrolled past instead."""
    has = lambda action: F.coalesce(F.max(F.col("action") == action), F.lit(False))
    return [has("view").alias("viewed"), (has("scroll") & ~has("view")).alias("scrolled")]


def ad_repeat_exposure(ad_events: DataFrame) -> DataFrame:
    """Per campaign: the share of ads viewed when a visitor meets it for the first time, the second and so on.

    An ad counts once, at its first report that names time, visitor and
    campaign. ``exposure`` is its place among the visitor's ads of that
    campaign, so ``ads`` is also the number of visitors who met the campaign
    at least that often.
    """
    report = F.struct("timeEvent", "guid", "cId")
    whole = F.col("timeEvent").isNotNull() & F.col("guid").isNotNull() & F.col("cId").isNotNull()
    ads = ad_events.groupBy("adId").agg(F.min(F.when(whole, report)).alias("first"), *_outcome())
    placed = number_in_time(
        ads.where("first IS NOT NULL").select("adId", "first.*", "viewed"), ["guid", "cId"], "timeEvent", ["adId"], "exposure"
    )
    counts = placed.groupBy("cId", "exposure").agg(F.count(F.lit(1)).alias("ads"), F.count_if("viewed").alias("viewed"))
    return counts.withColumn("share", 100 * F.col("viewed") / F.col("ads"))


def ad_views_by_referrer(ad_events: DataFrame, pageviews: DataFrame, sources: DataFrame) -> DataFrame:
    """Per referrer source: the ads shown on page views it brought in, and how many were viewed or scrolled past.

    An ad belongs to the visitor's latest page view of the same site and
    campaign that is not after the ad's first report. It counts for every
    source whose pattern a referer of that page view matches, or in the line
    with a NULL label if there is none.
    """
    keys = ["guid", "siteId", "cId"]
    whole = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    at_once = ad_events.where(f"{whole} AND timeEvent IS NOT NULL").groupBy("adId", F.col("timeEvent").alias("at")).agg(
        F.collect_set(F.struct(*keys)).alias("places")
    )
    first = at_once.groupBy("adId").agg(F.min("at").alias("at"), F.min_by("places", "at").alias("places"))
    shown = first.select("adId", "at", F.inline("places"))
    views = pageviews.where(f"{whole} AND timeCreate IS NOT NULL").select(*keys, F.col("timeCreate").alias("at"), "referer")
    moments = views.groupBy(*keys, "at").agg(F.collect_set("referer").alias("referers"))
    referred = as_of(shown, moments, keys, "at", "referers", times=views).select("adId", F.explode("referers").alias("referer"))
    hits = matching_addresses(pageviews, sources).select("referer", "pattern")
    patterns = referred.join(hits, "referer").groupBy("adId").agg(F.collect_set("pattern").alias("patterns"))
    ads = ad_events.groupBy("adId").agg(*_outcome()).join(patterns, "adId", "left")
    return credited(ads, sources, F.count(F.lit(1)).alias("ads"), F.count_if("viewed").alias("viewed"),
                    F.count_if("scrolled").alias("scrolled"))


AD_VIEW_COUNTS_SQL = """
WITH ads AS (
  SELECT adId, max(siteId) AS siteId, max(cId) AS cId, coalesce(bool_or(action = 'view'), false) AS viewed,
         coalesce(bool_or(action = 'scroll'), false) AS scrolled, coalesce(bool_or(action = 'unreached'), false) AS missed
  FROM ad_events GROUP BY adId
)
SELECT siteId, cId, count(*) AS ads, count(*) FILTER (viewed) AS viewed,
       count(*) FILTER (scrolled AND NOT viewed) AS scrolled_past,
       count(*) FILTER (missed AND NOT scrolled AND NOT viewed) AS unreached,
       count(*) FILTER (viewed) / nullif(count(*) FILTER (viewed OR scrolled), 0) AS view_rate
FROM ads GROUP BY siteId, cId
"""

AD_REPEAT_EXPOSURE_SQL = """
WITH a AS (
  SELECT adId, coalesce(bool_or(action = 'view'), false) AS viewed,
         min({'t': timeEvent, 'g': guid, 'c': cId})
           FILTER (timeEvent IS NOT NULL AND guid IS NOT NULL AND cId IS NOT NULL) AS f
  FROM ad_events GROUP BY adId
), e AS (
  SELECT f.c AS cId, viewed, row_number() OVER (PARTITION BY f.g, f.c ORDER BY f.t, adId) AS exposure
  FROM a WHERE f IS NOT NULL
)
SELECT cId, exposure, count(*) AS ads, count(*) FILTER (viewed) AS viewed,
       100.0 * count(*) FILTER (viewed) / count(*) AS share
FROM e GROUP BY cId, exposure
"""

AD_VIEWS_BY_REFERRER_SQL = """
WITH a AS (
  SELECT adId, coalesce(bool_or(action = 'view'), false) AS viewed, coalesce(bool_or(action = 'scroll'), false) AS scrolled
  FROM ad_events GROUP BY adId
), r AS (
  SELECT DISTINCT adId, timeEvent, guid, siteId, cId FROM ad_events
  WHERE timeEvent IS NOT NULL AND guid IS NOT NULL AND siteId IS NOT NULL AND cId IS NOT NULL
), f AS (
  SELECT r.* FROM r JOIN (SELECT adId, min(timeEvent) AS t FROM r GROUP BY adId) m ON m.adId = r.adId AND m.t = r.timeEvent
), v AS (
  SELECT f.adId, f.guid, f.siteId, f.cId, max(p.timeCreate) AS t
  FROM f JOIN pageviews p ON p.guid = f.guid AND p.siteId = f.siteId AND p.cId = f.cId AND p.timeCreate <= f.timeEvent
  GROUP BY ALL
), m AS (
  SELECT DISTINCT v.adId, s.source
  FROM v JOIN pageviews p ON p.guid = v.guid AND p.siteId = v.siteId AND p.cId = v.cId AND p.timeCreate = v.t
  JOIN referrer_sources s ON regexp_matches(p.referer, s.pattern)
), c AS (
  SELECT a.*, m.source FROM a LEFT JOIN m ON m.adId = a.adId
), l AS (SELECT source FROM referrer_sources UNION ALL SELECT NULL)
SELECT l.source, count(c.adId) AS ads, count(*) FILTER (c.viewed) AS viewed, count(*) FILTER (c.scrolled AND NOT c.viewed) AS scrolled
FROM l LEFT JOIN c ON l.source IS NOT DISTINCT FROM c.source
GROUP BY l.source
"""
