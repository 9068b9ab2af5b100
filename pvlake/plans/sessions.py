"""Visitor sessions and what they say about entry pages and domains.

Sessions split a visitor's views at gaps of more than 30 minutes; see
``pvlake.operators.sessions`` for how a very busy visitor stays spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.operators.sessions import sessionize
from pvlake.plans.traffic import credited, matching_addresses

SESSION_GAP_SECONDS = 1_800


def _timed_visits(pageviews: DataFrame) -> DataFrame:
    return pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull()).select(
        "guid", "timeCreate", "domain", "path"
    )


def visitor_sessions(pageviews: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: visitor, first and last view, views and distinct domains."""
    s = sessionize(_timed_visits(pageviews), gap_seconds=gap_seconds, distinct_columns=("domain",))
    return s.select("guid", "session_start", "session_end", "views", "domains")


def session_stats_by_domain(pageviews: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per entry domain: sessions, single-view sessions, mean views and mean length in seconds."""
    s = sessionize(_timed_visits(pageviews), gap_seconds=gap_seconds)
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000
    return s.groupBy(F.col("entry.domain").alias("entry_domain")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("views") == 1).alias("bounces"),
        (F.sum("views") / F.count(F.lit(1))).alias("avg_views"),
        F.avg(length).alias("avg_seconds"),
    )


def landing_pages(pageviews: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per landing page (domain, path of a session's first view): sessions and bounces."""
    s = sessionize(_timed_visits(pageviews), gap_seconds=gap_seconds)
    return s.groupBy(F.col("entry.domain").alias("domain"), F.col("entry.path").alias("path")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("views") == 1).alias("bounces"),
    )


def session_sources(pageviews: DataFrame, sources: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per row of a label/pattern table: the sessions, visitors and views that the source brings in.

    A whole session is credited to every source whose pattern matches a
    referer of its first instant. Sessions without any such source are in a
    row of their own, with a NULL label. Sources that bring nothing have 0.
    """
    visits = pageviews.where(F.col("guid").isNotNull() & F.col("timeCreate").isNotNull())
    s = sessionize(visits.select("guid", "timeCreate", "referer"), gap_seconds=gap_seconds, entry_columns=(),
                   start_column="referer")
    hits = matching_addresses(pageviews, sources).select("referer", "pattern")
    opened = s.select("guid", "session_start", "views", F.explode_outer("at_start").alias("referer"))
    from_sources = opened.join(hits, "referer", "left").groupBy("guid", "session_start").agg(
        F.max("views").alias("views"), F.collect_set("pattern").alias("patterns")
    )
    return credited(
        from_sources, sources, F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("views") == 1).alias("bounces"),
        F.sum("views").alias("views"), F.count_distinct("guid").alias("visitors"),
    )


_SESSIONS_CTE = """
WITH v AS (
  SELECT guid, timeCreate, domain, path,
         CASE WHEN lag(timeCreate) OVER w IS NULL
                OR epoch_us(timeCreate) - epoch_us(lag(timeCreate) OVER w) > 1800000000
              THEN 1 ELSE 0 END AS new_session
  FROM pageviews WHERE guid IS NOT NULL AND timeCreate IS NOT NULL
  WINDOW w AS (PARTITION BY guid ORDER BY timeCreate)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY guid ORDER BY timeCreate
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM v
), g AS (
  SELECT guid, sid, min(timeCreate) AS session_start, max(timeCreate) AS session_end,
         count(*) AS views, count(DISTINCT domain) AS domains
  FROM s GROUP BY guid, sid
), e AS (
  SELECT guid, sid, entry.d AS entry_domain, entry.p AS entry_path FROM (
    SELECT s.guid, s.sid,
           arg_min({'d': s.domain, 'p': s.path}, (s.domain IS NULL, s.domain, s.path IS NULL, s.path)) AS entry
    FROM s JOIN g ON s.guid = g.guid AND s.sid = g.sid AND s.timeCreate = g.session_start
    GROUP BY s.guid, s.sid
  )
)
"""

VISITOR_SESSIONS_SQL = _SESSIONS_CTE + """
SELECT guid, session_start, session_end, views, domains FROM g
"""

SESSION_STATS_BY_DOMAIN_SQL = _SESSIONS_CTE + """
SELECT e.entry_domain, count(*) AS sessions, count(*) FILTER (WHERE g.views = 1) AS bounces,
       CAST(sum(g.views) AS DOUBLE) / count(*) AS avg_views,
       avg((epoch_us(g.session_end) - epoch_us(g.session_start)) / 1000000.0) AS avg_seconds
FROM g JOIN e ON g.guid = e.guid AND g.sid = e.sid
GROUP BY e.entry_domain
"""

LANDING_PAGES_SQL = _SESSIONS_CTE + """
SELECT e.entry_domain AS domain, e.entry_path AS path, count(*) AS sessions,
       count(*) FILTER (WHERE g.views = 1) AS bounces
FROM g JOIN e ON g.guid = e.guid AND g.sid = e.sid
GROUP BY 1, 2
"""

SESSION_SOURCES_SQL = _SESSIONS_CTE + """
, m AS (
  SELECT DISTINCT g.guid, g.sid, g.views, r.source
  FROM g JOIN s ON s.guid = g.guid AND s.sid = g.sid AND s.timeCreate = g.session_start
  JOIN pageviews p ON p.guid = s.guid AND p.timeCreate = s.timeCreate
  JOIN referrer_sources r ON regexp_matches(p.referer, r.pattern)
), c AS (
  SELECT * FROM m
  UNION ALL
  SELECT guid, sid, views, NULL FROM g WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.guid = g.guid AND m.sid = g.sid)
), l AS (SELECT source FROM referrer_sources UNION ALL SELECT NULL)
SELECT l.source, count(c.guid) AS sessions, count(*) FILTER (WHERE c.views = 1) AS bounces,
       CAST(coalesce(sum(c.views), 0) AS BIGINT) AS views, count(DISTINCT c.guid) AS visitors
FROM l LEFT JOIN c ON l.source IS NOT DISTINCT FROM c.source
GROUP BY l.source
"""
