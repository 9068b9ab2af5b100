"""Traffic reports: busiest domains and locations, and where views come from.

Every report is a pure DataFrame -> DataFrame function over the page-view
table.  Counting reports are one hash aggregation with a map-side partial
step, so a hot domain (a tenth of all views) is summed per input split
before the shuffle; top-k reports end in a bounded ``TakeOrderedAndProject``
rather than a full sort.  The SQL constants state, in DuckDB syntax over a
``pageviews`` view, what each report returns; tests compare against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.functions.referrer import SEARCH_AND_SOCIAL, matches, referer_host
from pvlake.functions.time import view_date
from pvlake.operators.ranking import top_k, top_k_per_group


def _guid_count(distinct: bool) -> Column:
    return F.count_distinct("guid") if distinct else F.count("guid")


def top_domains(pageviews: DataFrame, k: int = 5, distinct: bool = False) -> DataFrame:
    """The ``k`` domains with the most page views that carry a visitor id.

    Domains group exactly as stored and NULL is a group.  ``NumberOfGuids``
    counts rows with a guid (views, not visitors) unless ``distinct``, when
    it counts distinct guids.  Ties go to the smaller domain, NULL last.
    """
    counts = pageviews.groupBy("domain").agg(_guid_count(distinct).alias("NumberOfGuids"))
    return top_k(counts, [F.desc("NumberOfGuids"), F.asc_nulls_last("domain")], k)


def top_locations(pageviews: DataFrame, k: int = 5, distinct: bool = False) -> DataFrame:
    """The ``k`` locations above 1 with the most page views carrying a guid.

    The ``locId > 1`` filter reaches the Parquet scan.  Output column is
    ``locid``; ties go to the smaller location.
    """
    counts = (
        pageviews.where(F.col("locId") > 1)
        .groupBy(F.col("locId").alias("locid"))
        .agg(_guid_count(distinct).alias("NumberOfGuids"))
    )
    return top_k(counts, [F.desc("NumberOfGuids"), F.asc("locid")], k)


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, the fraction taken first; NaN when whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")) * 100, F.lit(float("nan")))


def _source_counts(pageviews: DataFrame, sources: list[tuple[str, str]]) -> DataFrame:
    """One aggregation pass: all rows and the rows matching each pattern."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(matches("referer", p)).alias(f"_m{i}") for i, (_, p) in enumerate(sources)]
    totals = pageviews.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(label).alias("source"), F.col(f"_m{i}").alias("views"), F.col("_total").alias("total"))
        for i, (label, _) in enumerate(sources)
    ])
    return totals.select(F.inline(rows))


def referrer_share(pageviews: DataFrame, sources: list[tuple[str, str]] | None = None) -> DataFrame:
    """Percentage of all page views referred by each source, in source order.

    Defaults to Google and Facebook.  The denominator includes NULL and empty
    referers, and one view may count for several sources.  No rows give NaN.
    """
    counts = _source_counts(pageviews, sources or SEARCH_AND_SOCIAL)
    return counts.select("source", percentage(F.col("views"), F.col("total")).alias("rate"))


def matching_addresses(pageviews: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct referers with every pattern of ``sources`` they match (referer, pattern, _views)."""
    addresses = pageviews.where("referer IS NOT NULL").groupBy("referer").agg(F.count(F.lit(1)).alias("_views"))
    return addresses.join(sources.select("pattern").distinct(), F.expr("referer rlike pattern"))


def credited(rows: DataFrame, sources: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` over the rows that each row of a label/pattern table brings in.

    ``rows`` have ``patterns``, the patterns they are credited to. Rows without
    any are summed under a NULL label. Sources that bring nothing have 0.
    """
    each = rows.withColumn("_pattern", F.explode_outer("patterns")).groupBy("_pattern").agg(*totals)
    # A NULL pattern matches nothing, which is not the same as the line for rows without a source.
    named = sources.select("source", "pattern", F.lit(False).alias("_none"))
    none = sources.sparkSession.createDataFrame([(None, None, True)], named.schema)
    same = (F.col("pattern") == F.col("_pattern")) | (F.col("_none") & F.col("_pattern").isNull())
    return named.unionByName(none).join(each, same, "left").select("source", *each.columns[1:]).fillna(0)


def referrer_share_by_source(pageviews: DataFrame, sources: DataFrame) -> DataFrame:
    """Matching views and their percentage for every row of a label/pattern table.

    Views are first counted per distinct referer, so that each pattern is
    tested once against each address and not against every view. Repeated
    labels keep their own patterns; a NULL pattern matches nothing.
    """
    total = pageviews.agg(F.count(F.lit(1))).scalar()
    hits = matching_addresses(pageviews, sources).groupBy("pattern").agg(F.sum("_views").alias("views"))
    return (
        sources.select("source", "pattern").join(hits, "pattern", "left")
        .select("source", F.coalesce("views", F.lit(0)).alias("views"))
        .select("source", "views", percentage(F.col("views"), total).alias("rate"))
    )


def referrer_share_daily(pageviews: DataFrame, sources: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per UTC view date and source: views that day, matching views and their percentage."""
    return _share_by(pageviews.where(F.col("timeCreate").isNotNull()),
                     view_date("timeCreate").alias("view_date"), sources)


def referrer_share_by_domain(pageviews: DataFrame, sources: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per domain (as stored, NULL a group) and source: views, matches and percentage."""
    return _share_by(pageviews, F.col("domain"), sources)


def _share_by(pageviews: DataFrame, key: Column, sources: list[tuple[str, str]] | None) -> DataFrame:
    sources = sources or SEARCH_AND_SOCIAL
    aggs = [F.count(F.lit(1)).alias("views")]
    aggs += [F.count_if(matches("referer", p)).alias(f"_m{i}") for i, (_, p) in enumerate(sources)]
    grouped = pageviews.groupBy(key).agg(*aggs)
    name = grouped.columns[0]
    rows = F.array(*[
        F.struct(F.lit(label).alias("source"), F.col(f"_m{i}").alias("matches"))
        for i, (label, _) in enumerate(sources)
    ])
    return grouped.select(name, "views", F.inline(rows)).select(
        name, "source", "views", "matches", percentage(F.col("matches"), F.col("views")).alias("rate")
    )


def top_referrer_hosts(pageviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lower-cased referring hosts with most views, ranked 1..k."""
    counts = (
        pageviews.select(referer_host("referer").alias("host"))
        .where(F.col("host").isNotNull())
        .groupBy("host").agg(F.count(F.lit(1)).alias("views"))
    )
    return top_k_per_group(counts, [], [F.desc("views"), F.asc("host")], k).select(
        F.col("rank").cast("int"), "host", "views"
    )


def top_domains_per_day(pageviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most viewed domains of each UTC day, ranked 1..k."""
    counts = (
        pageviews.where(F.col("timeCreate").isNotNull())
        .groupBy(view_date("timeCreate").alias("view_date"), "domain")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    ranked = top_k_per_group(counts, ["view_date"], [F.desc("views"), F.asc_nulls_last("domain")], k)
    return ranked.select("view_date", F.col("rank").cast("int"), "domain", "views")


def top_domains_per_location(pageviews: DataFrame, k: int = 5) -> DataFrame:
    """For each location above 1, the ``k`` domains with most views carrying a guid."""
    counts = (
        pageviews.where(F.col("locId") > 1)
        .groupBy(F.col("locId").alias("locid"), "domain")
        .agg(F.count("guid").alias("NumberOfGuids"))
    )
    ranked = top_k_per_group(counts, ["locid"], [F.desc("NumberOfGuids"), F.asc_nulls_last("domain")], k)
    return ranked.select("locid", F.col("rank").cast("int"), "domain", "NumberOfGuids")


def top_paths_per_domain(pageviews: DataFrame, k: int = 10) -> DataFrame:
    """For each non-NULL domain, its ``k`` most viewed paths (query strings included)."""
    counts = (
        pageviews.where(F.col("domain").isNotNull())
        .groupBy("domain", "path")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    ranked = top_k_per_group(counts, ["domain"], [F.desc("views"), F.asc_nulls_last("path")], k)
    return ranked.select("domain", F.col("rank").cast("int"), "path", "views")


TOP_DOMAINS_SQL = """
SELECT domain, count(guid) AS NumberOfGuids FROM pageviews
GROUP BY domain ORDER BY NumberOfGuids DESC, domain ASC NULLS LAST LIMIT 5
"""

TOP_DOMAINS_DISTINCT_SQL = """
SELECT domain, count(DISTINCT guid) AS NumberOfGuids FROM pageviews
GROUP BY domain ORDER BY NumberOfGuids DESC, domain ASC NULLS LAST LIMIT 5
"""

TOP_LOCATIONS_SQL = """
SELECT locId AS locid, count(guid) AS NumberOfGuids FROM pageviews WHERE locId > 1
GROUP BY locId ORDER BY NumberOfGuids DESC, locid ASC LIMIT 5
"""

TOP_LOCATIONS_DISTINCT_SQL = """
SELECT locId AS locid, count(DISTINCT guid) AS NumberOfGuids FROM pageviews WHERE locId > 1
GROUP BY locId ORDER BY NumberOfGuids DESC, locid ASC LIMIT 5
"""

REFERRER_SHARE_SQL = """
WITH t AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE regexp_matches(referer, 'google.com|com.google')) AS g,
         count(*) FILTER (WHERE regexp_matches(referer, 'facebook.com')) AS f
  FROM pageviews
)
SELECT 'Google' AS source, coalesce(CAST(g AS DOUBLE) / nullif(total, 0) * 100, 'NaN'::DOUBLE) AS rate FROM t
UNION ALL
SELECT 'Facebook', coalesce(CAST(f AS DOUBLE) / nullif(total, 0) * 100, 'NaN'::DOUBLE) FROM t
"""

REFERRER_SHARE_BY_SOURCE_SQL = """
SELECT s.source,
       count(p.referer) AS views,
       coalesce(CAST(count(p.referer) AS DOUBLE)
                / nullif((SELECT count(*) FROM pageviews), 0) * 100, 'NaN'::DOUBLE) AS rate
FROM referrer_sources s LEFT JOIN pageviews p ON regexp_matches(p.referer, s.pattern)
GROUP BY s.source
"""

REFERRER_SHARE_DAILY_SQL = """
SELECT CAST(timezone('UTC', p.timeCreate) AS DATE) AS view_date, s.source,
       count(*) AS views,
       count(*) FILTER (WHERE regexp_matches(p.referer, s.pattern)) AS matches,
       CAST(count(*) FILTER (WHERE regexp_matches(p.referer, s.pattern)) AS DOUBLE) / count(*) * 100 AS rate
FROM pageviews p,
     (VALUES ('Google', 'google.com|com.google'), ('Facebook', 'facebook.com')) s(source, pattern)
WHERE p.timeCreate IS NOT NULL
GROUP BY 1, 2
"""

REFERRER_SHARE_BY_DOMAIN_SQL = """
SELECT p.domain, s.source,
       count(*) AS views,
       count(*) FILTER (WHERE regexp_matches(p.referer, s.pattern)) AS matches,
       CAST(count(*) FILTER (WHERE regexp_matches(p.referer, s.pattern)) AS DOUBLE) / count(*) * 100 AS rate
FROM pageviews p,
     (VALUES ('Google', 'google.com|com.google'), ('Facebook', 'facebook.com')) s(source, pattern)
GROUP BY 1, 2
"""

TOP_REFERRER_HOSTS_SQL = """
WITH h AS (
  SELECT lower(regexp_extract(referer, '^(?s:.*?)://([^/?#]*)', 1)) AS host
  FROM pageviews WHERE contains(referer, '://')
), c AS (
  SELECT host, count(*) AS views FROM h WHERE host <> '' GROUP BY host
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, host) AS INTEGER) AS rank, host, views
FROM c ORDER BY views DESC, host LIMIT 20
"""

TOP_DOMAINS_PER_DAY_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', timeCreate) AS DATE) AS view_date, domain, count(*) AS views
  FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY view_date ORDER BY views DESC, domain ASC NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT view_date, rank, domain, views FROM r WHERE rank <= 5
"""

TOP_DOMAINS_PER_LOCATION_SQL = """
WITH c AS (
  SELECT locId AS locid, domain, count(guid) AS NumberOfGuids
  FROM pageviews WHERE locId > 1 GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY locid ORDER BY NumberOfGuids DESC, domain ASC NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT locid, rank, domain, NumberOfGuids FROM r WHERE rank <= 5
"""

TOP_PATHS_PER_DOMAIN_SQL = """
WITH c AS (
  SELECT domain, path, count(*) AS views FROM pageviews WHERE domain IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY domain ORDER BY views DESC, path ASC NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT domain, rank, path, views FROM r WHERE rank <= 10
"""
