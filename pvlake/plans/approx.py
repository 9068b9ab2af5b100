"""Approximate reports for key spaces too large to count exactly.

Distinct visitors use HyperLogLog sketches (``hll_sketch_agg``): a sketch
is small for small groups, fixed-size for large ones, and sketches of
different days or partitions merge with ``hll_union_agg``, so daily
sketches can be stored and rolled up later without rescanning views.
Quantiles use Spark's mergeable ``percentile_approx`` summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.time import cookie_age, view_date

# log2 of the HLL register count: 2^14 registers, relative standard error
# about 0.8%, so the allowed 5% error is over six standard errors.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / 1000.
QUANTILE_ACCURACY = 1_000
HEAVY_HITTER_SHARE = 0.01


def visitor_sketch(guid: str = "guid"):
    """Aggregate expression: an HLL sketch of the distinct non-NULL guids."""
    return F.hll_sketch_agg(guid, HLL_LG_K)


def approx_shared_ips(pageviews: DataFrame) -> DataFrame:
    """Estimated distinct visitors per ip (NULL a group), largest first."""
    return (
        pageviews.groupBy("ip")
        .agg(F.hll_sketch_estimate(visitor_sketch()).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("ip"))
    )


def domain_daily_sketches(pageviews: DataFrame) -> DataFrame:
    """Per UTC day and domain: exact views and a mergeable sketch of its visitors."""
    return (
        pageviews.where(F.col("timeCreate").isNotNull())
        .groupBy(view_date("timeCreate").alias("view_date"), "domain")
        .agg(F.count(F.lit(1)).alias("views"), visitor_sketch().alias("visitor_sketch"))
    )


def merge_visitor_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Roll daily sketches up to ``by`` (for example the domain alone) without rescanning views."""
    return sketches.groupBy(*by).agg(
        F.sum("views").alias("views"),
        F.hll_sketch_estimate(F.hll_union_agg("visitor_sketch")).alias("visitors"),
    )


def approx_domain_daily_visitors(pageviews: DataFrame) -> DataFrame:
    """Per UTC day and domain: exact views and estimated distinct visitors."""
    return domain_daily_sketches(pageviews).select(
        "view_date", "domain", "views", F.hll_sketch_estimate("visitor_sketch").alias("visitors")
    )


def approx_cookie_age_quantiles(pageviews: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per domain: number of cookie ages and their approximate p50, p90 and p99."""
    ages = pageviews.select("domain", cookie_age().alias("age")).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", list(quantiles), QUANTILE_ACCURACY)
    return ages.groupBy("domain").agg(F.count(F.lit(1)).alias("views"), q.alias("_q")).select(
        "domain", "views", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_top_domains(pageviews: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Domains (NULL a value) holding at least ``share`` of all views, with their view counts.

    Counts are exact: a partial-then-final aggregation per domain is cheap
    because domains are few, and the total is a scalar subquery.
    """
    counts = pageviews.groupBy("domain").agg(F.count(F.lit(1)).alias("views"))
    total = pageviews.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("views") >= total * share)
