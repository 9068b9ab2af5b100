"""Graph reports: visitor identity groups, referral PageRank and domain overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.functions.referrer import node_name, referer_host
from pvlake.operators.graph import connected_components, pagerank

# An address seen with more visitors than this is a proxy or carrier
# gateway and links nobody.
MAX_VISITORS_PER_ADDRESS = 20
DAMPING = 0.85
# Domains of one visitor, on average, in a slot for pairing.
SLOT_DOMAINS = 500


def visitor_identity_groups(pageviews: DataFrame, max_visitors: int = MAX_VISITORS_PER_ADDRESS) -> DataFrame:
    """Group visitor ids that share a non-proxy address (probably one person or household).

    Every distinct guid is a node; an ip seen with at most ``max_visitors``
    distinct guids links them all.  Groups are connected components:
    ``group_id`` is the group's smallest guid, ``group_size`` its guid count.
    """
    seen = pageviews.where(F.col("guid").isNotNull()).select("guid", "ip")
    nodes = seen.select(F.col("guid").alias("node")).distinct()
    pairs = seen.where(F.col("ip").isNotNull()).distinct()
    small = pairs.groupBy("ip").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_visitors)
    memberships = pairs.join(small, "ip").select(F.col("guid").alias("node"), F.col("ip").alias("hub"))
    groups = connected_components(nodes, memberships)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("guid"), F.col("component").alias("group_id"), "group_size"
    )


def referral_edges(pageviews: DataFrame) -> DataFrame:
    """Weighted host -> domain edges: one unit per view referred from another site."""
    src = node_name(referer_host("referer"))
    dst = node_name(F.col("domain"))
    return (
        pageviews.where(F.col("domain").isNotNull() & (F.col("domain") != ""))
        .select(src.alias("src"), dst.alias("dst"))
        .where(F.col("src").isNotNull() & (F.col("src") != "") & (F.col("dst") != "")
               & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def domain_referral_rank(pageviews: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of hosts and domains over the graph of referrals between them."""
    return pagerank(referral_edges(pageviews), damping)


def _co_visits(visits: DataFrame) -> DataFrame:
    """Visitors shared by each pair of domains, from distinct (guid, domain) rows.

    A busy visitor's domains are dealt into slots, and each pair of slots is
    joined on its own, so that no task holds all pairs of one visitor.
    """
    seen = F.count(F.lit(1)).over(Window.partitionBy("guid"))
    dealt = (
        visits.withColumn("slots", F.ceil(seen / SLOT_DOMAINS)).withColumn("seen", seen).where("seen > 1")
        .withColumn("slot", F.pmod(F.xxhash64("domain"), "slots"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slots") - 1)))
        .select("guid", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"), "slot", "domain")
    )
    a = dealt.withColumnsRenamed({"slot": "slot_a", "domain": "domain_a"})
    b = dealt.withColumnsRenamed({"slot": "slot_b", "domain": "domain_b"})
    # Two domains of one slot meet only where the slot is paired with itself.
    once = (F.col("low") == F.col("high")) | (F.col("slot_a") != F.col("slot_b"))
    return (
        a.join(b, ["guid", "low", "high"]).where((F.col("domain_a") < F.col("domain_b")) & once)
        .groupBy("domain_a", "domain_b").agg(F.count(F.lit(1)).alias("shared"))
    )


def domain_overlap(pageviews: DataFrame) -> DataFrame:
    """For each pair of domains sharing visitors: shared visitors and Jaccard similarity.

    Co-visits are summed within each task before the shuffle by domain pair.
    """
    visits = (
        pageviews.where(F.col("guid").isNotNull() & F.col("domain").isNotNull())
        .select("guid", "domain").distinct()
    )
    counts = _co_visits(visits)
    visitors = visits.groupBy("domain").agg(F.count(F.lit(1)).alias("visitors"))
    va = visitors.select(F.col("domain").alias("domain_a"), F.col("visitors").alias("visitors_a"))
    vb = visitors.select(F.col("domain").alias("domain_b"), F.col("visitors").alias("visitors_b"))
    return (
        counts.join(va, "domain_a").join(vb, "domain_b")
        .select(
            "domain_a", "domain_b", "shared", "visitors_a", "visitors_b",
            (F.col("shared") / (F.col("visitors_a") + F.col("visitors_b") - F.col("shared"))).alias("jaccard"),
        )
    )


DOMAIN_OVERLAP_SQL = """
WITH v AS (SELECT DISTINCT guid, domain FROM pageviews WHERE guid IS NOT NULL AND domain IS NOT NULL),
n AS (SELECT domain, count(*) AS visitors FROM v GROUP BY domain),
s AS (
  SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared
  FROM v a JOIN v b ON a.guid = b.guid AND a.domain < b.domain GROUP BY 1, 2
)
SELECT s.domain_a, s.domain_b, s.shared, na.visitors AS visitors_a, nb.visitors AS visitors_b,
       CAST(s.shared AS DOUBLE) / (na.visitors + nb.visitors - s.shared) AS jaccard
FROM s JOIN n na ON na.domain = s.domain_a JOIN n nb ON nb.domain = s.domain_b
"""
