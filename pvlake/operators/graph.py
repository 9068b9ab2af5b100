"""Iterative graph operators on DataFrames.

Both loops keep the graph in Spark and cut the lineage every round by
writing the round's result as a Parquet table under the shared
``spark.checkpoint.dir`` and reading it back, so a lost executor
recomputes at most one round.  (Caching instead would not do: each round
reads the previous one twice, so the logical plan would double with every
round.)  Two tables are written in turn: a round reads the previous
round's table and replaces the one before it.  The driver only sees one
or two numbers per round to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.session import scratch_path


class _Tables:
    """Written tables of one run of a loop, under the shared checkpoint folder."""

    def __init__(self, df: DataFrame, name: str) -> None:
        self.spark = df.sparkSession
        self.base = scratch_path(self.spark, name)
        self.rounds = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table used by every round, once."""
        return self._write(df, f"{self.base}/{name}")

    def next_round(self, df: DataFrame) -> DataFrame:
        """Write a round's result, replacing the table of the round before the previous one."""
        self.rounds += 1
        return self._write(df, f"{self.base}/round-{self.rounds % 2}")

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    ``nodes`` has a ``node`` column (every node, linked or not);
    ``memberships`` has (``node``, ``hub``) rows: all nodes sharing a hub are
    linked.  Links are never expanded into node pairs.  Each round takes the
    least label per hub, gives every linked node the least label of its hubs
    (its own label is among them) and then lets it adopt its label's label
    (pointer jumping), which shortens long chains quickly.  Labels only
    fall, so an unchanged sum of labels means no label changed.  Nodes
    without links are their own component.  Returns (node, component).
    """
    written = _Tables(nodes, "components")
    links = written.keep(memberships.select("node", "hub").distinct(), "links")
    labels = written.next_round(links.select("node", F.col("node").alias("label")).distinct())
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    while True:
        hub_min = links.join(labels, "node").groupBy("hub").agg(F.min("label").alias("_hub_label"))
        stepped = links.join(hub_min, "hub").groupBy("node").agg(F.min("_hub_label").alias("label"))
        parents = stepped.select(F.col("node").alias("_parent"), F.col("label").alias("_grand"))
        labels = written.next_round(stepped.join(parents, stepped["label"] == parents["_parent"], "left").select(
            "node", F.least("label", F.coalesce("_grand", "label")).alias("label")
        ))
        new_total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if new_total == total:
            alone = nodes.select("node").distinct().join(labels, "node", "left_anti")
            return labels.withColumnRenamed("label", "component").unionByName(
                alone.select("node", F.col("node").alias("component"))
            )
        total = new_total


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Weighted PageRank of the graph ``edges`` (src, dst, weight).

    rank(v) = (1 - d)/N + d * (sum over u->v of rank(u) * w(u, v) / out(u)
    + mass of nodes without out-edges / N), iterated from 1/N until the
    ranks move by less than ``tolerance`` in total, or until rounding keeps
    the movement from shrinking any further.  Ranks sum to 1.
    Returns (node, rank).
    """
    spark = edges.sparkSession
    written = _Tables(edges, "pagerank")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = written.keep(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_share")),
        "moves",
    )
    ends = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    sources = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_sink"))
    nodes = written.keep(
        ends.join(sources, "node", "left").select("node", F.coalesce("_sink", F.lit(True)).alias("_sink")),
        "nodes",
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    ranks = written.next_round(nodes.withColumn("rank", F.lit(1.0 / n)))
    sink_mass = ranks.where("_sink").agg(F.sum("rank")).first()[0] or 0.0
    last_moved = float("inf")
    while True:
        inflow = (
            moves.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst").agg(F.sum(F.col("rank") * F.col("_share")).alias("_in"))
        )
        new_rank = (1 - damping) / n + damping * (F.coalesce(F.col("_in"), F.lit(0.0)) + sink_mass / n)
        stepped = written.next_round(
            ranks.join(inflow, ranks["node"] == inflow["dst"], "left")
            .select("node", "_sink", F.col("rank").alias("_old"), new_rank.alias("rank"))
        )
        moved, sink_mass = stepped.agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("_sink"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = stepped.select("node", "_sink", "rank")
        if moved < tolerance or moved >= last_moved:
            return ranks.select("node", "rank")
        last_moved = moved
