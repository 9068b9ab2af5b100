"""Greedy maximum coverage: the sets that together hold the most members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.session import scratch_path


def greedy_cover(pairs: DataFrame, group: str, member: str, k: int) -> DataFrame:
    """Choose up to ``k`` groups, each the one with the most members that no chosen group has.

    ``pairs`` has a row for each member of a group; repeats change nothing and
    there are no NULLs. Ties go to the least group; choosing stops early when
    no group adds a member. Returns step (from 1), the group, members (all it
    has), added (those it adds), covered (by all groups so far) and total.

    ``pairs`` is read once. Members that belong to the same groups are the
    same to every choice, so they are counted together; each step then goes
    over the combinations of groups that occur, and the driver gets one row.
    """
    spark = pairs.sparkSession
    path = scratch_path(spark, "combinations")
    combinations = pairs.groupBy(member).agg(F.sort_array(F.collect_set(group)).alias("groups"))
    combinations.groupBy("groups").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    stored = spark.read.parquet(path)
    total = stored.agg(F.sum("n")).first()[0]
    chosen: list[tuple] = []
    covered = 0
    while len(chosen) < k:
        left = F.col("n")
        if chosen:
            left = F.when(F.arrays_overlap("groups", F.array(*[F.lit(row[1]) for row in chosen])), 0).otherwise(left)
        each = stored.select(F.explode("groups").alias("group"), "n", left.alias("left"))
        sizes = each.groupBy("group").agg(F.sum("n").alias("members"), F.sum("left").alias("added"))
        best = sizes.where("added > 0").orderBy(F.desc("added"), F.asc("group")).first()
        if best is None:
            break
        covered += best.added
        chosen.append((len(chosen) + 1, best.group, best.members, best.added, covered, total))
    kind = pairs.schema[group].dataType.simpleString()
    return spark.createDataFrame(chosen, f"step int, `{group}` {kind}, members long, added long, covered long, total long")
