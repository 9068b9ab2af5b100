"""Operators on the timeline of each key that stay parallel when one key is huge.

A window over all rows of a key would put a crawler with a third of the rows
into one task. Both operators cut every key's timeline into fixed buckets,
work within these, and carry one row for each bucket from one to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def _bucket(at: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / (seconds * 1_000_000))


def _before(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)


def number_in_time(rows: DataFrame, keys: Sequence[str], at: str, ties: Sequence[str], name: str,
                   bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``name``: each row's place, from 1, among the rows of its ``keys``, by ``at`` and then ``ties``.

    Keys and times are not NULL.
    """
    cut = rows.withColumn("_bucket", _bucket(at, bucket_seconds))
    counts = cut.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(_before(keys)), F.lit(0)).alias("_earlier"))
    within = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(at, *ties))
    return cut.withColumn("_within", within).join(earlier, [*keys, "_bucket"]).select(
        *rows.columns, (F.col("_earlier") + F.col("_within")).alias(name)
    )


def as_of(events: DataFrame, moments: DataFrame, keys: Sequence[str], at: str, value: str,
          bucket_seconds: int = BUCKET_SECONDS, times: DataFrame | None = None) -> DataFrame:
    """Add to each event the ``value`` of the latest moment of its ``keys`` that is not after it.

    Both tables have the keys and the time ``at``, none of them NULL; moments
    are unique in them. Events before any moment get NULL. Only the times of
    the moments are carried along; the values, which may be long, are looked
    up once the event's moment is known. If ``moments`` were grouped from other
    rows, give these as ``times``: the latest of each bucket is then taken from
    them, and no task holds two groupings at once.
    """
    def with_events(rows: DataFrame) -> DataFrame:
        rows = rows.select(*keys, at, F.col(at).alias("_moment"))
        return events.unionByName(rows, allowMissingColumns=True).withColumn("_bucket", _bucket(at, bucket_seconds))

    both = with_events(moments)
    last = with_events(moments if times is None else times).groupBy(*keys, "_bucket").agg(F.max("_moment").alias("_last"))
    carried = last.select(*keys, "_bucket", F.max("_last").over(_before(keys)).alias("_carried"))
    # Rows at the same time are in each other's range, so a moment counts for events at its own time.
    until = Window.partitionBy(*keys, "_bucket").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_own", F.max("_moment").over(until)).where("_moment IS NULL")
    placed = found.join(carried.where("_carried IS NOT NULL"), [*keys, "_bucket"], "left").select(
        *events.columns, F.coalesce("_own", "_carried").alias("_moment")
    )
    return placed.join(moments.select(*keys, F.col(at).alias("_moment"), value), [*keys, "_moment"], "left").select(
        *events.columns, value
    )
