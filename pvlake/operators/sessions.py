"""Inactivity-gap sessions that stay parallel when one visitor is huge.

A plain ``Window.partitionBy(visitor).orderBy(time)`` puts every view of a
visitor into one task; a crawler holding a third of all views would then
sort terabytes in a single task.  Instead views are cut into fixed time
buckets per visitor:

1. Within each (visitor, bucket) the views are ordered and split at gaps
   larger than the session gap, giving session fragments.  A busy visitor
   is spread over as many tasks as it has buckets.
2. Fragments (few per bucket) are ordered per visitor and chained: a
   fragment starting within the gap of the previous fragment's end
   continues its session.  This window sees fragments, not views.
3. Session figures are sums, minima and maxima over fragments; each fragment
   carries its distinct values, so distinct counts need no second look at
   the views.

The result equals sessionizing each visitor's full, ordered timeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def entry_key(ts: str, columns: Sequence[str]) -> Column:
    """Ordering key of a view for picking a session's entry row.

    The earliest time wins; among views at that instant, the least values
    of ``columns`` in code-point order, NULLs last.
    """
    parts: list[Column] = [F.col(ts).alias("ts")]
    for c in columns:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c).alias(c)]
    return F.struct(*parts)


def _tagged_values(name: str) -> Column:
    """The distinct non-NULL values of a column, each with the column's name."""
    return F.transform(
        F.collect_set(name), lambda v: F.struct(F.lit(name).alias("column"), v.cast("string").alias("value"))
    )


def fragments(views: DataFrame, key: str, ts: str, gap_seconds: int, bucket_seconds: int = 3600,
              entry_columns: Sequence[str] = ("domain", "path"), distinct_columns: Sequence[str] = (),
              start_column: str | None = None) -> DataFrame:
    """One row per fragment: start, end, view count, entry key and distinct values.

    With ``start_column``, also its distinct non-NULL values among all views
    at the fragment's first instant.
    """
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts)
    gap = _micros(ts) - _micros(F.lag(ts).over(in_bucket))
    tagged = (
        views.withColumn("_bucket", F.floor(_micros(ts) / (bucket_seconds * _MICROS)))
        .withColumn("_new", F.coalesce(gap > gap_seconds * _MICROS, F.lit(True)).cast("int"))
        .withColumn("_frag", F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    )
    values = [_tagged_values(c) for c in distinct_columns]
    first = []
    if start_column:
        opened = F.last(F.when(F.col("_new") == 1, F.col(ts)), ignorenulls=True)
        tagged = tagged.withColumn("_opened", opened.over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        first = [F.collect_set(F.when(F.col("_opened") == F.col(ts), F.col(start_column))).alias("_at_start")]
    return tagged.groupBy(key, "_bucket", "_frag").agg(
        F.min(ts).alias("_start"),
        F.max(ts).alias("_end"),
        F.count(F.lit(1)).alias("_views"),
        F.min(entry_key(ts, entry_columns)).alias("_entry"),
        *([F.flatten(F.array(*values)).alias("_values")] if values else []), *first,
    ).drop("_bucket", "_frag")


def merge_fragments(frags: DataFrame, key: str, gap_seconds: int, distinct_columns: Sequence[str] = ()) -> DataFrame:
    """Chain fragments, which may overlap, into sessions; columns as for ``sessionize``."""
    ordered = Window.partitionBy(key).orderBy("_start")
    last_end = F.max("_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(_micros("_start") - _micros(last_end) > gap_seconds * _MICROS, F.lit(True))
    chained = frags.withColumn("_starts", starts).withColumn(
        "session_start",
        F.max(F.when(F.col("_starts"), F.col("_start"))).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
    )
    # Only fragments that open a session say what it started with.
    opening = F.when(F.col("_start") == F.col("session_start"), F.col("_at_start")) if "_at_start" in frags.columns else None
    first = [] if opening is None else [F.array_distinct(F.flatten(F.collect_set(opening))).alias("at_start")]
    if distinct_columns and first:
        raise ValueError("a session has either distinct values or values at its start")
    if distinct_columns:
        # One row per session and value; a fragment's views count with its first value only.
        chained = (
            chained.select("*", F.posexplode_outer("_values").alias("_at", "_value"))
            .groupBy(key, "session_start", "_value")
            .agg(
                F.max("_end").alias("_end"),
                F.sum(F.when(F.coalesce("_at", F.lit(0)) == 0, F.col("_views")).otherwise(0)).alias("_views"),
                F.min("_entry").alias("_entry"),
            )
        )
    return chained.groupBy(key, "session_start").agg(
        F.max("_end").alias("session_end"),
        F.sum("_views").cast("long").alias("views"),
        F.min("_entry").alias("entry"),
        *[F.count_if(F.col("_value.column") == c).alias(f"{c}s") for c in distinct_columns], *first,
    )


def sessionize(views: DataFrame, key: str = "guid", ts: str = "timeCreate", gap_seconds: int = 1800,
               bucket_seconds: int = 3600, entry_columns: Sequence[str] = ("domain", "path"),
               distinct_columns: Sequence[str] = (), start_column: str | None = None) -> DataFrame:
    """One row per session of each ``key``.

    A session starts at a key's first view and at every view more than
    ``gap_seconds`` after the previous one (a gap of exactly
    ``gap_seconds`` continues it).  Columns: key, session_start,
    session_end, views, ``entry`` (struct of the entry row's
    ``entry_columns``) and, for each of ``distinct_columns``, its number
    of distinct non-NULL values in the session.  With ``start_column``,
    which excludes ``distinct_columns``, ``at_start`` holds its distinct
    non-NULL values among all views at session_start.  ``views`` must have
    no NULL key or time.
    """
    frags = fragments(views, key, ts, gap_seconds, bucket_seconds, entry_columns, distinct_columns, start_column)
    return merge_fragments(frags, key, gap_seconds, distinct_columns)
