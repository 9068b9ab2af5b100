"""Checks on the page-view topic: re-sent copies, late views, lake completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.functions.parse import field, lenient_timestamp, split_fields
from pvlake.functions.time import epoch_seconds, view_date

ONE_DAY_SECONDS = 86_400


def payload_view_time(value: str = "value"):
    """timeCreate parsed from a record's payload, as the ingest parse does."""
    return lenient_timestamp(field(split_fields(F.col(value).cast("string")), 0))


def topic_duplicate_records(records: DataFrame) -> DataFrame:
    """Payloads held by two or more records: copies, partitions, first and last arrival.

    Payloads compare byte for byte.  The aggregation is partial per input
    split, so a payload repeated many times is reduced before the shuffle.
    """
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("partition").alias("partitions"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(records: DataFrame, max_lag_seconds: int = ONE_DAY_SECONDS) -> DataFrame:
    """Per UTC arrival day: records, those whose view is over a day older, worst lag."""
    lag = epoch_seconds("timestamp") - epoch_seconds(payload_view_time())
    late = F.coalesce(lag > max_lag_seconds, F.lit(False))
    return (
        records.select(view_date("timestamp").alias("arrival_date"), lag.alias("lag"), late.alias("late"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if("late").alias("late_records"),
            F.max(F.when(F.col("late"), F.col("lag"))).alias("max_lag"),
        )
    )


def reconcile_lake(records: DataFrame, lake: DataFrame) -> DataFrame:
    """Per view date (NULL included): records in the topic versus rows in the lake.

    The lake side counts rows per year/month/day partition; a correct lake
    has ``missing`` = 0 on every row.  Both sides are aggregated before the
    join, so only one row per date is shuffled into it.
    """
    topic_counts = (
        records.groupBy(view_date(payload_view_time()).alias("view_date"))
        .agg(F.count(F.lit(1)).alias("topic_rows"))
    )
    lake_counts = (
        lake.groupBy(F.make_date("year", "month", "day").alias("view_date"))
        .agg(F.count(F.lit(1)).alias("lake_rows"))
    )
    joined = topic_counts.join(
        lake_counts, topic_counts["view_date"].eqNullSafe(lake_counts["view_date"]), "full"
    )
    topic_rows = F.coalesce(topic_counts["topic_rows"], F.lit(0))
    lake_rows = F.coalesce(lake_counts["lake_rows"], F.lit(0))
    return joined.select(
        F.coalesce(topic_counts["view_date"], lake_counts["view_date"]).alias("view_date"),
        topic_rows.alias("topic_rows"),
        lake_rows.alias("lake_rows"),
        (topic_rows - lake_rows).alias("missing"),
    )


def assert_reconciled(reconciled: DataFrame) -> DataFrame:
    """Fail when any date misses rows (or has extra ones); return the report otherwise."""
    bad = reconciled.where(F.col("missing") != 0).select("view_date", "missing").take(20)
    if bad:
        raise RuntimeError(f"lake does not match the topic on {len(bad)}+ dates: {bad}")
    return reconciled


TOPIC_DUPLICATE_RECORDS_SQL = """
SELECT value, count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM topic_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""
