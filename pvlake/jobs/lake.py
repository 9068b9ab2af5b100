"""Lake upkeep: per-day report upserts and small-file compaction.

The upsert replaces whole days of a report table and leaves every other
day alone. Compaction writes a new lake beside the old one, so readers
move from all old files to all new ones by changing the path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.functions.time import view_date
from pvlake.plans.breakdowns import domain_daily_traffic
from pvlake.schema import LAKE_PARTITIONS, LAKE_SCHEMA
from pvlake.session import use_utc
from pvlake.sources.lake import is_stream_sink, read_lake, spread_by_size

REPORT_SCHEMA = "view_date date, domain string, views bigint, views_with_guid bigint, visitors bigint"
# Rows per compacted file: about a few hundred MB of Parquet for page views.
TARGET_ROWS_PER_FILE = 2_000_000


def _on_days(ts: Column, days: Iterable[dt.date]) -> Column:
    """True when ``ts`` falls on one of ``days`` (UTC); the time range they span reaches the scan."""
    days = sorted(set(days))
    start, end = (dt.datetime(day.year, day.month, day.day) for day in (days[0], days[-1] + dt.timedelta(days=1)))
    return (ts >= F.lit(start)) & (ts < F.lit(end)) & view_date(ts).isin(days)


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def merge_daily_traffic(pageviews: DataFrame, table_path: str, days: Iterable[dt.date]) -> None:
    """Recompute per-domain traffic of ``days`` and replace those days in the report table.

    The table at ``table_path`` is partitioned by ``view_date``; running a
    day twice leaves it as after one run, and other days are untouched.
    """
    spark = use_utc(pageviews.sparkSession)
    days = sorted(set(days))
    if not days:
        return
    rows = domain_daily_traffic(pageviews.where(_on_days(F.col("timeCreate"), days)))
    # A row without views marks each day, so that a day whose views are gone is replaced too.
    marks = spark.createDataFrame([(day, None, 0, 0, 0) for day in days], REPORT_SCHEMA)
    _overwrite_partitions(
        rows.unionByName(marks).select("domain", "views", "views_with_guid", "visitors", "view_date"),
        table_path, ["view_date"],
    )


def read_daily_traffic(spark: SparkSession, table_path: str) -> DataFrame:
    """The standing per-day, per-domain report table."""
    return spark.read.schema(REPORT_SCHEMA).parquet(table_path).where("views > 0").select(
        "view_date", "domain", "views", "views_with_guid", "visitors"
    )


def _snapshot(spark: SparkSession, lake_root: str) -> tuple:
    """Number and total size of the lake's present files, and their newest and total modification time.

    The files are listed, not opened.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(lake_root)
    changed = F.unix_micros("modificationTime").cast("decimal(38,0)")
    return tuple(files.select("length", changed.alias("changed")).agg(
        F.count(F.lit(1)), F.sum("length"), F.max("changed"), F.sum("changed")
    ).first())


def compact_lake(spark: SparkSession, lake_root: str, output_root: str,
                 target_rows_per_file: int = TARGET_ROWS_PER_FILE) -> None:
    """Write a batch lake's rows as a new lake of few large files per date partition.

    Each partition gets ceil(rows / target_rows_per_file) files, or as many as
    it has now if those are fewer, with rows spread over them by hash, so even
    a busy day is written by many tasks. The old lake stays as it is. Fails if
    ``output_root`` exists, or if files of the old lake came, went or changed
    while it was read: the new one may then lack rows and must not be used. A streaming sink's folder is
    refused, since its readers follow the sink's commit log and not the files
    in the partitions.
    """
    use_utc(spark)
    if is_stream_sink(spark, lake_root):
        raise ValueError(f"{lake_root} is a streaming sink's folder; compact batch lakes only")
    before = _snapshot(spark, lake_root)
    rows = read_lake(spark, lake_root).select(*[f.name for f in LAKE_SCHEMA.fields])
    spread = spread_by_size(rows, target_rows_per_file, files_per_partition(spark, lake_root))
    spread.write.partitionBy(*LAKE_PARTITIONS).parquet(output_root)
    if _snapshot(spark, lake_root) != before:
        raise RuntimeError(f"{lake_root} changed during compaction; discard {output_root} and run again")


def files_per_partition(spark: SparkSession, lake_root: str) -> DataFrame:
    """Number of data files with rows in each date partition of the lake, and of these rows."""
    return (
        read_lake(spark, lake_root)
        .groupBy(*LAKE_PARTITIONS, F.input_file_name().alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("files"), F.sum("_rows").alias("rows"))
    )
