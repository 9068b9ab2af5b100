"""The page-view lake: Parquet partitioned by year, month and day of the view.

Directories look like ``year=2024/month=3/day=5`` (not zero-padded); rows
without a view time land in Spark's default partition and read back with
NULL date parts.  Always read the lake by its root: partition discovery
then yields year/month/day, and a streaming sink's commit log is honoured.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.plans.ingest import with_date_parts
from pvlake.schema import LAKE_PARTITIONS, LAKE_SCHEMA


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """Read the lake by its root with the lake schema and partition discovery."""
    return spark.read.schema(LAKE_SCHEMA).parquet(root)


def spread_by_date(rows: DataFrame, files_per_partition: int | None) -> DataFrame:
    """Shuffle rows so each date partition is written by ``files_per_partition`` tasks.

    ``None`` keeps the input partitioning: no shuffle, one file per date per
    task.  A number hashes each row into one of that many slots per date, so
    a busy date is still written in parallel and no task holds a whole day.
    """
    if not files_per_partition:
        return rows
    slot = F.pmod(F.xxhash64(*rows.columns), F.lit(files_per_partition))
    return rows.repartition(*[F.col(c) for c in LAKE_PARTITIONS], slot)


def spread_by_size(rows: DataFrame, target_rows_per_file: int, files: DataFrame | None = None) -> DataFrame:
    """Shuffle lake rows so that every date partition gets files of about ``target_rows_per_file`` rows.

    Rows are hashed over the files of their date, so even a busy day is
    written by many tasks. ``files`` (year, month, day, files, rows) limits the
    number of files of each date; its rows are not counted again. Only the final
    spreading shuffles the rows: the counts, one row per date, go to every task.
    """
    counts = rows.groupBy(*LAKE_PARTITIONS).agg(F.count(F.lit(1)).alias("rows")) if files is None else files
    wanted = F.ceil(F.col("rows") / F.lit(target_rows_per_file))
    if files is not None:
        wanted = F.least(wanted, F.col("files"))
    counts = counts.select(*[F.col(c).alias(f"_{c}") for c in LAKE_PARTITIONS], wanted.alias("_files"))
    slot = F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
    return (
        rows.join(F.broadcast(counts), [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LAKE_PARTITIONS])
        .select(*rows.columns, slot.alias("_slot"))
        .repartition(*[F.col(c) for c in LAKE_PARTITIONS], F.col("_slot"))
        .drop("_slot")
    )


def is_stream_sink(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds a streaming file sink's commit log."""
    try:
        spark.read.text(f"{root.rstrip('/')}/_spark_metadata")
    except AnalysisException:
        return False
    return True


def write_lake(pageviews: DataFrame, root: str, mode: str = "append",
               files_per_partition: int | None = None) -> None:
    """Write typed page views (with or without date parts) into a partitioned lake.

    The date parts come from timeCreate.  A batch lake needs a path of its
    own: readers of a streaming sink's folder only see the files its commit
    log lists, so writing there is refused.
    """
    if is_stream_sink(pageviews.sparkSession, root):
        raise ValueError(f"{root} is a streaming sink's folder; write the batch to a lake of its own")
    rows = pageviews if "year" in pageviews.columns else with_date_parts(pageviews)
    rows = rows.select(*[f.name for f in LAKE_SCHEMA.fields])
    (
        spread_by_date(rows, files_per_partition)
        .write.mode(mode)
        .partitionBy(*LAKE_PARTITIONS)
        .parquet(root)
    )
