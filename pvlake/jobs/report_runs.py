"""Scheduled report runs that write their results.

The traffic run reads the whole lake and writes three ';'-separated CSV
folders; the visitor run reads the flat table and writes three Parquet
folders.  Each report is computed once: the traffic reports are
materialised together in one reliable checkpoint and written from it, and
the visitor reports are written straight from their plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvlake.functions.referrer import SEARCH_AND_SOCIAL
from pvlake.plans import traffic, visitors
from pvlake.session import checkpoint_root, scratch_path, use_utc
from pvlake.sources import tables
from pvlake.sources.lake import read_lake
from pvlake.sources.sinks import path_exists, write_csv, write_parquet

TRAFFIC_FOLDERS = ("topDomainByGuid", "topLocationByGuid", "GGFBRate")
VISITOR_FOLDERS = ("exe1", "exe2", "exe3")


def _ranked(df: DataFrame, order: list[Column]) -> DataFrame:
    # The reports are already cut to a handful of rows, so one ordered window is cheap.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def traffic_reports_long(pageviews: DataFrame) -> DataFrame:
    """Top domains, top locations and referrer share as rows (report, rank, item, value)."""
    domains = _ranked(traffic.top_domains(pageviews), [F.desc("NumberOfGuids"), F.asc_nulls_last("domain")])
    locations = _ranked(traffic.top_locations(pageviews), [F.desc("NumberOfGuids"), F.asc("locid")])
    labels = F.array(*[F.lit(label) for label, _ in SEARCH_AND_SOCIAL])
    shares = traffic.referrer_share(pageviews).withColumn(
        "rank", F.array_position(labels, F.col("source")).cast("int")
    )
    return (
        domains.select(F.lit(TRAFFIC_FOLDERS[0]).alias("report"), "rank",
                       F.col("domain").alias("item"), F.col("NumberOfGuids").cast("double").alias("value"))
        .unionByName(locations.select(F.lit(TRAFFIC_FOLDERS[1]).alias("report"), "rank",
                                      F.col("locid").cast("string").alias("item"),
                                      F.col("NumberOfGuids").cast("double").alias("value")))
        .unionByName(shares.select(F.lit(TRAFFIC_FOLDERS[2]).alias("report"), "rank",
                                   F.col("source").alias("item"), F.col("rate").alias("value")))
    )


def write_traffic_reports(pageviews: DataFrame, output_dir: str) -> DataFrame:
    """Compute the three traffic reports once, write each as CSV and return them long form."""
    checkpoint_root(pageviews.sparkSession)
    long = traffic_reports_long(pageviews).checkpoint()

    def part(name: str) -> DataFrame:
        return long.where(F.col("report") == name).orderBy("rank").coalesce(1)

    write_csv(part(TRAFFIC_FOLDERS[0]).select(F.col("item").alias("domain"),
                                              F.col("value").cast("long").alias("NumberOfGuids")),
              f"{output_dir}/{TRAFFIC_FOLDERS[0]}")
    write_csv(part(TRAFFIC_FOLDERS[1]).select(F.col("item").cast("int").alias("locid"),
                                              F.col("value").cast("long").alias("NumberOfGuids")),
              f"{output_dir}/{TRAFFIC_FOLDERS[1]}")
    write_csv(part(TRAFFIC_FOLDERS[2]).select(F.col("item").alias("source"), F.col("value").alias("rate")),
              f"{output_dir}/{TRAFFIC_FOLDERS[2]}")
    return long


def run_traffic_reports(spark: SparkSession, lake_root: str, output_dir: str) -> DataFrame:
    """Traffic reports over the whole lake, read by its root, written under ``output_dir``."""
    use_utc(spark)
    return write_traffic_reports(read_lake(spark, lake_root), output_dir)


def write_visitor_reports(pageviews: DataFrame, output_dir: str) -> None:
    """Write favourite domains, shared IPs and young cookies as Parquet folders exe1..exe3.

    Fails before writing anything if an output folder already exists.
    """
    for name in VISITOR_FOLDERS:
        if path_exists(pageviews.sparkSession, f"{output_dir}/{name}"):
            raise FileExistsError(f"{output_dir}/{name}")
    write_parquet(visitors.favourite_domain(pageviews), f"{output_dir}/{VISITOR_FOLDERS[0]}")
    write_parquet(visitors.shared_ips(pageviews), f"{output_dir}/{VISITOR_FOLDERS[1]}")
    write_parquet(visitors.young_cookies(pageviews), f"{output_dir}/{VISITOR_FOLDERS[2]}")


def read_visitor_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """The three written visitor reports as one union, columns a report lacks NULL."""
    parts = [
        spark.read.parquet(f"{output_dir}/{name}").withColumn("report", F.lit(name))
        for name in VISITOR_FOLDERS
    ]
    union = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return union.select("report", "guid", "domain", "ip", "count", "duration")


def run_visitor_reports(spark: SparkSession, pageviews_path: str, output_dir: str) -> DataFrame:
    """Visitor reports over the flat page-view table, written under ``output_dir``."""
    use_utc(spark)
    write_visitor_reports(spark.read.parquet(pageviews_path), output_dir)
    return read_visitor_reports(spark, output_dir)


def run_visitor_reports_csv(spark: SparkSession, lake_root: str, output_dir: str) -> None:
    """Visitor reports over the whole lake, written as ';'-separated CSV folders exe1..exe3."""
    use_utc(spark)
    pageviews = read_lake(spark, lake_root)
    write_csv(visitors.favourite_domain(pageviews), f"{output_dir}/{VISITOR_FOLDERS[0]}")
    write_csv(visitors.shared_ips(pageviews), f"{output_dir}/{VISITOR_FOLDERS[1]}")
    write_csv(visitors.young_cookies(pageviews), f"{output_dir}/{VISITOR_FOLDERS[2]}")


def traffic_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic run over the page-view table, written to a fresh folder."""
    use_utc(spark)
    return write_traffic_reports(tables.pageviews(spark, tables_dir), scratch_path(spark, "traffic-reports"))


def visitor_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visitor run over the page-view table, written to a fresh folder and read back."""
    use_utc(spark)
    out = scratch_path(spark, "visitor-reports")
    write_visitor_reports(tables.pageviews(spark, tables_dir), out)
    return read_visitor_reports(spark, out)
