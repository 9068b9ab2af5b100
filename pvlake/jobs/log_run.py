"""One run from raw log files to the traffic reports.

Every line meets one fate: it is bad and goes to the quarantine table, it
repeats an earlier line and is dropped, or it is stored in the lake as a page
view. The reports are then computed over the new lake.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.jobs.lake import TARGET_ROWS_PER_FILE
from pvlake.jobs.report_runs import run_traffic_reports
from pvlake.plans import ingest
from pvlake.schema import PAGEVIEW_COLUMNS
from pvlake.session import scratch_path, use_utc
from pvlake.sources import tables
from pvlake.sources.lake import spread_by_size, write_lake
from pvlake.sources.sinks import path_exists, write_parquet
from pvlake.sources.text import number_lines, read_log_folder

LAKE, QUARANTINE, REPORTS, FILES = "lake", "quarantine", "reports", "files"


def _load(lines: DataFrame, bad: DataFrame, output_dir: str, position: Sequence[str]) -> DataFrame:
    """Store, quarantine and report on ``lines``; ``bad`` are those to set aside, with their reason."""
    spark = lines.sparkSession
    if path_exists(spark, output_dir):
        raise FileExistsError(output_dir)
    write_parquet(bad, f"{output_dir}/{QUARANTINE}")

    # Parsed once; the lake does not keep the file a view came from, but the summary needs it.
    staged = scratch_path(spark, "stored-lines")
    first = ingest.first_copies(lines, position)
    write_parquet(ingest.with_date_parts(ingest.parse_lines(first, keep=["file_name"])), staged)
    stored = spark.read.parquet(staged)
    views = stored.select(*PAGEVIEW_COLUMNS, "year", "month", "day")
    write_lake(spread_by_size(views, TARGET_ROWS_PER_FILE), f"{output_dir}/{LAKE}")
    run_traffic_reports(spark, f"{output_dir}/{LAKE}", f"{output_dir}/{REPORTS}")

    per_file = lambda rows, *more: rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), *more)
    all_lines = per_file(lines).withColumnRenamed("n", "lines")
    set_aside = per_file(spark.read.parquet(f"{output_dir}/{QUARANTINE}")).withColumnRenamed("n", "bad")
    span = F.min("timeCreate").alias("first_view"), F.max("timeCreate").alias("last_view")
    kept = per_file(stored, *span).withColumnRenamed("n", "stored")
    files = all_lines.join(set_aside, "file_name", "left").join(kept, "file_name", "left").fillna(0, ["bad", "stored"])
    repeated = F.col("lines") - F.col("bad") - F.col("stored")
    summary = files.select("file_name", "lines", "bad", repeated.alias("repeated"), "stored", "first_view", "last_view")
    write_parquet(summary, f"{output_dir}/{FILES}")
    return spark.read.parquet(f"{output_dir}/{FILES}")


def run_logs_to_reports(spark: SparkSession, log_folder: str, output_dir: str) -> DataFrame:
    """Take every line of every file in ``log_folder`` to a lake and its traffic reports.

    Writes under ``output_dir``, which must not exist: ``lake`` (page views by
    year, month and day), ``quarantine`` (bad lines with file, number and
    reason), ``reports`` (three CSV folders) and ``files`` (the summary that
    is returned). The summary has a row for each file: its lines, how many
    were bad, repeated an earlier line or were stored, and the first and last
    time of its stored views. It is written last, so a folder without it comes
    from a run that failed.
    """
    use_utc(spark)
    lines = read_log_folder(spark, log_folder, with_position=True)
    return _load(lines, number_lines(ingest.quarantine_lines(lines), lines), output_dir, ["file_name", "split", "row"])


def logs_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same run over the saved log lines, written to a fresh folder."""
    use_utc(spark)
    lines = tables.log_lines(spark, tables_dir)
    return _load(lines, ingest.quarantine_lines(lines), scratch_path(spark, "log-run"), ["file_name", "line_no"])
