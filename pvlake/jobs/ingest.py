"""Ingest jobs: raw lines and topic records into the page-view table and lake.

Entry points taking paths (``ingest_log_folder``, ``ingest_with_quarantine``,
``publish_log_folder``, ``backfill_lake``) are what a scheduler runs.  The
functions of ``(spark, tables_dir)`` run the same work over the saved
``log_lines``, ``topic_records`` and ``pageviews`` tables, write their
output to a fresh folder under the shared checkpoint folder, and return it
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pvlake.plans import ingest, topic
from pvlake.schema import PAGEVIEW_SCHEMA
from pvlake.session import scratch_path, use_utc
from pvlake.sources import tables
from pvlake.sources.lake import read_lake, write_lake
from pvlake.sources.sinks import path_exists, write_parquet
from pvlake.sources.text import number_lines, read_log_folder
from pvlake.sources.topic import line_records, publish_lines, replay_records
from pvlake.streaming.ingest import start_lake_ingest

# Entry points.


def ingest_log_folder(spark: SparkSession, folder: str, output_path: str) -> None:
    """Parse every line of every file in ``folder`` into a typed Parquet table.

    Fails, writing nothing, when ``output_path`` exists.
    """
    use_utc(spark)
    write_parquet(ingest.parse_lines(read_log_folder(spark, folder)), output_path)


def ingest_with_quarantine(spark: SparkSession, folder: str, output_path: str, quarantine_path: str) -> None:
    """Ingest ``folder`` and also set aside the lines that did not parse cleanly.

    Every line still reaches the page-view table; the quarantine table holds
    the file, line number, line and first reason for each bad one.  Fails,
    writing nothing, when either output exists.
    """
    use_utc(spark)
    for path in (output_path, quarantine_path):
        if path_exists(spark, path):
            raise FileExistsError(path)
    lines = read_log_folder(spark, folder, with_position=True)
    write_parquet(ingest.parse_lines(lines), output_path)
    write_parquet(number_lines(ingest.quarantine_lines(lines), lines), quarantine_path)


def publish_log_folder(spark: SparkSession, folder: str, brokers: str, topic_name: str) -> None:
    """Send every line of every file in ``folder`` to the topic as a keyless record."""
    publish_lines(read_log_folder(spark, folder), brokers, topic_name)


def backfill_lake(spark: SparkSession, pageviews_path: str, lake_root: str,
                  files_per_partition: int | None = None) -> None:
    """Append a batch of typed page views to a batch lake of its own."""
    use_utc(spark)
    write_lake(spark.read.schema(PAGEVIEW_SCHEMA).parquet(pageviews_path), lake_root,
               files_per_partition=files_per_partition)


def ingest_topic_replay(spark: SparkSession, records_folder: str, lake_root: str, checkpoint: str,
                        file_glob: str = "*.parquet") -> None:
    """Ingest saved topic records into the lake and stop when all are written."""
    use_utc(spark)
    query = start_lake_ingest(replay_records(spark, records_folder, file_glob), lake_root, checkpoint,
                              available_now=True)
    query.awaitTermination()


# Jobs over a folder of tables.


def batch_ingest_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page-view table written from every saved log line, read back."""
    use_utc(spark)
    out = scratch_path(spark, "pageviews")
    write_parquet(ingest.parse_lines(tables.log_lines(spark, tables_dir)), out)
    return spark.read.schema(PAGEVIEW_SCHEMA).parquet(out)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of the saved log lines, read back."""
    use_utc(spark)
    out = scratch_path(spark, "quarantine")
    write_parquet(ingest.quarantine_lines(tables.log_lines(spark, tables_dir)), out)
    return spark.read.parquet(out).select("file_name", "line_no", "line", "reason")


def parse_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest.null_profile(tables.log_lines(spark, tables_dir))


def publish_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records that publishing the saved log lines sends."""
    return line_records(tables.log_lines(spark, tables_dir))


def lake_backfill_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch lake written from the page-view table, read back by its root."""
    use_utc(spark)
    root = scratch_path(spark, "lake")
    write_lake(tables.pageviews(spark, tables_dir), root, mode="errorifexists")
    return read_lake(spark, root)


def dedupe_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct page-view row once; NULL equals NULL, text compares as stored."""
    return ingest.dedupe_pageviews(tables.pageviews(spark, tables_dir))


def topic_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic.topic_duplicate_records(tables.topic_records(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return topic.late_arrivals(tables.topic_records(spark, tables_dir))


def _ingest_topic_table(spark: SparkSession, tables_dir: str) -> str:
    root = scratch_path(spark, "stream-lake")
    ingest_topic_replay(spark, tables.stream_pattern(tables_dir, "topic_records"), root,
                        scratch_path(spark, "stream-checkpoint"), file_glob="*")
    return root


def stream_ingest_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake a streaming ingest of the topic records builds, read back by its root."""
    return read_lake(spark, _ingest_topic_table(spark, tables_dir))


def ingest_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per view date, topic records against lake rows after a streaming ingest; fails on a gap."""
    root = _ingest_topic_table(spark, tables_dir)
    report = topic.reconcile_lake(tables.topic_records(spark, tables_dir), read_lake(spark, root))
    return topic.assert_reconciled(report)
