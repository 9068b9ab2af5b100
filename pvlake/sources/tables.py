"""Named Parquet tables in a folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_pattern(tables_dir: str, name: str) -> str:
    """The table's path for a stream, whether the table is one file or a folder of files.

    Streams refuse the path of a single file but take a pattern that matches it.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed page-view table: one row per view, 20 nullable columns."""
    return read_table(spark, tables_dir, "pageviews")


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw collector lines: file_name, line_no, line."""
    return read_table(spark, tables_dir, "log_lines")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the page-view topic, in the message source's column layout."""
    return read_table(spark, tables_dir, "topic_records")


def referrer_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referrer labels and their patterns."""
    return read_table(spark, tables_dir, "referrer_sources")
