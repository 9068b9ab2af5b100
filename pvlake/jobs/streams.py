"""Streaming report jobs over saved topic records.

Each job replays the table ``topic_records`` of a tables folder as a stream
(standing in for the topic), runs its streaming report until every record
is processed, and returns the report's current result.  Output and
checkpoint go to fresh folders under the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pvlake.session import scratch_path, use_utc
from pvlake.sources.tables import stream_pattern
from pvlake.sources.topic import replay_records
from pvlake.streaming import reports as streams
from pvlake.streaming.sessions import read_visitor_sessions


def _replay(spark: SparkSession, tables_dir: str, name: str, start: Callable, read: Callable) -> DataFrame:
    use_utc(spark)
    output = scratch_path(spark, name)
    records = replay_records(spark, stream_pattern(tables_dir, "topic_records"), file_glob="*")
    query = start(records, output, scratch_path(spark, f"{name}-checkpoint"), available_now=True)
    query.awaitTermination()
    return read(spark, output)


def stream_young_cookie_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "young-cookie-alerts", streams.start_young_cookie_alerts,
                   streams.read_young_cookie_alerts)


def stream_dedupe_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "dedupe-topic", streams.start_dedupe_records, streams.read_dedupe_records)


def stream_views_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "views-per-minute", streams.start_views_per_minute,
                   streams.read_views_per_minute)


def stream_shared_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "shared-ips", streams.start_shared_ips, streams.read_shared_ips)


def stream_top_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replay(spark, tables_dir, "top-domains", streams.start_top_domains, streams.read_top_domains)


def stream_visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session of the replayed records, the ones still open at the end included."""
    return _replay(spark, tables_dir, "visitor-sessions", streams.start_visitor_sessions,
                   read_visitor_sessions)
