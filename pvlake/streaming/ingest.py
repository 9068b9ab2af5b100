"""Streaming ingest: page-view records from the topic into the partitioned lake.

Each micro-batch is parsed in parallel (one task per topic partition or
input split), then shuffled by view date and a hash, so that a date gets a
few files per batch and the live date is written by several tasks, and
appended to the lake.  The file sink's commit log and the
checkpoint make a restart write every record exactly once.  Nothing is
deduplicated, dropped or held back: there is no watermark, so a view of any
age lands in its own date's partition and a view without a time in the
default partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pvlake.plans.ingest import parse_records
from pvlake.schema import DEFAULT_TOPIC, LAKE_PARTITIONS
from pvlake.sources.lake import spread_by_date
from pvlake.sources.topic import kafka_records

DEFAULT_TRIGGER = "1 minute"
# Tasks that write one date of a micro-batch, and so the most files it gets.
DEFAULT_FILES_PER_DATE = 8


def lake_rows(records: DataFrame, files_per_date: int | None = DEFAULT_FILES_PER_DATE) -> DataFrame:
    """Topic records to lake rows: the 20 page-view columns plus year, month and day."""
    return spread_by_date(parse_records(records), files_per_date)


def start_lake_ingest(records: DataFrame, lake_path: str, checkpoint_path: str,
                      trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                      files_per_date: int | None = DEFAULT_FILES_PER_DATE, query_name: str | None = None) -> StreamingQuery:
    """Start appending parsed ``records`` (a streaming DataFrame) to the lake.

    ``trigger`` is the micro-batch interval; ``available_now`` instead
    processes what is there and stops.  ``files_per_date`` is the number of
    tasks that write one date of a batch; None keeps the input's tasks.  Failures of the query are
    raised by ``awaitTermination`` on the returned query.
    """
    writer = (
        lake_rows(records, files_per_date)
        .writeStream.format("parquet")
        .partitionBy(*LAKE_PARTITIONS)
        .option("path", lake_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def start_topic_ingest(spark: SparkSession, brokers: str, topic: str, lake_path: str,
                       checkpoint_path: str, trigger: str = DEFAULT_TRIGGER,
                       starting_offsets: str = "latest", fail_on_data_loss: bool = False,
                       files_per_date: int | None = DEFAULT_FILES_PER_DATE) -> StreamingQuery:
    """Continuously ingest ``topic`` from ``brokers`` into the lake at ``lake_path``.

    Micro-batches run every ``trigger``; a first start reads from the latest
    offsets; expired offsets are skipped; any other error fails the query.
    Call ``awaitTermination()`` on the result to block until it stops.
    """
    records = kafka_records(spark, brokers, topic or DEFAULT_TOPIC, starting_offsets, fail_on_data_loss)
    return start_lake_ingest(records, lake_path, checkpoint_path, trigger=trigger, files_per_date=files_per_date)
