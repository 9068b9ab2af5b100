"""The page-view topic: raw lines as keyless message records.

Reading and publishing go through Spark's Kafka connector
(``org.apache.spark:spark-sql-kafka-0-10_2.13``), which must be on the
classpath.  Saved exports of topic records, with the same columns as the
Kafka source, can be replayed as a stream with ``replay_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.schema import DEFAULT_TOPIC, TOPIC_RECORD_SCHEMA


def kafka_records(spark: SparkSession, brokers: str, topic: str = DEFAULT_TOPIC,
                  starting_offsets: str = "latest", fail_on_data_loss: bool = False) -> DataFrame:
    """Subscribe to ``topic`` as a streaming DataFrame of records.

    A first start begins at the latest offsets, so lines published before it
    are not read; later starts resume from the checkpoint.  With
    ``fail_on_data_loss`` off, expired offsets are skipped instead of
    failing the query.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .load()
    )


def replay_records(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream saved topic records from Parquet files in ``folder``, a path or a pattern.

    Files whose names match ``file_glob`` are picked up as they appear, each
    file once, so a replay can stand in for the topic in tests and backfills.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def line_records(lines: DataFrame, topic: str = DEFAULT_TOPIC, column: str = "line") -> DataFrame:
    """The records that publish a line each: the topic, no key, the line's UTF-8 bytes."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.col(column).cast("binary").alias("value"),
    )


def publish_lines(lines: DataFrame, brokers: str, topic: str = DEFAULT_TOPIC, column: str = "line") -> None:
    """Send each line as a keyless record; the job fails if any send fails.

    Every task writes its own split of the input, so publishing is parallel.
    The Kafka sink is at-least-once: a retried task may repeat records but
    never loses them.
    """
    (
        line_records(lines, topic, column).select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )
