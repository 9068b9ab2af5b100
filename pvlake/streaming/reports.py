"""Streaming reports kept current as page-view records arrive.

Every report reads the record stream (Kafka or a replay), parses it as the
ingest does, and keeps Spark's own state in the checkpoint, so a restart
neither loses nor double counts records.  Outputs:

* Append-only results (alerts, deduplicated records) go to a Parquet file
  sink, whose commit log makes them exactly once.
* Aggregates that change (views per minute, visitors per IP) are
  written in update mode as a change log, whose old batches are folded
  into a base table (see ``changelog``).  Counts only grow, so the current
  value of a key is its largest logged value; the ``read_*`` functions
  resolve the log into the current table.
* The top-domains report, five rows, is written whole after each batch; the
  newest one is read.
* Visitor sessions are emitted when they close and corrected later on; see
  ``sessions``.

No watermark is set by default: the results
count every record, however late, at the price of state that grows with
the key space.  Pass
``late_tolerance`` (for example "2 days") to bound the state; records
later than that are then dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pvlake.functions.time import cookie_age
from pvlake.plans.ingest import parse_records
from pvlake.plans.visitors import YOUNG_COOKIE_SECONDS
from pvlake.operators.ranking import top_k
from pvlake.streaming import sessions
from pvlake.streaming.changelog import FOLD_EVERY, ChangeLog

RECORD_KEYS = ["partition", "offset", "timestamp"]


def parsed(records: DataFrame) -> DataFrame:
    """Streamed records parsed into page views, keeping partition, offset and arrival time."""
    return parse_records(records, keep=RECORD_KEYS)


def _start(writer, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or "1 minute")
    return writer.start()


def _largest(*keys: str, value: str) -> Callable[[DataFrame], DataFrame]:
    """Resolves logged counts that only grow."""
    return lambda rows: rows.groupBy(*keys).agg(F.max(value).alias(value), F.max("batch_id").alias("batch_id"))


def _late(rows: DataFrame, late_tolerance: str | None) -> DataFrame:
    return rows.withWatermark("timeCreate", late_tolerance) if late_tolerance else rows


# Young-cookie alerts: stateless, append only.

def start_young_cookie_alerts(records: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                              available_now: bool = False,
                              max_age_seconds: int = YOUNG_COOKIE_SECONDS) -> StreamingQuery:
    """Append (partition, offset, guid, duration) for each view with a cookie younger than the limit."""
    alerts = (
        parsed(records)
        .select("partition", "offset", "guid", cookie_age().alias("duration"))
        .where(F.col("duration") < max_age_seconds)
    )
    return _start(alerts.writeStream.format("parquet").option("path", output).outputMode("append"),
                  checkpoint, trigger, available_now)


def read_young_cookie_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("partition", "offset", "guid", "duration")


# Deduplicated records: state keyed by a digest of the payload.

def start_dedupe_records(records: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """Append each distinct non-NULL payload once, with the partition, offset and time of one copy.

    The state holds a SHA-256 digest per payload rather than the payload.
    """
    unique = (
        records.where(F.col("value").isNotNull())
        .withColumn("_digest", F.sha2(F.col("value"), 256))
        .dropDuplicates(["_digest"])
        .select("value", "partition", "offset", "timestamp")
    )
    return _start(unique.writeStream.format("parquet").option("path", output).outputMode("append"),
                  checkpoint, trigger, available_now)


def read_dedupe_records(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("value", "partition", "offset", "timestamp")


# Views per minute: per (minute, domain, guid) counts, resolved on read.

def _minute_log(output: str, fold_every: int = FOLD_EVERY) -> ChangeLog:
    return ChangeLog(output, _largest("window_start", "domain", "guid", value="views"), fold_every)


def start_views_per_minute(records: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                           available_now: bool = False, late_tolerance: str | None = None,
                           fold_every: int = FOLD_EVERY) -> StreamingQuery:
    rows = _late(parsed(records).where(F.col("timeCreate").isNotNull()), late_tolerance)
    counts = (
        rows.groupBy(F.window("timeCreate", "1 minute").alias("w"), "domain", "guid")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(F.col("w.start").alias("window_start"), "domain", "guid", "views")
    )
    return _start(counts.writeStream.outputMode("update").foreachBatch(_minute_log(output, fold_every).write),
                  checkpoint, trigger, available_now)


def read_views_per_minute(spark: SparkSession, output: str) -> DataFrame:
    """Per (minute, domain): views and distinct non-NULL visitors so far."""
    return _minute_log(output).read(spark).groupBy("window_start", "domain").agg(
        F.sum("views").cast("long").alias("views"), F.count("guid").alias("visitors")
    )


# Distinct visitors per IP: deduplicated (ip, guid) pairs, counted per ip.

def _ip_log(output: str, fold_every: int = FOLD_EVERY) -> ChangeLog:
    return ChangeLog(output, _largest("ip", value="count"), fold_every)


def start_shared_ips(records: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                     available_now: bool = False, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    counts = (
        parsed(records).select("ip", "guid")
        .dropDuplicates(["ip", "guid"])
        .groupBy("ip").agg(F.count("guid").alias("count"))
    )
    return _start(counts.writeStream.outputMode("update").foreachBatch(_ip_log(output, fold_every).write),
                  checkpoint, trigger, available_now)


def read_shared_ips(spark: SparkSession, output: str) -> DataFrame:
    """Current distinct visitors per ip, largest first."""
    return _ip_log(output).read(spark).select("ip", "count").orderBy(F.desc("count"), F.asc_nulls_last("ip"))


# Top domains: a complete per-domain count, of which each batch writes the top five.

def start_top_domains(records: DataFrame, output: str, checkpoint: str, trigger: str | None = None,
                      available_now: bool = False, k: int = 5) -> StreamingQuery:
    counts = parsed(records).groupBy("domain").agg(F.count("guid").alias("NumberOfGuids"))

    def write(batch: DataFrame, batch_id: int) -> None:
        top = top_k(batch, [F.desc("NumberOfGuids"), F.asc_nulls_last("domain")], k)
        top.coalesce(1).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _start(counts.writeStream.outputMode("complete").foreachBatch(write),
                  checkpoint, trigger, available_now)


def read_top_domains(spark: SparkSession, output: str) -> DataFrame:
    """The top domains as of the newest batch; earlier ones stay readable meanwhile."""
    reports = spark.read.parquet(output)
    newest = reports.agg(F.max("batch_id")).first()[0]
    return (
        reports.where(F.col("batch_id") == newest).drop("batch_id")
        .orderBy(F.desc("NumberOfGuids"), F.asc_nulls_last("domain"))
    )


# Visitor sessions: state per visitor, changes logged.

def start_visitor_sessions(records: DataFrame, output: str, checkpoint: str, **options) -> StreamingQuery:
    """Sessions of the parsed records; ``options`` as for ``sessions.start_visitor_sessions``."""
    return sessions.start_visitor_sessions(parsed(records), output, checkpoint, **options)
