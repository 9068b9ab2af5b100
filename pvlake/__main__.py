"""Command-line entry point.

On a cluster, ship the package and submit this file::

    zip -r pvlake.zip pvlake
    spark-submit --py-files pvlake.zip pvlake/__main__.py <command> [options]

or, where the session's master comes from ``spark-defaults.conf``, run
``python -m pvlake <command> [options]``.  Commands::

    ingest-logs     --folder hdfs:///logs/2024-03-05 --output hdfs:///tables/pv-0305 [--quarantine PATH]
    logs-to-reports --folder hdfs:///logs --output hdfs:///runs/2024-03
    publish-logs    --folder hdfs:///logs/2024-03-05 --brokers b1:9092 [--topic pageview-raw]
    ingest-topic    --brokers b1:9092 --lake hdfs:///lake --checkpoint hdfs:///checkpoints/ingest
    backfill-lake   --table hdfs:///tables/pv-0305 --lake hdfs:///lake-batch
    traffic-reports --lake hdfs:///lake --output hdfs:///reports/traffic
    visitor-reports --table hdfs:///tables/pageviews --output hdfs:///reports/visitors
    report shared_ips --tables hdfs:///tables --output hdfs:///reports/shared_ips
    compact-lake    --lake hdfs:///lake-batch --output hdfs:///lake-compact
    upsert-days     --tables hdfs:///tables --report hdfs:///reports/daily 2024-03-05 2024-03-06
"""

from __future__ import annotations

import argparse
import datetime as dt

from pvlake.jobs import ingest, lake, log_run, report_runs, reports
from pvlake.session import build_session
from pvlake.sources import tables
from pvlake.sources.sinks import write_parquet
from pvlake.streaming.ingest import DEFAULT_FILES_PER_DATE, start_topic_ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pvlake", description="Page-view ingest and reports on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("ingest-logs", help="parse a folder of raw log files into a Parquet table")
    s.add_argument("--folder", required=True)
    s.add_argument("--output", required=True)
    s.add_argument("--quarantine", help="also write the bad lines with their reason here")

    s = sub.add_parser("logs-to-reports", help="log files to a lake, a quarantine table and the traffic reports")
    s.add_argument("--folder", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("publish-logs", help="send every line of a log folder to the topic")
    s.add_argument("--folder", required=True)
    s.add_argument("--brokers", required=True)
    s.add_argument("--topic", default="pageview-raw")

    s = sub.add_parser("ingest-topic", help="stream the topic into the date-partitioned lake")
    s.add_argument("--brokers", required=True)
    s.add_argument("--topic", default="pageview-raw")
    s.add_argument("--lake", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", default="1 minute")
    s.add_argument("--files-per-date", type=int, default=DEFAULT_FILES_PER_DATE)

    s = sub.add_parser("backfill-lake", help="append a page-view table to a batch lake")
    s.add_argument("--table", required=True)
    s.add_argument("--lake", required=True)
    s.add_argument("--files-per-partition", type=int)

    s = sub.add_parser("traffic-reports", help="top domains, top locations, referrer share as CSV")
    s.add_argument("--lake", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("visitor-reports", help="favourite domain, shared IPs, young cookies as Parquet")
    s.add_argument("--table", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("report", help="run one report over a folder of tables and write it as Parquet")
    s.add_argument("name")
    s.add_argument("--tables", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("compact-lake", help="write a batch lake anew with few files per date partition")
    s.add_argument("--lake", required=True)
    s.add_argument("--output", required=True)

    s = sub.add_parser("upsert-days", help="replace the given days in the daily per-domain report")
    s.add_argument("--tables", required=True)
    s.add_argument("--report", required=True)
    s.add_argument("days", nargs="+", type=dt.date.fromisoformat)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(f"pvlake {args.command}")
    if args.command == "ingest-logs":
        if args.quarantine:
            ingest.ingest_with_quarantine(spark, args.folder, args.output, args.quarantine)
        else:
            ingest.ingest_log_folder(spark, args.folder, args.output)
    elif args.command == "logs-to-reports":
        log_run.run_logs_to_reports(spark, args.folder, args.output).show(truncate=False)
    elif args.command == "publish-logs":
        ingest.publish_log_folder(spark, args.folder, args.brokers, args.topic)
    elif args.command == "ingest-topic":
        start_topic_ingest(spark, args.brokers, args.topic, args.lake, args.checkpoint,
                           trigger=args.trigger, files_per_date=args.files_per_date).awaitTermination()
    elif args.command == "backfill-lake":
        ingest.backfill_lake(spark, args.table, args.lake, args.files_per_partition)
    elif args.command == "traffic-reports":
        report_runs.run_traffic_reports(spark, args.lake, args.output)
    elif args.command == "visitor-reports":
        report_runs.run_visitor_reports(spark, args.table, args.output)
    elif args.command == "report":
        job = getattr(reports, args.name, None)
        if job is None or args.name.startswith("_"):
            raise SystemExit(f"unknown report {args.name!r}")
        write_parquet(job(spark, args.tables), args.output)
    elif args.command == "compact-lake":
        lake.compact_lake(spark, args.lake, args.output)
    elif args.command == "upsert-days":
        lake.merge_daily_traffic(tables.pageviews(spark, args.tables), args.report, args.days)


if __name__ == "__main__":
    main()
