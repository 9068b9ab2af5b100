"""The command-line entry point drives the same jobs."""

from __future__ import annotations

import os

from pvlake.__main__ import main
from pvlake.plans import traffic
from tests.oracle import assert_matches_sql


def test_report_command_writes_parquet(spark, data_dir, scratch):
    out = os.path.join(scratch, "top")
    main(["report", "top_domains", "--tables", f"{data_dir}/odd", "--output", out])
    assert_matches_sql(spark.read.parquet(out), f"{data_dir}/odd", traffic.TOP_DOMAINS_SQL)


def test_upsert_and_ingest_commands(spark, data_dir, scratch):
    import datetime as dt
    report = os.path.join(scratch, "daily")
    main(["upsert-days", "--tables", f"{data_dir}/sf0.001", "--report", report, "2024-03-05", "2024-03-06"])
    days = {r["view_date"] for r in spark.read.parquet(report).select("view_date").distinct().collect()}
    assert days == {dt.date(2024, 3, 5), dt.date(2024, 3, 6)}
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w") as f:
        # A made-up log line and a blank line.
        f.write("2024-03-05 01:02:03" + "\t1" * 23 + "\n\n")
    main(["ingest-logs", "--folder", folder, "--output", os.path.join(scratch, "pv"),
          "--quarantine", os.path.join(scratch, "bad")])
    assert spark.read.parquet(os.path.join(scratch, "pv")).count() == 2
    assert [r["reason"] for r in spark.read.parquet(os.path.join(scratch, "bad")).collect()] == ["blank"]
