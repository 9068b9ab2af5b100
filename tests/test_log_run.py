"""The run from log files to reports, against one walk over all lines in plain Python."""

from __future__ import annotations

import glob
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pvlake.jobs import log_run
from pvlake.jobs.report_runs import traffic_reports_long
from pvlake.sources.lake import read_lake
from tests.line_rules import parse, reason
from tests.oracle import assert_rows_match


def plain_run(lines: list[tuple[str, int, str]]) -> tuple[list[tuple], list[tuple], list[tuple]]:
    """Summary by file, stored page views and quarantined lines."""
    seen, stored, bad = set(), [], []
    files = defaultdict(lambda: [0, 0, 0, 0, []])
    for name, number, line in sorted(lines, key=lambda r: (r[0].encode(), r[1])):
        own = files[name]
        own[0] += 1
        if why := reason(line):
            own[1] += 1
            bad.append((name, number, line, why))
        elif line in seen:
            own[2] += 1
        else:
            seen.add(line)
            own[3] += 1
            stored.append(parse(line))
            own[4].append(stored[-1][0])
    summary = [(name, *own[:4], min(own[4], default=None), max(own[4], default=None)) for name, own in files.items()]
    return summary, stored, bad


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_line_meets_one_fate(spark, data_dir, folder):
    rows = pq.read_table(f"{data_dir}/{folder}/log_lines.parquet").to_pylist()
    summary, _, _ = plain_run([(r["file_name"], r["line_no"], r["line"]) for r in rows])
    found = log_run.logs_to_reports(spark, f"{data_dir}/{folder}")
    assert found.columns == ["file_name", "lines", "bad", "repeated", "stored", "first_view", "last_view"]
    assert_rows_match(found.collect(), summary)
    assert sum(r[3] for r in summary) > 0


def test_a_log_folder_becomes_a_lake_with_quarantine_and_reports(spark, data_dir, scratch):
    """Files are cut into splits, and a line is repeated within a file and in a later one."""
    rows = pq.read_table(f"{data_dir}/odd/log_lines.parquet").slice(0, 1200)["line"].to_pylist()
    folder, out = os.path.join(scratch, "logs"), os.path.join(scratch, "out")
    os.makedirs(folder)
    parts = {"a.log": rows[:500] + rows[:3], "b.log": rows[500:] + rows[100:200], "c.log": [""]}
    for name, texts in parts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("".join(f"{line}\n" for line in texts))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    try:
        found = log_run.run_logs_to_reports(spark, folder, out)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = [(name, i + 1, line) for name, texts in parts.items() for i, line in enumerate(texts)]
    summary, stored, bad = plain_run(lines)
    assert_rows_match([(os.path.basename(r[0]), *r[1:]) for r in found.collect()], summary)
    lake = read_lake(spark, f"{out}/lake")
    assert_rows_match(lake.drop("year", "month", "day").collect(), stored)
    assert all(r.year == r.timeCreate.year and r.day == r.timeCreate.day for r in lake.collect())
    quarantine = spark.read.parquet(f"{out}/quarantine").select("file_name", "line_no", "line", "reason").collect()
    assert_rows_match([(os.path.basename(r[0]), *r[1:]) for r in quarantine], bad)
    domains = [r.item for r in traffic_reports_long(lake).where("report = 'topDomainByGuid'").orderBy("rank").collect()]
    written = spark.read.option("header", True).option("sep", ";").option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(f"{out}/reports/topDomainByGuid")
    assert [r.domain for r in written.collect()] == domains
    assert glob.glob(f"{out}/reports/topLocationByGuid/*.csv") and glob.glob(f"{out}/reports/GGFBRate/*.csv")
    with pytest.raises(FileExistsError):
        log_run.run_logs_to_reports(spark, folder, out)
