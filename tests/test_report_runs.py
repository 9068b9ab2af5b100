"""Scheduled report runs: what they write and what they return."""

from __future__ import annotations

import glob
import os

import pytest

from pvlake.jobs import report_runs
from pvlake.plans import traffic, visitors
from pvlake.sources.lake import write_lake
from tests.oracle import assert_matches_sql, duck


def test_traffic_reports_long_form_and_csv(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    pageviews = spark.read.parquet(f"{tables_dir}/pageviews.parquet")
    out = os.path.join(scratch, "traffic")
    long = report_runs.write_traffic_reports(pageviews, out)
    rows = sorted((r["report"], r["rank"], r["item"], r["value"]) for r in long.collect())
    con = duck(tables_dir)
    domains = con.execute(traffic.TOP_DOMAINS_SQL).fetchall()
    shares = con.execute(traffic.REFERRER_SHARE_SQL).fetchall()
    assert [r[1:] for r in rows if r[0] == "topDomainByGuid"] == [
        (i + 1, d, float(n)) for i, (d, n) in enumerate(domains)]
    assert [r[1:] for r in rows if r[0] == "GGFBRate"] == [(i + 1, s, v) for i, (s, v) in enumerate(shares)]
    assert sorted(os.listdir(out)) == ["GGFBRate", "topDomainByGuid", "topLocationByGuid"]
    text = "".join(open(f).read() for f in glob.glob(f"{out}/topDomainByGuid/*.csv"))
    assert text.splitlines()[0] == "domain;NumberOfGuids"
    assert len(text.splitlines()) == 1 + len(domains)
    report_runs.write_traffic_reports(pageviews, out)  # overwrites earlier output


def test_visitor_reports_union_and_no_overwrite(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    out = os.path.join(scratch, "visitors")
    got = report_runs.run_visitor_reports(spark, f"{tables_dir}/pageviews.parquet", out)
    assert got.columns == ["report", "guid", "domain", "ip", "count", "duration"]
    assert_matches_sql(got.where("report = 'exe1'").select("guid", "domain"), tables_dir,
                       visitors.FAVOURITE_DOMAIN_SQL)
    assert_matches_sql(got.where("report = 'exe2'").select("ip", "count"), tables_dir, visitors.SHARED_IPS_SQL)
    assert_matches_sql(got.where("report = 'exe3'").select("guid", "duration"), tables_dir,
                       visitors.YOUNG_COOKIES_SQL)
    with pytest.raises(Exception):
        report_runs.run_visitor_reports(spark, f"{tables_dir}/pageviews.parquet", out)


def test_runs_over_a_lake_root(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/odd"
    pageviews = spark.read.parquet(f"{tables_dir}/pageviews.parquet")
    root = os.path.join(scratch, "lake")
    write_lake(pageviews, root)
    long = report_runs.run_traffic_reports(spark, root, os.path.join(scratch, "traffic"))
    direct = report_runs.traffic_reports_long(pageviews)
    assert sorted(map(tuple, long.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)
    out = os.path.join(scratch, "visitors-csv")
    report_runs.run_visitor_reports_csv(spark, root, out)
    assert sorted(os.listdir(out)) == ["exe1", "exe2", "exe3"]
    ips = spark.read.option("header", True).option("sep", ";").csv(f"{out}/exe2")
    assert ips.columns == ["ip", "count"]
    assert ips.count() == duck(tables_dir).execute("SELECT count(DISTINCT ip) + 1 FROM pageviews").fetchone()[0]


def test_day_upsert_filter_reaches_the_scan(spark, data_dir, scratch, capsys):
    import datetime as dt

    from pvlake.jobs.lake import _on_days

    pageviews = spark.read.parquet(f"{data_dir}/sf0.001/pageviews.parquet")
    capsys.readouterr()
    pageviews.where(_on_days(pageviews["timeCreate"], [dt.date(2024, 3, 5)])).explain("formatted")
    text = capsys.readouterr().out
    assert "GreaterThanOrEqual(timeCreate" in text and "LessThan(timeCreate" in text


def test_csv_reports_keep_domains_as_stored(spark, scratch):
    domains = [" a.example", "a.example", "a.example ", "\ta.example", None, 'b;"c".example']  # made-up spellings
    views = spark.createDataFrame([(d, 2, "", i, None) for i, d in enumerate(domains)],
                                  "domain string, locId int, referer string, guid long, ip long")
    views = views.selectExpr("*", "timestamp'2024-03-01' AS timeCreate", "timestamp'2024-03-01' AS cookieCreate")
    reader = spark.read.option("header", True).option("sep", ";").option("escape", "\\").option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    report_runs.write_csv(visitors.favourite_domain(views), f"{scratch}/exe1")
    assert {r.domain for r in reader.csv(f"{scratch}/exe1").collect()} == set(domains)
    long = report_runs.write_traffic_reports(views, f"{scratch}/traffic")
    assert [r.domain for r in reader.csv(f"{scratch}/traffic/topDomainByGuid").collect()] == [
        r.item for r in long.where("report = 'topDomainByGuid'").orderBy("rank").collect()]
