"""Approximate reports against exact answers, within their stated error."""

from __future__ import annotations

import math

import pytest

from pvlake.jobs import reports as jobs
from pvlake.plans import approx, breakdowns, visitors
from tests.oracle import duck


def _key(v):
    return (v is None, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_shared_ips_within_error(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    exact = dict(duck(tables_dir).execute(visitors.SHARED_IPS_SQL).fetchall())
    got = dict((r["ip"], r["count"]) for r in jobs.approx_shared_ips(spark, tables_dir).collect())
    assert got.keys() == exact.keys()
    for ip, n in exact.items():
        assert abs(got[ip] - n) <= max(1, 0.05 * n), (ip, got[ip], n)


def test_approx_domain_daily_visitors_within_error(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    exact = {(r[0], r[1]): (r[2], r[4]) for r in duck(tables_dir).execute(breakdowns.DOMAIN_DAILY_TRAFFIC_SQL).fetchall()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_domain_daily_visitors(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    for k, (views, visitors_) in exact.items():
        assert got[k][0] == views
        assert abs(got[k][1] - visitors_) <= max(1, 0.05 * visitors_)


def test_daily_sketches_merge_across_days(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    pageviews = spark.read.parquet(f"{tables_dir}/pageviews.parquet")
    merged = approx.merge_visitor_sketches(approx.domain_daily_sketches(pageviews), ["domain"])
    exact = dict(duck(tables_dir).execute(
        "SELECT domain, count(DISTINCT guid) FROM pageviews WHERE timeCreate IS NOT NULL GROUP BY 1").fetchall())
    for r in merged.collect():
        assert abs(r["visitors"] - exact[r["domain"]]) <= max(1, 0.05 * exact[r["domain"]])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cookie_age_quantiles_within_rank_error(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    rows = duck(tables_dir).execute(
        "SELECT domain, epoch_us(timeCreate) // 1000000 - epoch_us(cookieCreate) // 1000000 FROM pageviews "
        "WHERE timeCreate IS NOT NULL AND cookieCreate IS NOT NULL").fetchall()
    ages: dict = {}
    for d, a in rows:
        ages.setdefault(d, []).append(a)
    got = {r["domain"]: r for r in jobs.approx_cookie_age_quantiles(spark, tables_dir).collect()}
    assert got.keys() == ages.keys()
    for d, values in ages.items():
        values.sort()
        n = len(values)
        assert got[d]["views"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[d][name]
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (d, name, v, lo, hi, target)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    con = duck(tables_dir)
    total = con.execute("SELECT count(*) FROM pageviews").fetchone()[0]
    exact = dict(con.execute("SELECT domain, count(*) FROM pageviews GROUP BY 1").fetchall())
    got = dict((r["domain"], r["views"]) for r in jobs.approx_top_domains(spark, tables_dir).collect())
    for d, n in exact.items():
        if n >= 0.011 * total:
            assert d in got
        if n < 0.009 * total:
            assert d not in got
    for d, v in got.items():
        assert abs(v - exact[d]) <= 0.001 * total
