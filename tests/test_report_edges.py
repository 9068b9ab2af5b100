"""Core reports and sinks on small hand-built inputs with odd rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest

from pvlake.plans import traffic, visitors
from pvlake.schema import PAGEVIEW_SCHEMA
from pvlake.sources.sinks import write_csv, write_parquet

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def views(spark, rows):
    """Page views with only the given columns set; every other column NULL."""
    full = []
    for r in rows:
        full.append(tuple(r.get(f.name) for f in PAGEVIEW_SCHEMA.fields))
    return spark.createDataFrame(full, PAGEVIEW_SCHEMA)


def test_top_domains_counts_views_not_visitors(spark):
    df = views(spark, [{"domain": "a", "guid": 1}] * 3 + [{"domain": "b", "guid": 2}, {"domain": "b", "guid": 3},
                                                         {"domain": "c"}])
    assert [tuple(r) for r in traffic.top_domains(df).collect()] == [("a", 3), ("b", 2), ("c", 0)]
    assert [tuple(r) for r in traffic.top_domains(df, distinct=True).collect()] == [("b", 2), ("a", 1), ("c", 0)]


def test_top_domains_ties_by_name_nulls_last(spark):
    df = views(spark, [{"domain": d, "guid": 1} for d in ["f", "e", None, "d", "c", "b", "a"]])
    assert [r["domain"] for r in traffic.top_domains(df).collect()] == ["a", "b", "c", "d", "e"]


def test_top_locations_keeps_only_above_one(spark):
    df = views(spark, [{"locId": v, "guid": 1} for v in [-1, 0, 1, 2, None]])
    assert [tuple(r) for r in traffic.top_locations(df).collect()] == [(2, 1)]


def test_referrer_share_loose_patterns(spark):
    # Referers made up for the test: look-alikes and case variants of search and social hosts.
    df = views(spark, [{"referer": r} for r in ["google-com", "facebook.com/?u=google.com", "GOOGLE.COM", None]])
    assert [tuple(r) for r in traffic.referrer_share(df).collect()] == [("Google", 50.0), ("Facebook", 25.0)]


def test_referrer_share_of_nothing_is_nan(spark):
    rows = traffic.referrer_share(views(spark, [])).collect()
    assert [r["source"] for r in rows] == ["Google", "Facebook"] and all(math.isnan(r["rate"]) for r in rows)


def test_favourite_domain_keeps_ties_and_null_domains(spark):
    df = views(spark, [{"guid": 1, "domain": d} for d in ["a", "a", "b", "b", "c"]]
               + [{"guid": 2, "domain": d} for d in [None, None, "a"]] + [{"domain": "a"}])
    expected = [(1, "a"), (1, "b"), (2, None)]
    for report in (visitors.favourite_domain, visitors.favourite_domain_sql):
        assert sorted(tuple(r) for r in report(df).collect()) == sorted(expected, key=str)


def test_shared_ips_null_groups(spark):
    df = views(spark, [{"ip": 10, "guid": 1}, {"ip": 10, "guid": 1}, {"ip": 10, "guid": 2}, {"ip": 11},
                       {"guid": 3}])
    assert [tuple(r) for r in visitors.shared_ips(df).collect()] == [(10, 2), (None, 1), (11, 0)]


def test_young_cookie_limits_and_flooring(spark):
    ages = [-60, 0, 0, 1800, 1_799_999, 1_800_000, None]
    rows = [{"timeCreate": T0, "cookieCreate": None if a is None else T0 - dt.timedelta(seconds=a), "guid": 7}
            for a in ages]
    rows.append({"timeCreate": dt.datetime(2024, 3, 1, 0, 0, 1, 100000),
                 "cookieCreate": dt.datetime(2024, 3, 1, 0, 0, 0, 900000)})
    df = views(spark, rows)
    got = sorted(r["duration"] for r in visitors.young_cookies(df).collect())
    assert got == [-60, 0, 0, 1, 1800, 1_799_999]
    short = sorted(r["duration"] for r in visitors.young_cookies(df, max_age_seconds=1800).collect())
    assert short == [-60, 0, 0, 1]


def test_csv_sink_quotes_and_header(spark, scratch):
    df = spark.createDataFrame([(None, 1), ("", 2), ("a;b", 3), ('q"r', 4)], "v string, n int").coalesce(1)
    out = os.path.join(scratch, "csv")
    write_csv(df, out)
    text = "".join(open(f).read() for f in glob.glob(f"{out}/*.csv"))
    assert text.splitlines() == ["v;n", ";1", '"";2', '"a;b";3', '"q\\"r";4']
    write_csv(spark.createDataFrame([], "v string, n int"), out)
    text = "".join(open(f).read() for f in glob.glob(f"{out}/*.csv"))
    assert text.splitlines() == ["v;n"]


def test_parquet_sink_refuses_existing_path(spark, scratch):
    out = os.path.join(scratch, "table")
    write_parquet(spark.range(3), out)
    with pytest.raises(Exception):
        write_parquet(spark.range(3), out)


def test_large_referrer_mapping_matches_smaller_ones(spark, data_dir):
    pageviews = spark.read.parquet(f"{data_dir}/odd/pageviews.parquet")
    # Made-up labels: the six real patterns plus host-name fragments.
    base = [tuple(r) for r in spark.read.parquet(f"{data_dir}/odd/referrer_sources.parquet").collect()]
    extra = [(f"fragment {i}", f"{i}\\.example|/{i}") for i in range(80)]
    mapping = spark.createDataFrame(base + extra, "source string, pattern string")
    big = {r["source"]: (r["views"], r["rate"]) for r in traffic.referrer_share_by_source(pageviews, mapping).collect()}
    small = {}
    for i in range(0, len(base + extra), 40):
        chunk = spark.createDataFrame((base + extra)[i:i + 40], "source string, pattern string")
        small.update({r["source"]: (r["views"], r["rate"])
                      for r in traffic.referrer_share_by_source(pageviews, chunk).collect()})
    assert big.keys() == small.keys() and len(big) == len(base) + len(extra)
    for k in big:
        assert big[k][0] == small[k][0] and math.isclose(big[k][1], small[k][1])
