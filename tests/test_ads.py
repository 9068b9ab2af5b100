"""Ad reports against SQL and a small table of odd cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pvlake.jobs import reports as jobs
from pvlake.operators.timelines import as_of, number_in_time
from pvlake.plans import ads
from tests.oracle import assert_matches_sql


CASES = [
    (jobs.ad_view_counts, ads.AD_VIEW_COUNTS_SQL), (jobs.ad_repeat_exposure, ads.AD_REPEAT_EXPOSURE_SQL),
    (jobs.ad_views_by_referrer, ads.AD_VIEWS_BY_REFERRER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_an_ad_counts_once_by_the_furthest_it_got(spark):
    rows = [(1, 5, 9, "scroll"), (1, 5, 9, "view"), (2, 5, 9, "scroll"), (2, 5, 9, "scroll"), (3, 5, 9, None),
            (4, 5, None, "unreached"), (4, 5, None, None)]
    events = spark.createDataFrame(rows, "adId long, siteId int, cId int, action string")
    got = {tuple(r) for r in ads.ad_view_counts(events).collect()}
    assert got == {(5, 9, 3, 1, 1, 0, 0.5), (5, None, 1, 0, 0, 1, None)}


def test_ads_take_the_referers_of_the_latest_page_view(spark):
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    views = [(7, 1, 1, at(1), "http://a.example/"), (7, 1, 1, at(5), "http://b.example/"), (7, 1, 1, at(5), None),
             (7, 1, 1, at(5), "http://a.example/x"), (7, 1, 1, at(5), "http://a.example/x"), (8, 1, 1, at(2), None),
             (None, 1, 1, at(1), "http://a.example/"), (9, None, 1, at(1), "http://a.example/"), (7, 1, 1, None, "http://a.example/")]
    reports = [(1, at(5), 7, 1, 1, "view"), (1, at(5), 7, 1, 1, "view"), (1, at(9), 7, 1, 1, "scroll"),  # both sources, repeated
               (2, at(4), 7, 1, 1, "scroll"), (2, at(4), 8, 1, 1, None),  # a, by one of two first reports
               (3, at(0), 7, 1, 1, "view"), (4, at(3), 8, 1, 1, "view"), (5, at(3), None, 1, 1, "scroll"),  # none of these has a source
               (6, None, 7, 1, 1, "view"), (7, at(3), 9, None, 1, None)]
    tables = (
        spark.createDataFrame(reports, "adId long, timeEvent timestamp, guid long, siteId int, cId int, action string"),
        spark.createDataFrame(views, "guid long, siteId int, cId int, timeCreate timestamp, referer string"),
        spark.createDataFrame([("A", "a.example"), ("B", "b.example"), ("C", "c.example")], "source string, pattern string"),
    )
    got = {tuple(r) for r in ads.ad_views_by_referrer(*tables).collect()}
    assert got == {("A", 2, 1, 1), ("B", 1, 1, 0), ("C", 0, 0, 0), (None, 5, 3, 1)}


def test_timelines_are_carried_across_buckets(spark):
    """A busy key and a sparse one, in buckets of seconds, against a walk over all rows."""
    rng, t0 = random.Random(3), dt.datetime(2024, 3, 1)
    at = lambda seconds: t0 + dt.timedelta(seconds=seconds)
    events = [(rng.choice("aab"), at(rng.randrange(300)), i) for i in range(200)] + [("c", at(5), 900)]
    moments = sorted({(rng.choice("aab"), at(rng.randrange(20, 300, 7))) for _ in range(40)} | {("d", at(1))})
    moments = [(key, when, None if i % 5 == 0 else f"v{i}") for i, (key, when) in enumerate(moments)]
    left = spark.createDataFrame(events, "k string, at timestamp, i long")
    right = spark.createDataFrame(moments, "k string, at timestamp, v string")
    found = {r.i: r.v for r in as_of(left, right, ["k"], "at", "v", bucket_seconds=10).collect()}
    latest = lambda k, t: max(((when, v) for key, when, v in moments if key == k and when <= t), key=lambda m: m[0], default=(None, None))[1]
    assert found == {i: latest(k, t) for k, t, i in events}
    repeated = as_of(left, right, ["k"], "at", "v", bucket_seconds=10, times=right.union(right))
    assert {r.i: r.v for r in repeated.collect()} == found
    placed = {r.i: r.n for r in number_in_time(left, ["k"], "at", ["i"], "n", bucket_seconds=10).collect()}
    assert placed == {i: sum((t2, i2) <= (t, i) for k2, t2, i2 in events if k2 == k) for k, t, i in events}
