"""Sessions and audience reports against SQL, plus sessions cut across time buckets."""

from __future__ import annotations

import datetime as dt

import pytest

from pvlake.jobs import reports as jobs
from pvlake.operators.sessions import sessionize
from pvlake.plans import audience, sessions
from tests.oracle import assert_matches_sql

CASES = [
    (jobs.visitor_sessions, sessions.VISITOR_SESSIONS_SQL),
    (jobs.session_stats_by_domain, sessions.SESSION_STATS_BY_DOMAIN_SQL),
    (jobs.landing_pages, sessions.LANDING_PAGES_SQL),
    (jobs.rolling_active_visitors, audience.ROLLING_ACTIVE_VISITORS_SQL),
    (jobs.new_vs_returning_daily, audience.NEW_VS_RETURNING_DAILY_SQL),
    (jobs.cookie_cohort_retention, audience.COOKIE_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables_dir = f"{data_dir}/{folder}"
    assert_matches_sql(job(spark, tables_dir), tables_dir, sql)


def test_sessions_cross_bucket_edges(spark):
    t0 = dt.datetime(2024, 3, 1, 0, 40)
    minutes = [0, 30, 60, 90, 120.5, 150.5, 300, 300, 331]  # gaps of exactly 30 min continue
    rows = [(1, t0 + dt.timedelta(minutes=m), f"d{i % 2}", "/") for i, m in enumerate(minutes)]
    rows.append((2, t0, None, "/a"))
    rows.append((2, t0, "z", "/b"))
    df = spark.createDataFrame(rows, "guid long, timeCreate timestamp, domain string, path string")
    got = sorted(
        (r["guid"], r["session_start"], r["session_end"], r["views"], r["domains"], r["entry"]["domain"])
        for r in sessionize(df, bucket_seconds=600, distinct_columns=("domain",)).collect()
    )

    def at(m):
        return t0 + dt.timedelta(minutes=m)

    assert got == [
        (1, at(0), at(90), 4, 2, "d0"),
        (1, at(120.5), at(150.5), 2, 2, "d0"),
        (1, at(300), at(300), 2, 2, "d0"),
        (1, at(331), at(331), 1, 1, "d0"),
        (2, at(0), at(0), 2, 1, "z"),
    ]
