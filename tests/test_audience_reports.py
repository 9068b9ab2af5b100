"""Reach plan, anomalies, session sources and interests against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from pvlake.jobs import reports as jobs
from pvlake.plans import anomalies, audience, interests, sessions
from tests.oracle import assert_matches_sql, assert_rows_match

FOLDERS = ["sf0.01", "odd"]


def views_of(data_dir, folder, *columns):
    table = pq.read_table(f"{data_dir}/{folder}/pageviews.parquet", columns=list(columns))
    return list(zip(*(table[c].to_pylist() for c in columns)))


def plain_reach(pairs, k):
    """The greedy choice, domain by domain, over sets of visitors."""
    seen = defaultdict(set)
    for guid, domain in pairs:
        if guid is not None and domain is not None:
            seen[domain].add(guid)
    everyone, reached, out = set().union(*seen.values()), set(), []
    while len(out) < k:
        best = min(seen, key=lambda d: (-len(seen[d] - reached), d.encode()), default=None)
        if best is None or not seen[best] - reached:
            break
        new = len(seen[best] - reached)
        reached |= seen[best]
        out.append((len(out) + 1, best, len(seen[best]), new, len(reached), 100 * len(reached) / len(everyone)))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_reach_plan_is_the_greedy_choice(spark, data_dir, folder):
    found = jobs.audience_reach_plan(spark, f"{data_dir}/{folder}")
    assert found.columns == ["step", "domain", "visitors", "new_visitors", "reached", "share"]
    assert_rows_match(found.collect(), plain_reach(views_of(data_dir, folder, "guid", "domain"), 10))


def test_reach_plan_breaks_ties_by_name_and_stops_early(spark):
    pairs = [(1, "b"), (2, "b"), (1, "a"), (2, "a"), (3, "é"), (3, "z"), (3, "z"), (None, "c"), (4, None)]
    df = spark.createDataFrame(pairs, "guid long, domain string")
    expected = [(1, "a", 2, 2, 2, 200 / 3), (2, "z", 1, 1, 3, 100.0)]
    assert_rows_match(audience.audience_reach_plan(df).collect(), expected)
    assert plain_reach(pairs, 10) == expected
    assert audience.audience_reach_plan(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_anomalies_match_sql(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.traffic_anomalies(spark, tables_dir), tables_dir, anomalies.TRAFFIC_ANOMALIES_SQL)


def test_anomalies_of_a_silent_domain_and_of_one_with_gaps(spark):
    day = lambda n: dt.datetime(2024, 3, n, 23, 59)
    rows = [("silent", day(1))] * 4 + [("gaps", day(n)) for n in (1, 3, 3, 9, 20)] + [(None, day(19)), (None, None)]
    found = anomalies.traffic_anomalies(spark.createDataFrame(rows, "domain string, timeCreate timestamp")).collect()
    counts, expected = Counter((d, t.date()) for d, t in rows if t), []
    for domain in ("silent", "gaps", None):
        for n in range(1, 21):
            date = dt.date(2024, 3, n)
            before = [counts[domain, date - dt.timedelta(i)] for i in range(1, 8)]
            if any(before):
                mean = sum(before) / 7
                spread = (sum((b - mean) ** 2 for b in before) / 7) ** 0.5
                expected.append((domain, date, counts[domain, date], mean, (counts[domain, date] - mean) / spread))
    assert_rows_match(found, expected)
    assert ("silent", dt.date(2024, 3, 8), 0) in [tuple(r)[:3] for r in found]


def test_equal_counts_have_no_score(spark):
    rows = [("a", dt.datetime(2024, 3, n)) for n in range(1, 9)]
    found = anomalies.traffic_anomalies(spark.createDataFrame(rows, "domain string, timeCreate timestamp"))
    assert found.where("view_date = '2024-03-08'").select("expected", "score").collect() == [(1.0, None)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_session_sources_match_sql(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.session_sources(spark, tables_dir), tables_dir, sessions.SESSION_SOURCES_SQL)


def test_a_session_can_come_from_several_sources(spark):
    """A crawler's session runs over many hours; only its first instant counts. Referers are made up."""
    t0 = dt.datetime(2024, 3, 1, 0, 50)
    at = lambda minutes: t0 + dt.timedelta(minutes=minutes)
    crawler = [(1, at(0), "x.example/?u=y.example"), (1, at(0), None)]
    crawler += [(1, at(20 * i), "z.example") for i in range(1, 40)]
    rows = crawler + [(2, at(0), "y.example"), (2, at(31), "z.example"), (2, at(31), ""), (3, at(0), ""), (None, at(0), "x.example")]
    views = spark.createDataFrame(rows, "guid long, timeCreate timestamp, referer string")
    sources = spark.createDataFrame(
        [("X", "x.example"), ("Y", "y.example"), ("Z", "z.example"), ("unused", "w.example"), ("empty", None)],
        "source string, pattern string",
    )
    found = sessions.session_sources(views, sources)
    assert found.columns == ["source", "sessions", "bounces", "views", "visitors"]
    assert_rows_match(found.collect(), [
        ("X", 1, 0, 41, 1), ("Y", 2, 1, 42, 2), ("Z", 1, 0, 2, 1), ("unused", 0, 0, 0, 0), ("empty", 0, 0, 0, 0), (None, 1, 1, 1, 1),
    ])


SPELLINGS = ["Thời sự", " thoi-su", "THOI-SU", "Thời sự", "thời \t sự "]


def test_all_spellings_of_a_category_are_one_interest(spark):
    assert {interests.interest_name(s) for s in SPELLINGS} == {"thoi-su"}
    assert [interests.interest_name(s) for s in ("Đời sống", "đời-sống", " - ", "", "한국", "A  b")] == [
        "doi-song", "doi-song", None, None, "한국", "a-b"]
    rows = [(1, s) for s in SPELLINGS] + [(1, "xe"), (2, "XE"), (2, "--"), (3, None), (None, "xe")]
    found = interests.visitor_interests(spark.createDataFrame(rows, "guid long, category string")).collect()
    share = 100 * 5 / 6
    assert_rows_match(found, [(1, "thoi-su", 5, share, share / (100 * 5 / 7)), (1, "xe", 1, 100 / 6, 100 / 6 / (100 * 2 / 7)),
                              (2, "xe", 1, 100.0, 3.5)])


@pytest.mark.parametrize("folder", FOLDERS)
def test_interests_match_a_plain_count(spark, data_dir, folder):
    slug = lambda s: re.sub(r"\s+", "-", s.strip())
    named = [(g, interests.interest_name(c)) for g, c in views_of(data_dir, folder, "guid", "category") if g is not None and c is not None]
    named = [(g, i) for g, i in named if i]
    assert all(slug(i) == i for _, i in named)
    views, own, totals = Counter(named), Counter(g for g, _ in named), Counter(i for _, i in named)
    expected = [(g, i, n, 100 * n / own[g], (100 * n / own[g]) / (100 * totals[i] / len(named))) for (g, i), n in views.items()]
    assert_rows_match(jobs.visitor_interests(spark, f"{data_dir}/{folder}").collect(), expected)
