"""Graph reports against plain-Python computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from pvlake.jobs import reports as jobs
from pvlake.plans import graphs
from tests.oracle import assert_matches_sql, assert_rows_match, duck

REFERRAL_EDGES_SQL = r"""
WITH r AS (
  SELECT regexp_replace(regexp_replace(lower(lower(regexp_extract(referer, '^(?s:.*?)://([^/?#]*)', 1))),
                        '^\s+|\s+$', '', 'g'), '\.$', '') AS src,
         regexp_replace(regexp_replace(lower(domain), '^\s+|\s+$', '', 'g'), '\.$', '') AS dst
  FROM pageviews
  WHERE domain IS NOT NULL AND domain <> '' AND contains(referer, '://')
    AND regexp_extract(referer, '^(?s:.*?)://([^/?#]*)', 1) <> ''
)
SELECT src, dst, CAST(count(*) AS DOUBLE) AS weight FROM r
WHERE src <> '' AND dst <> '' AND src <> dst GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    rows = duck(tables_dir).execute("SELECT DISTINCT guid, ip FROM pageviews WHERE guid IS NOT NULL").fetchall()
    parent = {g: g for g, _ in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ip = defaultdict(set)
    for g, ip in rows:
        if ip is not None:
            by_ip[ip].add(g)
    for members in by_ip.values():
        if len(members) <= 20:
            first, *rest = sorted(members)
            for g in rest:
                a, b = find(first), find(g)
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for g in parent:
        groups[find(g)].append(g)
    expected = [(g, min(m), len(m)) for m in groups.values() for g in m]
    got = jobs.visitor_identity_groups(spark, tables_dir)
    assert_rows_match([tuple(r) for r in got.collect()], expected)


def test_referral_edges_match_sql(spark, data_dir):
    tables_dir = f"{data_dir}/odd"
    edges = graphs.referral_edges(spark.read.parquet(f"{tables_dir}/pageviews.parquet"))
    assert_matches_sql(edges, tables_dir, REFERRAL_EDGES_SQL)


def test_pagerank_matches_power_iteration(spark, data_dir):
    tables_dir = f"{data_dir}/sf0.01"
    edges = duck(tables_dir).execute(REFERRAL_EDGES_SQL).fetchall()
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[index[s], index[d]] += x
    out = w.sum(axis=1)
    sink = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = 0.15 / n + 0.85 * (r @ p + r[sink].sum() / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row["node"]: row["rank"] for row in jobs.domain_referral_rank(spark, tables_dir).collect()}
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[k] - r[index[k]]) for k in names) < 1e-10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_domain_overlap_matches_sql(spark, data_dir, folder):
    tables_dir = f"{data_dir}/{folder}"
    assert_matches_sql(jobs.domain_overlap(spark, tables_dir), tables_dir, graphs.DOMAIN_OVERLAP_SQL)


def test_overlap_of_a_visitor_with_many_domains(spark, monkeypatch):
    monkeypatch.setattr(graphs, "SLOT_DOMAINS", 7)
    rows = [(1, f"d{i:03}") for i in range(60)] + [(2, "d001"), (2, "d002"), (3, "d002"), (3, None), (None, "d001")]
    got = graphs.domain_overlap(spark.createDataFrame(rows, "guid long, domain string")).collect()
    assert len(got) == 60 * 59 // 2
    shared = {(r["domain_a"], r["domain_b"]): (r["shared"], r["visitors_a"], r["visitors_b"]) for r in got}
    assert len(shared) == len(got)
    assert shared.pop(("d001", "d002")) == (2, 2, 3)
    assert {s for s, _, _ in shared.values()} == {1}
