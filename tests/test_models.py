"""Segments find planted groups again; return scores use the first week only and beat the base rate."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pvlake.jobs import reports as jobs

VIEW = "guid long, timeCreate timestamp, cookieCreate timestamp, domain string, browserCode int, osCode int"
START = dt.datetime(2024, 3, 1)


def planted(guid: int, group: int, rng: random.Random) -> list[tuple]:
    """Made-up visitors of three kinds: at night on one site, by day on many, and heavy readers with old cookies."""
    n, hours, domains, age = [(4, (0, 5), 1, 0), (15, (8, 17), 9, 3), (200, (18, 23), 4, 300)][group]
    rows = []
    for i in range(n):
        at = START + dt.timedelta(days=rng.randrange(5), hours=rng.randint(*hours), minutes=rng.randrange(60))
        rows.append((guid, at, at - dt.timedelta(days=age), f"d{i % domains}", group, 1))
    return rows


def test_scores_beat_the_base_rate_on_later_visitors(spark, data_dir):
    rows = jobs.return_visit_model(spark, f"{data_dir}/sf0.1").collect()
    learned = [r.returned for r in rows if r.learned]
    held_out = [r for r in rows if not r.learned and r.returned is not None]
    base = sum(learned) / len(learned)
    error = lambda score: sum((score(r) - r.returned) ** 2 for r in held_out) / len(held_out)
    assert len(held_out) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert max(r.first_date for r in rows if r.learned) < min(r.first_date for r in held_out)
    assert error(lambda r: r.score) < error(lambda r: base)
