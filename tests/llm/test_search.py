"""Ranked search against scores worked out in plain Python for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pvlake.llm import search
from tests.llm.texts import ODD, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return TERM.findall(lower)


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    own = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    n, total = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    held = Counter(term for _, c in own for term in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in own:
            m = 75 + 25 * c.total() * n // max(1, total)
            score = 0
            for term in plain_terms(text):
                if tf := c[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort()
        out += [(item_id, rank + 1, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scores[:k])]
    return sorted(out, key=str)


def common_and_rare(n: int, seed: int) -> list[str]:
    """Made-up texts in which a few words are everywhere."""
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.7))}"
    return [rng.choice(" .,-_").join(word().title() if rng.random() < 0.2 else word() for _ in range(rng.randint(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("block", [20_000, 25])
def test_ranks_as_if_every_document_were_scored(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_DOCS", block)
    texts = common_and_rare(400, 1) + ["same words here"] * 30 + ODD + ["É é É", "w1 " * 40000]
    items = list(enumerate(common_and_rare(25, 2) + ["same words", "", None, "é É", "unknownword", "w1 w1 w1 w2"]))
    found = search.search(table(spark, texts).repartition(3), spark.createDataFrame(items, "item_id long, text string"), 20)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(list(enumerate(texts)), items, 20)


def test_few_accumulators_are_made_for_common_words():
    """A query of one rare and one common word scores only the documents with the rare one."""
    import numpy as np

    lengths = np.full(1000, 10)
    term = np.concatenate([np.zeros(30, np.int64), np.ones(1000, np.int64)])
    doc = np.concatenate([np.arange(30), np.arange(1000)])
    postings = search._postings(term, doc, lengths, 2, 1000, 10000)
    query = search.Query(1, np.array([0, 1]), np.array([3000, 1]))
    docs, scores = search.best_of(query, postings, np.zeros(1000, np.int64), 20, 0)
    assert docs.tolist() == list(range(30)) and len(set(scores.tolist())) == 1


def test_repeated_items_and_missing_ids(spark):
    docs = [(None, "one two"), (3, "one two"), (3, "one two"), (4, None), (5, "other")]
    items = [(None, "one"), (None, "one"), (2, "two one")]
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), 2)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items[1:], 2)


def test_empty_tables(spark):
    docs, none = table(spark, ["one two"]), table(spark, [])
    items = docs.selectExpr("doc_id AS item_id", "text")
    assert search.search(none, items).count() == 0
    assert search.search(docs, items.where("item_id < 0")).count() == 0
