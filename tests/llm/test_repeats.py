"""Removal of repeated strings against a plain count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from pvlake.llm import repeats
from tests.llm.texts import ODD, prose, table


def plain_removal(texts: list[bytes], length: int) -> list[tuple[int, bytes]]:
    """Maximal removed runs and remaining bytes of each text."""
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int(np.count_nonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1))
        out.append((spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def test_cover_meets_every_distance():
    at = np.flatnonzero(repeats.COVER)
    assert len(np.unique((at[:, None] - at) % repeats.PERIOD)) == repeats.PERIOD


def test_removes_what_a_plain_count_finds(spark):
    rng = random.Random(3)
    shared = [prose(100 + i, 80) for i in range(4)]
    texts = []
    for i in range(40):
        parts = [prose(i, rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(shared)
            start, size = rng.randint(0, 150), rng.choice([150, 199, 200, 201, 320, 333])
            parts += [source[start : start + size], prose(rng.random(), 10)]
        texts.append("".join(parts))
    texts += ["é" * 150, "ab" * 120, prose(7, 60), prose(7, 60), *ODD]
    rows = repeats.remove_repeats(table(spark, texts), 200).orderBy("doc_id").collect()
    expected = plain_removal([(t or "").encode() for t in texts], 200)
    assert [(len(row.removed), bytes(row.kept)) for row in rows] == expected
    assert sum(spans for spans, _ in expected) > 20


def test_one_row_stands_for_dozens_of_strings():
    text = np.frombuffer(prose(5, 4000).encode(), np.uint8)
    names, _, starts, ends = repeats._runs(text, 200)
    assert starts[0] == 0 and ends[-1] == len(text) - 199 and (starts[1:] == ends[:-1]).all()
    assert len(names) < len(text) / 40
    again = np.frombuffer(b"over and over " * 1000, np.uint8)
    assert len(repeats._runs(again, 200)[0]) < 10


def test_no_documents(spark):
    assert repeats.remove_repeats(table(spark, [])).count() == 0
