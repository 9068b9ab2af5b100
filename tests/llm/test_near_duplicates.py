"""SimHash groups against a comparison of all pairs; fingerprints by MinHash against true likeness."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pvlake.llm import minhash, simhash
from tests.llm.texts import ODD, edited, prose, table


def plain_simhash(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes: list[int], most: int) -> list[int]:
    """Least index reachable from each code over links of at most ``most`` bits."""
    group = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= most and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_equal_comparison_of_all_pairs(spark):
    base = [prose(i, 150) for i in range(12)]
    copies = [edited(text, i, 0.01) for i, text in enumerate(base * 6)]
    texts = [*base, *copies, *ODD, *ODD]
    rows = simhash.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    codes = [plain_simhash(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == codes
    groups = plain_groups(codes, 2)
    assert [row.component_id for row in rows] == groups
    assert len(set(groups)) < len(texts) - 20


@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_join_dense_clusters_across_blocks(spark, monkeypatch, most):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = np.random.default_rng(most)
    codes = set(rng.integers(0, 2**63, 60).tolist())
    for centre in list(codes)[:4]:
        for _ in range(60):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            codes.add(centre ^ sum(1 << int(bit) for bit in flips))
    codes = sorted(codes)
    signed = [(c - 2**64 if c >= 2**63 else c,) for c in codes]
    links = simhash.near_links(spark.createDataFrame(signed, "code long"), most).collect()
    at = {c: i for i, c in enumerate(codes)}
    assert all((a % 2**64 ^ b % 2**64).bit_count() <= 64 for a, b in links)
    label = simhash.spanning_links(
        len(codes), np.array([at[a % 2**64] for a, _ in links]), np.array([at[b % 2**64] for _, b in links])
    )
    assert label.tolist() == plain_groups(codes, most)


def test_no_documents_and_no_ids(spark):
    assert simhash.near_duplicates(table(spark, [])).count() == 0
    unnamed = table(spark, ["same text here now", "same text here now"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert [row.component_id for row in simhash.near_duplicates(unnamed).collect()] == [None, None]


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_minhash_estimates_likeness(spark):
    base = [prose(i, n) for i, n in enumerate([6, 30, 100, 300, 1000] * 8)]
    pairs = [(text, edited(text, i, [0, 0.01, 0.03, 0.1][i % 4])) for i, text in enumerate(base)]
    frame = spark.createDataFrame(pairs, "a string, b string")
    marks = frame.select(minhash.fingerprint(F.col("a")).alias("a"), minhash.fingerprint(F.col("b")).alias("b"))
    found = [row[0] for row in marks.select(minhash.likeness(F.col("a"), F.col("b"))).collect()]
    true = [len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs]
    errors = np.abs(np.array(found) - true)
    assert errors.mean() < 0.03 and errors.max() < 0.2
    assert all(f == 1 for f, t in zip(found, true) if t == 1)


def test_minhash_of_odd_texts(spark):
    rows = table(spark, ODD).select("text", minhash.fingerprint(F.col("text")).alias("mark")).collect()
    marks = {row.text: row.mark for row in rows}
    assert all(len(mark) == minhash.BINS // minhash.PER_LONG and None not in mark for mark in marks.values())
    assert marks[None] == marks[""] != marks["one"]
