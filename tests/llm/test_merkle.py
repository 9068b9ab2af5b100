"""The manifest against trees built level by level in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pvlake.llm import merkle
from tests.llm.texts import ODD, table


def plain_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([merkle.digest("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)])
    return levels


def plain_path(levels: list[list[str]], i: int) -> list[tuple[str, str]]:
    path = []
    for nodes in levels[:-1]:
        run = i - i % 3
        path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        i //= 3
    return path


def plain_audit(rows: list[tuple]) -> list[tuple]:
    """For rows of doc_id, source, leaf and claimed hash."""
    sources = defaultdict(list)
    for doc_id, source, leaf, claimed in rows:
        sources["" if source is None else f"={source}"].append((doc_id is not None, doc_id, leaf, claimed))
    names = sorted(sources, key=str.encode)
    trees = [sorted(sources[name], key=lambda r: (r[0], r[1] or 0, r[2])) for name in names]
    levels = [plain_levels([r[2] for r in tree]) for tree in trees]
    top = plain_levels([tree[-1][0] for tree in levels])
    out = []
    for s, tree in enumerate(trees):
        for i, (_, doc_id, leaf, claimed) in enumerate(tree):
            path = plain_path(levels[s], i) + plain_path(top, s)
            folded = claimed or leaf
            for left, right in path:
                folded = merkle.digest(left + folded + right)
            proof = merkle.digest("".join(left + right for left, right in path))
            out.append((doc_id, leaf, levels[s][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 26, 27, 28, 100])
def test_positions_follow_from_sizes(n):
    leaves = [str(i) for i in range(n)]
    levels = plain_levels(leaves)
    log = merkle.append_log(leaves, merkle.height(n))
    found = {merkle.position(level, i, n): node for level, nodes in enumerate(levels) for i, node in enumerate(nodes)}
    assert [found[i] for i in range(len(log))] == log and len(found) == sum(map(len, levels))


def test_proofs_equal_those_of_plain_trees(spark):
    """One source needs several tiers of blocks, others one leaf or none."""
    made = lambda i: merkle.digest(f"row {i}")
    sources = ["big"] * 15000 + ["b", "a", "Z", "é", None, None, ""] + [f"s{i}" for i in range(40)]
    rows = [((i * 7919) % 15401, s, made(i), made(-i) if i % 5 == 0 else None) for i, s in enumerate(sources)]
    rows += [(5, "big", made(5), None)] * 3 + [(None, "big", made(1), None), (None, "a", made(2), made(2))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string")
    docs = docs.withColumns({"tree": F.lit(1), "block": F.lit("x"), "path": F.lit(None)})
    found = merkle.audit(docs.repartition(7)).collect()
    assert sorted(map(tuple, found), key=str) == plain_audit(rows)


def test_leaf_tells_nulls_and_sizes_apart(spark):
    docs = table(spark, ODD)
    rows = docs.select("doc_id", "text", merkle.leaf(F.col("doc_id"), F.col("source"), F.col("text")).alias("leaf"), "source").collect()
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [r.leaf for r in rows] == [merkle.digest(part(r.doc_id) + part(r.source) + part(r.text)) for r in rows]


def test_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, source string, leaf string, claimed string")
    assert merkle.audit(rows).count() == 0
