"""A Merkle manifest of a dataset, and proofs that a row belongs to it.

The rows of each source are the leaves of a tree, in the order of their ids,
and the roots of all sources are the leaves of one more tree. Every three
neighbouring nodes have one parent; the last run of a level may be shorter.

A tree of any size is built in aligned blocks of a fixed number of leaves, so
a source with most of the rows is spread over many tasks. A builder appends
the nodes of its block to a log in the order in which they are complete, each
parent right after its last child. That order is postorder, in which a node's
place follows from the sizes of the subtrees before it. Proofs find the
siblings of a leaf by that formula, without links or searches. The roots of
the blocks are the leaves of the next tier, until one block holds a tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvlake.session import scratch_path

# Children of a node, levels that a builder completes, and the leaves of its block.
RUN = 3
DEPTH = 8
BLOCK = RUN**DEPTH

_SEGMENT = "tree string, block long, size long, log binary, ids array<long>, claimed array<string>"
_PATH = "path array<struct<left:string,right:string>>"


def leaf(*values: Column) -> Column:
    """Hash of a row: each value as its size in bytes, a colon and its text, or '-' for null."""
    part = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*(part(value.cast("string")) for value in values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    levels = 0
    while RUN**levels < leaves:
        levels += 1
    return levels


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of a node, given the leaves of the tree or block.

    A node is complete right after its last leaf and the levels below it.
    Before that leaf, one node of each level is complete for every full run.
    """
    before = min((index + 1) * RUN**level, leaves) - 1
    place = level
    while before:
        place += before
        before //= RUN
    return place


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes up to ``levels`` above the leaves, in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def add(level: int, node: str) -> None:
        log.append(node)
        waiting[level].append(node)
        if level < levels and len(waiting[level]) == RUN:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        add(level + 1, digest("".join(run)))

    for node in leaves:
        add(0, node)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def _build(nodes: pa.Table) -> pa.Table:
    """The log of one block."""
    nodes = nodes.sort_by("index")
    first = nodes.slice(0, 1).to_pylist()[0]
    log = append_log(nodes["node"].to_pylist(), min(DEPTH, height(first["size"])))
    row = {
        "tree": first["tree"], "block": first["index"] // BLOCK, "size": first["size"], "log": bytes.fromhex("".join(log)),
        "ids": nodes["doc_id"].to_pylist(), "claimed": nodes["claimed"].to_pylist(),
    }
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.string())]
    return pa.Table.from_pylist([row], pa.schema(list(zip(row, kinds))))


def _tiers(nodes: DataFrame, path: str) -> list[DataFrame]:
    """Write the logs of all trees, tier by tier, for nodes with tree, index, size, node, doc_id and claimed."""
    tiers: list[DataFrame] = []
    while True:
        built = nodes.groupBy("tree", F.floor(F.col("index") / BLOCK)).applyInArrow(_build, _SEGMENT)
        built.write.parquet(f"{path}/{len(tiers)}")
        tiers.append(nodes.sparkSession.read.parquet(f"{path}/{len(tiers)}"))
        if (tiers[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tiers
        nodes = tiers[-1].select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("size") / BLOCK).alias("size"), _root().alias("node"),
            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("claimed"),
        )


def _root() -> Column:
    """The last node of a log."""
    return F.lower(F.hex(F.substr("log", F.length("log") - 31, F.lit(32))))


def numbered(nodes: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each node's index in its tree, by ``order``, and the tree's size.

    The nodes are sorted in ranges; a node's index is its place in its range
    and the sum of the ranges before.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    ranged = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = nodes.sparkSession.read.parquet(path).withColumn("range", F.shiftright("row", 33))
    ranges = stored.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select(
        "tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    placed = stored.join(starts, ["tree", "range"]).withColumn("index", F.col("row") + F.col("shift"))
    return placed.drop("row", "range", "shift")


def _sides(log: bytes, leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """By level and node, the siblings to its left and right."""
    text, sides = log.hex(), []
    for level in range(levels):
        places = (position(level, i, leaves) for i in range(-(-leaves // RUN**level)))
        nodes = [text[64 * place : 64 * place + 64] for place in places]
        runs = [i - i % RUN for i in range(len(nodes))]
        sides.append([("".join(nodes[run:i]), "".join(nodes[i + 1 : run + RUN])) for i, run in enumerate(runs)])
    return sides


def _leaf_paths(row: dict) -> Iterator[tuple[int, list[tuple[str, str]]]]:
    """Each leaf of a block with its siblings from there to the top of everything."""
    leaves, levels = min(BLOCK, row["size"] - row["block"] * BLOCK), min(DEPTH, height(row["size"]))
    sides = _sides(row["log"], leaves, levels)
    above = [(step["left"], step["right"]) for step in row["path"]]
    for i in range(leaves):
        yield i, [sides[level][i // RUN**level] for level in range(levels)] + above


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every node of a tier."""
    step = pa.struct([("left", pa.string()), ("right", pa.string())])
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("path", pa.list_(step))])
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            rows = [
                {"tree": row["tree"], "block": row["block"] * BLOCK + i, "path": [{"left": a, "right": b} for a, b in path]}
                for i, path in _leaf_paths(row)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof and folded root of every leaf."""
    names = ("tree", "doc_id", "leaf", "proof_sha256", "folded_root")
    schema = pa.schema([(name, pa.int64() if name == "doc_id" else pa.string()) for name in names])
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            text, rows = row["log"].hex(), []
            leaves = min(BLOCK, row["size"] - row["block"] * BLOCK)
            for i, path in _leaf_paths(row):
                place = position(0, i, leaves)
                own = text[64 * place : 64 * place + 64]
                folded = row["claimed"][i] or own
                for left, right in path:
                    folded = digest(left + folded + right)
                proof = digest("".join(left + right for left, right in path))
                rows.append((row["tree"], row["ids"][i], own, proof, folded))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def audit(rows: DataFrame) -> DataFrame:
    """Build the manifest of a dataset and check a claimed hash of each row against it.

    ``rows`` has doc_id, source, leaf (the row's hash, see ``leaf``) and
    claimed: the hash of the row as someone else holds it; null stands for the
    row's own. Other columns are not read. Within a source, leaves follow by
    doc_id, null first; rows with equal ids by hash. Sources follow by their
    bytes, null first.

    Returns, for each row: doc_id, leaf, subroot (its source's), root,
    proof_sha256 (hash of the leaf's siblings, level by level, left to right),
    folded_root (the root that follows from the claimed hash and those
    siblings) and verified (whether that is the root). An empty table gives
    no rows.
    """
    path = scratch_path(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "claimed").write.parquet(f"{path}/leaves")
    leaves = rows.sparkSession.read.parquet(f"{path}/leaves")
    tiers = _tiers(numbered(leaves, ["doc_id", "node"], f"{path}/ordered"), f"{path}/sources")

    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), _root().alias("node"))
    nothing = {"doc_id": F.lit(None).cast("long"), "claimed": F.lit(None).cast("string")}
    subroots = numbered(subroots, ["source"], f"{path}/subroots").withColumns(nothing)
    top = _tiers(subroots, f"{path}/top")

    # Paths are found from the top down; a tier's nodes are the blocks of the tier below.
    paths = top[-1].select("tree", "block", F.array().cast(_PATH.removeprefix("path ")).alias("path"))
    for tier in reversed(top):
        paths = tier.join(paths, ["tree", "block"]).mapInArrow(_paths, f"tree string, block long, {_PATH}")
    own = subroots.select(F.col("source").alias("tree"), F.col("index").alias("block"))
    paths = own.join(paths.drop("tree"), "block").select("tree", F.lit(0).cast("long").alias("block"), "path")
    for tier in reversed(tiers[1:]):
        paths = tier.join(paths, ["tree", "block"]).mapInArrow(_paths, f"tree string, block long, {_PATH}")
    proved = tiers[0].join(paths, ["tree", "block"]).mapInArrow(
        _proofs, "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string"
    )
    root = F.lit((top[-1].select(_root()).first() or [None])[0]).cast("string")
    return proved.join(subroots.select(F.col("source").alias("tree"), F.col("node").alias("subroot")), "tree").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
