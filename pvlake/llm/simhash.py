"""SimHash near-duplicate groups, searched with a Gray-order hierarchical index.

Every document gets a 64-bit fingerprint; documents whose fingerprints
differ in few bits are linked, directly or through others. The index keeps
distinct fingerprints sorted by their rank in Gray order, so that
neighbours share leading bits. Runs of neighbours form nodes that store the
bits all members have in common; two nodes whose common bits differ too
often are skipped whole.

Two fingerprints at most d bits apart agree on at least one of d + 1
segments. The index therefore holds d + 1 rotations, each led by another
segment: linked fingerprints are neighbours in one of them, and only runs
with the same leading segment are compared. Each rotation is range-sorted over the
cluster and cut into blocks of bounded size, so no task gets a whole group
of near copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pvlake.operators.graph import connected_components
from pvlake.session import scratch_path

BITS = 64
SEED = 42
# Fingerprints per block, and per node within a block.
BLOCK = 1024
NODE = 32
# Shingles hashed at once.
PIECE = 50_000


def fingerprint(text: bytes, shingle: int) -> int:
    """The unsigned SimHash of a text: a bit is 1 if it is set in over half of the shingles' hashes."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = max(1, len(tokens) - shingle + 1)
    starts, ends = starts[:count].tolist(), ends[-count:].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, PIECE):
        spans = zip(starts[at : at + PIECE], ends[at : at + PIECE])
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes())


def fingerprints(shingle: int) -> callable:
    """A column function: the SimHash of a text over ``shingle``-word shingles, as a signed long.

    A-Z count as a-z; words are parted by ASCII white space; a shorter text
    is one shingle; null and empty texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def sketch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        marks = [fingerprint(t.as_py() or b"", shingle) for t in texts]
        return pa.array(np.array(marks, np.uint64).view(np.int64))

    return sketch


def gray_rank(code: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code ^ (code >> np.uint64(shift))
    return code


def _rotate(code: np.ndarray, by: int) -> np.ndarray:
    return code << np.uint64(by) | code >> np.uint64(BITS - by) if by else code


def _nodes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First members, shared-bit masks and shared bits of a sorted block's nodes."""
    at = np.arange(0, len(codes), NODE)
    shared = np.bitwise_and.reduceat(codes, at)
    mask = shared | ~np.bitwise_or.reduceat(codes, at)
    return at, mask, shared


def close_pairs(a: np.ndarray, b: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes into two Gray-sorted blocks of all codes at most ``most`` bits apart."""
    (at_a, mask_a, bits_a), (at_b, mask_b, bits_b) = _nodes(a), _nodes(b)
    apart = (bits_a[:, None] ^ bits_b) & mask_a[:, None] & mask_b
    left, right = [], []
    for i, j in zip(*np.nonzero(np.bitwise_count(apart) <= most)):
        part_a, part_b = a[at_a[i] : at_a[i] + NODE], b[at_b[j] : at_b[j] + NODE]
        x, y = np.nonzero(np.bitwise_count(part_a[:, None] ^ part_b) <= most)
        left.append(x + at_a[i])
        right.append(y + at_b[j])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def spanning_links(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For n items linked pairwise, the least item each one is connected to."""
    label = np.arange(n)
    while True:
        least = label.copy()
        np.minimum.at(least, x, label[y])
        np.minimum.at(least, y, label[x])
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _cut_blocks(most: int):
    """Link neighbours within blocks; pass on runs of one leading segment that a block's edge cuts."""

    def cut(batches):
        for batch in batches:
            turn, codes = np.asarray(batch.column(0)), np.asarray(batch.column(2)).view(np.uint64)
            edges = np.flatnonzero(np.diff(turn, prepend=-1))
            out = []
            for start, end in zip(edges, [*edges[1:], len(codes)]):
                by = int(turn[start])
                lead = np.uint64(BITS - BITS // (most + 1))
                for at in range(start, end, BLOCK):
                    block = _rotate(codes[at : min(at + BLOCK, end)], by)
                    x, y = close_pairs(block, block, most)
                    root = spanning_links(len(block), x, y)
                    own = _rotate(block, (BITS - by) % BITS).view(np.int64)
                    moved = np.flatnonzero(root != np.arange(len(block)))
                    out += [(None, None, [int(a), int(b)]) for a, b in zip(own[moved], own[root[moved]])]
                    heads = block >> lead
                    for head in {int(heads[0]), int(heads[-1])}:
                        out.append((by, head, own[heads == head].tolist()))
            turns, heads, members = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [pa.array(turns, pa.int32()), pa.array(heads, pa.int64()), pa.array(members, pa.list_(pa.int64()))],
                ["turn", "head", "codes"],
            )

    return cut


def _across_blocks(most: int):
    """Link the members of two blocks' runs; one link for each pair of connected parts."""

    def link(batches):
        for batch in batches:
            found = set()
            for turn, *sides in zip(*(column.to_pylist() for column in batch.columns)):
                a, b = (_rotate(np.array(side, np.int64).view(np.uint64), turn) for side in sides)
                x, y = close_pairs(a, b, most)
                root = spanning_links(len(a) + len(b), x, y + len(a))
                moved = np.flatnonzero(root != np.arange(len(root)))
                codes = _rotate(np.concatenate([a, b]), (BITS - turn) % BITS).view(np.int64)
                found.update(zip(codes[moved].tolist(), codes[root[moved]].tolist()))
            pairs = np.array(sorted(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pairs[:, 0], pairs[:, 1]], ["a", "b"])

    return link


def near_links(codes: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``code`` values at most ``most`` bits apart."""
    written = scratch_path(codes.sparkSession, "gray-index")
    turns = [i * (BITS // (most + 1)) for i in range(most + 1)]

    @F.arrow_udf("long")
    def order(turn: pa.Array, code: pa.Array) -> pa.Array:
        by, code = np.asarray(turn), np.asarray(code).view(np.uint64).copy()
        for t in turns:
            code[by == t] = gray_rank(_rotate(code[by == t], t))
        return pa.array((code ^ np.uint64(1 << 63)).view(np.int64))  # signed numbers in the order of unsigned ones

    rotated = codes.select(F.explode(F.array(*map(F.lit, turns))).alias("turn"), "code")
    ranked = rotated.select("turn", order("turn", "code").alias("rank"), "code")
    ranked = ranked.repartitionByRange("turn", "rank").sortWithinPartitions("turn", "rank")
    ranked.mapInArrow(_cut_blocks(most), "turn int, head long, codes array<long>").write.parquet(written)

    blocks = codes.sparkSession.read.parquet(written)
    inner = blocks.where("turn IS NULL").select(F.col("codes")[0].alias("a"), F.col("codes")[1].alias("b"))
    runs = blocks.where("turn IS NOT NULL")
    other = runs.select("turn", "head", F.col("codes").alias("others"))
    pairs = runs.join(other, ["turn", "head"]).where(F.col("codes")[0] < F.col("others")[0])
    outer = pairs.select("turn", "codes", "others").mapInArrow(_across_blocks(most), "a long, b long")
    return inner.unionByName(outer).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, most: int = 2) -> DataFrame:
    """Fingerprint and group of near-duplicate documents, for ``docs`` with doc_id and text.

    Returns doc_id, fingerprint (long) and component_id, the least doc_id
    among all documents reachable over links of at most ``most`` differing
    bits; one row for each input row. Rows without a doc_id link like others
    and take their group's id, which is null if no member has one. Other
    columns are not read.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "simhash")
    docs.select("doc_id", fingerprints(shingle)("text").alias("fingerprint")).write.parquet(path)
    marks = spark.read.parquet(path)
    codes = marks.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("least"))
    links = near_links(codes.select("code"), most)
    members = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("hub"))
    groups = connected_components(members.select("node"), members)
    grouped = codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "least", F.coalesce("component", "code").alias("group")
    )
    ids = grouped.groupBy("group").agg(F.min("least").alias("component_id"))
    named = grouped.join(ids, "group").select(F.col("code").alias("fingerprint"), "component_id")
    return marks.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(code: Column) -> Column:
    """A fingerprint as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))
