"""Removal of long strings that occur more than once, with anchors and a difference cover.

A suffix array would put every repeated string next to its copies, but its
rows for all positions are many times the text. Here each string of full
length is known by its anchor, the shorter string in it with the least hash.
Equal strings have equal anchors at the same place, and neighbouring strings
share one, so a run of some dozens of strings needs a single row.

Runs with equal anchors are compared as a whole first: if all the text of a
run occurs again, so do its strings. Where runs of an anchor differ, one run
of each kind stays open. A difference cover samples positions in the open
runs such that any two equal strings have a sampled position at the same
distance from both their starts. Only strings near a sample that repeats are
compared themselves.

Texts are handled as UTF-8 bytes. Strings are equal if their 64-bit hashes are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.llm import words
from pvlake.session import scratch_path

# The cover: six positions of every 31, whose differences are all distances.
PERIOD = 31
COVER = np.isin(np.arange(PERIOD), [1, 5, 11, 24, 25, 27])
# A run: its anchor's and its whole text's hash, its document and the starts of its strings.
RUN = "name long, context long, key long, start int, end int"
STRING = "name long, key long, start int"
PLACE_BITS = np.uint64(words.PIECE * 2 - 1)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of each ``length``-byte string, by its start."""
    out = [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - length + 1, words.PIECE - length):
        codes = words.BYTE_CODES[data[at : at + words.PIECE]]
        codes *= words.UP[: len(codes)]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes)])
        count = min(words.PIECE - length, len(data) - length + 1 - at)
        out.append(((sums[length:] - sums[:-length])[:count]) * words.DOWN[:count])
    return words.mix(np.concatenate(out))


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the least of each ``width`` hashes in a row, the first of equal ones."""
    least = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & PLACE_BITS).astype(np.int64)


def _runs(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Name, context, start and end of each run of strings in at most a piece of text."""
    size = length * 2 // 5
    hashes = string_hashes(data, size)
    at = anchors(hashes, length - size + 1)
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    ends = np.append(starts[1:], len(at))
    names = hashes[at[starts]]
    # The strings of full length at both ends of a run hold all of its text.
    whole = string_hashes(data, length)
    contexts = words.mix(whole[starts] * words.UP[1] + whole[ends - 1] + (ends - starts).astype(np.uint64))
    # Text that repeats itself over and over has equal runs in a row: the first is kept, and the others as one.
    same = np.concatenate([[False], (names[1:] == names[:-1]) & (contexts[1:] == contexts[:-1])])
    first = np.flatnonzero(~(same & np.concatenate([[False], same[:-1]])))
    return [names[first], contexts[first], starts[first], np.append(starts[first[1:]], len(at))]


def _batch(schema: str, keys: list, found: list) -> pa.RecordBatch:
    """The columns found in each text, with the text's key before the places."""
    columns = [np.concatenate(column) for column in zip(*found)]
    columns = [pa.array(c.view(np.int64) if c.dtype == np.uint64 else c.astype(np.int32)) for c in columns]
    fields = [field.split()[0] for field in schema.split(", ")]
    keys = pa.array(np.repeat(np.asarray(keys, np.int64), [len(f[0]) for f in found]))
    columns.insert(fields.index("key"), keys)
    return pa.RecordBatch.from_arrays(columns, fields)


def _all_runs(length: int):
    """Rows for the runs of whole texts."""

    def rows(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                keys, found = [], []
                for key, text in zip(*batch.slice(at, 64).columns):
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    for begin in range(0, len(data) - length + 1, words.PIECE - length + 1):
                        *hashes, starts, ends = _runs(data[begin : begin + words.PIECE], length)
                        keys.append(key.as_py())
                        found.append([*hashes, starts + begin, ends + begin])
                if found:
                    yield _batch(RUN, keys, found)

    return rows


def _within(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    marks = np.zeros(size + 1, np.int64)
    np.add.at(marks, np.clip(starts, 0, size), 1)
    np.subtract.at(marks, np.clip(ends, 0, size), 1)
    return np.cumsum(marks)[:-1] > 0


def _strings(length: int, sampled: bool):
    """Rows for strings of the open runs: those at the cover's places, or whole ones near the samples listed."""

    def rows(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                keys, found = [], []
                for key, text, own, *near in zip(*(part[c] for c in ["key", "data", "open"] + ["near"] * (not sampled))):
                    if not own.is_valid:
                        continue
                    starts, ends = (np.asarray(own.values.field(i)) for i in range(2))
                    data = np.frombuffer(text.as_buffer(), np.uint8)
                    if sampled:
                        hashes = string_hashes(data, length - PERIOD + 1)
                        picked = _within(len(hashes), starts, ends + PERIOD - 1) & np.resize(COVER, len(hashes))
                    else:
                        hashes, samples = string_hashes(data, length), np.asarray(near[0].values)
                        picked = _within(len(hashes), starts, ends) & _within(len(hashes), samples - PERIOD + 1, samples + 1)
                    picked = np.flatnonzero(picked)
                    keys.append(key.as_py())
                    found.append([hashes[picked], picked])
                if found:
                    yield _batch(STRING, keys, found)

    return rows


def _compared(runs: DataFrame) -> DataFrame:
    """Runs whose text occurs more than once (``repeated``), and one of each kind where those of an anchor differ (``open``)."""
    named, alike = Window.partitionBy("name"), Window.partitionBy("name", "context")
    place = F.struct(F.col("end") - F.col("start"), "key", "start")
    return runs.select(
        "key", "start", "end",
        (F.count(F.lit(1)).over(alike) > 1).alias("repeated"),
        ((F.min("context").over(named) != F.max("context").over(named)) & (place == F.min(place).over(alike))).alias("open"),
    ).where("repeated OR open")


def _repeated(strings: DataFrame) -> DataFrame:
    """Key and start of the strings whose name occurs more than once."""
    often = F.count(F.lit(1)).over(Window.partitionBy("name")) > 1
    return strings.select("key", "start", often.alias("often")).where("often").drop("often")


def runs(covered: np.ndarray) -> np.ndarray:
    """Start and end of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]])))
    return edges.reshape(-1, 2)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    ``docs`` has doc_id and text; ``length`` is over PERIOD. Strings are
    judged on the input, in the same document as in others; overlaps count.
    Returns doc_id, data (the text's bytes), removed (runs of removed bytes:
    start and end) and kept (the remaining bytes), one row for each input
    row. Null texts are empty; other columns are not read.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", data.alias("data")).withColumn("key", F.xxhash64("doc_id", "data"))
    path = scratch_path(spark, "repeats")
    _compared(texts.select("key", "data").mapInArrow(_all_runs(length), RUN)).write.parquet(path)
    compared = spark.read.parquet(path)
    rest = compared.where("open").groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("open"))
    # Every join with the texts has the same columns of them, so that they are shuffled once for all.
    samples = _repeated(texts.join(rest, "key", "left").mapInArrow(_strings(length, sampled=True), STRING))
    near = rest.join(samples.groupBy("key").agg(F.collect_set("start").alias("near")), "key")
    strings = _repeated(texts.join(near, "key", "left").mapInArrow(_strings(length, sampled=False), STRING))
    found = compared.where("repeated").select("key", "start", "end").union(
        strings.select("key", "start", F.col("start") + 1)
    )
    found = found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("found"))

    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("struct<removed:array<struct<start:int,end:int>>,kept:binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, found):
            text = np.frombuffer(text.as_buffer(), np.uint8)
            gone = np.zeros(len(text), bool)
            if own.is_valid:
                gone = _within(len(text), np.asarray(own.values.field(0)), np.asarray(own.values.field(1)) + length - 1)
            spans = [{"start": int(a), "end": int(b)} for a, b in runs(gone)]
            out.append({"removed": spans, "kept": text[~gone].tobytes()})
        return pa.array(out, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    whole = texts.join(found, "key", "left")
    return whole.select("doc_id", "data", cut("data", "found").alias("cut")).select("doc_id", "data", "cut.*")
