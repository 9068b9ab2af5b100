"""Mixing sources to target weights.

The texts of each source are packed end to end into blocks of a fixed number
of words. Each source fills as many output slots as its target asks for.
Every slot draws its output shard, which makes the source counts of a shard
multinomial while the totals stay exact. A slot finds its block through a
pseudorandom permutation of the source's block numbers, so each pass over a
source takes every block once, and slots and blocks are joined by number. The
last slot of a source is cut to the words that are still due.

Everything follows from hashes of the data and a seed, so reruns and
recomputed tasks agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvlake.llm import words

# Words per block, and blocks per output shard.
BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
# Parts into which each source is split to place its documents one after another: so many that a
# source of 100 TB leaves a part about 100 MB.
PARTS = 1 << 20
# Rounds of the permutation; each swaps about half of all pairs.
ROUNDS = 40
# Weights of the sources in order, repeating; share of all words to take; most passes over a source.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_PASSES = 2


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words in a text, parted by ASCII white space; 0 for null."""
    return pa.array(words.count_words(texts))


def _key(source: Column) -> Column:
    """A source as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(docs: DataFrame) -> DataFrame:
    """The number of words to take from each source, for ``docs`` with source and size.

    Sources in code-point order, null last, weigh WEIGHTS in turn. Together
    they get TOTAL_SHARE of all words. A target stops at MOST_PASSES times
    the source's size, and what exceeds that is shared among the others by
    weight. Returns key, source_size, target and blocks; one row per source.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", weight.alias("weight"))
    # A source is full when words per weight reach its limit per weight, so fill them in that order.
    limit = MOST_PASSES * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    full = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = F.sum("source_size").over(Window.partitionBy())
    level = weighed.select("*", ((TOTAL_SHARE * everything - full) / F.sum("weight").over(rest)).alias("level"))
    # The first source that stays below its limit sets the words per weight for all after it.
    final = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(Window.partitionBy())
    return level.select(
        _key(F.col("source")).alias("key"), "source_size",
        F.least(limit.cast("double"), F.coalesce(final * F.col("weight"), limit.cast("double"))).alias("target"),
        F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks"),
    )


def place(docs: DataFrame) -> DataFrame:
    """Add ``key`` and ``offset``: each document's source and first word among the source's words.

    Documents of a source follow each other in the order of a hash. Sums
    over parts come first, so a source with most of the rows is spread over
    many tasks.
    """
    keyed = docs.withColumns({
        "key": _key(F.col("source")), "part": F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(PARTS)),
    })
    before = lambda window: F.coalesce(
        F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    parts = keyed.groupBy("key", "part").agg(F.sum("size").alias("size"))
    starts = parts.select("key", "part", before(Window.partitionBy("key").orderBy("part")).alias("start"))
    inner = Window.partitionBy("key", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    return (
        keyed.withColumn("offset", before(inner)).join(starts, ["key", "part"])
        .withColumn("offset", F.col("offset") + F.col("start")).drop("part", "start")
    )


def permute(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Send each index below ``size`` to another, one to one for each seed.

    In every round an index and its mirror image about a random centre
    swap places or stay, by a hash that both share.
    """
    index, size, seed = (x.astype(np.uint64) for x in (index, size, seed))
    for turn in range(ROUNDS):
        own = words.mix(seed + np.uint64(turn))
        other = (own % size + size - index) % size
        swap = words.mix(own ^ words.mix(np.maximum(index, other))) & np.uint64(1)
        index = np.where(swap == 1, other, index)
    return index.astype(np.int64)


@F.arrow_udf(T.LongType())
def _permuted(index: pa.Array, size: pa.Array, seed: pa.Array) -> pa.Array:
    return pa.array(permute(np.asarray(index), np.asarray(size), np.asarray(seed).view(np.uint64)))


def draw(targets: DataFrame, seed: int) -> DataFrame:
    """Output slots (shard, slot, key, block, due) for the sources of ``source_targets``.

    ``due`` is the number of words that a slot takes from its block at most.
    The last block of a source, which may be short, ends every pass, so that
    the slots of an unfinished pass are all full but the last.
    """
    words_due = F.round("target").cast("long")
    passes = F.coalesce(F.floor(F.try_divide(words_due, F.col("source_size"))), F.lit(0))
    rest = words_due - passes * F.col("source_size")
    slots = passes * F.col("blocks") + F.ceil(rest / BLOCK_WORDS)
    shards = F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS)
    sources = targets.withColumns({"passes": passes, "rest": rest, "slots": slots}).withColumn("shards", shards)
    runs = sources.where("slots > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SHARD_BLOCKS))).alias("run")
    )
    first = F.col("run") * SHARD_BLOCKS
    last = F.least(first + SHARD_BLOCKS, F.col("slots")) - 1
    one = runs.repartition("key", "run").select("*", F.explode(F.sequence(first, last)).alias("n"))
    turn = F.floor(F.col("n") / F.col("blocks"))
    index = F.col("n") % F.col("blocks")
    permuted = _permuted(index, F.greatest(F.col("blocks") - 1, F.lit(1)), F.xxhash64(F.lit(seed), "key", turn))
    return one.select(
        F.pmod(F.xxhash64(F.lit(seed), "key", "n", F.lit("shard")), "shards").alias("shard"),
        F.xxhash64(F.lit(seed), "key", "n", F.lit("slot")).alias("slot"),
        "key", F.when(index == F.col("blocks") - 1, index).otherwise(permuted).alias("block"),
        F.when(turn < F.col("passes"), BLOCK_WORDS).otherwise(
            F.least(F.lit(BLOCK_WORDS), F.col("rest") - BLOCK_WORDS * index)
        ).cast("int").alias("due"),
    )


@F.arrow_udf(T.ArrayType(T.StringType()))
def _cut(texts: pa.Array, offsets: pa.Array) -> pa.Array:
    """Cut texts where a new block starts; the parts joined give the text again."""
    out = []
    for text, offset in zip(texts.cast(pa.binary()), offsets.to_pylist()):
        data = np.frombuffer(text.as_py() or b"", np.uint8)
        inside = ~words.SPACES[data]
        inside[1:] &= words.SPACES[data[:-1]]
        cuts = np.flatnonzero(inside)[-offset % BLOCK_WORDS or BLOCK_WORDS :: BLOCK_WORDS]
        out.append([part.tobytes().decode() for part in np.split(data, cuts)])
    return pa.array(out, pa.list_(pa.string()))


def pack(placed: DataFrame) -> DataFrame:
    """Split placed documents into the blocks of their source.

    Returns one row for each document and block it reaches into: the columns
    of ``placed`` with ``block`` and ``n_words`` added; ``text``, if there is
    one, is cut to the part in the block. Documents without words have no
    place in a block.
    """
    end = F.col("offset") + F.col("size")
    first, last = F.floor(F.col("offset") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)
    parts = _cut("text", "offset") if "text" in placed.columns else F.array_repeat(F.lit(""), (last - first + 1).cast("int"))
    kept = [c for c in placed.columns if c != "text"]
    split = placed.where("size > 0").select(*kept, F.posexplode(parts).alias("_part", "text"))
    block = F.floor(F.col("offset") / BLOCK_WORDS) + F.col("_part")
    inside = F.least(end, (block + 1) * BLOCK_WORDS) - F.greatest(F.col("offset"), block * BLOCK_WORDS)
    return split.select("*", block.alias("block"), inside.alias("n_words")).drop("_part")


def mix(placed: DataFrame, targets: DataFrame, seed: int = 1) -> DataFrame:
    """The mixture: every part of a document that the slots take, once for each time it is taken.

    ``placed`` comes from ``place`` and ``targets`` from ``source_targets``.
    Ordered by shard, slot and offset, the rows are the training text. A
    block is taken at most MOST_PASSES times, so no document exceeds that, and
    a source's words add up to its target, rounded.
    """
    # The slots grow with the text, but Spark guesses them to be as few as the sources and would broadcast them.
    taken = pack(placed).join(draw(targets, seed).hint("merge"), ["key", "block"])
    before = F.greatest(F.col("offset") - F.col("block") * BLOCK_WORDS, F.lit(0))
    left = F.least(F.col("n_words"), F.col("due") - before)
    taken = taken.withColumn("_left", left).where("_left > 0")
    head = F.regexp_substr("text", F.concat(F.lit(r"^(?:[ \t-\r]*[^ \t-\r]+){"), F.col("_left"), F.lit("}")))
    whole = F.col("_left") == F.col("n_words")
    text = {"text": F.when(whole, F.col("text")).otherwise(head)} if "text" in placed.columns else {}
    return taken.withColumns({**text, "n_words": F.col("_left")}).drop("_left", "due")
