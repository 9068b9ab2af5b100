"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

Test items are handled in blocks of bounded size. For each block, one pass
over all documents counts the items' word pairs. A second pass aligns each
document with an item around the pairs they share; the alignment's score
tolerates changed, missing and added words.

No copy is lost before its alignment. Every edit costs a point and parts at
most one pair of matching words, so a copy that scores s shares s - 1 pairs
with its item or more. Leaving out an item's commonest pairs, as many as
still keep SHARED of those s - 1, spares most lookups; the other pairs are
its seeds. Edits also shift the copy by a bounded number of words, so only
documents with SHARED seeds that nearly agree on where the item starts are
aligned.

The pairs and seeds go to the tasks, and their counts to the driver. Both
are bounded by the block, not by the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.llm import words

# Words in an n-gram.
GRAM = 2
# Characters of test items handled at once, and places of seeds in items looked at together.
BLOCK_CHARS = 20_000_000
MOST_PLACES = 2_000_000
# Least alignment score, as a share of the score of a verbatim copy and in words.
LEAST_SCORE = 0.5
LEAST_WORDS = 4
# Seeds that a document must share with an item to be aligned; below LEAST_WORDS.
SHARED = 3

LEAKS = "array<struct<item_id:long,score:double,first_word:int,end_word:int>>"


def _normal_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-case words without punctuation, and each text's first word."""
    return words.hash_words(*words.column_bytes(pc.utf8_lower(texts)), words.PUNCTUATION)


@dataclass
class Grams:
    """A sorted set of n-gram hashes with a quick test that rules most others out."""

    hashes: np.ndarray
    seen: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes & np.uint64(len(self.seen) - 1)] = True

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` that hold a member, and which member."""
        at = np.flatnonzero(self.seen[grams & np.uint64(len(self.seen) - 1)])
        if not len(self.hashes):
            return at[:0], at[:0]
        which = np.minimum(np.searchsorted(self.hashes, grams[at]), len(self.hashes) - 1)
        same = self.hashes[which] == grams[at]
        return at[same], which[same]


def _grams_of(hashes: np.ndarray, firsts: np.ndarray, wanted: Grams) -> tuple[np.ndarray, np.ndarray]:
    at, which = wanted.find(words.ngrams(hashes, GRAM))
    whole = words.whole_ngrams(firsts, GRAM)[at]
    return at[whole], which[whole]


def _occurrences(docs: DataFrame, grams: np.ndarray) -> np.ndarray:
    """How often each of the sorted n-gram hashes occurs in the documents."""
    wanted = Grams(grams)

    def count(batches):
        counts = np.zeros(len(grams), np.int64)
        for texts in (part for batch in batches for part in words.in_pieces(batch.column(0))):
            hashes, firsts = _normal_words(texts)
            counts += np.bincount(_grams_of(hashes, firsts, wanted)[1], minlength=len(grams))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([used, counts[used]], ["gram", "times"])

    rows = docs.select("text").mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times"))
    found = rows.toPandas().to_numpy(np.int64)
    out = np.zeros(len(grams), np.int64)
    out[found[:, 0]] = found[:, 1]
    return out


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Smith-Waterman: the best local alignment's score and where in ``text`` it ends.

    A matching word scores 1; a changed, missing or added one costs 1.
    """
    steps = np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        met = np.zeros_like(row)
        met[1:] = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(met, 0) + steps) - steps, 0)
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def least_score(length: int) -> int:
    """The least score of a copy of an item of so many words."""
    return max(LEAST_WORDS, int(np.ceil(LEAST_SCORE * length)))


@dataclass
class Seeds:
    """The places of seeds in items, sorted by seed, and how far edits can shift each item's copies."""

    grams: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    shift: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.grams, kind="stable")
        self.item, self.offset = self.item[order], self.offset[order]
        hashes, self.places = np.unique(self.grams[order], return_counts=True)
        self.grams = Grams(hashes)
        # Places of a seed follow by item, so those in a range of items are found by this key.
        self.by_item = np.repeat(np.arange(len(hashes)), self.places) * (len(self.shift) + 1) + self.item

    def starts(self, at: np.ndarray, doc: np.ndarray, seed: np.ndarray, items: range) -> Iterator[tuple[np.ndarray, ...]]:
        """Document, item and where it would start, for seeds found at ``at``, if SHARED of them nearly agree.

        Given in slices of ``items`` that bound the places looked at together.
        """
        first, last = (np.searchsorted(self.by_item, seed * (len(self.shift) + 1) + i) for i in (items.start, items.stop))
        places = last - first
        if len(items) > 1 and places.sum() > MOST_PLACES:
            half = len(items) // 2
            yield from self.starts(at, doc, seed, items[:half])
            yield from self.starts(at, doc, seed, items[half:])
            return
        row = np.repeat(np.arange(len(at)), places)
        place = np.arange(len(row)) + np.repeat(first - np.cumsum(places) + places, places)
        doc, item, start = doc[row], self.item[place], at[row] - self.offset[place]
        order = np.lexsort((start, item, doc))
        doc, item, start = doc[order], item[order], start[order]
        a, b = slice(None, 1 - SHARED), slice(SHARED - 1, None)
        near = (doc[a] == doc[b]) & (item[a] == item[b]) & (start[b] - start[a] <= self.shift[item[a]])
        keep = np.zeros(len(start), bool)
        for i in range(SHARED):
            keep[np.flatnonzero(near) + i] = True
        yield doc[keep], item[keep], start[keep]


def _leaks_of(text: np.ndarray, near: dict[int, list[int]], items: list) -> list[dict]:
    """Items that a text copies, given where each one's seeds put its start."""
    out = []
    for number, starts in near.items():
        item_id, item = items[number]
        slack, best = len(item) // 2 + 1, (0, 0, 0)
        starts = sorted(set(starts))
        while starts:
            upto = 1
            while upto < len(starts) and starts[upto] - starts[upto - 1] <= len(item):
                upto += 1
            low = max(0, starts[0] - slack)
            part = text[low : starts[upto - 1] + len(item) + slack]
            starts = starts[upto:]
            score, end = align(item, part)
            if score > best[0] and score >= least_score(len(item)):
                length = align(item[::-1], part[:end][::-1])[1]
                best = (score, low + end - length, low + end)
        if best[0]:
            share = best[0] / len(item)
            out.append({"item_id": item_id, "score": share, "first_word": best[1], "end_word": best[2]})
    return sorted(out, key=lambda leak: (leak["item_id"] is None, leak["item_id"]))


def _finder(docs: DataFrame, ids: list, texts: pa.Array) -> callable:
    """A column function that finds copies of one block of items in a text."""
    hashes, firsts = _normal_words(texts)
    items = [(i, hashes[a:b]) for i, a, b in zip(ids, firsts, firsts[1:]) if b - a >= LEAST_WORDS]
    own = [words.ngrams(item, GRAM) for _, item in items]
    none = np.zeros(0, np.int64)
    grams = np.unique(np.concatenate([none.view(np.uint64), *own]))
    times = _occurrences(docs, grams)
    shift = np.array([len(item) - least_score(len(item)) for _, item in items], np.int64)
    rarest = [
        np.argsort(times[np.searchsorted(grams, mine)], kind="stable")[: spare + SHARED]
        for mine, spare in zip(own, shift)
    ]
    seeds = Seeds(
        np.concatenate([none.view(np.uint64), *(mine[offsets] for mine, offsets in zip(own, rarest))]),
        np.repeat(np.arange(len(items)), [len(offsets) for offsets in rarest]), np.concatenate([none, *rarest]), shift,
    )

    def leaks_in(texts: pa.Array) -> list[list[dict]]:
        hashes, firsts = _normal_words(texts)
        at, seed = _grams_of(hashes, firsts, seeds.grams)
        if len(texts) > 1 and seeds.places[seed].sum() > MOST_PLACES:
            half = len(texts) // 2
            return leaks_in(texts[:half]) + leaks_in(texts[half:])
        doc = np.searchsorted(firsts, at, "right") - 1
        near = defaultdict(lambda: defaultdict(list))
        for found in seeds.starts(at - firsts[doc], doc, seed, range(len(items))):
            for i, number, start in zip(*(part.tolist() for part in found)):
                near[i][number].append(start)
        return [
            _leaks_of(hashes[firsts[i] : firsts[i + 1]], near[i], items) if i in near else []
            for i in range(len(texts))
        ]

    @F.arrow_udf(LEAKS)
    def find(texts: pa.Array) -> pa.Array:
        rows = [row for part in words.in_pieces(texts) for row in leaks_in(part)]
        leak = [("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int32()), ("end_word", pa.int32())]
        return pa.array(rows, pa.list_(pa.struct(leak)))

    return find


def leaks(docs: DataFrame, benchmark: DataFrame) -> Column:
    """The test items that each text of ``docs`` copies, whole or edited, as a column of ``docs``.

    ``benchmark`` has item_id and text. A leak names the item, the score (1
    for a verbatim copy) and the words of the document it covers, counted
    without punctuation. Items of fewer than LEAST_WORDS words are too short
    to recognise and, like null texts, never match; of repeated copies in one
    document the best is given.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = items.where(part == block).toArrow()
        find = _finder(docs, rows["item_id"].to_pylist(), rows["text"].combine_chunks())
        found.append(find("text"))
    return F.concat(*found)
