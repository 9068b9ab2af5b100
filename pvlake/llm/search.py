"""Ranked lexical search of documents for many queries at once.

Scores follow BM25 in whole numbers, so that every run and machine ranks
alike. Two passes read the documents. The first counts how many hold each
query term. In the second, every task goes through its documents in blocks:
it lists where the query terms occur and scores one query term after another,
the rarest first. A document gets an accumulator when a term first meets it,
until the terms that are left could not lift a new document past the k-th
best score so far. From then on only documents that have an accumulator are
looked up, and their scores become exact. Common words therefore cost little.

Terms are compared by 64-bit hashes. Queries are handled in blocks of bounded
size; their terms go to the tasks and the terms' counts to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvlake.llm import words
from pvlake.llm.decontaminate import Grams
from pvlake.operators.ranking import top_k_per_group

# Characters of queries handled at once, and documents and occurrences scored together.
BLOCK_CHARS = 20_000_000
BLOCK_DOCS = 20_000
BLOCK_PLACES = 4_000_000
# A term's share in a score: GAIN * tf / (SCALE * tf + SLOPE * m), where m grows with the
# document's length from FLAT to FLAT + LENGTH at the mean and beyond.
GAIN, SCALE, SLOPE = 1_000_000_000, 1000, 12
FLAT, LENGTH = 75, 25
# Stands for a null doc_id, which comes after all others.
NO_ID = 2**63 - 1
# Slices in which the tasks' results are merged first.
SLICES = 64

_ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms and each text's first: runs of ASCII letters, digits and other characters from 128 on."""
    data, offsets = words.column_bytes(texts)
    return words.hash_words(_ASCII_LOWER[data], offsets, words.PUNCTUATION)


@dataclass
class Query:
    """One item's terms as places in the sorted vocabulary, rarest first, with their weights."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Postings:
    """Where the vocabulary occurs in a block of documents: by term, documents and their impact."""

    first: np.ndarray
    docs: np.ndarray
    impact: np.ndarray
    peak: np.ndarray

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.first[term], self.first[term + 1])
        return self.docs[part], self.impact[part]


def _postings(term: np.ndarray, doc: np.ndarray, lengths: np.ndarray, vocabulary: int, n: int, total: int) -> Postings:
    key, tf = np.unique(term * len(lengths) + doc, return_counts=True)
    term, doc = key // max(1, len(lengths)), key % max(1, len(lengths))
    m = FLAT + LENGTH * lengths * n // max(1, total)
    impact = GAIN * tf // (SCALE * tf + SLOPE * m[doc])
    first = np.searchsorted(term, np.arange(vocabulary + 1))
    peak = np.zeros(vocabulary, np.int64)
    np.maximum.at(peak, term, impact)
    return Postings(first, doc, impact, peak)


def best_of(query: Query, postings: Postings, scores: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``k`` best, and their exact scores.

    ``least`` is a score that k documents elsewhere have reached. ``scores``
    is scratch space: zeros for all documents of the block, and left so.
    """
    own = postings.peak[query.terms] > 0
    terms, weights = query.terms[own], query.weights[own]
    rest = np.append(np.cumsum((weights * postings.peak[terms])[::-1])[::-1], 0)
    at, found = 0, [np.zeros(0, np.int64)]
    while at < len(terms) and rest[at] >= max(least, 1):
        docs, impact = postings.of(terms[at])
        scores[docs] += weights[at] * impact
        found.append(docs)
        at += 1
        if len(scores) >= k and scores.max() > rest[at]:
            least = max(least, int(np.partition(scores, -k)[-k]))
    docs = np.unique(np.concatenate(found))
    for term, weight in zip(terms[at:], weights[at:]):
        holders, impact = postings.of(term)
        place = np.minimum(np.searchsorted(holders, docs), len(holders) - 1)
        scores[docs] += np.where(holders[place] == docs, weight * impact[place], 0)
    reached = scores[docs]
    scores[docs] = 0
    keep = reached >= max(least, 1)
    return docs[keep], reached[keep]


def _blocks(batches: Iterator[pa.RecordBatch], wanted: Grams) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents in blocks: ids, lengths, and the terms found with their documents."""
    ids, lengths, found, docs, n_docs, n_places = [], [], [], [], 0, 0
    for batch in batches:
        at = 0
        for texts in words.in_pieces(batch.column(1)):
            hashes, firsts = terms(texts)
            place, term = wanted.find(hashes)
            ids.append(np.asarray(batch.column(0)[at : at + len(texts)].fill_null(NO_ID)))
            lengths.append(np.diff(firsts))
            found.append(term)
            docs.append(np.searchsorted(firsts, place, "right") - 1 + n_docs)
            at, n_docs, n_places = at + len(texts), n_docs + len(texts), n_places + len(term)
            if n_docs >= BLOCK_DOCS or n_places >= BLOCK_PLACES:
                yield tuple(map(np.concatenate, (ids, lengths, found, docs)))
                ids, lengths, found, docs, n_docs, n_places = [], [], [], [], 0, 0
    if n_docs:
        yield tuple(map(np.concatenate, (ids, lengths, found, docs)))


def _counts(docs: DataFrame, wanted: Grams) -> tuple[np.ndarray, int, int]:
    """Documents with each term, documents with any term at all, and all their terms."""
    size = len(wanted.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)
        for _, lengths, term, doc in _blocks(batches, wanted):
            held = np.unique(term * len(lengths) + doc) // len(lengths)
            counts[:size] += np.bincount(held, minlength=size)
            counts[size:] += np.count_nonzero(lengths), lengths.sum()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([used, counts[used]], ["term", "n"])

    rows = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    out = np.zeros(size + 2, np.int64)
    for term, n in rows.collect():
        out[term] = n
    return out[:size], int(out[size]), int(out[size + 1])


def _search_block(docs: DataFrame, ids: list, texts: pa.Array, k: int) -> DataFrame:
    hashes, firsts = terms(texts)
    wanted = Grams(np.unique(hashes))
    held, n, total = _counts(docs, wanted)
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
    queries = []
    for item_id, a, b in zip(ids, firsts, firsts[1:]):
        own, times = np.unique(np.searchsorted(wanted.hashes, hashes[a:b]), return_counts=True)
        order = np.argsort(held[own], kind="stable")
        queries.append(Query(item_id, own[order], (weight[own] * times)[order]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)
        for doc_ids, lengths, term, doc in _blocks(batches, wanted):
            postings = _postings(term, doc, lengths, len(wanted.hashes), n, total)
            scores = np.zeros(len(lengths), np.int64)
            for i, query in enumerate(queries):
                own_ids, own = best[i]
                found, reached = best_of(query, postings, scores, k, int(own[-1]) if len(own) == k else 0)
                own_ids, own = np.append(own_ids, doc_ids[found]), np.append(own, reached)
                order = np.lexsort((own_ids, -own))[:k]
                best[i] = own_ids[order], own[order]
        numbers = np.repeat(np.arange(len(queries)), [len(own) for _, own in best])
        items = pa.array([query.item_id for query in queries], pa.int64()).take(pa.array(numbers))
        parts = [np.concatenate([none, *column]) for column in zip(*best)] if queries else [none, none]
        yield pa.RecordBatch.from_arrays([pa.array(numbers), items, *map(pa.array, parts)], ["item", "item_id", "doc_id", "score"])

    found = docs.mapInArrow(search, "item long, item_id long, doc_id long, score long")
    order = [F.desc("score"), F.asc("doc_id")]
    sliced = found.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    merged = top_k_per_group(sliced, ["item", "slice"], order, k).drop("rank")
    return top_k_per_group(merged, ["item"], order, k).select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score"
    )


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns
    are not read. Documents that score 0 are left out. Equal scores rank by
    doc_id, null last; rows with equal ids are documents of their own. Null
    texts have no terms. Repeated item rows count once; items that share an id
    but not their text are each ranked under that id.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = None
    for block in range(blocks):
        rows = items.where(part == block).toArrow()
        ranked = _search_block(docs, rows["item_id"].to_pylist(), rows["text"].combine_chunks(), k)
        found = ranked if found is None else found.unionByName(ranked)
    return found
