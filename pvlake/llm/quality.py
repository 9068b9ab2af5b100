"""Quality classifier by importance resampling.

Two generative models of hashed word and word-pair counts are compared: one
of target text (documents labelled good) and one of the raw text (every
document). A document's importance weight is the ratio of its probability
under the two, per word, at a common text length, so that long texts do not
outweigh short ones. A few neutral words are added to each text, so that one
unfamiliar word does not decide on a short one. Gumbel top-k then samples documents without replacement
in proportion to their weights; the rest are rejected.

Nulls, empty texts: no words, so a log weight of 0. Equal rows share one
noise value and are kept or rejected together. Without both good and bad
labels nothing can be told apart and every document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvlake.llm import words
from pvlake.session import scratch_path

# Buckets that words and word pairs are hashed into, for each of the two.
BUCKETS = 1 << 16
# Labelled documents used at most: half for the target model, half to set the sample size.
MAX_LABELLED = 40_000
# Text length, in words, at which documents' weights are compared.
COMMON_LENGTH = 200
# Words, as likely in target as in raw text, that every text is taken to have besides its own.
NEUTRAL_WORDS = 10


@dataclass(frozen=True)
class Model:
    """Log ratio of target to raw probability for each bucket: words first, then word pairs."""

    log_ratio: np.ndarray


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, buckets of all word pairs, and each text's first word."""
    data, offsets = words.column_bytes(texts)
    hashes, firsts = words.hash_words(data, offsets, words.SPACES)
    last = np.uint64(BUCKETS - 1)
    return hashes & last, (words.ngrams(hashes, 2) & last) + np.uint64(BUCKETS), firsts


def _text_pieces(batches):
    """Texts and their flags, a bounded slice at a time."""
    for batch in batches:
        at = 0
        for texts in words.in_pieces(batch.column(0)):
            yield texts, batch.column(1).slice(at, len(texts))
            at += len(texts)


def _bucket_counts(batches):
    """Count a task's buckets over all texts and over the target's."""
    counts = np.zeros((2, 2 * BUCKETS), np.int64)
    for texts, target in _text_pieces(batches):
        single, pair, firsts = _buckets(texts)
        target = np.repeat(np.asarray(target.fill_null(False)), np.diff(firsts))
        whole = words.whole_ngrams(firsts, 2)
        for found, keep in ((single, np.ones(len(single), bool)), (pair, whole)):
            counts[0] += np.bincount(found[keep], minlength=2 * BUCKETS)
            counts[1] += np.bincount(found[keep & target[: len(found)]], minlength=2 * BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([used, counts[0][used], counts[1][used]], ["bucket", "raw", "target"])


def fit(docs: DataFrame, is_target: Column) -> Model:
    """Count buckets over every text of ``docs`` and over those where ``is_target`` holds."""
    counted = docs.select("text", is_target).mapInArrow(_bucket_counts, "bucket long, raw long, target long")
    rows = counted.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toPandas().to_numpy()  # 2 * BUCKETS at most
    raw, target = np.zeros((2, 2, BUCKETS))
    raw.flat[rows[:, 0]], target.flat[rows[:, 0]] = rows[:, 1], rows[:, 2]
    log_ratio = np.zeros((2, BUCKETS))
    for r, t, out in zip(raw, target, log_ratio):
        if t.sum():
            share = (r + 0.5) / (r + 0.5).sum()
            # The target model is smoothed towards the raw one, as by one word in each bucket.
            out[:] = np.log((t + share * BUCKETS) / (t.sum() + BUCKETS) / share)
    return Model(log_ratio.ravel())


def log_weight(model: Model) -> callable:
    """A column function: the log importance weight of a text."""
    table = model.log_ratio

    def weights(texts: pa.Array) -> np.ndarray:
        single, pair, firsts = _buckets(texts)
        total = np.zeros(len(texts))
        for found, ends in ((single, firsts[1:]), (pair, np.maximum(firsts[1:] - 1, firsts[:-1]))):
            sums = np.concatenate([[0.0], np.cumsum(table[found])])
            total += sums[np.minimum(ends, len(found))] - sums[np.minimum(firsts[:-1], len(found))]
        return total * COMMON_LENGTH / (np.diff(firsts) + NEUTRAL_WORDS)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([weights(part) for part in words.in_pieces(texts)]))

    return weigh


def gumbel(*cols: Column) -> Column:
    """Standard Gumbel noise fixed by the values of ``cols``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*cols), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, bins: int = 4096, fetch: int = 10_000) -> float | None:
    """The k-th largest number of a one-column table; None if it has fewer rows.

    Narrows the range that holds it by counting rows in equal bins, until
    few enough rows are left to sort.
    """
    x = F.col(values.columns[0])
    while True:
        low, high, n = values.agg(F.min(x), F.max(x), F.count(x)).first()
        if k < 1 or n < k:
            return None
        if low == high or n <= fetch:
            return low if low == high else values.orderBy(x.desc()).limit(k).agg(F.min(x)).first()[0]
        slot = F.least(F.floor((x - low) / (high - low) * bins), F.lit(bins - 1))
        for at, rows in sorted(values.groupBy(slot).count().collect(), reverse=True):
            if k <= rows:
                break
            k -= rows
        values = values.where(slot == at)


def _best_cut(scores: np.ndarray, good: np.ndarray) -> float:
    """The score that best parts good from bad: most good ones at or above it, most bad ones below."""
    order = np.argsort(-scores, kind="stable")
    gain = np.cumsum(np.where(good[order], 1 / good.sum(), -1 / (~good).sum()))
    return float(scores[order][np.argmax(gain)])


def resample(docs: DataFrame, labels: DataFrame) -> tuple[Column, Column]:
    """Each document's log weight, and whether it is drawn, as columns of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality (1 good, 0 bad). A sample of at most
    MAX_LABELLED labelled documents is used: those of one half that are good
    make the target model; the other half sets how many documents to draw,
    namely as many as score above the weight that best parts good from bad.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy(F.col("doc_id").alias("_id")).agg((F.min("quality") > 0).alias("_good"))
        .orderBy(F.xxhash64("_id"), "_id").limit(MAX_LABELLED)
        .withColumn("_fit", F.xxhash64("_id", F.lit("half")) % 2 == 0)
    )
    texts = docs.select("doc_id", "text")
    labelled = texts.join(F.broadcast(sample), texts["doc_id"] == F.col("_id"), "left")
    weight = log_weight(fit(labelled, F.col("_good") & F.col("_fit")))("text")
    key = weight + gumbel(F.col("doc_id"), F.col("text"))

    path = scratch_path(docs.sparkSession, "importance")
    docs.select("doc_id", weight.alias("log_weight"), key.alias("key")).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    check = scored.join(F.broadcast(sample.where("NOT _fit")), F.col("doc_id") == F.col("_id"))
    check = check.groupBy("_id").agg(F.min("log_weight"), F.first("_good")).toPandas().to_numpy()
    good = check[:, 2].astype(bool)
    if good.all() or not good.any():
        return weight, F.lit(True)
    cut = _best_cut(check[:, 1].astype(float), good)
    draws = scored.where(F.col("log_weight") >= cut).count()
    return weight, key >= kth_largest(scored.select("key"), draws)
