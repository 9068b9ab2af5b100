"""Token counts of a corpus for every context limit, from an exact histogram of lengths.

Documents are aggregated by their length in tokens. Sums over the lengths
from a limit upwards then answer, for every limit at once, how many
documents exceed it and how many tokens remain if each document is cut
there.
"""

from __future__ import annotations

import base64
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvlake.session import scratch_path

# How text is split before byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space so long that the expression would fail on them; they are encoded by themselves.
LONG_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
# Lengths per range; ranges are summed first.
RANGE = 1024

_encodings: dict[int, tiktoken.Encoding] = {}


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding for a rank file's content, built once in each Python process."""
    key = hash(ranks)
    if key not in _encodings:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
    return _encodings[key]


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """A text's length in tokens."""
    total = at = 0
    for run in LONG_RUN.finditer(text):
        # The expression leaves the last space of a run to what follows.
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[at : run.start()]))
        total += len(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    return total + len(encoding.encode_ordinary(text[at:]))


def token_count(ranks_file: str) -> callable:
    """A column function: a text's length in tokens; null and empty texts have 0.

    ``ranks_file`` is a byte-pair rank file (one base64 token and its rank a
    line). It is read here and sent to the tasks.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return pa.array([count_tokens(encoding, text.as_py() or "") for text in texts], pa.int64())

    return count


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals for every length that occurs in ``lengths`` (column ``n_tokens``), as a context limit.

    Returns, in one row for each length: n_tokens, documents of that length,
    documents_up_to it, share_up_to (the quantile at which it stands),
    tokens_up_to and tokens_cut: all tokens that remain if documents are cut
    to that length. Null lengths count as 0; an empty table gives no rows.
    """
    path = scratch_path(lengths.sparkSession, "lengths")  # used twice, and lengths can be dear to find
    (
        lengths.groupBy(F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
        .agg(F.count(F.lit(1)).alias("documents")).write.parquet(path)
    )
    counts = lengths.sparkSession.read.parquet(path).withColumns(
        {"range": F.floor(F.col("n_tokens") / RANGE), "tokens": F.col("n_tokens") * F.col("documents")}
    )
    above = lambda window: window.rowsBetween(1, Window.unboundedFollowing)
    ranges = counts.groupBy("range").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    after = above(Window.orderBy("range"))
    everything = Window.partitionBy()
    ranges = ranges.select(
        "range", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("later_d"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("later_t"),
        F.sum("d").over(everything).alias("all_d"), F.sum("t").over(everything).alias("all_t"),
    )
    within = above(Window.partitionBy("range").orderBy("n_tokens"))
    longer = F.col("later_d") + F.coalesce(F.sum("documents").over(within), F.lit(0))
    more = F.col("later_t") + F.coalesce(F.sum("tokens").over(within), F.lit(0))
    summed = counts.join(ranges, "range").withColumns({"longer": longer, "more": more})
    return summed.select(
        "n_tokens", "documents", (F.col("all_d") - F.col("longer")).alias("documents_up_to"),
        (1 - F.col("longer") / F.col("all_d")).alias("share_up_to"),
        (F.col("all_t") - F.col("more")).alias("tokens_up_to"),
        (F.col("all_t") - F.col("more") + F.col("longer") * F.col("n_tokens")).alias("tokens_cut"),
    )
