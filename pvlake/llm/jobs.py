"""Reports of the text operators over a folder of tables.

Each job takes a session and the folder with the tables ``documents``
(doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text), and reads every row and whole texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm import decontaminate, line_runs, mixing, quality, repeats, search, secrets, simhash, token_counts
from pvlake.session import scratch_path
from pvlake.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that copy test items: doc_id, item_id, score, first_word, end_word."""
    docs = read_table(spark, tables_dir, "documents")
    found = decontaminate.leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without its 200-byte strings that occur elsewhere too.

    Returns doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes kept.
    """
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), length=200)
    size = lambda name: F.length(name).cast("long")
    return cut.select(
        "doc_id", size("data").alias("n_bytes"), (size("data") - size("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mixture takes from each document, counted in the mixed texts.

    Returns doc_id, size, source_size, target (words to take from the
    document's source) and taken, repeats counted.
    """
    docs = read_table(spark, tables_dir, "documents")
    path = scratch_path(spark, "mixture")
    docs.select("doc_id", "source", mixing.word_count("text").alias("size")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    targets = mixing.source_targets(sizes)
    texts = docs.select("doc_id", "source", "text", mixing.word_count("text").alias("size"))
    mixing.place(texts).write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    # A document with words is known by where it starts in its source.
    mixed = mixing.mix(placed, targets).select("key", "offset", mixing.word_count("text").alias("n_words"))
    taken = mixed.groupBy("key", "offset").agg(F.sum("n_words").alias("taken"))
    return placed.join(taken, ["key", "offset"], "left").join(targets, "key").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken"),
    )


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance weight and whether it is drawn: doc_id, log_weight, accepted."""
    docs = read_table(spark, tables_dir, "documents")
    weight, accepted = quality.resample(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", weight.alias("log_weight"), accepted.alias("accepted"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document.

    Returns doc_id, the number of assigned secrets, access keys and long hex
    strings, the SHA-256 of those three kinds' spans, and all spans, listed
    as kind:start:end.
    """
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(count, kinds),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("found")).alias("spans"),
    )


def token_lengths(spark: SparkSession, tables_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Documents and tokens of the corpus for every context limit.

    ``ranks_file`` is a byte-pair rank file, by default the one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    return token_counts.length_histogram(docs.select(token_counts.token_count(ranks_file)("text").alias("n_tokens")))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash in hex and the least doc_id of its group: doc_id, fingerprint, component_id."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, most=2)
    return groups.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def common_lines(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """What is left of each document without the lines it shares with at least two later or earlier ones.

    The table's files are taken in as ``batches`` arrivals. A common line stays
    in the document with the greatest id. Returns doc_id, n_lines, n_dropped
    and the SHA-256 of the lines kept.
    """
    docs = read_table(spark, tables_dir, "documents")
    runs = line_runs.LineRuns(spark, f"lines_{uuid.uuid4().hex}", documents=3, chars=20)
    arrival = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(batches))
    for batch in range(batches):
        runs.add(docs.where(arrival == batch), batch)
    kept = runs.drop_common(docs)
    runs.discard()
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each test item best: item_id, rank, doc_id, score."""
    return search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=20)
