"""From raw documents to a training mixture, in five stages.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage
before it kept, and returns a DataFrame. All but the last return the columns
of ``docs``. ``run`` writes every stage's result as a table and reads it
again, so that a later failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm import decontaminate, mixing, quality, secrets, simhash
from pvlake.session import scratch_path
from pvlake.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    _, accepted = quality.resample(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(accepted)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the least doc_id.

    Rows without a doc_id are known by their text's hash and come after the
    others; of rows equal in doc_id and text one stays.
    """
    unnamed = F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    known = F.coalesce("doc_id", unnamed)
    groups = simhash.near_duplicates(docs.select(known.alias("doc_id"), "text"), shingle=3, most=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    marked = docs.withColumns({"_known": known, "_text": F.xxhash64("text")})
    return marked.join(first, F.col("_known") == F.col("_first"), "left_semi").dropDuplicates(
        ["_known", "_text"]
    ).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that copy a test item."""
    found = decontaminate.leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    text = secrets.redact(F.col("text"), secrets.secret_spans(F.col("text")))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mixture: parts of documents by shard and slot, once for each time they are taken."""
    words = mixing.word_count("text").alias("size")
    path = scratch_path(spark, "sizes")
    docs.select("source", words).groupBy("source").agg(F.sum("size").alias("size")).write.parquet(path)
    targets = mixing.source_targets(spark.read.parquet(path))
    placed = mixing.place(docs.select("doc_id", "source", "text", words))
    return mixing.mix(placed, targets).select("shard", "slot", "offset", "doc_id", "source", "n_words", "text")


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, tables_dir, "documents")
    path = scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
