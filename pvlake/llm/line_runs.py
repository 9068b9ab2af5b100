"""Lines that many documents share, found with levelled sorted runs of line hashes.

A corpus arrives in batches. Each batch is reduced to one row for each line it
holds: the line's hash, the number of documents with it and the greatest of
their ids. These rows are kept as a run: a table bucketed and sorted by hash.
Every new batch is merged against the runs first, and what they have settled
already is left out (an anti-join), so that the most common lines are not
stored again and again. As soon as a level has two runs, they are merged into
one run of the next level. Runs share their buckets, so neither the anti-join
nor the compaction shuffles them.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.session import scratch_path

SPACES = " \t\n\v\f\r"
# Null document ids count as this one, before all others.
NO_ID = -(2**63)
HASH = ["high", "low"]


def line_keys(text: Column) -> Column:
    """A text's lines without white space at either end and with ASCII letters in lower case."""
    bare = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)))
    plain = lambda line: F.octet_length(line) == F.length(line)  # the faster way is only right for ASCII
    return F.transform(
        bare, lambda line: F.when(plain(line), F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))
    )


def _hashed(key: Column) -> list[Column]:
    """128 bits, so that different lines stay apart in a corpus of any size."""
    return [F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")]


def _with_id(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


class LineRuns:
    """The runs of one corpus: tables whose names start with ``name`` and end in the batches they cover.

    Opening the same name again goes on with the stored runs; they must keep
    their number of buckets, by default the session's shuffle partitions. A
    line is common if at least ``documents`` documents hold it and its key has
    at least ``chars`` characters; shorter lines are not looked at.
    """

    def __init__(self, spark: SparkSession, name: str, documents: int = 3, chars: int = 20,
                 buckets: int | None = None) -> None:
        self.spark, self.name, self.documents, self.chars = spark, name, documents, chars
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.made: set[str] = set()

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of each run, in order, without runs that a later one has taken in."""
        names = [row.tableName for row in self.spark.sql(f"SHOW TABLES LIKE '{self.name}_*'").collect()]
        ranges = sorted((int(a), int(b)) for a, b in (name.rsplit("_", 2)[1:] for name in names))
        return [r for r in ranges if not any(o != r and o[0] <= r[0] and r[1] <= o[1] for o in ranges)]

    def _table(self, run: tuple[int, int]) -> str:
        return f"{self.name}_{run[0]}_{run[1]}"

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        rows.write.bucketBy(self.buckets, *HASH).sortBy(*HASH).saveAsTable(self._table(run))
        self.made.add(self._table(run))

    def _merge(self, first: tuple[int, int], second: tuple[int, int]) -> tuple[int, int]:
        """Write the union of two neighbouring runs; what this object had written of them goes."""
        one, two = (self.spark.table(self._table(run)) for run in (first, second))
        count = F.coalesce(one["documents"], F.lit(0)) + F.coalesce(two["documents"], F.lit(0))
        merged = one.join(two, HASH, "full_outer").select(
            *HASH, count.alias("documents"), F.greatest(one["last"], two["last"]).alias("last")
        )
        both = (first[0], second[1])
        self._write(merged, both)
        self._drop({self._table(first), self._table(second)} & self.made)
        return both

    def _drop(self, tables: set[str]) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")
        self.made -= tables

    def discard(self) -> None:
        """Remove the runs that this object wrote, for a corpus that gets no more batches."""
        self._drop(set(self.made))

    def add(self, docs: DataFrame, batch: int) -> None:
        """Add the lines of a batch (doc_id, text); batches count up from 0, one added before is skipped.

        Every row counts as a document. Null texts are empty; other columns are not read.
        """
        runs = self.runs()
        if any(first <= batch <= last for first, last in runs):
            return
        keys = F.array_distinct(F.filter(line_keys(F.col("text")), lambda key: F.length(key) >= self.chars))
        lines = _with_id(docs).select("doc_id", F.explode(keys).alias("key")).select("doc_id", *_hashed(F.col("key")))
        own = lines.groupBy(*HASH).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("last"))
        for run in runs:
            known = self.spark.table(self._table(run)).where(F.col("documents") >= self.documents)
            known = known.select(*(F.col(c).alias(f"_{c}") for c in (*HASH, "last")))
            settled = [F.col(c) == F.col(f"_{c}") for c in HASH] + [F.col("last") <= F.col("_last")]
            own = own.join(known, settled, "left_anti")
        self._write(own, (batch, batch))
        runs.append((batch, batch))
        size = lambda run: run[1] - run[0]
        while len(runs) > 1 and size(runs[-1]) == size(runs[-2]):
            runs[-2:] = [self._merge(*runs[-2:])]

    def common(self) -> DataFrame:
        """Hash and last document of every common line (high, low, last), after merging all runs into one."""
        runs = self.runs()
        while len(runs) > 1:
            runs[-2:] = [self._merge(*runs[-2:])]
        return self.spark.table(self._table(runs[0])).where(F.col("documents") >= self.documents).select(*HASH, "last")

    def drop_common(self, docs: DataFrame) -> DataFrame:
        """Take every common line out of all documents but the last one that holds it.

        ``docs`` has doc_id and text; the last document is the one with the
        greatest id, and rows that share it all keep the line. Null ids come
        before all others, null texts are one empty line, other columns are
        not read. Returns doc_id, kept (the other lines, joined again),
        n_lines and n_dropped, one row for each input row.
        """
        path = scratch_path(self.spark, "common-lines")
        self.common().write.parquet(path)
        # Read back, the rows have a known size, and a line that is everywhere can be split over tasks.
        common = self.spark.read.parquet(path)
        rows = _with_id(docs).withColumn("digest", F.xxhash64("text"))
        placed = rows.select("doc_id", "digest", F.posexplode(line_keys(F.col("text"))).alias("at", "key"))
        placed = placed.where(F.length("key") >= self.chars).select("doc_id", "digest", "at", *_hashed(F.col("key")))
        elsewhere = [placed[c] == common[c] for c in HASH] + [placed["doc_id"] < common["last"]]
        dropped = placed.join(common, elsewhere, "left_semi").groupBy("doc_id", "digest").agg(
            F.collect_set("at").alias("dropped")
        )
        # The lines are split below the join, so that they can be taken by place above it.
        lines = rows.select("doc_id", "digest", F.split("text", "\n", -1).alias("lines"))
        found = lines.join(dropped, ["doc_id", "digest"], "left")
        places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.coalesce("dropped", F.array().cast("array<int>")))
        return found.select(
            F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"),
            F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n").alias("kept"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
