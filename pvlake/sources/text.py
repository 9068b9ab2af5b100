"""Raw collector log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_folder(spark: SparkSession, folder: str, with_position: bool = False) -> DataFrame:
    """Every line of every file in ``folder`` as a ``line`` column.

    Lines end at '\\n' only, so a carriage return sent by a client stays in
    the line.  As with any Spark file source, subfolders and names starting
    with '_' or '.' are skipped.  Files are split across tasks, so reading
    scales with the number of input splits.  ``with_position`` adds the
    columns ``file_name``, ``split`` and ``row`` that ``number_lines`` needs.
    """
    df = spark.read.option("lineSep", "\n").text(folder).withColumnRenamed("value", "line")
    if with_position:
        df = df.select(
            F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"), "line",
        )
    return df


def number_lines(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace ``split`` and ``row`` of ``some`` lines by their number in the file, from 1.

    ``lines`` are all lines of the folder.  Rows count up within a split, so
    a line's number is its place there plus the lines of earlier splits.
    """
    splits = lines.groupBy("file_name", "split").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    numbered = some.join(before, ["file_name", "split"]).withColumn("line_no", F.col("row") + F.col("shift") + 1)
    return numbered.select("file_name", "line_no", *[c for c in some.columns if c not in ("file_name", "split", "row")])
