"""Writers for reports and tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``, in any file system Spark reads."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    except AnalysisException:
        return False
    return True


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet; by default fail if ``path`` already exists."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a report as ';'-separated CSV with a header row, replacing earlier output.

    A NULL is written as an empty field and an empty string as "", so the two
    stay apart, and white space around a value is kept; an empty report gives
    a file holding only the header.
    """
    (
        df.write.mode(mode).option("header", True).option("sep", ";")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
