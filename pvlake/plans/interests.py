"""Visitors' interests, from the content categories they view."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def interest_name(category: str) -> str | None:
    """One name for all spellings of a category; None if it has no letter or digit.

    Diacritics, case, white space at the ends and the Unicode form make no
    difference, and inner white space reads as a hyphen. The Vietnamese d with
    a stroke, which has no decomposition, is a d.
    """
    parted = unicodedata.normalize("NFD", category.replace("\u0111", "d").replace("\u0110", "D"))
    plain = "".join(c for c in parted if not unicodedata.category(c).startswith("M"))
    if not any(unicodedata.category(c)[0] == "L" or c.isdecimal() for c in plain):
        return None
    return unicodedata.normalize("NFC", re.sub(r"\s+", "-", plain.lower().strip()))


@F.arrow_udf(T.StringType())
def _interest(categories: pa.Array) -> pa.Array:
    return pa.array([interest_name(c) for c in categories.to_pylist()], pa.string())


def visitor_interests(pageviews: DataFrame) -> DataFrame:
    """Per visitor and interest: views, their share of the visitor's, and how far above the audience's that is.

    ``lift`` is the visitor's share over the interest's share of all views;
    above 1, the visitor favours it more than others do. Views without a
    visitor or without a category that names something take no part.

    Views are counted by visitor and category before anything else, and
    spellings are resolved once for each distinct category.
    """
    counts = pageviews.where("guid IS NOT NULL AND category IS NOT NULL").groupBy("guid", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    names = pageviews.where("category IS NOT NULL").select("category").distinct()
    names = names.select("category", _interest("category").alias("interest")).where("interest IS NOT NULL")
    views = counts.join(names, "category").groupBy("guid", "interest").agg(F.sum("n").alias("views"))
    totals = views.groupBy("interest").agg(F.sum("views").alias("_of_interest"))
    totals = totals.withColumn("_all", F.sum("_of_interest").over(Window.partitionBy()))
    share = 100 * F.col("views") / F.sum("views").over(Window.partitionBy("guid"))
    return views.withColumn("share", share).join(totals, "interest").select(
        "guid", "interest", "views", "share", (F.col("share") / (100 * F.col("_of_interest") / F.col("_all"))).alias("lift")
    )
