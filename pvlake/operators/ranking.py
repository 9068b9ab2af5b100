"""Top-k and arg-max operators.

Ties are broken by the listed order columns, so results are deterministic.
Per-group variants use a window with a rank filter; Spark turns such a
filter into a ``WindowGroupLimit`` that drops rows before the full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``: a bounded top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must make rows unique within a group so that the numbering is
    deterministic.  Without ``groups`` the whole input is one group; Spark
    then keeps only ``k`` rows per input partition before the single sort.
    """
    w = (Window.partitionBy(*groups) if groups else Window).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def keep_max_ties(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` of their group, ties kept."""
    w = Window.partitionBy(*groups).orderBy(F.desc(value))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
