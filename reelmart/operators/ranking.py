"""Top-k selection without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``k``, then the candidates are merged), so only k x partitions
    rows ever meet; the rank is numbered over those ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, k: int, group: list[str], order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
