"""Merging two snapshots of the same entity list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_with_flags(left: DataFrame, right: DataFrame, key: str, fields: list[str],
                     left_flag: str, right_flag: str, within: str | None = None) -> DataFrame:
    """Full outer join on ``key`` with left-first coalescing and side flags.

    Every field takes the left value when it is not null, else the right one.
    A flag is true when that side joined with a non-null key, so a row with a
    null key has both flags false (null keys never match).  With ``within``, one
    of the fields, only rows that agree in it are joined: many snapshots at once.
    """
    a = left.select(*[F.col(c).alias("l_" + c) for c in fields])
    b = right.select(*[F.col(c).alias("r_" + c) for c in fields])
    same = F.col("l_" + key) == F.col("r_" + key)
    if within:
        same &= F.col("l_" + within) == F.col("r_" + within)
    joined = a.join(b, same, "full_outer")
    return joined.select(
        *[F.coalesce(F.col("l_" + c), F.col("r_" + c)).alias(c) for c in fields],
        F.col("l_" + key).isNotNull().alias(left_flag),
        F.col("r_" + key).isNotNull().alias(right_flag),
    )
