"""Equal split of per-entity amounts over the rows of that entity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rounded_share(amount: str, parts: str) -> Column:
    """``amount / parts`` rounded half away from zero, in exact integer math.

    ``parts`` is at least 1.  A null amount gives a null share.
    """
    magnitude = f"((abs({amount}) * 2 + {parts}) div ({parts} * 2))"
    return F.expr(f"CASE WHEN {amount} < 0 THEN -{magnitude} ELSE {magnitude} END")


def equal_split(rows: DataFrame, key: str, measures: list[str], suffix: str = "_split") -> DataFrame:
    """Add ``<measure><suffix>`` = the measure divided equally over the rows sharing ``key``.

    The divisor is a window count over ``key``.  When ``rows`` comes out of a
    join or aggregation on ``key`` the window reuses that partitioning and
    adds no shuffle; it suits keys whose row groups are bounded (a title's
    producer x director rows), not keys that may hold a large share of all rows.
    """
    counted = rows.withColumn("_parts", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return counted.select(*rows.columns, *[rounded_share(m, "_parts").alias(m + suffix) for m in measures])
