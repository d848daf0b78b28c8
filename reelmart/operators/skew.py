"""Joins with keys that hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are dealt to.
PARTS = 32


def dealt_join(rows: DataFrame, per_key: DataFrame, on: list[str], by: Column, how: str = "inner",
               parts: int = PARTS) -> DataFrame:
    """Join ``rows`` with a table of few rows per key, without bringing a key's rows together.

    Each row goes to one of ``parts`` parts of its key, chosen by the hash of
    ``by``, and ``per_key`` is repeated for every part.  A task then holds a part
    of a busy key's rows at most, whether or not the planner notices the skew.
    """
    part = F.pmod(F.hash(by), F.lit(parts))
    repeated = per_key.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return rows.withColumn("_part", part).join(repeated, [*on, "_part"], how).drop("_part")
