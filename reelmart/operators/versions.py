"""History operators: consecutive-day runs, latest-row selection and set changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_runs(days: DataFrame, keys: list[str], day: str = "day") -> DataFrame:
    """Maximal runs of consecutive calendar days per key.

    ``days`` holds distinct (keys, day).  A day minus its position within the
    key is constant along a run (gaps-and-islands); the window only spans one
    key's days.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    island = F.date_sub(F.col(day), position.cast("int"))
    return (days.withColumn("_island", island)
            .groupBy(*keys, "_island")
            .agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"))
            .withColumn("days", (F.datediff("end_date", "start_date") + 1).cast("int"))
            .drop("_island"))


def nulls_last(value: Column, descending: bool = False) -> Column:
    """A struct that sorts ascending like ``value`` (or descending), nulls last."""
    key = -value if descending else value
    return F.struct(value.isNull().alias("n"), key.alias("v"))


def best_row(order_keys: list[Column], payload: list[Column]) -> Column:
    """Aggregate picking the payload of the first row under ``order_keys``.

    ``min`` over a struct of (keys..., payload...) is partially aggregated,
    so a key with very many rows is reduced on the map side.
    """
    fields = [k.alias(f"k{i}") for i, k in enumerate(order_keys)] + payload
    return F.min(F.struct(*fields))
