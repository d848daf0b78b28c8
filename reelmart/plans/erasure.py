"""Erasing people from the landed tables, as takedown requests demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.archive import json_object
from reelmart.sources import raw as r
from reelmart.sources.storage import Warehouse, default_warehouse

TABLES = [r.PERSON_DETAILS, r.PERSON_CREDITS, r.MOVIE_CREDITS, r.API_RESPONSES]


def most_landed_person(raw: r.RawTables) -> DataFrame:
    """The id with the most person records, the smallest at a tie."""
    return (raw.table(r.PERSON_DETAILS).groupBy("id").count().orderBy(F.desc("count"), "id").limit(1).select("id"))


def marked(rows: DataFrame, name: str, people: list[int]) -> DataFrame:
    """``rows`` without the people's credits, with what happens to each: ``removed`` or ``edited``."""
    erased = F.lit(False)
    edited = F.lit(False)
    if name == r.MOVIE_CREDITS:
        kept = F.filter("crew", lambda c: ~F.coalesce(c["id"].isin(people), F.lit(False)))
        edited = F.coalesce(F.size(kept) < F.size("crew"), F.lit(False))
        return rows.select(*[kept.alias(c) if c == "crew" else c for c in rows.columns], erased.alias("removed"),
                           edited.alias("edited"))
    if name == r.API_RESPONSES:
        about = F.col("person_id").isin(people)
        told = json_object(F.col("body"), "id BIGINT")["id"].isin(people)
        erased = (F.col("endpoint") == "person") & (F.coalesce(about, F.lit(False)) | F.coalesce(told, F.lit(False)))
    else:
        erased = F.col("id").isin(people)
    return rows.select("*", F.coalesce(erased, F.lit(False)).alias("removed"), edited.alias("edited"))


def erase_people(spark: SparkSession, raw_root: str, people: list[int] | None = None,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Store the four tables with people in them without the given ones; report rows removed and edited per day.

    ``people`` are the ids of a takedown request, by default the person landed
    most often.  Each table is published as a new version, partitioned by day, so
    a stop midway leaves every table readable, either old or new.
    """
    raw = r.RawTables(spark, raw_root)
    wh = warehouse or default_warehouse(spark, raw_root)
    if people is None:
        people = [row["id"] for row in most_landed_person(raw).collect()]
    reports = []
    for name in TABLES:
        rows = marked(raw.table(name), name, people)
        wh.publish(f"{name}_erased", rows.where(~F.col("removed")).drop("removed", "edited"), "ingest_date")
        reports.append(rows.groupBy(F.lit(name).alias("table_name"), "ingest_date").agg(
            F.count_if("removed").alias("removed_rows"), F.count_if("edited").alias("edited_rows"),
            F.count_if(~F.col("removed")).alias("kept_rows")))
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    return out
