"""Approximate titles per genre over any span of landed days, from stored daily sketches."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.plans.decode import distinct_texts
from reelmart.session import fresh_dir, job_dir
from reelmart.sources import raw as r
from reelmart.sources.digests import day_digests
from reelmart.sources.storage import committed

#: Sketches of 2^14 registers: a standard error below 1%.
SKETCH_BITS = 14


class GenreSketches:
    """One stored summary per landed day: a sketch of the titles of each genre and release year.

    A day is summarised once, from its own rows.  Spans of days are answered from
    sketches of 1, 2, 4, ... days: two of these that overlap cover any span, and a
    union counts a title once however often it is in it.
    """

    def __init__(self, raw: r.RawTables, root: str | None = None):
        self.raw, self.spark = raw, raw.spark
        key = hashlib.sha1(raw.root.encode()).hexdigest()[:12]
        self.root = (root or job_dir(raw.spark, "genre_sketches", key)).rstrip("/")

    def days(self) -> DataFrame:
        """The summaries of all landed days; writes those that are missing."""
        paths = []
        for day, digest in day_digests(self.raw, [r.MOVIE_DETAILS]).items():
            paths.append(f"{self.root}/day={day}/source={digest}")
            if not committed(self.spark, paths[-1]):
                self._summary(day).write.mode("overwrite").parquet(paths[-1])
        schema = "genre_id long, release_year int, titles binary, day date"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def _summary(self, day: dt.date) -> DataFrame:
        rows = distinct_texts(self.raw.day(r.MOVIE_DETAILS, day), ["id"], "genres", "release_date")
        dated = rows.select("id", "genres", F.year(dates.strict_date(F.col("release_date"))).alias("release_year"))
        genres = dated.where(F.col("release_year").isNotNull()).select(
            "id", "release_year", F.explode(literals.genres(F.col("genres"))["id"]).alias("genre_id"))
        return genres.where(F.col("genre_id").isNotNull()).groupBy("genre_id", "release_year").agg(
            F.hll_sketch_agg("id", SKETCH_BITS).alias("titles"))

    def blocks(self, days: DataFrame, landed: list[dt.date], years: int) -> DataFrame:
        """Titles by genre over 2^level landed days from number ``start`` on, released in the ``years`` up to ``year``.

        ``year`` runs over the years of the landed days, as a span's last day may
        lie in any of them.
        """
        places = self.spark.createDataFrame(list(enumerate(landed)), "start int, day date")
        ends = F.array(*[F.lit(year) for year in sorted({day.year for day in landed})])
        wanted = F.filter(ends, lambda y: (y >= F.col("release_year")) & (y < F.col("release_year") + years))
        level = (days.join(F.broadcast(places), "day")
                 .select("start", "genre_id", F.explode(wanted).alias("year"), "titles"))
        path, depth = fresh_dir(self.spark, "genre_blocks"), 0
        while True:
            union = F.hll_union_agg("titles").alias("titles")
            level.groupBy("start", "genre_id", "year").agg(union).write.parquet(f"{path}/level={depth}")
            depth += 1
            if 2 ** depth > len(landed):
                return self.spark.read.parquet(path)
            # A block of twice the length is a block and the one after it.
            last = self.spark.read.parquet(f"{path}/level={depth - 1}")
            level = (last.unionByName(last.withColumn("start", F.col("start") - 2 ** (depth - 1)))
                     .where(F.col("start").between(0, len(landed) - 2 ** depth)))


def genre_volume_by_span(spark: SparkSession, raw_root: str, years: int = 5, target: str | None = None) -> DataFrame:
    """Approximate titles per genre over every span of landed days, from stored daily summaries.

    Counted are titles landed in the span and released in the ``years`` up to the
    year of its last day.  The error stays within 5%.
    """
    sketches = GenreSketches(r.RawTables(spark, raw_root), target)
    days = sketches.days()
    landed = list(day_digests(sketches.raw, [r.MOVIE_DETAILS]))
    if not landed:
        return spark.createDataFrame([], "from_date date, to_date date, genre_id long, titles long")
    blocks = sketches.blocks(days, landed, years)
    dates_of = F.array(*[F.lit(day) for day in landed])
    ends = spark.range(len(landed)).select(F.col("id").cast("int").alias("last"))
    spans = ends.select("last", F.explode(F.sequence(F.lit(0), "last")).alias("first")).select(
        "first", "last", dates_of[F.col("first")].alias("from_date"), dates_of[F.col("last")].alias("to_date"),
        F.floor(F.log2(F.col("last") - F.col("first") + 1)).cast("int").alias("level"))
    second = F.col("last") + 1 - F.pow(F.lit(2), "level").cast("int")
    halves = spans.select("from_date", "to_date", "level", F.year("to_date").alias("year"),
                          F.explode(F.array_distinct(F.array("first", second))).alias("start"))
    return (halves.join(blocks, ["level", "start", "year"]).groupBy("from_date", "to_date", "genre_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("titles")))
