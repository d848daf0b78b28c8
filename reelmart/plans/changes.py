"""The fact of two builds side by side: how late rows restate a day, and what changes from day to day.

A build is a choice of input rows.  Every input row is marked with the builds
that read it, ``old`` and ``new``, and one plan works out the fact of both, so
a title that both builds see alike is built once.

The fact repeats a title's rows once per seed title of its director.  Here a
repeated row is one row with the number of its copies per build, which keeps a
busy director's titles small.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.operators.allocation import rounded_share
from reelmart.operators.skew import dealt_join
from reelmart.plans.extract import DIRECTOR_JOB
from reelmart.session import job_dir
from reelmart.sources import raw as r
from reelmart.sources.digests import FACT_SOURCES, day_digests
from reelmart.sources.storage import committed

FACT_FIELDS = ["budget", "genres", "id", "original_title", "production_countries", "revenue", "title",
               "producer_id", "director_id", "budget_split", "revenue_split", "profit_split", "release_date"]


def _seen_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Distinct ``keys`` with the builds that read at least one of their rows."""
    return rows.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))


def _directing(credits: DataFrame, asked_for: str, credited: str) -> DataFrame:
    """Distinct (run_date, movie_id, director_id) of credits with the job exactly 'Director'."""
    crew = credits.select("run_date", "old", "new", F.col("id").alias(asked_for), F.explode("crew").alias("c"))
    rows = crew.where((F.col("c.job") == DIRECTOR_JOB) & F.col("c.id").isNotNull()).withColumn(credited, F.col("c.id"))
    return _seen_by(rows, "run_date", "movie_id", "director_id")


def bridge_of_builds(tables: dict[str, DataFrame]) -> DataFrame:
    """Title to director pairs with the copies that each build's bridge holds of them."""
    listed = tables[r.NOW_PLAYING].unionByName(tables[r.UPCOMING]).where(F.col("id").isNotNull())
    seeds = _seen_by(listed.withColumnRenamed("id", "movie_id"), "run_date", "movie_id")
    pairs = _directing(tables[r.MOVIE_CREDITS], "movie_id", "director_id")
    seeded = (pairs.withColumnsRenamed({"old": "old_pair", "new": "new_pair"})
              .join(seeds, ["run_date", "movie_id"]))
    times = seeded.groupBy("run_date", "director_id").agg(
        F.count_if(F.col("old") & F.col("old_pair")).alias("old_times"),
        F.count_if(F.col("new") & F.col("new_pair")).alias("new_times"))
    directed = _directing(tables[r.PERSON_CREDITS], "director_id", "movie_id")
    bridge = dealt_join(directed, times, ["run_date", "director_id"], F.col("movie_id"))
    return bridge.select(
        "run_date", F.col("movie_id").alias("id"), "director_id",
        F.when(F.col("old"), F.col("old_times")).otherwise(0).alias("old_copies"),
        F.when(F.col("new"), F.col("new_times")).otherwise(0).alias("new_copies"),
    ).where("old_copies + new_copies > 0")


def _with_nobody(bridge: DataFrame) -> DataFrame:
    """The bridge with a row without director for titles that one build has no director for.

    Adds each build's number of rows per title, at least one.
    """
    title = Window.partitionBy("run_date", "id")
    old, new = F.sum("old_copies").over(title), F.sum("new_copies").over(title)
    numbered = bridge.select("*", old.alias("old_directors"), new.alias("new_directors"),
                             F.row_number().over(title.orderBy("director_id")).alias("_nth"))
    own = F.struct("director_id", "old_copies", "new_copies")
    nobody = F.struct(F.lit(None).cast("long").alias("director_id"),
                      (F.col("old_directors") == 0).cast("long").alias("old_copies"),
                      (F.col("new_directors") == 0).cast("long").alias("new_copies"))
    missing = (F.col("_nth") == 1) & ((F.col("old_directors") == 0) | (F.col("new_directors") == 0))
    return numbered.select(
        "run_date", "id", F.greatest("old_directors", F.lit(1)).alias("old_directors"),
        F.greatest("new_directors", F.lit(1)).alias("new_directors"),
        F.inline(F.when(missing, F.array(own, nobody)).otherwise(F.array(own))))


def _shares(copies: str, parts: Column, of_old: bool) -> Column:
    """One build's copies of a fact row, with the title's amounts divided among that build's rows."""
    return F.struct(
        (F.col(copies) if of_old else F.lit(0).cast("long")).alias("old_rows"),
        (F.lit(0).cast("long") if of_old else F.col(copies)).alias("new_rows"), parts.alias("parts"))


def fact_of_builds(tables: dict[str, DataFrame], changed_only: bool = False) -> DataFrame:
    """Fact rows per ``run_date`` with their copies in each build, ``old_rows`` and ``new_rows``.

    ``tables`` holds the fact's five raw tables with the columns ``run_date``,
    ``old`` and ``new``.  With ``changed_only``, only titles with a detail record
    or a director that the builds see differently are decoded and returned.
    Everything after the join is keyed by day and title, as the join is, so no
    row is shuffled again.
    """
    key = ["run_date", "id"]
    title = Window.partitionBy(*key)
    details = tables[r.MOVIE_DETAILS].select("run_date", "old", "new", *r.DETAIL_FIELDS).repartition(*key)
    records = _seen_by(details, "run_date", *r.DETAIL_FIELDS)
    bridge = bridge_of_builds(tables)
    if changed_only:
        moved = bridge.groupBy(*key).agg(F.max(F.col("old_copies") != F.col("new_copies")).alias("moved"))
        records = (records.withColumn("differs", F.max(F.col("old") != F.col("new")).over(title))
                   .join(moved, key, "left").where(F.col("differs") | F.coalesce("moved", F.lit(False)))
                   .drop("differs", "moved"))
    credited = (records.withColumn("c", F.explode(literals.companies(F.col("production_companies"))))
                .withColumns({"producer_id": F.col("c.id"),
                              "old_companies": F.count_if("old").over(title),
                              "new_companies": F.count_if("new").over(title)})
                .drop("c", "production_companies"))
    one = F.lit(1).cast("long")
    rows = credited.join(_with_nobody(bridge), key, "left").withColumns({
        "old_copies": F.when(F.col("old"), F.coalesce("old_copies", one)).otherwise(0),
        "new_copies": F.when(F.col("new"), F.coalesce("new_copies", one)).otherwise(0),
        "old_parts": F.col("old_companies") * F.coalesce("old_directors", one),
        "new_parts": F.col("new_companies") * F.coalesce("new_directors", one)})
    builds = F.array(_shares("old_copies", F.col("old_parts"), True), _shares("new_copies", F.col("new_parts"), False))
    rows = rows.select("*", F.inline(builds)).where("old_rows + new_rows > 0")
    budget, revenue = rounded_share("budget", "parts"), rounded_share("revenue", "parts")
    rows = rows.withColumns({"budget_split": budget, "revenue_split": revenue, "profit_split": revenue - budget,
                             "release_date": dates.strict_date(F.col("release_date"))})
    return rows.groupBy("run_date", *FACT_FIELDS).agg(
        F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))


# ---------------------------------------------------------------- late rows


def fact_restatement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per landed day, the fact as known at the end of that day next to the fact over all its rows.

    A row was known if it was fetched by the end (UTC) of the day it was landed
    into.  ``changed_titles`` counts titles whose fact rows differ.
    """
    raw = r.RawTables(spark, raw_root)
    known = {name: raw.table(name).withColumns({
        "run_date": F.col("ingest_date"), "old": dates.utc_day(F.col("fetched_at")) <= F.col("ingest_date"),
        "new": F.lit(True)}) for name in FACT_SOURCES}
    fact = fact_of_builds(known)

    def total(rows: str, split: str) -> Column:
        return F.sum(F.when(F.col(rows) > 0, F.col(rows) * F.col(split)))

    titles = fact.groupBy("run_date", "id").agg(
        F.sum("old_rows").alias("first_rows"), F.sum("new_rows").alias("final_rows"),
        total("old_rows", "revenue_split").alias("first_revenue"),
        total("new_rows", "revenue_split").alias("final_revenue"),
        total("old_rows", "profit_split").alias("first_profit"),
        total("new_rows", "profit_split").alias("final_profit"),
        F.max(F.col("old_rows") != F.col("new_rows")).alias("changed"))
    sums = ["first_rows", "final_rows", "first_revenue", "final_revenue", "first_profit", "final_profit"]
    daily = titles.groupBy("run_date").agg(*[F.sum(c).alias(c) for c in sums], F.count_if("changed").alias("changed_titles"))
    days = raw.table(r.MOVIE_DETAILS).select(F.col("ingest_date").alias("run_date")).distinct()
    return days.join(daily, "run_date", "left").na.fill(0, ["first_rows", "final_rows", "changed_titles"])


# ---------------------------------------------------------------- day to day


def day_change(raw: r.RawTables, previous: dt.date | None, day: dt.date) -> DataFrame:
    """Fact rows, with their copies before and after, of the titles whose fact changes on ``day``.

    Only titles whose inputs differ between the two days are decoded and split.
    """
    days = [d for d in (previous, day) if d]
    tables = {name: raw.table(name).where(F.col("ingest_date").isin(days)).withColumns({
        "run_date": F.lit(day), "old": F.col("ingest_date") != F.lit(day),
        "new": F.col("ingest_date") == F.lit(day)}) for name in FACT_SOURCES}
    fact = fact_of_builds(tables, changed_only=True)
    differs = F.max(F.col("old_rows") != F.col("new_rows")).over(Window.partitionBy("run_date", "id"))
    return fact.withColumn("_differs", differs).where("_differs").drop("_differs")


class StoredFact:
    """The fact kept as one folder of changes per day; the rows of unchanged titles stay where they are.

    A folder holds the rows of every title that changed on its day, with their
    copies before and after.  A title's current rows are those of the last day
    it changed on.  The folder's name carries digests of both days' input, so a
    finished day isn't repeated, and a day landed anew replaces its change and
    the next day's.
    """

    def __init__(self, raw: r.RawTables, root: str | None = None):
        self.raw = raw
        key = hashlib.sha1(raw.root.encode()).hexdigest()[:12]
        self.root = (root or job_dir(raw.spark, "incremental_fact", key)).rstrip("/")

    def steps(self) -> dict[dt.date, tuple[dt.date | None, str]]:
        """Per landed day, the landed day before it and the folder of its change."""
        steps, previous, before = {}, None, "start"
        for day, digest in day_digests(self.raw, FACT_SOURCES, r.MOVIE_DETAILS).items():
            steps[day] = previous, f"{self.root}/run_date={day}/change={before}-{digest}"
            previous, before = day, digest
        return steps

    def update(self) -> list[dt.date]:
        """Bring the stored fact up to the newest landed day; returns the days worked on."""
        done = []
        for day, (previous, path) in self.steps().items():
            if not committed(self.raw.spark, path):
                day_change(self.raw, previous, day).drop("run_date").write.mode("overwrite").parquet(path)
                done.append(day)
        return done

    def changes(self, until: dt.date | None = None) -> DataFrame:
        """All stored changes, of the days up to ``until``."""
        paths = [path for day, (_, path) in self.steps().items() if until is None or day <= until]
        schema = ("budget long, genres string, id long, original_title string, production_countries string, "
                  "revenue long, title string, producer_id long, director_id long, budget_split long, "
                  "revenue_split long, profit_split long, release_date date, old_rows long, new_rows long, "
                  "run_date date")
        if not paths:
            return self.raw.spark.createDataFrame([], schema)
        return self.raw.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)

    def fact(self, day: dt.date | None = None) -> DataFrame:
        """The fact as it stood after ``day``, by default now, repeated rows included."""
        changes = self.changes(day).withColumn("_last", F.max("run_date").over(Window.partitionBy("id")))
        current = changes.where((F.col("run_date") == F.col("_last")) & (F.col("new_rows") > 0))
        copies = F.explode(F.sequence(F.lit(1).cast("long"), "new_rows")).alias("_copy")
        return current.select(*FACT_FIELDS, copies).drop("_copy")


def incremental_fact(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Keep the stored fact current, replacing only changed titles; report every day's changes.

    One row per day and title: 'new', 'gone' or 'changed', the rows removed and
    added, and the change of the title's revenue and profit.
    """
    stored = StoredFact(r.RawTables(spark, raw_root), target)
    stored.update()
    more = F.col("new_rows") - F.col("old_rows")
    titles = stored.changes().groupBy("run_date", "id").agg(
        F.when(F.sum("old_rows") == 0, "new").when(F.sum("new_rows") == 0, "gone").otherwise("changed").alias("change"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed_rows"), F.sum(F.greatest(more, F.lit(0))).alias("added_rows"),
        F.coalesce(F.sum(more * F.col("revenue_split")), F.lit(0)).alias("revenue_change"),
        F.coalesce(F.sum(more * F.col("profit_split")), F.lit(0)).alias("profit_change"))
    return titles
