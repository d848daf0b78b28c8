"""Approximate counts and quantiles for catalogues too large for exact ones.

HyperLogLog++ sketches and quantile summaries are mergeable partial
aggregates: each task summarises its rows and only the small sketches are
shuffled, so a company holding a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.plans.reports import listed_genres
from reelmart.sources import raw as r

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well inside a 5% tolerance.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_genre_volume(spark: SparkSession, raw_root: str, run_date=None,
                        as_of: int | None = None) -> DataFrame:
    """Estimated titles per listed genre over the last five calendar years."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date, r.MOVIE_DETAILS, r.GENRE_LIST)
    y = as_of or day.year
    details = raw.day(r.MOVIE_DETAILS, day).select("id", "genres", "release_date")
    year = F.year(dates.strict_date(F.col("release_date")))
    pairs = (details.where((year >= y - 4) & (year <= y)).select("id", F.explode(literals.genres(F.col("genres"))).alias("g"))
             .select(F.col("g.id").alias("genre_id"), "id").where(F.col("genre_id").isNotNull()))
    estimates = pairs.groupBy(F.col("genre_id").alias("id")).agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("n"))
    return (listed_genres(raw, day).join(estimates, "id", "left")
            .select("id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")))


def approx_budget_quantiles(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Approximate median and 90th percentile of known budgets per genre on the run day."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date, r.MOVIE_DETAILS)
    details = (raw.day(r.MOVIE_DETAILS, day).where(F.col("budget") > 0).select("id", "budget", "genres")
               .repartition("id").distinct())
    values = (details.select("id", "budget", F.explode(literals.genres(F.col("genres"))).alias("g"))
              .select(F.col("g.id").alias("genre_id"), "id", "budget")
              .where(F.col("genre_id").isNotNull()).distinct())
    quantiles = F.percentile_approx("budget", [0.5, 0.9], QUANTILE_ACCURACY)
    return (values.groupBy("genre_id")
            .agg(F.count(F.lit(1)).alias("titles"), quantiles.alias("q"))
            .select("genre_id", "titles", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def approx_company_catalogue(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated distinct titles per company over all result pages, with exact row counts."""
    raw = r.RawTables(spark, raw_root)
    rows = raw.table(r.COMPANY_RESULTS).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("total_pages")) & F.col("id").isNotNull())
    return rows.groupBy("producer_id").agg(
        F.approx_count_distinct("id", DISTINCT_RSD).alias("titles"),
        F.count(F.lit(1)).alias("rows"))
