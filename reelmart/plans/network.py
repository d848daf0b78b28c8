"""Networks of people and titles: collaboration groups and director chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions import literals
from reelmart.operators.graph import bipartite_hops, connected_components
from reelmart.plans import decode, extract, marts
from reelmart.sources import raw as r


def collaborations(raw: r.RawTables, run_date) -> DataFrame:
    """Edges that connect the producers and directors of each title of the run day's fact.

    All of a title's people and companies link to its smallest producer, which
    connects them as linking every producer with every director would.
    """
    records = decode.distinct_texts(raw.day(r.MOVIE_DETAILS, run_date), ["id"], "production_companies")
    producers = records.select("id", F.lit(0).alias("kind"), F.explode(
        literals.companies(F.col("production_companies"))["id"]).alias("node"))
    directors = extract.seed_director_titles(raw, run_date).select(
        F.col("movie_id").alias("id"), F.lit(1).alias("kind"), F.col("director_id").alias("node"))
    members = producers.where(F.col("node").isNotNull()).unionByName(directors)
    node, title = F.struct("kind", F.col("node").alias("id")), Window.partitionBy("id")
    # Producers sort before directors; titles with only one kind connect nobody.
    linked = members.select(node.alias("src"), F.min(node).over(title).alias("dst"), F.max("kind").over(title).alias("last"))
    return linked.where((F.col("dst.kind") == 0) & (F.col("last") == 1)).select("src", "dst")


def collaboration_components(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Producers and directors connected through shared titles of the run day's fact."""
    raw = r.RawTables(spark, raw_root)
    # A component's smallest node is its smallest producer.
    labels = connected_components(collaborations(raw, raw.run_date(run_date)))
    return labels.select(
        F.when(F.col("node.kind") == 0, "producer").otherwise("director").alias("node_type"),
        F.col("node.id").alias("node_id"), F.col("component.id").alias("component_id"))


def director_links(raw: r.RawTables, run_date) -> DataFrame:
    """(movie_id, person_id) director links from both kinds of credit responses of the day."""
    from_titles = extract.title_directors(raw.day(r.MOVIE_CREDITS, run_date)).select(
        "movie_id", F.col("director_id").alias("person_id"))
    from_people = extract.person_directed(raw.day(r.PERSON_CREDITS, run_date)).select(
        "movie_id", F.col("director_id").alias("person_id"))
    return from_titles.unionByName(from_people)


def filmography_closure(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Titles reachable from the run day's listed titles through shared directors."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    seeds = extract.seed_titles(raw, day).select(F.col("id").alias("movie_id"))
    reached = bipartite_hops(director_links(raw, day), "movie_id", "person_id", seeds)
    return reached.select("movie_id", F.col("hops").cast("int").alias("hops"))


def company_groups(details: DataFrame) -> DataFrame:
    """(company_id, group_id) of companies that share a name, also through chains of other companies.

    Names are compared in lower case with white space reduced to single spaces.
    Companies that share no name are left out.
    """
    name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    names = (decode.company_elements(details).select("company_id", name.alias("name"))
             .where("company_id is not null and name <> ''").distinct())
    # Each company links to the smallest of its name, not to every other one.
    links = names.select(F.col("company_id").alias("src"),
                         F.min("company_id").over(Window.partitionBy("name")).alias("dst"))
    return connected_components(links).withColumnsRenamed({"node": "company_id", "component": "group_id"})


def producer_group_shares(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Budget, revenue and profit of the run day's fact per group of companies with one name."""
    raw = r.RawTables(spark, raw_root)
    groups = company_groups(raw.table(r.MOVIE_DETAILS).select("id", "ingest_date", "production_companies")).checkpoint()
    fact = marts.fact_frame(raw, raw.run_date(run_date)).where(F.col("producer_id").isNotNull())
    grouped = fact.join(groups, fact["producer_id"] == groups["company_id"], "left").withColumn(
        "group_id", F.coalesce("group_id", "producer_id"))
    members = groups.groupBy("group_id").agg(F.array_sort(F.collect_set("company_id")).alias("producer_ids"))
    return marts.shares_by(grouped, "group_id").join(members, "group_id", "left").select(
        "group_id", F.coalesce("producer_ids", F.array("group_id")).alias("producer_ids"),
        "movies", "budget", "revenue", "profit")
