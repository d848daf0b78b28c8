"""Requests to the service: which failed and were answered later, and which fields the answers carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.plans.archive import json_object
from reelmart.plans.decode import write_quarantine
from reelmart.session import fresh_dir
from reelmart.sources import raw as r

LISTING_ENDPOINTS = ["now_playing", "upcoming"]
ENDPOINTS = [*LISTING_ENDPOINTS, "title", "person"]


def is_answer(endpoint: Column, body: Column) -> Column:
    """Whether a body is one whole JSON object with what its endpoint always sends."""
    page = json_object(body, "page STRING, total_pages STRING")
    is_page = page["page"].isNotNull() & page["total_pages"].isNotNull()
    has_id = json_object(body, "id BIGINT")["id"].isNotNull()
    return F.coalesce(F.when(endpoint.isin(LISTING_ENDPOINTS), is_page).otherwise(has_id), F.lit(False))


def answered_requests(responses: DataFrame) -> DataFrame:
    """Distinct responses with whether they failed and when the same question was answered next.

    A question is an endpoint with its page, title or person; a request without
    one has no later answer.  Each failure looks ahead in its question's own
    responses, from the latest back, so every response is read once.
    """
    endpoint = F.col("endpoint")
    asked = (F.when(endpoint.isin(LISTING_ENDPOINTS), F.col("page").cast("long"))
             .when(endpoint == "title", F.col("movie_id")).otherwise(F.col("person_id")))
    # A digest stands for the body, so that long bodies stay out of the shuffle.
    rows = (responses.where(endpoint.isin(ENDPOINTS))
            .select("response_id", "ingest_date", "endpoint", "page", "movie_id", "person_id", "status", "fetched_at",
                    asked.alias("asked"), F.sha2("body", 256).alias("_body"),
                    is_answer(endpoint, F.col("body")).alias("answered")).distinct().drop("_body"))
    time = F.unix_micros("fetched_at")
    # Requests without a question are a group each, or they would all meet in one task.
    later = (Window.partitionBy("endpoint", "asked", F.when(F.col("asked").isNull(), F.col("response_id")))
             .orderBy(-time).rangeBetween(Window.unboundedPreceding, -1))
    answer = F.min(F.when(F.col("answered"), F.col("fetched_at"))).over(later)
    return rows.withColumn("answered_at", F.when(~F.col("answered") & F.col("asked").isNotNull(), answer))


def failed_request_recovery(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per endpoint and day: requests, failures, how many were answered later and after how many hours.

    Failed requests that no later response answers are listed in the quarantine
    folder ``unanswered_requests``.
    """
    raw = r.RawTables(spark, raw_root)
    path = fresh_dir(spark, "requests")
    answered_requests(raw.table(r.API_RESPONSES)).write.parquet(path)
    requests = spark.read.parquet(path)
    failed = ~F.col("answered")
    write_quarantine(spark, requests.where(failed & F.col("answered_at").isNull()).drop("answered", "answered_at"),
                     "unanswered_requests", raw_root)
    hours = (F.unix_micros("answered_at") - F.unix_micros("fetched_at")) / 3.6e9
    return requests.groupBy("endpoint", "ingest_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failed"),
        F.count("answered_at").alias("recovered"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("max_hours"))


# ---------------------------------------------------------------- fields of the answers

#: Levels of nesting read at first; deeper answers are read again with twice as many.
NESTING = 6


def _kind(value: Column) -> Column:
    """JSON type of a variant."""
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(name == "OBJECT", "object").when(name == "ARRAY", "array").when(name == "VOID", "null")
            .when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").otherwise("number"))


def _inside(node: Column) -> Column:
    """What an object or array holds, as (name, member, value) nodes; none for other values."""
    path, value = node["name"], node["value"]
    members = F.transform(
        F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
        lambda e: F.struct(F.concat(F.coalesce(F.concat(path, F.lit(".")), F.lit("")), e["key"]).alias("name"),
                           F.lit(True).alias("member"), e["value"].alias("value")))
    elements = F.transform(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda e: F.struct(F.concat(path, F.lit("[]")).alias("name"), F.lit(False).alias("member"), e.alias("value")))
    none = F.array().cast("array<struct<name: string, member: boolean, value: variant>>")
    return F.coalesce(members, elements, none)


def body_fields(responses: DataFrame, nesting: int) -> DataFrame:
    """Per endpoint, day, field and type: the good bodies with it, counted once per field.

    Every distinct body counts once a day.  ``deeper`` marks bodies nested too
    deeply to be read whole.  A body itself is a field without a name.
    """
    good = responses.where(F.col("endpoint").isin(ENDPOINTS) & is_answer(F.col("endpoint"), F.col("body")))
    root = F.struct(F.lit(None).cast("string").alias("name"), F.lit(True).alias("member"),
                    F.try_parse_json("body").alias("value"))
    rows = good.select("endpoint", "ingest_date", F.sha2("body", 256).alias("digest"), F.array(root).alias("level0"))
    for depth in range(nesting):
        rows = rows.withColumn(f"level{depth + 1}", F.flatten(F.transform(f"level{depth}", _inside)))
    nodes = F.concat(*[F.col(f"level{depth}") for depth in range(nesting)])
    found = F.array_sort(F.array_distinct(F.transform(
        F.filter(nodes, lambda n: n["member"]), lambda n: F.struct(n["name"].alias("field"), _kind(n["value"]).alias("type")))))
    bodies = rows.select("endpoint", "ingest_date", "digest", found.alias("found"),
                         (F.size(f"level{nesting}") > 0).alias("deeper")).dropDuplicates(
        ["endpoint", "ingest_date", "digest"])
    # A field with several types in a body counts with the first of them.
    counted = bodies.select("endpoint", "ingest_date", "deeper", F.posexplode("found").alias("at", "f"), "found").select(
        "endpoint", "ingest_date", "deeper", "f.*",
        ((F.col("at") == 0) | ~F.get("found", F.col("at") - 1)["field"].eqNullSafe(F.col("f.field"))).alias("first"))
    return counted.groupBy("endpoint", "ingest_date", "field", "type").agg(
        F.count_if("first").alias("bodies"), F.max("deeper").alias("deeper"))


def response_field_drift(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fields of the service's answers per endpoint and day, with types and share of bodies.

    A field is listed from its first day on, with no bodies on days without it.
    """
    responses = r.RawTables(spark, raw_root).table(r.API_RESPONSES)
    nesting, complete = NESTING, False
    while not complete:
        path = fresh_dir(spark, "response_fields")
        body_fields(responses, nesting).write.parquet(path)
        found = spark.read.parquet(path)
        complete = found.where("deeper").isEmpty()
        nesting *= 2
    # From here on there is one row per field and day.
    key = ["endpoint", "ingest_date", "field"]
    daily = found.where(F.col("field").isNotNull()).groupBy(*key).agg(
        F.sum("bodies").alias("bodies"), F.array_sort(F.collect_set("type")).alias("types"))
    days = found.where(F.col("field").isNull()).groupBy("endpoint", "ingest_date").agg(F.sum("bodies").alias("all_bodies"))
    first = daily.groupBy("endpoint", "field").agg(F.min("ingest_date").alias("first_day"))
    grid = days.join(first, "endpoint").where(F.col("ingest_date") >= F.col("first_day"))
    bodies = F.coalesce("bodies", F.lit(0))
    return grid.join(daily, key, "left").select(
        *key, bodies.alias("bodies"), (bodies / F.col("all_bodies")).alias("share"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
        (F.col("ingest_date") == F.col("first_day")).alias("is_new"))
