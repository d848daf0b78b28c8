"""Tables kept by merging days: any order, days landed twice or anew, and writes that stop halfway."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reelmart.plans import history, history_sql
from reelmart.sources import raw as r
from reelmart.sources.state import DayState
from tests.compare import assert_same, spark_rows


def land(spark, source, target, names, days):
    for name in names:
        rows = r.RawTables(spark, source).table(name).where(F.col("ingest_date").isin(days))
        rows.coalesce(1).write.mode("overwrite").parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("job,sql,tables", [
    (history.movies_current, history_sql.MOVIES_CURRENT, [r.NOW_PLAYING, r.UPCOMING]),
    (history.director_versions, history_sql.DIRECTOR_VERSIONS, [r.PERSON_DETAILS])],
    ids=["movies_current", "director_versions"])
def test_days_arrive_in_any_order(spark, data_root, scratch, job, sql, tables):
    source = f"{data_root}/odd"
    days = [dt.date(2026, 11, d) for d in range(21, 31)]
    random.Random(4).shuffle(days)
    for n in (2, 3, 6, 10):
        land(spark, source, f"{scratch}/raw", tables, days[:n])
        got = job(spark, f"{scratch}/raw", f"{scratch}/state")
        assert spark_rows(got) == spark_rows(job(spark, f"{scratch}/raw", f"{scratch}/whole-{n}"))
    assert_same(job(spark, f"{scratch}/raw", f"{scratch}/state"), sql, source)


def person(i, day, name):
    return (i, dt.date(2026, 1, day), name)


def versions(spark, scratch, rows):
    people = spark.createDataFrame(rows, "id long, ingest_date date, name string")
    for field in spark.createDataFrame([], r.SCHEMAS[r.PERSON_DETAILS]).schema:
        if field.name not in people.columns:
            people = people.withColumn(field.name, F.lit(None).cast(field.dataType))
    people.write.mode("overwrite").parquet(f"{scratch}/raw/{r.PERSON_DETAILS}.parquet")
    got = history.director_versions(spark, f"{scratch}/raw", f"{scratch}/state").collect()
    return sorted((v["id"], v["valid_from"].day, v["valid_to"] and v["valid_to"].day, v["name"]) for v in got)


def test_late_day_splits_a_version_and_a_new_landing_joins_it_again(spark, scratch):
    rows = [person(1, 1, "A"), person(1, 2, "A"), person(1, 5, "A"), person(2, 1, "X")]
    assert versions(spark, scratch, rows) == [(1, 1, None, "A"), (2, 1, None, "X")]
    assert versions(spark, scratch, rows + [person(1, 3, "B")]) == [
        (1, 1, 2, "A"), (1, 3, 4, "B"), (1, 5, None, "A"), (2, 1, None, "X")]
    assert versions(spark, scratch, rows + [person(1, 3, "A")]) == [(1, 1, None, "A"), (2, 1, None, "X")]
    # The first day is landed anew without person 2, and with two records of person 1.
    assert versions(spark, scratch, rows[1:3] + [person(1, 1, "A"), person(1, 1, "C")]) == [
        (1, 1, 1, "A"), (1, 1, 1, "C"), (1, 2, None, "A")]


def test_halted_write_leaves_the_last_version(spark, scratch):
    state = DayState(spark, f"{scratch}/state", "id long")
    state.replace(spark.range(3), {dt.date(2026, 1, 1): "a"})
    spark.range(9).write.parquet(f"{scratch}/state/v-99999999999999999999-halted/rows")  # its list of days never came
    assert state.rows().count() == 3 and state.days() == {dt.date(2026, 1, 1): "a"}
