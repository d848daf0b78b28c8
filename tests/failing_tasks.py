"""Writes whose first task attempts fail still store each row exactly once.

Run as its own process (``python -m tests.failing_tasks <raw_root> <scratch>``)
so the session can allow task retries.
"""

import sys
import tempfile
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

from reelmart.plans import marts
from reelmart.session import build_session
from reelmart.sources.raw import RawTables
from reelmart.sources.storage import Warehouse


def _fail_first_attempt(value):
    # Simulates an executor lost mid-task: every task's first attempt dies.
    if TaskContext.get().attemptNumber() == 0:
        raise RuntimeError("simulated lost executor")
    return value


def main(raw_root: str, scratch: str) -> None:
    spark = build_session("failing-tasks", master="local[4,3]",
                          extra={"spark.sql.shuffle.partitions": "4",
                                 "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="failing-tasks-warehouse-")})
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="failing-tasks-"))
    raw = RawTables(spark, raw_root)
    day = raw.latest_day()
    flaky = F.udf(_fail_first_attempt, "bigint")
    fact = marts.fact_frame(raw, day)
    shaky = fact.withColumn("id", flaky("id"))
    wh = Warehouse(spark, scratch)
    spark.sparkContext.setJobGroup("flaky-writes", "writes with failing first attempts")
    stored = spark.read.parquet(wh.publish("movies_details", shaky))
    assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, fact.select(*stored.columns).collect()))
    batch = spark.read.parquet(f"{raw_root}/movie_details_raw.parquet").where(F.col("ingest_date") == F.lit(day))
    wh.replace_day("movie_details_raw", batch.withColumn("id", flaky("id")), day)
    back = wh.raw("movie_details_raw").select(*batch.columns)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, batch.collect()))
    tracker = spark.sparkContext.statusTracker()
    failed = 0
    for job in tracker.getJobIdsForGroup("flaky-writes"):
        for stage in tracker.getJobInfo(job).stageIds:
            info = tracker.getStageInfo(stage)
            failed += info.numFailedTasks if info else 0
    assert failed > 0, "no task attempt failed"
    print("ok", failed)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1], sys.argv[2])
