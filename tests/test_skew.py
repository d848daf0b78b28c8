"""Joins that deal out the rows of busy keys."""

from pyspark.sql import functions as F

from reelmart.operators.skew import dealt_join


def test_busy_key_is_spread_and_the_join_stays_the_same(spark):
    rows = spark.range(4000).select(F.when(F.col("id") % 4 > 0, 17).otherwise(F.col("id")).alias("key"), "id")
    per_key = spark.createDataFrame([(17, "busy"), (4, "calm"), (5, "absent")], "key long, name string")
    for how in ("inner", "left"):
        got = dealt_join(rows, per_key, ["key"], F.col("id"), how)
        assert sorted(map(str, got.collect())) == sorted(map(str, rows.join(per_key, ["key"], how).collect()))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        sizes = dealt_join(rows, per_key, ["key"], F.col("id")).groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) > 4 and max(row["count"] for row in sizes) < 1500
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
