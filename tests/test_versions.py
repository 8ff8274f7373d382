"""How the rows of recordings are dealt to tasks when versions and copies are sorted out."""

from pyspark.sql import functions as F

from motionframe.operators.versions import latest_versions


def test_lines_of_a_long_recording_are_spread_over_tasks(spark):
    rows = spark.range(4000).select(
        F.concat(F.lit("walk "), F.floor(F.col("id") / 4000)).alias("recording"), F.floor(F.col("id") / 4000 + 2).alias("file_modified"), (F.col("id") % 2000).alias("seq"), (F.col("id") % 2000 / 10).alias("time")
    )
    older = rows.limit(10).withColumn("file_modified", F.col("file_modified") - 1)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        tasks = latest_versions(rows.union(older)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    sizes = [r["count"] for r in tasks]
    assert sum(sizes) == 2000 and max(sizes) < 500
