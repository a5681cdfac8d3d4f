import os

from pyspark.sql import functions as F

from barwise.sources import bars


def test_more_ticks_make_more_tasks(spark, tiny_dir, monkeypatch):
    ticks = spark.read.parquet(os.path.join(tiny_dir, "ticks.parquet"))
    monkeypatch.setattr(bars, "TASK_TICKS", max(ticks.count() // 20, 1))
    made = bars.ohlc_multi(ticks, [1, 15]).withColumn("task", F.spark_partition_id())
    per_task = made.where("interval_minutes = 1").groupBy("task").agg(F.sum("tick_volume").alias("n")).toPandas()
    assert len(per_task) > 10
    assert per_task.n.max() < per_task.n.sum() / 4
    assert per_task.n.sum() == ticks.distinct().count()
