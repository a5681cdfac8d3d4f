import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from barwise.functions.scans import OWN, PART, SeriesLayout, block_copies, number_rows
from barwise.operators.indicators import indicator_matrix
from barwise.operators.signals import bar_signals
from barwise.plans import signal_jobs
from barwise.sources.bars import completed_bars
from barwise.sources.history import history


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _windows_without_partition(plan: str) -> list[str]:
    # A Window line lists "[functions], [partition keys], [order keys]"; an
    # empty partition list means the whole input goes to one task.
    return [line for line in plan.splitlines() if "Window [" in line and "], [], [" in line]


def test_hot_symbol_is_split_into_bounded_blocks(spark):
    n_hot, n_cold = 5000, 50
    t0 = dt.datetime(2026, 1, 1)
    rows = [("HOT", t0 + dt.timedelta(minutes=i)) for i in range(n_hot)]
    rows += [("COLD", t0 + dt.timedelta(minutes=i)) for i in range(n_cold)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["symbol", "ts"]))
    layout = SeriesLayout(block_rows=500, chunk_seconds=3600)
    blocked = block_copies(number_rows(df, ["symbol"], "ts", layout=layout), ["symbol"], before=100, layout=layout)
    sizes = blocked.groupBy("symbol", PART).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(OWN).cast("int")).alias("own"))
    hot = sizes.filter(F.col("symbol") == "HOT").toPandas()
    assert (hot.own > 0).sum() == 10
    assert hot.n.max() <= 600 and hot.own.sum() == n_hot


def test_native_pipelines_have_no_global_window_or_python(spark, tiny_dir):
    bars = completed_bars(spark.read.parquet(os.path.join(tiny_dir, "bar_polls.parquet")))
    hist = history(spark.read.parquet(os.path.join(tiny_dir, "history_rows.parquet")))
    for df in [indicator_matrix(bars), bar_signals(hist), signal_jobs.consensus(spark, tiny_dir)]:
        plan = _plan(df)
        assert not _windows_without_partition(plan)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, tiny_dir):
    from barwise.plans import indicator_jobs

    plan = _plan(indicator_jobs.rsi(spark, tiny_dir))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("spread" not in line and "real_volume" not in line for line in schemas)
