"""Walk-forward search, order execution, expert reputation and feature parity against plain computations."""

import datetime as dt
import os
import random
import shutil

import numpy as np
import pandas as pd
import pytest
from helpers import T0
from pyspark.sql import functions as F

from barwise.operators import ledger as led
from barwise.plans import inputs, ledger_jobs, report_jobs, signal_jobs
from barwise.sources.weights import parse_weight_files, write_weight_version


def test_each_day_trades_the_best_of_the_days_before(spark):
    """Made-up prices over five days with a gap, against a backtest of each shortened history."""
    rng = np.random.default_rng(6)
    bars = []
    for symbol in ("A", "B"):
        price = 1000 + rng.normal(0, 30, 5 * 200).cumsum()
        for day, start in enumerate((0, 1, 2, 5, 6)):
            for k in range(200):
                bars.append((symbol, T0 + dt.timedelta(days=start, minutes=k), float(price[day * 200 + k]), float(rng.choice([-2, -1, 0, 1, 2]))))
    bars = spark.createDataFrame(bars, "symbol string, ts timestamp, close double, consensus double").cache()
    rows = [(k + 3, rng.uniform(0.7, 0.95), rng.uniform(-0.2, 0.4), rng.uniform(50, 300), 0.7, 5) for k in range(12)]
    params = led.params_arrays(spark.createDataFrame([*rows, (1, *rows[4][1:])], "param_id long, entry_threshold double, exit_threshold double, take_profit double, trail_ratio double, max_orders int"))
    days = led.backtest_days(bars, params).cache()
    dates = bars.select("symbol", F.to_date("ts").alias("day")).distinct()
    found = {(r.symbol, r.day): r for r in led.walk_forward(days, dates, 1).collect()}
    assert len(found) == 8
    profit = {}
    for day in sorted({day for _, day in found}):
        first = dt.datetime.combine(day, dt.time())
        known = led.rank_scores(led.combine_days(led.backtest_days(bars.filter(F.col("ts") <= F.lit(first)), params))).filter("rank = 1")
        for best in known.collect():
            got = found[best.symbol, day]
            assert (got.param_id, got.train_score) == (best.param_id, pytest.approx(best.score, rel=1e-9))
            # What the baskets opened on the day earned: the totals at the next day's first bar and at this one's.
            after = bars.filter((F.col("symbol") == best.symbol) & (F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(first + dt.timedelta(days=1))))
            next_bar = bars.filter((F.col("symbol") == best.symbol) & (F.col("ts") >= F.lit(first + dt.timedelta(days=1)))).orderBy("ts").limit(1)
            own = led.combine_days(led.backtest_days(after.union(next_bar), params)).filter(F.col("param_id") == best.param_id).first()
            assert got.day_pnl == pytest.approx(own.total_pnl, abs=1e-6)
            profit[best.symbol] = profit.get(best.symbol, 0) + got.day_pnl
            assert got.total_pnl == pytest.approx(profit[best.symbol], abs=1e-6)


def test_reputation_equals_pandas_and_is_read_back(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    got = signal_jobs.expert_reputation(spark, folder).toPandas().set_index(["regime_id", "expert_id"]).sort_index()
    assert len(got) == 21
    votes = signal_jobs.union_votes(spark, folder).toPandas()
    bars = signal_jobs.dominant_regime(spark, folder).toPandas().sort_values(["symbol", "ts"])
    bars["ahead"] = bars.groupby("symbol").close.shift(-15) - bars.close
    both = votes.merge(bars, on=["symbol", "ts"])
    both = both[(both.vote != 0) & both.ahead.notna() & (both.ahead != 0)]
    hit = np.sign(both.vote) == np.sign(both.ahead)
    expected = hit.groupby([both.regime_id, both.expert_id]).agg(["size", "sum"])
    for key, row in got.iterrows():
        decided, hits = expected.loc[key] if key in expected.index else (0, 0)
        assert (row.decided, row.hits) == (decided, hits)
        assert row.weight == pytest.approx(2 * hits / decided if decided else 1.0)
    path = str(tmp_path / "weight_files.parquet")
    table = spark.createDataFrame(got.reset_index())
    write_weight_version(table, path, 7)
    write_weight_version(table.withColumn("weight", F.col("weight") / 3), path, 8)
    back = parse_weight_files(spark.read.parquet(path)).toPandas()
    for version, share in ((7, 1), (8, 3)):
        own = back[back.version_id == version].set_index(["regime_id", "expert_id"]).sort_index()
        assert list(own.weight) == [w / share for w in got.weight]


def test_parity_is_exact_where_both_sides_agree(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.01")
    report = report_jobs.feature_parity_report(spark, source).toPandas().set_index("feature")
    hist = inputs.history(spark, source).toPandas()
    live = report_jobs.indicator_matrix(inputs.bars(spark, source)).toPandas()
    both = hist.merge(live, on=["symbol", "ts"], suffixes=("", "_live"))
    diff = (both.rsi_live - both.rsi).dropna()
    then = both.rsi[diff.index]
    assert len(report) == 12 and report.loc["rsi", "n"] == len(diff) > 500
    assert report.loc["rsi", "mean_diff"] == pytest.approx(diff.mean())
    assert report.loc["rsi", "drift"] == pytest.approx(diff.abs().mean() / (then.std(ddof=0) + 1e-9))
    # A made-up history that holds what the live formulas give.
    same = live.assign(ts_text=live.ts.dt.strftime("%Y-%m-%d %H:%M:%S"), **{f"regime_prob_{k}": 0.1 for k in range(7)})
    spark.createDataFrame(same[["symbol", "ts_text", *report_jobs.VALUE_COLUMNS]]).write.parquet(str(tmp_path / "history_rows.parquet"))
    shutil.copy(os.path.join(source, "bar_polls.parquet"), tmp_path)
    again = report_jobs.feature_parity_report(spark, str(tmp_path)).toPandas()
    assert (again.n > 0).all() and (again[["mean_diff", "mean_abs_diff", "drift"]] == 0).all(axis=None)


def test_backtest_of_a_trained_model(spark, data_root):
    ranked = ledger_jobs.model_backtest(spark, os.path.join(data_root, "sf0.01")).toPandas()
    for _, own in ranked.groupby("symbol"):
        assert sorted(own["rank"]) == list(range(1, len(own) + 1))
        assert own.sort_values("rank").score.is_monotonic_decreasing
    np.testing.assert_allclose(ranked.score, ranked.total_pnl / (ranked.max_drawdown + 1e-9))
    assert (ranked.total_pnl != 0).any() and pd.notna(ranked.score).all()
