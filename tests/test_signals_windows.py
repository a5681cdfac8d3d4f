import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwise.functions.scans import SeriesLayout, asof_join, running
from barwise.operators import signals as sig
from barwise.operators import windows as win
from barwise.sources.history import load_history
from helpers import minutes

LAYOUT = SeriesLayout(block_rows=3, chunk_seconds=120)


def test_consensus_fold_examples(spark):
    rows = [(0, 1, 0, 1.0), (-1, 1, 0, 0.0), (-1, 1, -1, -1.0), (1, 0, 0, 0.1), (-1, 0, 1, 0.9)]
    df = spark.createDataFrame(rows, "momentum int, guardian int, model int, expected double")
    for e in sig.DEFAULT_ORDER:
        df = df.withColumn(f"w_{e}", F.lit(1.0))
    got = df.select(sig.fold_consensus(sig.DEFAULT_ORDER).alias("c"), "expected").toPandas()
    np.testing.assert_allclose(got.c, got.expected, atol=1e-12)


def test_entry_threshold_before_rounding(spark):
    df = spark.createDataFrame([("A", dt.datetime(2026, 1, 1), 1.0, 0, 0.75, 0.75), ("A", dt.datetime(2026, 1, 1, 0, 1), 1.0, 0, 0.749, 0.75)],
                               "symbol string, ts timestamp, close double, regime_id int, consensus_raw double, consensus double")
    assert sig.entry_signals(df).count() == 1


def _history(spark, rows):
    cols = ["symbol", "ts_text", "close", "adx", "rsi", "atr_rel"] + [f"regime_prob_{i}" for i in range(7)]
    pdf = pd.DataFrame(rows, columns=cols)
    for c in ["ema_10", "ema_20", "ema_40", "ema_80", "ema_160", "ema_320", "di_plus", "di_minus", "macd"]:
        pdf[c] = 1.0
    return load_history(spark.createDataFrame(pdf))


def test_history_quarantine_and_signals(spark):
    p = [0.4, 0.4, 0.2, None, None, None, None]
    rows = [
        ("A", "2026-01-01 00:00:00", 100.0, 30.0, 60.0, 0.0008, *p),
        ("A", "2026-01-01 00:00:00", 100.0, 30.0, 60.0, 0.0008, *p),  # exact repeat
        ("A", "2026-01-01 00:01:00", 101.0, 30.0, 60.0, float("nan"), *[None] * 7),
        ("A", "2026-01-01 00:02:00", 101.0, 25.0, 50.0, 0.0001, *p),
        ("A", "2026-01-01 00:03:00", 99.0, 26.0, 40.0, 0.0001, *p),
        ("A", "2026-01-01 00:03:00", 98.0, 26.0, 40.0, 0.0001, *p),  # conflicting minute
        ("A", "not a time", 1.0, 1.0, 1.0, 1.0, *p),
        ("B", "2026-01-01 00:00:00", 5.0, 40.0, 40.0, 0.0014, 0, 0, 0, 0, 0, 0.9, 0.1),
        ("B", "2026-01-01 00:01:00", 4.0, 40.0, 40.0, 0.0014, *p),
    ]
    clean, quarantine = _history(spark, rows)
    assert clean.count() == 5
    assert sorted(r.reason for r in quarantine.collect()) == ["conflicting_minute", "conflicting_minute", "unparsable_ts"]
    s = sig.bar_signals(clean, LAYOUT).toPandas().set_index(["symbol", "ts"]).sort_index()
    a = s.loc["A"]
    assert list(a.regime_id) == [0, 0, 0] and list(a.confidence) == [0.4, 0.0, 0.4]
    assert list(a.is_stable) == [False, False, True]  # 0.0008 is not below the limit; NaN is unstable
    assert list(a.momentum) == [0, 1, 0]  # first row gives 0; adx 25 is not above 25
    b = s.loc["B"]
    assert list(b.gate_regime) == [0, 5] and list(b.is_stable) == [False, True]
    assert list(b.momentum) == [0, -1] and list(b.momentum_conf) == [0.0, 0.4]


def test_class_vote_meta_and_ties(spark):
    df = spark.createDataFrame([("A", dt.datetime(2026, 1, 1), "v1", [0.4, 0.4, 0.2]), ("A", dt.datetime(2026, 1, 1, 0, 1), "v1", [0.1, 0.3, 0.6])],
                               "symbol string, ts timestamp, model_version string, probs array<double>")
    got = sig.class_votes(df).orderBy("ts").collect()
    assert (got[0].vote, got[0].confidence, got[0].meta) == (0, 0.4, "class 0 at 40.00%")
    assert (got[1].vote, got[1].confidence) == (-1, 0.6)


def test_labels_and_scaling(spark):
    ts = minutes(4)
    df = spark.createDataFrame([("A", t, c, 0.001) for t, c in zip(ts, [100.0, 100.2, 100.0, 100.05])],
                               "symbol string, ts timestamp, close double, atr_rel double")
    got = win.label_fixed(df, 1, 0.001, LAYOUT).orderBy("ts").toPandas()
    assert list(got.label) == [1, 2, 0]
    z = spark.createDataFrame([([[1.0, 5.0], [2.0, 5.0], [3.0, 5.0]],)], "x array<array<double>>")
    out = win.with_zscore(z, "x", "z", 2).first().z
    np.testing.assert_allclose(np.array(out)[:, 0], [-1.2247449, 0, 1.2247449], atol=1e-6)
    assert np.allclose(np.array(out)[:, 1], 0)


def test_feature_windows_match_numpy(spark):
    rng = np.random.default_rng(2)
    n = 40
    vals = rng.normal(size=(n, 2))
    vals[17, 1] = np.nan
    pdf = pd.DataFrame({"symbol": "A", "ts": minutes(n), "a": vals[:, 0], "b": vals[:, 1]})
    df = spark.createDataFrame(pdf, "symbol string, ts timestamp, a double, b double").withColumn("b", F.nanvl("b", F.lit(None).cast("double")))
    got = win.feature_windows(df, ["a", "b"], 5, False, LAYOUT).toPandas().sort_values("ts")
    expected_ts = [pdf.ts[t] for t in range(5, n) if not np.isnan(vals[t - 5:t]).any()]
    assert list(pd.to_datetime(got.ts)) == list(pd.to_datetime(expected_ts))
    first = got.iloc[0]
    np.testing.assert_allclose(np.array(first.x), vals[0:5])


def test_sample_positions_exact_and_repeatable(spark):
    pdf = pd.DataFrame({"symbol": ["A"] * 60 + ["B"] * 50, "ts": minutes(60) + minutes(50)})
    df = spark.createDataFrame(pdf, "symbol string, ts timestamp")
    a = win.sample_positions(df, n=500, seed=3).toPandas().sort_values("sample_no")
    b = win.sample_positions(df, n=500, seed=3).toPandas().sort_values("sample_no")
    assert len(a) == 500 and list(a.sample_no) == list(range(500))
    assert a.equals(b)
    eligible = {("A", t) for t in minutes(60)[45:57]} | {("B", t) for t in minutes(50)[45:47]}
    assert set(zip(a.symbol, pd.to_datetime(a.ts).dt.to_pydatetime())) <= eligible


def test_running_and_asof_match_brute_force(spark):
    rng = np.random.default_rng(9)
    n = 300
    t = pd.Timestamp("2026-01-01") + pd.to_timedelta(np.sort(rng.integers(0, 3 * 86400, n)), unit="s")
    pdf = pd.DataFrame({"k": rng.choice(["x", "y"], n), "t": t, "v": rng.normal(size=n), "id": np.arange(n)})
    df = spark.createDataFrame(pdf, "k string, t timestamp, v double, id long")
    lay = SeriesLayout(chunk_seconds=3600)
    got = running(df, ["k"], "t", [F.col("t"), F.col("id")], [("s", "sum", F.col("v")), ("m", "max", F.col("v"))], lay).toPandas()
    pdf = pdf.sort_values(["k", "t", "id"])
    pdf["s"] = pdf.groupby("k").v.cumsum()
    pdf["m"] = pdf.groupby("k").v.cummax()
    m = got.merge(pdf, on="id", suffixes=("", "_e"))
    np.testing.assert_allclose(m.s, m.s_e, atol=1e-9)
    np.testing.assert_allclose(m.m, m.m_e)
    left = spark.createDataFrame(pdf[["k", "t", "id"]].rename(columns={"id": "lid"}), "k string, t timestamp, lid long")
    right = df.select("k", F.col("t").alias("rt"), F.col("v").alias("rv"), "id")
    j = asof_join(left, right, ["k"], "t", "rt", ["rv"], strict=True, right_order=["id"], layout=lay).toPandas()
    for r in j.sample(40, random_state=1).itertuples():
        cand = pdf[(pdf.k == r.k) & (pdf.t < r.t)].sort_values(["t", "id"])
        exp = cand.v.iloc[-1] if len(cand) else np.nan
        assert (np.isnan(exp) and pd.isna(r.rv)) or r.rv == pytest.approx(exp)
