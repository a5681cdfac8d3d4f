import numpy as np
import pandas as pd
import pytest

from barwise.functions.scans import SeriesLayout
from barwise.operators.indicators import ewm_column, indicator_matrix, relative_volume, true_range
from helpers import bars_frame, ewm_brute, minutes


def _series(spark, values, symbol="AAA"):
    ts = minutes(len(values))
    rows = [(symbol, t, v + 1, v - 1, v, 10) for t, v in zip(ts, values)]
    return bars_frame(spark, rows)


@pytest.mark.parametrize("lookback,block_rows", [(5, 7), (5, 3), (400, 500_000), (None, 11)])
def test_ewm_matches_defining_sum_across_block_edges(spark, lookback, block_rows):
    rng = np.random.default_rng(3)
    x = 100 + np.cumsum(rng.normal(size=60))
    df = _series(spark, x).unionByName(_series(spark, x[::-1] * 2, "BBB"))
    layout = SeriesLayout(block_rows=block_rows, chunk_seconds=600)
    span = 4 if lookback == 5 else 20
    got = ewm_column(df, "close", span, lookback, layout=layout).toPandas().sort_values(["symbol", "ts"])
    exp_a = ewm_brute(x, span, lookback)
    exp_b = ewm_brute(x[::-1] * 2, span, lookback)
    np.testing.assert_allclose(got[got.symbol == "AAA"].ema.to_numpy(), exp_a, rtol=1e-12)
    np.testing.assert_allclose(got[got.symbol == "BBB"].ema.to_numpy(), exp_b, rtol=1e-12)


def test_ewm_first_row_and_constant_series(spark):
    df = _series(spark, [7.0] * 30)
    got = ewm_column(df, "close", 320).toPandas()
    assert np.allclose(got.ema, 7.0)


def test_worked_indicator_example(spark):
    # Four bars with hand-checked indicator values.
    rows = [
        ("AAA", t, float(h), float(l), float(c), 1)
        for t, (h, l, c) in zip(minutes(4), [(101, 99, 100), (103, 100, 102), (102, 98, 99), (105, 101, 104)])
    ]
    df = bars_frame(spark, rows)
    got = indicator_matrix(df).toPandas().sort_values("ts").reset_index(drop=True)
    exp = {
        "ema_10": [100.0, 101.1, 100.2558, 101.4894],
        "rsi": [0.0, 100.0, 36.6197, 71.4355],
        "macd": [0.0, 0.0449, -0.0359, 0.1088],
        "tr": [2, 3, 4, 6],
        "atr": [2.0, 2.5357, 3.0951, 3.9838],
        "di_plus": [0.0, 42.2535, 21.3933, 34.5742],
        "di_minus": [0.0, 0.0, 24.6846, 13.3109],
        "adx": [0.0, 53.5714, 35.8356, 38.4571],
    }
    for col, vals in exp.items():
        np.testing.assert_allclose(got[col].to_numpy(), vals, atol=1e-4, err_msg=col)
    assert got.ema_slope.isna()[0] and got.rsi_velocity.isna()[0] and got.adx_diff.isna()[0]


def test_indicator_matrix_independent_of_blocks(spark, tiny_dir):
    from barwise.sources.bars import completed_bars

    bars = completed_bars(spark.read.parquet(f"{tiny_dir}/bar_polls.parquet"))
    a = indicator_matrix(bars).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    b = indicator_matrix(bars, layout=SeriesLayout(block_rows=97, chunk_seconds=900)).toPandas()
    b = b.sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert len(a) == len(b) == bars.count()
    for col in ["ema_320", "rsi", "adx", "atr_rel", "relative_volume", "adx_diff"]:
        np.testing.assert_allclose(a[col].to_numpy(float), b[col].to_numpy(float), rtol=1e-10, equal_nan=True)


def test_true_range_and_relative_volume(spark):
    rows = [("AAA", t, 10.0 + i % 3, 9.0, 9.5 + (i % 2), i + 1) for i, t in enumerate(minutes(25))]
    df = bars_frame(spark, rows)
    tr = true_range(df).toPandas().sort_values("ts").tr.to_numpy()
    pdf = pd.DataFrame(rows, columns=["s", "ts", "h", "l", "c", "v"])
    pc = pdf.c.shift()
    exp = np.nanmax(np.vstack([pdf.h - pdf.l, (pdf.h - pc).abs(), (pdf.l - pc).abs()]), axis=0)
    np.testing.assert_allclose(tr, exp)
    rv = relative_volume(df).toPandas().sort_values("ts").relative_volume.to_numpy(float)
    exp_rv = pdf.v / pdf.v.rolling(20).mean()
    np.testing.assert_allclose(rv, exp_rv.to_numpy(float), equal_nan=True)
