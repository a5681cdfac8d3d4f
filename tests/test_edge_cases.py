"""Worked examples of clauses that ordinary data seldom meets."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barwise.operators import ledger, signals, windows
from barwise.plans import indicator_jobs
from barwise.sources.messages import channel, parsed_messages
from barwise.sources.weights import parse_weight_files

START = dt.datetime(2024, 3, 4, 9)
MINUTE = dt.timedelta(minutes=1)


def test_numeric_symbols_stay_text(spark, tmp_path):
    bars = [("005930", int(START.timestamp()) + 60 * i, 1.0, 2.0, 0.5, 1.5, 10, 1, 0, START + i * MINUTE) for i in range(30)]
    schema = "symbol string, time bigint, open double, high double, low double, close double, tick_volume bigint, spread int, real_volume bigint, polled_at timestamp"
    spark.createDataFrame(bars, schema).write.parquet(os.path.join(tmp_path, "bar_polls.parquet"))
    matrix = indicator_jobs.indicator_matrix_job(spark, str(tmp_path))
    assert {r.symbol for r in matrix.select("symbol").distinct().collect()} == {"005930"}


def test_constant_column_standardises_to_zero(spark):
    x = [[91234.57, float(i % 7)] for i in range(45)]
    z = windows.with_zscore(spark.createDataFrame([(x,)], "x array<array<double>>"), "x", "z", 2).first().z
    assert [row[0] for row in z] == [0.0] * 45
    column = [row[1] for row in x]
    mean = sum(column) / 45
    deviation = (sum((v - mean) ** 2 for v in column) / 45) ** 0.5
    assert [row[1] for row in z] == pytest.approx([(v - mean) / (deviation + 1e-8) for v in column])


@pytest.mark.parametrize("vote", [0.5, 1.7, 2, -3])
def test_votes_outside_the_range_are_rejected(spark, vote):
    bars = spark.createDataFrame([("A", START)], "symbol string, ts timestamp")
    with pytest.raises(Exception, match="outside -1, 0, 1"):
        signals.expert_votes(bars, "own", F.lit(vote)).collect()


def test_text_after_a_json_object_is_invalid(spark):
    bodies = ['{"0": {"momentum": 2.0}}', '{"0": {"momentum": 2.0}} x', '{"0": {"momentum": 2.0}', "{}", "", '{"0": {}},{"1": {}}']
    files = spark.createDataFrame([(i, START, b) for i, b in enumerate(bodies)], "version_id long, written_at timestamp, body string")
    assert [(r.version_id, r.weight) for r in parse_weight_files(files).collect()] == [(0, 2.0)]
    log = spark.createDataFrame([(i, "votes", "A", START, b) for i, b in enumerate(bodies)], "msg_id long, channel string, symbol string, received_at timestamp, payload string")
    assert {r.msg_id for r in parsed_messages(log).where("valid").collect()} == {0, 3}


def test_symbols_too_short_to_trade_score_zero(spark):
    scores = spark.createDataFrame([(1, "A", 3.0, 1.0, 3.0)], "param_id long, symbol string, total_pnl double, max_drawdown double, score double")
    params = spark.createDataFrame([(1,), (2,)], "param_id long")
    history = spark.createDataFrame([("A",), ("B",), ("B",)], "symbol string")
    rows = {(r.param_id, r.symbol): r.score for r in ledger.with_idle_symbols(scores, params, history).collect()}
    assert rows == {(1, "A"): 3.0, (2, "A"): 0.0, (1, "B"): 0.0, (2, "B"): 0.0}


def test_invalid_scores_beside_a_valid_one_change_nothing(spark):
    """Made-up rows of one bar: NaN, nulls, two and four values, and an older model."""
    import datetime as dt

    from barwise.sources.scores import clean_scores

    ts, nan = dt.datetime(2026, 3, 2), float("nan")
    rows = [("A", "2", [nan, 0.5, 0.5]), ("A", "2", [0.9, 0.1]), ("A", "2", [0.9, 0.0, 0.1, 0.0]), ("A", "2", None), ("A", "2", [None, 0.5, 0.5]),
            ("A", "2", [0.25, 0.25, 0.5]), ("A", "2", [0.25, 0.5, 0.25]), ("A", "1", [1.0, 0.0, 0.0]), ("B", "1", [1.0, 0.0, 0.0]), ("B", "2", [nan, 0.0, 1.0])]
    scores = spark.createDataFrame([(s, ts, v, p) for s, v, p in rows], "symbol string, ts timestamp, model_version string, probs array<float>")
    assert [(r.symbol, r.model_version, r.probs) for r in clean_scores(scores).collect()] == [("A", "2", [0.25, 0.5, 0.25])]


def test_text_after_a_json_object_makes_it_invalid(spark):
    from pyspark.sql import functions as F

    from barwise.sources.messages import is_json_object

    good = ['{"a": 1}', ' {"a": "]"} ', "{}", '{"a": [1, {"b": 2}]}']
    bad = ['{"a": 1}]', '{"a": 1}] x', '{"a": 1},5]', '{"a": 1} x', '{"a": 1}{}', '{"a": 1', "[1]", "1", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert {r.t for r in df.filter(is_json_object(F.col("t"))).collect()} == set(good)
