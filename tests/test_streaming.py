import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwise.operators import ledger as led
from barwise.operators.signals import class_votes, live_signals
from barwise.sources.bars import completed_bars, first_seen_bars, ohlc_from_ticks
from barwise.sources.scores import clean_scores
from barwise.sources.weights import parse_weight_files
from barwise.streaming import ingest, live


def _split_files(table: pa.Table, parts: int) -> str:
    """Writes ``table`` as ``parts`` Parquet files in row order, oldest first."""
    out = tempfile.mkdtemp(prefix="stream-in-")
    size = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def _frame(df):
    return df.toPandas().sort_values(list(df.columns[:2])).reset_index(drop=True)


@pytest.fixture(scope="module")
def polls(spark, tiny_dir):
    table = pq.read_table(os.path.join(tiny_dir, "bar_polls.parquet"))
    return table.take(pa.compute.sort_indices(table, [("polled_at", "ascending")]))


def test_poll_ingest_equals_batch_across_batches_and_restart(spark, polls, tiny_dir):
    src = _split_files(polls, 5)
    root = tempfile.mkdtemp(prefix="ingest-")
    first_files = sorted(os.listdir(src))[:2]
    half = tempfile.mkdtemp(prefix="stream-half-")
    for f in first_files:
        os.link(os.path.join(src, f), os.path.join(half, f))
    job = ingest.PollIngest(spark, root)
    job.run(half, max_files_per_trigger=1)
    for f in sorted(os.listdir(src))[2:]:
        os.link(os.path.join(src, f), os.path.join(half, f))
    job.run(half, max_files_per_trigger=1)
    got = _frame(job.table())
    exp = _frame(completed_bars(spark.read.parquet(os.path.join(tiny_dir, "bar_polls.parquet")), strict_validity=True).drop("polled_at"))
    assert len(job.log.batch_ids()) == 5
    pd.testing.assert_frame_equal(got[exp.columns], exp, check_dtype=False)


def test_first_per_bar_stream_equals_batch(spark, polls, tiny_dir):
    src = _split_files(polls, 4)
    got = _frame(ingest.first_per_bar_stream(spark, src, tempfile.mkdtemp(), max_files_per_trigger=1))
    exp = _frame(first_seen_bars(spark.read.parquet(os.path.join(tiny_dir, "bar_polls.parquet"))))
    pd.testing.assert_frame_equal(got[exp.columns], exp, check_dtype=False)


def test_tick_bars_equal_batch_bars(spark, tiny_dir):
    ticks = pq.read_table(os.path.join(tiny_dir, "ticks.parquet"))
    src = _split_files(ticks, 4)
    job = ingest.TickBars(spark, tempfile.mkdtemp())
    job.run(src, max_files_per_trigger=1)
    job.drain()
    assert job.late_counts().agg(F.sum("late")).first()[0] == 0
    got = _frame(job.table().select("symbol", "ts", "open", "high", "low", "close", "tick_volume", "volume"))
    exp = _frame(ohlc_from_ticks(spark.read.parquet(os.path.join(tiny_dir, 'ticks.parquet')), 1).drop("interval_minutes"))
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)


def test_tick_bars_built_in_several_runs_hold_every_tick_once(spark, tiny_dir):
    ticks = pq.read_table(os.path.join(tiny_dir, "ticks.parquet"))
    late = np.arange(ticks.num_rows) % 50 == 7  # these arrive after all others
    src = _split_files(pa.concat_tables([ticks.filter(pa.array(~late)), ticks.filter(pa.array(late))]), 4)
    arrived, root = tempfile.mkdtemp(prefix="stream-part-"), tempfile.mkdtemp()
    for file in sorted(os.listdir(src)):
        os.link(os.path.join(src, file), os.path.join(arrived, file))
        got = _frame(ingest.tick_bar_build(spark, arrived, root))
        exp = _frame(ohlc_from_ticks(spark.read.parquet(arrived), 1).drop("interval_minutes"))
        pd.testing.assert_frame_equal(got, exp, check_dtype=False)
    assert ingest.TickBars(spark, root).late_counts().agg(F.sum("late")).first()[0] > 0


def test_live_stream_equals_batch(spark, tiny_dir, polls):
    votes = class_votes(clean_scores(spark.read.parquet(os.path.join(tiny_dir, "model_scores.parquet"))))
    weights = parse_weight_files(spark.read.parquet(os.path.join(tiny_dir, "weight_files.parquet")))
    src = _split_files(polls, 3)
    job = live.LiveStream(spark, tempfile.mkdtemp(), votes, weights)
    job.run(src, max_files_per_trigger=1)
    got = _frame(job.signal_table().select(*live.SIGNAL_COLUMNS))
    bars = completed_bars(spark.read.parquet(os.path.join(tiny_dir, "bar_polls.parquet")), strict_validity=True)
    batch_sig = live_signals(bars, votes, weights)
    exp = _frame(batch_sig.select(*live.SIGNAL_COLUMNS))
    assert len(got) == len(exp)
    for c in ["rsi", "adx", "atr_rel", "consensus"]:
        np.testing.assert_allclose(got[c].to_numpy(float), exp[c].to_numpy(float), rtol=1e-9, equal_nan=True)
    assert list(got.action.fillna("")) == list(exp.action.fillna(""))
    ev = job.ledger().events.toPandas().sort_values(["symbol", "ts", "event"]).reset_index(drop=True)
    exp_ev = led.live_ledger(batch_sig).events.toPandas().sort_values(["symbol", "ts", "event"]).reset_index(drop=True)
    assert len(ev) == len(exp_ev)
    np.testing.assert_allclose(ev.pnl.to_numpy(float), exp_ev.pnl.to_numpy(float), equal_nan=True)
    assert list(ev.reason.fillna("")) == list(exp_ev.reason.fillna(""))


def test_history_replay_stream_equals_batch(spark, tiny_dir):
    from barwise.sources.history import history

    table = pq.read_table(os.path.join(tiny_dir, "history_rows.parquet"))
    src = _split_files(table, 3)
    got = _frame(ingest.bar_stream(spark, src, tempfile.mkdtemp(), max_files_per_trigger=1))
    exp = _frame(history(spark.read.parquet(os.path.join(tiny_dir, "history_rows.parquet")),
                         ["close", "adx", "rsi", "atr_rel"]))
    pd.testing.assert_frame_equal(got, exp, check_dtype=False)
