"""The streamed replay against the batch replay, whatever the order of arrival."""

import os
import shutil
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from helpers import stream_files

from barwise.plans import ledger_jobs, stream_jobs
from barwise.streaming.replay import HistoryReplay


def _sorted(df):
    return df.toPandas().sort_values(["symbol", "ts", "seq"]).reset_index(drop=True)


def test_shuffled_rows_and_restarts_give_the_batch_journal(spark, data_root):
    """Rows of three made-up days in random order, with repeats and minutes that conflict."""
    source = os.path.join(data_root, "sf0.01")
    rows = pq.read_table(os.path.join(source, "history_rows.parquet")).to_pandas()
    later = [rows.assign(ts_text=(pd.to_datetime(rows.ts_text) + pd.Timedelta(days=d)).dt.strftime("%Y-%m-%d %H:%M:%S")) for d in (1, 3)]
    rows = pd.concat([rows, *later, rows.assign(symbol="OTHER")], ignore_index=True)
    conflicts = rows.iloc[::400].assign(close=lambda d: d.close * 1.01)
    rows = pd.concat([rows, conflicts, rows.iloc[::300]], ignore_index=True).sample(frac=1, random_state=5)
    folder = tempfile.mkdtemp(prefix="replay-data-")
    for name in ("model_scores", "weight_files"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), folder)
    table = pa.Table.from_pandas(rows, preserve_index=False)
    pq.write_table(table, os.path.join(folder, "history_rows.parquet"))
    files, arrived, root = stream_files(table, 3), tempfile.mkdtemp(prefix="history-"), tempfile.mkdtemp(prefix="replay-")
    for name in sorted(os.listdir(files)):  # a new run for each file
        os.link(os.path.join(files, name), os.path.join(arrived, name))
        job = HistoryReplay(spark, root, *stream_jobs._live_inputs(spark, folder))
        job.run(arrived, max_files_per_trigger=1)
    got, expected = _sorted(job.journal()), _sorted(ledger_jobs.history_replay_journal(spark, folder))
    assert len(got) == len(expected) > 1000 and set(expected.event) == {"open", "close", "status"}
    assert not got.duplicated(["symbol", "ts", "seq"]).any()
    for name in ("symbol", "ts", "seq", "regime_id", "event", "detail"):
        assert list(got[name]) == list(expected[name]), name
    for name in ("floating_pnl", "total_pnl"):
        np.testing.assert_allclose(got[name], expected[name], atol=0.011)
