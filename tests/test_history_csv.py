import os
import tempfile

import numpy as np

from barwise.sources.history import load_history, read_history_csv_file, write_history_csv


def test_history_csv_round_trip(spark, tiny_dir):
    raw = spark.read.parquet(os.path.join(tiny_dir, "history_rows.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="hist-csv-"), "history")
    write_history_csv(raw, path)
    clean, quarantine = read_history_csv_file(spark, path)
    exp_clean, exp_q = load_history(raw)
    a = clean.toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    b = exp_clean.toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert len(a) == len(b) and quarantine.count() == exp_q.count()
    for c in a.columns[2:]:
        np.testing.assert_allclose(a[c].to_numpy(float), b[c].to_numpy(float), equal_nan=True)


def test_history_csv_column_subset(spark, tiny_dir):
    raw = spark.read.parquet(os.path.join(tiny_dir, "history_rows.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="hist-csv-"), "history")
    write_history_csv(raw, path)
    clean, _ = read_history_csv_file(spark, path, ["close", "rsi"])
    assert clean.columns == ["symbol", "ts", "close", "rsi"]
