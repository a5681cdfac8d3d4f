"""Label, window and training-set jobs over the historical dataset."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import windows as win
from barwise.plans import inputs
from barwise.session import work_dir
from barwise.sources.archive import read_training_set, record_counts, write_training_set


def forward_return(spark: SparkSession, data_dir: str, horizon: int = 15) -> DataFrame:
    """Relative change of close to the bar ``horizon`` rows ahead."""
    return win.forward_return(inputs.history(spark, data_dir), horizon)


def label_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up/down/flat label against a fixed 0.1% threshold, 15 rows ahead."""
    return win.label_fixed(inputs.history(spark, data_dir), 15, 0.001)


def label_atr(spark: SparkSession, data_dir: str, horizon: int = 3, mult: float = 2.274) -> DataFrame:
    """Up/down/flat label against a volatility-scaled threshold."""
    return win.label_atr(inputs.history(spark, data_dir), horizon, mult)


def feature_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """45-row windows of the twelve model features, excluding the current row."""
    return win.feature_windows(inputs.history(spark, data_dir), win.PRESETS["full"].columns, 45, False)


def zscore_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-form 45-row windows standardised per feature."""
    return win.zscore_windows(inputs.history(spark, data_dir), win.PRESETS["full"].columns, 45, True)


def anchor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-row EMA-fan windows scaled by their oldest first value."""
    return win.anchor_windows(inputs.history(spark, data_dir))


def sample_windows(spark: SparkSession, data_dir: str, n: int = 150_000, seed: int = 7) -> DataFrame:
    """150,000 training positions drawn uniformly with replacement."""
    return win.sample_positions(inputs.history(spark, data_dir), n, seed)


def _training_sets(spark: SparkSession, data_dir: str, presets=("fan", "hybrid", "full")) -> DataFrame:
    hist = inputs.history(spark, data_dir)
    out = None
    for p in presets:
        ds = win.training_set(hist, p)
        out = ds if out is None else out.unionByName(ds)
    return out


def training_set_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Builds all three presets, stores them as a compressed archive with row
    counts per preset and label, and returns the stored rows of the full one."""
    path = out_path or os.path.join(work_dir(spark, "training_set"), "archive")
    write_training_set(_training_sets(spark, data_dir), path)
    stored = read_training_set(spark, path)
    record_counts(stored).write.mode("overwrite").parquet(path + "_counts")
    return stored.filter(F.col("preset") == "full")


def training_set_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full preset written to the archive and read back with its schema."""
    path = os.path.join(work_dir(spark, "training_roundtrip"), "archive")
    write_training_set(win.training_set(inputs.history(spark, data_dir), "full"), path)
    return read_training_set(spark, path)


def holdout_split(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Full-preset samples marked train or validation, the last tenth per symbol."""
    ds = win.training_set(inputs.history(spark, data_dir), "full").select("symbol", "ts")
    return win.holdout_split(ds, fraction).select("symbol", "ts", "split")


def label_balance(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Class counts and majority rate per preset and split."""
    ds = _training_sets(spark, data_dir).select("preset", "symbol", "ts", "label")
    split = win.holdout_split(ds, fraction, keys=("preset", "symbol"))
    return win.label_balance(split)
