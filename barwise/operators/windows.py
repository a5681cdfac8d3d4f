"""Labels and fixed-length feature windows for training and live scoring.

Rows of a symbol are numbered ``t = 0, 1, …`` in time order; offsets count
rows, not minutes. Each series is cut into row blocks that carry the rows
they need from their neighbours (``length`` rows back for windows,
``horizon`` rows ahead for labels), so windows are built where the data
already is and never gathered into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from barwise.functions.scans import (
    DEFAULT_LAYOUT,
    PART,
    ROW,
    SeriesLayout,
    block_copies,
    block_window,
    number_rows,
    own_rows,
)
from barwise.sources.history import EMA_COLUMNS, INDICATOR_COLUMNS

KEYS = ["symbol"]
ZSCORE_EPS = 1e-8


@dataclass(frozen=True)
class Preset:
    """A training-set recipe: features, window length, label and scaling."""

    name: str
    columns: tuple[str, ...]
    length: int
    horizon: int
    label: str  # "fixed" or "atr"
    threshold: float  # fixed threshold, or multiple of atr_rel
    scaling: str  # "anchor_all", "anchor_first6" or "zscore"


PRESETS = {
    "fan": Preset("fan", tuple(EMA_COLUMNS), 30, 15, "fixed", 0.001, "anchor_all"),
    "hybrid": Preset("hybrid", tuple(EMA_COLUMNS + ["rsi", "atr_rel"]), 60, 15, "atr", 1.5, "anchor_first6"),
    "full": Preset("full", tuple(INDICATOR_COLUMNS), 45, 3, "atr", 2.274, "zscore"),
}


def series_blocks(df: DataFrame, before: int, after: int, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Numbers each symbol's rows and cuts them into blocks with ``before``
    warm-up and ``after`` look-ahead rows copied in."""
    return block_copies(number_rows(df, KEYS, "ts", layout=layout), KEYS, before=before, after=after, layout=layout)


def forward_return_col(w: Window, horizon: int) -> Column:
    """``(close[t+h] − close[t]) / close[t]``; null without row t+h or for a
    zero close."""
    return F.try_divide(F.lead("close", horizon).over(w) - F.col("close"), F.col("close"))


def label_col(r: Column, threshold: Column) -> Column:
    """1 above the threshold, 2 below its negative, else 0 (strict tests)."""
    return F.when(r > threshold, F.lit(1)).when(r < -threshold, F.lit(2)).otherwise(F.lit(0)).cast("tinyint")


def forward_return(history: DataFrame, horizon: int = 15, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    blocked = series_blocks(history.select("symbol", "ts", "close"), 0, horizon, layout)
    out = blocked.withColumn("fwd_return", forward_return_col(block_window(KEYS), horizon))
    return own_rows(out).select("symbol", "ts", "fwd_return")


def label_fixed(history: DataFrame, horizon: int = 15, threshold: float = 0.001, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Label per row with a row ``horizon`` ahead, against a fixed threshold."""
    blocked = series_blocks(history.select("symbol", "ts", "close"), 0, horizon, layout)
    w = block_window(KEYS)
    out = blocked.select(
        "*",
        F.lead(ROW, horizon).over(w).isNotNull().alias("_has"),
        forward_return_col(w, horizon).alias("_r"),
    )
    out = own_rows(out.filter(F.col("_has")))
    return out.select("symbol", "ts", label_col(F.col("_r"), F.lit(threshold)).alias("label"))


def label_atr(history: DataFrame, horizon: int = 3, mult: float = 2.274, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Label per row with a row ``horizon`` ahead and a known ``atr_rel``,
    against ``atr_rel · mult``."""
    blocked = series_blocks(history.select("symbol", "ts", "close", "atr_rel"), 0, horizon, layout)
    w = block_window(KEYS)
    out = blocked.select(
        "*",
        F.lead(ROW, horizon).over(w).isNotNull().alias("_has"),
        forward_return_col(w, horizon).alias("_r"),
    )
    out = own_rows(out.filter(F.col("_has") & F.col("atr_rel").isNotNull()))
    return out.select(
        "symbol", "ts", label_col(F.col("_r"), F.col("atr_rel") * F.lit(mult)).alias("label")
    )


def window_columns(w: Window, columns: Sequence[str], length: int, include_current: bool) -> tuple[Column, Column, Column]:
    """The window array (oldest row first), its completeness and its
    freedom from nulls, over a block window in row order."""
    lo, hi = (-(length - 1), 0) if include_current else (-length, -1)
    frame = w.rowsBetween(lo, hi)
    row = F.array(*[F.col(c).cast("double") for c in columns])
    has_null = F.greatest(*[F.col(c).isNull().cast("int") for c in columns]) if len(columns) > 1 else F.col(columns[0]).isNull().cast("int")
    x = F.collect_list(row).over(frame)
    complete = F.col(ROW) >= F.lit(length - 1 if include_current else length)
    clean = F.coalesce(F.sum(has_null).over(frame), F.lit(0)) == F.lit(0)
    return x, complete, clean


def feature_windows(
    history: DataFrame,
    columns: Sequence[str] = INDICATOR_COLUMNS,
    length: int = 45,
    include_current: bool = False,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """``(symbol, ts, x)``: for each row whose window (rows t−n … t−1, or
    t−n+1 … t with ``include_current``) is complete and null-free, the
    window as ``length`` arrays of the columns, oldest first."""
    blocked = series_blocks(history.select("symbol", "ts", *columns), length, 0, layout)
    x, complete, clean = window_columns(block_window(KEYS), columns, length, include_current)
    out = blocked.select("symbol", "ts", ROW, PART, "_own", x.alias("x"), complete.alias("_complete"), clean.alias("_clean"))
    return own_rows(out.filter(F.col("_complete") & F.col("_clean"))).select("symbol", "ts", "x")


def with_zscore(df: DataFrame, x_col: str, out_col: str, n_cols: int) -> DataFrame:
    """Adds ``out_col``: each feature column of the window array ``x_col``
    standardised with its mean and population standard deviation (+1e-8).

    The oldest row is subtracted first, so a constant column gives exact zeros.
    Means and deviations are computed once per window into one statistics
    column that the element-wise step reads twice, which keeps the optimiser
    from inlining them into the per-element lambda.
    """
    oldest = F.col(x_col)[0]
    df = df.withColumn("_zx", F.transform(F.col(x_col), lambda r: F.zip_with(r, oldest, lambda v, o: v - o)))
    x = F.col("_zx")
    n = F.size(x).cast("double")

    def column_sum(j: int) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda acc, r: acc + r[j])

    with_means = df.withColumn("_zmeans", F.array(*[column_sum(j) / n for j in range(n_cols)]))
    means = F.col("_zmeans")

    def column_ss(j: int) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda acc, r: acc + (r[j] - means[j]) * (r[j] - means[j]))

    stds = F.array(*[F.sqrt(column_ss(j) / n) for j in range(n_cols)])
    with_stats = with_means.withColumn("_zstats", F.concat(means, stds))
    stats = F.col("_zstats")
    mean_part = F.slice(stats, 1, n_cols)
    std_part = F.slice(stats, n_cols + 1, n_cols)
    z = F.transform(
        x,
        lambda r: F.zip_with(
            F.zip_with(r, mean_part, lambda v, m: v - m),
            std_part,
            lambda d, s: d / (s + F.lit(ZSCORE_EPS)),
        ),
    )
    return with_stats.withColumn(out_col, z).drop("_zx", "_zmeans", "_zstats")


def anchor(x: Column, n_scaled: int | None = None) -> Column:
    """``(x − a) / a`` with ``a`` the first feature of the oldest row; only the
    first ``n_scaled`` columns when given."""
    a = x[0][0]
    if n_scaled is None:
        return F.transform(x, lambda r: F.transform(r, lambda v: (v - a) / a))
    return F.transform(
        x, lambda r: F.transform(r, lambda v, j: F.when(j < F.lit(n_scaled), (v - a) / a).otherwise(v))
    )


def zscore_windows(history: DataFrame, columns: Sequence[str] = INDICATOR_COLUMNS, length: int = 45,
                   include_current: bool = True, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Windows standardised per feature (live form by default)."""
    wins = feature_windows(history, columns, length, include_current, layout)
    return with_zscore(wins, "x", "z", len(columns)).select("symbol", "ts", "z")


def anchor_windows(history: DataFrame, columns: Sequence[str] = EMA_COLUMNS, length: int = 30,
                   include_current: bool = False, version: int = 1,
                   layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Windows scaled by their oldest first feature; windows whose anchor
    is 0 are dropped. Version 1 scales all columns, version 2 the six EMAs."""
    wins = feature_windows(history, columns, length, include_current, layout)
    wins = wins.filter(F.col("x")[0][0] != F.lit(0.0))
    return wins.select("symbol", "ts", anchor(F.col("x"), None if version == 1 else 6).alias("x"))


def training_set(history: DataFrame, preset: Preset | str, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Labelled, scaled windows of a preset: one row per ``t`` with
    ``length <= t < N − horizon``, a defined label and a null-free window.

    Columns: preset, symbol, ts, x (array<array<float>>), label (tinyint).
    """
    p = PRESETS[preset] if isinstance(preset, str) else preset
    cols = list(p.columns)
    need = sorted(set(cols + ["close", "atr_rel"]))
    blocked = series_blocks(history.select("symbol", "ts", *need), p.length, p.horizon, layout)
    w = block_window(KEYS)
    x, complete, clean = window_columns(w, cols, p.length, include_current=False)
    r = forward_return_col(w, p.horizon)
    thr = F.lit(p.threshold) if p.label == "fixed" else F.col("atr_rel") * F.lit(p.threshold)
    defined = F.lead(ROW, p.horizon).over(w).isNotNull() & r.isNotNull()
    if p.label == "atr":
        defined = defined & F.col("atr_rel").isNotNull()
    out = blocked.select(
        "symbol", "ts", ROW, PART, "_own",
        x.alias("x"), complete.alias("_complete"), clean.alias("_clean"),
        defined.alias("_defined"), label_col(r, thr).alias("label"),
    )
    out = own_rows(out.filter(F.col("_complete") & F.col("_clean") & F.col("_defined")))
    if p.scaling == "zscore":
        out = with_zscore(out, "x", "_scaled", len(cols))
        scaled = F.col("_scaled")
    else:
        out = out.filter(F.col("x")[0][0] != F.lit(0.0))
        scaled = anchor(F.col("x"), None if p.scaling == "anchor_all" else 6)
    return out.select(
        F.lit(p.name).alias("preset"),
        "symbol",
        "ts",
        scaled.cast("array<array<float>>").alias("x"),
        F.col("label").cast("tinyint"),
    )


def holdout_split(samples: DataFrame, fraction: float = 0.1, layout: SeriesLayout = DEFAULT_LAYOUT,
                  keys: Sequence[str] = ("symbol",), keep_position: bool = False) -> DataFrame:
    """Adds ``split``: the last ``fraction`` of each key's samples by ts is
    'validation' (from ``floor(m·(1 − fraction))`` on), the rest 'train'.
    With ``keep_position`` the sample's zero-based position (``_row``) and
    its key's training count (``_n_train``) are kept."""
    keys = list(keys)
    numbered = number_rows(samples, keys, "ts", layout=layout)
    counts = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    cut = F.floor(F.col("_m") * F.lit(1.0 - fraction))
    out = (
        numbered.join(counts, keys)
        .withColumn("split", F.when(F.col(ROW) >= cut, F.lit("validation")).otherwise(F.lit("train")))
        .withColumn("_n_train", cut.cast("long"))
        .drop("_m")
    )
    return out if keep_position else out.drop(ROW, "_n_train")


def label_balance(split_samples: DataFrame, group: Sequence[str] = ("preset", "split")) -> DataFrame:
    """Class counts and the majority-class rate per group."""
    agg = split_samples.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("label") == 0, 1)).alias("n_flat"),
        F.count(F.when(F.col("label") == 1, 1)).alias("n_up"),
        F.count(F.when(F.col("label") == 2, 1)).alias("n_down"),
    )
    return agg.withColumn(
        "majority_rate", F.greatest("n_flat", "n_up", "n_down") / F.col("n")
    )


def sample_positions(
    history: DataFrame,
    n: int = 150_000,
    seed: int = 7,
    first: int = 45,
    horizon: int = 3,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Exactly ``n`` eligible ``(symbol, ts)`` positions, drawn uniformly with
    replacement over all symbols: ``first <= t < N − horizon``.

    Eligible rows get a global position from per-symbol offsets (a small
    table with one row per symbol); ``spark.range(n)`` hashes each sample
    number with the seed to a position, and an equi-join on the position
    fetches the row. The same seed gives the same rows.
    """
    spark = history.sparkSession
    numbered = number_rows(history.select("symbol", "ts"), KEYS, "ts", layout=layout)
    counts = history.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_e", F.greatest(F.col("_n") - F.lit(first + horizon), F.lit(0)))
    w = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_e").over(w), F.lit(0)))
    total = offsets.agg(F.sum("_e")).first()[0] or 0
    if total == 0:
        return spark.createDataFrame([], "sample_no bigint, symbol string, ts timestamp")
    eligible = (
        numbered.join(offsets, "symbol")
        .filter((F.col(ROW) >= F.lit(first)) & (F.col(ROW) < F.col("_n") - F.lit(horizon)))
        .select("symbol", "ts", (F.col("_off") + F.col(ROW) - F.lit(first)).alias("_gp"))
    )
    draws = spark.range(n).select(
        F.col("id").alias("sample_no"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(int(total))).alias("_gp"),
    )
    return draws.join(eligible, "_gp").select("sample_no", "symbol", "ts")
