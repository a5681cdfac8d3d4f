"""Technical indicators over bars, per symbol, in row order.

All smoothing is the adjusted exponential mean of
:mod:`barwise.functions.ewm` with a 400-row lookback by default and span 14
(not Wilder's 1/14) for RSI, ATR and the directional indicators. Offsets
count rows; gaps in time are never filled.

Every function takes bars ``(symbol, ts, high, low, close, tick_volume)``
with one row per ``(symbol, ts)`` and returns one row per bar. Work is split
into row blocks of each series with copied warm-up rows, so a symbol with a
third of all bars still runs in parallel.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from barwise.functions.ewm import add_ewms, warmup_rows, with_sub_blocks, sub_block, effective_length
from barwise.functions.scans import (
    DEFAULT_LAYOUT,
    PART,
    ROW,
    SeriesLayout,
    block_copies,
    number_rows,
    own_rows,
)

EPS = 1e-9
FAN_SPANS = (10, 20, 40, 80, 160, 320)
KEYS = ["symbol"]

INDICATOR_MATRIX_COLUMNS = [
    "ema_10", "ema_20", "ema_40", "ema_80", "ema_160", "ema_320",
    "ema_main", "ema_slope", "rsi", "rsi_velocity", "macd",
    "di_plus", "di_minus", "adx", "adx_diff", "atr", "atr_rel", "relative_volume",
]


def _layout(bars: DataFrame, lookback: int | None, spans: Sequence[float], passes: int, layout: SeriesLayout) -> DataFrame:
    numbered = number_rows(bars, KEYS, "ts", layout=layout)
    warm = warmup_rows(lookback, spans, passes=passes, lags=2)
    return block_copies(numbered, KEYS, before=warm, after=0, layout=layout)


def _series_window(lookback: int | None, spans: Sequence[float]) -> Window:
    """Row-order window over a block; ordered like the smoothing windows so
    that one sort serves both."""
    length = max(effective_length(s, lookback) for s in spans)
    return Window.partitionBy(F.col("symbol"), F.col(PART)).orderBy(F.col(sub_block(length)), F.col(ROW))


def ewm_column(
    bars: DataFrame,
    col: str = "close",
    span: float = 20,
    lookback: int | None = 400,
    out: str = "ema",
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """``(symbol, ts, out)`` with ``out = E_span(col)``; ``lookback=None`` uses
    all earlier rows."""
    blocked = _layout(bars.select("symbol", "ts", col), lookback, [span], 1, layout)
    res = add_ewms(blocked, [(out, F.col(col), span)], KEYS, lookback)
    return own_rows(res).select("symbol", "ts", out)


def _prepare_moves(df: DataFrame, w: Window) -> DataFrame:
    lagged = df.select(
        "*",
        F.lag("close").over(w).alias("_pc"),
        F.lag("high").over(w).alias("_ph"),
        F.lag("low").over(w).alias("_pl"),
    )
    first = F.col(ROW) == F.lit(0)
    up = F.when(first, F.lit(0.0)).otherwise(F.col("high") - F.col("_ph"))
    dn = F.when(first, F.lit(0.0)).otherwise(F.col("_pl") - F.col("low"))
    prev_close = F.when(~first, F.col("_pc"))
    moved = lagged.select(
        "*",
        F.when(first, F.lit(0.0)).otherwise(F.col("close") - F.col("_pc")).alias("_d"),
        F.greatest(
            F.col("high") - F.col("low"),
            F.abs(F.col("high") - prev_close),
            F.abs(F.col("low") - prev_close),
        ).alias("tr"),
        F.when((up > dn) & (up > 0), up).otherwise(F.lit(0.0)).alias("_dmp"),
        F.when((dn > up) & (dn > 0), dn).otherwise(F.lit(0.0)).alias("_dmm"),
    )
    return moved.drop("_pc", "_ph", "_pl")


def indicator_matrix(
    bars: DataFrame,
    lookback: int | None = 400,
    layout: SeriesLayout = DEFAULT_LAYOUT,
    keep: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """All eighteen indicator columns per bar in one pass (plus ``tr``).

    ema_10 … ema_320, ema_main (= E_20) and its one-row change ema_slope;
    rsi from span-14 means of gains and losses (first or flat rows give 0)
    and its change rsi_velocity; macd = E_12 − E_26; di_plus, di_minus from
    strictly dominant directional moves over atr; adx = E_14(dx) and its
    change adx_diff; atr = E_14(true range), atr_rel = atr / close;
    relative_volume = tick_volume over its 20-row mean (null for the first
    19 rows or a zero mean). ``keep`` lists extra bar columns to carry and
    ``columns`` limits the work to the indicators asked for (it may also ask
    for ``close_change``, the one-row change of close, 0 on the first row).
    """
    want = set(INDICATOR_MATRIX_COLUMNS if columns is None else columns)
    need_adx = bool(want & {"adx", "adx_diff"})
    need_di = need_adx or bool(want & {"di_plus", "di_minus"})
    need_atr = need_di or bool(want & {"atr", "atr_rel"})
    need_rsi = bool(want & {"rsi", "rsi_velocity"})
    specs = [(f"ema_{s}", F.col("close"), s) for s in FAN_SPANS if f"ema_{s}" in want]
    if want & {"ema_main", "ema_slope"} and "ema_20" not in want:
        specs.append(("ema_20", F.col("close"), 20))
    if "macd" in want:
        specs += [("_ema12", F.col("close"), 12), ("_ema26", F.col("close"), 26)]
    if need_rsi:
        specs += [
            ("_g", F.greatest(F.col("_d"), F.lit(0.0)), 14),
            ("_l", F.greatest(-F.col("_d"), F.lit(0.0)), 14),
        ]
    if need_atr:
        specs.append(("atr", F.col("tr"), 14))
    if need_di:
        specs += [("_pdm", F.col("_dmp"), 14), ("_mdm", F.col("_dmm"), 14)]
    spans = [s for _n, _c, s in specs] or [14]

    base = bars.select("symbol", "ts", "high", "low", "close", "tick_volume", *keep)
    blocked = _layout(base, lookback, spans, passes=2 if need_adx else 1, layout=layout)
    length = max(effective_length(s, lookback) for s in spans)
    blocked = with_sub_blocks(blocked, [length])
    w = _series_window(lookback, spans)
    out = _prepare_moves(blocked, w)
    if specs:
        out = add_ewms(out, specs, KEYS, lookback)
    derived = []
    if want & {"ema_main", "ema_slope"}:
        derived.append(F.col("ema_20").alias("ema_main"))
    if need_rsi:
        derived.append(
            (F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("_g") / (F.col("_l") + F.lit(EPS)))).alias("rsi")
        )
    if "macd" in want:
        derived.append((F.col("_ema12") - F.col("_ema26")).alias("macd"))
    if need_di:
        derived.append((F.lit(100.0) * F.col("_pdm") / (F.col("atr") + F.lit(EPS))).alias("di_plus"))
        derived.append((F.lit(100.0) * F.col("_mdm") / (F.col("atr") + F.lit(EPS))).alias("di_minus"))
    if need_atr:
        derived.append(F.try_divide(F.col("atr"), F.col("close")).alias("atr_rel"))
    if derived:
        out = out.select("*", *derived)
    if need_adx:
        out = out.withColumn(
            "_dx",
            F.lit(100.0)
            * F.abs(F.col("di_plus") - F.col("di_minus"))
            / (F.col("di_plus") + F.col("di_minus") + F.lit(EPS)),
        )
        out = add_ewms(out, [("adx", F.col("_dx"), 14)], KEYS, lookback)
    first = F.col(ROW) == F.lit(0)
    last_layer = []
    if "ema_slope" in want:
        last_layer.append(F.when(~first, F.col("ema_main") - F.lag("ema_main").over(w)).alias("ema_slope"))
    if "rsi_velocity" in want:
        last_layer.append(F.when(~first, F.col("rsi") - F.lag("rsi").over(w)).alias("rsi_velocity"))
    if "adx_diff" in want:
        last_layer.append(F.when(~first, F.col("adx") - F.lag("adx").over(w)).alias("adx_diff"))
    if "relative_volume" in want:
        vol_mean = F.avg(F.col("tick_volume").cast("double")).over(w.rowsBetween(-19, 0))
        last_layer.append(
            F.when(
                F.col(ROW) >= F.lit(19), F.try_divide(F.col("tick_volume").cast("double"), vol_mean)
            ).alias("relative_volume")
        )
    if last_layer:
        out = out.select("*", *last_layer)
    shown = [c for c in INDICATOR_MATRIX_COLUMNS if c in want]
    if "close_change" in want:
        out = out.withColumn("close_change", F.col("_d"))
        shown.append("close_change")
    return own_rows(out).select("symbol", "ts", *shown, "tr", "close", *keep)


def true_range(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """``tr``: the largest of high − low and the distances of high and low
    from the previous close; high − low on a symbol's first row."""
    numbered = number_rows(bars.select("symbol", "ts", "high", "low", "close"), KEYS, "ts", layout=layout)
    blocked = block_copies(numbered, KEYS, before=1, layout=layout)
    w = Window.partitionBy("symbol", PART).orderBy(ROW)
    prev_close = F.lag("close").over(w)
    tr = F.greatest(
        F.col("high") - F.col("low"),
        F.abs(F.col("high") - prev_close),
        F.abs(F.col("low") - prev_close),
    )
    return own_rows(blocked.withColumn("tr", tr)).select("symbol", "ts", "tr")


def relative_volume(bars: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """tick_volume over its mean on rows t−19 … t; null on the first 19 rows
    of a symbol and for a zero mean."""
    numbered = number_rows(bars.select("symbol", "ts", "tick_volume"), KEYS, "ts", layout=layout)
    blocked = block_copies(numbered, KEYS, before=19, layout=layout)
    w = Window.partitionBy("symbol", PART).orderBy(ROW).rowsBetween(-19, 0)
    mean = F.avg(F.col("tick_volume").cast("double")).over(w)
    rv = F.when(F.col(ROW) >= F.lit(19), F.try_divide(F.col("tick_volume").cast("double"), mean))
    return own_rows(blocked.withColumn("relative_volume", rv)).select("symbol", "ts", "relative_volume")
