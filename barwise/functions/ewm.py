"""Adjusted exponential means with a row lookback, as window expressions.

``E_s(x)[t] = sum_{k<m} r^k x[t-k] / sum_{k<m} r^k`` with ``r = 1 - 2/(s+1)``
and ``m = min(lookback, t + 1)``. Spark has no such function, and a fold
over a 400-row frame costs 400 steps per row. Instead rows are cut into
sub-blocks of ``L = lookback`` rows (aligned on the series row number), and
for row ``t`` at offset ``i`` of sub-block ``b``:

* ``P(t) = r^i * sum_{j in b, j<=t} x_j r^{-i_j}`` (running sum inside b);
* the part of the window in sub-block ``b-1`` is ``r^{i+1} * S(t-L+1)``,
  where ``S(j) = sum_{j' in b-1, j'>=j} x_j' r^{L-1-i_j'}`` is a suffix sum,
  read with ``lag(S, L-1)``.

Every term stays within ``[r^{L-1}, r^{-(L-1)}]`` of its input, so nothing
overflows for spans above about 1.5; smaller spans use explicit lags, which
are short because their weights vanish within a few rows. The input needs
the row-number layout of :func:`barwise.functions.scans.block_copies` with at
least ``2 * L`` warm-up rows per smoothing pass.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from barwise.functions.scans import PART, ROW

# Weights below this share of the total are treated as zero when the
# lookback is unbounded.
NEGLIGIBLE_WEIGHT = 1e-17


def decay(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def effective_length(span: float, lookback: int | None) -> int:
    """Rows that carry weight: the lookback, or for an unbounded lookback the
    rows until the weight falls below :data:`NEGLIGIBLE_WEIGHT`."""
    r = decay(span)
    if lookback is not None:
        return int(lookback)
    if r <= 0.0:
        return 1
    return max(1, int(math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(r))) + 1)


def warmup_rows(lookback: int | None, spans: Sequence[float], passes: int = 1, lags: int = 1) -> int:
    """Warm-up rows a block needs so that ``passes`` chained means are exact."""
    length = max(effective_length(s, lookback) for s in spans)
    return (passes + 1) * length + lags


def sub_block(length: int) -> str:
    return f"_sub{length}"


def with_sub_blocks(df: DataFrame, lengths: Sequence[int]) -> DataFrame:
    for length in sorted(set(lengths)):
        name = sub_block(length)
        if name not in df.columns:
            df = df.withColumn(name, F.floor(F.col(ROW) / F.lit(float(length))))
    return df


def add_ewms(
    df: DataFrame,
    specs: Sequence[tuple[str, Column, float]],
    keys: Sequence[str],
    lookback: int | None = 400,
) -> DataFrame:
    """Adds one column per ``(name, input, span)`` holding ``E_span(input)``.

    ``df`` must carry ``_row`` and ``_part``. Null inputs count as 0.
    """
    keys = list(keys)
    out = df
    lengths = [effective_length(s, lookback) for _n, _c, s in specs]
    out = with_sub_blocks(out, [L for L, (_n, _c, s) in zip(lengths, specs) if decay(s) > 0])
    tmp_cols: list[str] = []
    finals: list[tuple[str, Column]] = []
    layer2: list[tuple[str, Column]] = []

    layer1: list[Column] = []
    for idx, ((name, col, span), length) in enumerate(zip(specs, lengths)):
        r = decay(span)
        x = F.coalesce(col.cast("double"), F.lit(0.0))
        m = (F.col(ROW) + F.lit(1)) if lookback is None else F.least(F.col(ROW) + F.lit(1), F.lit(length))
        if r <= 0.0:
            finals.append((name, x))
            continue
        norm = (F.lit(1.0) - F.pow(F.lit(r), m)) / F.lit(1.0 - r)
        if r ** (length - 1) < 1e-250:
            # Tiny span: weights vanish within a few rows, so sum explicit lags.
            k_max = min(length, max(1, int(math.ceil(math.log(NEGLIGIBLE_WEIGHT) / math.log(r))) + 1))
            w = Window.partitionBy(*[F.col(k) for k in keys], F.col(PART)).orderBy(ROW)
            total = x
            for k in range(1, k_max):
                total = total + F.lit(r ** k) * F.coalesce(F.lag(x, k).over(w), F.lit(0.0))
            finals.append((name, total / norm))
            continue

        sub = sub_block(length)
        w_sub = Window.partitionBy(*[F.col(k) for k in keys], F.col(PART), F.col(sub)).orderBy(ROW)
        w_run = w_sub.rowsBetween(Window.unboundedPreceding, 0)
        w_all = w_sub.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        offset = F.col(ROW) - F.col(sub) * F.lit(length)
        v = x * F.pow(F.lit(r), -offset)
        s = x * F.pow(F.lit(r), F.lit(length - 1) - offset)
        p_col, s_col = f"_ewp{idx}", f"_ews{idx}"
        layer1.append((F.pow(F.lit(r), offset) * F.sum(v).over(w_run)).alias(p_col))
        layer1.append((F.sum(s).over(w_all) - F.sum(s).over(w_run) + s).alias(s_col))
        tmp_cols += [p_col, s_col]
        w_part = Window.partitionBy(*[F.col(k) for k in keys], F.col(PART)).orderBy(F.col(sub), F.col(ROW))
        prev_s = F.coalesce(F.lag(F.col(s_col), length - 1).over(w_part), F.lit(0.0))
        tail = F.when(offset < F.lit(length - 1), F.pow(F.lit(r), offset + F.lit(1)) * prev_s).otherwise(F.lit(0.0))
        layer2.append((name, (F.col(p_col) + tail) / norm))

    if layer1:
        out = out.select("*", *layer1)
    cols = [F.col(c) for c in out.columns if c not in {n for n, _ in layer2 + finals}]
    out = out.select(*cols, *[e.alias(n) for n, e in layer2 + finals])
    return out.drop(*tmp_cols)
