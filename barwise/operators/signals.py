"""Per-bar signals: regime, noise gate, expert votes, consensus, entries.

Inputs are the clean history of :mod:`barwise.sources.history` (one row per
``(symbol, ts)``) and the cleaned model scores. Previous-row values come
from row blocks of each series (one copied warm-up row per block), so a hot
symbol is still split into many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from barwise.functions.numeric import argmax_index, round_half_up
from barwise.functions.scans import (
    DEFAULT_LAYOUT,
    ROW,
    SeriesLayout,
    asof_join,
    block_copies,
    block_window,
    number_rows,
    own_rows,
)
from barwise.sources.history import REGIME_COLUMNS
from barwise.sources.weights import attach_weights

KEYS = ["symbol"]

# Noise-gate limits on relative true range by the previous bar's regime.
DEFAULT_NOISE_LIMIT = 0.0008
REGIME_NOISE_LIMITS = {5: 0.0015, 6: 0.0018}

# Momentum expert thresholds.
ADX_MIN = 25.0
RSI_MID = 50.0

ENTRY_THRESHOLD = 0.75
VETO_FACTOR = 0.1
DEFAULT_ORDER = ("momentum", "guardian", "model")


def regime_of(probs: Sequence[Column]) -> tuple[Column, Column]:
    """Dominant regime and its probability; nulls count as 0, ties go to
    the lowest regime."""
    arr = F.array(*[F.coalesce(p, F.lit(0.0)) for p in probs])
    return argmax_index(arr), F.array_max(arr)


def noise_limit(regime: Column) -> Column:
    expr = F.lit(DEFAULT_NOISE_LIMIT)
    for reg, lim in sorted(REGIME_NOISE_LIMITS.items(), reverse=True):
        expr = F.when(regime == F.lit(reg), F.lit(lim)).otherwise(expr)
    return expr


def bar_signals(history: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per history bar: regime and confidence, noise gate and the guardian
    and momentum votes.

    Columns: symbol, ts, close, adx, rsi, atr_rel, regime_id, confidence,
    gate_regime (previous bar's regime, 0 first), noise_level, is_stable,
    action_potential, guardian, guardian_conf, momentum, momentum_conf.
    """
    base = history.select("symbol", "ts", "close", "adx", "rsi", "atr_rel", *REGIME_COLUMNS)
    regime, conf = regime_of([F.col(c) for c in REGIME_COLUMNS])
    base = base.select(
        "symbol", "ts", "close", "adx", "rsi", "atr_rel",
        regime.alias("regime_id"), conf.alias("confidence"),
    )
    blocked = block_copies(number_rows(base, KEYS, "ts", layout=layout), KEYS, before=1, layout=layout)
    w = block_window(KEYS)
    first = F.col(ROW) == F.lit(0)
    lagged = blocked.select(
        "*",
        F.when(first, F.lit(0)).otherwise(F.lag("regime_id").over(w)).alias("gate_regime"),
        F.when(~first, F.lag("close").over(w)).alias("prev_close"),
    )
    stable = F.coalesce(F.col("atr_rel") < noise_limit(F.col("gate_regime")), F.lit(False))
    strong = F.col("adx") > F.lit(ADX_MIN)
    up = strong & (F.col("close") > F.col("prev_close")) & (F.col("rsi") > F.lit(RSI_MID))
    down = strong & (F.col("close") < F.col("prev_close")) & (F.col("rsi") < F.lit(RSI_MID))
    momentum = F.when(F.coalesce(up, F.lit(False)), F.lit(1)).when(F.coalesce(down, F.lit(False)), F.lit(-1)).otherwise(F.lit(0))
    out = lagged.select(
        "*",
        round_half_up(F.col("atr_rel"), 6).alias("noise_level"),
        stable.alias("is_stable"),
        momentum.alias("momentum"),
    ).select(
        "*",
        F.when(F.col("is_stable"), F.lit(1.0)).otherwise(F.lit(0.1)).alias("action_potential"),
        F.when(F.col("is_stable"), F.lit(1)).otherwise(F.lit(0)).alias("guardian"),
        F.when(F.col("is_stable"), F.lit(0.0)).otherwise(F.lit(1.0)).alias("guardian_conf"),
        F.when(F.col("momentum") != 0, round_half_up(F.col("adx") / F.lit(100.0), 2))
        .otherwise(F.lit(0.0))
        .alias("momentum_conf"),
    )
    return own_rows(out).drop("prev_close")


def momentum_votes(signals: DataFrame) -> DataFrame:
    return signals.select(
        "symbol", "ts", F.lit("momentum").alias("expert_id"),
        F.col("momentum").cast("int").alias("vote"), F.col("momentum_conf").alias("confidence"),
    )


def guardian_votes(signals: DataFrame) -> DataFrame:
    return signals.select(
        "symbol", "ts", F.lit("guardian").alias("expert_id"),
        F.col("guardian").cast("int").alias("vote"), F.col("guardian_conf").alias("confidence"),
    )


def class_votes(scores: DataFrame) -> DataFrame:
    """The model expert's votes from cleaned scores: class 0, 1, 2 gives vote
    0, +1, −1; confidence is the top probability at 2 places; meta names the
    class and its percentage."""
    cls = argmax_index(F.col("probs"))
    top = F.array_max(F.col("probs"))
    return scores.select(
        "symbol",
        "ts",
        F.lit("model").alias("expert_id"),
        F.when(cls == 1, F.lit(1)).when(cls == 2, F.lit(-1)).otherwise(F.lit(0)).alias("vote"),
        round_half_up(top, 2).alias("confidence"),
        F.format_string("class %d at %.2f%%", cls, top * F.lit(100.0)).alias("meta"),
        cls.alias("class"),
        "model_version",
        "probs",
    )


def union_votes(*votes: DataFrame) -> DataFrame:
    """All experts' votes in one table; ``meta`` is null where not given."""
    cols = ["symbol", "ts", "expert_id", "vote", "confidence", "meta"]
    out = None
    for v in votes:
        v = v if "meta" in v.columns else v.withColumn("meta", F.lit(None).cast("string"))
        v = v.select(*cols)
        out = v if out is None else out.unionByName(v)
    return out


def expert_votes(
    bars: DataFrame,
    expert_id: str,
    vote: Column,
    confidence: Column | None = None,
    meta: Column | None = None,
    check: bool = True,
) -> DataFrame:
    """Turns user rules into standard vote rows.

    ``vote`` must give −1, 0 or 1 (null counts as 0); ``confidence`` is
    clamped to [0, 1] and rounded half up to 2 places (default 0.0). With
    ``check`` a vote outside −1, 0, 1 fails the job with an error rather
    than being passed on.
    """
    v = F.coalesce(vote, F.lit(0))
    if check:
        v = F.when(v.isin(-1, 0, 1), v.cast("int")).otherwise(
            F.raise_error(F.concat(F.lit(f"expert {expert_id} voted outside -1, 0, 1: "), v.cast("string")))
        ).cast("int")
    conf = F.lit(0.0) if confidence is None else F.least(F.greatest(confidence.cast("double"), F.lit(0.0)), F.lit(1.0))
    return bars.select(
        "symbol",
        "ts",
        F.lit(expert_id).alias("expert_id"),
        v.cast("int").alias("vote"),
        round_half_up(F.coalesce(conf, F.lit(0.0)), 2).alias("confidence"),
        (meta if meta is not None else F.lit(None).cast("string")).alias("meta"),
    )


def rsi_band_rule(rsi: Column, upper: float = 70.0, lower: float = 30.0) -> Column:
    """Example expert rule: −1 above ``upper`` RSI, +1 below ``lower``."""
    return F.when(rsi > F.lit(upper), F.lit(-1)).when(rsi < F.lit(lower), F.lit(1)).otherwise(F.lit(0))


def attach_model_vote(bars: DataFrame, model_votes: DataFrame, layout: SeriesLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Adds ``model``, ``model_conf`` and ``model_ts``: the latest model vote
    of the symbol with ts at or before the bar (null before the first)."""
    right = model_votes.select(
        "symbol", F.col("ts").alias("model_ts"), F.col("vote").alias("model"), F.col("confidence").alias("model_conf")
    )
    return asof_join(bars, right, KEYS, "ts", "model_ts", ["model", "model_ts", "model_conf"], layout=layout)


def fold_consensus(order: Sequence[str], veto_expert: str = "guardian", veto_factor: float = VETO_FACTOR) -> Column:
    """Ordered fold from 0 over the experts' ``<expert>`` vote and
    ``w_<expert>`` weight columns: the veto expert's vote 0 multiplies the
    sum so far by ``veto_factor``; any other vote adds vote·weight; a missing
    vote adds nothing."""
    acc: Column = F.lit(0.0)
    for e in order:
        vote, weight = F.col(e), F.col(f"w_{e}")
        if e == veto_expert:
            acc = F.when(vote == F.lit(0), acc * F.lit(veto_factor)).otherwise(
                acc + F.coalesce(vote * weight, F.lit(0.0))
            )
        else:
            acc = acc + F.coalesce(vote * weight, F.lit(0.0))
    return acc


def consensus(
    signals: DataFrame,
    model_votes: DataFrame,
    weights: DataFrame,
    order: Sequence[str] = DEFAULT_ORDER,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Weighted, ordered consensus per bar.

    Adds ``model`` (latest model vote at or before the bar), the weights in
    force for the bar's regime, ``consensus_raw`` and ``consensus`` (half-up
    at 2 places).
    """
    with_model = attach_model_vote(signals, model_votes, layout)
    weighted = attach_weights(with_model, weights, list(order))
    raw = fold_consensus(order)
    return weighted.withColumn("consensus_raw", raw).withColumn(
        "consensus", round_half_up(F.col("consensus_raw"), 2)
    )


def entry_signals(cons: DataFrame, threshold: float = ENTRY_THRESHOLD) -> DataFrame:
    """BUY or SELL at the bar's close where ``|consensus_raw| >= threshold``
    (tested before rounding); every such bar fires."""
    return cons.filter(F.abs(F.col("consensus_raw")) >= F.lit(threshold)).select(
        "symbol",
        "ts",
        F.when(F.col("consensus_raw") > 0, F.lit("BUY")).otherwise(F.lit("SELL")).alias("action"),
        F.col("close").alias("entry_price"),
        F.col("regime_id").cast("int").alias("regime_id"),
        F.col("consensus"),
    )


def action_of(raw: Column, threshold: float = ENTRY_THRESHOLD) -> Column:
    return F.when(F.abs(raw) >= F.lit(threshold), F.when(raw > 0, F.lit("BUY")).otherwise(F.lit("SELL")))


def message_tables(bars: DataFrame) -> dict[str, DataFrame]:
    """What the live system publishes, from bars with signals, votes and consensus:
    pulses, noise, votes, states and entry decisions."""
    model = bars.filter(F.col("model_ts") == F.col("ts")).select(
        "symbol", "ts", F.lit("model").alias("expert_id"), F.col("model").alias("vote"), F.col("model_conf").alias("confidence")
    )
    return {
        "pulse": bars.select("symbol", "ts", "close", "regime_id", "confidence"),
        "noise": bars.select("symbol", "ts", "noise_level", "is_stable", "action_potential"),
        "votes": union_votes(momentum_votes(bars), guardian_votes(bars), model),
        "state": bars.select("symbol", "ts", "regime_id", "close", "consensus"),
        "decisions": entry_signals(bars),
    }


def live_signals(
    bars: DataFrame,
    model_votes: DataFrame,
    weights: DataFrame,
    noise_limit_value: float = DEFAULT_NOISE_LIMIT,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Signals of the live feed per completed bar.

    The live feed has no regime probabilities, so the regime is always 0:
    stable when ``atr_rel`` is below the regime-0 limit; momentum from adx,
    rsi and the close change; the model's latest vote at or before the bar;
    consensus with the regime-0 weights in force; BUY/SELL at 0.75.
    """
    from barwise.operators.indicators import indicator_matrix

    ind = indicator_matrix(bars, columns=["rsi", "adx", "atr_rel", "close_change"], layout=layout)
    stable = F.coalesce(F.col("atr_rel") < F.lit(noise_limit_value), F.lit(False))
    strong = F.col("adx") > F.lit(ADX_MIN)
    up = strong & (F.col("close_change") > 0) & (F.col("rsi") > F.lit(RSI_MID))
    down = strong & (F.col("close_change") < 0) & (F.col("rsi") < F.lit(RSI_MID))
    base = ind.select(
        "symbol", "ts", "close", "rsi", "adx", "atr_rel",
        stable.alias("is_stable"),
        F.when(F.coalesce(up, F.lit(False)), F.lit(1)).when(F.coalesce(down, F.lit(False)), F.lit(-1))
        .otherwise(F.lit(0)).alias("momentum"),
        F.when(stable, F.lit(1)).otherwise(F.lit(0)).alias("guardian"),
        F.lit(0).alias("regime_id"),
    )
    with_model = attach_model_vote(base, model_votes, layout)
    weighted = attach_weights(with_model, weights, list(DEFAULT_ORDER))
    raw = fold_consensus(DEFAULT_ORDER)
    return weighted.select(
        "symbol", "ts", "close", "rsi", "adx", "atr_rel", "is_stable",
        F.col("momentum").cast("int"), F.col("guardian").cast("int"), F.col("model").cast("int"),
        raw.alias("consensus_raw"), round_half_up(raw, 2).alias("consensus"),
        action_of(raw).alias("action"), "regime_id",
    )
