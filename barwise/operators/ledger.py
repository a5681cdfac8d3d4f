"""Position ledgers and the strategy backtest as distributed jobs.

Live ledger. A day's first bar always closes the basket carried from the
day before, and daily profit resets then, so the only thing a day needs
from its past is whether a basket was carried (which blocks the first bar's
entry) and what it was worth. Each ``(symbol, day)`` group, bounded by the
bars in a day, is simulated for both cases in one grouped pandas step; a
small per-symbol scan over day summaries then picks the right case, writes
the day-end close and adds the profit of earlier days.

Model-view ledger. Baskets may live for days, so days are first run from a
flat start; then every day whose start differs from its predecessor's end
is run again from that end, until no start changes. Only the days a basket
crosses are repeated.

Backtest. Every candidate rule set is flat after a day's first bar, so each
``(symbol, day)`` group runs all candidates at once with NumPy; per-day
curve summaries are combined with window functions over days.
"""

from __future__ import annotations

import os
import uuid
from typing import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from barwise.functions.numeric import round_half_up
from barwise.operators.ledger_rules import (
    DAY_END,
    Basket,
    LiveRules,
    LiveState,
    ResearchParams,
    ViewRules,
    live_step,
    research_day,
    view_step,
)
from barwise.session import work_dir

# Candidates that are shipped to every task together; more run in batches.
MAX_PARAMS = 5_000
EPS = 1e-9

LEDGER_COLUMNS = ["symbol", "ts", "event", "side", "price", "pnl", "reason", "open_after"]

DAY_SCHEMA = (
    "kind string, symbol string, day date, variant int, ts timestamp, event string, side int, "
    "price double, pnl double, reason string, open_after int, regime_id int, open_orders int, "
    "floating_pnl double, daily_pnl double, within_total double, end_n int, end_side double, "
    "end_se double, end_first int, realised double, first_ts timestamp, first_close double, "
    "first_regime int"
)


def typed_frame(rows: list[dict], schema: str, **const) -> pd.DataFrame:
    """A pandas frame with the columns of a DDL schema and dtypes Arrow can
    convert even when a column holds only nulls."""
    out = pd.DataFrame(rows)
    for k, v in const.items():
        out[k] = v
    cols = {}
    for part in schema.split(", "):
        name, typ = part.split(" ", 1)
        col = out[name] if name in out.columns else pd.Series([None] * len(out), dtype=object)
        if typ == "timestamp":
            col = pd.to_datetime(col)
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
        elif typ in ("string", "date"):
            col = col.astype(object).where(col.notna(), None)
        elif typ == "boolean":
            col = col.astype(object).where(col.notna(), None)
        else:
            col = pd.to_numeric(col, errors="coerce").astype("float64")
        cols[name] = col.reset_index(drop=True)
    return pd.DataFrame(cols)


def _live_day_groups(rules: LiveRules):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort")
        symbol = pdf["symbol"].iloc[0]
        day = pdf["day"].iloc[0]
        ts = pdf["ts"].tolist()
        price = pdf["close"].astype(float).tolist()
        cons = pdf["consensus"].tolist()
        action = pdf["action"].tolist()
        regime = pdf["regime_id"].tolist()
        rows = []
        for variant in (0, 1):
            state = LiveState()
            events: list = []
            status: list = []
            for i in range(len(ts)):
                c = None if cons[i] is None or (isinstance(cons[i], float) and np.isnan(cons[i])) else float(cons[i])
                live_step(state, ts[i], None, price[i], c, action[i], regime[i], rules, events, status,
                          first_bar_closed=(variant == 1 and i == 0))
            for (t, ev, side, p, pnl, reason, after, reg) in events:
                rows.append({"kind": "event", "ts": t, "event": ev, "side": side, "price": p, "pnl": pnl,
                             "reason": reason, "open_after": after, "regime_id": reg, "variant": variant})
            for (t, n_open, fl, daily, total) in status:
                rows.append({"kind": "status", "ts": t, "open_orders": n_open, "floating_pnl": fl,
                             "daily_pnl": daily, "within_total": total, "variant": variant})
            b = state.basket
            rows.append({"kind": "summary", "variant": variant, "end_n": b.n, "end_side": b.sum_side,
                         "end_se": b.sum_side_entry, "end_first": b.first_side, "realised": state.realised,
                         "first_ts": ts[0], "first_close": price[0], "first_regime": regime[0]})
        return typed_frame(rows, DAY_SCHEMA, symbol=symbol, day=day)

    return run


def _chain_days(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per symbol: walks day summaries in order, choosing each day's variant
    (carried basket or not), emitting day-end closes and the realised profit
    of all earlier closes at the start of each day."""
    pdf = pdf.sort_values(["day", "variant"])
    by_day = {}
    for r in pdf.itertuples(index=False):
        by_day.setdefault(r.day, {})[int(r.variant)] = r
    carried = None
    prev_day = None
    cum = 0.0
    out = []
    for day in sorted(by_day):
        variants = by_day[day]
        a = variants[0]
        if carried is not None and carried.end_n > 0:
            v = variants[1]
            pnl = carried.end_side * v.first_close - carried.end_se
            cum += pnl
            out.append({"symbol": v.symbol, "day": day, "variant": 1, "cum_before": cum, "dayend": True,
                        "ts": v.first_ts, "side": int(carried.end_first), "price": float(v.first_close),
                        "pnl": float(pnl), "regime_id": v.first_regime, "prev_day": prev_day})
        else:
            v = a
            out.append({"symbol": v.symbol, "day": day, "variant": 0, "cum_before": cum, "dayend": False,
                        "ts": v.first_ts, "side": None, "price": None, "pnl": None, "regime_id": None,
                        "prev_day": prev_day})
        cum += float(v.realised)
        carried = v
        prev_day = day
    return pd.DataFrame(out, columns=["symbol", "day", "variant", "cum_before", "dayend", "ts", "side",
                                      "price", "pnl", "regime_id", "prev_day"])


_CHAIN_SCHEMA = (
    "symbol string, day date, variant int, cum_before double, dayend boolean, ts timestamp, side int, "
    "price double, pnl double, regime_id int, prev_day date"
)


class LedgerResult:
    """Ledger outputs: ``events`` (entries and closes), ``closes`` (with
    regime and win) and ``status`` (one row per bar)."""

    def __init__(self, events: DataFrame, closes: DataFrame, status: DataFrame):
        self.events = events
        self.closes = closes
        self.status = status


def live_ledger_days(bars: DataFrame, rules: LiveRules = LiveRules()) -> DataFrame:
    """Simulates every ``(symbol, day)`` of bars ``(symbol, ts, close,
    consensus, action, regime_id)`` for both start cases (no carried basket,
    carried basket), one grouped pandas step per symbol-day."""
    src = bars.select(
        "symbol", "ts", F.col("close").cast("double"), F.col("consensus").cast("double"),
        "action", F.col("regime_id").cast("int"), F.to_date("ts").alias("day"),
    )
    return src.groupBy("symbol", "day").applyInPandas(_live_day_groups(rules), DAY_SCHEMA)


def assemble_live(days: DataFrame, out_dir: str) -> LedgerResult:
    """Chains simulated days per symbol (choosing each day's start case and
    writing day-end closes) and assembles events, closes and status."""
    spark = days.sparkSession
    summaries = days.filter(F.col("kind") == "summary")
    chain = summaries.groupBy("symbol").applyInPandas(_chain_days, _CHAIN_SCHEMA)
    chain_path = os.path.join(out_dir, f"chain-{uuid.uuid4().hex[:12]}")
    chain.write.parquet(chain_path)
    chosen = spark.read.parquet(chain_path)

    picked = days.join(chosen.select("symbol", "day", "variant", "cum_before"), ["symbol", "day", "variant"])
    day_events = picked.filter(F.col("kind") == "event").select(
        "symbol", "ts", "event", "side", "price", "pnl", "reason", "open_after", "regime_id",
        F.col("day").alias("owner_day"),
    )
    dayend = chosen.filter(F.col("dayend")).select(
        "symbol", "ts", F.lit("close").alias("event"), "side", "price", "pnl",
        F.lit(DAY_END).alias("reason"), F.lit(0).alias("open_after"), "regime_id",
        F.col("prev_day").alias("owner_day"),
    )
    events = day_events.unionByName(dayend)
    closes = events.filter(F.col("event") == "close").select(
        "symbol", "ts", "side", "price", "pnl", "reason", "regime_id", (F.col("pnl") > 0).alias("win"),
        "owner_day",
    )
    status = picked.filter(F.col("kind") == "status").select(
        "symbol", "ts", "open_orders",
        round_half_up(F.col("floating_pnl"), 2).alias("floating_pnl"),
        round_half_up(F.col("daily_pnl"), 2).alias("daily_pnl"),
        round_half_up(F.col("cum_before") + F.col("within_total"), 2).alias("total_pnl"),
    )
    return LedgerResult(events.select(*LEDGER_COLUMNS), closes, status)


def live_ledger(bars: DataFrame, rules: LiveRules = LiveRules(), out_dir: str | None = None) -> LedgerResult:
    """Runs the live ledger over bars ``(symbol, ts, close, consensus, action,
    regime_id)`` where ``consensus`` is the rounded consensus and ``action``
    is BUY, SELL or null.

    The per-day simulations are written to a table under ``out_dir`` (by
    default a fresh folder under the session's checkpoint directory), which
    cuts the lineage and survives the loss of executors.
    """
    spark = bars.sparkSession
    out_dir = out_dir or work_dir(spark, "live_ledger")
    p1_path = os.path.join(out_dir, "days")
    live_ledger_days(bars, rules).write.mode("overwrite").parquet(p1_path)
    return assemble_live(spark.read.parquet(p1_path), out_dir)


def replay_journal(bars: DataFrame, result: LedgerResult) -> DataFrame:
    """Journal lines: one per entry decision, per close and per status with open
    orders, in that order (``seq``) within a bar. Each has the bar's regime and the
    floating and total profit of its status. Returns symbol, ts, seq, regime_id,
    event, detail, floating_pnl and total_pnl."""

    def lines(df: DataFrame, seq: int, event: str, detail) -> DataFrame:
        return df.select("symbol", "ts", F.lit(seq).alias("seq"), F.lit(event).alias("event"), detail.alias("detail"))

    decided = F.format_string("%s (cons: %s)", F.col("action"), F.col("consensus").cast("string"))
    every = (
        lines(bars.filter(F.col("action").isNotNull()), 0, "open", decided)
        .unionByName(lines(result.closes, 1, "close", F.format_string("pnl: %.2f | reason: %s", F.col("pnl"), F.col("reason"))))
        .unionByName(lines(result.status.filter(F.col("open_orders") > 0), 2, "status", F.format_string("orders: %d", F.col("open_orders"))))
    )
    regime = bars.select("symbol", "ts", F.col("regime_id").cast("int"))
    return (
        every.join(regime, ["symbol", "ts"], "left")
        .join(result.status.select("symbol", "ts", "floating_pnl", "total_pnl"), ["symbol", "ts"], "left")
        .select("symbol", "ts", "seq", "regime_id", "event", "detail", "floating_pnl", "total_pnl")
    )


# --- model-view ledger -------------------------------------------------------

_VIEW_SCHEMA = (
    "kind string, symbol string, day date, ts timestamp, event string, side int, price double, "
    "pnl double, reason string, open_after int, regime_id int, open_orders int, floating_pnl double, "
    "s_n int, s_side double, s_se double, s_first int, e_n int, e_side double, e_se double, e_first int"
)


def _view_day_groups(rules: ViewRules):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort")
        symbol, day = pdf["symbol"].iloc[0], pdf["day"].iloc[0]
        s = pdf.iloc[0]
        basket = Basket()
        if "s_n" in pdf.columns and not pd.isna(s["s_n"]) and int(s["s_n"]) > 0:
            basket.n, basket.sum_side, basket.sum_side_entry, basket.first_side = (
                int(s["s_n"]), float(s["s_side"]), float(s["s_se"]), int(s["s_first"]))
        start = (basket.n, basket.sum_side, basket.sum_side_entry, basket.first_side)
        events: list = []
        status: list = []
        for r in pdf.itertuples(index=False):
            vote = 0 if pd.isna(r.view_vote) else int(r.view_vote)
            conf = 0.0 if pd.isna(r.view_conf) else float(r.view_conf)
            view_step(basket, r.ts, float(r.close), vote, conf, r.action, r.regime_id, rules, events, status)
        rows = [{"kind": "event", "ts": t, "event": ev, "side": sd, "price": p, "pnl": pnl, "reason": rs,
                 "open_after": oa, "regime_id": rg} for (t, ev, sd, p, pnl, rs, oa, rg) in events]
        rows += [{"kind": "status", "ts": t, "open_orders": n, "floating_pnl": fl} for (t, n, fl) in status]
        rows.append({"kind": "summary", "s_n": start[0], "s_side": start[1], "s_se": start[2], "s_first": start[3],
                     "e_n": basket.n, "e_side": basket.sum_side, "e_se": basket.sum_side_entry,
                     "e_first": basket.first_side})
        return typed_frame(rows, _VIEW_SCHEMA, symbol=symbol, day=day)

    return run


def view_ledger(bars: DataFrame, rules: ViewRules = ViewRules(), out_dir: str | None = None,
                max_rounds: int | None = None) -> LedgerResult:
    """Runs the model-view ledger over bars ``(symbol, ts, close, action,
    regime_id, view_vote, view_conf)``.

    Round 0 runs every ``(symbol, day)`` from a flat basket. Each later round
    takes, per symbol, each day's predecessor's end basket as its start and
    reruns only the days whose start changed. Day 0 of a symbol is always
    right, so round r fixes at least day r; in practice baskets rarely
    outlive a day and one or two rounds settle everything.
    """
    spark = bars.sparkSession
    out_dir = out_dir or work_dir(spark, "view_ledger")
    src = bars.select(
        "symbol", "ts", F.col("close").cast("double"), "action", F.col("regime_id").cast("int"),
        F.col("view_vote").cast("int"), F.col("view_conf").cast("double"), F.to_date("ts").alias("day"),
    )
    src_path = os.path.join(out_dir, "bars")
    src.write.mode("overwrite").parquet(src_path)
    src = spark.read.parquet(src_path)
    runner = _view_day_groups(rules)
    current_path = os.path.join(out_dir, "round0")
    src.groupBy("symbol", "day").applyInPandas(runner, _VIEW_SCHEMA).write.mode("overwrite").parquet(current_path)
    current = spark.read.parquet(current_path)
    rnd = 0
    w = Window.partitionBy("symbol").orderBy("day")
    while True:
        summ = current.filter(F.col("kind") == "summary").select(
            "symbol", "day", "s_n", "s_side", "s_se", "s_first", "e_n", "e_side", "e_se", "e_first"
        )
        starts = summ.select(
            "symbol", "day", "s_n", "s_side", "s_se", "s_first",
            F.coalesce(F.lag("e_n").over(w), F.lit(0)).alias("t_n"),
            F.coalesce(F.lag("e_side").over(w), F.lit(0.0)).alias("t_side"),
            F.coalesce(F.lag("e_se").over(w), F.lit(0.0)).alias("t_se"),
            F.coalesce(F.lag("e_first").over(w), F.lit(0)).alias("t_first"),
        )
        differs = (
            (F.col("s_n") != F.col("t_n"))
            | ((F.col("t_n") > 0) & ((F.col("s_side") != F.col("t_side")) | (F.col("s_se") != F.col("t_se"))
                                     | (F.col("s_first") != F.col("t_first"))))
        )
        stale = starts.filter(differs).select(
            "symbol", "day", F.col("t_n").alias("s_n"), F.col("t_side").alias("s_side"),
            F.col("t_se").alias("s_se"), F.col("t_first").alias("s_first"),
        )
        stale_path = os.path.join(out_dir, f"stale{rnd}")
        stale.write.mode("overwrite").parquet(stale_path)
        stale = spark.read.parquet(stale_path)
        if stale.limit(1).count() == 0:
            break
        if max_rounds is not None and rnd >= max_rounds:
            raise RuntimeError("model-view ledger did not settle within the allowed rounds")
        rnd += 1
        rerun = src.join(stale, ["symbol", "day"]).groupBy("symbol", "day").applyInPandas(runner, _VIEW_SCHEMA)
        keep = current.join(stale.select("symbol", "day"), ["symbol", "day"], "left_anti")
        next_path = os.path.join(out_dir, f"round{rnd}")
        keep.unionByName(rerun).write.mode("overwrite").parquet(next_path)
        current = spark.read.parquet(next_path)

    events = current.filter(F.col("kind") == "event").select(*LEDGER_COLUMNS, "regime_id")
    closes = events.filter(F.col("event") == "close").select(
        "symbol", "ts", "side", "price", "pnl", "reason", "regime_id", (F.col("pnl") > 0).alias("win")
    )
    status = current.filter(F.col("kind") == "status").select("symbol", "ts", "open_orders", "floating_pnl")
    return LedgerResult(events.select(*LEDGER_COLUMNS), closes, status)


# --- research backtest -------------------------------------------------------

_RESEARCH_SCHEMA = (
    "param_id long, symbol string, day date, first_close double, day_pnl double, w_min double, "
    "w_max double, inner_dd double, has_point boolean, end_n long, end_side double, end_se double"
)


def params_arrays(params: DataFrame) -> ResearchParams:
    """Collects a batch of candidates."""
    pdf = params.orderBy("param_id").toPandas()
    return ResearchParams(
        param_id=pdf["param_id"].to_numpy(np.int64),
        entry_threshold=pdf["entry_threshold"].to_numpy(float),
        exit_threshold=pdf["exit_threshold"].to_numpy(float),
        take_profit=pdf["take_profit"].to_numpy(float),
        trail_ratio=pdf["trail_ratio"].to_numpy(float),
        max_orders=pdf["max_orders"].to_numpy(np.int64),
    )


def _research_groups(p: ResearchParams):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort")
        closes = pdf["close"].to_numpy(float)
        cons = pdf["consensus"].to_numpy(float)
        res = research_day(closes, cons, p)
        out = pd.DataFrame(res)
        out.insert(0, "param_id", p.param_id)
        out.insert(1, "symbol", pdf["symbol"].iloc[0])
        out.insert(2, "day", pdf["day"].iloc[0])
        out.insert(3, "first_close", closes[0])
        return out[[c.split(" ")[0] for c in _RESEARCH_SCHEMA.split(", ")]]

    return run


def backtest_days(bars: DataFrame, p: ResearchParams) -> DataFrame:
    """Per candidate, symbol and day: the day's curve summary and the basket
    left open (see :func:`barwise.operators.ledger_rules.research_day`)."""
    src = bars.select("symbol", "ts", F.col("close").cast("double"), F.col("consensus").cast("double"),
                      F.to_date("ts").alias("day"))
    return src.groupBy("symbol", "day").applyInPandas(_research_groups(p), _RESEARCH_SCHEMA)


def day_equity(days: DataFrame) -> DataFrame:
    """Per candidate, symbol and day, from the day summaries: ``e_start``, the equity
    once the day's first bar has closed the basket left by the day before (at that
    bar's close), ``delta``, what the day adds with that close, ``carried``, what the
    next day's first bar makes of the basket left open, and ``dd``, the largest fall
    that ends within the day. The close at a day's first bar is not a curve point.
    """
    w = Window.partitionBy("param_id", "symbol").orderBy("day")
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    carried = F.when(F.col("end_n") > 0, F.col("end_side") * F.lead("first_close").over(w) - F.col("end_se"))
    step1 = days.withColumn("carried", F.coalesce(carried, F.lit(0.0))).withColumn("_close", F.coalesce(F.lag("carried").over(w), F.lit(0.0)))
    step2 = step1.withColumn("delta", F.col("_close") + F.col("day_pnl"))
    step3 = step2.withColumn("e_start", F.coalesce(F.sum("delta").over(w_before), F.lit(0.0)) + F.col("_close"))
    step4 = step3.withColumn(
        "p_before",
        F.greatest(F.lit(0.0), F.coalesce(F.max(F.when(F.col("has_point"), F.col("e_start") + F.col("w_max"))).over(w_before), F.lit(0.0))),
    )
    dd = F.when(
        F.col("has_point"),
        F.greatest(F.col("p_before") - F.col("e_start") - F.col("w_min"), F.col("inner_dd")),
    )
    return step4.withColumn("dd", dd)


def combine_days(days: DataFrame) -> DataFrame:
    """Combines per-day summaries into ``(param_id, symbol, total_pnl,
    max_drawdown, score)``."""
    agg = day_equity(days).groupBy("param_id", "symbol").agg(
        F.sum("delta").alias("total_pnl"),
        F.coalesce(F.greatest(F.max("dd"), F.lit(0.0)), F.lit(0.0)).alias("max_drawdown"),
    )
    return agg.withColumn("score", F.col("total_pnl") / (F.col("max_drawdown") + F.lit(EPS)))


def walk_forward(days: DataFrame, dates: DataFrame, first_param: int) -> DataFrame:
    """Each day's best candidate by earlier days, and what it earns on that day.

    ``days`` are backtest summaries and ``dates`` the ``(symbol, day)`` pairs to report;
    each symbol's first one is left out. A basket counts for the day on which it was
    opened. The score of a day uses running totals of the days before it, so no day is
    backtested again. Where nothing was traded yet, ``first_param`` is chosen.
    """
    before = Window.partitionBy("param_id", "symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    drawdown = F.greatest(F.coalesce(F.max("dd").over(before), F.lit(0.0)), F.lit(0.0))
    scored = day_equity(days).select(
        "symbol", "day", "param_id", (F.col("e_start") / (drawdown + EPS)).alias("score"), (F.col("day_pnl") + F.col("carried")).alias("earned")
    )
    best = scored.groupBy("symbol", "day").agg(F.max(F.struct("score", (-F.col("param_id")).alias("minus_id"), "earned")).alias("best"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    chosen = dates.withColumn("_n", F.row_number().over(by_day)).filter("_n > 1").join(best, ["symbol", "day"], "left")
    return chosen.select(
        "symbol",
        "day",
        F.coalesce(-F.col("best.minus_id"), F.lit(first_param)).cast("long").alias("param_id"),
        F.coalesce("best.score", F.lit(0.0)).alias("train_score"),
        F.coalesce("best.earned", F.lit(0.0)).alias("day_pnl"),
    ).withColumn("total_pnl", F.sum("day_pnl").over(by_day))


def with_idle_symbols(scores: DataFrame, params: DataFrame, history: DataFrame) -> DataFrame:
    """A row for every candidate and symbol: zeros where a history was too short to trade."""
    pairs = history.select("symbol").distinct().crossJoin(params.select(F.col("param_id").cast("long")))
    zero = {c: 0.0 for c in ("total_pnl", "max_drawdown", "score")}
    return pairs.join(scores, ["param_id", "symbol"], "left").fillna(zero).select("param_id", "symbol", *zero)


def rank_scores(scores: DataFrame) -> DataFrame:
    """Adds ``rank`` per symbol: 1 + candidates with a higher score, or an
    equal score and a smaller param_id."""
    w = Window.partitionBy("symbol").orderBy(F.col("score").desc(), F.col("param_id").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int"))


def batched(seq: Iterable, size: int):
    batch = []
    for x in seq:
        batch.append(x)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch
