import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barwise.operators import ledger as led
from barwise.operators.ledger_rules import ResearchParams

SCHEMA = "symbol string, ts timestamp, close double, consensus double, action string, regime_id int"


def _bars(spark, rows):
    return spark.createDataFrame(pd.DataFrame(rows, columns=["symbol", "ts", "close", "consensus", "action", "regime_id"]), SCHEMA)


def _act(c):
    return "BUY" if c >= 0.75 else ("SELL" if c <= -0.75 else None)


def _run(spark, seq, start=dt.datetime(2026, 3, 2, 10, 0), step_minutes=1, times=None):
    times = times or [start + dt.timedelta(minutes=i * step_minutes) for i in range(len(seq))]
    rows = [("AAA", t, float(p), float(c), _act(c), 0) for t, (p, c) in zip(times, seq)]
    res = led.live_ledger(_bars(spark, rows))
    ev = res.events.toPandas().sort_values(["ts", "event"]).reset_index(drop=True)
    st = res.status.toPandas().sort_values("ts").reset_index(drop=True)
    return ev, st


def test_take_profit_blocks_same_bar_entry(spark):
    ev, _ = _run(spark, [(100, 1), (200, 1), (300, 1)])
    assert list(ev.event) == ["entry", "entry", "close"]
    close = ev[ev.event == "close"].iloc[0]
    assert close.pnl == pytest.approx(300) and close.reason == "take_profit"


def test_trailing_stop_and_unarmed(spark):
    ev, _ = _run(spark, [(100, 1), (220, 0.5), (190, 0.5)])
    c = ev[ev.event == "close"].iloc[0]
    assert c.reason == "trailing_stop" and c.pnl == pytest.approx(90)
    ev2, st2 = _run(spark, [(100, 1), (200, 0.5), (110, 0.5)])
    assert (ev2.event == "close").sum() == 0
    assert st2.iloc[-1].open_orders == 1 and st2.iloc[-1].floating_pnl == pytest.approx(10)


def test_conviction_boundary(spark):
    ev, _ = _run(spark, [(100, 1), (95, 0.28)])
    c = ev[ev.event == "close"].iloc[0]
    assert c.reason == "low_conviction" and c.pnl == pytest.approx(-5)
    ev2, _ = _run(spark, [(100, 1), (95, 0.29)])
    assert (ev2.event == "close").sum() == 0


def test_day_rollover(spark):
    t = [dt.datetime(2026, 3, 2, 23, 59), dt.datetime(2026, 3, 3, 0, 0)]
    ev, st = _run(spark, [(100, 1), (90, 1)], times=t)
    c = ev[ev.event == "close"].iloc[0]
    assert c.reason == "day_end" and c.pnl == pytest.approx(-10)
    assert (ev.event == "entry").sum() == 1
    last = st.iloc[-1]
    assert last.daily_pnl == 0 and last.total_pnl == pytest.approx(-10) and last.open_orders == 0


def test_entry_cap_and_daily_limit(spark):
    ev, _ = _run(spark, [(100, 1)] * 12)
    assert (ev.event == "entry").sum() == 10
    ev2, _ = _run(spark, [(20000, 1), (10000, 0), (10000, 1)])
    assert list(ev2.event) == ["entry", "close"]
    assert ev2.iloc[1].pnl == pytest.approx(-10000)


def _brute_live(rows):
    """An independent bar-by-bar reading of the live rules."""
    out = []
    entries = []
    peak = 0.0
    daily = 0.0
    last_day = None
    for sym, ts, price, cons, action, _reg in rows:
        closed = False

        def flo():
            return sum(s * (price - e) for s, e in entries)

        def shut(reason):
            nonlocal entries, peak, daily, closed
            pnl = flo()
            out.append((ts, "close", entries[0][0], price, pnl, reason))
            daily += pnl
            entries = []
            peak = 0.0
            closed = True

        if last_day is not None and ts.date() != last_day:
            if entries:
                shut("day_end")
            daily = 0.0
        last_day = ts.date()
        if entries:
            if flo() >= 236.11:
                shut("take_profit")
            else:
                peak = max(peak, flo())
                if peak > 100 and flo() < 0.7979 * peak:
                    shut("trailing_stop")
        if entries:
            side = entries[0][0]
            if (side > 0 and cons < 0.2837) or (side < 0 and cons > -0.2837):
                shut("low_conviction")
        if action and not closed and daily > -10000 and len(entries) < 10:
            if not entries:
                peak = 0.0
            entries.append((1 if action == "BUY" else -1, price))
            out.append((ts, "entry", entries[-1][0], price, None, None))
    return out


def test_live_ledger_matches_sequential_loop_over_days(spark):
    rng = np.random.default_rng(11)
    rows = []
    t = dt.datetime(2026, 3, 2, 20, 0)
    price = 1000.0
    for i in range(900):
        t += dt.timedelta(minutes=int(rng.integers(1, 9)))
        price = max(1.0, price + rng.normal(0, 40))
        cons = float(np.round(rng.choice([-1.2, -0.8, -0.3, 0.0, 0.3, 0.8, 1.2]) + rng.normal(0, 0.05), 2))
        rows.append(("AAA", t, round(price, 2), cons, _act(cons), int(rng.integers(0, 7))))
    exp = pd.DataFrame(_brute_live(rows), columns=["ts", "event", "side", "price", "pnl", "reason"])
    res = led.live_ledger(_bars(spark, rows))
    got = res.events.toPandas()
    exp = exp.sort_values(["ts", "event"]).reset_index(drop=True)
    got = got.sort_values(["ts", "event"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got.event.to_numpy() == exp.event.to_numpy()).all()
    np.testing.assert_allclose(got.price, exp.price)
    np.testing.assert_allclose(got.pnl.to_numpy(float), exp.pnl.to_numpy(float), equal_nan=True, atol=1e-6)
    assert list(got.reason.fillna("")) == list(exp.reason.fillna(""))
    assert (exp.reason == "day_end").sum() > 0


def _brute_research(closes, cons, days, p: ResearchParams, j: int):
    entries, peak, total, curve = [], 0.0, 0.0, []
    last_day = None
    for price, c, d in zip(closes, cons, days):
        def flo():
            return sum(s * (price - e) for s, e in entries)
        if last_day is not None and d != last_day and entries:
            total += flo()
            entries, peak = [], 0.0
        last_day = d
        if entries:
            f = flo()
            peak = max(peak, f)
            side = entries[0][0]
            conv = (side > 0 and c < p.exit_threshold[j]) or (side < 0 and c > -p.exit_threshold[j])
            if conv or f >= p.take_profit[j] or (peak > 150 and f < p.trail_ratio[j] * peak):
                total += f
                curve.append(total)
                entries, peak = [], 0.0
        s = 1 if c > 0 else -1
        if abs(c) >= p.entry_threshold[j] and len(entries) < p.max_orders[j] and (not entries or entries[0][0] == s):
            entries.append((s, price))
    dd, top = 0.0, 0.0
    for x in curve:
        top = max(top, x)
        dd = max(dd, top - x)
    return total, dd


def _brute_view(rows):
    """An independent reading of the model-view ledger rules."""
    out, entries = [], []
    for ts, price, action, vote, conf in rows:
        if entries:
            f = sum(s * (price - e) for s, e in entries)
            side = entries[0][0]
            reason = None
            if f > 0:
                if vote != 0 and vote == -side:
                    reason = "reversal"
                elif vote == 0 or conf < 0.40:
                    reason = "lost_interest"
            elif conf < 0.30:
                reason = "no_recovery"
            if reason:
                out.append((ts, "close", side, price, f, reason))
                entries = []
        if action:
            s = 1 if action == "BUY" else -1
            entries.append((s, price))
            out.append((ts, "entry", s, price, None, None))
    return out


def test_view_ledger_matches_sequential_loop_across_days(spark):
    rng = np.random.default_rng(21)
    rows = []
    t = dt.datetime(2026, 3, 2, 0, 0)
    price = 500.0
    for i in range(1500):
        t += dt.timedelta(minutes=int(rng.integers(5, 40)))
        price = max(1.0, price + rng.normal(0, 5))
        action = rng.choice(["BUY", "SELL", None, None, None, None])
        vote = int(rng.choice([-1, 0, 1, 1, -1]))
        conf = float(rng.choice([0.2, 0.35, 0.5, 0.9]))
        if i % 97 < 60:
            conf = max(conf, 0.5)  # long confident stretches keep baskets open across days
            vote = 1 if price > 500 else -1
        rows.append((t, round(price, 2), action, vote, conf))
    pdf = pd.DataFrame(rows, columns=["ts", "close", "action", "view_vote", "view_conf"])
    pdf["symbol"], pdf["regime_id"] = "AAA", 0
    bars = spark.createDataFrame(pdf, "ts timestamp, close double, action string, view_vote int, view_conf double, symbol string, regime_id int")
    got = led.view_ledger(bars).events.toPandas().sort_values(["ts", "event"]).reset_index(drop=True)
    exp = pd.DataFrame(_brute_view(rows), columns=["ts", "event", "side", "price", "pnl", "reason"])
    exp = exp.sort_values(["ts", "event"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert list(got.reason.fillna("")) == list(exp.reason.fillna(""))
    np.testing.assert_allclose(got.pnl.to_numpy(float), exp.pnl.to_numpy(float), equal_nan=True, atol=1e-6)
    days_open = exp[exp.event == "entry"].ts.dt.date.nunique()
    assert days_open > 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_position_ledger_and_rollup_on_replay(spark, data_root, folder):
    import os

    from barwise.plans import ledger_jobs

    path = os.path.join(data_root, folder)
    bars = ledger_jobs.replay_bars(spark, path).toPandas().sort_values(["symbol", "ts"])
    exp_rows, day_rows = [], []
    for sym, g in bars.groupby("symbol"):
        rows = [(sym, r.ts, r.close, r.consensus, r.action, r.regime_id) for r in g.itertuples()]
        prev_day = {}
        last = None
        for r in rows:
            prev_day[r[1]] = last
            last = r[1].date()
        for ev in _brute_live(rows):
            exp_rows.append((sym,) + ev)
            if ev[1] == "close":
                owner = prev_day[ev[0]] if ev[5] == "day_end" else ev[0].date()
                day_rows.append((sym, owner, ev[4]))
    exp = pd.DataFrame(exp_rows, columns=["symbol", "ts", "event", "side", "price", "pnl", "reason"])
    got = ledger_jobs.position_ledger(spark, path).toPandas()
    key = ["symbol", "ts", "event"]
    exp, got = exp.sort_values(key).reset_index(drop=True), got.sort_values(key).reset_index(drop=True)
    assert len(got) == len(exp)
    assert list(got.reason.fillna("")) == list(exp.reason.fillna(""))
    np.testing.assert_allclose(got.pnl.to_numpy(float), exp.pnl.to_numpy(float), equal_nan=True, atol=1e-6)
    days = pd.DataFrame(day_rows, columns=["symbol", "day", "pnl"])
    exp_roll = days.groupby(["symbol", "day"]).agg(closes=("pnl", "size"), realised=("pnl", "sum")).reset_index()
    got_roll = ledger_jobs.pnl_rollup(spark, path).toPandas().sort_values(["symbol", "day"]).reset_index(drop=True)
    assert list(got_roll.closes) == list(exp_roll.sort_values(["symbol", "day"]).closes)
    np.testing.assert_allclose(got_roll.realised, np.floor(exp_roll.sort_values(["symbol", "day"]).realised * 100 + 0.5) / 100)
