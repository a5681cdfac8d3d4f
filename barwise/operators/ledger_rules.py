"""Position-ledger rules as plain Python step functions.

The ledger is sequential: exits depend on entries, which depend on earlier
exits, so no window function expresses it. Its state is small (open count,
signed entry sums, first side, peak), and the same step functions serve the
batch jobs (inside grouped pandas steps) and the streaming jobs (inside
per-symbol state).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Close reasons.
DAY_END = "day_end"
TAKE_PROFIT = "take_profit"
TRAILING_STOP = "trailing_stop"
LOW_CONVICTION = "low_conviction"
REVERSAL = "reversal"
LOST_INTEREST = "lost_interest"
NO_RECOVERY = "no_recovery"


@dataclass(frozen=True)
class LiveRules:
    """Thresholds of the live ledger."""

    take_profit: float = 236.11
    trail_ratio: float = 0.7979
    trail_arm: float = 100.0
    conviction: float = 0.2837
    max_orders: int = 10
    daily_loss_limit: float = -10000.0


@dataclass(frozen=True)
class ViewRules:
    """Thresholds of the model-view ledger."""

    profit_confidence: float = 0.40
    loss_confidence: float = 0.30


@dataclass
class Basket:
    """Open entries of one symbol, reduced to running sums."""

    n: int = 0
    sum_side: float = 0.0
    sum_side_entry: float = 0.0
    first_side: int = 0
    peak: float = 0.0

    def floating(self, price: float) -> float:
        return self.sum_side * price - self.sum_side_entry if self.n > 0 else 0.0

    def add(self, side: int, price: float) -> None:
        if self.n == 0:
            self.first_side = side
            self.peak = 0.0
        self.n += 1
        self.sum_side += side
        self.sum_side_entry += side * price

    def clear(self) -> None:
        self.n, self.sum_side, self.sum_side_entry, self.first_side, self.peak = 0, 0.0, 0.0, 0, 0.0


@dataclass
class LiveState:
    """Everything the live ledger carries from one bar to the next."""

    basket: Basket = field(default_factory=Basket)
    daily: float = 0.0
    realised: float = 0.0
    last_day: object = None
    last_ts: object = None


def side_of(action) -> int:
    if action == "BUY":
        return 1
    if action == "SELL":
        return -1
    return 0


def round2(x: float) -> float:
    return float(np.floor(x * 100.0 + 0.5) / 100.0)


def live_step(state: LiveState, ts, day, price: float, consensus: float, action, regime,
              rules: LiveRules, events: list, status: list, first_bar_closed: bool = False) -> None:
    """Advances the live ledger by one bar, appending event and status rows.

    Order: day rollover (a later UTC date closes the basket at this bar's
    price and resets daily profit), take profit, trailing stop, status row,
    low conviction, then the entry, which is refused when this bar closed,
    when daily profit is at or below the loss limit or when the basket is
    full. ``first_bar_closed`` marks a bar whose rollover close was already
    made elsewhere.
    """
    b = state.basket
    closed = first_bar_closed

    def close(reason: str) -> None:
        nonlocal closed
        pnl = b.floating(price)
        events.append((ts, "close", b.first_side, price, pnl, reason, 0, regime))
        state.daily += pnl
        state.realised += pnl
        b.clear()
        closed = True

    if state.last_day is not None and day != state.last_day:
        if b.n > 0:
            close(DAY_END)
            state.daily = 0.0
        state.daily = 0.0
    state.last_day = day
    state.last_ts = ts
    if b.n > 0:
        floating = b.floating(price)
        if floating >= rules.take_profit:
            close(TAKE_PROFIT)
        else:
            b.peak = max(b.peak, floating)
            if b.peak > rules.trail_arm and floating < rules.trail_ratio * b.peak:
                close(TRAILING_STOP)
    floating = b.floating(price)
    status.append((ts, b.n, floating, state.daily, state.realised + floating))
    if b.n > 0 and consensus is not None:
        if (b.first_side > 0 and consensus < rules.conviction) or (b.first_side < 0 and consensus > -rules.conviction):
            close(LOW_CONVICTION)
    side = side_of(action)
    if side != 0 and not closed and state.daily > rules.daily_loss_limit and b.n < rules.max_orders:
        b.add(side, price)
        events.append((ts, "entry", side, price, None, None, b.n, regime))


def view_step(basket: Basket, ts, price: float, view_vote: int, view_conf: float, action, regime,
              rules: ViewRules, events: list, status: list) -> None:
    """Advances the model-view ledger by one bar.

    At a bar that starts with an open basket: in profit, close on a view
    opposing the first entry ('reversal'), else on a neutral view or low
    confidence ('lost_interest'); at a loss or flat, close on very low
    confidence ('no_recovery'). The status row keeps the pre-close profit.
    Exits come before the bar's entry; there is no cap or daily reset.
    """
    if basket.n > 0:
        floating = basket.floating(price)
        status.append((ts, basket.n, floating))
        reason = None
        if floating > 0:
            if view_vote != 0 and view_vote == -basket.first_side:
                reason = REVERSAL
            elif view_vote == 0 or view_conf < rules.profit_confidence:
                reason = LOST_INTEREST
        elif view_conf < rules.loss_confidence:
            reason = NO_RECOVERY
        if reason is not None:
            events.append((ts, "close", basket.first_side, price, floating, reason, 0, regime))
            basket.clear()
    side = side_of(action)
    if side != 0:
        basket.add(side, price)
        events.append((ts, "entry", side, price, None, None, basket.n, regime))


@dataclass(frozen=True)
class ResearchParams:
    """Arrays of candidate rule sets, one element per parameter row."""

    param_id: np.ndarray
    entry_threshold: np.ndarray
    exit_threshold: np.ndarray
    take_profit: np.ndarray
    trail_ratio: np.ndarray
    max_orders: np.ndarray
    trail_arm: float = 150.0


def research_day(closes: np.ndarray, cons: np.ndarray, p: ResearchParams) -> dict[str, np.ndarray]:
    """Runs every candidate over one day of bars from a flat start.

    Per bar: with a basket, update the peak and close on low conviction,
    take profit or the trailing stop (each such close is a point of the
    equity curve); then enter on ``|c| >= entry_threshold`` with room, never
    against the basket's side (same-bar re-entry allowed).

    Returns, per candidate, the day's realised sum of point closes, the
    minimum and maximum running sum at points, the largest fall within the
    day between points, whether any point exists and the basket left open.
    """
    k = len(p.param_id)
    n = np.zeros(k, dtype=np.int64)
    s_side = np.zeros(k)
    s_se = np.zeros(k)
    first = np.zeros(k, dtype=np.int64)
    peak = np.zeros(k)
    w = np.zeros(k)
    w_min = np.full(k, np.inf)
    w_max = np.full(k, -np.inf)
    inner = np.zeros(k)
    has_point = np.zeros(k, dtype=bool)
    for price, c in zip(closes, cons):
        has = n > 0
        floating = s_side * price - s_se
        peak = np.where(has, np.maximum(peak, floating), peak)
        conv = ((first > 0) & (c < p.exit_threshold)) | ((first < 0) & (c > -p.exit_threshold))
        trail = (peak > p.trail_arm) & (floating < p.trail_ratio * peak)
        shut = has & (conv | (floating >= p.take_profit) | trail)
        if shut.any():
            w = np.where(shut, w + floating, w)
            w_max = np.where(shut, np.maximum(w_max, w), w_max)
            w_min = np.where(shut, np.minimum(w_min, w), w_min)
            inner = np.where(shut, np.maximum(inner, w_max - w), inner)
            has_point |= shut
            n = np.where(shut, 0, n)
            s_side = np.where(shut, 0.0, s_side)
            s_se = np.where(shut, 0.0, s_se)
            first = np.where(shut, 0, first)
            peak = np.where(shut, 0.0, peak)
        sign = 1 if c > 0 else (-1 if c < 0 else 0)
        if sign != 0:
            enter = (abs(c) >= p.entry_threshold) & (n < p.max_orders) & ((n == 0) | (first == sign))
            if enter.any():
                first = np.where(enter & (n == 0), sign, first)
                n = np.where(enter, n + 1, n)
                s_side = np.where(enter, s_side + sign, s_side)
                s_se = np.where(enter, s_se + sign * price, s_se)
                peak = np.where(enter & (n == 1), 0.0, peak)
    return {
        "day_pnl": w,
        "w_min": np.where(has_point, w_min, np.nan),
        "w_max": np.where(has_point, w_max, np.nan),
        "inner_dd": inner,
        "has_point": has_point,
        "end_n": n,
        "end_side": s_side,
        "end_se": s_se,
    }
