"""The latest vote of each expert, kept per symbol while the message log streams by.

Messages count in the order in which they were received (``received_at``, then
``msg_id``), however they reach the stream. A symbol's state holds the votes as of
some time ago and the messages since then. When messages come late, every pulse
after them is emitted again with the right votes. Messages older than the part that
is kept are emitted as ``late``, so that they can be counted, and change nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barwise.sources import messages as msg
from barwise.sources.history import parse_ts

#: How far behind the newest message of its symbol a message may come.
ALLOWED_LATENESS_SECONDS = 6 * 3600

MESSAGE_COLUMNS = ["symbol", "at", "msg_id", "kind", "expert_id", "vote", "ts", "regime_id"]
VIEW_SCHEMA = (
    "kind string, symbol string, at long, msg_id long, ts long, regime_id int, experts array<string>, votes array<int>, closed_at long"
)


def vote_messages(log: DataFrame) -> DataFrame:
    """What the consensus needs of the log, one row per message, times in microseconds.

    ``kind`` is vote, pulse, close (of the ledger), result (any other result) or
    other (only its time matters). Invalid messages are left out.
    """
    parsed = msg.with_payload(log).filter("valid")
    channel, named = F.col("channel"), F.col("symbol").isNotNull()
    regime, expert = msg.integer_field("regime_id"), msg.text_field("expert_id")
    kind = (
        F.when((channel == "votes") & named & expert.isNotNull(), "vote")
        .when((channel == "pulse") & named & regime.isNotNull(), "pulse")
        .when((channel == "results") & (msg.result_shape() == "ledger_close"), "close")
        .when(channel == "results", "result")
        .otherwise("other")
    )
    return parsed.select(
        F.coalesce("symbol", F.lit("")).alias("symbol"),
        F.unix_micros("received_at").alias("at"),
        "msg_id",
        kind.alias("kind"),
        expert.alias("expert_id"),
        F.coalesce(msg.integer_field("vote"), F.lit(0)).alias("vote"),
        F.unix_micros(parse_ts(msg.text_field("ts"))).alias("ts"),
        regime.alias("regime_id"),
    )


class VoteState(StatefulProcessor):
    """Emits, per pulse, the votes received before it, in the order of first votes."""

    def __init__(self, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> None:
        self.lateness = lateness_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("votes", "state string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # votes: expert -> latest vote, in the order of first votes; recent: messages in order.
        old = json.loads(self.state.get()[0]) if self.state.exists() else {"upto": [-(2**63), 0], "votes": {}, "closed": None, "recent": []}
        known = {(m[0], m[1]) for m in old["recent"]}
        new = {(m[0], m[1]): m for frame in rows for m in _messages(frame) if (m[0], m[1]) not in known}
        out = [("seen", key[0], *min(new), None, None, None, None, None)] if new else []
        new = [m for m in new.values() if m[2] != "other"]
        fresh = [m for m in new if m[:2] > old["upto"]]
        out += [("late", key[0], m[0], m[1], None, None, None, None, None) for m in new if m[:2] <= old["upto"]]
        if fresh:
            first = min(fresh)[:2]
            recent = sorted([*old["recent"], *fresh], key=lambda m: m[:2])
            keep_from = recent[-1][0] - self.lateness
            votes, closed = dict(old["votes"]), old["closed"]
            upto, settled = old["upto"], (dict(votes), closed)
            for at, msg_id, kind, expert, vote, ts, regime in recent:
                if kind == "vote":
                    votes[expert] = vote
                elif kind == "close":
                    closed = at
                elif kind == "pulse" and [at, msg_id] >= first:
                    out.append((kind, key[0], at, msg_id, ts, regime, list(votes), list(votes.values()), closed))
                if kind in ("close", "result") and [at, msg_id] >= first:
                    out.append(("result", key[0], at, msg_id, None, None, None, None, None))
                if at < keep_from:
                    upto, settled = [at, msg_id], (dict(votes), closed)
            kept = [m for m in recent if m[:2] > upto]
            self.state.update((json.dumps({"upto": upto, "votes": settled[0], "closed": settled[1], "recent": kept}),))
        if out:
            yield _frame(out)

    def close(self) -> None:
        pass


def _messages(frame: pd.DataFrame) -> list[list]:
    """Messages as [at, msg_id, kind, expert_id, vote, ts, regime_id], numbers as integers or None."""
    columns = [frame[name].astype(object).where(frame[name].notna(), None).tolist() for name in MESSAGE_COLUMNS[1:]]
    for k in (0, 1, 4, 5, 6):
        columns[k] = [None if v is None else int(v) for v in columns[k]]
    return [list(row) for row in zip(*columns)]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [part.split(" ")[0] for part in VIEW_SCHEMA.split(", ")]
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"ts": "Int64", "regime_id": "Int32", "closed_at": "Int64"})
