"""The streaming consensus against a plain loop over the message log."""

import json
import math
import os
import random
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import stream_files

from barwise.sources import messages as msg
from barwise.sources.weights import parse_weight_files
from barwise.streaming.consensus import ConsensusStream


def number(value, kind):
    try:
        out = float(value)
        return kind(out) if kind is float or out == int(out) else None
    except (TypeError, ValueError, OverflowError):
        return None


def by_loop(log, files):
    """One message after the other, as a single process would see them."""
    versions = []
    for row in sorted(files, key=lambda r: (r["written_at"], r["version_id"])):
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        if isinstance(body, dict) and any(body.values()):
            versions.append((row["written_at"], row["version_id"], body))
    votes, closes, out, seen = {}, {}, {}, set()
    reread = None
    for row in sorted(log, key=lambda r: (r["received_at"], r["msg_id"])):
        try:
            body = json.loads(row["payload"])
        except ValueError:
            continue
        if not isinstance(body, dict) or row["msg_id"] in seen:
            continue
        seen.add(row["msg_id"])
        at, symbol = row["received_at"], row["symbol"]
        reread = reread or at
        if row["channel"] == "votes" and symbol and body.get("expert_id") is not None:
            votes.setdefault(symbol, {})[body["expert_id"]] = number(body.get("vote"), int) or 0
        elif row["channel"] == "results":
            reread = at
            if body.get("status") is None and number(body.get("pnl"), float) is not None and body.get("reason") is not None:
                closes[symbol] = at
        elif row["channel"] == "pulse" and symbol and number(body.get("regime_id"), int) is not None:
            regime = number(body["regime_id"], int)
            known = [(version, table) for written, version, table in versions if written <= reread]
            version, table = known[-1] if known else (None, {})
            total = 0.0
            for expert, vote in votes.get(symbol, {}).items():
                if expert == "guardian" and vote == 0:
                    total *= 0.1
                else:
                    total += vote * table.get(str(regime), {}).get(expert, 1.0)
            action = ("BUY" if total > 0 else "SELL") if abs(total) >= 0.75 else None
            if symbol in closes and (at - closes[symbol]).total_seconds() < 10:
                action = None
            out[row["msg_id"]] = (symbol, regime, version, math.floor(total * 100 + 0.500001) / 100, action)
    return out


def weight_rows(files):
    """Weight files with times as pandas has them in the log."""
    frame = files.toPandas()
    return frame.assign(written_at=pd.to_datetime(frame.written_at).dt.tz_localize("UTC")).to_dict("records")


def result(job):
    rows = job.table().collect()
    assert len({r.msg_id for r in rows}) == len(rows)
    return {r.msg_id: (r.symbol, r.regime_id, r.version_id, pytest.approx(r.consensus, abs=1e-9), r.action) for r in rows}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def log(folder):
    """The first hours of the log under two symbols, with made-up closes just before pulses."""
    table = pq.read_table(os.path.join(folder, "bus_log.parquet")).slice(0, 1600).to_pandas()
    other = table.assign(symbol="OTHER", msg_id=table.msg_id + 1_000_000, received_at=table.received_at + pd.Timedelta("7s"))
    pulses = table[table.channel == "pulse"].iloc[::5]
    closes = pulses.assign(channel="results", msg_id=pulses.msg_id + 2_000_000, received_at=pulses.received_at - pd.Timedelta("4s"), payload='{"pnl": 1.5, "reason": "take_profit"}')
    return pd.concat([table, other, closes, table.iloc[5:9]]).sort_values(["received_at", "msg_id"])


def test_batches_restarts_and_late_messages_change_nothing(spark, log, folder):
    files = spark.read.parquet(os.path.join(folder, "weight_files.parquet"))
    expected = by_loop(log.to_dict("records"), weight_rows(files))
    assert len(expected) > 300 and len({v[4] for v in expected.values()}) == 3 and len({v[2] for v in expected.values()}) >= 2
    order = list(range(len(log)))
    random.Random(3).shuffle(order)
    moved = set(order[:40])  # these come in the last file
    shuffled = pd.concat([log.iloc[[k for k in range(len(log)) if k not in moved]], log.iloc[sorted(moved)]])
    source, arrived = stream_files(pa.Table.from_pandas(shuffled, preserve_index=False), 4), tempfile.mkdtemp(prefix="log-")
    root = tempfile.mkdtemp(prefix="consensus-")
    for part in (slice(0, 2), slice(2, 4)):  # a new process for each half
        for name in sorted(os.listdir(source))[part]:
            os.link(os.path.join(source, name), os.path.join(arrived, name))
        job = ConsensusStream(spark, root, parse_weight_files(files))
        job.run(arrived, max_files_per_trigger=1)
    assert result(job) == expected
    assert job.late_messages().count() == 0
    states = msg.channel(None, "state", msg.with_payload(job.published.read().selectExpr("0L msg_id", "channel", "symbol", "timestamp '2026-01-01' received_at", "payload")))
    assert states.count() >= len(expected)


def test_messages_beyond_the_allowance_are_reported(spark, log, folder):
    late = log[log.channel == "votes"].iloc[[3]].assign(msg_id=9_000_000, received_at=log.received_at.min())
    source = stream_files(pa.Table.from_pandas(pd.concat([log, late]), preserve_index=False), 2, first=len(log))
    job = ConsensusStream(spark, tempfile.mkdtemp(prefix="consensus-"), parse_weight_files(spark.read.parquet(os.path.join(folder, "weight_files.parquet"))), lateness_seconds=60)
    job.run(source, max_files_per_trigger=1)
    assert [r.msg_id for r in job.late_messages().collect()] == [9_000_000]
