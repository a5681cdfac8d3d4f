import datetime as dt
import json

import pytest
from barwise.sources import messages as msg
from barwise.sources.weights import parse_weight_files

T = dt.datetime(2026, 1, 1, 10, 0)


def _log(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, channel string, symbol string, received_at timestamp, payload string")


def test_decode_defaults_and_quarantine(spark):
    rows = [
        (1, "votes", "A", T, '{"ts": "2026-01-01 10:00:00", "expert_id": "momentum", "vote": "1", "confidence": "None"}'),
        (1, "votes", "A", T, '{"ts": "2026-01-01 10:00:00", "expert_id": "momentum", "vote": "1", "confidence": "None"}'),
        (2, "votes", "A", T, '{"ts": "bad", "expert_id": "model", "meta": "class 1 at 57.12%"}'),
        (3, "votes", "A", T, '{"ts": "2026-01'),
        (4, "heartbeat", None, T, "{}"),
    ]
    log = _log(spark, rows)
    votes = msg.channel(log, "votes").orderBy("msg_id").collect()
    assert [(v.msg_id, v.vote, v.confidence) for v in votes] == [(1, 1, 0.0), (2, 0, 0.0)]
    assert votes[1].ts is None and votes[1].meta == "class 1 at 57.12%"
    q = sorted((r.msg_id, r.reason) for r in msg.quarantine(log).collect())
    assert q == [(3, "invalid_json"), (4, "unknown_channel")]


def test_weight_files(spark):
    files = spark.createDataFrame(
        [(1, T, '{"0": {"momentum": 1.5, "Model": 2}, "x": {"a": 1}}'), (2, T, "{}"), (3, T, ""), (4, T, '{"1": {"guardian": 0.5'),
         (5, T, '{"2": 3}')],
        "version_id long, written_at timestamp, body string",
    )
    got = sorted((r.version_id, r.regime_id, r.expert_id, r.weight) for r in parse_weight_files(files).collect())
    assert got == [(1, 0, "Model", 2.0), (1, 0, "momentum", 1.5)]


def test_version_in_force(spark):
    from barwise.sources.weights import attach_version

    files = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 1, 10), '{"0": {"momentum": 1}}'), (2, dt.datetime(2026, 1, 3, 12), "{}"),
         (3, dt.datetime(2026, 1, 4, 6), '{"0": {"momentum": 2}}')],
        "version_id long, written_at timestamp, body string",
    )
    w = parse_weight_files(files)
    times = [dt.datetime(2025, 12, 31), dt.datetime(2026, 1, 1, 10), dt.datetime(2026, 1, 3, 13),
             dt.datetime(2026, 1, 4, 5, 59), dt.datetime(2026, 1, 4, 6), dt.datetime(2026, 3, 1)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, ts timestamp")
    got = [r.version_id for r in attach_version(df, w).orderBy("i").collect()]
    assert got == [None, 1, 1, 1, 3, 3]
