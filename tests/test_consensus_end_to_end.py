import json
import os

import numpy as np
import pandas as pd
import pytest

from barwise.plans import signal_jobs

VALS = ["close", "ema_10", "ema_20", "ema_40", "ema_80", "ema_160", "ema_320", "di_plus", "di_minus", "adx",
        "rsi", "macd", "atr_rel"] + [f"regime_prob_{i}" for i in range(7)]


def _history(folder):
    raw = pd.read_parquet(os.path.join(folder, "history_rows.parquet"))
    raw["ts"] = pd.to_datetime(raw["ts_text"], format="%Y-%m-%d %H:%M:%S", errors="coerce").astype("datetime64[us]")
    raw = raw[raw.ts.notna()].drop(columns=["ts_text"]).drop_duplicates()
    counts = raw.groupby(["symbol", "ts"]).size()
    keep = counts[counts == 1].index
    return raw.set_index(["symbol", "ts"]).loc[keep].reset_index().sort_values(["symbol", "ts"])


def _weights(folder):
    files = pd.read_parquet(os.path.join(folder, "weight_files.parquet"))
    rows = []
    for r in files.itertuples():
        try:
            body = json.loads(r.body)
        except Exception:
            continue
        if not isinstance(body, dict) or not all(isinstance(v, dict) for v in body.values()):
            continue
        for reg, experts in body.items():
            try:
                reg_id = int(reg)
            except ValueError:
                continue
            for e, w in experts.items():
                if isinstance(w, (int, float)) and not isinstance(w, bool):
                    rows.append((r.version_id, r.written_at.tz_convert(None), reg_id, e, float(w)))
    return pd.DataFrame(rows, columns=["version_id", "written_at", "regime_id", "expert_id", "weight"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consensus_matches_pandas(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    h = _history(path)
    probs = h[[f"regime_prob_{i}" for i in range(7)]].fillna(0.0).to_numpy()
    h["regime_id"] = probs.argmax(axis=1)
    h["prev_regime"] = h.groupby("symbol").regime_id.shift().fillna(0).astype(int)
    h["prev_close"] = h.groupby("symbol").close.shift()
    limit = np.where(h.prev_regime == 5, 0.0015, np.where(h.prev_regime == 6, 0.0018, 0.0008))
    h["guardian"] = (h.atr_rel < limit).astype(int)
    up = (h.adx > 25) & (h.close > h.prev_close) & (h.rsi > 50)
    dn = (h.adx > 25) & (h.close < h.prev_close) & (h.rsi < 50)
    h["momentum"] = np.where(up, 1, np.where(dn, -1, 0))

    sc = pd.read_parquet(os.path.join(path, "model_scores.parquet"))
    sc["ts"] = sc.ts.dt.tz_convert(None).astype("datetime64[us]")
    sc = sc.assign(key=sc.probs.map(lambda p: None if p is None else tuple(p)))
    sc = sc.sort_values(["model_version", "key"], na_position="first").groupby(["symbol", "ts"]).tail(1)
    sc = sc[sc.probs.map(lambda p: p is not None and len(p) == 3 and not any(pd.isna(p)))]
    sc["model"] = sc.probs.map(lambda p: {0: 0, 1: 1, 2: -1}[int(np.argmax(np.asarray(p, dtype=float)))])
    h = pd.merge_asof(h.sort_values("ts"), sc[["symbol", "ts", "model"]].sort_values("ts"), on="ts", by="symbol")

    w = _weights(path)
    versions = w[["version_id", "written_at"]].drop_duplicates().sort_values(["written_at", "version_id"])
    versions["written_at"] = versions.written_at.astype("datetime64[us]")
    h = pd.merge_asof(h.sort_values("ts"), versions.rename(columns={"written_at": "ts"}), on="ts")
    table = w.set_index(["version_id", "regime_id", "expert_id"]).weight.to_dict()

    def weight(row, expert):
        if pd.isna(row.version_id):
            return 1.0
        return table.get((int(row.version_id), int(row.regime_id), expert), 1.0)

    raw = []
    for row in h.itertuples():
        acc = row.momentum * weight(row, "momentum")
        acc = acc * 0.1 if row.guardian == 0 else acc + row.guardian * weight(row, "guardian")
        if not pd.isna(row.model):
            acc += row.model * weight(row, "model")
        raw.append(acc)
    h["consensus_raw"] = raw
    exp = h.sort_values(["symbol", "ts"]).reset_index(drop=True)
    got = signal_jobs.consensus(spark, path).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    assert len(got) == len(exp)
    assert (got.regime_id.to_numpy() == exp.regime_id.to_numpy()).all()
    np.testing.assert_allclose(got.consensus_raw.to_numpy(), exp.consensus_raw.to_numpy(), atol=1e-12)


def test_signal_hit_rate_matches_pandas(spark, data_root):
    from barwise.plans import training_jobs

    path = os.path.join(data_root, "sf0.01")
    sig = signal_jobs.entry_signals(spark, path).toPandas()
    fwd = training_jobs.forward_return(spark, path, 15).toPandas().dropna()
    j = sig.merge(fwd, on=["symbol", "ts"])
    j["signed"] = np.where(j.action == "BUY", j.fwd_return, -j.fwd_return)
    exp = j.groupby(["symbol", "action"]).agg(signals=("signed", "size"), hits=("signed", lambda s: (s > 0).sum()),
                                               mean_return=("signed", "mean")).reset_index()
    got = signal_jobs.signal_hit_rate(spark, path).toPandas().sort_values(["symbol", "action"]).reset_index(drop=True)
    exp = exp.sort_values(["symbol", "action"]).reset_index(drop=True)
    assert list(got.signals) == list(exp.signals) and list(got.hits) == list(exp.hits)
    np.testing.assert_allclose(got.mean_return, exp.mean_return, rtol=1e-9)
