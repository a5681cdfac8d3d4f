"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def minutes(n: int, start: dt.datetime = T0, step: int = 1) -> list[dt.datetime]:
    return [start + dt.timedelta(minutes=i * step) for i in range(n)]


def ewm_brute(x: np.ndarray, span: float, lookback: int | None = 400) -> np.ndarray:
    """The defining sum, row by row."""
    r = 1 - 2 / (span + 1)
    out = np.empty(len(x))
    for t in range(len(x)):
        m = t + 1 if lookback is None else min(lookback, t + 1)
        k = np.arange(m)
        w = r ** k
        out[t] = (w * x[t - k]).sum() / w.sum()
    return out


def bars_frame(spark, rows, schema="symbol string, ts timestamp, high double, low double, close double, tick_volume long"):
    return spark.createDataFrame(pd.DataFrame(rows, columns=[c.split(" ")[0] for c in schema.split(", ")]), schema)


def stream_files(table: pa.Table, parts: int, first: int | None = None) -> str:
    """A new folder with ``table`` as Parquet files in row order, oldest first.

    ``first`` sets the rows of each file but the last; else they are of equal size.
    """
    out = tempfile.mkdtemp(prefix="stream-in-")
    size = first or -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path, coerce_timestamps="us")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out
