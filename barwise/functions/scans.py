"""Distributed ordered scans over keyed time series.

A series (all rows of one symbol, say) may hold a third of a table, so no
operator here puts a whole series into one task. Two layouts do the work:

* **Time chunks.** Running aggregates (count, sum, max, last value) are
  computed inside ``(key, chunk)`` partitions, where a chunk is a fixed slice
  of time. A small table with one row per ``(key, chunk)`` then carries the
  totals of earlier chunks forward, and is joined back. Row numbers, as-of
  joins and equity curves are all built this way.

* **Row blocks.** Operators that look a fixed number of rows back or ahead
  (lags, exponential means with a lookback, fixed-length windows) number the
  rows of each series, cut them into blocks of ``block_rows`` and copy the
  few rows each block needs from its neighbours. Each block is one window
  partition; the copies are dropped afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

ROW = "_row"
PART = "_part"
OWN = "_own"
_CHUNK = "_chunk"


@dataclass(frozen=True)
class SeriesLayout:
    """How series are split for parallel work.

    ``block_rows``: rows per block of one series for look-back operators.
    ``chunk_seconds``: length of the time slices used by running scans.
    """

    block_rows: int = 50_000
    chunk_seconds: int = 86_400


DEFAULT_LAYOUT = SeriesLayout()


def chunk_of(time_col: Column, seconds: int) -> Column:
    """Index of the fixed time slice holding a timestamp."""
    return F.floor(F.unix_micros(time_col) / F.lit(float(seconds) * 1_000_000.0))


def _cols(keys: Iterable[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def running(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[Column],
    aggs: Sequence[tuple[str, str, Column]],
    layout: SeriesLayout = DEFAULT_LAYOUT,
    inclusive: bool = True,
) -> DataFrame:
    """Running aggregates per key in ``order`` (which must start with the
    time column and be total within a key).

    ``aggs`` holds ``(name, kind, column)`` with kind ``sum``, ``max``,
    ``min`` or ``last`` (latest non-null value). With ``inclusive=False`` a
    row sees only the rows before it.
    """
    keys = list(keys)
    base = df.withColumn(_CHUNK, chunk_of(F.col(time_col), layout.chunk_seconds))
    for i, (_name, _kind, col) in enumerate(aggs):
        base = base.withColumn(f"_in{i}", col)
    order_struct = F.struct(*[c.alias(f"_o{j}") for j, c in enumerate(order)])

    w_local = (
        Window.partitionBy(*_cols(keys), F.col(_CHUNK))
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    local_cols = []
    summary_aggs = []
    carry_cols = []
    w_carry = (
        Window.partitionBy(*_cols(keys))
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for i, (_name, kind, _col) in enumerate(aggs):
        x = F.col(f"_in{i}")
        if kind == "sum":
            local_cols.append((F.sum(x).over(w_local)).alias(f"_loc{i}"))
            summary_aggs.append(F.sum(x).alias(f"_tot{i}"))
            carry_cols.append(F.sum(f"_tot{i}").over(w_carry).alias(f"_car{i}"))
        elif kind == "max":
            local_cols.append((F.max(x).over(w_local)).alias(f"_loc{i}"))
            summary_aggs.append(F.max(x).alias(f"_tot{i}"))
            carry_cols.append(F.max(f"_tot{i}").over(w_carry).alias(f"_car{i}"))
        elif kind == "min":
            local_cols.append((F.min(x).over(w_local)).alias(f"_loc{i}"))
            summary_aggs.append(F.min(x).alias(f"_tot{i}"))
            carry_cols.append(F.min(f"_tot{i}").over(w_carry).alias(f"_car{i}"))
        elif kind == "last":
            local_cols.append((F.last(x, ignorenulls=True).over(w_local)).alias(f"_loc{i}"))
            summary_aggs.append(
                F.max_by(x, F.when(x.isNotNull(), order_struct)).alias(f"_tot{i}")
            )
            carry_cols.append(
                F.last(f"_tot{i}", ignorenulls=True).over(w_carry).alias(f"_car{i}")
            )
        else:
            raise ValueError(f"unknown running aggregate kind: {kind}")

    local = base.select("*", *local_cols)
    summary = base.groupBy(*_cols(keys), F.col(_CHUNK)).agg(*summary_aggs)
    carry = summary.select(*_cols(keys), F.col(_CHUNK), *carry_cols)
    joined = local.join(carry, on=[*keys, _CHUNK], how="left")
    out = joined
    for i, (name, kind, _col) in enumerate(aggs):
        loc, car = F.col(f"_loc{i}"), F.col(f"_car{i}")
        if kind == "sum":
            val = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        elif kind == "max":
            val = F.greatest(loc, car)
        elif kind == "min":
            val = F.least(loc, car)
        else:
            val = F.coalesce(loc, car)
        out = out.withColumn(name, val)
    drop = [_CHUNK] + [f"_{p}{i}" for i in range(len(aggs)) for p in ("in", "loc", "car")]
    return out.drop(*drop)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[Column] | None = None,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Adds ``_row``: the zero-based position of each row within its key,
    in ``order`` (default: the time column, which must then be unique)."""
    order = list(order) if order is not None else [F.col(time_col)]
    out = running(df, keys, time_col, order, [(ROW, "sum", F.lit(1).cast("long"))], layout)
    return out.withColumn(ROW, F.col(ROW) - F.lit(1))


def block_copies(
    df: DataFrame,
    keys: Sequence[str],
    before: int,
    after: int = 0,
    layout: SeriesLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Assigns numbered rows to blocks of ``layout.block_rows`` rows.

    Each row is copied into every block that needs it: its own block, the
    blocks starting within ``before`` rows after it (their warm-up rows) and
    the blocks ending within ``after`` rows before it (their look-ahead
    rows). ``_part`` names the block a copy belongs to and ``_own`` marks
    the copy in the row's own block. The result is hash-partitioned by key
    and block, ready for windows ordered by ``_row``.
    """
    b = float(layout.block_rows)
    row = F.col(ROW)
    lo = F.greatest(F.lit(0).cast("long"), F.floor((row - F.lit(after)) / F.lit(b)))
    hi = F.floor((row + F.lit(before)) / F.lit(b))
    own = F.floor(row / F.lit(b))
    out = df.withColumn(PART, F.explode(F.sequence(lo, hi))).withColumn(OWN, F.col(PART) == own)
    return out.repartition(*_cols(keys), F.col(PART))


def block_window(keys: Sequence[str]) -> Window:
    """Window over one block of one series, in row order."""
    return Window.partitionBy(*_cols(keys), F.col(PART)).orderBy(ROW)


def own_rows(df: DataFrame) -> DataFrame:
    """Keeps each row's copy in its own block and drops the layout columns."""
    return df.filter(F.col(OWN)).drop(ROW, PART, OWN)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    strict: bool = False,
    right_order: Sequence[str] = (),
    prefix: str = "",
    layout: SeriesLayout = DEFAULT_LAYOUT,
    shared_order: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Left rows with ``right_cols`` of the latest right row of the same key
    whose time is at or before (``strict``: strictly before) the left time.

    Right rows sharing a time are ordered by ``right_order`` (ascending; the
    last one wins). ``shared_order`` holds ``(left_col, right_col)`` pairs
    that order left and right rows together after the time (for example a
    message sequence number), before the strictness rule applies. Left rows
    with no such right row get nulls. Built as a union scanned with a running
    ``last``, so a hot key is split by time.
    """
    keys = list(keys)
    r_struct = F.struct(*[F.col(c) for c in right_cols])
    r_type = right.select(r_struct.alias("s")).schema["s"].dataType
    l_struct = F.struct(*[F.col(c) for c in left.columns])
    l_type = left.select(l_struct.alias("s")).schema["s"].dataType
    tb_types = [right.schema[c].dataType for c in right_order]
    left_rank, right_rank = (0, 1) if strict else (1, 0)

    sh_types = [right.schema[rc].dataType for _lc, rc in shared_order]
    lsel = left.select(
        *_cols(keys),
        F.col(left_time).alias("_t"),
        *[F.col(lc).cast(t).alias(f"_sh{j}") for j, ((lc, _rc), t) in enumerate(zip(shared_order, sh_types))],
        F.lit(left_rank).alias("_rank"),
        *[F.lit(None).cast(t).alias(f"_tb{j}") for j, t in enumerate(tb_types)],
        l_struct.alias("_l"),
        F.lit(None).cast(r_type).alias("_r"),
    )
    rsel = right.select(
        *_cols(keys),
        F.col(right_time).alias("_t"),
        *[F.col(rc).alias(f"_sh{j}") for j, (_lc, rc) in enumerate(shared_order)],
        F.lit(right_rank).alias("_rank"),
        *[F.col(c).alias(f"_tb{j}") for j, c in enumerate(right_order)],
        F.lit(None).cast(l_type).alias("_l"),
        r_struct.alias("_r"),
    ).filter(F.col("_t").isNotNull())
    union = lsel.unionByName(rsel)
    order = (
        [F.col("_t")]
        + [F.col(f"_sh{j}") for j in range(len(shared_order))]
        + [F.col("_rank")]
        + [F.col(f"_tb{j}") for j in range(len(tb_types))]
    )
    scanned = running(
        union.filter(F.col("_t").isNotNull()),
        keys,
        "_t",
        order,
        [("_v", "last", F.col("_r"))],
        layout,
    )
    matched = scanned.filter(F.col("_l").isNotNull()).select(
        "_l.*", *[F.col(f"_v.{c}").alias(prefix + c) for c in right_cols]
    )
    # Left rows without a time cannot be matched but are kept.
    unmatched = left.filter(F.col(left_time).isNull()).select(
        *left.columns,
        *[F.lit(None).cast(right.schema[c].dataType).alias(prefix + c) for c in right_cols],
    )
    return matched.unionByName(unmatched)
