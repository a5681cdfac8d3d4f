"""Bars: completed and first-seen bars from broker polls, and bars from ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Ticks that one task turns into bars, on average.
TASK_TICKS = 250_000
BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "tick_volume"]


def completed_bars(polls: DataFrame, strict_validity: bool = False,
                   columns: tuple[str, ...] = ("open", "high", "low", "spread", "real_volume")) -> DataFrame:
    """One completed bar per ``(symbol, time)`` of the broker's polls.

    The completed bar is the poll received last; ties go to the largest
    ``tick_volume``, then the largest close (then the other kept columns).
    ``ts`` is the bar open as a UTC timestamp. ``columns`` lists the bar
    columns to keep beyond close and tick_volume, so a job that needs only
    prices reads only those from storage. With ``strict_validity`` invalid
    polls (a price not positive, ``low`` above the body or ``high`` below
    it) take no part.

    One aggregation keyed by ``(symbol, time)``; forming snapshots and exact
    repeats collapse map-side before the shuffle.
    """
    src = polls
    if strict_validity:
        src = src.filter(valid_bar_condition())
    extra = [c for c in columns if c not in ("close", "tick_volume")]
    best = F.max(
        F.struct(F.col("polled_at"), F.col("tick_volume"), F.col("close"), *[F.col(c) for c in extra])
    ).alias("b")
    types = {"open": "double", "high": "double", "low": "double", "spread": "int", "real_volume": "long"}
    return src.groupBy("symbol", "time").agg(best).select(
        "symbol",
        F.timestamp_seconds(F.col("time")).alias("ts"),
        *[F.col(f"b.{c}").cast(types.get(c, "double")).alias(c) for c in extra if c in ("open", "high", "low")],
        F.col("b.close").cast("double").alias("close"),
        F.col("b.tick_volume").cast("long").alias("tick_volume"),
        *[F.col(f"b.{c}").cast(types[c]).alias(c) for c in extra if c in ("spread", "real_volume")],
        F.col("b.polled_at").alias("polled_at"),
    )


def valid_bar_condition():
    """A poll is valid when all prices are positive and high/low bound the body."""
    prices_positive = (F.col("open") > 0) & (F.col("high") > 0) & (F.col("low") > 0) & (F.col("close") > 0)
    body_ok = (F.col("low") <= F.least("open", "close")) & (F.col("high") >= F.greatest("open", "close"))
    return F.coalesce(prices_positive & body_ok, F.lit(False))


def invalid_reason():
    """Why a poll is invalid, or null when it is valid."""
    return (
        F.when(
            ~((F.col("open") > 0) & (F.col("high") > 0) & (F.col("low") > 0) & (F.col("close") > 0)),
            F.lit("price_not_positive"),
        )
        .when(F.col("low") > F.least("open", "close"), F.lit("low_above_body"))
        .when(F.col("high") < F.greatest("open", "close"), F.lit("high_below_body"))
    )


def first_seen_bars(polls: DataFrame) -> DataFrame:
    """The first observation of each bar: earliest ``polled_at``; ties go to
    the smallest ``tick_volume``, then the smallest close."""
    first = F.min(
        F.struct(
            F.col("polled_at"),
            F.col("tick_volume"),
            F.col("close"),
            F.col("open"),
            F.col("high"),
            F.col("low"),
        )
    ).alias("b")
    return polls.groupBy("symbol", "time").agg(first).select(
        "symbol",
        F.timestamp_seconds(F.col("time")).alias("ts"),
        F.col("b.polled_at").alias("seen_at"),
        F.col("b.open").cast("double").alias("open"),
        F.col("b.high").cast("double").alias("high"),
        F.col("b.low").cast("double").alias("low"),
        F.col("b.close").cast("double").alias("close"),
        F.col("b.tick_volume").cast("long").alias("tick_volume"),
    )


def _bucket(seconds: int):
    return F.timestamp_seconds(
        F.floor(F.unix_micros(F.col("ts")) / F.lit(seconds * 1_000_000.0)) * F.lit(seconds)
    )


def ohlc_from_ticks(ticks: DataFrame, interval_minutes: int) -> DataFrame:
    """Bid bars per symbol and interval-aligned UTC bucket.

    Exact repeated ticks count once. open is the bid of the earliest tick
    (smallest bid among ties), close the bid of the latest (largest among
    ties); high/low are max/min bid; tick_volume counts distinct ticks and
    volume sums their volume.
    """
    return ohlc_multi(ticks, [interval_minutes])


def ohlc_multi(ticks: DataFrame, intervals_minutes: list[int]) -> DataFrame:
    """Bars for several interval lengths from one shuffle of the ticks.

    Ticks are hash-partitioned once by symbol and the coarsest bucket; the
    exact-repeat removal and every interval's aggregation then run inside
    those partitions, since each finer bucket lies within one coarse bucket
    when the intervals divide each other. More ticks make more partitions,
    not larger ones, so a task's memory doesn't grow with the table.
    """
    coarsest = max(intervals_minutes)
    if any(coarsest % m for m in intervals_minutes):
        raise ValueError("interval lengths must divide the longest one")
    cols = [c for c in ticks.columns]
    parts = ticks.count() // TASK_TICKS + 1
    base = ticks.withColumn("_coarse", _bucket(coarsest * 60)).repartition(parts, "symbol", "_coarse")
    distinct = base.dropDuplicates(cols + ["_coarse"])
    per_interval = distinct.withColumn(
        "_iv",
        F.explode(F.array(*[
            F.struct(F.lit(m).cast("int").alias("m"), _bucket(m * 60).alias("b")) for m in intervals_minutes
        ])),
    )
    return (
        per_interval.groupBy("symbol", "_coarse", F.col("_iv.m").alias("interval_minutes"), F.col("_iv.b").alias("bucket"))
        .agg(
            F.min(F.struct(F.col("ts"), F.col("bid"))).alias("first"),
            F.max(F.struct(F.col("ts"), F.col("bid"))).alias("last"),
            F.max("bid").alias("high"),
            F.min("bid").alias("low"),
            F.count(F.lit(1)).alias("tick_volume"),
            F.sum("volume").alias("volume"),
        )
        .select(
            "symbol",
            "interval_minutes",
            F.col("bucket").alias("ts"),
            F.col("first.bid").alias("open"),
            F.col("high"),
            F.col("low"),
            F.col("last.bid").alias("close"),
            F.col("tick_volume").cast("long"),
            F.col("volume").cast("double"),
        )
    )
