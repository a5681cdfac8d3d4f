"""Feed quality reports, recent-bar buffers and noise-limit calibration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from barwise.functions.scans import chunk_of

LATE_ALLOWANCE_SECONDS = 120
BAR_SECONDS = 60


def bar_poll_quality(polls: DataFrame) -> DataFrame:
    """Daily ingest quality of broker bar polls per symbol.

    rows: all rows; repeats: rows minus distinct rows; bars: distinct bar
    times; forming: distinct rows polled before the bar's latest poll; late:
    bars whose latest poll came over 120 s after the bar closed; gaps:
    minutes strictly between the day's first and last bar with no bar.
    Every step is an aggregation keyed by symbol and day or by bar.
    """
    day = F.to_date(F.timestamp_seconds(F.col("time")))
    raw = polls.withColumn("day", day)
    per_day_rows = raw.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("rows"))
    distinct = raw.dropDuplicates()
    per_poll_time = distinct.groupBy("symbol", "day", "time", "polled_at").agg(F.count(F.lit(1)).alias("_k"))
    per_bar = per_poll_time.groupBy("symbol", "day", "time").agg(
        F.sum("_k").alias("_distinct"),
        F.max_by(F.col("_k"), F.col("polled_at")).alias("_at_latest"),
        F.max("polled_at").alias("_latest"),
    )
    late = F.col("_latest") > F.timestamp_seconds(F.col("time") + F.lit(BAR_SECONDS + LATE_ALLOWANCE_SECONDS))
    per_day = per_bar.groupBy("symbol", "day").agg(
        F.sum("_distinct").alias("_distinct"),
        F.count(F.lit(1)).alias("bars"),
        F.sum(F.col("_distinct") - F.col("_at_latest")).alias("forming"),
        F.count(F.when(late, 1)).alias("late"),
        F.min("time").alias("_first"),
        F.max("time").alias("_last"),
    )
    out = per_day_rows.join(per_day, ["symbol", "day"])
    gaps = F.floor((F.col("_last") - F.col("_first")) / F.lit(BAR_SECONDS)) + F.lit(1) - F.col("bars")
    return out.select(
        "symbol", "day",
        F.col("rows").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("repeats"),
        F.col("bars").cast("long"),
        F.col("forming").cast("long"),
        F.col("late").cast("long"),
        F.greatest(gaps, F.lit(0)).cast("long").alias("gaps"),
    )


def tick_quality(ticks: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """Daily quote quality of the tick feed per symbol.

    rows, repeats (rows minus distinct rows), crossed (distinct rows with ask
    below bid), mean_spread over distinct rows and max_gap_s, the longest
    silence between consecutive distinct tick times of the day.

    The longest silence is found per hour slice with a window over that
    slice, then across slice edges from a small per-slice table, so a busy
    symbol-day is never one task.
    """
    raw = ticks.withColumn("day", F.to_date(F.col("ts")))
    counts = raw.groupBy("symbol", "day").agg(F.count(F.lit(1)).alias("rows"))
    distinct = raw.dropDuplicates()
    stats = distinct.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count(F.when(F.col("ask") < F.col("bid"), 1)).alias("crossed"),
        F.avg(F.col("ask") - F.col("bid")).alias("mean_spread"),
    )
    times = distinct.select("symbol", "day", "ts").distinct().withColumn(
        "_slice", chunk_of(F.col("ts"), slice_seconds)
    )
    w = Window.partitionBy("symbol", "day", "_slice").orderBy("ts")
    inner = times.withColumn(
        "_gap", F.unix_micros(F.col("ts")) - F.unix_micros(F.lag("ts").over(w))
    ).groupBy("symbol", "day", "_slice").agg(
        F.max("_gap").alias("_inner"), F.min("ts").alias("_lo"), F.max("ts").alias("_hi")
    )
    ws = Window.partitionBy("symbol", "day").orderBy("_slice")
    edges = inner.withColumn(
        "_edge", F.unix_micros(F.col("_lo")) - F.unix_micros(F.lag("_hi").over(ws))
    )
    gaps = edges.groupBy("symbol", "day").agg(
        F.greatest(F.max("_inner"), F.max("_edge")).alias("_gap_us")
    )
    return (
        counts.join(stats, ["symbol", "day"]).join(gaps, ["symbol", "day"])
        .select(
            "symbol", "day", F.col("rows").cast("long"),
            (F.col("rows") - F.col("_distinct")).cast("long").alias("repeats"),
            F.col("crossed").cast("long"), "mean_spread",
            (F.coalesce(F.col("_gap_us"), F.lit(0)) / F.lit(1e6)).cast("double").alias("max_gap_s"),
        )
    )


def last_n(bars: DataFrame, n: int = 400) -> DataFrame:
    """The ``n`` most recent bars per symbol with ``recency`` 1 for the latest.

    A ranked window with a limit: Spark keeps at most ``n`` rows per symbol
    in each map task before the shuffle, so only a bounded number of rows per
    symbol ever moves.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return (
        bars.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= F.lit(n))
        .select("symbol", "ts", "open", "high", "low", "close", "tick_volume", F.col("recency").cast("int"))
    )


def atr_rel_quantiles(gated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ``atr_rel`` per symbol
    and gate regime, exact counts and the exact share below the gate limit.

    ``percentile_approx`` keeps a mergeable sketch per group, so the groups
    aggregate map-side; with accuracy 10,000 each answer's rank is within
    0.01% of the group size.
    """
    from barwise.operators.signals import noise_limit

    vals = gated.filter(F.col("atr_rel").isNotNull())
    return vals.groupBy("symbol", "gate_regime").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("atr_rel", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.avg((F.col("atr_rel") < noise_limit(F.col("gate_regime"))).cast("double")).alias("share_stable"),
    ).select(
        "symbol", F.col("gate_regime").cast("int"), F.col("n").cast("long"),
        F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"),
        "share_stable",
    )


def market_records(bars: DataFrame) -> DataFrame:
    """The outgoing market record: UTC text time, double prices, the close
    named ``close_price`` and tick volume as a double."""
    return bars.select(
        "symbol",
        F.date_format(F.col("ts"), "yyyy-MM-dd HH:mm:ss").alias("ts_text"),
        F.col("open").cast("double"), F.col("high").cast("double"), F.col("low").cast("double"),
        F.col("close").cast("double").alias("close_price"),
        F.col("tick_volume").cast("double"),
    )
