"""Bar, tick and quality jobs over broker polls and recorded ticks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.numeric import argmax_index
from barwise.functions.scans import asof_join
from barwise.operators import quality
from barwise.operators.indicators import indicator_matrix
from barwise.operators.signals import bar_signals
from barwise.operators.windows import label_atr
from barwise.plans import inputs
from barwise.session import read_table, work_dir
from barwise.sources.bars import ohlc_multi
from barwise.sources.history import INDICATOR_COLUMNS, VALUE_COLUMNS
from barwise.sources.messages import encode


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One- and fifteen-minute bid bars from recorded ticks."""
    return ohlc_multi(read_table(spark, data_dir, "ticks"), [1, 15])


def last_n_bars(spark: SparkSession, data_dir: str, n: int = 400) -> DataFrame:
    """The live lookback buffer: the latest ``n`` bars of each symbol."""
    return quality.last_n(inputs.bars(spark, data_dir), n)


def market_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed bars shaped as outgoing market records."""
    return quality.market_records(inputs.bars(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed bars serialised as 'market' channel messages."""
    bars = inputs.bars(spark, data_dir).withColumn(
        "ts", F.date_format(F.col("ts"), "yyyy-MM-dd HH:mm:ss")
    )
    return encode(bars, "market", ["ts", "symbol", "open", "high", "low", "close", "tick_volume"])


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily ingest quality of the broker bar polls per symbol."""
    return quality.bar_poll_quality(read_table(spark, data_dir, "bar_polls"))


def tick_quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quote quality of the tick feed per symbol."""
    return quality.tick_quality(read_table(spark, data_dir, "ticks"))


def atr_rel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of relative true range per symbol and gate regime."""
    return quality.atr_rel_quantiles(bar_signals(inputs.history(spark, data_dir)))


def coarse_bars(bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Bars of ``minutes`` per UTC bucket from finer bars: first open, max
    high, min low, last close and summed tick volume."""
    seconds = minutes * 60
    bucket = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / F.lit(seconds)) * F.lit(seconds))
    return (
        bars.withColumn("bucket", bucket)
        .groupBy("symbol", "bucket")
        .agg(
            F.min_by("open", "ts").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "ts").alias("close"),
            F.sum("tick_volume").alias("tick_volume"),
        )
        .withColumnRenamed("bucket", "ts")
    )


def timeframe_context(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Each one-minute bar with the latest completed coarse bar and its
    indicators: the coarse bar whose end is at or before the minute's end."""
    bars = inputs.bars(spark, data_dir)
    coarse = indicator_matrix(coarse_bars(bars, minutes), columns=["rsi", "adx", "atr_rel"])
    right = coarse.select(
        "symbol",
        F.col("ts").alias("htf_ts"),
        (F.col("ts") + F.make_dt_interval(mins=F.lit(minutes))).alias("_end"),
        F.col("close").alias("htf_close"),
        F.col("rsi").alias("htf_rsi"),
        F.col("adx").alias("htf_adx"),
        F.col("atr_rel").alias("htf_atr_rel"),
    )
    left = bars.select("symbol", "ts", "close", (F.col("ts") + F.make_dt_interval(mins=F.lit(1))).alias("_fine_end"))
    j = asof_join(left, right, ["symbol"], "_fine_end", "_end",
                  ["htf_ts", "htf_close", "htf_rsi", "htf_adx", "htf_atr_rel"])
    return j.select("symbol", "ts", "close", "htf_ts", "htf_close", "htf_rsi", "htf_adx", "htf_atr_rel")


def classifier_metrics(spark: SparkSession, data_dir: str, horizon: int = 3, mult: float = 2.274) -> DataFrame:
    """Accuracy and cross-entropy of recorded model scores against the
    volatility-scaled labels they predict, per model version."""
    scores = inputs.scores(spark, data_dir)
    labels = label_atr(inputs.history(spark, data_dir), horizon, mult)
    j = scores.join(labels, ["symbol", "ts"])
    p_label = F.element_at(F.col("probs"), F.col("label").cast("int") + F.lit(1))
    return j.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((argmax_index(F.col("probs")) == F.col("label").cast("int")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_label, F.lit(1e-7)))).alias("cross_entropy"),
    )


def feature_parity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the history's features are from what the live formulas give.

    Compares the features that models train on, per symbol, wherever both sides have a
    finite value for the same minute. ``drift`` is the mean absolute difference in
    standard deviations of the history's values. Written beside the report: the history
    with features as the live system computes them, and its minutes without a bar.
    """
    columns = list(INDICATOR_COLUMNS)
    hist = inputs.history(spark, data_dir)
    live = indicator_matrix(inputs.bars(spark, data_dir), columns=columns).select("symbol", "ts", F.struct(*columns).alias("live"))
    root = work_dir(spark, "feature_parity")
    hist.join(live, ["symbol", "ts"], "left").write.parquet(os.path.join(root, "both"))
    both = spark.read.parquet(os.path.join(root, "both"))
    as_live = [F.col(f"live.{c}").alias(c) if c in columns else F.col(c) for c in VALUE_COLUMNS]
    again = both.filter("live is not null").select("symbol", F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts_text"), *as_live)
    again.write.parquet(os.path.join(root, "history_rows.parquet"))
    both.filter("live is null").select("symbol", "ts").write.parquet(os.path.join(root, "minutes_without_bar"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("then"), F.col(f"live.{c}").alias("now")) for c in columns])
    finite = (F.abs("then") < float("inf")) & (F.abs("now") < float("inf"))
    long = both.select("symbol", F.explode(pairs).alias("p")).select("symbol", "p.*")
    then, diff = F.when(finite, F.col("then")), F.when(finite, F.col("now") - F.col("then"))
    return long.groupBy("symbol", "feature").agg(
        F.count(diff).alias("n"),
        F.avg(diff).alias("mean_diff"),
        F.avg(F.abs(diff)).alias("mean_abs_diff"),
        (F.avg(F.abs(diff)) / (F.stddev_pop(then) + 1e-9)).alias("drift"),
    )
