"""Ledger, backtest and strategy-search jobs over the historical replay."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.functions.numeric import round_half_up
from barwise.functions.scans import ROW, number_rows
from barwise.operators import ledger as led
from barwise.operators.signals import action_of
from barwise.plans import inputs
from barwise.plans.model_jobs import history_votes, signal_model
from barwise.plans.signal_jobs import consensus_frame, vote_sum
from barwise.session import input_fingerprint, read_table, work_dir

FIRST_RESEARCH_ROW = 46
SEARCH_BATCH = 50
# Part of the name of stored search results; change it when scoring changes.
SEARCH_VERSION = "backtest-1"


def replay_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """History bars with rounded consensus, entry action and regime."""
    c = consensus_frame(spark, data_dir)
    return c.select(
        "symbol", "ts", "close", "consensus", "consensus_raw", "regime_id",
        action_of(F.col("consensus_raw")).alias("action"), "model", "model_conf",
    )


def _live(spark: SparkSession, data_dir: str) -> led.LedgerResult:
    return led.live_ledger(replay_bars(spark, data_dir))


def position_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ledger events over the historical replay; status rows and closes
    with regime and win are written beside them."""
    res = _live(spark, data_dir)
    out = work_dir(spark, "position_ledger")
    res.status.write.mode("overwrite").parquet(os.path.join(out, "status"))
    res.closes.write.mode("overwrite").parquet(os.path.join(out, "closes"))
    return res.events


def pnl_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative realised profit of the live ledger per symbol."""
    closes = _live(spark, data_dir).closes
    daily = closes.groupBy("symbol", F.col("owner_day").alias("day")).agg(
        F.count(F.lit(1)).alias("closes"),
        F.count(F.when(F.col("pnl") > 0, 1)).alias("wins"),
        round_half_up(F.sum("pnl"), 2).alias("realised"),
    )
    w = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("total", round_half_up(F.sum("realised").over(w), 2)).select(
        "symbol", "day", F.col("closes").cast("long"), F.col("wins").cast("long"), "realised", "total"
    )


def confidence_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-view ledger events over the historical replay."""
    bars = replay_bars(spark, data_dir).select(
        "symbol", "ts", "close", "action", "regime_id",
        F.col("model").alias("view_vote"), F.coalesce(F.col("model_conf"), F.lit(0.0)).alias("view_conf"),
    )
    res = led.view_ledger(bars)
    res.status.write.mode("overwrite").parquet(os.path.join(work_dir(spark, "confidence_ledger"), "status"))
    return res.events


def research_bars(spark: SparkSession, data_dir: str, model_votes: DataFrame | None = None) -> DataFrame:
    """History bars from zero-based row 46 on, with the research consensus."""
    hist = inputs.history(spark, data_dir).select("symbol", "ts", "close")
    numbered = number_rows(hist, ["symbol"], "ts")
    cons = vote_sum(spark, data_dir, model_votes).select("symbol", "ts", "consensus")
    return numbered.filter(F.col(ROW) >= F.lit(FIRST_RESEARCH_ROW)).join(cons, ["symbol", "ts"]).select(
        "symbol", "ts", "close", F.col("consensus").cast("double")
    )


def backtested_days(bars: DataFrame, params: DataFrame) -> DataFrame:
    """Stored day summaries of every candidate rule set on every symbol."""
    spark = bars.sparkSession
    ids = [r[0] for r in params.select("param_id").orderBy("param_id").collect()]
    path = os.path.join(work_dir(spark, "backtested_days"), "days")
    for batch in led.batched(ids, led.MAX_PARAMS):
        arrays = led.params_arrays(params.filter(F.col("param_id").between(batch[0], batch[-1])))
        led.backtest_days(bars, arrays).write.mode("append").parquet(path)
    return spark.read.parquet(path) if ids else led.backtest_days(bars, led.params_arrays(params))


def evaluate_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of every candidate rule set on every symbol."""
    params = read_table(spark, data_dir, "strategy_params")
    days = backtested_days(research_bars(spark, data_dir), params)
    return led.with_idle_symbols(led.combine_days(days), params, inputs.history(spark, data_dir))


def walk_forward_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades each day with the rule set that did best on the days before it."""
    params = read_table(spark, data_dir, "strategy_params")
    days = backtested_days(research_bars(spark, data_dir), params)
    dates = inputs.history(spark, data_dir).select("symbol", F.to_date("ts").alias("day")).distinct()
    return led.walk_forward(days, dates, params.agg(F.min("param_id")).first()[0])


def model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtests every rule set on the votes of the saved classifier.

    The classifier is loaded from storage (and trained only if there is none), scores
    the whole history once, and its votes are stored for all candidates. The ranked
    table is stored with the path of the model.
    """
    root = work_dir(spark, "model_backtest")
    model = signal_model(spark, data_dir)
    params = read_table(spark, data_dir, "strategy_params")
    votes = history_votes(spark, data_dir, model)
    votes.write.parquet(os.path.join(root, "votes"))
    days = backtested_days(research_bars(spark, data_dir, spark.read.parquet(os.path.join(root, "votes"))), params)
    ranked = led.rank_scores(led.with_idle_symbols(led.combine_days(days), params, inputs.history(spark, data_dir)))
    ranked.withColumn("model", F.lit(model and model.path)).write.parquet(os.path.join(root, "ranked"))
    return spark.read.parquet(os.path.join(root, "ranked")).select("param_id", "symbol", "total_pnl", "max_drawdown", "score", "rank")


def best_params(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` highest-scoring parameter rows per symbol."""
    ranked = led.rank_scores(evaluate_strategies(spark, data_dir))
    return ranked.filter(F.col("rank") <= F.lit(k)).select("symbol", "rank", F.col("param_id").cast("long"), "score")


def strategy_search(spark: SparkSession, data_dir: str, batch_size: int = SEARCH_BATCH) -> DataFrame:
    """Scores the whole candidate table, ranks it per symbol and persists it.

    The replay bars (with model votes) are stored once and shared by every
    candidate batch. Each batch of candidates is its own job whose result is
    stored under a folder named for the input and the batch, so a restarted
    search skips finished batches.
    """
    key = input_fingerprint(spark, data_dir, ["history_rows", "model_scores", "strategy_params"], SEARCH_VERSION)
    root = work_dir(spark, f"strategy_search-{key}", fresh=False)
    bars_path = os.path.join(root, "bars")
    if not _exists(spark, os.path.join(bars_path, "_SUCCESS")):
        research_bars(spark, data_dir).write.mode("overwrite").parquet(bars_path)
    bars = spark.read.parquet(bars_path)
    params = read_table(spark, data_dir, "strategy_params")
    rows = params.orderBy("param_id").collect()
    ids = [r["param_id"] for r in rows]
    by_id = {r["param_id"]: tuple(r) for r in rows}
    paths = []
    for i, batch in enumerate(led.batched(ids, batch_size)):
        # Stored results are reused only for the very same candidate rows.
        digest = hashlib.sha1(repr([by_id[b] for b in batch]).encode()).hexdigest()[:12]
        path = os.path.join(root, f"batch={i:05d}-{digest}")
        paths.append(path)
        if _exists(spark, os.path.join(path, "_SUCCESS")):
            continue
        arrays = led.params_arrays(params.filter(F.col("param_id").isin(batch)))
        led.combine_days(led.backtest_days(bars, arrays)).write.mode("overwrite").parquet(path)
    scored = led.with_idle_symbols(spark.read.parquet(*paths), params, inputs.history(spark, data_dir))
    ranked = led.rank_scores(scored).select(
        F.col("param_id").cast("long"), "symbol", "total_pnl", "max_drawdown", "score", "rank"
    )
    final = os.path.join(root, "ranked")
    ranked.write.mode("overwrite").parquet(final)
    return spark.read.parquet(final)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def history_replay_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole replay from the historical file to the lines of the trade journal."""
    path = os.path.join(work_dir(spark, "replay_journal"), "bars")
    replay_bars(spark, data_dir).write.parquet(path)
    bars = spark.read.parquet(path)
    return led.replay_journal(bars, led.live_ledger(bars))
