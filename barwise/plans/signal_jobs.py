"""Signal jobs over the historical dataset, the model scores and the weights."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.functions.scans import asof_join
from barwise.operators import signals as sig
from barwise.operators.windows import forward_return
from barwise.plans import inputs
from barwise.session import read_table, work_dir
from barwise.sources.history import load_history
from barwise.sources.weights import MAX_WEIGHT_VERSIONS, attach_version, broadcast_if_small, write_weight_version


def _signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.bar_signals(inputs.history(spark, data_dir))


def _model_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sig.class_votes(inputs.scores(spark, data_dir))


def read_history_csv(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The typed history; ambiguous minutes and unparsable times are written
    to a quarantine table beside the job's other outputs."""
    clean, quarantine = load_history(read_table(spark, data_dir, "history_rows"), columns)
    quarantine.write.mode("overwrite").parquet(os.path.join(work_dir(spark, "history_quarantine"), "q"))
    return clean


def dominant_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable of seven regimes per bar, with that probability."""
    return _signals(spark, data_dir).select("symbol", "ts", "close", "regime_id", "confidence")


def noise_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable or noisy per bar, by the previous bar's regime limit."""
    return _signals(spark, data_dir).select(
        "symbol", "ts", "gate_regime", "noise_level", "is_stable", "action_potential"
    )


def guardian_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guardian expert's vote from the noise gate."""
    return sig.guardian_votes(_signals(spark, data_dir))


def momentum_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The momentum expert's vote."""
    return sig.momentum_votes(_signals(spark, data_dir))


def class_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model expert's vote from its class probabilities."""
    return _model_votes(spark, data_dir).select("symbol", "ts", "expert_id", "vote", "confidence", "meta")


def union_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every expert's votes in one table."""
    s = _signals(spark, data_dir)
    return sig.union_votes(sig.momentum_votes(s), sig.guardian_votes(s), _model_votes(spark, data_dir))


def expert_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user expert wrapped into vote rows: the RSI band example."""
    hist = inputs.history(spark, data_dir)
    return sig.expert_votes(hist, "rsi_band", sig.rsi_band_rule(F.col("rsi")))


def weighted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vote with the weight in force for its expert under the bar's regime."""
    s = _signals(spark, data_dir)
    bars = s.select("symbol", "ts", "regime_id")
    votes = sig.union_votes(sig.momentum_votes(s), sig.guardian_votes(s), _model_votes(spark, data_dir))
    with_regime = votes.join(bars, ["symbol", "ts"], "inner")
    weights = inputs.weights(spark, data_dir)
    versioned = attach_version(with_regime, weights)
    table = broadcast_if_small(
        weights.select(
            F.col("version_id").alias("_ver"), F.col("regime_id").alias("_reg"),
            F.col("expert_id").alias("_exp"), F.col("weight").alias("_weight"),
        ),
        MAX_WEIGHT_VERSIONS,
    )
    cond = (
        (F.col("version_id") == F.col("_ver"))
        & (F.col("regime_id") == F.col("_reg"))
        & (F.col("expert_id") == F.col("_exp"))
    )
    joined = versioned.join(table, cond, "left")
    weight = F.coalesce(F.col("_weight"), F.lit(1.0))
    return joined.select(
        "symbol", "ts", "expert_id", F.col("vote").cast("int"), F.col("regime_id").cast("int"),
        weight.alias("weight"), (F.col("vote") * weight).alias("weighted"),
    )


def consensus_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per history bar: signals, model vote, weights and consensus."""
    return sig.consensus(_signals(spark, data_dir), _model_votes(spark, data_dir), inputs.weights(spark, data_dir))


def consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted, ordered expert consensus per bar."""
    return consensus_frame(spark, data_dir).select(
        "symbol", "ts", F.col("regime_id").cast("int"), "close", "consensus_raw", "consensus"
    )


def vote_sum(spark: SparkSession, data_dir: str, model_votes: DataFrame | None = None) -> DataFrame:
    """Research consensus: momentum vote plus the model's vote at that bar (by
    default the recorded model's)."""
    s = _signals(spark, data_dir).select("symbol", "ts", "momentum")
    votes = _model_votes(spark, data_dir) if model_votes is None else model_votes
    m = votes.select("symbol", "ts", F.col("vote").alias("model"))
    j = s.join(m, ["symbol", "ts"], "left")
    model = F.coalesce(F.col("model"), F.lit(0)).cast("int")
    return j.select(
        "symbol", "ts", F.col("momentum").cast("int"), model.alias("model"),
        (F.col("momentum") + model).cast("int").alias("consensus"),
    )


def entry_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY/SELL wherever the consensus reaches 0.75 in size."""
    return sig.entry_signals(consensus_frame(spark, data_dir))


def cooldown_filter(spark: SparkSession, data_dir: str, cooldown_seconds: float = 10.0) -> DataFrame:
    """Entry signals outside the cooldown after a known close of the symbol.

    The latest close at or before each signal is found with an as-of scan;
    the signal is dropped when it falls within ``cooldown_seconds`` of it.
    """
    signals = sig.entry_signals(consensus_frame(spark, data_dir))
    closes = read_table(spark, data_dir, "close_requests").select(
        "symbol", F.col("requested_at").alias("close_at")
    ).filter(F.col("symbol").isNotNull() & F.col("close_at").isNotNull())
    joined = asof_join(signals, closes, ["symbol"], "ts", "close_at", ["close_at"])
    cutoff = F.col("close_at") + F.make_dt_interval(secs=F.lit(cooldown_seconds))
    keep = F.col("close_at").isNull() | (F.col("ts") >= cutoff)
    return joined.filter(keep).select(*signals.columns)


def history_replay_signals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regime, noise gate, expert votes, consensus and action per history bar.

    The replay's message tables (pulses, noise, votes, states and entry
    decisions) are written under ``out_dir`` beside the per-bar signals.
    """
    root = out_dir or work_dir(spark, "history_replay")
    frame_path = os.path.join(root, "bars")
    consensus_frame(spark, data_dir).write.mode("overwrite").parquet(frame_path)
    c = spark.read.parquet(frame_path)
    for name, table in sig.message_tables(c).items():
        table.write.mode("overwrite").parquet(os.path.join(root, name))
    return c.select(
        "symbol", "ts", F.col("regime_id").cast("int"), "confidence", "is_stable",
        F.col("momentum").cast("int"), F.col("guardian").cast("int"), F.col("model").cast("int"),
        "consensus", sig.action_of(F.col("consensus_raw")).alias("action"),
    )


def expert_reputation(spark: SparkSession, data_dir: str, horizon: int = 15) -> DataFrame:
    """How often each expert's votes were right in each regime, as new weights.

    A vote that is not 0 is decided by the sign of the return over the next
    ``horizon`` rows, and its weight is twice the share of hits: guessing gives the
    default of 1.0, as do experts without decided votes. The table is also written
    as a new version of the weight file.
    """
    bars = _signals(spark, data_dir)
    votes = sig.union_votes(sig.momentum_votes(bars), sig.guardian_votes(bars), _model_votes(spark, data_dir))
    stored = os.path.join(work_dir(spark, "reputation_votes"), "votes")
    votes.select("symbol", "ts", "expert_id", "vote").write.parquet(stored)
    votes = spark.read.parquet(stored)
    ahead = forward_return(inputs.history(spark, data_dir), horizon).filter("fwd_return <> 0")
    decided = votes.filter("vote <> 0").join(ahead, ["symbol", "ts"]).join(bars.select("symbol", "ts", "regime_id"), ["symbol", "ts"])
    counts = decided.groupBy(F.col("regime_id").cast("int"), "expert_id").agg(
        F.count("*").alias("decided"), F.count_if(F.signum("vote") == F.signum("fwd_return")).alias("hits")
    )
    regimes = votes.select("expert_id").distinct().withColumn("regime_id", F.explode(F.sequence(F.lit(0), F.lit(len(sig.REGIME_COLUMNS) - 1))))
    table = regimes.join(counts, ["regime_id", "expert_id"], "left").fillna(0, ["decided", "hits"])
    table = table.select("regime_id", "expert_id", "decided", "hits", F.coalesce(F.try_divide(2.0 * F.col("hits"), F.col("decided")), F.lit(1.0)).alias("weight"))
    root = work_dir(spark, "expert_reputation")
    table.write.parquet(os.path.join(root, "table"))
    table = spark.read.parquet(os.path.join(root, "table"))
    newest = read_table(spark, data_dir, "weight_files").agg(F.max("version_id")).first()[0]
    write_weight_version(table, os.path.join(root, "weight_files.parquet"), (newest or 0) + 1)
    return table


def weight_matrix_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid weight-file version as (version, regime, expert, weight)."""
    return inputs.weights(spark, data_dir)


def signal_hit_rate(spark: SparkSession, data_dir: str, horizon: int = 15) -> DataFrame:
    """How often entry signals are followed by a move their way: per symbol
    and action, the signals with a bar ``horizon`` rows ahead, the hits (a
    BUY followed by a higher close, a SELL by a lower one), the hit rate and
    the mean return in the signal's direction."""
    signals = sig.entry_signals(consensus_frame(spark, data_dir))
    ahead = forward_return(inputs.history(spark, data_dir), horizon).filter(F.col("fwd_return").isNotNull())
    j = signals.join(ahead, ["symbol", "ts"])
    signed = F.when(F.col("action") == "BUY", F.col("fwd_return")).otherwise(-F.col("fwd_return"))
    return j.groupBy("symbol", "action").agg(
        F.count(F.lit(1)).alias("signals"),
        F.count(F.when(signed > 0, 1)).alias("hits"),
        F.avg(signed).alias("mean_return"),
    ).withColumn("hit_rate", F.col("hits") / F.col("signals")).select(
        "symbol", "action", "signals", "hits", "hit_rate", "mean_return"
    )
