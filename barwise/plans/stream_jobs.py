"""Streaming jobs over the tables of a data folder, run until drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators.signals import class_votes
from barwise.plans import inputs, model_jobs
from barwise.session import prepare, table_path, work_dir
from barwise.streaming import ingest, live
from barwise.streaming.consensus import ConsensusStream
from barwise.streaming.model_votes import VOTE_SCHEMA, ModelVoteStream
from barwise.streaming.replay import HistoryReplay


def bar_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker polls streamed into the upserted bar table."""
    prepare(spark)
    return ingest.bar_poll_ingest(spark, table_path(data_dir, "bar_polls"), work_dir(spark, "bar_poll_ingest"))


def bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The historical dataset replayed as a stream of bars."""
    prepare(spark)
    return ingest.bar_stream(spark, table_path(data_dir, "history_rows"), work_dir(spark, "bar_stream"))


def first_per_bar_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar once, as first seen in the stream of broker polls."""
    prepare(spark)
    return ingest.first_per_bar_stream(spark, table_path(data_dir, "bar_polls"), work_dir(spark, "first_per_bar"))


def tick_bar_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars built from the tick stream with a 60-minute allowance."""
    prepare(spark)
    return ingest.tick_bar_build(spark, table_path(data_dir, "ticks"), work_dir(spark, "tick_bars"))


def _live_inputs(spark: SparkSession, data_dir: str):
    votes = class_votes(inputs.scores(spark, data_dir))
    return votes, inputs.weights(spark, data_dir)


def live_signal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live signals per completed bar, maintained from the stream of polls."""
    prepare(spark)
    votes, weights = _live_inputs(spark, data_dir)
    return live.live_signal_stream(spark, table_path(data_dir, "bar_polls"), work_dir(spark, "live_signals"),
                                   votes, weights)


def live_ledger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live ledger over the live signals, maintained from the stream."""
    prepare(spark)
    votes, weights = _live_inputs(spark, data_dir)
    res = live.live_ledger_stream(spark, table_path(data_dir, "bar_polls"), work_dir(spark, "live_ledger"),
                                  votes, weights)
    return res.events


def bus_consensus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consensus and action at each regime pulse of the streamed message log."""
    prepare(spark)
    job = ConsensusStream(spark, work_dir(spark, "bus_consensus"), inputs.weights(spark, data_dir))
    job.run(table_path(data_dir, "bus_log"))
    return job.table()


def model_vote_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved classifier's vote on every completed bar of the streamed polls."""
    prepare(spark)
    model = model_jobs.signal_model(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], VOTE_SCHEMA)
    job = ModelVoteStream(spark, work_dir(spark, "model_votes"), model)
    job.run(table_path(data_dir, "bar_polls"))
    return job.table()


def history_replay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journal lines of the historical dataset, replayed as a stream."""
    prepare(spark)
    job = HistoryReplay(spark, work_dir(spark, "history_replay"), *_live_inputs(spark, data_dir))
    job.run(table_path(data_dir, "history_rows"))
    return job.journal()
