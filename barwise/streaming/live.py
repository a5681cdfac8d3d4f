"""Streaming live signals and live ledger over polled broker bars.

Spark keeps the recent bars of each symbol as state (see ``recent_bars``). A batch
recomputes the signals of the days that it changes and simulates these days' ledgers
again. Signals and ledger days are stored per batch and the latest version of each bar
or day wins on read, so late or corrected polls are applied by upsert and the final
tables equal the batch computation over the completed bars, whatever the micro-batch
cuts or restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.operators import ledger as led
from barwise.operators.signals import live_signals
from barwise.streaming.recent_bars import BarStream
from barwise.streaming.runner import BatchLog, latest_rows

SIGNAL_COLUMNS = ["symbol", "ts", "rsi", "adx", "atr_rel", "is_stable", "momentum", "guardian", "model",
                  "consensus", "action"]
_SIGNALS = (
    "symbol string, ts timestamp, close double, rsi double, adx double, atr_rel double, is_stable boolean, momentum int, "
    "guardian int, model int, consensus_raw double, consensus double, action string, regime_id int"
)


class LiveStream:
    """Live signals and ledger maintained from a stream of broker polls."""

    def __init__(self, spark: SparkSession, root: str, model_votes: DataFrame, weights: DataFrame, **limits: int):
        self.spark = spark
        self.root = root
        self.model_votes = model_votes
        self.weights = weights
        self.bars = BarStream(spark, os.path.join(root, "polls"), self.handle, whole_days=True, **limits)
        self.signals = BatchLog(spark, os.path.join(root, "signals"), _SIGNALS)
        self.days = BatchLog(spark, os.path.join(root, "ledger_days"), led.DAY_SCHEMA)

    def handle(self, bars: DataFrame, batch_id: int) -> None:
        fresh = bars.filter("fresh").select("symbol", "ts")
        signals = live_signals(bars, self.model_votes, self.weights)
        self.signals.write(signals.join(fresh, ["symbol", "ts"], "left_semi"), batch_id)
        self.days.write(led.live_ledger_days(self.signals.read_batch(batch_id)), batch_id)

    def run(self, polls_path: str, max_files_per_trigger: int | None = None) -> None:
        self.bars.run(polls_path, max_files_per_trigger)

    def signal_table(self) -> DataFrame:
        return latest_rows(self.signals.read(), "symbol", "ts")

    def ledger(self) -> led.LedgerResult:
        log = self.days.read()
        newest = log.groupBy("symbol", "day").agg(F.max("batch").alias("batch"))
        days = log.join(newest, ["symbol", "day", "batch"]).drop("batch")
        return led.assemble_live(days, os.path.join(self.root, "ledger"))


def live_signal_stream(spark: SparkSession, polls_path: str, root: str, model_votes: DataFrame,
                       weights: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    job = LiveStream(spark, root, model_votes, weights)
    job.run(polls_path, max_files_per_trigger)
    return job.signal_table().select(*SIGNAL_COLUMNS)


def live_ledger_stream(spark: SparkSession, polls_path: str, root: str, model_votes: DataFrame,
                       weights: DataFrame, max_files_per_trigger: int | None = None) -> led.LedgerResult:
    job = LiveStream(spark, root, model_votes, weights)
    job.run(polls_path, max_files_per_trigger)
    return job.ledger()
