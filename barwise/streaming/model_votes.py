"""Votes of a saved classifier on every completed bar, as polls arrive."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import models, windows
from barwise.operators.indicators import indicator_matrix
from barwise.operators.signals import class_votes
from barwise.streaming.recent_bars import BarStream
from barwise.streaming.runner import BatchLog, latest_rows

VOTE_COLUMNS = ["symbol", "ts", "expert_id", "p_flat", "p_up", "p_down", "vote", "confidence", "meta"]
VOTE_SCHEMA = "symbol string, ts timestamp, expert_id string, p_flat double, p_up double, p_down double, vote int, confidence double, meta string"
_MESSAGES = "msg_id long, channel string, symbol string, received_at timestamp, payload string"


def bar_votes(bars: DataFrame, model: models.SavedClassifier) -> DataFrame:
    """The model's view of each bar that has a full window of bars.

    The window holds this bar and those before it, with the model's features worked
    out over the bars and standardised, in the form it was trained on.
    """
    features = indicator_matrix(bars, columns=model.features)
    z = windows.zscore_windows(features, model.features, model.length, include_current=True)
    ready = models.flat_features(z.withColumn("z", F.col("z").cast("array<array<float>>")), "z")
    scored = models.predict_probs(model.classifier, ready).withColumn("model_version", F.lit(model.path))
    p_flat, p_up, p_down = (F.col("probs")[k].alias(name) for k, name in enumerate(("p_flat", "p_up", "p_down")))
    return class_votes(scored).select("symbol", "ts", "expert_id", p_flat, p_up, p_down, F.col("vote").cast("int"), "confidence", "meta")


class ModelVoteStream:
    """Keeps a table of model votes up to date with the stream of broker polls.

    Late and corrected polls change the votes of all bars that they reach; of several
    versions of a vote the latest one holds. Votes also go out in the form of the
    message log (received when the bar's last poll was), for the live consensus.
    """

    def __init__(self, spark: SparkSession, root: str, model: models.SavedClassifier, **limits: int) -> None:
        self.model = model
        self.votes = BatchLog(spark, posixpath.join(root, "votes"), VOTE_SCHEMA)
        self.messages = BatchLog(spark, posixpath.join(root, "messages"), _MESSAGES)
        self.bars = BarStream(spark, posixpath.join(root, "polls"), self.handle, **limits)

    def handle(self, bars: DataFrame, batch_id: int) -> None:
        fresh = bars.filter("fresh").select("symbol", "ts", "polled_at")
        self.votes.write(bar_votes(bars, self.model).join(fresh, ["symbol", "ts"], "left_semi"), batch_id)
        sent = self.votes.read_batch(batch_id).join(fresh, ["symbol", "ts"])
        texts = sent.withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
        payload = F.to_json(F.struct("ts", "expert_id", "vote", "confidence", "meta"))
        numbered = texts.select(F.xxhash64("symbol", "ts", "polled_at").alias("msg_id"), F.lit("votes").alias("channel"), "symbol", F.col("polled_at").alias("received_at"), payload.alias("payload"))
        self.messages.write(numbered, batch_id)

    def run(self, polls_path: str, max_files_per_trigger: int | None = None) -> None:
        self.bars.run(polls_path, max_files_per_trigger)

    def table(self) -> DataFrame:
        return latest_rows(self.votes.read(), "symbol", "ts").select(VOTE_COLUMNS)
