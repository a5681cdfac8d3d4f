"""Consensus of the live experts, from the message log as it arrives.

Each regime pulse weighs the latest vote of every expert that voted before it. The
weights are those of the file version that was there when the last result before
the pulse came in, since the live system rereads the file after each result.

Spark keeps each symbol's votes as streaming state (see ``vote_state``). Each batch
stores the pulses it touched; of several versions of a pulse the latest one holds, so
late messages correct what was written. States and decisions also go out in the form
of the message log, so that other processes can read them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.scans import SeriesLayout, asof_join
from barwise.operators.signals import ENTRY_THRESHOLD, VETO_FACTOR, action_of
from barwise.sources import messages as msg
from barwise.sources.weights import MAX_WEIGHT_VERSIONS, attach_version, broadcast_if_small
from barwise.streaming.runner import BatchLog, file_stream, latest_rows, run_stateful
from barwise.streaming.vote_state import ALLOWED_LATENESS_SECONDS, VIEW_SCHEMA, VoteState, vote_messages

LOG_SCHEMA = "msg_id long, channel string, symbol string, received_at timestamp, payload string"
COOLDOWN_SECONDS = 10
_PUBLISHED = "channel string, symbol string, payload string"
_SEEN = "first_at long, result_at long, result_id long"
#: Pulses of all symbols are matched with results an hour at a time.
_HOURLY = SeriesLayout(chunk_seconds=3600)


def weigh_pulses(pulses: DataFrame, results: DataFrame, first_at: int | None, weights: DataFrame) -> DataFrame:
    """Consensus and action of pulses that carry their votes.

    ``results`` has the time and id of result messages of all symbols, and
    ``first_at`` is the time of the log's first message (in microseconds), whose
    weights hold before any result. The votes are folded in order: a guardian's 0 shrinks the sum, any
    other vote adds its weight. An entry within ten seconds of a close is left out.
    """
    timed = pulses.withColumn("received_at", F.timestamp_micros("at"))
    reread = results.select(F.timestamp_micros("at").alias("reread_at"), F.col("msg_id").alias("result_id"))
    after_result = asof_join(timed, reread, [], "received_at", "reread_at", ["reread_at"], layout=_HOURLY, shared_order=[("msg_id", "result_id")])
    versioned = attach_version(after_result.withColumn("reread_at", F.coalesce("reread_at", F.timestamp_micros(F.lit(first_at).cast("long")))), weights, "reread_at")
    tables = weights.groupBy("version_id", "regime_id").agg(F.map_from_entries(F.collect_list(F.struct("expert_id", "weight"))).alias("table"))
    joined = versioned.join(broadcast_if_small(tables, MAX_WEIGHT_VERSIONS), ["version_id", "regime_id"], "left")

    def add(total, vote):
        weight = F.coalesce(F.try_element_at(F.col("table"), vote["experts"]), F.lit(1.0))
        shrunk = (vote["experts"] == "guardian") & (vote["votes"] == 0)
        return F.when(shrunk, total * VETO_FACTOR).otherwise(total + vote["votes"] * weight)

    total = F.aggregate(F.arrays_zip("experts", "votes"), F.lit(0.0), add)
    cooling = F.col("at") - F.col("closed_at") < COOLDOWN_SECONDS * 1_000_000
    return joined.withColumn("total", total).select(
        "msg_id",
        "symbol",
        F.timestamp_micros("ts").alias("ts"),
        "regime_id",
        "version_id",
        (F.floor(F.col("total") * 100 + 0.500001) / 100).alias("consensus"),
        F.when(~F.coalesce(cooling, F.lit(False)), action_of(F.col("total"), ENTRY_THRESHOLD)).alias("action"),
    )


class ConsensusStream:
    """Runs the consensus over a growing folder of log files."""

    def __init__(self, spark: SparkSession, root: str, weight_files: DataFrame, lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> None:
        self.spark = spark
        self.root = root
        self.weights = weight_files
        self.lateness = lateness_seconds
        self.views = BatchLog(spark, posixpath.join(root, "pulses"), VIEW_SCHEMA)
        self.published = BatchLog(spark, posixpath.join(root, "published"), _PUBLISHED)
        self.seen = BatchLog(spark, posixpath.join(root, "seen"), _SEEN)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Store the pulses of a batch, then publish their states and decisions.

        Of earlier batches only the first message and the last result are needed.
        """
        self.views.write(batch, batch_id)
        rows = self.views.read_batch(batch_id)
        results = rows.filter("kind = 'result'").select("at", "msg_id")
        if batch_id:
            seen = self.seen.read_batch(batch_id - 1)
            results = results.unionByName(seen.filter("result_at is not null").select(F.col("result_at").alias("at"), F.col("result_id").alias("msg_id")))
            first = rows.select(F.col("at").alias("first_at")).unionByName(seen.select("first_at"))
        else:
            first = rows.select(F.col("at").alias("first_at"))
        first_at = first.agg(F.min("first_at")).first()[0]
        now = weigh_pulses(rows.filter("kind = 'pulse'"), results, first_at, self.weights)
        texts = now.withColumn("ts", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))
        states = msg.encode(texts, "state", ["ts", "regime_id", "consensus"])
        decisions = msg.encode(texts.filter("action is not null"), "decisions", ["ts", "action", "regime_id", "consensus"])
        self.published.write(states.unionByName(decisions), batch_id)
        last = results.agg(F.max(F.struct("at", "msg_id")).alias("r"))
        self.seen.write(last.select(F.lit(first_at).cast("long").alias("first_at"), F.col("r.at").alias("result_at"), F.col("r.msg_id").alias("result_id")), batch_id)

    def run(self, log_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = vote_messages(file_stream(self.spark, log_path, LOG_SCHEMA, max_files_per_trigger))
        views = stream.groupBy("symbol").transformWithStateInPandas(VoteState(self.lateness), VIEW_SCHEMA, "Update", "None")
        run_stateful(views, self.handle, posixpath.join(self.root, "checkpoint"))

    def table(self) -> DataFrame:
        """Every pulse once, with its latest votes and the weights that hold for it."""
        rows = self.views.read()
        pulses = latest_rows(rows.filter("kind = 'pulse'"), "msg_id")
        results = rows.filter("kind = 'result'").select("at", "msg_id").distinct()
        return weigh_pulses(pulses, results, rows.agg(F.min("at")).first()[0], self.weights)

    def late_messages(self) -> DataFrame:
        """Messages that came too late to count."""
        return self.views.read().filter("kind = 'late'").select("symbol", F.timestamp_micros("at").alias("received_at"), "msg_id")
