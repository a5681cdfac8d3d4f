"""Streaming ingest: broker polls to a bar table, the historical replay,
first-seen bars, and one-minute bars built from the tick feed."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barwise.functions.numeric import nan_to_null
from barwise.sources.bars import invalid_reason, valid_bar_condition
from barwise.sources.history import VALUE_COLUMNS, parse_ts
from barwise.streaming.runner import BatchLog, file_stream, run_available, run_stateful

BAR_POLLS_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("time", LongType()), StructField("open", DoubleType()),
    StructField("high", DoubleType()), StructField("low", DoubleType()), StructField("close", DoubleType()),
    StructField("tick_volume", LongType()), StructField("spread", IntegerType()),
    StructField("real_volume", LongType()), StructField("polled_at", TimestampType()),
])

TICKS_SCHEMA = StructType([
    StructField("symbol", StringType()), StructField("ts", TimestampType()), StructField("bid", DoubleType()),
    StructField("ask", DoubleType()), StructField("last", DoubleType()), StructField("volume", DoubleType()),
    StructField("flags", IntegerType()),
])

HISTORY_SCHEMA = StructType(
    [StructField("symbol", StringType()), StructField("ts_text", StringType())]
    + [StructField(c, DoubleType()) for c in VALUE_COLUMNS]
)

_POLL_ORDER = ["polled_at", "tick_volume", "close", "open", "high", "low", "spread", "real_volume"]
_POLL_STATE = StructType([
    StructField("symbol", StringType()), StructField("time", LongType()),
    StructField("best", StructType([f for n in _POLL_ORDER for f in BAR_POLLS_SCHEMA.fields if f.name == n])),
])
_QUARANTINE = StructType(BAR_POLLS_SCHEMA.fields + [StructField("reason", StringType())])


# --- broker polls to a bar table ----------------------------------------------

def poll_batch_best(batch: DataFrame) -> DataFrame:
    """Per (symbol, time) of one batch of valid polls: the poll that wins
    (latest polled_at, then largest tick_volume, then largest close)."""
    return batch.filter(valid_bar_condition()).groupBy("symbol", "time").agg(
        F.max(F.struct(*[F.col(c) for c in _POLL_ORDER])).alias("best")
    )


def merged_bars(log: DataFrame) -> DataFrame:
    """The bar table: the winning poll per (symbol, ts) over all batches."""
    best = log.groupBy("symbol", "time").agg(F.max("best").alias("b"))
    return best.select(
        "symbol", F.timestamp_seconds("time").alias("ts"),
        F.col("b.open").alias("open"), F.col("b.high").alias("high"), F.col("b.low").alias("low"),
        F.col("b.close").alias("close"), F.col("b.tick_volume").alias("tick_volume"),
        F.col("b.spread").alias("spread"), F.col("b.real_volume").alias("real_volume"),
    )


class PollIngest:
    """Upserts broker polls into a bar table keyed by (symbol, ts).

    Each micro-batch stores its winning polls; invalid polls go to a
    quarantine with a reason. The table is the winning poll per key over all
    batches, so a late poll replaces an earlier one whatever the arrival
    order, repeats change nothing, and batch cuts and restarts do not matter.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = BatchLog(spark, os.path.join(root, "bars_log"), _POLL_STATE)
        self.quarantine = BatchLog(spark, os.path.join(root, "quarantine"), _QUARANTINE)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(poll_batch_best(batch), batch_id)
        bad = batch.filter(~valid_bar_condition()).withColumn("reason", invalid_reason())
        self.quarantine.write(bad, batch_id)

    def run(self, polls_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, polls_path, BAR_POLLS_SCHEMA, max_files_per_trigger)
        run_available(stream, self.handle, os.path.join(self.root, "checkpoint"))

    def table(self) -> DataFrame:
        return merged_bars(self.log.read())


def bar_poll_ingest(spark: SparkSession, polls_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams broker polls into the bar table under ``root`` and returns it."""
    job = PollIngest(spark, root)
    job.run(polls_path, max_files_per_trigger)
    return job.table()


# --- historical replay ------------------------------------------------------------

_HIST_ROW = StructType([StructField(c, DoubleType()) for c in VALUE_COLUMNS])
_HIST_STATE = StructType([
    StructField("symbol", StringType()), StructField("ts", TimestampType()),
    StructField("lo", _HIST_ROW), StructField("hi", _HIST_ROW),
])
STREAM_BAR_COLUMNS = ["symbol", "ts", "close", "adx", "rsi", "atr_rel"]


def history_batch_state(batch: DataFrame) -> DataFrame:
    typed = batch.select(
        "symbol", parse_ts(F.col("ts_text")).alias("ts"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in VALUE_COLUMNS],
    ).filter(F.col("ts").isNotNull())
    row = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return typed.groupBy("symbol", "ts").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))


def bar_stream(spark: SparkSession, history_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replays the historical rows as a stream with no pacing.

    Each batch stores, per (symbol, ts), the smallest and largest row seen;
    the replayed bars are the minutes whose smallest and largest rows agree
    over all batches (exact repeats once, conflicting minutes dropped), so
    the result does not depend on the batch cuts.
    """
    log = BatchLog(spark, os.path.join(root, "history_log"), _HIST_STATE)
    stream = file_stream(spark, history_path, HISTORY_SCHEMA, max_files_per_trigger)
    run_available(stream, lambda df, bid: log.write(history_batch_state(df), bid), os.path.join(root, "checkpoint"))
    merged = log.read().groupBy("symbol", "ts").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    return merged.filter(F.col("lo").eqNullSafe(F.col("hi"))).select(
        "symbol", "ts", *[F.col(f"lo.{c}").alias(c) for c in STREAM_BAR_COLUMNS[2:]]
    )


# --- first-seen bars ---------------------------------------------------------------

_FIRST = "symbol string, time long, seen_at timestamp, tick_volume long, close double, open double, high double, low double"
#: Bars seen within so many days of the newest one are remembered; older ones count as seen.
SEEN_DAYS = 30


class FirstSeen(StatefulProcessor):
    """Passes the first poll of each bar of a symbol, once.

    The state has a bit per minute and the times of bars that start within a minute.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "days string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        days = json.loads(self.seen.get()[0]) if self.seen.exists() else {}
        oldest = max(map(int, days)) - SEEN_DAYS if days else None
        first = pd.concat(list(rows)).sort_values(["seen_at", "tick_volume", "close", "open", "high", "low"]).drop_duplicates("time")
        new = []
        for day, times in first.groupby(first["time"] // 86_400)["time"]:
            if oldest is not None and day < oldest:
                continue
            minutes, between = days.get(str(day), ("0", []))
            minutes = int(minutes, 16)
            for time in map(int, times):
                minute = time % 86_400 // 60
                if minutes >> minute & 1 if time % 60 == 0 else time in between:
                    continue
                new.append(time)
                if time % 60:
                    between.append(time)
                else:
                    minutes |= 1 << minute
            days[str(day)] = (hex(minutes), between)
        if new:
            newest = max(map(int, days))
            self.seen.update((json.dumps({day: seen for day, seen in days.items() if int(day) >= newest - SEEN_DAYS}),))
            yield first.loc[first["time"].isin(new), [name.split(" ")[0] for name in _FIRST.split(", ")]]

    def close(self) -> None:
        pass


def first_per_bar_stream(spark: SparkSession, polls_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Emits each bar once, the first time it is seen.

    Of the polls in a batch the earliest counts (ties: smallest tick_volume, then
    smallest close). Spark's state knows which bars were emitted before.
    """
    emitted = BatchLog(spark, os.path.join(root, "emitted"), _FIRST)
    polls = file_stream(spark, polls_path, BAR_POLLS_SCHEMA, max_files_per_trigger).withColumnRenamed("polled_at", "seen_at")
    first = polls.groupBy("symbol").transformWithStateInPandas(FirstSeen(), _FIRST, "Update", "None")
    run_stateful(first, emitted.write, os.path.join(root, "checkpoint"))
    return emitted.read().select(
        "symbol", F.timestamp_seconds("time").alias("ts"), "seen_at", "open", "high", "low", "close", "tick_volume"
    )


# --- one-minute bars from ticks --------------------------------------------------------

LATENESS_MINUTES = 60

_BATCH_META = StructType([StructField("max_ts", TimestampType()), StructField("late", LongType()),
                          StructField("watermark", TimestampType())])
_STAGED = StructType([StructField(f.name, f.dataType) for f in TICKS_SCHEMA.fields] + [StructField("day", DateType())])
_BAR = StructType([
    StructField("symbol", StringType()), StructField("ts", TimestampType()), StructField("open", DoubleType()),
    StructField("high", DoubleType()), StructField("low", DoubleType()), StructField("close", DoubleType()),
    StructField("tick_volume", LongType()), StructField("volume", DoubleType()), StructField("date", DateType()),
])


def minute_bars(ticks: DataFrame) -> DataFrame:
    """One-minute bid bars of distinct ticks (see ohlc bars)."""
    from barwise.sources.bars import ohlc_from_ticks

    bars = ohlc_from_ticks(ticks.select(*[f.name for f in TICKS_SCHEMA.fields]), 1)
    return bars.select("symbol", "ts", "open", "high", "low", "close", "tick_volume", "volume",
                       F.to_date("ts").alias("date"))


class TickBars:
    """Builds one-minute bars from a tick stream; every tick counts.

    The watermark is the largest tick time so far minus the allowance. A bar
    is written once the watermark has passed its end. A tick that comes later
    is counted as late, and its bar is written again from all its ticks; of
    several versions the one of the latest batch holds. Bars that the
    watermark hasn't reached are kept in a table of their own, which each
    drained run replaces, so stopping and starting again neither loses nor
    repeats a bar. A batch reads only the days between the old watermark and
    the new one, and the days of its late ticks.
    """

    def __init__(self, spark: SparkSession, root: str, lateness_minutes: int = LATENESS_MINUTES):
        self.spark = spark
        self.root = root
        self.lateness = lateness_minutes
        self.meta = BatchLog(spark, os.path.join(root, "meta"), _BATCH_META)
        self.staged = BatchLog(spark, os.path.join(root, "staged"), _STAGED)
        self.bars = BatchLog(spark, os.path.join(root, "bars"), _BAR)
        self.unfinished = BatchLog(spark, os.path.join(root, "unfinished"), _BAR)

    def _watermark_before(self, batch_id: int):
        prev = self.meta.read(before=batch_id).agg(F.max("max_ts")).first()[0]
        return None if prev is None else prev - _minutes(self.lateness)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        old = self._watermark_before(batch_id)
        late = F.lit(False) if old is None else _minute_end() <= F.lit(old)
        stats = batch.agg(F.max("ts").alias("max_ts"), F.count_if(late).alias("late"), F.min(F.when(late, F.col("ts"))).alias("first_late")).first()
        self.staged.write(batch.withColumn("day", F.to_date("ts")), batch_id, partition_by=["day"])
        reached = [t for t in (None if old is None else old + _minutes(self.lateness), stats["max_ts"]) if t is not None]
        new = max(reached) - _minutes(self.lateness) if reached else None
        finished = self._ticks(batch_id, old, new)
        if stats["late"]:
            minutes = batch.filter(late).select("symbol", F.date_trunc("minute", "ts").alias("_minute")).distinct()
            again = self._ticks(batch_id, stats["first_late"] - _minutes(1), old)
            again = again.withColumn("_minute", F.date_trunc("minute", "ts")).join(minutes, ["symbol", "_minute"], "left_semi").drop("_minute")
            finished = finished.unionByName(again)
        self.bars.write(minute_bars(finished), batch_id, partition_by=["date"])
        self.meta.write(self.spark.createDataFrame([(stats["max_ts"], int(stats["late"]), new)], _BATCH_META), batch_id)

    def _ticks(self, batch_id: int, after, until) -> DataFrame:
        """Ticks up to a batch whose minute ends after one time and not after another."""
        ticks = self.staged.read(before=batch_id + 1)
        if after is not None:
            ticks = ticks.filter((F.col("day") >= F.lit((after - _minutes(1)).date())) & (_minute_end() > F.lit(after)))
        if until is not None:
            ticks = ticks.filter((F.col("day") <= F.lit(until.date())) & (_minute_end() <= F.lit(until)))
        return ticks.select(*[f.name for f in TICKS_SCHEMA.fields])

    def run(self, ticks_path: str, max_files_per_trigger: int | None = None) -> None:
        stream = file_stream(self.spark, ticks_path, TICKS_SCHEMA, max_files_per_trigger)
        run_available(stream, self.handle, os.path.join(self.root, "checkpoint"))

    def drain(self) -> None:
        """Write the bars that the watermark hasn't reached, once the input is exhausted."""
        ids = self.meta.batch_ids()
        if ids:
            watermark = self._watermark_before(ids[-1] + 1)
            if watermark is not None:
                self.unfinished.write(minute_bars(self._ticks(ids[-1], watermark, None)), ids[-1], partition_by=["date"])

    def table(self) -> DataFrame:
        """Every bar once: its latest version, and after ``drain`` the unfinished ones."""
        names = [f.name for f in _BAR.fields if f.name not in ("symbol", "ts")]
        latest = self.bars.read().groupBy("symbol", "ts").agg(F.max_by(F.struct(*names), "batch").alias("bar")).select("symbol", "ts", "bar.*")
        last = max(self.meta.batch_ids(), default=-1)
        return latest.unionByName(self.unfinished.read().filter(F.col("batch") == F.lit(last)).select("symbol", "ts", *names))

    def late_counts(self) -> DataFrame:
        """Per batch: ticks that came after their bar was written, and the watermark."""
        return self.meta.read().select("batch", "late", "watermark")


def _minute_end():
    return F.date_trunc("minute", "ts") + F.expr("interval 1 minute")


def _minutes(n: int):
    import datetime as dt

    return dt.timedelta(minutes=n)


def tick_bar_build(spark: SparkSession, ticks_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams ticks into a date-partitioned one-minute bar table and returns it."""
    job = TickBars(spark, root)
    job.run(ticks_path, max_files_per_trigger)
    job.drain()
    return job.table().select("symbol", "ts", "open", "high", "low", "close", "tick_volume", "volume")
