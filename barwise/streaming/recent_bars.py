"""The latest bars of each symbol, kept while the broker's polls stream by.

Spark keeps a bounded number of bars per symbol as streaming state. A batch gets, for
each symbol that it touches, the bars from its first change on and enough earlier ones
to warm indicators up. What a batch costs therefore doesn't depend on how long the
stream has been running.

Every changed bar is also stored. A poll that is older than the bars in the state is
rare; the symbol's stored bars are read for it, so that it counts like any other.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barwise.functions.ewm import warmup_rows
from barwise.sources.bars import valid_bar_condition
from barwise.streaming.ingest import BAR_POLLS_SCHEMA
from barwise.streaming.runner import BatchLog, file_stream, run_stateful

#: Earlier bars that two chained 400-row means and a window of 45 bars need.
CONTEXT_BARS = warmup_rows(400, [320, 14], passes=2, lags=2) + 45
#: How many bars a poll may come late without reading stored bars.
LATE_BARS = 1440
_DAY = 86_400

#: A later poll wins; of equal ones that with more ticks, then the higher close.
_VALUES = ["polled_at", "tick_volume", "close", "open", "high", "low", "spread", "real_volume"]
_ROW = "time long, polled_at long, tick_volume long, close double, open double, high double, low double, spread int, real_volume long"
_ROWS = f"symbol string, kind string, {_ROW}"


class RecentBars(StatefulProcessor):
    """Emits changed bars with those around them.

    ``kind`` is changed, later (after the first changed bar), context (before it) or
    late (changed, but without enough kept bars before it). With ``whole_days``, later
    bars start with the first one of the day.
    """

    def __init__(self, context: int = CONTEXT_BARS, late: int = LATE_BARS, whole_days: bool = False) -> None:
        self.context, self.keep, self.whole_days = context, context + late + _DAY // 60 * whole_days, whole_days

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("bars", "bars string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        dropped, kept = json.loads(self.state.get()[0]) if self.state.exists() else (None, [])
        bars = {time: values for time, *values in kept}
        changed, late = set(), []
        for frame in rows:
            columns = [frame[name].astype(object).where(frame[name].notna(), None).tolist() for name in ("time", *_VALUES)]
            for time, *values in zip(*columns):
                if dropped is not None and time <= dropped:
                    late.append((key[0], "late", time, *values))
                elif time not in bars or _rank(values) > _rank(bars[time]):
                    bars[time] = [v if isinstance(v, float) or v is None else int(v) for v in values]
                    changed.add(int(time))
        out = late
        if changed:
            times = sorted(int(time) for time in bars)
            since = min(changed) // _DAY * _DAY if self.whole_days else min(changed)
            first = bisect_left(times, since)
            if dropped is not None and first < self.context:
                out += [(key[0], "late", time, *bars[time]) for time in changed]
            else:
                for place in range(max(0, first - self.context), len(times)):
                    time = times[place]
                    kind = "changed" if time in changed else "later" if place >= first else "context"
                    out.append((key[0], kind, time, *bars[time]))
            if len(times) > self.keep:
                dropped = times[-self.keep - 1]
            self.state.update((json.dumps([dropped, [[time, *bars[time]] for time in times[-self.keep :]]]),))
        if out:
            frame = pd.DataFrame(out, columns=["symbol", "kind", "time", *_VALUES])
            yield frame.astype({"time": "int64", "polled_at": "int64", "tick_volume": "Int64", "spread": "Int32", "real_volume": "Int64"})

    def close(self) -> None:
        pass


def _rank(values: list) -> list:
    return [float("-inf") if v is None else v for v in values]


def _bars(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ts", F.timestamp_seconds("time")).withColumn("polled_at", F.timestamp_micros("polled_at"))


class BarStream:
    """Feeds ``handler`` with the bars that each batch of polls changes.

    It gets (symbol, ts, high, low, close, tick_volume and the rest of a bar, fresh)
    and the batch's number; values of bars marked ``fresh`` have to be worked out
    anew, the others only lead up to them.
    """

    def __init__(self, spark: SparkSession, root: str, handler: Callable[[DataFrame, int], None], context: int = CONTEXT_BARS, late: int = LATE_BARS, whole_days: bool = False) -> None:
        self.spark = spark
        self.root = root
        self.handler = handler
        self.processor = RecentBars(context, late, whole_days)
        self.changes = BatchLog(spark, posixpath.join(root, "bars"), _ROWS)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self.changes.write(batch.filter(F.col("kind").isin("changed", "late")), batch_id)
            bars = batch.filter("kind <> 'late'").withColumn("fresh", F.col("kind") != "context")
            late = batch.filter("kind = 'late'").groupBy("symbol").agg(F.min("time").alias("since"))
            if late.limit(1).count():
                since = F.expr(f"since - pmod(since, {_DAY})") if self.processor.whole_days else F.col("since")
                stored = self.table_rows(batch_id).join(late, "symbol").withColumn("fresh", F.col("time") >= since)
                bars = bars.join(late, "symbol", "left_anti").drop("kind").unionByName(stored.drop("since"))
            self.handler(_bars(bars), batch_id)
        finally:
            batch.unpersist()

    def run(self, polls_path: str, max_files_per_trigger: int | None = None) -> None:
        polls = file_stream(self.spark, polls_path, BAR_POLLS_SCHEMA, max_files_per_trigger).filter(valid_bar_condition())
        polls = polls.withColumn("polled_at", F.unix_micros("polled_at"))
        rows = polls.groupBy("symbol").transformWithStateInPandas(self.processor, _ROWS, "Update", "None")
        run_stateful(rows, self.handle, posixpath.join(self.root, "checkpoint"))

    def table_rows(self, batch_id: int | None = None) -> DataFrame:
        """Every bar once, by its best poll in the batches up to ``batch_id``."""
        log = self.changes.read(before=None if batch_id is None else batch_id + 1)
        best = log.groupBy("symbol", "time").agg(F.max(F.struct(*_VALUES)).alias("best"))
        return best.select("symbol", "time", "best.*")
