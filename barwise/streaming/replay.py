"""The historical dataset replayed as a stream, down to the trade journal.

Rows may come in any order and any number of runs. Spark keeps each symbol's minutes
as state, one entry a day, so a batch reads only the days that it touches. For these
days it works out signals and votes again, and simulates the ledger; every live basket
is closed by the next day's first bar, so a day can be simulated on its own. Results
are stored by batch, and of several versions of a day the latest one holds. That
corrects journal lines already written when late or conflicting rows arrive.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barwise.functions.numeric import nan_to_null
from barwise.operators import ledger
from barwise.operators.signals import action_of, bar_signals, consensus, message_tables
from barwise.sources.history import REGIME_COLUMNS, VALUE_COLUMNS, parse_ts
from barwise.streaming.ingest import HISTORY_SCHEMA
from barwise.streaming.runner import BatchLog, file_stream, run_stateful

_DAY = 86_400_000_000
_VALUES = ["close", "adx", "rsi", "atr_rel", *REGIME_COLUMNS]
_ROWS = "symbol string, kind string, day long, time long, " + ", ".join(f"{name} double" for name in _VALUES)
_SIGNALS = (
    "symbol string, ts timestamp, close double, regime_id int, confidence double, noise_level double, is_stable boolean, "
    "action_potential double, momentum int, momentum_conf double, guardian int, guardian_conf double, model int, model_conf double, "
    "model_ts timestamp, consensus_raw double, consensus double, action string"
)


class HistoryDays(StatefulProcessor):
    """Emits the days that new rows change, complete and without conflicting minutes.

    ``kind`` is day (a day that changed, perhaps to nothing), bar (one of its bars) or
    context (the bar before a changed day). The first bar of a day depends on the one
    before it, so the day after a changed last bar is emitted as well.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "day long", "minutes string")
        self.last = handle.getValueState("last", "bars string")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # last: day -> its last bar [time, values], or None if all its minutes conflict.
        last = json.loads(self.last.get()[0]) if self.last.exists() else {}
        changed: dict[int, dict] = {}
        for frame in rows:
            frame = frame.drop(columns="symbol")
            values = [frame[name].astype(object).where(frame[name].notna(), None).tolist() for name in ("time", "digest", *_VALUES)]
            for time, *row in zip(*values):
                day = time // _DAY
                minutes = changed.get(day)
                if minutes is None:
                    minutes = changed[day] = self._minutes(day) | {"": False}
                known = minutes.get(str(time), row)
                minutes[""] |= str(time) not in minutes or (known is not None and known[0] != row[0])
                minutes[str(time)] = row if known is not None and known[0] == row[0] else None
        out = {}
        for day, minutes in sorted(changed.items()):
            if not minutes.pop(""):
                continue
            self.days.updateValue((day,), (json.dumps(minutes),))
            bars = out[day] = _bars(minutes)
            before = last.get(str(day))
            last[str(day)] = bars[-1] if bars else None
            if last[str(day)] != before:
                following = min((int(d) for d, bar in last.items() if int(d) > day and bar), default=None)
                if following is not None and following not in changed:
                    out[following] = _bars(self._minutes(following))
                elif following is not None:
                    changed[following][""] = True
        if not out:
            return
        self.last.update((json.dumps(last),))
        made = []
        for day, bars in out.items():
            made.append((key[0], "day", day, None, *[None] * len(_VALUES)))
            made += [(key[0], "bar", day, time, *row) for time, row in bars]
            earlier = max((int(d) for d, bar in last.items() if int(d) < day and bar), default=None)
            if earlier is not None and earlier not in out:
                time, row = last[str(earlier)]
                made.append((key[0], "context", earlier, time, *row))
        frame = pd.DataFrame(made, columns=["symbol", "kind", "day", "time", *_VALUES])
        yield frame.astype({"time": "Int64", **{name: "float64" for name in _VALUES}})

    def _minutes(self, day: int) -> dict:
        return json.loads(self.days.getValue((day,))[0]) if self.days.containsKey((day,)) else {}

    def close(self) -> None:
        pass


def _bars(minutes: dict) -> list[list]:
    """Time and values of a day's minutes without conflicts, in order."""
    return [[time, minutes[str(time)][1:]] for time in sorted(int(t) for t, row in minutes.items() if t and row)]


class HistoryReplay:
    """Replays history files through experts, consensus, live ledger and journal."""

    def __init__(self, spark: SparkSession, root: str, model_votes: DataFrame, weights: DataFrame) -> None:
        self.root = root
        self.model_votes, self.weights = model_votes, weights
        self.touched = BatchLog(spark, posixpath.join(root, "touched"), "symbol string, day date")
        self.signals = BatchLog(spark, posixpath.join(root, "signals"), _SIGNALS)
        self.days = BatchLog(spark, posixpath.join(root, "ledger_days"), ledger.DAY_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            days = batch.filter("kind = 'day'").select("symbol", F.date_from_unix_date(F.col("day").cast("int")).alias("day"))
            self.touched.write(days, batch_id)
            bars = batch.filter("kind <> 'day'").withColumn("ts", F.timestamp_micros("time"))
            signals = consensus(bar_signals(bars), self.model_votes, self.weights).withColumn("action", action_of(F.col("consensus_raw")))
            self.signals.write(signals.join(bars.filter("kind = 'bar'").select("symbol", "ts"), ["symbol", "ts"], "left_semi"), batch_id)
            self.days.write(ledger.live_ledger_days(self.signals.read_batch(batch_id)), batch_id)
        finally:
            batch.unpersist()

    def run(self, history_path: str, max_files_per_trigger: int | None = None) -> None:
        raw = file_stream(self.touched.spark, history_path, HISTORY_SCHEMA, max_files_per_trigger)
        typed = raw.select("symbol", F.unix_micros(parse_ts(F.col("ts_text"))).alias("time"), *[nan_to_null(F.col(name)).alias(name) for name in VALUE_COLUMNS])
        rows = typed.filter("time is not null").select("symbol", "time", F.xxhash64(*[F.struct(name) for name in VALUE_COLUMNS]).alias("digest"), *_VALUES)
        states = rows.groupBy("symbol").transformWithStateInPandas(HistoryDays(), _ROWS, "Update", "None")
        run_stateful(states, self.handle, posixpath.join(self.root, "checkpoint"))

    def _newest(self, log: BatchLog, day) -> DataFrame:
        """Rows of each day as its latest batch left them."""
        newest = self.touched.read().groupBy("symbol", "day").agg(F.max("batch").alias("batch"))
        return log.read().withColumn("day", day).join(newest, ["symbol", "day", "batch"], "left_semi").drop("batch")

    def bars(self) -> DataFrame:
        """Signals, votes and consensus of every bar."""
        return self._newest(self.signals, F.to_date("ts")).drop("day")

    def journal(self) -> DataFrame:
        """Journal lines of the whole replay so far. The message tables that belong to
        it are written to a new folder under ``root``."""
        out = posixpath.join(self.root, f"tables-{uuid.uuid4().hex[:12]}")
        result = ledger.assemble_live(self._newest(self.days, F.col("day")), out)
        for name, table in {**message_tables(self.bars()), "status": result.status}.items():
            table.write.parquet(posixpath.join(out, name))
        return ledger.replay_journal(self.bars(), result)
