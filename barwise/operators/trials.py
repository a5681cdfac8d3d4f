"""Trials of training settings on the windows of a history.

Windows overlap, so a table of them is as many times larger than the history as a
window has rows. Here they are never stored or shuffled: the history is stored once
as short blocks of consecutive rows, and each task cuts windows out of its blocks
whenever it trains or scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.scans import OWN, PART, ROW, SeriesLayout
from barwise.operators.models import N_CLASSES
from barwise.operators.networks import PARTITIONS, class_probabilities, new_network, train_copies
from barwise.operators.windows import PRESETS, ZSCORE_EPS, series_blocks

FEATURES = PRESETS["full"].columns
LAYOUT = SeriesLayout(block_rows=512)
#: Windows that a task holds at once.
HELD = 4096
BATCH_BYTES = 16 << 20


def series_table(history: DataFrame, longest: int, furthest: int) -> DataFrame:
    """One row per block of a symbol's history, its ``rows`` in time order.

    A block also holds the ``longest`` rows before it and the ``furthest`` rows after
    it. ``deal`` says which copy of a network learns from it; neighbours in time go to
    different ones.
    """
    values = sorted({*FEATURES, "close", "atr_rel"})
    blocks = series_blocks(history.select("symbol", "ts", *values), longest, furthest, LAYOUT)
    rows = F.sort_array(F.collect_list(F.struct(ROW, OWN, *values))).alias("rows")
    deal = F.pmod(F.col(PART) + F.xxhash64("symbol"), F.lit(PARTITIONS)).cast("int")
    return blocks.groupBy("symbol", PART).agg(rows).withColumn("deal", deal)


@dataclass
class Samples:
    """The samples of a block: where each stands in ``features``, and its label."""

    features: np.ndarray
    at: np.ndarray
    label: np.ndarray

    def windows(self, chosen: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Flat standardised windows of chosen samples, some at a time, and which they are."""
        for start in range(0, len(chosen), HELD):
            part = chosen[start : start + HELD]
            every = np.lib.stride_tricks.sliding_window_view(self.features, length, axis=0)
            x = every[self.at[part] - length].transpose(0, 2, 1)
            x = x - x[:, :1]
            x = (x - x.mean(axis=1, keepdims=True)) / (x.std(axis=1, keepdims=True) + ZSCORE_EPS)
            yield x.reshape(len(part), -1).astype(np.float32), part


def block_samples(rows: pa.StructArray, length: int, horizon: int, atr_mult: float) -> Samples:
    """A block's own rows with a null-free window before them and a defined label."""

    def column(name: str) -> np.ndarray:
        return rows.field(name).to_numpy(zero_copy_only=False)

    features = np.column_stack([column(c) for c in FEATURES]).astype(float)
    close, threshold = column("close").astype(float), column("atr_rel").astype(float) * atr_mult
    change = np.full(len(close), np.nan)
    with np.errstate(divide="ignore", invalid="ignore"):
        change[:-horizon] = np.where(close[:-horizon] != 0, (close[horizon:] - close[:-horizon]) / close[:-horizon], np.nan)
    gaps = np.concatenate([[0], np.cumsum(np.isnan(features).any(axis=1))])
    whole = np.zeros(len(close), bool)
    whole[length:] = gaps[length:-1] == gaps[: -length - 1]
    at = np.flatnonzero(column(OWN).astype(bool) & whole & ~np.isnan(change) & ~np.isnan(threshold))
    label = np.where(change > threshold, 1, np.where(change < -threshold, 2, 0))[at]
    return Samples(features, at, label)


class Trial:
    """One candidate's samples over a stored :func:`series_table`.

    Each symbol's samples are numbered in time order; the last ``holdout`` of them are for
    validation. ``draws`` training samples are drawn with replacement.
    """

    def __init__(self, blocks: DataFrame, settings: dict, draws: int, holdout: float = 0.1):
        self.blocks, self.draws, self.seed = blocks, draws, int(settings["trial_id"])
        self.length, self.horizon, self.atr_mult = int(settings["window_length"]), int(settings["horizon"]), float(settings["atr_mult"])
        counts = blocks.select("symbol", PART, "rows").mapInArrow(self._count(), f"symbol string, {PART} long, samples long")
        symbol = Window.partitionBy("symbol")
        earlier = symbol.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
        cut = F.floor(F.sum("samples").over(symbol) * F.lit(1.0 - holdout))
        places = counts.select("symbol", PART, "samples", F.coalesce(F.sum("samples").over(earlier), F.lit(0)).alias("before"), cut.alias("cut"))
        cuts = places.groupBy("symbol").agg(F.first("cut").alias("n"))
        shifts = cuts.select("symbol", (F.sum("n").over(Window.orderBy("symbol")) - F.col("n")).alias("shift"), F.sum("n").over(Window.partitionBy()).alias("total"))
        #: Per block: samples before it, the symbol's training samples, those of symbols before, and all.
        self.places = places.join(shifts, "symbol").persist()
        sizes = self.places.agg(F.max("total"), F.sum("samples")).first()
        self.n_train = sizes[0] or 0
        self.n_valid = (sizes[1] or 0) - self.n_train

    def _samples(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Samples]]:
        for batch in batches:
            rest = batch.select([n for n in batch.schema.names if n != "rows"]).to_pylist()
            for i, about in enumerate(rest):
                yield about, block_samples(batch.column("rows")[i].values, self.length, self.horizon, self.atr_mult)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("blocks", "places")}

    def _count(self) -> Callable:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for about, samples in self._samples(batches):
                yield pa.RecordBatch.from_pylist([{**about, "samples": len(samples.at)}])

        return count

    def _drawn(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows of drawn samples with their labels and how often each was drawn."""
        drawn = np.sort(np.random.default_rng(self.seed).integers(0, self.n_train, self.draws))
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def joined() -> pa.RecordBatch:
            x, label, weight = (np.concatenate(parts) for parts in zip(*held))
            return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]), pa.array(label), pa.array(weight)], ["x", "label", "weight"])

        for about, samples in self._samples(batches):
            own = np.arange(min(len(samples.at), max(about["cut"] - about["before"], 0)))
            place = about["shift"] + about["before"] + own
            weight = np.searchsorted(drawn, place, "right") - np.searchsorted(drawn, place)
            for x, part in samples.windows(np.flatnonzero(weight), self.length):
                held.append((x, samples.label[part], weight[part]))
            if sum(len(x) for x, _, _ in held) >= HELD:
                yield joined()
                held.clear()
        if held:
            yield joined()

    def fit(self, hidden_units: int, learning_rate: float, epochs: int) -> list[np.ndarray]:
        """A network trained on the drawn samples."""
        network = new_network(self.length * len(FEATURES), hidden_units, self.seed)
        if not self.n_train:
            return network
        dealt = reduce(DataFrame.union, [self.blocks.where(F.col("deal") == k).coalesce(1) for k in range(PARTITIONS)])
        return train_copies(self._placed(dealt), network, learning_rate, epochs, self.seed, self._drawn)

    def _placed(self, blocks: DataFrame) -> DataFrame:
        return blocks.join(F.broadcast(self.places), ["symbol", PART]).select("before", "cut", "shift", "rows")

    def validate(self, network: list[np.ndarray]) -> tuple[float, float]:
        """Share of the most frequent class and of right predictions among all validation samples."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            right, classes = 0, np.zeros(N_CLASSES, np.int64)
            for about, samples in self._samples(batches):
                for x, part in samples.windows(np.arange(max(about["cut"] - about["before"], 0), len(samples.at)), self.length):
                    right += int((class_probabilities(network, x)[1].argmax(axis=1) == samples.label[part]).sum())
                    classes += np.bincount(samples.label[part], minlength=N_CLASSES)
            yield pa.RecordBatch.from_pydict({"right": [right], **{f"c{i}": [int(n)] for i, n in enumerate(classes)}})

        names = ["right", *[f"c{i}" for i in range(N_CLASSES)]]
        later = self._placed(self.blocks.join(F.broadcast(self.places.where("before + samples > cut").select("symbol", PART)), ["symbol", PART], "left_semi"))
        right, *classes = later.mapInArrow(score, ", ".join(f"{n} long" for n in names)).agg(*[F.sum(n) for n in names]).first()
        return max(classes) / sum(classes), right / sum(classes)

    def close(self) -> None:
        self.places.unpersist()
