"""Find benchmark passages in documents by latent semantic retrieval.

Passages are TF-IDF vectors over hashed words, weighted by how many documents
of the whole corpus hold each word. A randomised SVD of the passages of all
documents gives a latent space with few axes, in which words that keep the same
company lie close together. Every window of every document is compared with the
benchmark's passages there, which finds reworded copies, and by plain TF-IDF,
which finds verbatim ones. A candidate counts as a leak when the item's words
occur there in order, or most of them do and the item's answer as well.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.array_sums import array_parts, summed
from barwise.llm.words import Words, fold_latin, split_words, text_runs

SLOTS = 1 << 18
STEP = 16
WINDOW = 2 * STEP
#: Longer benchmark items are searched for in passages of at most so many words.
PASSAGE = 64
#: Benchmark passages that a window is compared with at once.
GROUP_PASSAGES = 200
#: Word columns of the SVD, its random directions and the axes that are kept.
COLUMNS, DIRECTIONS, AXES = 1 << 15, 32, 24
#: Cosines that make a candidate: of TF-IDF vectors and in the latent space.
MIN_COSINE, MIN_LATENT = 0.2, 0.6
#: Share of an item's words that must occur in order: alone, or with the answer.
VERBATIM, PARAPHRASE = 0.75, 0.5
#: Without a column ``answer``, the last words of an item count as its answer.
ANSWER_WORDS = 5
_SLOT = np.uint64(SLOTS - 1)
_BLOCKS = 1024


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _SLOT).astype(np.int64)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each slot occurs; the last number counts the texts."""
    counts = np.zeros(SLOTS + 1, np.int32)
    for batch in batches:
        counts[SLOTS] += batch.num_rows
        for run in text_runs(batch.column("text")):
            words = split_words(fold_latin(run))
            pairs = np.sort(words.text * SLOTS + _slots(words.hash))
            pairs = pairs[np.flatnonzero(np.diff(pairs, prepend=-1))]
            np.add.at(counts, pairs % SLOTS, np.int32(1))
    yield array_parts(counts)


def inverse_document_frequency(docs: DataFrame) -> np.ndarray:
    """Weight of every word slot, from all documents."""
    counts = summed(docs.select("text").mapInArrow(_document_counts, "part int, bits binary"), (SLOTS + 1,), "int32", "int64")
    return np.log((counts[SLOTS] + 1) / (counts[:SLOTS] + 1)) + 0.01


def _blocks(first: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts, given by their first words, into blocks: the text and first word of each."""
    size = np.diff(first)
    blocks = -(-size // step)
    text = np.repeat(np.arange(len(size)), blocks)
    return text, first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * step


def _project_passages(idf: np.ndarray, directions: np.ndarray):
    """Sum over passages of x (x . directions), for TF-IDF vectors x of length one."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(directions.shape, np.float32)
        for batch in batches:
            for run in text_runs(batch.column("text")):
                words = split_words(fold_latin(run))
                start = np.append(_blocks(words.first, WINDOW)[1], len(words.hash))
                slot = np.append(_slots(words.hash), np.zeros(WINDOW, np.int64))
                for a in range(0, len(start) - 1, _BLOCKS):
                    ends = start[a : a + _BLOCKS + 1]
                    place = ends[:-1, None] + np.arange(WINDOW)  # a short passage is filled up with weights of zero
                    weight = np.where(place < ends[1:, None], idf[slot[place]], 0).astype(np.float32)
                    column = (slot[place] % COLUMNS).astype(np.uint16)
                    sums = np.matmul(weight[:, None], directions.take(column, 0))[:, 0] / (weight**2).sum(axis=1, keepdims=True)
                    order = np.argsort(column, axis=None, kind="stable")
                    ordered = column.ravel()[order]
                    changes = np.flatnonzero(np.diff(ordered.astype(np.int32), prepend=-1))
                    total[ordered[changes]] += np.add.reduceat(sums.take(order // WINDOW, 0) * weight.ravel()[order, None], changes)
        yield array_parts(total)

    return project


def latent_axes(docs: DataFrame, idf: np.ndarray) -> np.ndarray:
    """Axes (word column x axis) of the latent space of all documents' passages.

    With A the passages' TF-IDF matrix, tasks sum up A'A times random directions,
    from which the driver gets the strongest right singular vectors. There are
    fewer axes if the passages don't span more.
    """
    directions = np.random.default_rng(5).standard_normal((COLUMNS, DIRECTIONS)).astype(np.float32)
    product = summed(docs.select("text").mapInArrow(_project_passages(idf, directions), "part int, bits binary"), directions.shape, "float32", "float64")
    size, turn = np.linalg.eigh(directions.T.astype(np.float64) @ product)
    known = size > 1e-5 * max(size[-1], 1e-9)
    factor = product @ turn[:, known] / np.sqrt(size[known])
    power, turn = np.linalg.eigh(factor.T @ factor)
    strongest = np.flatnonzero(power > 1e-5 * power.max(initial=0))[-AXES:]
    return (factor @ turn[:, strongest] / np.sqrt(power[strongest])).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class PassageGroup:
    """Consecutive benchmark passages as vectors of length one."""

    item: np.ndarray
    latent: np.ndarray  # passage x axis
    row: np.ndarray  # row of ``weights`` for each benchmark word, then for no such word; -1: not in this group
    weights: np.ndarray  # word x passage


@dataclass
class BenchmarkIndex:
    """Benchmark passages to search for, with the items' words for the final check."""

    item_id: np.ndarray
    words: list[np.ndarray]
    answers: list[np.ndarray]
    groups: list[PassageGroup]
    idf: np.ndarray
    axes: np.ndarray
    column: np.ndarray  # number of each word slot among the benchmark's; -1: in no item
    anchor: np.ndarray  # slot of the rarest word of each item's answer

    def may_share(self, item: int, region: np.ndarray, share: float) -> bool:
        """Whether enough of an item's words occur in a region at all, in any order."""
        here = np.zeros(len(self.groups[0].row), bool)
        here[self.column[_slots(region)]] = True
        own = self.column[_slots(self.words[item])]
        return np.count_nonzero(here[own]) >= share * len(own)


def _passage_group(item: np.ndarray, slots: list[np.ndarray], idf: np.ndarray, axes: np.ndarray, column: np.ndarray, n_columns: int) -> PassageGroup:
    used = np.unique(np.concatenate(slots))
    row = np.full(n_columns + 1, -1, np.int32)
    row[column[used]] = np.arange(len(used))
    weights = _unit(np.stack([np.bincount(row[column[s]], idf[s], len(used)) for s in slots]))
    latent = np.stack([idf[s] @ axes[s % COLUMNS] for s in slots])
    return PassageGroup(item, _unit(latent).astype(np.float32), row, np.ascontiguousarray(weights.T, np.float32))


def build_index(benchmark: DataFrame, docs: DataFrame) -> BenchmarkIndex | None:
    """Index of a benchmark table (item_id, text and, if there is one, answer).

    Every task gets the index, which grows with the number of items. Items
    without words are left out; None if no item is left.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("item_id is not null").distinct().toPandas()
    hashes, answers = [], []
    for name, out in (("text", hashes), ("answer", answers)):
        for run in text_runs(pa.array(items[name].tolist(), pa.string())):
            words = split_words(fold_latin(run))
            out += [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    keep = [i for i, words in enumerate(hashes) if len(words)]
    if not keep:
        return None
    words = [hashes[i] for i in keep]
    idf = inverse_document_frequency(docs)
    axes = latent_axes(docs, idf)
    used = np.unique(_slots(np.concatenate(words)))
    column = np.full(SLOTS, -1)
    column[used] = np.arange(len(used))
    passages = [(i, part) for i, w in enumerate(words) for part in np.array_split(_slots(w), -(-len(w) // PASSAGE))]
    groups = []
    for a in range(0, len(passages), GROUP_PASSAGES):
        owner, slots = zip(*passages[a : a + GROUP_PASSAGES])
        groups.append(_passage_group(np.array(owner), list(slots), idf, axes, column, len(used)))
    final = [answers[i] if len(answers[i]) else hashes[i][-ANSWER_WORDS:] for i in keep]
    anchor = np.array([_slots(w)[np.argmax(idf[_slots(w)])] for w in final])
    return BenchmarkIndex(items["item_id"].to_numpy()[keep], words, final, groups, idf, axes, column, anchor)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence of two hash sequences.

    One bit per item word; each text word updates all of them at once.
    """
    places: dict[int, int] = {}
    for i, h in enumerate(item.tolist()):
        places[h] = places.get(h, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for h in text.tolist():
        match = row & places.get(h, 0)
        if match:
            row = (row + match | row - match) & full
    return len(item) - row.bit_count()


def _window_sums(table: np.ndarray, row: np.ndarray, weight: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Weighted sums of the table's rows for each block (block x word) and, if joined, the block after it."""
    sums = np.matmul(weight[:, None], table.take(row, 0))[:, 0]
    sums[:-1][joined] += sums[1:][joined]
    return sums


class _Anchors:
    """Blocks of a run's texts around the rarest words of the items' answers."""

    def __init__(self, index: BenchmarkIndex, words: Words, slot: np.ndarray, start: np.ndarray):
        wanted = np.zeros(SLOTS, bool)
        wanted[index.anchor] = True
        at = np.flatnonzero(wanted[slot])
        at = at[np.argsort(slot[at], kind="stable")]
        first, last = np.searchsorted(slot[at], index.anchor), np.searchsorted(slot[at], index.anchor, "right")
        count = last - first
        self.item = np.repeat(np.arange(len(count)), count)
        place = at[np.arange(len(self.item)) + np.repeat(first - np.cumsum(count) + count, count)]
        size, text = np.array([len(w) for w in index.words])[self.item], words.text[place]
        self.begin = np.searchsorted(start, np.maximum(words.first[text], place - WINDOW - size + 1))
        self.end = np.searchsorted(start, np.minimum(words.first[text + 1] - 1, place + size), "right")

    def near(self, items: np.ndarray, a: int, blocks: int) -> np.ndarray:
        """For blocks from ``a`` on and ascending items: whether the item's answer may be near."""
        own = slice(*np.searchsorted(self.item, [items[0], items[-1] + 1]))
        here = np.flatnonzero((self.begin[own] < a + blocks) & (self.end[own] > a)) + own.start
        change = np.zeros((blocks + 1, items[-1] - items[0] + 1), np.int32)
        np.add.at(change, (np.maximum(self.begin[here] - a, 0), self.item[here] - items[0]), 1)
        np.add.at(change, (np.minimum(self.end[here] - a, blocks), self.item[here] - items[0]), -1)
        return (np.cumsum(change[:-1], axis=0) > 0)[:, items - items[0]]


def _candidates(index: BenchmarkIndex, words: Words) -> Iterator[tuple[int, int, int, float]]:
    """Windows of a run's texts that resemble an item: text, first word, item and cosine.

    Texts are cut into blocks of ``STEP`` words; a window is a block and the
    next one of the same text. A window that is close in the latent space alone
    can only hold a reworded copy, so the item's answer must be near as well.
    """
    text, start = _blocks(words.first, STEP)
    slot = np.append(_slots(words.hash), np.zeros(STEP, np.int64))
    anchors = _Anchors(index, words, slot[:-STEP], start)
    end = np.minimum(start + STEP, words.first[text + 1])
    for a in range(0, len(start), _BLOCKS):
        b = min(a + _BLOCKS + 1, len(start))  # one more, for the last window
        place = start[a:b, None] + np.arange(STEP)  # a short block is filled up with weights of zero
        part = slot[place]
        weight = np.where(place < end[a:b, None], index.idf[part], 0).astype(np.float32)
        joined = text[a : b - 1] == text[a + 1 : b]
        length = (weight**2).sum(axis=1)
        length[:-1][joined] += length[1:][joined]
        own = min(_BLOCKS, b - a)
        latent = _unit(_window_sums(index.axes, part % COLUMNS, weight, joined)[:own])
        for group in index.groups:
            row = group.row[index.column[part]]
            plain = _window_sums(group.weights, np.maximum(row, 0), np.where(row >= 0, weight, 0), joined)[:own]
            plain /= np.sqrt(length[:own, None])
            close = latent @ group.latent.T
            close[~anchors.near(group.item, a, own)] = -1
            for n, passage in zip(*np.nonzero((plain >= MIN_COSINE) | (close >= MIN_LATENT))):
                yield int(text[a + n]), int(start[a + n]), int(group.item[passage]), float(max(plain[n, passage], close[n, passage]))


def _search(index: BenchmarkIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids, found = batch.column("doc_id").to_pylist(), []
            for run in text_runs(batch.column("text")):
                words = split_words(fold_latin(run))
                best: dict[tuple[int, int], tuple] = {}
                for text, start, item, cosine in _candidates(index, words):
                    own, key = index.words[item], (text, item)
                    first, last = words.first[text], words.first[text + 1]
                    region = words.hash[max(first, start - len(own)) : min(last, start + WINDOW + len(own))]
                    if not index.may_share(item, region, PARAPHRASE):
                        continue
                    share = common_subsequence(own, region) / len(own)
                    if share < PARAPHRASE or (key in best and best[key][1] >= share):
                        continue
                    answered = common_subsequence(index.answers[item], region) == len(index.answers[item])
                    if share >= VERBATIM or answered:
                        best[key] = (cosine, share, answered, int(start - first))
                found += [(doc_ids[run.first + text], int(index.item_id[item]), *values) for (text, item), values in best.items()]
            columns = list(zip(*found)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "cosine", "shared_order", "answered", "word"])

    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or reworded.

    ``docs`` needs doc_id and text. Returns a row for each document and item
    found in it: doc_id, item_id, cosine (of the best window), shared_order
    (share of the item's words found in order), answered and word (where the
    window starts). Null and empty texts hold nothing. Repeated documents are
    searched one by one; of windows that share equally much, the first counts.
    """
    tables.prepare(docs.sparkSession)
    schema = "doc_id long, item_id long, cosine double, shared_order double, answered boolean, word long"
    index = build_index(benchmark, docs)
    if index is None:
        return docs.sparkSession.createDataFrame([], schema)
    return docs.select("doc_id", "text").mapInArrow(_search(index), schema)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents would leak which benchmark items into training."""
    benchmark = spark.read.parquet(posixpath.join(data_dir, "benchmark.parquet"))
    return benchmark_leaks(tables.documents(spark, data_dir), benchmark)
