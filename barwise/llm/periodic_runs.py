"""Find stretches of text that repeat themselves, and cut them to one period.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that lasts at least ``min_repeats`` periods (three or more) and
``min_length`` words and that no neighbouring word extends.

How runs are found:

1. A run shares a window of ``min_length * (1 - 1 / min_repeats)`` words with
   itself, one period later. Words outside such repeated windows belong to no run,
   so only stretches of repeated windows go on. A run lies within one stretch.
2. The words of a stretch are read into a suffix automaton. Its suffix links form
   a tree in which the path from a prefix to the root holds all suffixes of it.
3. Words are then added one by one. Each recolours its path with its position; a
   link-cut tree keeps equal colours together, so that a path has few segments.
   A segment of old colour e whose longest string has l words says: the l words
   that end here also ended at e. With d = here - e, the last l + d words have
   period d, and d is their smallest one if l >= d. Where the next word breaks
   the period, the run is complete.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.words import TextRun, Words, joined_words, mix, rolled, split_words, text_runs

MIN_LENGTH = 24
MIN_REPEATS = 3
RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"


def _suffix_automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest string of each state, and the state of each prefix.

    State 0 is the empty string, and links to it are 0.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, prefix = [-1], [0], []
    last = 0
    for word in words:
        state = len(link)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at >= 0:
            target = moves[at][word]
            if length[target] > length[at] + 1:
                copy = len(link)
                moves.append(moves[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefix.append(state)
        last = state
    link[0] = 0
    return link, length, prefix


class LastOccurrences:
    """Where the strings of each state ended last, as coloured paths of a link-cut tree.

    A splay tree holds the states of one colour, ordered by depth; its root knows
    the colour. ``parent`` leads from a splay tree's root to the state above it.
    """

    def __init__(self, link: list[int]) -> None:
        self.parent = link.copy()
        self.above = [0] * len(link)
        self.below = [0] * len(link)
        self.colour = [-1] * len(link)

    def _to_root(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        parent, above, below, colour = self.parent, self.above, self.below, self.colour
        while True:
            p = parent[x]
            if not p:
                return
            left = above[p] == x
            if not left and below[p] != x:
                return
            g = parent[p]
            inner = g and (above[g] == p or below[g] == p)
            if inner and (above[g] == p) == left:  # the parent goes up first
                self._rotate(p, g, left)
            elif inner:
                self._rotate(x, p, left)
                p, left = g, not left
            else:
                colour[x] = colour[p]
            self._rotate(x, parent[x], above[parent[x]] == x)

    def _rotate(self, x: int, p: int, left: bool) -> None:
        parent, above, below, colour = self.parent, self.above, self.below, self.colour
        g = parent[p]
        if g:
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x
        near, far = (above, below) if left else (below, above)
        moved = far[x]
        near[p] = moved
        if moved:
            parent[moved] = p
        far[x] = p
        parent[p] = x
        parent[x] = g
        colour[x] = colour[p]

    def recolour(self, state: int, position: int) -> list[tuple[int, int]]:
        """Give the path from ``state`` to the root a new colour.

        Returns the old colours on it, each with the deepest state that had it.
        """
        parent, below, colour = self.parent, self.below, self.colour
        seen, lower, x = [], 0, state
        while x:
            self._to_root(x)
            old = colour[x]
            if old >= 0:
                seen.append((old, x))
            if below[x]:
                colour[below[x]] = old
            below[x] = lower
            lower, x = x, parent[x]
        colour[lower] = position
        return seen


def runs_in(words: Sequence[int], min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a word sequence, by start, then period."""
    link, length, prefix = _suffix_automaton(words)
    last = LastOccurrences(link)
    found, n = [], len(words)
    for here, state in enumerate(prefix):
        for earlier, deepest in last.recolour(state, here):
            period, same = here - earlier, length[deepest]
            total = same + period
            if total < min_repeats * period or total < min_length:
                continue
            if here + 1 == n or words[here + 1] != words[here + 1 - period]:
                found.append((here - total + 1, total, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated_stretches(words: Words, size: int) -> np.ndarray:
    """First and last + 1 word of each stretch of windows that its text holds twice."""
    n = len(words.hash)
    if n < size:
        return np.zeros((0, 2), np.int64)
    at = np.flatnonzero(words.text[: n - size + 1] == words.text[size - 1 :])
    key = mix(rolled(words.hash, size)[at] ^ mix(words.text[at].astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(len(at) + 1, bool)
    twice[1:-1] |= same
    twice[:-2] |= same
    starts = np.sort(at[order[twice[:-1]]])
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    apart = (starts[1:] > starts[:-1] + size) | (words.text[starts[1:]] != words.text[starts[:-1]])
    first = np.concatenate([[True], apart])
    return np.stack([starts[first], starts[np.concatenate([apart, [True]])] + size], axis=1)


def _find(run: TextRun, min_length: int, min_repeats: int) -> tuple[list[list[dict]], pa.Array]:
    words = split_words(run, fold_case=False)
    runs: list[list[dict]] = [[] for _ in range(len(run))]
    keep = np.ones(len(words.hash), bool)
    for start, stop in _repeated_stretches(words, min_length - min_length // min_repeats).tolist():
        text = words.text[start]
        shift = start - int(words.first[text])
        for at, length, period in runs_in(words.hash[start:stop].tolist(), min_length, min_repeats):
            runs[text].append({"start": at + shift, "length": length, "period": period})
            keep[start + at + period : start + at + length] = False
    return runs, joined_words(run, words, keep)


def collapsed_documents(docs: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The runs of each text, and the text with only the first period of each run.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row per row: doc_id, runs (start, length and period in words from 0, by start,
    then period) and text (the words left, joined by one space). A null text, or
    one without words, has no runs and gives an empty text. A task holds one text
    at a time and, for its repeated stretches, about 1 kB a word.
    """
    tables.prepare(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))
        for batch in batches:
            for run in text_runs(batch.column("text")):
                runs, texts = _find(run, min_length, min_repeats)
                ids = batch.column("doc_id").slice(run.first, len(run))
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs, kind), texts], names=["doc_id", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {id_type}, runs array<{RUN_TYPE}>, text string")


def _strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first."""
    more = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    return F.aggregate(runs, F.lit(None).cast(RUN_TYPE), more)


def run_summaries(docs: DataFrame) -> DataFrame:
    """One row per document: how often it falls into repetition and what is left of it.

    Returns doc_id, n_runs, the run with the most periods (start, length, period and
    exponent_milli, a thousand times length / period; nulls without a run),
    runs_sha256 (of a line ``start,length,period`` per run) and collapsed_sha256 (of
    the collapsed text).
    """
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"]))
    return (
        collapsed_documents(docs)
        .withColumn("top", _strongest(F.col("runs")))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "top.start",
            "top.length",
            "top.period",
            F.expr("1000 * top.length div top.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
