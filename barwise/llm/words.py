"""Words of many texts at once, as NumPy arrays.

Text operators call these helpers inside Arrow batches: the bytes of a run of
texts are cut into words, and each word gets a 64-bit hash, without a Python
loop over words. A word is a maximal run of characters other than space and
the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; a longer single text is handled alone.
RUN_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[33:127] = ~_ALNUM[33:127]
_PUNCTUATION[39] = False  # the apostrophe may join letters
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if n <= 4 * RUN_BYTES:
            _powers[base] = table
    return table


@dataclass
class TextRun:
    """Consecutive texts of a batch: the UTF-8 bytes and where each text starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a run: byte range, hash and text number of each, in order."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray
    first: np.ndarray  # position of each text's first word, then the number of words


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """Cut a string column into runs of about ``run_bytes``; a null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + run_bytes, "right")) - 1)
        stop = min(stop, n)
        yield TextRun(at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


def fold_latin(run: TextRun) -> TextRun:
    """The same texts with accented Latin capitals (À to Þ) in lower case."""
    data = run.data.copy()
    at = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = (data[at] <= 0x9E) & (data[at] != 0x97)
    data[at[capital]] += 0x20
    return TextRun(run.first, data, run.offsets)


def _before_punctuation(data: np.ndarray) -> np.ndarray:
    """Positions where ASCII punctuation follows an ASCII letter or digit."""
    return np.flatnonzero(_PUNCTUATION[data[1:]] & _ALNUM[data[:-1]]) + 1


def split_words(run: TextRun, fold_case: bool = True, at_punctuation: bool = False) -> Words:
    """The words of every text of a run; by default A-Z hash like a-z.

    If asked for, words are also cut where punctuation follows a letter or digit.
    """
    data, n = run.data, len(run.data)
    inside = ~_SPACE[data]
    edge = np.empty(n + 1, bool)
    edge[0] = False
    edge[1:] = inside
    begins = inside & ~edge[:-1]
    ends = edge.copy()
    ends[:-1] &= ~inside
    cuts = run.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    if at_punctuation:
        cuts = np.concatenate([cuts, _before_punctuation(data)])
    begins[cuts] = True
    ends[cuts] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return _words(run, start, end, _LOWER[data] if fold_case else data)


def _words(run: TextRun, start: np.ndarray, end: np.ndarray, data: np.ndarray) -> Words:
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, n)[:n], out=total[1:])
    value = (total[end] - total[start]) * _power_table(pow(_BASE, -1, 2**64), n + 1)[start]
    first = np.searchsorted(start, run.offsets)
    text = np.repeat(np.arange(len(run)), np.diff(first))
    return Words(start, end, mix(value), text, first)


def split_lines(run: TextRun) -> Words:
    """The lines of every text, without their line ends, that hold a word."""
    n = len(run.data)
    start = np.unique(np.concatenate([np.flatnonzero(run.data == 10) + 1, run.offsets[:-1]]))
    start = start[start < n]
    stop = np.append(start[1:], n)[: len(start)]
    stop = stop - (run.data[stop - 1] == 10)
    inside = np.concatenate([[0], np.cumsum(~_SPACE[run.data])])
    full = inside[stop] > inside[start]
    return _words(run, start[full], stop[full], run.data)


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> TextRun:
    """Byte ranges of ``data`` as texts of a new run."""
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
    return TextRun(0, data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)], offsets)


def spelled(run: TextRun, start: np.ndarray, end: np.ndarray) -> TextRun:
    """Words at the given byte ranges as texts: lower-cased, with a space after each."""
    out = gather(np.append(_LOWER[run.data], np.uint8(32)), start, end + 1)
    out.data[out.offsets[1:] - 1] = 32
    return out


def joined_words(run: TextRun, words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    follows = np.zeros(len(text), np.int64)
    follows[:-1] = text[1:] == text[:-1]
    out = gather(np.append(run.data, np.uint8(32)), start, end + follows)
    out.data[out.offsets[1:][follows > 0] - 1] = 32
    first = out.offsets[np.searchsorted(text, np.arange(len(run) + 1))]
    return pa.Array.from_buffers(pa.string(), len(run), [None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(out.data)])


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, whatever texts they belong to."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(out)]
    return out


def split_before_spaces(run: TextRun) -> Words:
    """Every text cut where white space follows another character, and where
    punctuation follows a letter or digit.

    The pieces cover the text; each starts with the white space before its
    word. Their hashes tell upper from lower case.
    """
    space, n = _SPACE[run.data], len(run.data)
    begins = np.zeros(n, bool)
    begins[1:] = space[1:] & ~space[:-1]
    begins[run.offsets[:-1][run.offsets[:-1] < n]] = True
    begins[_before_punctuation(run.data)] = True
    start = np.flatnonzero(begins)
    return _words(run, start, np.append(start[1:], n), run.data)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and where each text's hashes start.

    A text with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    n = np.diff(words.first)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    first = np.zeros(len(n) + 1, np.int64)
    np.cumsum(count, out=first[1:])
    step = np.uint64(0xD6E8FEB86659FD93)
    total = len(words.hash)
    rolled = np.zeros(max(0, total - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * step + words.hash[k : k + len(rolled)]
    out = np.empty(first[-1], np.uint64)
    long = np.flatnonzero(n >= size)
    if len(long):
        at = np.arange(first[-1]) - np.repeat(first[:-1], count)
        keep = np.repeat(n >= size, count)
        out[keep] = rolled[(np.repeat(words.first[:-1], count) + at)[keep]]
    for t in np.flatnonzero((n > 0) & (n < size)):
        value = np.uint64(n[t])
        with np.errstate(over="ignore"):
            for h in words.hash[words.first[t] : words.first[t + 1]]:
                value = value * step + h
        out[first[t]] = mix(np.array([value ^ np.uint64(0xA5A5A5A5)]))[0]
    return mix(out), first
