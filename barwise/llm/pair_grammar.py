"""Re-Pair compression of token ids: frequent neighbours become one symbol.

A shard of ids is shortened in rounds. Each round counts neighbouring pairs,
gives every frequent pair a new symbol (a rule) and replaces its occurrences;
where two frequent pairs overlap, the more frequent one wins. A rule only
refers to ids and to symbols of earlier rounds, and its expansion length is
stored with it, so any range of ids can be read without decoding the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: A pair gets a symbol when it occurs at least so often in a shard. A rule takes three
#: integers and each occurrence saves one, so rarer pairs would make a shard larger.
FREQUENT = 4
_MAGIC = 0x52505331
_SLOT_BITS = 20


@dataclass
class Grammar:
    """Symbols from ``base`` on are rules; ``rules[i]`` is the pair of symbol base + i."""

    base: int
    symbols: np.ndarray
    rules: np.ndarray
    length: np.ndarray  # ids that each rule expands to

    def to_bytes(self) -> bytes:
        """Little-endian unsigned 32-bit integers: mark, base, rule count,
        symbol count, then rule pairs, expansion lengths and symbols."""
        head = np.array([_MAGIC, self.base, len(self.rules), len(self.symbols)])
        return np.concatenate([head, self.rules.ravel(), self.length, self.symbols]).astype("<u4").tobytes()

    @staticmethod
    def from_bytes(data: bytes) -> Grammar:
        values = np.frombuffer(data, "<u4")
        if len(values) < 4 or values[0] != _MAGIC:
            raise ValueError("not a token shard")
        base, rules = int(values[1]), int(values[2])
        at = 4 + 2 * rules
        return Grammar(base, values[at + rules :], values[4:at].reshape(-1, 2), values[at : at + rules])


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(32 - _SLOT_BITS)


def _frequent_pairs(x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Frequent pairs among those that begin at ``at``, and their counts; the positions
    where they occur and which pair that is; and the positions that may hold one of them
    later. Of two pairs in the same hash slot one is kept."""
    slot = _slot(x[at], x[at + 1])
    often = np.flatnonzero((np.bincount(slot, minlength=1 << _SLOT_BITS) >= FREQUENT)[slot])
    at, slot = at[often], slot[often]
    pair = x[at].astype(np.uint64) << np.uint64(32) | x[at + 1]
    ordered = np.sort(pair)
    starts = np.flatnonzero(ordered != np.concatenate([~ordered[:1], ordered[:-1]]))
    values, counts = ordered[starts], np.diff(np.append(starts, len(ordered)))
    values, counts = values[counts >= FREQUENT], counts[counts >= FREQUENT]
    if not len(values):
        return values, counts, at[:0], at[:0], at[:0]
    number = np.zeros(1 << _SLOT_BITS, np.int32)
    number[_slot((values >> np.uint64(32)).astype(np.uint32), values.astype(np.uint32))] = np.arange(len(values))
    which = number[slot]
    hit = values[which] == pair
    return values, counts, at[hit], which[hit], at


def compress(ids: np.ndarray) -> Grammar:
    """The grammar of a shard; ``read_range`` gives the same ids back.

    A pair never becomes more frequent after the round that brought its last symbol. So
    each round counts only around new symbols and where a frequent pair was left.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    x, rules, length = ids.astype(np.uint32), [np.empty((0, 2), np.uint32)], np.ones(base, np.int64)
    open_at = np.arange(len(x) - 1)
    while len(open_at):
        pairs, count, at, which, left = _frequent_pairs(x, open_at)
        weight = 2 * count[which] + (at & 1)  # every other place in a run of equal pairs
        touch = np.diff(at) == 1
        best = np.ones(len(at), bool)
        best[1:] &= ~touch | (weight[1:] > weight[:-1])
        best[:-1] &= ~touch | (weight[:-1] > weight[1:])
        at, which = at[best], which[best]
        if not len(at):
            break
        used = np.bincount(which, minlength=len(pairs)) > 0
        parts = np.stack([pairs[used] >> np.uint64(32), pairs[used] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        x[at] = (len(length) + np.cumsum(used) - 1)[which]
        keep, again = np.ones(len(x), bool), np.zeros(len(x), bool)
        keep[at + 1] = False
        again[left] = again[at] = again[np.maximum(at, 1) - 1] = True
        x, again = x[keep], again[keep]
        open_at = np.flatnonzero(again[:-1])
        rules.append(parts)
        length = np.concatenate([length, length[parts.astype(np.int64)].sum(1)])
    return Grammar(base, x, np.concatenate(rules), length[base:])


def _expand(grammar: Grammar, symbols: np.ndarray) -> np.ndarray:
    """The ids behind symbols: rules are written out once, then copied."""
    pairs = grammar.rules.astype(np.int64)
    size = grammar.length.astype(np.int64)
    x = pairs.ravel()
    while (x >= grammar.base).any():
        rule = x >= grammar.base
        place = np.cumsum(rule + 1) - rule - 1
        out = np.empty(len(x) + int(rule.sum()), np.int64)
        out[place[~rule]] = x[~rule]
        parts = pairs[x[rule] - grammar.base]
        out[place[rule]], out[place[rule] + 1] = parts[:, 0], parts[:, 1]
        x = out
    table = np.concatenate([np.arange(grammar.base), x]).astype(np.uint32)
    first = np.concatenate([np.arange(grammar.base), grammar.base + np.cumsum(size) - size])
    size = np.concatenate([np.ones(grammar.base, np.int64), size])[symbols]
    stop = np.cumsum(size)
    total = int(stop[-1]) if len(stop) else 0
    return table[np.arange(total) + np.repeat(first[symbols] - stop + size, size)]


def read_range(grammar: Grammar, start: int = 0, count: int | None = None) -> np.ndarray:
    """Ids from ``start`` on, expanding only the symbols that cover them."""
    if start == 0 and count is None:
        return _expand(grammar, grammar.symbols)
    symbols = grammar.symbols.astype(np.int64)
    size = np.ones(len(symbols), np.int64)
    rule = symbols >= grammar.base
    size[rule] = grammar.length[symbols[rule] - grammar.base]
    stops = np.cumsum(size)
    end = int(stops[-1]) if len(stops) else 0
    end = end if count is None else min(end, start + count)
    if start >= end:
        return np.zeros(0, np.uint32)
    first, last = int(np.searchsorted(stops, start, "right")), int(np.searchsorted(stops, end))
    skipped = int(stops[first] - size[first])
    return _expand(grammar, symbols[first : last + 1])[start - skipped : end - skipped]
