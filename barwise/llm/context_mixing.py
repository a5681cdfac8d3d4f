"""A bit-level text model that mixes hashed-context predictors.

A text is a sequence of lower-cased words, each with one space after it, and an
end. Each byte is a path through a fixed binary tree, so its
probability is a product of bit probabilities. Four predictors guess every bit,
each from its own context inside the word: the byte before, the two bytes
before, the four bytes before, and the whole word so far.
A predictor counts zeros and ones per hashed (context, tree node). Their
log-odds are mixed with weights chosen by a gate: how often the two longest
contexts have been seen. A last table corrects the mixed odds by how they turned
out. Weights and corrections are learned online, step by step; what was learned from
different parts of a corpus is averaged, gate by gate, by how much each part saw.

Counts from different parts of a corpus add up, so they can be gathered in
parallel over all of it. As no context reaches beyond the word, the bits of a
word that occurs often are counted and scored once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from barwise.llm.words import TextRun

PREDICTORS = 4
#: Fewest and most slots of a predictor's table. Every task holds the tables.
LEAST_SLOTS, MOST_SLOTS = 1 << 17, 1 << 22
FAMILIAR, LEVELS = 12, 33  # steps of how often a context was seen, and of log-odds
_RUN_BYTES, _STEP_BYTES = 1 << 18, 1 << 15
_PAD = 4  # zero bytes before each word, so that contexts start empty

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _tree() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each byte's path, and the node and bit of every path step.

    Short paths go to the bytes that prose in Latin script uses most.
    """
    weight = np.full(256, 0.002)
    weight[32:127] = 0.03
    weight[128:192] = 0.04
    weight[195] = 1.5
    # Shares of common bytes in prose, in percent.
    shares = {" ": 16, "e": 11.5, "t": 7, "a": 6.5, "n": 6.5, "i": 6.3, "o": 5.5, "s": 5.5, "r": 5.5, "h": 4.5, "l": 3.4, "d": 3.2, "u": 3, "c": 2.5, "m": 2, "g": 1.6, "p": 1.5, "f": 1.5, "b": 1.2, "w": 1.1, "v": 1, "y": 0.9, "q": 0.5, "k": 0.5, ".": 0.9, ",": 0.9, "\n": 0.3, "z": 0.3, "x": 0.3, "j": 0.2}
    for char, share in shares.items():
        weight[ord(char)] = share
    heap = [(w, i, i) for i, w in enumerate(weight)]
    heapq.heapify(heap)
    children: dict[int, tuple[int, int]] = {}
    for node in range(256, 511):
        a, b = heapq.heappop(heap), heapq.heappop(heap)
        children[node] = (a[2], b[2])
        heapq.heappush(heap, (a[0] + b[0], node, node))
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    todo = [(510, [])]
    while todo:
        node, path = todo.pop()
        if node < 256:
            paths[node] = path
        else:
            todo += [(child, path + [(node - 256, bit)]) for bit, child in enumerate(children[node])]
    first = np.cumsum([0] + [len(p) for p in paths])
    flat = np.array([step for p in paths for step in p], np.int64)
    return first, flat[:, 0].copy(), flat[:, 1].copy()


_FIRST, _NODE, _BIT = _tree()
PATH_BITS = np.diff(_FIRST)
#: Place of each byte when all are sorted by path, and the byte at each place.
BY_PATH = np.array(sorted(range(256), key=lambda b: _BIT[_FIRST[b] : _FIRST[b + 1]].tolist()), np.uint8)
PATH_ORDER = np.argsort(BY_PATH).astype(np.uint8)
_NODE_HASH = _NODE * 40503


def _shared_bits() -> np.ndarray:
    """How many bits the paths of two bytes share, by their places in path order."""
    bits = np.full((256, PATH_BITS.max()), -1)
    for place, byte in enumerate(BY_PATH.tolist()):
        bits[place, : PATH_BITS[byte]] = _BIT[_FIRST[byte] : _FIRST[byte + 1]]
    return (bits[:, None] != bits[None]).argmax(-1)


SHARED_BITS = _shared_bits()


def table_slots(corpus_bytes: int) -> int:
    """Slots for a corpus: new contexts turn up about with the root of its size."""
    wanted = 16 * max(corpus_bytes, 1) ** 0.5
    return int(min(max(2 ** np.ceil(np.log2(wanted)), LEAST_SLOTS), MOST_SLOTS))


@dataclass
class Steps:
    """Bit decisions of some bytes: slot in each predictor's table, and the bit."""

    slots: list[np.ndarray]
    bit: np.ndarray
    byte_start: np.ndarray


def _padded(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with padding, which of them count, and where each text starts."""
    size = np.diff(run.offsets)
    first = _PAD + np.concatenate([[0], np.cumsum(size + _PAD)])
    data = np.zeros(int(first[-1]), np.uint8)
    place = np.arange(len(run.data)) + np.repeat(first[:-1] - run.offsets[:-1], size)
    data[place] = run.data
    counted = np.zeros(len(data), bool)
    counted[place] = True
    return data, counted, first


def bit_steps(run: TextRun, slots: int) -> Iterator[Steps]:
    """All bit decisions of a run of words, a bounded number of bytes at a time."""
    first = 0
    while first < len(run):
        stop = max(first + 1, int(np.searchsorted(run.offsets, run.offsets[first] + _RUN_BYTES, "right")) - 1)
        cut = run.offsets[first : stop + 1]
        yield from _bit_steps(TextRun(first, run.data[cut[0] : cut[-1]], cut - cut[0]), slots)
        first = stop


def _bit_steps(run: TextRun, slots: int) -> Iterator[Steps]:
    data, counted, _ = _padded(run)
    at = np.flatnonzero(counted)
    wide = data.astype(np.uint32)
    one = wide[at - 1]
    two = one | wide[at - 2] << np.uint32(8)
    four = two | wide[at - 3] << np.uint32(16) | wide[at - 4] << np.uint32(24)
    letter = _LETTER[data]
    begin = np.maximum.accumulate(np.where(letter, 0, np.arange(len(data))))
    total = np.cumsum((wide + np.uint32(1)) * (np.arange(len(data), dtype=np.uint32) * np.uint32(2) + np.uint32(1)), dtype=np.uint32)
    start = begin[at - 1]
    # Position-weighted sums of the word's bytes, made independent of where the word stands.
    plain = np.cumsum(wide + np.uint32(1), dtype=np.uint32)
    shift = start.astype(np.uint32) * np.uint32(2)
    word = (total[at - 1] - total[start]) - shift * (plain[at - 1] - plain[start]) + wide[start] * np.uint32(77)
    contexts = []
    for k, value in enumerate((one, two, four, word * np.uint32(0x2C1B3C6D) + (at - start).astype(np.uint32))):
        mixed = (value + np.uint32(k)) * np.uint32(0x9E3779B1)
        contexts.append(((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(8)).astype(np.int64))
    value = data[at]
    for a in range(0, len(at), _STEP_BYTES):
        part = slice(a, a + _STEP_BYTES)
        length = PATH_BITS[value[part]]
        stop = np.cumsum(length)
        byte_start = stop - length
        path = np.arange(stop[-1]) + np.repeat(_FIRST[value[part]] - byte_start, length)
        node = _NODE_HASH[path]
        places = [(np.repeat(c[part], length) + node) & (slots - 1) for c in contexts]
        yield Steps(places, _BIT[path], byte_start)


def count_bits(counts: np.ndarray, run: TextRun, times: np.ndarray) -> None:
    """Add the bits of words that occur so many times to ``counts`` (predictor, slot and bit)."""
    times, done = np.repeat(times, np.diff(run.offsets)), 0
    for steps in bit_steps(run, counts.shape[1]):
        stops = np.append(steps.byte_start[1:], len(steps.bit))
        weight = np.repeat(times[done : done + len(stops)], stops - steps.byte_start).astype(counts.dtype)
        done += len(stops)
        for table, slot in zip(counts, steps.slots):
            np.add.at(table.reshape(-1), 2 * slot + steps.bit, weight)


def _odds(counts: np.ndarray) -> np.ndarray:
    return np.log((counts[..., 1] + 0.3) / (counts[..., 0] + 0.3)).astype(np.float32)


def _familiar(counts: np.ndarray) -> np.ndarray:
    """Step of how often contexts were seen: 0, 1, 2-3, 4-7 and so on."""
    return np.minimum(np.ceil(np.log2(counts.sum(-1) + 1.0)), FAMILIAR - 1).astype(np.uint8)


def levels(logit: np.ndarray) -> np.ndarray:
    """Log-odds in steps of a half, as numbers from 0."""
    return np.clip(logit * 2 + np.float32(LEVELS // 2 + 0.5), 0, LEVELS - 1).astype(np.int64)


@dataclass
class ContextMixer:
    odds: np.ndarray  # predictor, slot
    familiar: np.ndarray  # the two last predictors, slot
    weights: np.ndarray  # predictor, gate
    correction: np.ndarray  # gate, level of the mixed log-odds

    def _mixed(self, run: TextRun) -> Iterator[tuple[np.ndarray, Steps]]:
        """Log-odds of a one at every bit of the words of a run."""
        for steps in bit_steps(run, self.odds.shape[1]):
            third, fourth = (f.take(slot, mode="clip") for f, slot in zip(self.familiar, steps.slots[-2:]))
            gate = third.astype(np.int64) * FAMILIAR + fourth
            logit = np.zeros(len(steps.bit), np.float32)
            for odds, weights, slot in zip(self.odds, self.weights, steps.slots):
                logit += weights.take(gate, mode="clip") * odds.take(slot, mode="clip")
            logit += self.correction.take(gate * LEVELS + levels(logit), mode="clip")
            yield logit, steps

    def log_odds(self, run: TextRun) -> np.ndarray:
        """Log-odds of each bit of a run's words, against the other bit."""
        return np.concatenate([np.zeros(0, np.float32), *(logit * (2 * steps.bit - 1).astype(np.float32) for logit, steps in self._mixed(run))])

    def log10_probability(self, run: TextRun, after: int = 0) -> np.ndarray:
        """Log10 of the probability of each word of a run, given its first ``after`` bytes."""
        cost = [np.zeros(1)]
        for logit, steps in self._mixed(run):
            logit *= (1 - 2 * steps.bit).astype(np.float32)  # against the bit that came
            cost.append(np.add.reduceat(np.log(1 + np.exp(np.minimum(logit, 60))), steps.byte_start))
        total = np.cumsum(np.concatenate(cost), dtype=float)
        start, stop = run.offsets[:-1], run.offsets[1:]
        return (total[np.minimum(start + after, stop)] - total[stop]) / np.log(10)


GATES = FAMILIAR * FAMILIAR
#: Bits after which the weights are adjusted.
_TURN_BITS = 1 << 14


class MixingLessons:
    """Weights and corrections learned online from words that ``counts`` (32-bit) covers.

    Each bit is taken out of its own counts first, so that a context seen only once
    doesn't look certain.
    """

    def __init__(self, rate: float = 0.02) -> None:
        self.rate = rate
        self.weights = np.full((PREDICTORS, GATES), 0.4, np.float32)
        self.seen = np.zeros(GATES)
        self.hits = np.zeros((GATES * LEVELS, 2))

    def learn(self, counts: np.ndarray, run: TextRun) -> None:
        for steps in bit_steps(run, counts.shape[1]):
            inputs, familiar = [], []
            for k, (table, slot) in enumerate(zip(counts, steps.slots)):
                both = table.view(np.int64).reshape(-1).take(slot)  # zeros in the low half, ones in the high one
                ones = np.maximum((both >> 32) - steps.bit, 0).astype(np.float32)
                zeros = np.maximum((both & 0xFFFFFFFF) - 1 + steps.bit, 0).astype(np.float32)
                inputs.append(np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3))))
                if k >= PREDICTORS - 2:
                    familiar.append(np.minimum(np.frexp(zeros + ones)[1], FAMILIAR - 1))
            gates = familiar[0] * FAMILIAR + familiar[1]
            for start in range(0, len(steps.bit), _TURN_BITS):
                few = slice(start, start + _TURN_BITS)
                gate = gates[few]
                logit = sum(w.take(gate) * x[few] for w, x in zip(self.weights, inputs))
                error = steps.bit[few].astype(np.float32) - 1 / (1 + np.exp(-np.clip(logit, -60, 60)))
                here = np.bincount(gate, minlength=GATES)
                share = self.rate / np.sqrt(np.maximum(here, 1))
                for w, x in zip(self.weights, inputs):
                    w += share * np.bincount(gate, error * x[few], GATES)
                self.seen += here
                self.hits += np.bincount(2 * (gate * LEVELS + levels(logit)) + steps.bit[few], minlength=self.hits.size).reshape(-1, 2)

    def total(self) -> np.ndarray:
        """What was learned as one array; those of several parts can be added up."""
        return np.concatenate([(self.weights * self.seen).ravel(), self.seen, self.hits.ravel()])


LESSONS = (PREDICTORS + 1) * GATES + 2 * GATES * LEVELS


def context_mixer(counts: np.ndarray, lessons: np.ndarray) -> ContextMixer:
    """A mixer from bit counts and the sum of all lessons."""
    weighted, seen, hits = np.split(lessons, [PREDICTORS * GATES, (PREDICTORS + 1) * GATES])
    weights = np.where(seen > 0, weighted.reshape(PREDICTORS, GATES) / np.maximum(seen, 1), 0.4)
    hits = hits.reshape(-1, 2)
    usual = 1 / (1 + np.exp(-np.tile((np.arange(LEVELS) - LEVELS // 2) / 2, GATES)))
    correction = np.log((hits[:, 1] + 8 * usual) / (hits[:, 0] + 8 * (1 - usual)))
    return ContextMixer(_odds(counts), _familiar(counts[-2:]), weights.astype(np.float32), correction.reshape(GATES, LEVELS).astype(np.float32))
