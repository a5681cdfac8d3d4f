"""What the word before says about each bit of a word.

Words are paths through the tree of ``context_mixing``. Here a context is the word before
and the path so far. Its counts of zeros and ones are exact: all words that follow a
word are sorted by path, so those that share a beginning stand together. The log-odds
of these counts and those of the context mixer, which looks inside the word, are mixed
with weights chosen by a gate: how often the context was seen, and whether both bits came.

The word before is a context for the first ``LETTERS`` bytes of a word; the mixer alone
predicts the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from barwise.llm.context_mixing import BY_PATH, LEVELS, PATH_BITS, PATH_ORDER, SHARED_BITS, ContextMixer, levels
from barwise.llm.words import TextRun

LETTERS = 8
_SEEN = 24  # steps of how often a context was seen: 0, 1, 2-3, 4-7 and so on
GATES = 2 * _SEEN
_COUNT_PRIOR = 0.3
#: How strongly weights are drawn to a half where little was learned.
_PRIOR_BITS = 4
#: Words whose last bits are handled at once.
_FEW = 1 << 14


def first_letters(run: TextRun) -> np.ndarray:
    """The first bytes of words that each end with a space, as integers in path order."""
    at = run.offsets[:-1, None] + np.arange(LETTERS)
    inside = at < run.offsets[1:, None]
    letters = np.where(inside, PATH_ORDER[run.data[np.minimum(at, len(run.data) - 1)]], 0).astype(np.uint8)
    return letters.view(">u8").ravel().astype(np.uint64)


def _gate(same: np.ndarray, other: np.ndarray) -> np.ndarray:
    seen = np.minimum(np.frexp((same + other).astype(np.float32))[1], _SEEN - 1)
    return 2 * seen + (np.minimum(same, other) > 0)


def _odds(same: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.log((same + _COUNT_PRIOR) / (other + _COUNT_PRIOR)).astype(np.float32)


def _cost(odds: np.ndarray) -> np.ndarray:
    """Minus the log of the probability behind log-odds."""
    return np.log(1 + np.exp(np.minimum(-odds, 60)))


class FollowingWords:
    """All words that follow some words, with how often they do in training.

    ``before`` numbers the words before, ``letters`` comes from ``first_letters``; rows may repeat.
    All log-odds are those of the bit that came, against the other one.
    """

    def __init__(self, before: np.ndarray, letters: np.ndarray, times: np.ndarray, mixer: ContextMixer) -> None:
        words, which = np.unique(letters, return_inverse=True)
        pairs, self.at = np.unique(before * len(words) + which, return_inverse=True)
        self.times = np.bincount(self.at, times, len(pairs)).astype(np.int64)
        before, self.word = np.divmod(pairs, max(len(words), 1))

        spelling = words.astype(">u8").view(np.uint8).reshape(-1, LETTERS)
        ends = spelling == PATH_ORDER[32]
        size = np.where(ends.any(1), ends.argmax(1) + 1, LETTERS)
        inside = np.arange(LETTERS) < size[:, None]
        self.inside = mixer.log_odds(TextRun(0, BY_PATH[spelling[inside]], np.append(0, np.cumsum(size))))
        passed = np.zeros((len(words), LETTERS + 1), np.int64)
        np.cumsum(PATH_BITS[BY_PATH[spelling]] * inside, axis=1, out=passed[:, 1:])
        self.first = np.append(0, np.cumsum(passed[:, -1]))

        a, b = self.word[:-1], self.word[1:]
        differ = (spelling[a] != spelling[b]).argmax(1)
        shared = passed[a, differ] + SHARED_BITS[spelling[a, differ], spelling[b, differ]]
        shared[before[1:] != before[:-1]] = -1
        self.left = np.append(-1, shared)[: len(pairs)]  # bits shared with the pair before; -1 after another word
        self.alone = np.maximum(self.left, np.append(shared, -1)[: len(pairs)]) + 1  # bits after which no other pair is left

    def _shared_steps(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Bit by bit, the pairs whose path is still shared: which, place of the bit, and
        how often the same bit and the other one came in their context."""

        def totals(pairs: np.ndarray, depth: int) -> np.ndarray:
            start = np.flatnonzero(self.left[pairs] < depth)
            return np.repeat(np.add.reduceat(self.times[pairs], start), np.diff(np.append(start, len(pairs))))

        pairs, depth = np.flatnonzero(self.alone > 0), 0
        now = totals(pairs, 0) if len(pairs) else pairs
        while len(pairs):
            same = totals(pairs, depth + 1)
            yield pairs, self.first[self.word[pairs]] + depth, same, now - same
            depth += 1
            stay = self.alone[pairs] > depth
            pairs, now = pairs[stay], same[stay]

    def _rest(self, words: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of some words' bits after the first ones, and how many each word has."""
        start = self.first[words] + skipped
        size = self.first[words + 1] - start
        return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size), size

    def lessons(self) -> np.ndarray:
        """How many bits came, by gate and levels of both log-odds.

        Each occurrence is taken out of its own context's counts first.
        """
        hits, level = np.zeros(GATES * LEVELS * LEVELS), levels(self.inside).astype(np.int32)

        def context(same: np.ndarray, other: np.ndarray) -> np.ndarray:
            return ((_gate(same, other) * LEVELS + levels(_odds(same, other))) * LEVELS).astype(np.int32)

        for pairs, place, same, other in self._shared_steps():
            times = self.times[pairs]
            use = np.flatnonzero((times > 0) & (same + other > 1))
            hits += np.bincount(context(same[use] - 1, other[use]) + level[place[use]], times[use], len(hits))
        again = np.flatnonzero(self.times > 1)
        for few in np.split(again, range(_FEW, len(again), _FEW)):
            place, size = self._rest(self.word[few], self.alone[few])
            times = self.times[few]
            hits += np.bincount(np.repeat(context(times - 1, 0 * times), size) + level[place], np.repeat(times, size), len(hits))
        return hits

    def log10_probability(self, weights: np.ndarray) -> np.ndarray:
        """Of the first letters of each pair's second word, given the first one."""
        own, context = weights.astype(np.float32)
        out = np.zeros(len(self.times))
        for pairs, place, same, other in self._shared_steps():
            gate = _gate(same, other)
            out[pairs] += _cost(own[gate] * self.inside[place] + context[gate] * _odds(same, other))
        # From there on, only the word and the count matter: each such case is computed once.
        most = int(self.times.max(initial=0)) + 1
        cases, case = np.unique(self.word * most + self.times, return_inverse=True)
        word, times = np.divmod(cases, most)
        gate = _gate(times, 0 * times)
        shift = context[gate] * _odds(times, 0 * times)
        rest, stop = [np.zeros(1, np.float32)], np.cumsum(np.diff(self.first)[word])
        for few in np.split(np.arange(len(cases)), range(_FEW, len(cases), _FEW)):
            place, size = self._rest(word[few], 0)
            rest.append(_cost(np.repeat(own[gate[few]], size) * self.inside[place] + np.repeat(shift[few], size)))
        total = np.cumsum(np.concatenate(rest), dtype=float)
        out += total[stop[case]] - total[(stop - np.diff(self.first)[word])[case] + self.alone]
        return -out / np.log(10)


def fitted_weights(cell: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Weights of both log-odds for each gate, by logistic regression on the sum of all lessons."""
    gate, odds, inside = cell // (LEVELS * LEVELS), cell // LEVELS % LEVELS, cell % LEVELS
    x = (np.stack([inside, odds]) - LEVELS // 2) / 2
    weights = np.full((2, GATES), 0.5)
    for _ in range(12):
        missed = 1 / (1 + np.exp(np.clip((weights[:, gate] * x).sum(0), -30, 30)))
        slope = np.stack([np.bincount(gate, times * missed * x[i], GATES) for i in (0, 1)]) + _PRIOR_BITS * (0.5 - weights)
        a, b, c = (np.bincount(gate, times * missed * (1 - missed) * x[i] * x[j], GATES) for i, j in ((0, 0), (0, 1), (1, 1)))
        a, c = a + _PRIOR_BITS, c + _PRIOR_BITS
        step = np.stack([c * slope[0] - b * slope[1], a * slope[1] - b * slope[0]]) / (a * c - b * b)
        weights = np.clip(weights + np.clip(step, -0.5, 0.5), 0, 3)
    weights[:, :2] = [[1], [0]]  # a context never seen says nothing
    return weights
