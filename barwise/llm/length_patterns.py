"""Packing plans from a length histogram, by non-negative least squares.

A pattern is a short list of lengths that fills a sequence exactly. The plan
says how often each pattern is used so that together the patterns use up the
histogram; it depends on the lengths only, so it costs the same for any number
of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Ways to share the room beside each length among one, two or three others.
SHARES = 10
#: Steps of the least-squares fit.
STEPS = 400


@dataclass
class Plan:
    """Patterns with their lengths (zeros at the end) and repeat counts."""

    parts: np.ndarray
    copies: np.ndarray

    @property
    def sequences(self) -> int:
        return int(self.copies.sum())


def candidate_patterns(present: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of up to four of the lengths present that sum to ``capacity``."""
    have = np.zeros(capacity + 1, bool)
    have[present] = True
    have[0] = True
    found = [np.array([[capacity, 0, 0, 0]])]
    rest = capacity - present
    for j in range(SHARES + 1):
        second = rest * j // (2 * SHARES)
        third = rest - second
        found.append(np.stack([present, second, third, 0 * rest], 1))
        for k in range(1, SHARES // 2 + 1):
            fourth = third * k // SHARES
            found.append(np.stack([present, second, third - fourth, fourth], 1))
    patterns = np.concatenate(found)
    patterns = patterns[have[patterns].all(1)]
    return np.unique(-np.sort(-patterns, axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats x that bring the patterns' lengths closest to ``counts``.

    Accelerated projected gradient steps on the squared difference, each length
    scaled by its count so that rare lengths matter as much as common ones.
    """
    scale = 1 / np.sqrt(np.maximum(counts, 1.0))
    scale[0] = 0
    weight = scale[patterns]
    target = counts * scale

    def forward(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (weight * x[:, None]).ravel(), len(counts))

    probe = np.ones(len(patterns))
    for _ in range(15):
        probe = (forward(probe)[patterns] * weight).sum(1)
        norm = np.linalg.norm(probe)
        probe /= norm
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(STEPS):
        gradient = ((forward(ahead) - target)[patterns] * weight).sum(1)
        new = np.maximum(0, ahead - gradient / (1.05 * norm))
        grown = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / grown * (new - x)
        x, momentum = new, grown
    return x


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack what is left: longest first, each time with the longest that fits.

    Equal lengths are handled together, so the cost depends on the number of
    different lengths, not on the number of pieces.
    """
    left, out = counts.copy(), []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            parts, room, need = [], capacity, {}
            top = longest
            while top:
                parts.append(top)
                need[top] = need.get(top, 0) + 1
                room -= top
                top = min(room, longest)
                while top and left[top] <= need.get(top, 0):
                    top -= 1
            copies = min(int(left[p]) // n for p, n in need.items())
            for p, n in need.items():
                left[p] -= copies * n
            out.append((tuple(parts), copies))
    return out


def make_plan(counts: np.ndarray, capacity: int) -> Plan:
    """Use up ``counts`` (pieces of each length from 0 to ``capacity``) exactly."""
    left = counts.astype(np.int64).copy()
    left[0] = 0
    used: list[tuple[tuple[int, ...], int]] = []
    present = np.flatnonzero(left)
    if len(present):
        patterns = candidate_patterns(present, capacity)
        repeats = fit_repeats(patterns, left.astype(float))
        for i in np.argsort(-repeats, kind="stable"):
            if repeats[i] < 0.5:
                break
            parts = patterns[i][patterns[i] > 0]
            lengths, times = np.unique(parts, return_counts=True)
            copies = int(min(np.rint(repeats[i]), (left[lengths] // times).min()))
            if copies:
                left[lengths] -= copies * times
                used.append((tuple(parts.tolist()), copies))
        used += _best_fit(left, capacity)
    width = max([len(p) for p, _ in used], default=1)
    parts = np.array([p + (0,) * (width - len(p)) for p, _ in used], np.int64).reshape(-1, width)
    return Plan(parts, np.array([c for _, c in used], np.int64))
