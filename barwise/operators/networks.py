"""Small neural networks trained across partitions.

In each epoch, every partition trains its own copy of the network on its rows,
in small batches with adaptive steps (Adam), and the copies are averaged. Only
weights travel to the driver, so the cost there doesn't depend on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.models import N_CLASSES

BATCH_ROWS = 64
PARTITIONS = 8


def new_network(n_values: int, hidden_units: int, seed: int = 0) -> list[np.ndarray]:
    """Random weights and zero biases of a hidden layer and of the classes."""
    rng = np.random.default_rng(seed)
    sizes = (n_values, hidden_units, N_CLASSES)
    return [a for i, o in zip(sizes, sizes[1:]) for a in (rng.normal(0, np.sqrt(2 / i), (i, o)).astype(np.float32), np.zeros(o, np.float32))]


def class_probabilities(network: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Outputs of the hidden layer and the probability of each class."""
    w1, b1, w2, b2 = network
    hidden = np.maximum(x @ w1 + b1, 0)
    scores = hidden @ w2 + b2
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return hidden, scores / scores.sum(axis=1, keepdims=True)


def gradients(network: list[np.ndarray], x: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy by each array of the network."""
    hidden, error = class_probabilities(network, x)
    error[np.arange(len(x)), label] -= 1
    error /= len(x)
    back = error @ network[2].T * (hidden > 0)
    return [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]


def _epoch(network: list[np.ndarray], learning_rate: float, seed: int) -> Callable:
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [a.copy() for a in network]
        mean, square = [np.zeros_like(a) for a in own], [np.zeros_like(a) for a in own]
        rng, step, rows = np.random.default_rng(seed), 0, 0
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)
            label = batch.column("label").to_numpy()
            order = rng.permutation(np.repeat(np.arange(len(x)), batch.column("weight").to_numpy()))
            rows += len(order)
            for at in range(0, len(order), BATCH_ROWS):
                part, step = order[at : at + BATCH_ROWS], step + 1
                for a, m, s, g in zip(own, mean, square, gradients(own, x[part], label[part])):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    a -= learning_rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-7)
        yield pa.RecordBatch.from_pydict({"rows": [rows], "weights": pa.array([np.concatenate([a.ravel() for a in own]).tobytes()], pa.binary())})

    return train


def fit_network(train: DataFrame, n_values: int, hidden_units: int, learning_rate: float, epochs: int, seed: int = 0, partitions: int = PARTITIONS) -> list[np.ndarray]:
    """Fits a network with one hidden layer to windows ``x`` and their ``label``.

    ``train`` also needs symbol and ts, which deal the rows to partitions in an
    order of chance, the same in every run. A column ``weight`` says how often a
    row counts. Without rows, the network stays as it began.
    """
    weight = F.col("weight") if "weight" in train.columns else F.lit(1)
    deal = F.xxhash64("symbol", "ts", F.lit(seed))
    rows = train.select(F.flatten("x").cast("array<float>").alias("x"), F.col("label").cast("int").alias("label"), weight.cast("int").alias("weight"), deal.alias("deal"))
    rows = rows.repartition(partitions, "deal").sortWithinPartitions("deal")
    return train_copies(rows, new_network(n_values, hidden_units, seed), learning_rate, epochs, seed)


def train_copies(rows: DataFrame, network: list[np.ndarray], learning_rate: float, epochs: int, seed: int = 0, windows: Callable = iter) -> list[np.ndarray]:
    """Trains a copy of the network on each partition of ``rows`` and averages them after every epoch.

    ``windows`` turns a partition's Arrow batches into batches of x, label and weight.
    """
    for epoch in range(epochs):
        train = _epoch(network, learning_rate, seed + epoch)
        copies = rows.mapInArrow(lambda batches: train(windows(batches)), "rows long, weights binary").where("rows > 0").collect()
        if copies:
            flat = np.average([np.frombuffer(c.weights, np.float32) for c in copies], axis=0, weights=[c.rows for c in copies]).astype(np.float32)
            ends = np.cumsum([a.size for a in network])
            network = [part.reshape(a.shape) for part, a in zip(np.split(flat, ends[:-1]), network)]
    return network


def predictor(network: list[np.ndarray]) -> Callable:
    """The network as a predict function for :func:`barwise.operators.models.score_windows`."""

    def make_predict_fn() -> Callable:
        return lambda flat: class_probabilities(network, flat.astype(np.float32))[1].astype(np.float64)

    return make_predict_fn
