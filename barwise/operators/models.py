"""Scoring windows with a model, training classifiers and measuring them.

Scoring uses ``predict_batch_udf``: Arrow batches of flattened windows go to
a user-supplied predict function, so any NumPy, ONNX or other in-process
model can be plugged in. Training uses Spark ML estimators on the flattened
windows, so fitting is distributed as well.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from dataclasses import dataclass
from typing import Callable, Sequence

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from barwise.functions.numeric import argmax_index

N_CLASSES = 3
MIN_PROB = 1e-7


def linear_softmax_model(n_features: int = 12, window: int = 45, seed: int = 0) -> Callable:
    """A fixed linear softmax over the last row of a standardised window.

    Weights follow a simple rule so that results can be reproduced anywhere:
    ``W[c, j] = (((c + 1) * (j + 1 + seed)) % 5 - 2) / 10`` and a zero bias.
    Returns a ``make_predict_fn`` for :func:`score_windows`.
    """
    weights = np.array(
        [[(((c + 1) * (j + 1 + seed)) % 5 - 2) / 10.0 for j in range(n_features)] for c in range(N_CLASSES)]
    )

    def make_predict_fn():
        def predict(flat: np.ndarray) -> np.ndarray:
            last = flat.reshape(len(flat), window, n_features)[:, -1, :]
            logits = last @ weights.T
            logits -= logits.max(axis=1, keepdims=True)
            e = np.exp(logits)
            return e / e.sum(axis=1, keepdims=True)

        return predict

    return make_predict_fn


def score_windows(windows: DataFrame, make_predict_fn: Callable, window_col: str = "z",
                  n_values: int = 45 * 12, batch_size: int = 4096) -> DataFrame:
    """Adds ``probs``: class probabilities from a batched predict function
    over each flattened window (``window_col``, array of arrays)."""
    scorer = predict_batch_udf(
        make_predict_fn,
        return_type=ArrayType(DoubleType()),
        batch_size=batch_size,
        input_tensor_shapes=[[n_values]],
    )
    flat = F.flatten(F.col(window_col)).cast("array<double>")
    return windows.withColumn("probs", scorer(flat))


def flat_features(df: DataFrame, x_col: str = "x", out: str = "features") -> DataFrame:
    """Adds a vector column of the flattened window, oldest row first."""
    return df.withColumn(out, array_to_vector(F.flatten(F.col(x_col)).cast("array<double>")))


def fit_classifier(train: DataFrame, max_iter: int = 100, reg: float = 0.0, weight_col: str | None = None):
    """Fits a multinomial logistic regression on ``features`` and ``label``."""
    lr = LogisticRegression(
        featuresCol="features", labelCol="label_d", family="multinomial",
        maxIter=max_iter, regParam=reg, standardization=True,
    )
    if weight_col:
        lr = lr.setWeightCol(weight_col)
    return lr.fit(train.withColumn("label_d", F.col("label").cast("double")))


def predict_probs(model, df: DataFrame) -> DataFrame:
    """Adds ``probs`` (array of class probabilities) from a fitted model."""
    return model.transform(df).withColumn("probs", vector_to_array(F.col("probability"))).drop(
        "rawPrediction", "probability", "prediction"
    )


@dataclass(frozen=True)
class SavedClassifier:
    """A stored classifier with what it was trained on."""

    path: str
    classifier: Model
    features: list[str]
    length: int


def save_classifier(model: Model, root: str, features: Sequence[str], length: int, **notes) -> str:
    """Stores a classifier in a new folder under ``root`` and returns its path.

    The description is written last, so a folder that has one is complete.
    """
    path = posixpath.join(root, f"model-{uuid.uuid4().hex[:12]}")
    model.write().save(posixpath.join(path, "classifier"))
    about = json.dumps({"features": list(features), "length": length, **notes})
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(about,)], "about string").coalesce(1).write.text(posixpath.join(path, "about"))
    return path


def saved_classifiers(spark: SparkSession, root: str) -> list[str]:
    """Paths of the complete classifiers under ``root``, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(root, "model-*", "about", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [status.getPath().getParent().getParent().toString() for status in sorted(found, key=lambda s: s.getModificationTime())]


def load_classifier(spark: SparkSession, path: str, features: Sequence[str], length: int) -> SavedClassifier:
    """Loads a classifier, refusing one that expects other features, another order
    of them or another window length."""
    about = json.loads(spark.read.text(posixpath.join(path, "about")).first()[0])
    if about["features"] != list(features) or about["length"] != length:
        raise ValueError(f"{path} was trained on {about['length']} rows of {about['features']}")
    return SavedClassifier(path, LogisticRegressionModel.load(posixpath.join(path, "classifier")), about["features"], about["length"])


def class_metrics(pred: DataFrame, group: list[str], probs: str = "probs", label: str = "label") -> DataFrame:
    """Per group: n, majority-class rate, accuracy of the most probable class
    (ties to the lowest) and mean cross-entropy ``−ln(max(p_label, 1e-7))``."""
    p_label = F.element_at(F.col(probs), F.col(label).cast("int") + F.lit(1))
    base = pred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((argmax_index(F.col(probs)) == F.col(label).cast("int")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_label, F.lit(MIN_PROB)))).alias("cross_entropy"),
        F.count(F.when(F.col(label) == 0, 1)).alias("_c0"),
        F.count(F.when(F.col(label) == 1, 1)).alias("_c1"),
        F.count(F.when(F.col(label) == 2, 1)).alias("_c2"),
    )
    return base.withColumn("majority_rate", F.greatest("_c0", "_c1", "_c2") / F.col("n")).drop("_c0", "_c1", "_c2")


def draw_weights(samples: DataFrame, n: int, seed: int) -> DataFrame:
    """Draws ``n`` samples uniformly with replacement and returns the drawn
    rows with ``weight`` = times drawn (rows never drawn are left out).

    Training on drawn rows weighted by their counts minimises the same loss
    as training on the ``n`` drawn copies, without materialising them.
    Samples are numbered per symbol in ts order.
    """
    spark = samples.sparkSession
    counts = samples.groupBy("symbol").agg(F.count(F.lit(1)).alias("_m"))
    w = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_m").over(w), F.lit(0)))
    total = offsets.agg(F.sum("_m")).first()[0] or 0
    if total == 0:
        return samples.withColumn("weight", F.lit(0.0)).limit(0)
    from barwise.functions.scans import ROW, number_rows

    numbered = number_rows(samples, ["symbol"], "ts").join(offsets.select("symbol", "_off"), "symbol")
    numbered = numbered.withColumn("_gp", F.col("_off") + F.col(ROW)).drop(ROW, "_off")
    draws = spark.range(n).select(F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(int(total))).alias("_gp"))
    weights = draws.groupBy("_gp").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return numbered.join(weights, "_gp").drop("_gp")


def draw_weights_by_position(train: DataFrame, n: int, seed: int) -> DataFrame:
    """As :func:`draw_weights` for training rows that already carry their
    per-symbol position ``_row`` and the symbol's row count ``_n_train``
    (from :func:`barwise.operators.windows.holdout_split`), so no second
    numbering pass is needed."""
    spark = train.sparkSession
    counts = train.select("symbol", F.col("_n_train").alias("_m")).distinct()
    w = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_m").over(w), F.lit(0)))
    total = offsets.agg(F.sum("_m")).first()[0] or 0
    if total == 0:
        return train.withColumn("weight", F.lit(0.0)).limit(0)
    positioned = train.join(offsets.select("symbol", "_off"), "symbol").withColumn("_gp", F.col("_off") + F.col("_row"))
    draws = spark.range(n).select(F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(int(total))).alias("_gp"))
    weights = draws.groupBy("_gp").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return positioned.join(weights, "_gp").drop("_gp", "_off")
