"""Model scoring, training and training-parameter search jobs."""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barwise.operators import models as mdl
from barwise.operators import windows as win
from barwise.operators.signals import class_votes
from barwise.operators.trials import BATCH_BYTES, Trial, series_table
from barwise.plans import inputs
from barwise.session import input_fingerprint, read_table, work_dir

TRIAL_THREADS = 4
SEARCH_SAMPLES = 150_000
# Part of the name of stored search results; change it when the way a trial
# is scored changes, so that stale results are not resumed.
SEARCH_VERSION = "trial-network-2"


def score_windows(spark: SparkSession, data_dir: str, make_predict_fn=None) -> DataFrame:
    """Live-form standardised 45 × 12 windows scored in Arrow batches."""
    make = make_predict_fn or mdl.linear_softmax_model()
    z = win.zscore_windows(inputs.history(spark, data_dir), win.PRESETS["full"].columns, 45, True)
    return mdl.score_windows(z, make).select("symbol", "ts", "probs")


def offline_window_scoring(spark: SparkSession, data_dir: str, make_predict_fn=None) -> DataFrame:
    """Scores every training-form window of the history once and stores the
    model votes for the strategy search to reuse."""
    make = make_predict_fn or mdl.linear_softmax_model()
    hist = inputs.history(spark, data_dir)
    wins = win.feature_windows(hist, win.PRESETS["full"].columns, 45, False)
    z = win.with_zscore(wins, "x", "z", 12)
    scored = mdl.score_windows(z, make).select(
        "symbol", "ts", F.lit("offline").alias("model_version"), "probs"
    )
    votes = class_votes(scored).select("symbol", "ts", "probs", "vote", "confidence", "meta")
    path = os.path.join(work_dir(spark, "offline_scores"), "votes")
    votes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where classifiers trained on this history are kept."""
    return work_dir(spark, f"signal_model-{input_fingerprint(spark, data_dir, ['history_rows'], 'logreg-1')}", fresh=False)


def signal_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trains a three-class classifier on the full-preset windows (training
    split only) and reports metrics per split. The model is saved with its
    feature order and window length, for live votes and backtests."""
    preset = win.PRESETS["full"]
    ds = win.training_set(inputs.history(spark, data_dir), "full")
    split = mdl.flat_features(win.holdout_split(ds, 0.1))
    root = work_dir(spark, "signal_model")
    data_path = os.path.join(root, "samples")
    split.write.parquet(data_path)
    split = spark.read.parquet(data_path)
    train = split.filter(F.col("split") == "train")
    if train.limit(1).count() == 0:
        # Too little history for a single window: report empty splits.
        empty = spark.createDataFrame(
            [(s, 0, None, None, None) for s in ("train", "validation")],
            "split string, n bigint, majority_rate double, accuracy double, cross_entropy double",
        )
        return empty
    model = mdl.fit_classifier(train)
    mdl.save_classifier(model, out_dir or _model_folder(spark, data_dir), preset.columns, preset.length,
                        horizon=preset.horizon, classes=["flat", "up", "down"])
    names = spark.createDataFrame([("train",), ("validation",)], "split string")
    metrics = names.join(mdl.class_metrics(mdl.predict_probs(model, split), ["split"]), "split", "left").select(
        "split", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "majority_rate", "accuracy", "cross_entropy"
    )
    metrics.write.parquet(os.path.join(root, "metrics"))
    return spark.read.parquet(os.path.join(root, "metrics"))


def signal_model(spark: SparkSession, data_dir: str) -> mdl.SavedClassifier | None:
    """The newest saved classifier for this history; one is trained only if
    there is none. None if the history is too short to train on."""
    preset, folder = win.PRESETS["full"], _model_folder(spark, data_dir)
    if not mdl.saved_classifiers(spark, folder):
        signal_model_training(spark, data_dir)
    saved = mdl.saved_classifiers(spark, folder)
    return mdl.load_classifier(spark, saved[-1], preset.columns, preset.length) if saved else None


def history_votes(spark: SparkSession, data_dir: str, model: mdl.SavedClassifier | None) -> DataFrame:
    """The saved classifier's vote on each bar of the history, from the rows before
    it, as in training. No model gives no votes."""
    preset = win.PRESETS["full"]
    windows = win.feature_windows(inputs.history(spark, data_dir), preset.columns, preset.length, False)
    if model is None:
        return windows.select("symbol", "ts", F.lit(0).alias("vote")).limit(0)
    z = win.with_zscore(windows, "x", "z", len(preset.columns)).withColumn("z", F.col("z").cast("array<array<float>>"))
    scored = mdl.predict_probs(model.classifier, mdl.flat_features(z, "z")).withColumn("model_version", F.lit(model.path))
    return class_votes(scored).select("symbol", "ts", "probs", "vote", "confidence", "meta")


def run_trial(blocks: DataFrame, trial: dict, samples: int = SEARCH_SAMPLES) -> dict:
    """One candidate over the stored blocks: windows of its length, z-score,
    label, time split, sampled training and validation accuracy."""
    data = Trial(blocks, trial, samples)
    try:
        result = {"trial_id": int(trial["trial_id"]), "n_valid": data.n_valid, "majority_rate": None, "val_accuracy": None}
        if data.n_valid:
            network = data.fit(int(trial["hidden_units"]), float(trial["learning_rate"]), int(trial["epochs"]))
            result["majority_rate"], accuracy = data.validate(network)
            result["val_accuracy"] = accuracy if data.n_train else None
        return result
    finally:
        data.close()


def model_search(spark: SparkSession, data_dir: str, threads: int = TRIAL_THREADS) -> DataFrame:
    """Ranks candidate training settings by validation accuracy.

    The history is stored once in blocks from which every trial cuts its
    windows. Each trial then runs as its own distributed job (a few at a time
    from driver threads); each finished trial is stored, and a restarted
    search skips trials already stored.
    """
    key = input_fingerprint(spark, data_dir, ["history_rows", "training_trials"], SEARCH_VERSION)
    root = work_dir(spark, f"model_search-{key}", fresh=False)
    trials = [r.asDict() for r in read_table(spark, data_dir, "training_trials").collect()]
    base_path = os.path.join(root, "base")
    if not _exists(spark, os.path.join(base_path, "_SUCCESS")):
        max_len = max(int(t["window_length"]) for t in trials)
        furthest = max(int(t["horizon"]) for t in trials)
        series_table(inputs.history(spark, data_dir), max_len, furthest).write.partitionBy("deal").mode("overwrite").parquet(base_path)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    base = spark.read.parquet(base_path)
    longest = base.agg(F.max(F.col("rows")[F.size("rows") - 1]["_row"])).first()[0]
    longest = 0 if longest is None else longest + 1

    def work(trial: dict) -> str:
        # Stored results are reused only for the very same trial settings.
        digest = hashlib.sha1(repr(sorted(trial.items())).encode()).hexdigest()[:12]
        path = os.path.join(root, f"trial={int(trial['trial_id']):06d}-{digest}")
        if not _exists(spark, os.path.join(path, "_SUCCESS")):
            if longest <= int(trial["window_length"]) + int(trial["horizon"]):
                # No series is long enough for one window and its label.
                res = {"trial_id": int(trial["trial_id"]), "n_valid": 0, "majority_rate": None, "val_accuracy": None}
            else:
                res = run_trial(base, trial)
            spark.createDataFrame([res], "trial_id long, n_valid long, majority_rate double, val_accuracy double") \
                .coalesce(1).write.mode("overwrite").parquet(path)
        return path

    with ThreadPoolExecutor(max_workers=threads) as pool:
        paths = list(pool.map(work, trials))
    done = spark.read.parquet(*paths)
    w = Window.orderBy(F.col("val_accuracy").desc_nulls_last(), F.col("trial_id"))
    return done.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "trial_id", "n_valid", "majority_rate", "val_accuracy", "rank"
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
