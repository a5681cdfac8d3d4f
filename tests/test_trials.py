import numpy as np
import pandas as pd
from helpers import minutes
from pyspark.sql import functions as F

from barwise.operators import trials
from barwise.operators import windows as win
from barwise.plans.model_jobs import run_trial


def _history(spark, rows):
    """A made-up history of two symbols, with some unknown values."""
    rng = np.random.default_rng(5)
    parts = []
    for symbol, n in (("A", rows), ("B", rows // 2)):
        values = {c: rng.normal(size=n) for c in trials.FEATURES} | {"close": 100 + rng.normal(size=n).cumsum(), "atr_rel": rng.uniform(0.001, 0.01, n)}
        parts.append(pd.DataFrame({"symbol": symbol, "ts": minutes(n), **values}))
    frame = pd.concat(parts)
    schema = "symbol string, ts timestamp, " + ", ".join(f"{c} double" for c in frame.columns[2:])
    gap = F.minute("ts") + 60 * F.hour("ts") == 300
    return spark.createDataFrame(frame, schema).withColumn("rsi", F.when(~gap, F.col("rsi")))


def _scratch_bytes(spark):
    """Size of what Spark holds on local disks for shuffles and stored tables."""
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).length() for i in range(files.size()))


def test_trial_samples_equal_the_training_set(spark, tmp_path):
    preset = win.PRESETS["full"]
    history = _history(spark, 1500).persist()
    split = win.holdout_split(win.training_set(history, "full"), 0.1).orderBy("symbol", "ts").toPandas()
    trials.series_table(history, 60, 9).write.partitionBy("deal").parquet(str(tmp_path / "blocks"))
    blocks = spark.read.parquet(str(tmp_path / "blocks"))
    trial = {"trial_id": 3, "window_length": preset.length, "horizon": preset.horizon, "atr_mult": preset.threshold, "hidden_units": 4, "learning_rate": 0.001, "epochs": 1}
    data = trials.Trial(blocks, trial, 5000)
    valid = split[split.split == "validation"]
    assert (data.n_train, data.n_valid) == ((split.split == "train").sum(), len(valid))

    found = []
    for row in blocks.select("symbol", "_part", "rows").orderBy("symbol", "_part").toArrow().to_batches():
        for _, samples in data._samples([row]):
            found += [(x, samples.label[part]) for x, part in samples.windows(np.arange(len(samples.at)), preset.length)]
    x, label = (np.concatenate(parts) for parts in zip(*found))
    assert (label == split.label).all()
    np.testing.assert_allclose(x, np.array([np.concatenate(w) for w in split.x]), rtol=1e-4, atol=1e-5)

    network = data.fit(4, 0.001, 1)
    result = run_trial(blocks, trial, 5000)
    assert result["majority_rate"] == valid.label.value_counts().max() / len(valid)
    from barwise.operators.networks import class_probabilities

    right = class_probabilities(network, np.array([np.concatenate(w) for w in valid.x], np.float32))[1].argmax(axis=1) == valid.label
    assert abs(result["val_accuracy"] - right.mean()) < 0.01


def test_a_trial_keeps_no_windows_on_disk(spark, tmp_path):
    trials.series_table(_history(spark, 4000), 80, 5).write.partitionBy("deal").parquet(str(tmp_path / "blocks"))
    trial = {"trial_id": 1, "window_length": 80, "horizon": 5, "atr_mult": 1.0, "hidden_units": 4, "learning_rate": 0.001, "epochs": 2}
    before = _scratch_bytes(spark)
    assert run_trial(spark.read.parquet(str(tmp_path / "blocks")), trial, 3000)["n_valid"] > 500
    assert _scratch_bytes(spark) - before < 1_000_000  # all windows take 45 MB
