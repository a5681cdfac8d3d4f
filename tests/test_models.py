import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwise.operators import models as mdl
from barwise.operators import networks
from barwise.operators import windows as win


def _planted(spark, n=600, seed=4):
    """Made-up windows whose label follows the sign of one feature."""
    rng = np.random.default_rng(seed)
    rows = []
    t0 = dt.datetime(2026, 1, 1)
    for i in range(n):
        x = rng.normal(size=(5, 3))
        label = 1 if x[-1, 0] > 0.3 else (2 if x[-1, 0] < -0.3 else 0)
        rows.append(("A" if i % 2 else "B", t0 + dt.timedelta(minutes=i), x.tolist(), label))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["symbol", "ts", "x", "label"]),
                                 "symbol string, ts timestamp, x array<array<double>>, label int")


def test_classifier_recovers_planted_signal(spark):
    ds = mdl.flat_features(win.holdout_split(_planted(spark), 0.2))
    model = mdl.fit_classifier(ds.filter(F.col("split") == "train"))
    m = {r.split: r for r in mdl.class_metrics(mdl.predict_probs(model, ds), ["split"]).collect()}
    assert m["validation"].n == 120
    assert m["validation"].accuracy > m["validation"].majority_rate + 0.2
    assert m["validation"].cross_entropy > 0


def test_network_gradients_equal_finite_differences():
    rng = np.random.default_rng(2)
    x, label = rng.normal(size=(7, 4)), rng.integers(0, 3, 7)
    network = [a.astype(float) + 0.01 for a in networks.new_network(4, 5)]

    def loss():
        return -np.log(networks.class_probabilities(network, x)[1][np.arange(7), label]).mean()

    for a, gradient in zip(network, networks.gradients(network, x, label)):
        for at in np.ndindex(a.shape):
            a[at] += 1e-6
            up = loss()
            a[at] -= 2e-6
            assert abs((up - loss()) / 2e-6 - gradient[at]) < 1e-6
            a[at] += 1e-6


def test_network_learns_and_its_settings_matter(spark):
    ds = win.holdout_split(_planted(spark, n=1500), 0.2).cache()
    train, valid = ds.filter("split = 'train'"), ds.filter("split = 'validation'")

    def fitted(hidden_units, learning_rate):
        network = networks.fit_network(train, 15, hidden_units, learning_rate, epochs=6, partitions=2)
        return network, mdl.class_metrics(mdl.score_windows(valid, networks.predictor(network), "x", 15), []).first()

    network, m = fitted(16, 0.01)
    assert m.accuracy > m.majority_rate + 0.3
    again, _ = fitted(16, 0.01)
    assert all(np.array_equal(a, b) for a, b in zip(network, again))
    assert fitted(16, 0.0001)[1].cross_entropy > m.cross_entropy + 0.1
    assert fitted(2, 0.01)[1].cross_entropy != m.cross_entropy
    untouched = networks.fit_network(train.limit(0), 15, 4, 0.01, epochs=2)
    assert all(np.array_equal(a, b) for a, b in zip(untouched, networks.new_network(15, 4)))


def test_draw_weights_count_exactly_n(spark):
    ds = _planted(spark, n=200)
    drawn = mdl.draw_weights(ds, 5000, seed=9)
    assert drawn.agg(F.sum("weight")).first()[0] == 5000
    again = mdl.draw_weights(ds, 5000, seed=9).select("symbol", "ts", "weight").orderBy("symbol", "ts").collect()
    assert again == drawn.select("symbol", "ts", "weight").orderBy("symbol", "ts").collect()


def test_batched_scoring_matches_numpy(spark):
    rng = np.random.default_rng(1)
    z = rng.normal(size=(30, 45, 12))
    df = spark.createDataFrame([(i, z[i].tolist()) for i in range(30)], "i int, z array<array<double>>")
    make = mdl.linear_softmax_model()
    got = np.array([r.probs for r in mdl.score_windows(df, make).orderBy("i").collect()])
    exp = make()(z.reshape(30, -1))
    np.testing.assert_allclose(got, exp, rtol=1e-12)
    np.testing.assert_allclose(got.sum(axis=1), 1.0)


def test_draws_by_position_equal_plain_draws(spark):
    ds = _planted(spark, n=300)
    split = win.holdout_split(ds, 0.2, keep_position=True)
    train = split.filter(F.col("split") == "train")
    a = mdl.draw_weights_by_position(train, 4000, seed=3).select("symbol", "ts", "weight").orderBy("symbol", "ts").collect()
    b = mdl.draw_weights(train.drop("_row", "_n_train"), 4000, seed=3).select("symbol", "ts", "weight").orderBy("symbol", "ts").collect()
    assert a == b and sum(r.weight for r in a) == 4000
