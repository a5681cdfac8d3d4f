"""Live votes of a saved classifier against one batch run over all polls."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import stream_files

from barwise.operators import models, windows
from barwise.sources.bars import completed_bars
from barwise.streaming.model_votes import ModelVoteStream, bar_votes

FULL = windows.PRESETS["full"]


@pytest.fixture(scope="module")
def model(spark):
    """A classifier fitted on made-up windows whose class is the sign of their last close."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, FULL.length, len(FULL.columns)))
    last = x[:, -1, 0]
    label = np.where(last > 0.4, 1, np.where(last < -0.4, 2, 0))
    rows = [(a.tolist(), int(b)) for a, b in zip(x, label)]
    fitted = models.fit_classifier(models.flat_features(spark.createDataFrame(rows, "x array<array<double>>, label int")), reg=0.1)
    root = tempfile.mkdtemp(prefix="models-")
    path = models.save_classifier(fitted, root, FULL.columns, FULL.length)
    assert models.saved_classifiers(spark, root)[-1].endswith(path)
    return models.load_classifier(spark, path, FULL.columns, FULL.length)


def test_a_model_for_other_windows_is_refused(spark, model):
    with pytest.raises(ValueError):
        models.load_classifier(spark, model.path, FULL.columns[::-1], FULL.length)
    with pytest.raises(ValueError):
        models.load_classifier(spark, model.path, FULL.columns, 44)


def test_votes_equal_one_batch_run(spark, model, data_root):
    """Also with polls that come later than the bars in the state reach back."""
    path = os.path.join(data_root, "sf0.01", "bar_polls.parquet")
    polls = pq.read_table(path)
    late = np.arange(polls.num_rows) % 97 == 5
    source = stream_files(pa.concat_tables([polls.filter(pa.array(~late)), polls.filter(pa.array(late))]), 3)
    arrived, root = tempfile.mkdtemp(prefix="polls-"), tempfile.mkdtemp(prefix="votes-")
    for part in (slice(0, 2), slice(2, 3)):
        for name in sorted(os.listdir(source))[part]:
            os.link(os.path.join(source, name), os.path.join(arrived, name))
        job = ModelVoteStream(spark, root, model, late=20)
        job.run(arrived, max_files_per_trigger=1)
    assert job.bars.changes.read().filter("kind = 'late'").count() > 0
    got = job.table().toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    bars = completed_bars(spark.read.parquet(path), strict_validity=True)
    expected = bar_votes(bars, model).toPandas().sort_values(["symbol", "ts"]).reset_index(drop=True)
    counts = bars.groupBy("symbol").count().toPandas()
    assert len(got) == len(expected) == (counts["count"] - 44).clip(lower=0).sum()
    for name in ("p_flat", "p_up", "p_down"):
        np.testing.assert_allclose(got[name], expected[name], atol=1e-7)
    np.testing.assert_allclose(got[["p_flat", "p_up", "p_down"]].sum(axis=1), 1, atol=1e-9)
    assert list(got.vote) == list(expected.vote) and set(got.vote) == {-1, 0, 1}
    assert job.messages.read().select("msg_id").distinct().count() >= len(got)
