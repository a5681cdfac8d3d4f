"""The scoring service's class probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def clean_scores(scores: DataFrame) -> DataFrame:
    """One score row per ``(symbol, ts)``, with ``probs`` as ``array<double>``.

    Only rows of the greatest ``model_version`` count, even if none of them is
    valid. A row is valid if it holds exactly three probabilities, none null or
    NaN. Invalid rows beside a valid one change nothing; of several valid rows
    the one with the larger first probability wins, then the larger second,
    then the larger third. Without a valid row there is no score.
    """
    probs = F.col("probs").cast("array<double>")
    valid = F.coalesce((F.size(probs) == 3) & ~F.exists(probs, lambda p: p.isNull() | F.isnan(p)), F.lit(False))
    best = scores.groupBy("symbol", "ts").agg(
        F.max(F.struct("model_version", valid.alias("valid"), F.when(valid, probs).alias("probs"))).alias("b")
    )
    return best.filter("b.valid").select("symbol", "ts", "b.model_version", "b.probs")
