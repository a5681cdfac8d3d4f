"""Loading the source tables of a data folder into the shapes jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.session import read_table
from barwise.sources.bars import completed_bars
from barwise.sources.history import history as clean_history
from barwise.sources.scores import clean_scores
from barwise.sources.weights import parse_weight_files


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed one-minute bars of the broker polls (prices and tick volume)."""
    return completed_bars(read_table(spark, data_dir, "bar_polls"), columns=("open", "high", "low"))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean historical dataset."""
    return clean_history(read_table(spark, data_dir, "history_rows"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned model scores, one per (symbol, ts)."""
    return clean_scores(read_table(spark, data_dir, "model_scores"))


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid weight-file version as (version, regime, expert, weight) rows."""
    return parse_weight_files(read_table(spark, data_dir, "weight_files"))


def bus_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bus_log")
