"""Indicator jobs over the completed broker bars of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from barwise.operators.indicators import (
    INDICATOR_MATRIX_COLUMNS,
    ewm_column,
    indicator_matrix,
    relative_volume,
    true_range,
)
from barwise.plans import inputs
from barwise.session import work_dir


def _matrix(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    return indicator_matrix(inputs.bars(spark, data_dir), columns=cols).select("symbol", "ts", *cols)


def ewm_close(spark: SparkSession, data_dir: str, span: float = 20, lookback: int | None = 400) -> DataFrame:
    """Adjusted exponential mean of close per symbol (span 20, 400 rows)."""
    return ewm_column(inputs.bars(spark, data_dir), "close", span, lookback, out="ema")


def ema_fan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-mean moving-average fan of close."""
    return _matrix(spark, data_dir, ["ema_10", "ema_20", "ema_40", "ema_80", "ema_160", "ema_320"])


def ema_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main 20-span mean of close and its one-row change."""
    return _matrix(spark, data_dir, ["ema_main", "ema_slope"])


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative strength index with span-14 smoothing."""
    return _matrix(spark, data_dir, ["rsi"])


def rsi_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """RSI and its one-row change."""
    return _matrix(spark, data_dir, ["rsi", "rsi_velocity"])


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line (E_12 − E_26 of close)."""
    return _matrix(spark, data_dir, ["macd"])


def true_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """True range per bar."""
    return true_range(inputs.bars(spark, data_dir))


def atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average true range, absolute and relative to close."""
    return _matrix(spark, data_dir, ["atr", "atr_rel"])


def directional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plus and minus directional indicators."""
    return _matrix(spark, data_dir, ["di_plus", "di_minus"])


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average directional index and its one-row change."""
    return _matrix(spark, data_dir, ["adx", "adx_diff"])


def relative_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tick volume over its 20-row mean."""
    return relative_volume(inputs.bars(spark, data_dir))


def write_indicator_table(matrix: DataFrame, path: str) -> None:
    """Stores indicators as Parquet partitioned by symbol and UTC date, so
    readers of one symbol or day prune to its files."""
    (
        matrix.withColumn("date", F.to_date(F.col("ts")))
        .repartition("symbol", "date")
        .write.mode("overwrite")
        .partitionBy("symbol", "date")
        .parquet(path)
    )


def indicator_matrix_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """All eighteen indicators per bar, written as a symbol/date partitioned
    table and read back from it."""
    path = out_path or os.path.join(work_dir(spark, "indicator_table"), "indicators")
    matrix = indicator_matrix(inputs.bars(spark, data_dir)).select("symbol", "ts", *INDICATOR_MATRIX_COLUMNS)
    write_indicator_table(matrix, path)
    # The schema keeps symbols such as 005930 text: they are folder names here.
    return spark.read.schema(matrix.schema).parquet(path).select("symbol", "ts", *INDICATOR_MATRIX_COLUMNS)
