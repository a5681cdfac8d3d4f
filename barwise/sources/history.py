"""The historical bar-and-indicator dataset that is replayed and trained on."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, functions as F

from barwise.functions.numeric import nan_to_null

TS_FORMAT = "yyyy-MM-dd HH:mm:ss"

EMA_COLUMNS = ["ema_10", "ema_20", "ema_40", "ema_80", "ema_160", "ema_320"]
INDICATOR_COLUMNS = EMA_COLUMNS + ["di_plus", "di_minus", "adx", "rsi", "macd", "atr_rel"]
REGIME_COLUMNS = [f"regime_prob_{i}" for i in range(7)]
VALUE_COLUMNS = ["close"] + INDICATOR_COLUMNS + REGIME_COLUMNS


def parse_ts(col):
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp in the (UTC) session zone;
    null when it does not parse."""
    return F.try_to_timestamp(col, F.lit(TS_FORMAT))


def load_history(raw: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed, deduplicated history and its quarantine.

    One row per ``(symbol, ts)``: exact repeats count once; a minute with
    differing rows is ambiguous and goes, with unparsable timestamps, to the
    quarantine (with a ``reason``). NaN becomes null. ``columns`` picks and
    orders the value columns (default all).

    The check is one aggregation keyed by ``(symbol, ts)`` comparing the
    smallest and largest row, so repeats collapse map-side.
    """
    cols = list(columns) if columns is not None else list(VALUE_COLUMNS)
    typed = raw.select(
        F.col("symbol"),
        F.col("ts_text"),
        parse_ts(F.col("ts_text")).alias("ts"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in VALUE_COLUMNS],
    )
    good = typed.filter(F.col("ts").isNotNull())
    row = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    grouped = good.groupBy("symbol", "ts").agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
    clean = grouped.filter(F.col("lo").eqNullSafe(F.col("hi"))).select(
        "symbol", "ts", *[F.col(f"lo.{c}").alias(c) for c in cols]
    )
    conflicts = grouped.filter(~F.col("lo").eqNullSafe(F.col("hi"))).select("symbol", "ts")
    quarantine = (
        good.join(conflicts, ["symbol", "ts"], "left_semi")
        .dropDuplicates()
        .withColumn("reason", F.lit("conflicting_minute"))
        .unionByName(
            typed.filter(F.col("ts").isNull()).withColumn("reason", F.lit("unparsable_ts"))
        )
    )
    return clean, quarantine


def history(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean history only (see :func:`load_history`)."""
    return load_history(raw, columns)[0]


def history_csv_schema():
    """The historical file's columns: symbol, text time and doubles."""
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType

    return StructType(
        [StructField("symbol", StringType()), StructField("ts_text", StringType())]
        + [StructField(c, DoubleType()) for c in VALUE_COLUMNS]
    )


def read_history_csv_file(spark, path: str, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Reads a headed CSV of the historical dataset with a fixed schema (no
    inference) and returns the clean history and its quarantine, as
    :func:`load_history`. Columns are matched by header name."""
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("nanValue", "NaN")
        .schema(history_csv_schema())
        .csv(path)
    )
    return load_history(raw, columns)


def write_history_csv(history_rows: DataFrame, path: str) -> None:
    """Writes raw history rows as headed CSV, one folder of part files."""
    history_rows.select([f.name for f in history_csv_schema().fields]).write.mode("overwrite").option(
        "header", True
    ).csv(path)
