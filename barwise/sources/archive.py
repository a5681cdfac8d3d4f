"""Training-set archive: float32 windows and int8 labels as compressed Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRAINING_SET_SCHEMA = StructType(
    [
        StructField("preset", StringType(), True),
        StructField("symbol", StringType(), True),
        StructField("ts", TimestampType(), True),
        StructField("x", ArrayType(ArrayType(FloatType(), True), True), True),
        StructField("label", ByteType(), True),
    ]
)


def write_training_set(ds: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Stores a training set partitioned by preset, zstd-compressed; rows of
    a symbol and day stay together in time order."""
    (
        ds.select([F.col(f.name).cast(f.dataType) for f in TRAINING_SET_SCHEMA.fields])
        .repartition("preset", "symbol", F.to_date("ts"))
        .sortWithinPartitions("symbol", "ts")
        .write.mode(mode)
        .option("compression", "zstd")
        .partitionBy("preset")
        .parquet(path)
    )


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    """Reads a stored training set back with the fixed schema."""
    return spark.read.schema(TRAINING_SET_SCHEMA).parquet(path).select(
        [f.name for f in TRAINING_SET_SCHEMA.fields]
    )


def record_counts(ds: DataFrame) -> DataFrame:
    """Row counts per preset and label, stored beside the archive."""
    return ds.groupBy("preset", "label").agg(F.count(F.lit(1)).alias("rows"))
