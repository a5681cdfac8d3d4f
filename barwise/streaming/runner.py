"""Running file streams with checkpointed, replay-safe micro-batch writers.

Every stream here writes through ``foreachBatch`` into folders named after
the micro-batch id. A batch that is replayed after a failure overwrites its
own folder, so results are written exactly once per batch id, and the
checkpoint makes a restarted query resume after the last committed batch.
Keyed upserts are stored as such per-batch logs and merged on read with an
order-insensitive rule (for example "latest poll wins"), so the merged
table never depends on how the input was cut into micro-batches.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType | str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files with a fixed schema. A path naming a
    single file is read through a one-file glob (file streams list folders)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    target = path
    if os.path.isfile(path) or (path.endswith(".parquet") and not os.path.isdir(path)):
        target = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(target)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available now in micro-batches, then stops."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_stateful(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """As ``run_available``, for streams that keep keyed state in Spark's state store."""
    conf = stream.sparkSession.conf
    name = "spark.sql.streaming.stateStore.providerClass"
    before = conf.get(name)
    conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        conf.set(name, before)


def latest_rows(log: DataFrame, *keys: str) -> DataFrame:
    """Of all versions of a row in a ``BatchLog`` the one of the latest batch."""
    names = [name for name in log.columns if name not in (*keys, "batch")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*names), "batch").alias("row")).select(*keys, "row.*")


class BatchLog:
    """Per-micro-batch output folders ``<root>/batch=<id>``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def path(self, batch_id: int) -> str:
        return os.path.join(self.root, f"batch={int(batch_id):012d}")

    def write(self, df: DataFrame, batch_id: int, partition_by: list[str] | None = None) -> None:
        w = df.select([f.name for f in self.schema.fields]).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        return self.spark.read.schema(self.schema).parquet(self.path(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """All batches (or those with id below ``before``), with a ``batch``
        column."""
        from pyspark.sql.types import LongType, StructField

        full = StructType(list(self.schema.fields) + [StructField("batch", LongType(), True)])
        ids = self.batch_ids()
        if before is not None:
            ids = [i for i in ids if i < before]
        if not ids:
            return self.spark.createDataFrame([], full)
        paths = [self.path(i) for i in ids]
        return self.spark.read.schema(full).option("basePath", self.root).parquet(*paths)

    def batch_ids(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)
