"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes: UTC session time and AQE on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (grouped pandas steps).

    The package is zipped once per session and added with ``addPyFile`` so
    that executors on other machines can unpickle functions defined here.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="barwise-pkg-")
    archive = os.path.join(out_dir, "barwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the cluster's shared checkpoint directory.

    The location comes from ``spark.checkpoint.dir``. When it is unset and
    Spark runs in local mode, a temporary folder is used and recorded in the
    session; on a cluster an unset setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    ``fresh`` gives a new sub-folder per call; otherwise the same path is
    returned for the same name, which lets a restarted job resume.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="barwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return os.path.join(base, "barwise", leaf)


def table_path(data_dir: str, table: str) -> str:
    """Path of one Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str):
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, table))


def input_fingerprint(spark: SparkSession, data_dir: str, tables: list[str], version: str = "") -> str:
    """A short digest of the named tables' files (paths, sizes and
    modification times) and a version tag, for naming stored results that a
    restarted job may reuse only when its inputs are unchanged."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [version]
    for t in sorted(tables):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, t))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{t}:missing")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
