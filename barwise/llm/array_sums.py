"""Sum large arrays that tasks have filled, without meeting in one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of an array that travel as one row.
PART_BYTES = 1 << 17


def array_parts(values: np.ndarray) -> pa.RecordBatch:
    """An array as rows (part, bits) of at most ``PART_BYTES``."""
    data = memoryview(np.ascontiguousarray(values).tobytes())
    parts = [bytes(data[a : a + PART_BYTES]) for a in range(0, len(data), PART_BYTES)]
    return pa.RecordBatch.from_pydict({"part": np.arange(len(parts), dtype=np.int32), "bits": pa.array(parts, pa.binary())})


def summed(parts: DataFrame, shape: tuple[int, ...], dtype: str, sum_dtype: str) -> np.ndarray:
    """Element-wise sum of the arrays behind ``array_parts`` rows.

    Each part is summed by one task, a row at a time; the driver gets one array
    of the given shape, however many tasks took part.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, bits in zip(batch.column("part").to_pylist(), batch.column("bits")):
                total[part] = total.get(part, 0) + np.frombuffer(bits.as_buffer(), dtype).astype(sum_dtype)
        yield pa.RecordBatch.from_pydict({"part": pa.array(total, pa.int32()), "bits": pa.array([v.tobytes() for v in total.values()], pa.binary())})

    rows = sorted(parts.select("part", "bits").repartition("part").mapInArrow(add, "part int, bits binary").collect())
    if not rows:
        return np.zeros(shape, sum_dtype)
    return np.frombuffer(b"".join(r.bits for r in rows), sum_dtype).reshape(shape)
