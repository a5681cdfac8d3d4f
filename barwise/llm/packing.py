"""Pack whole documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths reaches the driver (one row per length).
A plan of length patterns is made from it, and every piece finds its place by
its rank among the pieces of the same length, so no task holds more than its
own rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.encoding import tokenizer_file, word_encoder
from barwise.llm.length_patterns import Plan, make_plan

CAPACITY = 2048
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID, keep_ids: bool = False) -> DataFrame:
    """Token ids of every document, cut only where it exceeds ``capacity``.

    A document's ids end with ``end_id``; a null text counts as empty. Returns
    doc_id, piece (from 0), start (ids of the document before the piece),
    length, ids_crc32 (of the ids as little-endian unsigned 32-bit integers)
    and, if asked for, those bytes as ``ids``. ``tokenizer_path`` names a file
    present on every machine; white space must separate its tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, False)
        for batch in batches:
            ids, first = encoder.encode(batch.column("text"))
            length = np.diff(first) + 1
            stop = np.cumsum(length)
            joined = np.full(int(stop[-1]) if len(stop) else 0, end_id, "<u4")
            inner = np.ones(len(joined), bool)
            inner[stop - 1] = False
            joined[inner] = ids
            pieces = -(-length // capacity)
            piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            size = np.minimum(np.repeat(length, pieces) - start, capacity)
            begin = np.repeat(stop - length, pieces) + start
            data = memoryview(joined.tobytes())
            cuts = [data[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), size.tolist())]
            columns = {
                "doc_id": np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), pieces),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": size,
                "ids_crc32": np.array([zlib.crc32(c) for c in cuts], np.int64),
            }
            if keep_ids:
                columns["ids"] = pa.array([bytes(c) for c in cuts], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _slots(plan: Plan) -> pd.DataFrame:
    """Where the pieces of each length go: ranks from ``low`` to ``high`` fill
    ``times`` places in each sequence from ``sequence`` on, at ``place``."""
    first = np.cumsum(plan.copies) - plan.copies
    before = np.cumsum(plan.parts, axis=1) - plan.parts
    row, column = np.nonzero(plan.parts)
    table = pd.DataFrame({"length": plan.parts[row, column], "sequence": first[row], "place": before[row, column], "copies": plan.copies[row]})
    table = table.groupby(["length", "sequence", "copies"], as_index=False).agg(place=("place", "min"), times=("place", "size"))
    table["high"] = (table.copies * table.times).groupby(table.length).cumsum()
    table["low"] = table.high - table.copies * table.times
    return table.drop(columns="copies").astype("int64")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every piece of at most ``capacity`` tokens.

    ``pieces`` needs doc_id, piece and length and should be a stored table, as
    it is read several times. Every sequence is filled from offset 0 without
    gaps. An empty table stays empty.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().where(F.col("length").between(1, capacity)).collect()
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram:
        counts[length] = count
    slots = F.broadcast(spark.createDataFrame(_slots(make_plan(counts, capacity)), "length long, sequence long, place long, times long, high long, low long"))
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = pieces.select("doc_id", "piece", "length", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).alias("share"))
    before = small.groupBy("length", "share").count().withColumn("before", F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")).drop("count")
    inside = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece"))
    ranked = small.withColumn("inside", inside).join(before, ["length", "share"]).withColumn("rank", F.col("before") + F.col("inside") - 1)
    rank = F.col("rank") - F.col("low")
    placed = ranked.join(slots, (ranked["length"] == slots["length"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))).select(
        "doc_id",
        "piece",
        (F.col("sequence") + F.expr("(rank - low) div times")).alias("sequence_id"),
        (F.col("place") + rank % F.col("times") * ranked["length"]).alias("offset"),
    )
    return pieces.join(placed, ["doc_id", "piece"])


def packed_documents(docs: DataFrame, tokenizer_path: str, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents (unique ``doc_id``, ``text``) and place every piece in a sequence."""
    tables.prepare(docs.sparkSession)
    return pack(tables.stored(token_pieces(docs, tokenizer_path, keep_ids=keep_ids), "pieces"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training sequence of 2048 tokens holds each piece of each document, and where."""
    return packed_documents(tables.documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))
