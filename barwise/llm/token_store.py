"""Compressed token-id shards of a corpus, in document order.

A shard holds the ids of consecutive documents (about a million ids) as a pair
grammar, with the documents' ids and token counts. Shards are rows of a Parquet
table, so they can live in any store that Spark writes to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.encoding import tokenizer_file, word_encoder
from barwise.llm.pair_grammar import Grammar, compress, read_range

SHARD_IDS = 1 << 20


def _shard(doc_ids: list[np.ndarray], counts: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    docs, count, joined = np.concatenate(doc_ids), np.concatenate(counts), np.concatenate(ids)
    return pa.RecordBatch.from_pydict(
        {
            "first_doc": [int(docs[0])],
            "n_ids": [len(joined)],
            "doc_ids": pa.array([docs.tolist()], pa.list_(pa.int64())),
            "n_tokens": pa.array([count.tolist()], pa.list_(pa.int64())),
            "grammar": pa.array([compress(joined).to_bytes()], pa.binary()),
        }
    )


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Encode every document and write the shards to a new table at ``path``.

    Shards follow ascending ``doc_id``; each document's ids end with
    ``end_id``, and a null text counts as empty. The tokenizer must be
    byte-level, as white space is part of its tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path, True)
        doc_ids, counts, parts, held = [], [], [], 0
        for batch in batches:
            ids, first = encoder.encode(batch.column("text"))
            doc_ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            counts.append(np.diff(first) + 1)
            parts.append(np.insert(ids, first[1:], end_id))
            held += len(parts[-1])
            if held >= SHARD_IDS:
                yield _shard(doc_ids, counts, parts)
                doc_ids, counts, parts, held = [], [], [], 0
        if held:
            yield _shard(doc_ids, counts, parts)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "first_doc long, n_ids long, doc_ids array<long>, n_tokens array<long>, grammar binary").write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = read_range(Grammar.from_bytes(batch.column("grammar")[row].as_py())).astype("<u4")
            count = batch.column("n_tokens")[row].values.to_numpy()
            stop = np.cumsum(count)
            data = memoryview(ids.tobytes())
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_ids")[row].values,
                    "start": batch.column("before")[row].as_py() + stop - count,
                    "n_tokens": count,
                    "ids": pa.array([bytes(data[4 * (b - n) : 4 * b]) for n, b in zip(count.tolist(), stop.tolist())], pa.binary()),
                }
            )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a shard table: doc_id, start (ids of all documents before
    it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    shards = spark.read.parquet(path)
    before = shards.select("first_doc", (F.sum("n_ids").over(Window.orderBy("first_doc")) - F.col("n_ids")).alias("before"))
    return shards.join(F.broadcast(before), "first_doc").select("doc_ids", "n_tokens", "grammar", "before").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, read it back and give each document's place and checksum."""
    path = tables.new_path(spark, "token-shards")
    write_shards(tables.documents(spark, data_dir), path, tokenizer_file("byte_bpe_50k.json"))
    return read_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
