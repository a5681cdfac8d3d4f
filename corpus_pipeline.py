"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before kept, written as Parquet,
and returns a table with the same columns; the last one returns where each piece
of each document lies in the training sequences, with its token ids.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from barwise.llm import decontamination, near_duplicates, packing, personal_data, quality, tables
from barwise.llm.encoding import tokenizer_file


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    judged = quality.judged_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return docs.join(judged.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its shingles."""
    groups = near_duplicates.near_duplicate_components(docs, percent=80)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.benchmark_leaks(docs, spark.read.parquet(posixpath.join(sf_dir, "benchmark.parquet")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return personal_data.masked_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and place them in sequences of 2048 tokens."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True)


STAGES = [
    ("quality rules", keep_readable),
    ("near-duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the ``documents`` table of a folder."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
