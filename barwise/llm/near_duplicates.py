"""Near-duplicate documents: a Hamming join of min-hash signatures.

Documents are sets of five-word shingles. Two documents are linked when
intersection / union of their sets reaches the threshold; linked documents,
directly or through others, form a component.

How links are found:

1. Each distinct set gets a signature of 40 min-hash symbols of 16 bits. The
   symbols are split into 8 chunks of 5. Two signatures that differ in at most
   15 symbols have, by the pigeonhole principle, a chunk with at most one
   difference. So each chunk is indexed once for every symbol that may be
   wrong, with that symbol left out; equal index keys give every pair within
   the signature distance. At similarity 0.85 a pair differs in 6 symbols on
   average, and fewer than one pair in a million shares no key.
2. Sets that share a key are compared with the key's smallest document, the
   centre. This takes as many comparisons as there are keys, however large a
   group of copies is.
3. Two sets around a centre that are both linked with it need no comparison.
   The others are compared in blocks, using only how each set differs from the
   centre. Blocks of one large group run as separate tasks.

All comparisons use the full sets of shingle hashes (64 bits).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.components import component_labels
from barwise.llm.words import mix, shingles, split_words, text_runs

SHINGLE_WORDS = 5
CHUNKS, CHUNK_SYMBOLS = 8, 5
#: Members of a group that are compared together in one task.
BLOCK = 256

_rng = np.random.default_rng(40)
_MULTIPLY = _rng.integers(1, 2**63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64) | np.uint64(1)
_FLIP = _rng.integers(1, 2**63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64)


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for run in text_runs(column):
        hashes, first = shingles(split_words(run), SHINGLE_WORDS)
        for i in range(len(run)):
            yield np.unique(hashes[first[i] : first[i + 1]])


def signature_symbols(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hash symbols (16 bits) of non-empty sets, one row per set."""
    joined = np.concatenate(sets)
    first = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), len(_MULTIPLY)), np.uint64)
    for k, (flip, multiply) in enumerate(zip(_FLIP, _MULTIPLY)):
        out[:, k] = np.minimum.reduceat((joined ^ flip) * multiply, first)
    return mix(out) & np.uint64(0xFFFF)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """For each chunk and each symbol left out of it, a hash of the rest."""
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_SYMBOLS):
            key = np.full(len(symbols), chunk * CHUNK_SYMBOLS + left_out + 1, np.uint64)
            for at in range(CHUNK_SYMBOLS):
                if at != left_out:
                    key = mix(key * np.uint64(0x10001) + symbols[:, chunk * CHUNK_SYMBOLS + at])
            keys.append(key)
    return np.stack(keys, axis=1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_shingle_sets(batch.column("text")))
        size = np.array([len(s) for s in sets], np.int64)
        ids = np.zeros((2, len(sets)), np.uint64)
        full = np.flatnonzero(size)
        keys = np.zeros((0, CHUNKS * CHUNK_SYMBOLS), np.uint64)
        if len(full):
            filled = [sets[i] for i in full]
            keys = index_keys(signature_symbols(filled))
            joined, first = np.concatenate(filled), np.cumsum([0] + [len(s) for s in filled[:-1]])
            ids[0, full] = np.add.reduceat(joined, first)
            ids[1, full] = np.add.reduceat(mix(joined ^ np.uint64(0x5851F42D)), first)
        offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, keys.shape[1], 0))]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(size), pa.array(ids[0].view(np.int64)), pa.array(ids[1].view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "keys"],
        )


def _linked(both: int | np.ndarray, either: int | np.ndarray, percent: int) -> bool | np.ndarray:
    return 100 * both >= percent * either


def _compare_with_centre(percent: int):
    """Link flag of each (centre, member) and the hashes that only one of them has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre_set = None, None
        for batch in batches:
            linked, size, apart = [], [], []
            centres, texts = batch.column("centre").to_pylist(), batch.column("centre_text")
            for i, member in enumerate(_shingle_sets(batch.column("text"))):
                if centres[i] != last:
                    last, centre_set = centres[i], next(_shingle_sets(texts.slice(i, 1)))
                differ = np.setxor1d(member, centre_set, assume_unique=True)
                total = len(member) + len(centre_set)
                linked.append(_linked((total - len(differ)) // 2, (total + len(differ)) // 2, percent))
                size.append(len(member))
                apart.append(differ.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("centre"), batch.column("member"), pa.array(linked, pa.bool_()), pa.array(size, pa.int64()), pa.array(apart, pa.binary())],
                names=["centre", "member", "linked", "size", "apart"],
            )

    return compare


def _compare_block(percent: int):
    """Links inside one block pair of a group, as a tree for each linked set of members."""

    def compare(block: pa.Table) -> pa.Table:
        member, size = block["member"].to_numpy(), block["size"].to_numpy()
        apart = [np.frombuffer(x.as_buffer(), np.uint64) for x in block["apart"]]
        n, length = len(apart), np.array([len(x) for x in apart])
        hashes, column = np.unique(np.concatenate(apart), return_inverse=True)
        row = np.repeat(np.arange(n), length)
        often = np.bincount(column, minlength=len(hashes)) > 1
        column, row = (np.cumsum(often) - 1)[column[often[column]]], row[often[column]]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(often.sum()), 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            has = np.zeros((n, 4096), np.float32)
            has[row[a:b], column[a:b] - low] = 1
            common += has @ has.T
        differ = length[:, None] + length[None, :] - 2 * common.astype(np.int64)
        total = size[:, None] + size[None, :]
        links = _linked((total - differ) // 2, (total + differ) // 2, percent)
        left, a, b = np.ones(n, bool), [], []
        for start in range(n):
            queue = [start] if left[start] else []
            left[start] = False
            while queue:
                found = np.flatnonzero(links[queue.pop()] & left)
                left[found] = False
                queue.extend(found.tolist())
                a.extend([member[start]] * len(found))
                b.extend(member[found])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _links(classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all linked sets, each named by its smallest document."""
    keys = classes.select("doc_id", F.explode("keys").alias("key"))
    centres = keys.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")).where("centre < last").drop("last")
    pairs = keys.join(centres, "key").where("doc_id <> centre").select("centre", F.col("doc_id").alias("member")).distinct()
    compared = tables.stored(
        pairs.join(texts.select(F.col("doc_id").alias("member"), "text"), "member")
        .join(texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")), "centre")
        .mapInArrow(_compare_with_centre(percent), "centre long, member long, linked boolean, size long, apart binary"),
        "compared",
    )
    groups = (
        compared.groupBy("centre")
        .agg(F.count_if("linked").alias("near"), F.count_if(~F.col("linked")).alias("far"))
        .where("far > 0 and near + far > 1")
        .select("centre", F.ceil(F.col("far") / BLOCK).cast("int").alias("far"), F.ceil(F.col("near") / BLOCK).cast("int").alias("near"))
    )
    mine = F.when(F.col("linked"), F.col("far") + F.pmod(F.xxhash64("member"), "near")).otherwise(F.pmod(F.xxhash64("member"), "far")).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("linked"), F.col("far")).otherwise(F.col("far") + F.col("near")) - 1)
    blocks = (
        compared.join(groups, "centre")
        .select("centre", "member", "size", "apart", mine.alias("mine"), F.explode(others).alias("other"))
        .select("centre", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "member", "size", "apart")
    )
    across = blocks.groupBy("centre", "i", "j").applyInArrow(_compare_block(percent), "a long, b long")
    return compared.where("linked").select(F.col("centre").alias("a"), F.col("member").alias("b")).union(across)


def near_duplicate_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Component of each document under links of at least ``percent`` similarity.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored. Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links, itself included) and kept (doc_id = component_id).

    A text of one to four words is a single shingle. A null text, or one
    without words, has no shingles and is linked with nothing. Equal sets are
    always linked, so exact copies share a component.
    """
    tables.prepare(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    described = tables.stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "signatures")
    same = described.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("same_as"), F.count("*").alias("copies"))
    copies = same.where("copies > 1").drop("copies")
    members = tables.stored(
        described.drop("keys").join(copies, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", F.coalesce("same_as", "doc_id").alias("same_as")), "members"
    )
    classes = described.select("doc_id", "keys").join(members.where("doc_id <> same_as").select("doc_id"), "doc_id", "left_anti")
    labels = component_labels(_links(classes, texts, percent)).withColumnRenamed("node", "same_as")
    component = F.coalesce("component", "same_as")
    return members.join(labels, "same_as", "left").select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one, at 85 % shared shingles, and which one of each group to keep."""
    return near_duplicate_components(tables.documents(spark, data_dir))
