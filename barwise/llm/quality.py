"""Quality rules from how well public vocabularies fit a text.

A tokenizer cuts ordinary prose of its languages into few, varied tokens.
Shouting, symbol noise, tables and broken encodings need more tokens per
letter, fall back to single bytes or repeat the same tokens. Each document
gets three measures over its words:

* letters and digits per token,
* share of tokens that are single bytes,
* token entropy, relative to the largest possible for that many tokens.

For each language the quartiles of all documents give a band per measure; a
document outside a band is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.encoding import WordEncoder, tokenizer_file
from barwise.llm.words import TextRun, Words, mix, split_lines, split_words, text_runs

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Interquartile ranges that a band reaches beyond the quartiles.
REACH = 3.0
#: Least half-widths of the bands beyond the quartiles, for groups that hardly vary.
LEAST_WIDTH = {"chars_per_token": 0.1, "byte_share": 0.03, "entropy": 0.05}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0xC0, 256)]] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@lru_cache(maxsize=1)
def _piece_encoder(path: str) -> tuple[WordEncoder, np.ndarray]:
    """Encoder of a sentencepiece model and which of its ids are single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return WordEncoder(lambda words: model.encode(words, num_threads=1), False, split_words, []), is_byte


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive positions ``first``."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[first])


def _seen_before(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, how often it occurs, and whether this isn't the first time."""
    _, first, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(key), bool)
    again[first] = False
    return count[which], again


def _in_text(words: Words, at: np.ndarray | slice, values: np.ndarray) -> np.ndarray:
    return mix(values ^ mix(words.text[at].astype(np.uint64) + np.uint64(1)))


def surface_counts(run: TextRun) -> dict[str, np.ndarray]:
    """The counts named in ``_COUNTS`` for each text of a run."""
    words, lines = split_words(run, fold_case=False), split_lines(run)
    chars = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
    repeated = np.zeros(len(words.hash) + 2, bool)
    at = np.flatnonzero(words.text[2:] == words.text[:-2]) if len(words.hash) > 2 else np.zeros(0, np.int64)
    step = np.uint64(0xD6E8FEB86659FD93)
    window = (words.hash[at] * step + words.hash[at + 1]) * step + words.hash[at + 2]
    often = at[_seen_before(_in_text(words, at, window))[0] > 1]
    for k in range(3):
        repeated[often + k] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": _per_text(chars[words.end] - chars[words.start], words.first),
        "n_symbols": _per_text(_SYMBOL[run.data], run.offsets),
        "n_dup_lines": _per_text(_seen_before(_in_text(lines, slice(None), lines.hash))[1], lines.first),
        "n_repeat_words": _per_text(repeated[: len(words.hash)], words.first),
    }


def _measure(tokenizer_path: str):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, is_byte = _piece_encoder(tokenizer_path)
        for batch in batches:
            parts = list(text_runs(batch.column("text")))
            runs = [surface_counts(run) for run in parts]
            letters = np.concatenate([_per_text(_LETTER[run.data], run.offsets) for run in parts] or [np.zeros(0, np.int64)])
            out = {k: np.concatenate([r[k] for r in runs]).astype(np.int64) if runs else np.zeros(0, np.int64) for k in _COUNTS}
            ids, first = encoder.encode(batch.column("text"))
            n = np.diff(first)
            text = np.repeat(np.arange(len(n), dtype=np.int64), n)
            pair, count = np.unique(text * len(is_byte) + ids, return_counts=True)
            bits = np.bincount(pair // len(is_byte), count * np.log2(count), len(n))
            some = np.maximum(n, 2)
            out["chars_per_token"] = letters / np.maximum(n, 1)
            out["byte_share"] = _per_text(is_byte[ids], first) / np.maximum(n, 1)
            out["entropy"] = np.where(n > 1, (np.log2(some) - bits / some) / np.log2(some), 1.0)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang": batch.column("lang")} | out)

    return measure


def judged_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Measures and verdict for each document.

    ``docs`` needs doc_id, text and lang (null is a language of its own).
    Returns doc_id, the surface counts, base_failed (too few words, or too
    many of them in repeated three-word windows), kept, and the measures. A
    null or empty text has no words and fails. Bands come from the documents
    that pass the base rules, all of them.
    """
    tables.prepare(docs.sparkSession)
    schema = "doc_id long, lang string, " + ", ".join(f"{k} long" for k in _COUNTS) + ", chars_per_token double, byte_share double, entropy double"
    measured = tables.stored(docs.select("doc_id", "text", "lang").mapInArrow(_measure(tokenizer_path), schema), "measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed).withColumn("lang", F.coalesce("lang", F.lit("")))
    quartiles = [F.percentile_approx(k, [0.25, 0.75], 1000).alias(f"{k}_q") for k in LEAST_WIDTH]
    bands = measured.where(~F.col("base_failed")).groupBy("lang").agg(*quartiles)
    inside = F.lit(True)
    for name, least in LEAST_WIDTH.items():
        low, high = F.col(f"{name}_q")[0], F.col(f"{name}_q")[1]
        reach = F.greatest(REACH * (high - low), F.lit(least))
        inside = inside & F.col(name).between(low - reach, high + reach)
    verdict = F.when(F.col("base_failed"), False).otherwise(inside)
    return measured.join(F.broadcast(bands), "lang", "left").select("doc_id", *_COUNTS, "base_failed", verdict.alias("kept"), *LEAST_WIDTH)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like prose to a public vocabulary, with the counts behind the verdict."""
    return judged_documents(tables.documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"))
