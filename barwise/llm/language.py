"""Language identification with a string kernel.

Two texts are as similar as the character n-grams they share: the number of
n-grams (of one to three bytes) present in both, over the geometric mean of how
many each has. Kernel ridge regression on this kernel, one target per language,
is approximated with a few hundred landmark texts (Nyström), so the model is
one weight per n-gram slot and language. Scoring a batch is one matrix product
of its presence matrix and those weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.words import TextRun, text_runs

SLOTS = 1 << 15
#: Labelled texts used for fitting: about so many of each language.
TEXTS_PER_LANGUAGE = 500
LANDMARKS = 384
RIDGE = 1e-3
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32
_LOWER[:65] = 32  # digits, punctuation and white space only mark where words end


def presence(run: TextRun) -> np.ndarray:
    """0/1 matrix: which n-gram slots each text of a run fills."""
    out = np.zeros((len(run), SLOTS), np.float32)
    flat, codes = out.ravel(), _LOWER[run.data]
    text = np.repeat(np.arange(len(run)) * SLOTS, np.diff(run.offsets))
    value = np.zeros(len(codes), np.int64)
    for n in range(1, 4):
        value = value[: len(codes) - n + 1] * 257 + codes[n - 1 :]
        here = text[: len(value)]
        slot = (value * 0x9E3779B1 >> 12) & (SLOTS - 1)
        whole = here == text[n - 1 :]
        flat[(here + slot)[whole]] = 1
    return out


def _blocks(column: pa.Array) -> Iterator[np.ndarray]:
    for run in text_runs(column):
        for a in range(0, len(run), 128):
            cut = run.offsets[a : a + 129]
            yield presence(TextRun(a, run.data[cut[0] : cut[-1]], cut - cut[0]))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages

    def predict(self, has: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language number and its score between 0 and 1 for presence rows."""
        value = has @ self.weights / np.sqrt(np.maximum(has.sum(1, keepdims=True), 1))
        return value.argmax(1), np.clip((value.max(1) + 1) / 2, 0, 1).astype(float)


def fit(has: np.ndarray, language: np.ndarray) -> LanguageModel:
    """One-versus-rest kernel ridge regression; the first rows serve as landmarks."""
    names, target = np.unique(language, return_inverse=True)
    scaled = has / np.sqrt(np.maximum(has.sum(1, keepdims=True), 1))
    landmarks = scaled[:LANDMARKS]
    kernel = (scaled @ landmarks.T).astype(float)
    small = (landmarks @ landmarks.T).astype(float)
    wanted = np.where(target[:, None] == np.arange(len(names)), 1.0, -1.0)
    # Rare languages weigh as much as common ones.
    weight = (1 / np.bincount(target))[target][:, None]
    left = kernel.T @ (kernel * weight) + RIDGE * small + 1e-9 * np.eye(len(small))
    alpha = np.linalg.solve(left, kernel.T @ (wanted * weight))
    return LanguageModel(names.tolist(), (landmarks.T @ alpha).astype(np.float32))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = [row.tobytes() for block in _blocks(batch.column("text")) for row in np.packbits(block > 0, axis=1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(bits, pa.binary())], names=["doc_id", "lang", "bits"])


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(labelled: DataFrame) -> LanguageModel | None:
    """Fit on about ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of doc_id.

    ``labelled`` needs doc_id, text and lang; rows without a language or a
    letter are left out. Each chosen text reaches the driver as a bit map of
    fixed size. Returns None when nothing is left.
    """
    usable = labelled.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    share = usable.groupBy("lang").agg((F.lit(float(TEXTS_PER_LANGUAGE)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = usable.join(F.broadcast(share), "lang").where(place < F.col("share")).select("doc_id", "text", "lang")
    rows = chosen.mapInArrow(_pack, "doc_id long, lang string, bits binary").orderBy(F.xxhash64("doc_id", F.lit(1))).collect()
    if not rows:
        return None
    has = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(has.astype(np.float32), np.array([r.lang for r in rows]))


def predicted_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score for every document.

    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text if there is no model. Only the text is looked at.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(block) for block in _blocks(batch.column("text"))]
            best = np.concatenate([f[0] for f in found] or [np.zeros(0, int)])
            value = np.concatenate([f[1] for f in found] or [np.zeros(0)])
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("letters"), names, pa.array(value)], names=["doc_id", "letters", "lang_pred", "score"])

    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    scored = docs.select("doc_id", "text", _has_letter(F.col("text")).alias("letters")).mapInArrow(score, "doc_id long, letters boolean, lang_pred string, score double")
    return scored.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = tables.documents(spark, data_dir)
    kept_back = held_out(F.col("doc_id"), 4, 2)
    model = train(docs.where(~kept_back))
    return predicted_languages(docs, model).select("doc_id", kept_back.alias("held_out"), "lang_pred", "score")
