"""Remove passages that documents share, wherever they were first.

A window of 20 words is repeated when the same words stand in an earlier
document (smaller id) or earlier in the same one. Words in repeated windows go.

Documents are dealt to blocks of a few megabytes. Three passes read them:

1. *Phrases.* Every window names one of its five-word phrases, the one with the
   smallest hash, so equal windows name equal phrases. On average one phrase in
   eight is named. Phrases named twice in the corpus are candidates.
2. *Passages.* Each block lists its windows around candidates. Lists of all blocks
   meet by window, which confirms the repeated ones and finds the first document.
3. *Places.* Each block gets the confirmed windows that it may hold, compiles their
   phrases into an Aho-Corasick automaton and streams its documents through it. Around
   every phrase found, windows are looked up, and repeated ones are removed.

Blocks are summed up before their lists meet, so a passage in a third of all
documents costs a row per block. The automaton of a block is as small as the block.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.words import Words, joined_words, mix, rolled, split_words, text_runs

WINDOW_WORDS = 20
PHRASE_WORDS = 5
#: Bytes of text in a block, on average.
BLOCK_BYTES = 8 << 20
_CODE_BITS = 12
_PLACE = np.uint64((1 << 28) - 1)
#: First of 4096 assigned characters; a word's code is its distance from it.
_LETTERS = 0x4E00


def _codes(words: Words) -> np.ndarray:
    """A number below 4096 for each word."""
    return words.hash & np.uint64((1 << _CODE_BITS) - 1)


def _phrases(words: Words) -> np.ndarray:
    """The codes of each five words in a row, as one number."""
    codes = _codes(words)
    out = np.zeros(max(0, len(codes) - PHRASE_WORDS + 1), np.uint64)
    for k in range(PHRASE_WORDS):
        out = out << np.uint64(_CODE_BITS) | codes[k : k + len(out)]
    return out


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows within one text start, and the place of the phrase each one names."""
    n = len(words.hash) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    phrases = _phrases(words)
    least = mix(phrases) & ~_PLACE | np.arange(len(phrases), dtype=np.uint64)
    span, covered = size - PHRASE_WORDS + 1, 1
    while covered < span:  # the minimum over ``covered`` phrases from each place on
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    starts = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return starts, (least[starts] & _PLACE).astype(np.int64)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _document_ids(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Ids as integers; a missing id comes before all others."""
    return table.column("doc_id").fill_null(-(2**63)).to_numpy(zero_copy_only=False)


def _texts(table: pa.Table) -> pa.Array:
    column = table.column("text").cast(pa.large_string())
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())


def _named_phrases(size: int):
    """How often the documents of a batch name each phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for run in text_runs(batch.column("text")):
                words = split_words(run, fold_case=False)
                places = np.unique(_windows(words, size)[1])
                found.append((blocks[run.first + words.text[places]], _phrases(words)[places]))
            if found:
                block, phrase = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort([phrase, block])
                block, phrase = block[order], phrase[order]
                first = np.flatnonzero(np.concatenate([[True], (phrase[1:] != phrase[:-1]) | (block[1:] != block[:-1])])[: len(phrase)])
                times = np.diff(np.append(first, len(phrase)))
                yield pa.RecordBatch.from_arrays([pa.array(block[first]), _signed(phrase[first]), pa.array(times)], names=["block", "phrase", "times"])

    return count


def _block_windows(size: int):
    """The windows of a block that name a candidate phrase, with the smallest document and how often each occurs."""

    def collect(docs: pa.Table, candidates: pa.Table) -> pa.Table:
        known = np.sort(candidates.column("phrase").to_numpy().view(np.uint64))
        ids, parts = _document_ids(docs), []
        for run in text_runs(_texts(docs)) if len(known) else ():
            words = split_words(run, fold_case=False)
            starts, places = _windows(words, size)
            phrase = _phrases(words)[places]
            hit = known[np.minimum(np.searchsorted(known, phrase), len(known) - 1)] == phrase
            starts = starts[hit]
            parts.append((phrase[hit], mix(rolled(words.hash, size)[starts]), ids[run.first + words.text[starts]]))
        phrase, window, doc = (np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        order = np.lexsort([doc, window, phrase])
        phrase, window, doc = phrase[order], window[order], doc[order]
        new = np.ones(len(order), bool)
        new[1:] = (window[1:] != window[:-1]) | (phrase[1:] != phrase[:-1])
        first = np.flatnonzero(new)
        block = docs.column("block")[0].as_py() if docs.num_rows else 0
        return pa.table(
            {
                "block": pa.array(np.full(len(first), block, np.int32)),
                "phrase": _signed(phrase[first]),
                "window": _signed(window[first]),
                "doc": pa.array(doc[first]),
                "times": pa.array(np.diff(np.append(first, len(order)))),
            }
        )

    return collect


def phrase_automaton(phrases: np.ndarray) -> ahocorasick.Automaton:
    """An automaton that finds phrases, given as numbers, in texts spelled by ``_spelled``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    shifts = np.arange(PHRASE_WORDS - 1, -1, -1, dtype=np.uint64) * np.uint64(_CODE_BITS)
    codes = phrases[:, None] >> shifts & np.uint64((1 << _CODE_BITS) - 1)
    letters = _spelled(codes.ravel())
    for at in range(0, len(letters), PHRASE_WORDS):
        automaton.add_word(letters[at : at + PHRASE_WORDS])
    automaton.make_automaton()
    return automaton


def _spelled(codes: np.ndarray) -> str:
    """One character for each word code."""
    return (codes.astype("<u4") + np.uint32(_LETTERS)).tobytes().decode("utf-32-le")


def _phrase_places(automaton: ahocorasick.Automaton, words: Words) -> np.ndarray:
    """First words of all phrases of the automaton in the texts."""
    if not len(automaton):
        return np.zeros(0, np.int64)
    ends = np.fromiter((end for end, _ in automaton.iter(_spelled(_codes(words)))), np.int64)
    return ends - PHRASE_WORDS + 1


def _repeats(words: Words, ids: np.ndarray, automaton: ahocorasick.Automaton, phrases: np.ndarray, window: np.ndarray, first_doc: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows whose words also start earlier.

    ``phrases``, ``window`` and ``first_doc`` describe the confirmed windows,
    sorted by ``window``; ``ids`` has the document of each text.
    """
    starts, places = _windows(words, size)
    found = np.zeros(len(words.hash), bool)
    found[_phrase_places(automaton, words)] = True
    hit = found[places]
    starts, places = starts[hit], places[hit]
    value, phrase = mix(rolled(words.hash, size)[starts]), _phrases(words)[places]
    at = np.searchsorted(window, value)
    known = np.zeros(len(starts), bool)
    own = ids[words.text[starts]]
    earlier = np.zeros(len(starts), bool)
    while True:  # windows of different phrases may share a hash
        inside = at < len(window)
        same = np.zeros(len(starts), bool)
        same[inside] = window[at[inside]] == value[inside]
        if not same.any():
            break
        right = np.flatnonzero(same)
        right = right[phrases[at[right]] == phrase[right]]
        known[right] = True
        earlier[right] = first_doc[at[right]] < own[right]
        at = np.where(same, at + 1, len(window))
    mine = np.flatnonzero(known & ~earlier)
    order = mine[np.lexsort([starts[mine], phrase[mine], value[mine], words.text[starts[mine]]])]
    again = (value[order[1:]] == value[order[:-1]]) & (phrase[order[1:]] == phrase[order[:-1]])
    again &= words.text[starts[order[1:]]] == words.text[starts[order[:-1]]]
    earlier[order[1:][again]] = True
    return starts[earlier]


def _remove(size: int, id_type: pa.DataType):
    def remove(docs: pa.Table, confirmed: pa.Table) -> pa.Table:
        window = confirmed.column("window").to_numpy().view(np.uint64)
        order = np.argsort(window, kind="stable")
        window = window[order]
        phrases = confirmed.column("phrase").to_numpy().view(np.uint64)[order]
        first_doc = confirmed.column("first_doc").to_numpy()[order]
        automaton, ids = phrase_automaton(np.unique(phrases)), _document_ids(docs)
        counts, removed, kept = [], [], []
        for run in text_runs(_texts(docs)):
            words = split_words(run, fold_case=False)
            starts = _repeats(words, ids[run.first : run.first + len(run)], automaton, phrases, window, first_doc, size)
            edge = np.zeros(len(words.hash) + 1, np.int64)
            edge[starts] += 1
            np.subtract.at(edge, starts + size, 1)
            keep = np.cumsum(edge)[:-1] == 0
            counts.append(np.diff(words.first))
            removed.append(np.bincount(words.text[~keep], minlength=len(run)))
            kept.append(joined_words(run, words, keep))
        numbers = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (counts, removed)]
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": numbers[0], "n_removed": numbers[1], "text": pa.chunked_array(kept, pa.string())})

    return remove


def without_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the passages that an earlier one, or itself, had before.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; other columns are
    ignored. A word goes if a window of ``window_words`` words around it also
    starts earlier; windows are judged on the texts as given. Returns doc_id,
    n_words, n_removed and text (the words left, joined by one space). A null text
    or one without words has no words and gives an empty text; texts shorter than
    a window stay whole. A missing doc_id comes before all others.
    """
    spark = docs.sparkSession
    tables.prepare(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", blocks.alias("block"))
    named = dealt.mapInArrow(_named_phrases(window_words), "block int, phrase long, times long")
    by_phrase = Window.partitionBy("phrase")
    candidates = named.withColumn("total", F.sum("times").over(by_phrase)).where("total > 1").select("block", "phrase").distinct()
    by_block = dealt.groupBy("block")
    listed = by_block.cogroup(candidates.groupBy("block")).applyInArrow(_block_windows(window_words), "block int, phrase long, window long, doc long, times long")
    by_window = Window.partitionBy("phrase", "window")
    confirmed = (
        listed.withColumn("first_doc", F.min("doc").over(by_window))
        .where("first_doc < doc or times > 1")
        .select("block", "phrase", "window", "first_doc")
    )
    return by_block.cogroup(confirmed.groupBy("block")).applyInArrow(_remove(window_words, pa.int64()), "doc_id long, n_words long, n_removed long, text string")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 20 words or more, and a digest of the rest."""
    kept = without_repeated_passages(tables.documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
