"""Score documents with a language model learned from the whole corpus.

A text is read as its lower-cased words and an end, which counts as an empty word. Every
word is predicted bit by bit. Two views of the bits before are mixed for each one:

* the word so far and its last bytes, by hashed contexts (see ``context_mixing``);
* the word before together with the word so far (see ``following_words``).

The mixing weights are learned from all training words.

Counts of words and word pairs grow with the corpus, so no task holds them all. Documents
are dealt to blocks of a few megabytes. Each block sends its distinct words, as sorted
hashes, and what follows each of them to shards. A shard has all that follows its words
anywhere in the corpus. It answers with arrays in the same order: how often each word
occurs, and the probability of each pair's second word. The block adds these up for its
texts. What the mixer needs is learned from the vocabulary: every distinct word of the
training documents, with its count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import tables
from barwise.llm.array_sums import array_parts, summed
from barwise.llm.context_mixing import LESSONS, PREDICTORS, ContextMixer, MixingLessons, context_mixer, count_bits, table_slots
from barwise.llm.following_words import LETTERS, FollowingWords, first_letters, fitted_weights
from barwise.llm.language import held_out
from barwise.llm.words import TextRun, gather, mix, spelled, split_words, text_runs

#: Bytes of text in a block, on average, and words that a shard adds up.
BLOCK_BYTES = 4 << 20
SHARD_WORDS = 1 << 20
#: Words whose spelling scores a task remembers.
REMEMBERED = 1 << 20
#: Distinct words that a task learns spelling from at once.
_TOGETHER = 1 << 19
_END = TextRun(0, np.full(1, 32, np.uint8), np.array([0, 1]))
_END_HASH = np.uint64(0x5DEECE66D)
_ASKED = "shard int, block int, words binary, word_times binary, followers binary, letters binary, pair_times binary"
_TOKENS, _DISTINCT = -1, -2  # in place of a cell
_FITTED = "weights array<double>, tokens long, distinct long"
_TOTALS = "block int, shard int, words binary, pairs binary, tokens long, distinct long"
_VOCABULARY = "shard int, words binary, times binary"
_VOCABULARY_TYPES = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("times", pa.binary())])
#: Bytes of training text for each part of the vocabulary.
_PART_TEXT = 32 << 20


def _packed(counts: np.ndarray) -> bytes:
    """Counts as 32-bit integers, their lowest bytes first, then the next ones: most are small, so the rest compresses to little."""
    return counts.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _counts(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _merged(runs: list[TextRun], hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[TextRun, np.ndarray, np.ndarray]:
    """The distinct words of several runs of words by hash: spelling, hash and count."""
    distinct, first, which = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    shift = np.cumsum([0] + [len(r.data) for r in runs[:-1]])
    start = np.concatenate([r.offsets[:-1] + s for r, s in zip(runs, shift)])
    end = np.concatenate([r.offsets[1:] + s for r, s in zip(runs, shift)])
    times = np.bincount(which, np.concatenate(counts), len(first)).astype(np.int64)
    return gather(np.concatenate([r.data for r in runs]), start[first], end[first]), distinct, times


def _shard_cuts(keys: np.ndarray, shard_bits: int) -> np.ndarray:
    """Where each shard's keys begin among sorted ones, then their number."""
    first = np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits) if shard_bits else np.zeros(1, np.uint64)
    return np.append(np.searchsorted(keys, first), len(keys))


def _list_words(shard_bits: int):
    """Distinct words of a task's texts, some at a time, dealt by hash."""

    def dealt(*found: list) -> pa.RecordBatch:
        run, keys, times = _merged(*found)
        cuts = _shard_cuts(keys, shard_bits)
        rows = [(i, run.data[run.offsets[a] : run.offsets[b]].tobytes(), _packed(times[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.RecordBatch.from_pydict(dict(zip(_VOCABULARY_TYPES.names, zip(*rows))), _VOCABULARY_TYPES)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, hashes, counts = [], [], []
        for batch in batches:
            for run in text_runs(batch.column("text")):
                words = split_words(run)
                distinct, first, count = np.unique(words.hash, return_index=True, return_counts=True)
                if len(distinct):
                    runs.append(spelled(run, words.start[first], words.end[first]))
                    hashes.append(distinct)
                    counts.append(count)
                if sum(map(len, hashes)) > _TOGETHER:
                    yield dealt(runs, hashes, counts)
                    runs, hashes, counts = [], [], []
        if runs:
            yield dealt(runs, hashes, counts)

    return listed


def _word_run(data: bytes) -> TextRun:
    """Words that each end with a space."""
    letters = np.frombuffer(data, np.uint8)
    return TextRun(0, letters, np.append(0, np.flatnonzero(letters == 32) + 1))


def _merge_words(listed: pa.Table) -> pa.Table:
    """All distinct words of a shard, in rows of a bounded size."""
    runs = [_word_run(data) for data in listed.column("words").to_pylist()]
    run, _, times = _merged(runs, [split_words(r).hash for r in runs], [_counts(data) for data in listed.column("times").to_pylist()])
    cuts = range(0, len(run), _TOGETHER)
    words = [run.data[run.offsets[a] : run.offsets[min(a + _TOGETHER, len(run))]].tobytes() for a in cuts]
    shard = listed.column("shard")[0].as_py()
    return pa.table([[shard] * len(words), words, [_packed(np.minimum(times[a : a + _TOGETHER], 2**32 - 1)) for a in cuts]], schema=_VOCABULARY_TYPES)


def _count_bits(slots: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros((PREDICTORS, slots, 2), np.int32)
        for batch in batches:
            for words, times in zip(batch.column("words").to_pylist(), batch.column("times").to_pylist()):
                count_bits(bits, _word_run(words), _counts(times))
        if bits.any():
            yield array_parts(bits)

    return count


def _learn_mixing(bits: np.ndarray):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lessons = MixingLessons()
        for batch in batches:
            for words in batch.column("words").to_pylist():
                lessons.learn(bits, _word_run(words))
        yield array_parts(lessons.total())

    return learn


@dataclass
class BlockTokens:
    """All words and ends of a block's texts, in order, and the distinct ones."""

    run: TextRun | None
    first: np.ndarray  # position of each text's first token, then the number of tokens
    learned: np.ndarray  # whether each token is learned from
    word_keys: np.ndarray  # sorted distinct hashes of tokens
    word_at: np.ndarray  # where each token is among them
    spans: tuple[np.ndarray, np.ndarray]  # bytes of each distinct word; none for the end
    pair_words: tuple[np.ndarray, np.ndarray]  # both words of each distinct pair, sorted
    pair_at: np.ndarray

    def before(self, values: np.ndarray) -> np.ndarray:
        """A value of the token before each token; of an end where a text begins."""
        out = np.empty_like(values)
        out[1:] = values[:-1]
        out[self.first[:-1]] = values[self.first[1:] - 1]
        return out


def block_tokens(docs: pa.Table) -> BlockTokens:
    column = docs.column("text").cast(pa.large_string())
    run = next(text_runs(pa.concat_arrays(column.chunks), 1 << 40))
    words = split_words(run)
    first = words.first + np.arange(len(words.first))
    ends = first[1:] - 1
    inner = np.ones(first[-1], bool)
    inner[ends] = False
    token = np.full(len(inner), _END_HASH)
    token[inner] = mix(words.hash)
    start, end = np.zeros((2, len(inner)), np.int64)
    start[inner], end[inner] = words.start, words.end
    word_keys, where, word_at = np.unique(token, return_index=True, return_inverse=True)
    out = BlockTokens(run, first, np.repeat(docs.column("learned").to_numpy(), np.diff(first)), word_keys, word_at, (start[where], end[where]), (word_at, word_at), word_at)
    pairs, out.pair_at = np.unique(out.before(word_at) * len(word_keys) + word_at, return_inverse=True)
    out.pair_words = np.divmod(pairs, len(word_keys))
    return out


def _ask_shards(shard_bits: int):
    """The distinct words and pairs of a block with how often it teaches them, dealt by hash of the (first) word."""

    def ask(docs: pa.Table) -> pa.Table:
        tokens = block_tokens(docs)
        before, word = tokens.pair_words
        start, end = tokens.spans
        letters = first_letters(spelled(tokens.run, start, end))[word]
        followers = np.bincount(before, minlength=len(tokens.word_keys))
        word_times = np.bincount(tokens.word_at, tokens.learned, len(followers))
        pair_times = np.bincount(tokens.pair_at, tokens.learned, len(before))
        cuts = _shard_cuts(tokens.word_keys, shard_bits)
        pair_cuts = np.append(0, np.cumsum(followers))[cuts]
        block, rows = docs.column("block")[0].as_py(), []
        for shard, (a, b, c, d) in enumerate(zip(cuts, cuts[1:], pair_cuts, pair_cuts[1:])):
            if b > a:
                rows.append((shard, block, tokens.word_keys[a:b].tobytes(), _packed(word_times[a:b]), _packed(followers[a:b]), _squeezed(letters[c:d]), _packed(pair_times[c:d])))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32()] * 2 + [pa.binary()] * 5)], names=_names(_ASKED))

    return ask


def _names(schema: str) -> list[str]:
    return [part.split(" ")[0] for part in schema.split(", ")]


def _squeezed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with all first bytes together, then all second ones, and so on."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unsqueezed(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _joined(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_counts(data) for data in column.to_pylist()])


def _word_totals(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """How often each distinct word of a shard occurs in training, and where each asked word is among them."""
    keys = np.concatenate([np.frombuffer(data, np.uint64) for data in asked.column("words").to_pylist()])
    _, at = np.unique(keys, return_inverse=True)
    return np.bincount(at, _joined(asked.column("word_times"))).astype(np.int64), at


def _following(asked: pa.Table, at: np.ndarray, mixer: ContextMixer) -> FollowingWords:
    times = [_counts(data) for data in asked.column("pair_times").to_pylist()]
    letters = [_unsqueezed(data, len(t)) for data, t in zip(asked.column("letters").to_pylist(), times)]
    return FollowingWords(np.repeat(at, _joined(asked.column("followers"))), np.concatenate(letters), np.concatenate(times), mixer)


def _teach(mixer: Broadcast):
    """Lessons of a shard for the mixing weights; two more rows have its numbers of tokens and distinct words."""

    def teach(asked: pa.Table) -> pa.Table:
        total, at = _word_totals(asked)
        hits = _following(asked, at, mixer.value).lessons().astype(np.int64)
        cell = np.flatnonzero(hits)
        return pa.table({"cell": np.append([_TOKENS, _DISTINCT], cell), "times": np.append([total.sum(), (total > 0).sum()], hits[cell])})

    return teach


def _fit(lessons: pa.Table) -> pa.Table:
    cell, times = (lessons.column(name).to_numpy() for name in ("cell", "times"))
    weights = fitted_weights(cell[cell >= 0], times[cell >= 0])
    return pa.table({"weights": [weights.ravel().tolist()], "tokens": times[cell == _TOKENS], "distinct": times[cell == _DISTINCT]})


def _answer(mixer: Broadcast):
    """For each block, in its own order: how often its words occur, and how likely the second word of each pair is."""

    def answer(asked: pa.Table) -> pa.Table:
        total, at = _word_totals(asked)
        following = _following(asked, at, mixer.value)
        weights = np.array(asked.column("weights")[0].as_py()).reshape(2, -1)
        score = following.log10_probability(weights).astype(np.float32)[following.at]
        answers = []
        for values, name in ((total[at].astype(np.uint32), "word_times"), (score.view(np.uint32), "pair_times")):
            size = [len(data) // 4 for data in asked.column(name).to_pylist()]
            answers.append(pa.array([_packed(x) for x in np.split(values, np.cumsum(size)[:-1])], pa.binary()))
        return pa.table([asked.column("block"), asked.column("shard"), *answers, asked.column("tokens"), asked.column("distinct")], names=_names(_TOTALS))

    return answer


class WordEnds:
    """Scores of what follows the first letters of long words; a task remembers those of its earlier blocks."""

    def __init__(self, mixer: ContextMixer) -> None:
        self.mixer = mixer
        self.keys, self.scores = np.array([_END_HASH]), np.zeros(1)

    def of(self, tokens: BlockTokens) -> np.ndarray:
        start, end = tokens.spans
        long = np.flatnonzero(end - start >= LETTERS)
        words, out = tokens.word_keys[long], np.zeros(len(start))
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        out[long] = self.scores[at]
        new = long[self.keys[at] != words]
        if len(new):
            out[new] = self.mixer.log10_probability(spelled(tokens.run, start[new], end[new]), LETTERS)
            keys = np.concatenate([self.keys, tokens.word_keys[new]])
            order = np.argsort(keys, kind="stable")
            self.keys, self.scores = keys[order], np.concatenate([self.scores, out[new]])[order]
        if len(self.keys) > REMEMBERED:  # begin again with this block's words
            self.keys, self.scores = tokens.word_keys[long], out[long]
        return out


def _score(mixer: Broadcast):
    known: list[WordEnds] = []

    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not known:
            known.append(WordEnds(mixer.value))
        tokens, answers = block_tokens(docs), answers.sort_by("shard")
        total, distinct = (answers.column(name)[0].as_py() for name in ("tokens", "distinct"))
        count = _joined(answers.column("words")).astype(np.int64)[tokens.word_at]
        value = _joined(answers.column("pairs")).view(np.float32).astype(float)[tokens.pair_at] + known[0].of(tokens)[tokens.word_at]
        base = np.log10(count + 0.1) - np.log10(total + 0.1 * (distinct + 1))
        columns = {"doc_id": docs.column("doc_id"), "n_tokens": np.diff(tokens.first)}
        columns["n_known"] = np.add.reduceat((count > 0).astype(np.int64), tokens.first[:-1])
        columns["train_tokens"] = np.full(docs.num_rows, total)
        for name, x in (("base_score", base), ("score", value)):
            columns[name] = np.add.reduceat(x, tokens.first[:-1])
        return pa.table(columns)

    return score


def scored_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probability of every text under models learned from some of them.

    ``docs`` needs doc_id (long) and text; ``learned`` tells which rows to learn from.
    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in the
    training texts), train_tokens, base_score (word frequencies, with 0.1 added to every
    count) and score (see above). A null text counts as empty: it has only its end.
    Repeated rows all count. With nothing to learn from, every word is unknown.
    """
    tables.prepare(docs.sparkSession)
    flagged = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    size, texts = (n or 0 for n in flagged.agg(F.sum(F.octet_length("text")), F.sum(F.col("learned").cast("long"))).first())
    listed = flagged.where("learned").select("text").mapInArrow(_list_words(int(size // _PART_TEXT).bit_length()), _VOCABULARY)
    vocabulary = tables.stored(listed.groupBy("shard").applyInArrow(_merge_words, _VOCABULARY), "vocabulary")
    slots = table_slots(size)
    bits = summed(vocabulary.mapInArrow(_count_bits(slots), "part int, bits binary"), (PREDICTORS, slots, 2), "int32", "int64").copy()
    bits[bits.max(-1) >= 1 << 30] >>= 8  # shares stay the same
    bits = bits.astype(np.int32)
    count_bits(bits, _END, np.array([min(texts, 1 << 30)]))
    lessons = summed(vocabulary.mapInArrow(_learn_mixing(bits), "part int, bits binary"), (LESSONS,), "float64", "float64")

    # Documents and answers are dealt to blocks once; all steps below read the same shuffles.
    shard_bits = max(0, int(size // (4 * SHARD_WORDS)).bit_length())
    block = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(size // BLOCK_BYTES + 1)).cast("int")
    by_block = flagged.withColumn("block", block).repartition("block")
    mixer = docs.sparkSession.sparkContext.broadcast(context_mixer(bits, lessons))
    asked = by_block.groupBy("block").applyInArrow(_ask_shards(shard_bits), _ASKED).repartition("shard")
    taught = asked.groupBy("shard").applyInArrow(_teach(mixer), "cell long, times long")
    taught = taught.groupBy("cell").agg(F.sum("times").alias("times"))
    fitted = taught.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(_fit, _FITTED)
    answers = asked.crossJoin(F.broadcast(fitted)).groupBy("shard").applyInArrow(_answer(mixer), _TOTALS)
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = by_block.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(mixer), schema)
    return tables.stored(scored, "text-scores")


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model of the corpus; a tenth of the documents is never learned from."""
    docs = tables.documents(spark, data_dir)
    kept_back = held_out(F.col("doc_id"), 10, 0)
    scores = scored_documents(docs, ~kept_back)
    return scores.select("doc_id", held_out(F.col("doc_id"), 10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
