"""Text operators against plain Python over small made-up documents."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpus import WORD, documents, empty, lower, sentence
from pyspark.sql import functions as F

from barwise.llm import context_mixing, decontamination, following_words, language, near_duplicates, packing, personal_data, quality, tables, text_scores, token_store
from barwise.llm.components import component_labels
from barwise.llm.encoding import tokenizer_file
from barwise.llm.words import TextRun


@pytest.fixture(scope="module")
def docs(spark):
    tables.prepare(spark)
    return documents(spark).cache()


def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in texts(docs).items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and label[a] < label[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    rows = near_duplicates.near_duplicate_components(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert len(set(label.values())) < len(label) - 8


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(3, 3), (90, 80), (80, 90)], "a long, b long")
    assert {(r.node, r.component) for r in component_labels(chain).collect() if r.node != r.component} == {(i, 10) for i in range(11, 61)} | {(90, 80)}


def test_quality_counts_and_verdicts(spark, docs):
    rows = {r.doc_id: r for r in quality.judged_documents(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, text in texts(docs).items():
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)
    good = [r.kept for r in rows.values() if not r.base_failed]
    assert sum(good) > 0.9 * len(good)
    noisy = docs.where("doc_id = 4").select((F.col("doc_id") + 1000).alias("doc_id"), F.regexp_replace("text", " ", "### ").alias("text"), "lang")
    judged = quality.judged_documents(docs.select("doc_id", "text", "lang").union(noisy), tokenizer_file("piece_bpe_32k.model"))
    assert judged.where("doc_id = 1004").first().kept is False


def test_scores_equal_the_base_formula(docs):
    rows = {r.doc_id: r for r in text_scores.scored_documents(docs, F.col("doc_id") % 10 != 0).collect()}
    tokens = {i: WORD.findall(lower(text)) + [None] for i, text in texts(docs).items()}
    counts = Counter(t for i, own in tokens.items() if i % 10 for t in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert rows[i].base_score == pytest.approx(base, rel=1e-9)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert rows[i].score < 0


def test_small_blocks_and_shards_give_the_same_scores(docs, monkeypatch):
    whole = {r.doc_id: (r.base_score, r.score) for r in text_scores.scored_documents(docs, F.lit(True)).collect()}
    monkeypatch.setattr(text_scores, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(text_scores, "SHARD_WORDS", 5_000)
    dealt = {r.doc_id: (r.base_score, r.score) for r in text_scores.scored_documents(docs, F.lit(True)).collect()}
    assert all(dealt[i] == pytest.approx(scores, rel=1e-4) for i, scores in whole.items())


def test_spelling_is_learned_from_every_distinct_word_once(docs, monkeypatch):
    vocabularies, stored = [], tables.stored
    monkeypatch.setattr(tables, "stored", lambda df, name: vocabularies.append((name, stored(df, name))) or vocabularies[-1][1])
    text_scores.scored_documents(docs.repartition(5), F.lit(True))
    rows = dict(vocabularies)["vocabulary"].collect()
    words = [word for r in rows for word in bytes(r.words).decode().split(" ")[:-1]]
    times = np.concatenate([text_scores._counts(bytes(r.times)) for r in rows])
    expected = Counter(word for text in texts(docs).values() for word in WORD.findall(lower(text)))
    assert len(words) == len(expected) and dict(zip(words, times.tolist())) == expected


def test_word_order_and_rare_words_count(spark):
    """Made-up phrases that recur: held-out texts beat word frequencies, and shuffling costs them."""
    rng = random.Random(12)
    phrases = [sentence(rng, "en", 6) for _ in range(40)]
    texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(120)]
    shuffled = []
    for text in texts[:20]:
        words = text.split(" ")
        rng.shuffle(words)
        shuffled.append(" ".join(words))
    rows = [(i, text, i >= 20) for i, text in enumerate(texts)] + [(1000 + i, text, False) for i, text in enumerate(shuffled)]
    rows += [(2000, "thonly", True), (2001, "thonly", False), (2002, "thanly", False)]
    scores = {r.doc_id: r for r in text_scores.scored_documents(spark.createDataFrame(rows, "doc_id long, text string, learned boolean"), F.col("learned")).collect()}
    for i in range(20):
        assert scores[1000 + i].score < scores[i].score and scores[i].score > scores[i].base_score
    assert scores[2001].score > scores[2002].score


def test_probabilities_of_all_next_words_add_up_to_one():
    """Made-up words of one byte each: the mixer is certain that a space follows it."""

    class OneByteWords:
        def log_odds(self, run):
            odds = mixer.log_odds(run)
            size = np.add.reduceat(context_mixing.PATH_BITS[run.data], run.offsets[:-1])
            place = np.arange(len(odds)) - np.repeat(np.cumsum(size) - size, size)
            later = place >= np.repeat(context_mixing.PATH_BITS[run.data[run.offsets[:-1]]], size)
            return np.where(later, 60, odds)

    counts = np.random.default_rng(5).integers(0, 9, (context_mixing.PREDICTORS, 1 << 12, 2)).astype(np.int32)
    mixer = context_mixing.context_mixer(counts, np.zeros(context_mixing.LESSONS))
    words = [bytes([b]) + b" " * (b != 32) for b in range(256)]
    run = TextRun(0, np.frombuffer(b"".join(words), np.uint8), np.cumsum([0] + [len(w) for w in words]))
    times = np.where(np.arange(256) % 3, 0, np.arange(256) % 7)
    following = following_words.FollowingWords(np.zeros(256, np.int64), following_words.first_letters(run), times, OneByteWords())
    weights = np.full((2, following_words.GATES), 0.6)
    weights[:, :2] = [[1], [0]]
    probability = 10 ** following.log10_probability(weights)
    assert len(probability) == 256 and probability.sum() == pytest.approx(1)


def test_the_mixer_predicts_known_words_from_the_word_before():
    """Exact counts of each bit after a word, against a plain count over made-up words that share beginnings."""
    rng = random.Random(4)
    words = ["".join(rng.choices("aben", k=rng.randint(0, 10))) + " " for _ in range(400)]
    before = np.array([rng.randrange(5) for _ in words])
    times = np.array([rng.randrange(4) for _ in words])
    run = TextRun(0, np.frombuffer("".join(words).encode(), np.uint8), np.cumsum([0] + [len(w) for w in words]))
    mixer = context_mixing.context_mixer(np.zeros((context_mixing.PREDICTORS, 1 << 12, 2), np.int32), np.zeros(context_mixing.LESSONS))
    following = following_words.FollowingWords(before, following_words.first_letters(run), times, mixer)
    weights = np.stack([np.zeros(following_words.GATES), np.ones(following_words.GATES)])
    scores = following.log10_probability(weights)[following.at]

    def path(word):
        steps = context_mixing.bit_steps(TextRun(0, np.frombuffer(word[:8].encode(), np.uint8), np.array([0, len(word[:8])])), 1 << 12)
        return tuple(int(bit) for step in steps for bit in step.bit)

    paths, seen = [path(word) for word in words], Counter()
    for v, bits, n in zip(before, paths, times):
        for k in range(len(bits) + 1):
            seen[v, bits[:k]] += n
    for v, bits, score in zip(before, paths, scores):
        expected = 0
        for k in range(len(bits)):
            same, both = seen[v, bits[: k + 1]], seen[v, bits[:k]]
            expected += math.log10((same + 0.3) / (both + 0.6))
        assert score == pytest.approx(expected, rel=1e-4)


def test_languages_are_told_apart(docs):
    learned = docs.where("doc_id % 4 <> 2")
    rows = {r.doc_id: r for r in language.predicted_languages(docs, language.train(learned)).collect()}
    known = [(r.lang, rows[r.doc_id].lang_pred) for r in docs.where("doc_id % 4 = 2 and n_chars > 100 and lang is not null").collect()]
    assert len(known) > 10 and all(a == b for a, b in known)
    for i, text in texts(docs).items():
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text))
        assert 0 <= rows[i].score <= 1


def test_token_store_round_trip(spark, docs):
    from tokenizers import Tokenizer

    path = tables.new_path(spark, "shards")
    token_store.write_shards(docs, path, tokenizer_file("byte_bpe_50k.json"))
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    rows = {r.doc_id: r for r in token_store.read_shards(spark, path).collect()}
    for i, text in sorted(texts(docs).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert (rows[i].start, rows[i].n_tokens, bytes(rows[i].ids)) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=True).collect()
    for i, text in texts(docs).items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == ids.tobytes()
        assert [r.length for r in own] == [len(ids[a : a + 2048]) for a in range(0, len(ids), 2048)]
        assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in own)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= -(-sum(filled.values()) // 2048) + 1


#: Made-up values in the formats that the rules describe.
PERSONAL = [
    "mail a.b+c@mail.example.com_d@e.fr now",
    "ip 10.0.0.255, not 10.0.0.256 or 1.2.3; 1.2.3.4.5.6.7.8",
    "card 4111 1111-1111 1111, no card 4111111111111112",
    "call +1 (555) 010-9999 or +12",
    'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6" é@b.c x@y',
    None,
    "1" * 30_000 + "@" + "a." * 20_000,
]


def test_personal_data_spans_and_masks(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {(r.doc_id, r.kind, PERSONAL[r.doc_id][r.start : r.end]) for r in personal_data.personal_spans(docs).where("doc_id < 6").collect()}
    assert {f for f in found if f[1] in personal_data.STRICT} == {
        (0, "email", "a.b+c@mail.example.com"),
        (0, "email", "_d@e.fr"),
        (1, "ip", "10.0.0.255"),
        (1, "ip", "1.2.3.4"),
        (1, "ip", "5.6.7.8"),
        (2, "card", "4111 1111-1111 1111"),
        (3, "phone", "+1 (555) 010-9999"),
    }
    masked = {r.doc_id: r.text for r in personal_data.masked_documents(docs).collect()}
    assert masked[2] == "card <card>, no card 4111111111111112"
    assert masked[3] == "call <phone> or +12"
    assert masked[5] is None


def test_leaks_are_found_when_reworded(spark, docs):
    item = "which river runs past the old mill before it meets the sea near the village of brenholt answer silverwater"
    reworded = item.replace("runs past", "flows by").replace("before it", "until it")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    own = texts(docs)
    added = [(1001, own[4] + " " + item + " " + own[7]), (1002, own[10] + " " + reworded), (1003, "which river runs past the village")]
    found = decontamination.benchmark_leaks(docs.select("doc_id", "text").union(spark.createDataFrame(added, "doc_id long, text string")), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1001, 7), (1002, 7)}


def test_every_item_of_a_large_benchmark_is_found(spark):
    rng = random.Random(11)
    items = [(i, sentence(rng, "en", rng.randint(15, 30))) for i in range(2000)]
    leaks = [(i, f"{sentence(rng, 'en', 40)} {item} {sentence(rng, 'en', 40)}") for i, item in items]
    benchmark, docs = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(leaks, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(i, i) for i, _ in items}


def found_locally(index, rows):
    """Leaks found in this process, so that a test can change the thresholds."""
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in rows], "text": [text for _, text in rows]})
    return {(r["doc_id"], r["item_id"]) for found in decontamination._search(index)(iter([batch])) for r in found.to_pylist()}


def test_paraphrases_that_share_no_rare_word_are_found(spark, monkeypatch):
    rng = random.Random(4)
    common = [f"common{i}" for i in range(16)]
    topics = [[f"topic{t}word{i}" for i in range(60)] for t in range(8)]

    def prose(words, n):
        """Made-up text: each second word is a common one, in a fixed order."""
        return " ".join(f"{common[i % 16]} {rng.choice(words)}" for i in range(n))

    corpus = [(i, prose(topics[i % 8], 64)) for i in range(400)]
    items = [(t, prose(topic[:30], 12), f"answer{t} given") for t, topic in enumerate(topics)]
    reworded = [(1000 + t, f"{prose(topic[30:], 12)} answer{t} given") for t, topic in enumerate(topics)]
    docs = spark.createDataFrame(corpus + reworded, "doc_id long, text string")
    index = decontamination.build_index(spark.createDataFrame(items, "item_id long, text string, answer string"), docs)
    assert index.axes.shape[1] <= decontamination.AXES
    assert found_locally(index, corpus + reworded) == {(1000 + t, t) for t in range(8)}
    monkeypatch.setattr(decontamination, "MIN_LATENT", 2)  # TF-IDF alone
    assert found_locally(index, corpus + reworded) == set()


def test_search_finds_what_comparing_everything_finds(spark, docs, monkeypatch):
    rng = random.Random(8)
    items = [(i, sentence(rng, "en", rng.randint(12, 90))) for i in range(40)]
    rows = list(texts(docs).items())
    for i, item in items:
        for copy in range(4):  # up to 45 % of the words replaced, but not those of the answer
            words = item.split(" ")
            changed = [sentence(rng, "en", 1) if k < len(words) - 5 and rng.random() < 0.15 * copy else w for k, w in enumerate(words)]
            rows.append((10_000 + 10 * i + copy, f"{sentence(rng, 'en', rng.randint(0, 50))} {' '.join(changed)} {sentence(rng, 'en', 30)}"))
    index = decontamination.build_index(spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(rows, "doc_id long, text string"))
    found = found_locally(index, rows)
    monkeypatch.setattr(decontamination, "MIN_COSINE", -2)  # every window against every item
    everything = found_locally(index, rows)
    assert len(everything) >= 120 and found <= everything
    assert len(found) >= 0.9 * len(everything)


def test_long_items_are_found(spark):
    rng = random.Random(12)
    items = [(i, sentence(rng, "en", 2000)) for i in range(5)]
    rows = [(i, f"{sentence(rng, 'en', 100)} {item} {sentence(rng, 'en', 100)}") for i, item in items] + [(9, sentence(rng, "en", 3000))]
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(5)}


def test_common_subsequence_equals_the_table_method():
    rng = np.random.default_rng(1)
    for _ in range(50):
        a, b = rng.integers(0, 5, 12), rng.integers(0, 5, 20)
        table = np.zeros((13, 21), int)
        for i in range(12):
            for j in range(20):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_subsequence(a, b) == table[12, 20]


def test_empty_tables_give_empty_results(spark):
    none = empty(spark)
    path = tables.new_path(spark, "shards")
    token_store.write_shards(none, path, tokenizer_file("byte_bpe_50k.json"))
    benchmark = spark.createDataFrame([(1, "some words of a question")], "item_id long, text string")
    for result in (
        near_duplicates.near_duplicate_components(none),
        quality.judged_documents(none, tokenizer_file("piece_bpe_32k.model")),
        text_scores.scored_documents(none, F.lit(True)),
        language.predicted_languages(none, language.train(none)),
        token_store.read_shards(spark, path),
        packing.packed_documents(none, tokenizer_file("word_bpe_49k.json")),
        personal_data.personal_spans(none),
        decontamination.benchmark_leaks(none, benchmark),
    ):
        assert result.count() == 0


def test_pipeline_drops_copies_with_a_few_changes(spark):
    import corpus_pipeline

    words = [f"word{i}" for i in range(104)]  # 100 shingles; each changed word replaces five
    near = [f"changed{i}" if i in (30, 60) else w for i, w in enumerate(words)]  # 90 / 110 = 0.82
    far = [f"other{i}" if i in (20, 50, 80) else w for i, w in enumerate(words)]  # 85 / 115 = 0.74
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate((words, near, far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_copy(spark, docs, "").collect()} == {0, 2}


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    import corpus_pipeline

    item = "which river runs past the old mill before it meets the sea near the village of brenholt"
    leak = docs.where("doc_id = 4").withColumns({"doc_id": F.lit(5000).cast("long"), "text": F.concat("text", F.lit(f" {item}"))})
    docs.where("doc_id <> 4").union(leak).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    own = texts(docs)
    same = {hashlib.sha1(t.encode()).digest(): i for i, t in sorted(own.items(), reverse=True)}
    assert 5000 not in left and {same[hashlib.sha1(own[i].encode()).digest()] for i in left} == left
    assert len(left) > 60
