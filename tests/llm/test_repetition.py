"""Repetition within texts, passages shared by texts and repair of conversations, against plain Python.

All texts and conversations are made up for the tests.
"""

import itertools
import random
import re
from collections import Counter

import pytest
from corpus import WORD, documents, empty
from pyspark.sql import functions as F

from barwise.llm import conversation_repair, periodic_runs, repeated_passages, tables


def runs_by_definition(words, min_length=24, min_repeats=3):
    found = []
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at + period < len(words):
            stop = at
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - at + period
            smaller = any(all(words[k] == words[k + q] for k in range(at, at + length - q)) for q in range(1, period))
            if stop > at and length >= max(min_length, min_repeats * period) and not smaller:
                found.append((at, length, period))
            at = max(stop, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng, size):
    words = []
    while len(words) < size:
        part = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        words += (part * rng.randint(1, 9))[: rng.randint(1, 60)]
    return words


@pytest.fixture(scope="module")
def docs(spark):
    tables.prepare(spark)
    rng = random.Random(11)
    passage = " ".join(f"shared{k}" for k in range(30))
    rows = [(1000 + k, " ".join(repetitive(rng, 80)), "en", "s", 0, "x", "y") for k in range(40)]
    rows += [(k, f"start{k} {passage}\n\n{k} end", "en", "s", 0, "x", "y") for k in (5, 2000, 2001)]
    rows += [(2002, "word " * 3000, "en", "s", 0, "x", "y"), (2003, f"{passage} {passage}", "en", "s", 0, "x", "y")]
    base = documents(spark)
    return base.union(spark.createDataFrame(rows, base.schema)).repartition(5).cache()


def test_runs_of_short_words_equal_the_definition():
    rng = random.Random(4)
    for _ in range(300):
        words, least = repetitive(rng, rng.randint(5, 90)), rng.choice([6, 24])
        assert periodic_runs.runs_in(words, least) == runs_by_definition(words, least)


def test_documents_are_cut_to_one_period(docs):
    rows = {r.doc_id: r for r in periodic_runs.collapsed_documents(docs).collect()}
    found = 0
    for doc in docs.select("doc_id", "text").collect():
        words = WORD.findall(doc.text or "")
        runs = runs_by_definition(words) if len(words) < 1000 or len(set(words)) == 1 else None
        if runs is None:  # a sentence said again and again
            runs = [(0, len(words), 4)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        row = rows.pop(doc.doc_id)
        assert [tuple(run) for run in row.runs] == runs
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)
        found += len(runs)
    assert not rows and found > 20


def test_summary_names_the_run_with_most_periods(spark):
    text = " ".join(["a"] * 30 + [f"x{k}" for k in range(5)] + ["b", "c"] * 40 + ["end"] + ["d"] * 40)
    docs = spark.createDataFrame([(1, text), (2, "no run here"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs.run_summaries(docs).collect()}
    assert (rows[1].n_runs, rows[1].start, rows[1].length, rows[1].period, rows[1].exponent_milli) == (3, 35, 80, 2, 40000)
    assert (rows[2].n_runs, rows[2].start, rows[2].exponent_milli) == (0, None, None)
    assert rows[2].runs_sha256 == rows[3].collapsed_sha256 and rows[3].collapsed_sha256 is not None


def without_repeats(texts, size):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id] or "")
        gone = set()
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("block_bytes", [8 << 20, 20_000])
def test_repeated_passages_stay_only_where_they_were_first(docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = repeated_passages.without_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == without_repeats(texts, 20)
    assert len(rows) == len(texts)


def damaged_conversations(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "assistant", "user", "system", None, "", "tool"])
            text = rng.choice(["One.", "Two", "Three!", "", None, " \n", f"Own {turn}?"])
            rows.append((conv, rng.choice([turn, turn, None]), role, text, "x"))
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")


def cheapest(symbols):
    """Every way to edit up to the needed number of insertions, judged by the definition."""
    best, n = None, len(symbols)
    for count in range(3):
        for places in itertools.combinations_with_replacement(range(n + 1), count):
            for edits in itertools.product("DKR", repeat=n):
                audit, made, cost = "", [""], 3 * count
                for at in range(n + 1):
                    for _ in range(places.count(at)):
                        audit, made = audit + "I", [m + r for m in made for r in "ua"]
                    if at == n:
                        continue
                    role, fault = symbols[at]
                    audit += edits[at]
                    if edits[at] == "D":
                        cost += 4
                    else:
                        cost += 1000 * (fault in ("blank", "duplicate")) + 3 * (fault == "truncated") + 3 * (edits[at] == "R")
                        made = [m + r for m in made for r in ([role or "?"] if edits[at] == "K" else "ua")]
                if any(re.fullmatch("(s?(ua)+)?", m) for m in made) and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


@pytest.mark.parametrize("block_turns", [256, 2])
def test_repairs_are_the_cheapest_ones(spark, block_turns):
    rows, conversations = damaged_conversations(spark)
    blocks = conversation_repair.repaired_blocks(conversations, block_turns).cache()
    summaries = {r.conv_id: r for r in conversation_repair.repair_summaries(blocks).collect()}
    repaired = {}
    for block in sorted(blocks.collect(), key=lambda b: (b.conv_id, b.block)):
        repaired.setdefault(block.conv_id, []).extend((t.role, t.text) for t in block.turns)
    assert len(summaries) == 60
    for conv in range(60):
        own = sorted((turn is not None, turn or 0, role or "", text or "") for c, turn, role, text, _ in rows if c == conv)
        seen, symbols = set(), []
        for _, _, role, text in own:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else ""
            seen.add((role, text))
            symbols.append((role[:1], fault))
        got, counts = summaries[conv], Counter(fault for _, fault in symbols)
        assert (got.blank, got.duplicate, got.truncated) == (counts["blank"], counts["duplicate"], counts["truncated"])
        assert got.illegal == sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:]))
        turns = {turn for known, turn, _, _ in own if known}
        assert got.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        if len(own) <= 5:
            assert (got.cost, got.audit) == cheapest(symbols)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired[conv]))
        assert len(repaired[conv]) == len(got.audit) - got.audit.count("D")


def test_a_long_conversation_is_repaired_in_blocks(spark):
    rows = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(3000) if k != 1500]
    row = conversation_repair.repair_summaries(conversation_repair.repaired_blocks(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 3, 3000)


def test_empty_tables(spark):
    assert periodic_runs.run_summaries(empty(spark)).count() == 0
    assert repeated_passages.without_repeated_passages(empty(spark)).count() == 0
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_repair.repair_summaries(conversation_repair.repaired_blocks(none)).count() == 0


def test_a_missing_id_comes_first(spark):
    text = " ".join(f"w{k}" for k in range(25))
    docs = spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string")
    rows = {r.doc_id: r.n_removed for r in repeated_passages.without_repeated_passages(docs).select("doc_id", F.col("n_removed")).collect()}
    assert rows == {None: 0, 1: 25}
