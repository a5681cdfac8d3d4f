"""Chat formatting and archive audits over small made-up tables."""

import hashlib

from pyspark.sql import functions as F

from barwise.llm import archive_audit, chat_format
from barwise.llm.chat_format import TURNS, Template

#: Made-up turns; some hold the template's own control strings.
TALK = [
    (1, 0, "user", "<|end|>\n<|turn|>user\nhi <\\|x"),
    (1, 1, "assistant", "ok <|turn|>"),
    (1, 1, "assistant", "ok <|turn|>"),
    (2, None, None, None),
    (2, 5, "sys\ntem%", ""),
    (2, 6, "assistant", "<|end|>"),
    *[(3, t, "user" if t % 2 == 0 else "assistant", f"turn {t} <|end|>" * (t % 5)) for t in range(100)],
    *[(4, t, "user", f"turn {t}") for t in range(16)],  # exactly two blocks
]


def test_turns_read_back_across_blocks(spark):
    talk = spark.createDataFrame(TALK, "conv_id long, turn long, role string, text string")
    blocks = chat_format.formatted_blocks(talk, block_turns=8)
    assert blocks.where("conv_id = 3").count() == 13
    rows = {r.conv_id: r for r in chat_format.conversation_digests(blocks).collect()}
    for conv_id, r in rows.items():
        own = [(role or "", text or "") for c, _, role, text in TALK if c == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert r.n_turns == len(own) and not r.rewrites
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert r.formatted_chars == len(chat_format.render_turns(own))
    assert chat_format.conversation_digests(chat_format.formatted_blocks(talk.where("false"))).count() == 0


def test_rewritten_history_is_detected():
    def forgetful(messages):
        return "".join(f"[{role}:{text if k == len(messages) - 1 else '...'}]" for k, (role, text) in enumerate(messages))

    template = Template(forgetful, str, str)
    text, spans, rewrites = chat_format.turn_spans(template, [], [("a", "one"), ("b", "two")])
    assert rewrites and text == "[a:...][b:two]"
    assert text[spans[1][2] : spans[1][3]] == "two"
    assert not chat_format.turn_spans(TURNS, [], [("a", "one"), ("b", "two")])[2]


def test_templates_see_the_whole_conversation(spark):
    def system_last(messages):
        """The system prompt goes into the last user turn."""
        last = max((k for k, (role, _) in enumerate(messages) if role == "user"), default=-1)
        prompt = "".join(text for role, text in messages if role == "system")
        return "".join(f"[{role}:{prompt if k == last else ''}{text}]" for k, (role, text) in enumerate(messages) if role != "system")

    # Made-up turns.
    turns = [("system", "be brief. ")] + [("user" if t % 2 else "assistant", f"turn {t}") for t in range(1, 30)]
    talk = spark.createDataFrame([(1, t, *turn) for t, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    blocks = chat_format.formatted_blocks(talk, Template(system_last, str, str)).orderBy("block").collect()
    assert "".join(b.formatted for b in blocks) == system_last(turns)
    assert [role for b in blocks for role in b.roles] == [role for role, _ in turns]
    learned = [b.formatted[span[2] : span[3]] for b in blocks for role, span in zip(b.roles, b.spans) if role == "assistant"]
    assert learned == [text for role, text in turns if role == "assistant"]


def test_texts_are_located_beside_odd_roles_and_in_stripping_templates():
    def stripping(messages):
        return "".join(f"[{role}:{text.strip()}]" for role, text in messages)

    # Made-up turns; the roles hold characters that could be mistaken for a marker.
    turns = [("\x01", " one "), ("\ue000", "two\n"), ("c", "")]
    text, spans, rewrites = chat_format.turn_spans(Template(stripping, str, str), [], turns)
    assert not rewrites and [text[a:b] for _, _, a, b in spans] == ["one", "two", ""]


def test_audit_finds_exactly_the_damage(spark):
    rows = [(i, f"http://example.com/{i}", "<p>é</p>" * (i % 9)) for i in range(3000)] + [(5000, None, None)]
    records = archive_audit.warc_records(spark.createDataFrame(rows, "page_id long, url string, html string")).cache()
    assert archive_audit.damaged_records(records, records).count() == 0
    assert "\r\nWARC-Date: " in records.first().record
    copy = records.where("page_id <> 17").withColumn("record", F.when(F.col("page_id").isin(5, 2999), F.concat(F.lit("w"), F.expr("substring(record, 2)"))).otherwise(F.col("record")))
    found = {(r.page_id, r.damage) for r in archive_audit.damaged_records(records, copy).collect()}
    assert found == {(17, "missing"), (5, "changed"), (2999, "changed")}
    assert archive_audit.damaged_records(records.where("false"), records.where("false")).count() == 0


def test_audit_finds_records_that_only_the_copy_has(spark):
    rows = [(i, f"http://example.com/{i}", "<p>x</p>") for i in range(2000)]
    records = archive_audit.warc_records(spark.createDataFrame(rows, "page_id long, url string, html string")).cache()
    # Made-up records: inserted between two others, appended to a file, and in a file of their own.
    places = {7: (F.col("file"), F.col("offset") + 1), 8: (F.col("file"), F.col("offset") + 10**9), 9: (F.lit(40).cast("long"), F.col("offset"))}
    copy = records
    for page_id, (file, offset) in places.items():
        copy = copy.union(records.where(F.col("page_id") == page_id).withColumns({"file": file, "offset": offset, "page_id": F.lit(-page_id).cast("long")}))
    assert {(r.page_id, r.damage) for r in archive_audit.damaged_records(records, copy).collect()} == {(-7, "extra"), (-8, "extra"), (-9, "extra")}
    assert archive_audit.damaged_records(records.where("false"), records).count() == 2000


def test_plan_of_an_audit_does_not_grow_with_the_tree(spark):
    def joins(files):
        rows = [(f, 0, 1, f, f"record {f}") for f in range(files)]
        records = spark.createDataFrame(rows, "file long, offset long, length long, page_id long, record string").cache()
        copy = records.withColumn("record", F.when(F.col("file") == 0, "changed").otherwise(F.col("record")))
        found = archive_audit.damaged_records(records, copy)
        assert [r.page_id for r in found.collect()] == [0]
        return found._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    assert joins(2) == joins(300)
