"""Render conversations with a chat template and find each turn in the output.

A template is a black box from messages to text. Successive prefixes of a
conversation are rendered; what a render adds to the one before is the span of
its last turn. A template that changes earlier output is detected, and the
changed part then belongs to the turn that changed it. A turn's text is located
by rendering again with a marker character in its place; where earlier output
changed, this is done in the final output, so that texts which moved stay known.

A template may look at all turns of a conversation, so a conversation is rendered
as a whole. Only a template that declares its turns ``local`` gets long
conversations in blocks of turns, each after the turn before it, so that no task
renders more than a block.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm import tables

BLOCK_TURNS = 8
_BATCH_CHARS = 4 << 20
_BLOCKS = pa.schema(
    {
        "conv_id": pa.int64(),
        "block": pa.int64(),
        "formatted": pa.string(),
        "roles": pa.list_(pa.string()),
        "spans": pa.list_(pa.list_(pa.int32())),
        "rewrites": pa.bool_(),
    }
)
_TURN = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.DOTALL)


@dataclass(frozen=True)
class Template:
    """``render`` turns a list of (role, text) into one string; ``escape`` and
    ``unescape`` are what it does to control strings inside a text, and undoes.
    ``local`` promises that the output for a turn depends on nothing but that turn
    and the one before."""

    render: Callable[[list[tuple[str, str]]], str]
    escape: Callable[[str], str]
    unescape: Callable[[str], str]
    local: bool = False


def escape_controls(text: str) -> str:
    """Make ``<|`` harmless: one more backslash between the two characters."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape_controls(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render_turns(messages: list[tuple[str, str]]) -> str:
    """``<|turn|>role``, the text on new lines, ``<|end|>``; line breaks in roles are escaped."""
    return "".join(f"<|turn|>{_escape_role(role)}\n{escape_controls(text)}<|end|>\n" for role, text in messages)


def _escape_role(role: str) -> str:
    return escape_controls(role).replace("%", "%25").replace("\n", "%0A")


def _unescape_role(role: str) -> str:
    return unescape_controls(role.replace("%0A", "\n").replace("%25", "%"))


TURNS = Template(render_turns, escape_controls, unescape_controls, local=True)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Read (role, text) pairs back from the output of ``render_turns``."""
    return [(_unescape_role(role), unescape_controls(text)) for role, text in _TURN.findall(formatted)]


def _common_prefix(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _unused_character(text: str) -> str:
    """A private-use character that the text doesn't hold."""
    return next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)


def _own_text(template: Template, messages: list[tuple[str, str]], k: int, rendered: str, start: int, marker: str) -> tuple[int, int] | None:
    """Where the text of turn ``k`` first lies in ``rendered``, at ``start`` or later; None if it isn't there."""
    probe = template.render(messages[:k] + [(messages[k][0], marker)] + messages[k + 1 :])
    head = probe.find(marker, start)
    if head < 0 or not rendered.startswith(probe[:head]):
        return None
    return head, head + 1 + (len(rendered) - len(probe)) // probe.count(marker)


def turn_spans(template: Template, before: list[tuple[str, str]], messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """Render ``messages`` after ``before``, one prefix at a time.

    Returns the new text; for each turn where it starts and ends, and where its
    own text does; and whether the template rewrote earlier output. A text that
    the final output no longer holds has an empty span.
    """
    skip = template.render(before) if before else ""
    marker = _unused_character("".join(chain.from_iterable(before + messages)))
    last, spans, rewrites = skip, [], False
    for k in range(len(messages)):
        known = before + messages[: k + 1]
        now = template.render(known)
        start = len(last)
        if not now.startswith(last):
            rewrites, start = True, _common_prefix(last, now)
            spans = [tuple(min(x, start) for x in span) for span in spans]
        own = _own_text(template, known, len(known) - 1, now, start, marker)
        spans.append((start, len(now), *(own or (start, start))))
        last = now
    if rewrites:
        everything = before + messages
        for k, (start, end, _, _) in enumerate(spans):
            own = _own_text(template, everything, len(before) + k, last, 0, marker)
            spans[k] = (start, end, *(own or (start, start)))
    cut = _common_prefix(skip, last)
    return last[cut:], [tuple(x - cut for x in span) for span in spans], rewrites


def formatted_blocks(conversations: DataFrame, template: Template = TURNS, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), a row for each block of turns.

    Unless the turns of ``template`` are local, a conversation is a single block.
    Returns conv_id, block (from 0), formatted, roles, spans (start and end of
    each turn, start and end of its text, in characters of ``formatted``) and
    rewrites. Rows follow ``turn``, nulls first; ties follow role and text, and
    repeated rows all count. A null role or text is empty.
    """
    tables.prepare(conversations.sparkSession)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    clean = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = clean.withColumn("at", F.row_number().over(order) - 1)
    if template.local:  # the turn before a block goes along with it
        own = F.expr(f"at div {block_turns}")
        copies = F.when((F.col("at") + 1) % block_turns == 0, F.array(own, own + 1)).otherwise(F.array(own))
    else:
        copies = F.array(F.lit(0).cast("long"))
    rows = numbered.select("conv_id", "at", "role", "text", F.explode(copies).alias("block"))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        turns = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (conv_id, block), group in groupby(turns, key=itemgetter(0, 1)):
            own = list(group)
            messages = [(role, text) for _, _, _, role, text in own]
            known = sum(at < block * block_turns for _, _, at, _, _ in own)
            if known == len(own):  # a full last block has no successor
                continue
            text, spans, rewrites = turn_spans(template, messages[:known], messages[known:])
            made.append({"conv_id": conv_id, "block": block, "formatted": text, "roles": [role for role, _ in messages[known:]], "spans": spans, "rewrites": rewrites})
            size += len(text)
            if size > _BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(made, _BLOCKS)
                made, size = [], 0
        if made:
            yield pa.RecordBatch.from_pylist(made, _BLOCKS)

    schema = "conv_id long, block long, formatted string, roles array<string>, spans array<array<int>>, rewrites boolean"
    dealt = rows.select("conv_id", "block", "at", "role", "text").repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", "at")
    return dealt.mapInArrow(render, schema)


def conversation_digests(blocks: DataFrame, template: Template = TURNS, learned_role: str = "assistant") -> DataFrame:
    """Read formatted conversations back and sum them up, one row each.

    n_turns and turns_sha256 come from parsing the text; loss_chars and
    loss_sha256 from the text spans of ``learned_role``, without escapes.
    Blocks are hashed in order as they stream by, so a task holds one at a time.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def row() -> pd.DataFrame:
            turns, turns_hash, loss, loss_hash, size, rewrites = state
            return pd.DataFrame([[current, turns, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), size, rewrites]], columns=names)

        done = []
        for batch in batches:
            for block in batch.itertuples():
                if block.conv_id != current:
                    if state:
                        done.append(row())
                    current, state = block.conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, False]
                for role, text in parse_turns(block.formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                for role, span in zip(block.roles, block.spans):
                    if role == learned_role:
                        learned = template.unescape(block.formatted[span[2] : span[3]])
                        state[2] += len(learned)
                        state[3].update(learned.encode())
                state[4] += len(block.formatted)
                state[5] |= bool(block.rewrites)
            if done:
                yield pd.concat(done)
                done = []
        if state:
            yield row()

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "rewrites"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, rewrites boolean"
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInPandas(digest, schema)
