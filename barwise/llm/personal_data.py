"""Find and mask personal data by weak supervision, with column functions only.

Patterns propose spans. Four labelers then vote for or against each span, or
abstain: the format of the value, its checksum or range, a list of known
prefixes and suffixes, and the words just before it. How far each labeler can
be trusted is estimated from agreement alone, by expectation-maximisation over
the counts of vote combinations (at most a few hundred rows, whatever the size
of the corpus). A logistic classifier trained on the estimated labels gives the
final verdict. Spans of the four strict kinds are always kept when their format
holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import tables

#: Patterns of candidate values. Possessive repeats keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
}
STRICT = ("email", "ip", "card", "phone")
LABELERS = ("format", "check", "known", "context")

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Endings and beginnings that values of a kind usually have.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|io|de|fr|es|it|uk|eu)$",
    "ip": r"^(?!0\.|255\.|22[4-9]\.|23[0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:AKIA|ghp_|sk-|sk_live_|xox[bp]-|[0-9a-f]{32,}$)",
}
#: Words that announce a value of a kind.
CUES = {
    "email": r"(?i)(?:e-?mail|contact|write to|address)\W*$",
    "ip": r"(?i)(?:ip|host|server|address)\W*$",
    "card": r"(?i)(?:card|visa|account|payment)\W*$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax)\W*$",
    "secret": r"(?i)(?:token|key|secret|password|passwd|pwd|auth)\W*$",
}
_CONTEXT_CHARS = 24


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def strict_format(kind: str, value: Column) -> Column:
    """Whether a candidate of a strict kind holds its format."""
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(kind == "email")


def votes(kind: str, value: Column, before: Column) -> dict[str, Column]:
    """Votes of the labelers on a candidate: 1 for, -1 against, 0 abstains."""
    if kind == "secret":
        form = F.when(value.rlike("[A-Za-z]") & value.rlike("[0-9]"), 1).otherwise(-1)
        letters = F.length(F.regexp_replace(value, "[0-9]", ""))
        check = F.when((F.length(value) - letters) * 5 >= F.length(value), 1).otherwise(-1)
    else:
        form = F.when(strict_format(kind, value), 1).otherwise(-1)
        check = F.when(F.call_function("luhn_check", _digits(value)), 1).otherwise(-1) if kind == "card" else F.lit(0)
    known = F.when(value.rlike(KNOWN[kind]), 1).otherwise(0 if kind in ("email", "secret") else -1)
    context = F.when(before.rlike(CUES[kind]), 1).when(before.rlike(r"[#$%&*=/]$"), -1).otherwise(0)
    return dict(zip(LABELERS, (form, check, known, context)))


@dataclass
class SpanClassifier:
    """Logistic weights: one for each kind, and one for each labeler's vote."""

    bias: dict[str, float]
    weight: dict[str, float]

    def accepts(self, kind: str, vote: dict[str, Column]) -> Column:
        total = F.lit(self.bias.get(kind, 0.0))
        for name in LABELERS:
            total = total + vote[name] * F.lit(self.weight[name])
        return total > 0


def labeler_beliefs(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> list[float]:
    """Probability that each vote combination marks a true span.

    ``patterns`` lists vote combinations with their counts. Each labeler has
    one chance of a vote for, and one against, among true and false spans.
    """
    belief = [1 / (1 + math.exp(-sum(votes))) for votes, _ in patterns]
    for _ in range(steps):
        chance = {}
        for truth in (True, False):
            mass = [(b if truth else 1 - b) * n for b, (_, n) in zip(belief, patterns)]
            for k in range(len(LABELERS)):
                for vote in (-1, 0, 1):
                    seen = sum(m for m, (v, _) in zip(mass, patterns) if v[k] == vote)
                    chance[truth, k, vote] = (seen + 1) / (sum(mass) + 3)
            chance[truth] = (sum(mass) + 1) / (sum(n for _, n in patterns) + 2)
        belief = []
        for votes, _ in patterns:
            odds = math.log(chance[True] / chance[False]) + sum(math.log(chance[True, k, v] / chance[False, k, v]) for k, v in enumerate(votes))
            belief.append(1 / (1 + math.exp(-max(-50.0, min(50.0, odds)))))
    return belief


def train_classifier(rows: list[tuple[str, tuple[int, ...], int]], steps: int = 400) -> SpanClassifier:
    """Fit logistic weights to the estimated labels of vote combinations per kind."""
    kinds = sorted({kind for kind, _, _ in rows})
    bias, weight = dict.fromkeys(kinds, 0.0), dict.fromkeys(LABELERS, 1.0)
    belief = {}
    for kind in kinds:
        own = [(votes, n) for k, votes, n in rows if k == kind]
        belief |= {(kind, votes): b for (votes, _), b in zip(own, labeler_beliefs(own))}
    share = {kind: sum(n for k, _, n in rows if k == kind) for kind in kinds}
    for _ in range(steps):
        step = dict.fromkeys([*kinds, *LABELERS], 0.0)
        for kind, votes, n in rows:
            logit = bias[kind] + sum(weight[name] * v for name, v in zip(LABELERS, votes))
            error = (belief[kind, votes] - 1 / (1 + math.exp(-max(-50.0, min(50.0, logit))))) * n / share[kind]
            step[kind] += error
            for name, v in zip(LABELERS, votes):
                step[name] += error * v / len(kinds)
        for name in kinds:
            bias[name] += 0.5 * step[name]
        for name in LABELERS:
            weight[name] += 0.5 * step[name]
    return SpanClassifier(bias, weight)


def candidates(docs: DataFrame) -> DataFrame:
    """All pattern matches: doc_id, kind, start and end in characters, the four votes and whether a strict format holds.

    Matches of one kind don't overlap; those of different kinds may.
    """
    text = F.col("text")
    found = docs.select("doc_id", "text").where(text.rlike("[0-9@]"))
    for kind, pattern in PATTERNS.items():
        found = found.withColumn(kind, F.regexp_extract_all(text, F.lit(pattern), 0))
    found = found.where(sum(F.size(kind) for kind in PATTERNS) > 0)
    parts = [
        F.when(F.size(kind) > 0, F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.col(kind).alias("value"))).alias(kind)
        for kind, pattern in PATTERNS.items()
    ]
    split = found.select("doc_id", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.transform(part, lambda x: F.struct(x["gap"].alias("gap"), x["value"].alias("value"))).alias("parts")) for kind, part in zip(PATTERNS, parts)])).alias("k"))
    rows = split.where("k.parts is not null").select("doc_id", "k.kind", F.posexplode("k.parts").alias("at", "part"))
    before = Window.partitionBy("doc_id", "kind").orderBy("at")
    end = F.sum(F.length("part.gap") + F.coalesce(F.length("part.value"), F.lit(0))).over(before)
    placed = rows.select("doc_id", "kind", F.col("part.value").alias("value"), F.right("part.gap", F.lit(_CONTEXT_CHARS)).alias("before"), end.alias("end")).where("value is not null")
    by_kind = {kind: votes(kind, F.col("value"), F.col("before")) for kind in PATTERNS}

    def of_kind(choices: dict[str, Column]) -> Column:
        return F.coalesce(*[F.when(F.col("kind") == kind, choice) for kind, choice in choices.items()])

    chosen = [of_kind({kind: by_kind[kind][name] for kind in PATTERNS}).alias(name) for name in LABELERS]
    strict = of_kind({kind: strict_format(kind, F.col("value")) for kind in PATTERNS}).alias("strict")
    return placed.select("doc_id", "kind", (F.col("end") - F.length("value")).alias("start"), "end", *chosen, strict)


def learned_classifier(found: DataFrame) -> SpanClassifier:
    """Train on the vote combinations of a candidate table."""
    rows = found.groupBy("kind", *LABELERS).count().orderBy("kind", *LABELERS).collect()
    return train_classifier([(r[0], tuple(r[1:-1]), r[-1]) for r in rows])


def _accepted(classifier: SpanClassifier, kind: Column | str, vote: dict[str, Column], strict: Column) -> Column:
    """Strict spans stay; the classifier decides on spans of other kinds."""
    if isinstance(kind, str):
        return strict if kind in STRICT else classifier.accepts(kind, vote)
    others = [F.when(kind == k, classifier.accepts(k, vote)) for k in PATTERNS if k not in STRICT]
    return F.coalesce(*others, strict)


def personal_spans(docs: DataFrame) -> DataFrame:
    """Accepted spans of every document: doc_id, kind, start, end (exclusive), in characters.

    ``docs`` needs doc_id (unique) and text; a null text has no spans.
    """
    tables.prepare(docs.sparkSession)
    found = tables.stored(candidates(docs), "span-candidates")
    vote = {name: F.col(name) for name in LABELERS}
    return found.where(_accepted(learned_classifier(found), F.col("kind"), vote, F.col("strict"))).select("doc_id", "kind", "start", "end")


def _masked(text: Column, kind: str, classifier: SpanClassifier) -> Column:
    """A text with the accepted values of one kind replaced."""

    def join(gap: Column, value: Column) -> Column:
        hide = _accepted(classifier, kind, votes(kind, value, F.right(gap, F.lit(_CONTEXT_CHARS))), strict_format(kind, value))
        return F.concat(gap, F.when(value.isNull(), "").when(hide, f"<{kind}>").otherwise(value))

    pattern = PATTERNS[kind]
    changed = F.array_join(F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0), join), "")
    return F.when(text.rlike(pattern), changed).otherwise(text)


def masked_documents(docs: DataFrame) -> DataFrame:
    """The same table with every personal value in ``text`` replaced by its kind in angle brackets."""
    tables.prepare(docs.sparkSession)
    classifier = learned_classifier(tables.stored(candidates(docs), "span-candidates"))
    for kind in ("email", "ip", "phone", "card", "secret"):
        docs = docs.withColumn("text", _masked(F.col("text"), kind, classifier))
    return docs


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document names e-mail addresses, IP addresses, payment cards, phone numbers and secrets."""
    docs = tables.documents(spark, data_dir)
    order = F.array_position(F.array(*[F.lit(k) for k in PATTERNS]), F.col("kind"))
    name = F.concat_ws(":", "kind", "start", "end")
    span = F.struct("start", order.alias("order"), name.alias("name"))
    strict = F.col("kind").isin(*STRICT)
    per_doc = personal_spans(docs).groupBy("doc_id").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in STRICT],
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(strict, span))), lambda s: s["name"]), ",").alias("base"),
        F.array_join(F.transform(F.sort_array(F.collect_list(span)), lambda s: s["name"]), ",").alias("spans"),
    )
    none = F.lit("")
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in STRICT],
        F.sha2(F.coalesce("base", none), 256).alias("base_sha256"),
        F.coalesce("spans", none).alias("spans"),
    )
