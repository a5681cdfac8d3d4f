"""Small made-up documents for the text operators, odd ones included."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "en": ["th", "er", "ing", "on", "the", "and", "wh", "re", "st", "ou", "ly", "ble"],
    "de": ["ung", "ch", "ei", "zu", "ver", "ß", "ü", "keit", "pf", "sch", "ä", "ge"],
}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def documents(spark, rows=80, seed=3):
    """Prose in two languages, copies, near copies and odd rows; columns named like results."""
    rng = random.Random(seed)
    texts = [(sentence(rng, lang := rng.choice(["en", "de"]), rng.randint(60, 300)), lang) for _ in range(rows)]
    texts += [texts[0]] * 3
    for k in range(6):  # one word changed, in a long text
        words = texts[1][0].split(" ")
        words[k * 7 + 3] = f"changed{k}"
        texts.append((" ".join(words), texts[1][1]))
    texts += [(None, "en"), ("", "en"), (" \n\t ", None), ("one", None), ("One", "de"), ("a b c", "en"), ("12 34 !", "en"), ("é" * 50_000, "de"), ((sentence(rng, "en", 4) + "\n") * 3000, "en")]
    data = [(i * 3 + 1, text, lang, "s", len(text or ""), "x", "y") for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame(data, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
