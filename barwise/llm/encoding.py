"""Token ids of whole texts from a public tokenizer, encoding each distinct word once.

The tokenizers used here never join characters across the white space between
words, and some not letters with punctuation, so the ids of a text are the ids
of its pieces in order. Words
repeat, so most ids come from a table of words seen before. The result equals
that of encoding each text by itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from barwise.llm.words import TextRun, Words, split_before_spaces, split_words, text_runs

#: Slots of a worker's table of words; a new word replaces the one in its slot.
SLOTS = 1 << 22
#: Ids kept for the words of that table; it starts anew beyond them.
KEPT_IDS = 12 << 20
#: New words that are encoded in one string.
_TOGETHER = 64

#: White space that the tokenizers' patterns may know but the word cutter doesn't.
_ODD_SPACE = "\x1c\x1d\x1e\x1f\x85\xa0                　"


class WordEncoder:
    """Encodes string columns by way of their distinct words.

    ``encode`` turns a list of strings into lists of ids, and ``cut`` a run of
    texts into pieces that the tokenizer never joins. ``keeps_space`` tells
    whether white space belongs to the word after it (byte-level tokenizers)
    or is dropped. Texts near one of the ``markers`` (strings that have an id of
    their own) are encoded as they are. One that leaves the text around it alone
    can be given with its id as ``separator``: new words are then encoded many to a string.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        keeps_space: bool,
        cut: Callable[[TextRun], Words],
        markers: list[str],
        separator: tuple[str, int] | None = None,
    ):
        self.separator = separator
        self.markers = [marker.encode() for marker in markers]
        self.encode_strings = encode
        self.cut = cut
        self.keeps_space = keeps_space
        self._reset()

    def _reset(self) -> None:
        self.hashes, self.first = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.size = np.zeros(SLOTS, np.int32)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        if self.separator is None:
            encoded = self.encode_strings(words)
            size = np.fromiter(map(len, encoded), np.int32, len(encoded))
            return np.fromiter(chain.from_iterable(encoded), np.uint32, int(size.sum())), size
        mark, mark_id = self.separator
        joined = [mark.join(words[a : a + _TOGETHER]) + mark for a in range(0, len(words), _TOGETHER)]
        ids = np.concatenate([np.array(ids, np.uint32) for ids in self.encode_strings(joined)])
        ends = np.flatnonzero(ids == mark_id)
        return np.delete(ids, ends), (np.diff(ends, prepend=-1) - 1).astype(np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new words; returns where their ids lie and how many they are."""
        new, size = self._encode_words(words)
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(max(1 << 20, len(new)), np.uint32)])
        self.ids[self.used : self.used + len(new)] = new
        first = (self.used + np.cumsum(size) - size).astype(np.int32)
        self.used += len(new)
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        self.hashes[slot], self.first[slot], self.size[slot] = hashes, first, size
        return first, size

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column in a row, and where each text's ids start."""
        parts, counts = [], []
        for run in text_runs(column):
            text = run.data.tobytes()
            marked = any(marker in text for marker in self.markers)
            if marked or self.keeps_space and (b"\xc2" in text or b"\xe2" in text or b"\xe1" in text or b"\xe3" in text or any(c in text for c in b"\x1c\x1d\x1e\x1f")):
                strings = [text[a:b].decode() for a, b in zip(run.offsets[:-1], run.offsets[1:])]
                if marked or any(c in s for s in strings for c in _ODD_SPACE):
                    encoded = [np.array(ids, np.uint32) for ids in self.encode_strings(strings)]
                    parts.extend(encoded)
                    counts.extend(map(len, encoded))
                    continue
            words = self.cut(run)
            if self.used > KEPT_IDS:
                self._reset()
            slot = (words.hash & np.uint64(SLOTS - 1)).astype(np.int64)
            start, size = self.first[slot].astype(np.int64), self.size[slot].astype(np.int64)
            new = np.flatnonzero(self.hashes[slot] != words.hash)
            if len(new):
                hashes, sample, which = np.unique(words.hash[new], return_index=True, return_inverse=True)
                sample = new[sample]
                begin, count = self._learn(hashes, [text[a:b].decode() for a, b in zip(words.start[sample].tolist(), words.end[sample].tolist())])
                start[new], size[new] = begin[which], count[which]
            stop = np.cumsum(size)
            total = int(stop[-1]) if len(stop) else 0
            parts.append(self.ids[np.arange(total) + np.repeat(start - stop + size, size)])
            counts.extend(np.diff(np.concatenate([[0], stop])[words.first]).tolist())
        first = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))]).astype(np.int64)
        return np.concatenate(parts) if parts else np.empty(0, np.uint32), first


def _stands_alone(token: AddedToken, markers: list[str]) -> bool:
    """Whether a marker is found wherever it is put, and takes nothing from the text around it."""
    text = token.content
    starts_inside = any(marker.endswith(text[:k]) for marker in markers for k in range(1, len(text)))
    return token.special and not (token.lstrip or token.rstrip or token.single_word or token.normalized or starts_inside)


@lru_cache(maxsize=2)
def word_encoder(path: str, keeps_space: bool) -> WordEncoder:
    """The encoder of a ``tokenizers`` file, one per worker process. Strings of
    special tokens inside a text get the special token's id, as in the plain library call."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    added = tokenizer.get_added_tokens_decoder()
    markers = [token.content for token in added.values()]
    separator = next(((t.content, i) for i, t in added.items() if _stands_alone(t, markers)), None)
    cut = split_before_spaces if keeps_space else partial(split_words, at_punctuation=True)
    return WordEncoder(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], keeps_space, cut, markers, separator)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
