"""Token ids against the plain call of the tokenizers library."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barwise.llm.encoding import tokenizer_file, word_encoder


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_special_strings_in_a_text_get_their_own_id(name, keeps_space):
    plain = Tokenizer.from_file(tokenizer_file(name))
    markers = [token.content for token in plain.get_added_tokens_decoder().values()]
    texts = ["plain words, twice plain", f"a {markers[0]} b", f"{markers[-1]}x{markers[0]}", "", None, "don't  stop\n\nnow"]
    ids, first = word_encoder(tokenizer_file(name), keeps_space).encode(pa.array(texts, pa.string()))
    expected = [plain.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == expected
    alone, _ = word_encoder(tokenizer_file(name), keeps_space).encode(pa.array(texts[:1], pa.string()))
    assert alone.tolist() == expected[0]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_new_words_are_encoded_many_to_a_string(monkeypatch, name, keeps_space):
    word_encoder.cache_clear()
    encoder, tokenizer = word_encoder(tokenizer_file(name), keeps_space), Tokenizer.from_file(tokenizer_file(name))
    strings, encode = [], encoder.encode_strings
    monkeypatch.setattr(encoder, "encode_strings", lambda words: strings.extend(words) or encode(words))
    texts = ["", "  two  spaces ", "a<|b |> <| endof |", "\n\nlines\n", " ".join(f"wörd{i}x" for i in range(500))]
    ids, first = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(strings) < 20
