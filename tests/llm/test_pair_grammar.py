import numpy as np

from barwise.llm import pair_grammar


def test_compression_goes_on_until_no_pair_is_frequent():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 5000, 400)
    parts = [part for _ in range(30) for part in (passage, rng.integers(0, 50_000, 2000))]
    ids = np.concatenate(parts).astype(np.uint32)
    grammar = pair_grammar.compress(ids)
    assert (pair_grammar.read_range(grammar) == ids).all()
    assert (pair_grammar.read_range(grammar, 777, 5000) == ids[777:5777]).all()
    assert grammar.length.max() > 100  # the passage became one symbol, or a few
    left = grammar.symbols.astype(np.uint64)
    _, counts = np.unique(left[:-1] << np.uint64(32) | left[1:], return_counts=True)
    assert counts.max() < pair_grammar.FREQUENT


def test_later_rounds_count_only_around_changes(monkeypatch):
    counted, frequent_pairs = [], pair_grammar._frequent_pairs

    def counting(x, *at):
        counted.append(len(at[0]) if at else len(x))
        return frequent_pairs(x, *at)

    monkeypatch.setattr(pair_grammar, "_frequent_pairs", counting)
    rng = np.random.default_rng(2)
    passage = rng.integers(0, 5000, 1000)
    ids = np.concatenate([part for _ in range(8) for part in (passage, rng.integers(0, 1 << 20, 10_000))]).astype(np.uint32)
    assert (pair_grammar.read_range(pair_grammar.compress(ids)) == ids).all()
    assert len(counted) > 5 and sum(counted[1:]) < len(ids)
