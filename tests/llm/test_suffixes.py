"""Suffix arrays against plain sorting of all suffixes."""

import random

import numpy as np
import pytest

from shoptide.llm.suffixes import repeated_starts, suffix_order


@pytest.mark.parametrize("letters", [1, 2, 3, 50])
def test_order_of_suffixes(letters):
    rng = random.Random(letters)
    for size in [*range(20), 300]:
        symbols = np.array([rng.randint(1, letters) for _ in range(size)], np.int64)
        assert suffix_order(symbols).tolist() == sorted(range(size), key=lambda k: symbols[k:].tolist())


def test_too_many_symbols_are_refused():
    with pytest.raises(ValueError):
        suffix_order(np.ones(2_000_000, np.int64))


@pytest.mark.parametrize("length", [8, 13])
def test_repeated_starts(length):
    rng = random.Random(length)
    texts = [b"", b"ab", bytes(30), b"\xff" * 20] + [bytes(rng.choices(b"ab", k=rng.randint(0, 60))) for _ in range(12)]
    places = [(k, i) for k, t in enumerate(texts) for i in range(len(t) - length + 1)]
    strings = [texts[k][i : i + length] for k, i in places]
    found = {(k, i) for k, a, b in zip(*repeated_starts(texts, length)) for i in range(a, b + 1)}
    assert found == {p for p, s in zip(places, strings) if strings.count(s) > 1}
