"""Suffix arrays by a difference cover.

Suffixes that start at places 1 and 2 of every three are the sample.  They are
sorted by their first three symbols and named by their rank; while names
repeat, the string of names is sorted in the same way.  The other suffixes
follow from one symbol and the rank of the sampled suffix behind it, and both
lists are merged.
"""

from __future__ import annotations

import numpy as np

#: Bits for a symbol or rank, so that three fit into one sort key.
_BITS = 21


def _joined(*parts: np.ndarray) -> np.ndarray:
    key = parts[0]
    for part in parts[1:]:
        key = (key << _BITS) | part
    return key


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; symbols are 1 or more.

    Takes up to 2,000,000 symbols, each below that number too.
    """
    n = len(symbols)
    if n >= 2_000_000:
        raise ValueError("too many symbols for one suffix array")
    if n < 3:
        return np.array(sorted(range(n), key=lambda k: symbols[k:].tolist()), np.int64)
    s = np.concatenate([symbols.astype(np.int64), np.zeros(4, np.int64)])
    # With n = 1 (mod 3) an empty suffix ends the first half of the sample.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = _joined(s[sample], s[sample + 1], s[sample + 2])
    order = np.argsort(triples)
    ranked = triples[order]
    names = np.empty(len(sample), np.int64)
    names[order] = np.cumsum(np.append(True, ranked[1:] != ranked[:-1]))
    if names[order[-1]] < len(sample):
        order = suffix_order(names)
        names[order] = np.arange(1, len(sample) + 1)
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = names

    sampled = sample[order]
    sampled = sampled[sampled < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_joined(s[rest], rank[rest + 1]))]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    before = np.searchsorted(_joined(s[one], rank[one + 1]), _joined(s[rest], rank[rest + 1]))
    before += np.searchsorted(_joined(s[two], s[two + 1], rank[two + 2]), _joined(s[rest], s[rest + 1], rank[rest + 2]))
    merged, free = np.empty(n, np.int64), np.ones(n, bool)
    places = before + np.arange(len(rest))
    merged[places] = rest
    free[places] = False
    merged[free] = sampled
    return merged


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose next ``length`` bytes also start elsewhere in ``texts``.

    Strings do not cross from one text to the next.  Returns for each run the
    number of its text and its first and last start in it.  ``length`` is 8 or
    more.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"\0".join([*texts, bytes(8)]), np.uint8)
    edges = np.concatenate([[0], np.cumsum(sizes + 1)])
    symbols = data[: edges[-1]].astype(np.int64) + 2
    symbols[edges[1:] - 1] = 1
    usable = np.zeros(len(symbols) + 1, np.int64)
    full = np.flatnonzero(sizes >= length)
    usable[edges[full]] += 1
    usable[edges[full] + sizes[full] - length + 1] -= 1
    usable = np.cumsum(usable[:-1]) > 0

    order = suffix_order(symbols)
    order = order[usable[order]]
    eights = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view(np.uint64).ravel()
    equal = np.arange(len(order) - 1)
    for at in [length - 8, *range(0, length - 8, 8)]:
        equal = equal[eights[order[equal] + at] == eights[order[equal + 1] + at]]
    again = np.zeros(len(symbols) + 1, np.int8)
    again[order[equal]] = again[order[equal + 1]] = 1
    steps = np.diff(again, prepend=np.int8(0))
    first, last = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) - 1
    which = np.searchsorted(edges, first, "right") - 1
    return which, first - edges[which], last - edges[which]
