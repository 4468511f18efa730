"""Suffix order by the difference-cover algorithm, in numpy.

Suffixes at places 1 and 2 modulo 3 are the sample.  Their first three
characters are sorted and named, and the string of names is ordered by
recursion, which orders the sample.  Any other suffix then compares by one or
two characters and the rank of a sampled suffix, so the rest merges in.
"""

from __future__ import annotations

import numpy as np


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys' sorting order, and their dense ranks from 0."""
    order = np.argsort(keys)
    new = np.ones(len(keys), dtype=np.int64)
    sorted_keys = keys[order]
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=new[1:], casting="unsafe")
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.cumsum(new) - 1
    return order, rank


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by at least ``depth`` characters.

    ``text`` holds fewer than 2^20 integers, from 1 to 2^20.  A name
    covers three characters of the level above, so the recursion ends once one
    character covers the depth; suffixes equal to that depth lie together.
    """
    return np.argsort(_ranks(text.astype(np.int64), depth), kind="stable")


def _ranks(s: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes of ``s`` in that order; equal ones may share theirs."""
    if depth <= 1:
        return _places(s)[1]
    n = len(s)
    p = np.append(s, np.zeros(5, np.int64))
    # One place past the end closes the first half of the sample with zeros.
    one, two = np.arange(1, n + 2, 3), np.arange(2, n + 2, 3)
    sample = np.concatenate([one, two])
    triples = _places((p[sample] << 42) | (p[sample + 1] << 21) | p[sample + 2])[1]
    rank = np.zeros(n + 5, np.int64)
    distinct = int(triples.max()) + 1 == len(triples)
    rank[sample] = (triples if distinct else _ranks(triples + 1, -(-depth // 3))) + 1

    # A suffix from the rest compares with the sample's first half by one
    # character and a rank, and with its second half by two and a rank.
    rest, one, two = np.arange(0, n, 3), one[one < n], two[two < n]
    first = (p[:n] << 21) | rank[1:n + 1]
    second = (p[:n] << 42) | (p[1:n + 1] << 21) | rank[2:n + 2]
    order = rest[np.argsort(first[rest])]
    before = (np.searchsorted(np.sort(first[one]), first[order])
              + np.searchsorted(np.sort(second[two]), second[order]))
    # Suffixes equal to the depth may come in any order; their places must still rise.
    before = np.maximum.accumulate(before)
    out = np.empty(n, np.int64)
    out[order] = before + np.arange(len(order))
    taken = np.ones(n, dtype=bool)
    taken[out[order]] = False
    both = np.concatenate([one, two])
    out[both[np.argsort(rank[both])]] = np.flatnonzero(taken)
    return out
