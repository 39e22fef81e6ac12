"""Suffix arrays and common prefixes of byte arrays, computed with whole-array steps."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number, zeros past the end."""
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | padded[i:i + len(text)]
    return words


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes form groups; a group
    is sorted further by the groups of the suffixes h bytes on, which doubles h.  Suffixes that
    are alone in their group are final and take no part in later steps.
    """
    n = len(text)
    words = _words(text)
    order = np.argsort(words)
    sorted_words = words[order]
    places = np.arange(n)
    fresh = np.concatenate(([True], sorted_words[1:] != sorted_words[:-1]))[:n]
    group = np.maximum.accumulate(np.where(fresh, places, 0))
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = group + 1, 0
    open_, h = places, 8
    while h < depth:
        own = group[open_]
        alone = np.concatenate(([True], own[1:] != own[:-1])) & np.concatenate((own[1:] != own[:-1], [True]))
        open_ = open_[~alone[:len(own)]]
        if not len(open_):
            break
        suffixes, own = order[open_], group[open_]
        key = (own << 32) | rank[np.minimum(suffixes + h, n)]
        by_key = np.argsort(key)
        order[open_] = suffixes = suffixes[by_key]
        key = key[by_key]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        group[open_] = np.maximum.accumulate(np.where(fresh, open_, 0))
        rank[suffixes] = group[open_] + 1
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the length of the prefix shared with the place before.

    Kasai's rule: walking in text order, if a suffix and the one sorted before it both follow
    suffixes that were neighbours with L bytes in common, they share L - 1 bytes.  Bytes are
    compared only where such a run begins.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    positions = np.arange(n)
    follows = np.zeros(n, bool)
    follows[1:] = (before[1:] == before[:-1] + 1) & (before[1:] > 0) & (text[:-1] == text[before[1:] - 1])
    heads = np.flatnonzero(~follows & (before >= 0))
    shared = np.zeros(n, np.int64)
    words = _words(text)
    active, at = heads, 0
    while len(active):
        a, b = active + at, before[active] + at
        inside = np.maximum(a, b) + 8 <= n
        equal = inside.copy()
        equal[inside] = words[a[inside]] == words[b[inside]]
        ended = active[~equal]
        if len(ended):
            count = np.full(len(ended), at)
            going = np.ones(len(ended), bool)
            for _ in range(8):
                a, b = ended + count, before[ended] + count
                going &= np.maximum(a, b) < n
                going[going] = text[a[going]] == text[b[going]]
                count[going] += 1
            shared[ended] = count
        active, at = active[equal], at + 8
    head = np.maximum.accumulate(np.where(follows, 0, positions))
    return (shared[head] - (positions - head))[order]
