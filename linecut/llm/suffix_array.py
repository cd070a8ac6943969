"""Suffix arrays by induced sorting, with numpy doing each bucket at once.

A suffix is of type S if it is smaller than the one that follows it, else L. The
S suffixes right after an L one ("leftmost smaller") are sorted first; all others
then fall into place in two sweeps over the buckets of first letters.
"""

from __future__ import annotations

import numpy as np

from linecut.llm.textbytes import SpanHasher


def is_small(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last one is."""
    change = np.flatnonzero(text[1:] != text[:-1])
    small = np.ones(len(text), bool)
    if len(change):
        rises = text[change] < text[change + 1]
        small[: change[-1] + 1] = np.repeat(rises, np.diff(np.concatenate([[-1], change])))
    return small


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    size = np.bincount(text, minlength=256)
    ends = np.cumsum(size)
    out = np.full(len(text), -1, np.int64)
    letters = np.flatnonzero(size)

    def place(found: np.ndarray, at: np.ndarray, step: int) -> None:
        first = text[found]
        order = np.argsort(first, kind="stable")
        count = np.bincount(first, minlength=256)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count)
        out[np.repeat(at, count) + step * rank] = found[order]
        at += step * count

    def before(these: np.ndarray, want_small: bool) -> np.ndarray:
        these = these[these > 0] - 1
        return these[small[these] == want_small]

    group = np.searchsorted(text[leftmost], np.arange(257))
    heads = ends - size
    for c in letters:
        done = ends[c] - size[c]
        while done < heads[c]:  # suffixes may bring others into their own bucket
            done, new = heads[c], out[done : heads[c]]
            place(before(new, False), heads, 1)
        place(before(leftmost[group[c] : group[c + 1]], False), heads, 1)
    tails = ends - 1
    place(np.array([len(text) - 1]), tails, -1)
    for c in letters[::-1]:
        done = ends[c] - 1
        while done > tails[c]:
            done, new = tails[c], out[tails[c] + 1 : done + 1][::-1]
            place(before(new, True), tails, -1)
        place(before(out[ends[c] - size[c] : heads[c]][::-1], True), tails, -1)
    return out


def _order_of_names(names: np.ndarray) -> np.ndarray:
    """Suffixes of a sequence of names in order: names of pairs, of pairs of pairs and so on, until all differ."""
    rank, width = names.astype(np.int64), 1
    while True:
        nxt = np.zeros(len(rank), np.int64)
        nxt[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 2) + nxt
        order = np.argsort(key)
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        width *= 2
        if new[-1] == len(new) - 1 or width >= len(rank):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. ``text`` is an array of bytes whose last is 0 and no other."""
    small = is_small(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        rough = leftmost[np.argsort(text[leftmost], kind="stable")]
        order = _induce(text, small, rough)
        is_left = np.zeros(len(text), bool)
        is_left[leftmost] = True
        order = order[is_left[order]]  # now sorted by the stretch up to the next one
        stop = np.full(len(text), len(text))
        stop[leftmost[:-1]] = leftmost[1:] + 1
        hashes = SpanHasher(text)(order, stop[order])
        names = np.zeros(len(text), np.int64)
        names[order[1:]] = np.cumsum(hashes[1:] != hashes[:-1])
        leftmost = leftmost[_order_of_names(names[leftmost])]
    return _induce(text, small, leftmost)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, how many bytes it shares with the one before it in ``order``, up to the next byte below 2.

    Where the bytes before both suffixes are equal, the value is that of the previous
    position less one. Only the other positions are compared byte by byte.
    """
    n = len(text)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = (previous <= 0) | (at == 0)
    fresh[1:] |= (text[:-1] != text[previous[1:] - 1]) | (text[:-1] < 2)
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(fresh & (previous >= 0))
    stops = np.flatnonzero(text < 2)
    eight = np.lib.stride_tricks.as_strided(np.concatenate([text, np.zeros(8, np.uint8)]).view(np.uint8), (n, 8), (1, 1))
    eight = np.ascontiguousarray(eight).view(np.uint64).ravel()
    for width, words in ((8, eight), (1, text)):
        left = open_
        while len(left):
            a, b = left + shared[left], previous[left] + shared[left]
            same = words[np.minimum(a, n - 1)] == words[np.minimum(b, n - 1)]
            same &= (a < n) & (b < n)
            left, a = left[same], a[same]
            inside = stops[np.searchsorted(stops, np.minimum(a, n - 1))] >= a + width
            left = left[inside]
            shared[left] += width
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.where(fresh, shared, shared[last] - (at - last))
