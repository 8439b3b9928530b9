"""Sets of word shingles and the links between sets that are nearly equal."""

from __future__ import annotations

from functools import lru_cache
from math import exp

import numpy as np

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def scramble(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one mixing of 64-bit integers."""
    values = (values ^ values >> np.uint64(32)) * _B
    values = (values ^ values >> np.uint64(29)) * _A
    return values ^ values >> np.uint64(32)


class WordHashes(dict):
    """64-bit hash of each word, remembered up to a bound."""

    def __init__(self) -> None:
        from xxhash import xxh3_64_intdigest

        super().__init__()
        self.digest = xxh3_64_intdigest

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 100_000:
            self.clear()
        self[word] = value = self.digest(word)
        return value


def shingle_set(text: str, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``n`` words; a shorter text is one run, one without words is empty."""
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    own = np.array([hashes[word] for word in words], np.uint64)
    size = min(n, len(own))
    runs = np.full(len(own) - size + 1, size, np.uint64)
    for i in range(size):
        runs = scramble(runs) + own[i:len(own) - size + 1 + i]
    return np.unique(scramble(runs))


def size_bands(largest: int, percent: int) -> list[int]:
    """First sizes of bands such that two similar sets lie in one band or in neighbouring ones."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(bands[-1] * 100 // percent + 1)
    return bands


@lru_cache(maxsize=4096)
def _parts(smallest: int, largest: int, percent: int) -> int:
    """Into how many parts sets of these sizes are dealt: some more than similar sets differ in."""
    differences = 2 * largest * (100 - percent) // (100 + percent)
    spare = (differences + 1) // 4
    while 1.2 * (n_parts := differences + 1 + spare) * exp(-smallest / n_parts) > spare + 0.5:
        spare += 1
    return n_parts


def signatures(own: np.ndarray, percent: int, bands: list[int], seed: int = 0) -> np.ndarray:
    """Keys of which two sets share at least one if their Jaccard similarity reaches ``percent``.

    Similar sets differ in few shingles, so when the shingles are dealt into
    more parts than that, some parts are the same in both. One key more than the
    differences is enough; those of the parts with most shingles are taken, as
    a part with one common phrase is the same in many unlike sets. A set with
    too many empty parts gives all keys and is also dealt anew by another rule;
    its partner is either found before or does the same. Each ``seed`` deals
    in its own way.
    """
    keys = []
    home = int(np.searchsorted(bands, len(own), side="right")) - 1
    # The larger one of two similar sets lies in the band where they meet.
    for band in (home, home + 1):
        top = bands[band] * 100 // percent
        partner = min(len(own) * 100 // percent, top)
        if partner < bands[band]:
            continue
        differences = (len(own) + partner) * (100 - percent) // (100 + percent)
        n_parts = _parts(bands[max(0, band - 1)], top, percent)
        for attempt in range(64):
            dealt = scramble(own + np.uint64(attempt + 64 * seed))
            part = (dealt % np.uint64(n_parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            firsts = np.flatnonzero(np.diff(part[order], prepend=-1))
            sums = np.add.reduceat(scramble(dealt)[order], firsts)
            label = part[order][firsts].astype(np.uint64) + np.uint64(attempt << 20 | band << 32)
            found = scramble(sums + scramble(label))
            if len(firsts) > differences:
                fullest = np.lexsort((found, -np.diff(firsts, append=len(own))))
                keys.append(found[fullest[:differences + 1]])
                break
            keys.append(found)
        else:
            raise ValueError("a set could not be dealt into parts")
    return np.concatenate(keys)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position that it is linked with, directly or through others.

    An index lists the sets of each shingle by size, so the blocks of too small
    or too large sets are skipped. Overlaps of a set with all others follow from
    those of the similar set before it: only lists of shingles that one of the
    two lacks are read.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    by_size = np.argsort(sizes, kind="stable")
    sizes = sizes[by_size]
    _, tokens = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    holders = np.repeat(np.arange(n), sizes)[np.argsort(tokens, kind="stable")]
    list_ends = np.cumsum(np.bincount(tokens))
    list_starts = np.concatenate([[0], list_ends[:-1]])
    own = [tokens[bounds[i]:bounds[i + 1]] for i in range(n)]

    def overlaps(some: np.ndarray) -> np.ndarray:
        lists = [holders[list_starts[t]:list_ends[t]] for t in some]
        return np.bincount(np.concatenate(lists), minlength=n) if lists else np.zeros(n, np.int64)

    root, waiting = np.arange(n), np.ones(n, bool)
    at, shared = 0, overlaps(own[0])
    while True:
        waiting[at] = False
        low, high = np.searchsorted(sizes, [-(-sizes[at] * percent // 100), sizes[at] * 100 // percent + 1])
        block = shared[low:high]
        linked = low + np.flatnonzero(100 * block >= percent * (sizes[at] + sizes[low:high] - block))
        groups = np.unique(root[linked])
        if len(groups) > 1:
            root[np.isin(root, groups)] = groups[0]
        if not waiting.any():
            break
        left = np.flatnonzero(waiting)
        following = int(left[np.argmax(shared[left] / (sizes[at] + sizes[left] - shared[left]))])
        if 2 * shared[following] > sizes[following]:
            gone = np.setdiff1d(own[at], own[following], assume_unique=True)
            new = np.setdiff1d(own[following], own[at], assume_unique=True)
            shared = shared - overlaps(gone) + overlaps(new)
        else:
            shared = overlaps(own[following])
        at = following
    position = np.empty(n, np.int64)
    position[by_size] = root
    _, group = np.unique(position, return_inverse=True)
    first = np.full(group.max() + 1, n)
    np.minimum.at(first, group, np.arange(n))
    return first[group]
