"""Canonical Huffman codes of bounded length for token ids, packed and unpacked with array operations."""

from __future__ import annotations

import numpy as np

#: Longest code word in bits; the decoding table has two to this power entries.
MAX_BITS = 18

#: Tokens between two recorded bit offsets, so that many parts decode side by side.
CHECKPOINT_TOKENS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths under the limit by package-merge; ``counts`` are positive."""
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols do not fit codes of {max_bits} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order], counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        ranked = np.argsort(weights, kind="stable")
        levels.append(ranked < n)
        packages = weights[ranked][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
    sorted_lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_leaf in reversed(levels):
        used = int(is_leaf[:take].sum())
        sorted_lengths[:used] += 1
        take = 2 * (take - used)
    lengths = np.empty(n, np.int64)
    lengths[order] = sorted_lengths
    return lengths


class Codebook:
    """Code words follow from the symbols and their lengths alone."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, max_bits: int = MAX_BITS) -> None:
        order = np.lexsort((symbols, lengths))
        self.symbols, self.max_bits = symbols[order].astype(np.int64), max_bits
        widths = lengths[order].astype(np.int64)
        spans = 1 << (max_bits - widths)
        firsts = np.cumsum(spans) - spans
        size = int(self.symbols.max(initial=0)) + 1
        self.length_of, self.code_of = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self.length_of[self.symbols] = widths
        self.code_of[self.symbols] = firsts >> (max_bits - widths)
        # Any max_bits bits that begin with a code word point at its symbol. Small tables stay in the processor's cache.
        self.table_symbol = np.repeat(self.symbols.astype(np.uint32), spans)
        self.table_length = np.repeat(widths.astype(np.int8), spans)

    def pack(self, ids: np.ndarray, n_ids: np.ndarray) -> list[tuple[bytes, np.ndarray]]:
        """For each run of ``n_ids`` its bits in whole bytes, and the bit offset of every ``CHECKPOINT_TOKENS``-th id."""
        if not len(ids):
            return [(b"", np.zeros(0, np.int64)) for _ in n_ids]
        lengths = self.length_of[ids]
        ends, bounds = np.cumsum(lengths), np.concatenate([[0], np.cumsum(n_ids)])
        bits = np.diff(np.concatenate([[0], ends])[bounds])
        # Each run begins with a new word.
        first_word = np.cumsum(-(-bits // 32)) - -(-bits // 32)
        own_starts = ends - lengths - np.repeat(np.cumsum(bits) - bits, n_ids)
        starts = own_starts + np.repeat(32 * first_word, n_ids)
        word = starts >> 5
        placed = self.code_of[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(word[-1]) + 2, np.uint64)
        # Code words don't overlap, so adding their shifted values joins them.
        words[word[firsts]] += np.add.reduceat(placed >> np.uint64(32), firsts)
        words[word[firsts] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), firsts)
        packed = words.astype(">u4").tobytes()
        return [(packed[4 * word:4 * word + (size + 7) // 8], own_starts[begin:end:CHECKPOINT_TOKENS])
                for word, size, begin, end in zip(first_word.tolist(), bits.tolist(), bounds[:-1].tolist(), bounds[1:].tolist())]

    def unpack(self, data: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids that begin at bit ``offsets``, ``counts`` of each (``CHECKPOINT_TOKENS`` at most), one part after another."""
        padded = np.frombuffer(data + bytes(4), np.uint8).astype(np.int64)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        out = np.zeros((len(offsets), CHECKPOINT_TOKENS), np.uint32)
        at, mask = offsets.astype(np.int64), (1 << self.max_bits) - 1
        for step in range(int(counts.max(initial=0))):
            at = np.minimum(at, 8 * len(data))  # parts that have ended read on harmlessly
            bits = window[at >> 3] >> (32 - self.max_bits - (at & 7)) & mask
            out[:, step] = self.table_symbol[bits]
            at = at + self.table_length[bits]
        return out[np.arange(CHECKPOINT_TOKENS) < counts[:, None]]
