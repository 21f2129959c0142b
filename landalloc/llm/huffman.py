"""Canonical Huffman codes of limited length for arrays of whole numbers.

A code is nothing but a length for each symbol: codes are given out in order of length and then
symbol. Coded data are cut into blocks that are decoded independently, from the bit at which each
begins; all blocks of an array are decoded side by side, one symbol of each at a time.
"""

from __future__ import annotations

import numpy as np

MAX_LENGTH = 16
#: Symbols in a block.
BLOCK = 1024


def code_lengths(counts: np.ndarray, limit: int = MAX_LENGTH) -> np.ndarray:
    """Length of each symbol's code (0 for symbols that never occur): the shortest total with no length above ``limit``.

    By package-merge: in ``limit`` steps, neighbours in a sorted list are packed in pairs and merged
    with the symbols again; a symbol's length is the number of steps in which it is chosen.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes of more than {limit} bits")
    used = used[np.argsort(np.asarray(counts)[used], kind="stable")]
    weights = np.asarray(counts)[used].astype(np.int64)
    row, steps = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        row = both[order]
        steps.append(order < len(weights))
    chosen, take = np.zeros(len(used), np.uint8), 2 * len(used) - 2
    for is_symbol in reversed(steps):
        symbols = int(np.count_nonzero(is_symbol[:take]))
        chosen[:symbols] += 1
        take = 2 * (take - symbols)
    lengths[used] = chosen
    return lengths


class Code:
    """The canonical code of given lengths, with tables for both directions."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.uint8)
        self.width = max(int(self.lengths.max(initial=1)), 1)
        order = np.flatnonzero(self.lengths)
        order = order[np.argsort(self.lengths[order], kind="stable")]
        spans = 1 << (self.width - self.lengths[order].astype(np.int64))  # of all words of ``width`` bits, those that begin with a code
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(self.lengths), np.uint64)
        self.codes[order] = starts >> (self.width - self.lengths[order].astype(np.int64))
        self.symbols = np.zeros(1 << self.width, np.uint32)
        self.symbols[: spans.sum()] = np.repeat(order, spans)
        self.steps = np.ones(1 << self.width, np.int64)
        self.steps[: spans.sum()] = np.repeat(self.lengths[order], spans)

    def encode(self, values: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits and the bit at which each block begins."""
        if not len(values):
            return b"", np.zeros(0, np.int64)
        size = self.lengths[values].astype(np.int64)
        if not size.all():
            raise ValueError("a symbol without a code")
        start = np.cumsum(size) - size
        word, free = start >> 6, 64 - (start & 63) - size  # bits left in its word after the code; below 0, it runs into the next one
        code = self.codes[values]
        left, over = np.maximum(free, 0).astype(np.uint64), np.maximum(-free, 0).astype(np.uint64)
        packed = np.zeros(int(word[-1]) + 2, np.uint64)
        packed[:-1] = np.bitwise_or.reduceat((code << left) >> over, np.flatnonzero(np.diff(word, prepend=-1)))
        split = np.flatnonzero(free < 0)
        packed[word[split] + 1] |= code[split] << (64 - over[split])
        return packed.astype(">u8").tobytes()[: (int(start[-1] + size[-1]) + 7) // 8], start[::BLOCK]

    def decode(self, bits: bytes, begins: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` coded values."""
        if not n:
            return np.zeros(0, np.uint32)
        data = np.frombuffer(bits + bytes(BLOCK * self.width // 8 + 8), np.uint8).astype(np.uint32)  # the last block may be read to its full length
        ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, mask = np.array(begins, np.int64), (1 << self.width) - 1
        made = np.empty((BLOCK, len(at)), np.uint32)
        for i in range(min(BLOCK, n)):
            code = ahead[at >> 3] >> (32 - self.width - (at & 7)) & mask
            made[i] = self.symbols[code]
            at += self.steps[code]
        return made.T.ravel()[:n] if n >= BLOCK else made[:n, 0]
