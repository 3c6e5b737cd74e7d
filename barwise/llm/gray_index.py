"""A hierarchical index of 64-bit codes for joins by Hamming distance.

Codes lie in Gray order, in which neighbours differ in few bits. Bits that all codes of a
node share, as a mask and a pattern, belong to that node; its children add only what they
share beyond it. A join walks two indexes together from the top, adds up the
differences that each level reveals, and leaves whole groups behind as soon as
they differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FAN = 8
_LEVELS = 7  # at least, so that indexes of up to 8^6 codes have one height
_PAIRS = 1 << 14
_ALL = np.uint64(2**64 - 1)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code among all codes in Gray order."""
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


class GrayIndex:
    """Levels of (mask, pattern) nodes over codes in Gray order, or over nodes that
    stand for runs of such codes. Node k has the children 8 k to 8 k + 7."""

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        masks = np.full(len(patterns), _ALL) if masks is None else masks
        self.levels = [(masks, patterns)]
        while len(self.levels) < _LEVELS or len(masks) > 1:
            masks, patterns = shared_bits(patterns, masks, np.arange(0, len(patterns), _FAN))
            self.levels.append((masks, patterns))


def shared_bits(patterns: np.ndarray, masks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mask and pattern of the bits that all nodes from one start to the next share."""
    every = np.bitwise_and.reduceat(patterns, starts)
    some = np.bitwise_or.reduceat(patterns, starts)
    mask = np.bitwise_and.reduceat(masks, starts) & ~(every ^ some)
    return mask, every & mask


def close_pairs(left: GrayIndex, right: GrayIndex, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of codes (or runs that may hold such) at most ``reach`` bits
    apart, a bounded number at a time. An index joined with itself gives each pair of
    different places once."""
    children = np.arange(_FAN)
    top = len(left.levels) - 1
    if len(right.levels) - 1 != top:
        raise ValueError("indexes of different height")
    alone = left is right
    zero = np.zeros(1, np.int64)
    root_bits = left.levels[top][0] & right.levels[top][0]
    first = np.bitwise_count((left.levels[top][1] ^ right.levels[top][1]) & root_bits)
    todo = [(top, zero, zero, first)] if first[0] <= reach else []
    while todo:
        level, a, b, differing = todo.pop()
        if level == 0:
            yield a, b
            continue
        if len(a) > _PAIRS:
            todo += [(level, a[k:k + _PAIRS], b[k:k + _PAIRS], differing[k:k + _PAIRS]) for k in range(0, len(a), _PAIRS)]
            continue
        known = left.levels[level][0][a] & right.levels[level][0][b]
        sides = []
        for index, nodes in ((left, a), (right, b)):
            masks, patterns = index.levels[level - 1]
            below = nodes[:, None] * _FAN + children
            there = np.minimum(below, len(masks) - 1)
            sides.append((below, below < len(masks), masks[there], patterns[there]))
        (a, a_real, a_mask, a_bits), (b, b_real, b_mask, b_bits) = sides
        fresh = a_mask[:, :, None] & b_mask[:, None, :] & ~known[:, None, None]
        total = differing[:, None, None] + np.bitwise_count((a_bits[:, :, None] ^ b_bits[:, None, :]) & fresh)
        kept = (total <= reach) & a_real[:, :, None] & b_real[:, None, :]
        if alone:
            kept &= (a[:, :, None] < b[:, None, :]) | ((a[:, :, None] == b[:, None, :]) & (level > 1))
        row, i, j = np.nonzero(kept)
        if len(row):
            todo.append((level - 1, a[row, i], b[row, j], total[row, i, j]))
