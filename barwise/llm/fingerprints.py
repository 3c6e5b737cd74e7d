"""64-bit fingerprints of words, word shingles and byte windows with numpy.

A text's bytes become coefficients of a polynomial modulo 2^64, so that the
fingerprint of any stretch is a difference of two running sums, whatever its
length. Everything here works on one text at a time inside a Spark task.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\v\f\r"
_PIECE = 1 << 20
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_rng = np.random.default_rng(20240101)
_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_ORDER = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64, kept between calls."""
    if len(_powers[base]) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``stretch_hashes`` takes the fingerprint of any stretch."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Fingerprint of each stretch of bytes from a start up to its stop."""
    return mix((sums[stops] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of each stretch of ``width`` bytes, by its start."""
    count = max(0, len(sums) - width)
    return mix((sums[width:] - sums[:count]) * powers(_INVERSE, count))


def word_hashes(text: bytes) -> np.ndarray:
    """Fingerprint of each word (a run of bytes other than ASCII white space),
    in order, with A-Z taken as a-z. Long texts go through in pieces that end
    at white space, so memory stays bounded unless one word is as long."""
    found, start = [], 0
    while start < len(text):
        stop = start + _PIECE
        while stop < len(text) and text[stop] not in SPACES:
            stop += 1
        data = np.frombuffer(text, np.uint8, min(stop, len(text)) - start, start)
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~_IS_SPACE[data]
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LOWER_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
        found.append(mix((sums[last] - sums[first]) * powers(_INVERSE, len(data))[first]))
        start = stop
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def word_starts(text: bytes) -> np.ndarray:
    """Where each word begins, in the order of ``word_hashes``."""
    outside = _IS_SPACE[np.frombuffer(text, np.uint8)]
    return np.flatnonzero(~outside & np.concatenate([[True], outside[:-1]])) if len(text) else np.zeros(0, np.int64)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct fingerprints of the text's runs of ``words`` words; a
    shorter text is one run of all its words, an empty one has none."""
    hashes = word_hashes(text or b"")
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    runs = np.full(count, width, np.uint64)
    for k in range(width):
        runs += hashes[k:k + count] * _ORDER[k]
    return np.unique(mix(runs))
