"""Fast 64-bit fingerprints of byte ranges and words, for use inside Spark tasks.

A text's prefix sums of ``code[byte] * BASE**position`` (modulo 2**64) give the
fingerprint of any byte range in constant time, so thousands of overlapping
ranges cost a few array operations. Equal ranges always have equal
fingerprints, in any text and on any machine.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
CODE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
BREAK = np.zeros(256, bool)
BREAK[[9, 10, 11, 12, 13, 32]] = True

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64; the longest run so far is kept."""
    if len(_powers[base]) < n:
        steps = np.full(1 << int(n).bit_length(), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x + np.uint64(salt * 0xD1B54A32D192ED03 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(CODE[codes] * powers(BASE, len(codes)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the byte ranges [start, end)."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def placed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a text's words in order, with A-Z lower-cased, and the places where they start."""
    codes = LOWER[np.frombuffer(text, np.uint8)]
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = ~BREAK[codes]
    edges = np.diff(inside)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return (range_hashes(prefix_sums(codes), start, end) if len(start) else np.zeros(0, np.uint64)), start


def word_hashes(text: bytes) -> np.ndarray:
    return placed_words(text)[0]


def run_hashes(words: np.ndarray, run: int) -> np.ndarray:
    """Fingerprints of all runs of ``run`` words, in order."""
    count = max(len(words) - run + 1, 0)
    total = np.full(count, run, np.uint64)
    for k in range(run):
        total = mix(total + words[k:k + count], k + 1)
    return total


def shingles(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``size`` words; a shorter text is one run of all its words."""
    words = word_hashes(text or b"")
    run = min(size, len(words))
    return np.unique(run_hashes(words, run)) if run else words
