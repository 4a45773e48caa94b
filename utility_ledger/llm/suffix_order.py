"""Suffix sorting by a difference cover, for the bytes one Spark task holds."""

from __future__ import annotations

import numpy as np

#: Length of the pieces that serve as the first symbols.
PIECE = 100


def packed(*columns: np.ndarray) -> np.ndarray:
    """One integer per row that sorts as the row does."""
    key = columns[0].astype(np.int64)
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= 2**62 // width:
            key = names(key)
        key = key * width + column
    return key


def ordering(key: np.ndarray) -> np.ndarray:
    """argsort of keys from 0; where both fit in one integer, key and position are sorted together, which is faster."""
    bits = len(key).bit_length()
    if len(key) and int(key.max()) >> (63 - bits) == 0:
        return np.sort(key << bits | np.arange(len(key))) & ((1 << bits) - 1)
    return np.argsort(key)


def names(key: np.ndarray) -> np.ndarray:
    """Number the distinct keys from 1 in sorted order."""
    order = ordering(key)
    ordered = key[order]
    named = np.empty(len(key), np.int64)
    named[order] = np.cumsum(np.r_[True, ordered[1:] != ordered[:-1]][:len(key)])
    return named


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a string of positive symbols, in sorted order.

    Positions 1 and 2 modulo 3 are a difference cover: their triples are sorted
    and named, the string of names is sorted by recursion until all names
    differ, and the remaining suffixes are merged in by their first symbols and
    the rank of the sampled suffix behind them.
    """
    n = len(symbols) + (len(symbols) % 3 == 1)  # so that the first residue's names end in a mark of their own
    s = np.concatenate([symbols, np.zeros(n + 3 - len(symbols), symbols.dtype)])
    sample = np.concatenate([np.arange(1, n, 3), np.arange(2, n, 3)])
    ranks = names(packed(s[sample], s[sample + 1], s[sample + 2]))
    if ranks.max(initial=0) < len(sample):
        order = sort_suffixes(ranks)
        ranks[order] = np.arange(1, len(order) + 1)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = ranks
    sampled = np.empty_like(sample)
    sampled[ranks - 1] = sample
    # in sorted order these keys ascend within each residue, so places follow from binary search
    one = packed(s[:n], rank[1:n + 1])
    two = packed(s[:n], s[1:n + 1], rank[2:n + 2])
    rest = np.arange(0, n, 3)
    rest = rest[ordering(one[rest])]
    place = np.arange(len(rest))
    for residue, key in ((1, one), (2, two)):
        place += np.searchsorted(key[sampled[sampled % 3 == residue]], np.sort(key[rest]))
    merged, free = np.empty(n, np.int64), np.ones(n, bool)
    free[place] = False
    merged[place], merged[free] = rest, sampled
    return merged[merged < len(symbols)]


def sorted_positions(hashes: np.ndarray) -> np.ndarray:
    """Positions of a text in suffix order; ``hashes`` name the PIECE bytes from each position.

    The text is read as PIECE interleaved strings of pieces, so that a few
    levels of names tell long repeated passages apart. Fingerprints stand for
    the pieces, so the order is not alphabetical, but suffixes with an equal
    beginning of whole pieces are neighbours.
    """
    at = np.argsort(np.arange(len(hashes)) % PIECE, kind="stable")
    return at[sort_suffixes(names(hashes.view(np.int64) >> 1)[at])]
