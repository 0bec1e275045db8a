"""Word and shingle hashes of Arrow text columns, computed for many rows at once.

Rows are laid end to end as UTF-8 bytes. A prefix sum of a polynomial over
the bytes gives every word's 64-bit hash without a Python loop, so the cost
per row is a few array operations and a long text needs no special path.

A null text counts as an empty one; an empty text has no words and no
shingles. A text with fewer words than a shingle has one shingle, made of
all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

# Rows are handled in slices of about this many text bytes, which bounds the
# memory of a task whatever the number of rows in a batch.
SLICE_BYTES = 1 << 20

_U = np.uint64
_PRIME = 0x9E3779B97F4A7C15
_PRIME_INVERSE = pow(_PRIME, -1, 1 << 64)
_powers = np.ones(1, _U), np.ones(1, _U)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_table(is_word) -> np.ndarray:
    """Hash value of each byte, with A-Z as a-z; 0 for bytes between words."""
    folded = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], _U)
    keep = np.array([is_word(b) for b in range(256)])
    return np.where(keep, mix(folded + _U(1)) | _U(1), _U(0))


# Letters, digits and every byte of a non-ASCII character make words.
ALPHANUMERIC = _byte_table(lambda b: b >= 128 or chr(b).isalnum())
# Everything but white space makes words.
NON_SPACE = _byte_table(lambda b: b != 32 and not 9 <= b <= 13)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + SLICE_BYTES // 4)
        tables = []
        for base in (_PRIME, _PRIME_INVERSE):
            table = np.full(size, base, _U)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=_U))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1][:n]


@dataclass(frozen=True)
class Words:
    """Words of several rows in order; row ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def shingles(self, size: int = SHINGLE_WORDS) -> Words:
        """Hashes of all runs of ``size`` consecutive words of a row."""
        n = len(self.hashes)
        counts = np.diff(self.bounds)
        row_end = np.repeat(self.bounds[1:], counts)
        at = np.arange(n)
        total = np.zeros(n, _U)
        for j in range(min(size, n)):
            part = mix(self.hashes[j:] + _U(j + 1))
            total[:n - j] += np.where(at[:n - j] + j < row_end[:n - j], part, _U(0))
        first = np.zeros(n, bool)
        first[self.bounds[:-1][counts > 0]] = True
        keep = (at + size <= row_end) | first
        kept = np.concatenate(([0], np.cumsum(keep)))
        return Words(mix(total[keep]), kept[self.bounds])


def _hash_words(data: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> Words:
    n = len(data)
    if n == 0:
        return Words(np.empty(0, _U), np.zeros(len(bounds), np.int64))
    values = table[data]
    inside = values != 0
    filled = bounds[:-1] < bounds[1:]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    row_starts, row_ends = bounds[:-1][filled], bounds[1:][filled] - 1
    starts[row_starts] = inside[row_starts]
    ends[row_ends] = inside[row_ends]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    powers, inverses = _power_tables(n)
    sums = np.cumsum(values * powers, dtype=_U)
    before = np.where(start > 0, sums[start - 1], _U(0))
    hashes = mix((sums[end] - before) * inverses[start])
    return Words(hashes, np.searchsorted(start, bounds))


def hash_word(word: str, table: np.ndarray = ALPHANUMERIC) -> int:
    """Hash of one word, equal to the one it has inside any text."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(_hash_words(data, np.array([0, len(data)]), table).hashes[0])


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Cut a text column into runs of rows with a bounded number of bytes."""
    texts = pc.fill_null(texts, "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    piece = np.cumsum(sizes) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(texts)]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield slice(lo, hi), texts.slice(lo, hi - lo)


def hash_texts(texts: pa.Array, table: np.ndarray = ALPHANUMERIC) -> Words:
    """Word hashes of a text column without nulls, such as one of ``text_slices``."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return _hash_words(raw[bounds[0]:bounds[-1]], bounds - bounds[0], table)


def fold_case(texts: pa.Array) -> pa.Array:
    """Lower-case all letters; hashing by itself folds only A-Z."""
    return pc.utf8_lower(texts)


def bag_overlap(a: Words, b: Words) -> np.ndarray:
    """Multiset Jaccard similarity of each row of ``a`` with the same row of ``b``.

    Two empty rows are equal and score 1; an empty and a filled row score 0.
    """
    n = len(a.bounds) - 1
    keys, counts, rows = [], [], []
    for bag in (a, b):
        row = bag.rows
        key, first, count = np.unique(mix(bag.hashes + mix(row.astype(_U) + _U(1))),
                                      return_index=True, return_counts=True)
        keys.append(key)
        counts.append(count)
        rows.append(row[first] if len(row) else row)
    _, at_a, at_b = np.intersect1d(keys[0], keys[1], assume_unique=True, return_indices=True)
    shared = np.bincount(rows[0][at_a], np.minimum(counts[0][at_a], counts[1][at_b]), n)
    total = np.diff(a.bounds) + np.diff(b.bounds) - shared
    return np.where(total > 0, shared / np.maximum(total, 1), 1.0)
