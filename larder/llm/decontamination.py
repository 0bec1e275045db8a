"""Benchmark passages inside documents.

Every benchmark item is looked for in windows of its own length. A document
shorter than the item is compared as a whole, with every item that shares
enough of its shingles. Windows and
items have 64-bit SimHash fingerprints of their words; similar word lists
differ in few bits. Fingerprints are found by eight blocks of eight bits: two
that differ in at most ``RADIUS`` bits differ in at most one bit of some block,
so looking up each block, with one bit of tolerance, misses none of them. The
exact weighted similarity of five-word shingles then decides.

A window that is similar enough shares a shingle with its item. Windows are
therefore fingerprinted only where a shingle of any item occurs, which leaves
out no match and most of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.wordhash import SHINGLE_WORDS, fold_case, hash_texts, text_slices
from larder.session import materialize

SIMILARITY = 0.8
RADIUS = 15

# Items are matched in blocks of about this many characters; each block is
# sent to all tasks, and the documents are read once per block.
BLOCK_CHARS = 4_000_000

_U = np.uint64
_ONE_BIT = np.array([0, *(1 << i for i in range(8))])
_SEEN_BITS = 22


def _simhash(bit_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Majority bits, as eight bytes, of word groups with given sums of set bits."""
    return np.packbits(2 * bit_sums > counts[:, None], axis=1)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def _matches(ordered: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of a key and place in ``ordered`` for every place that holds one of ``keys``."""
    low = np.searchsorted(ordered, keys)
    count = np.searchsorted(ordered, keys, "right") - low
    owner = np.repeat(np.arange(len(keys)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return owner, np.repeat(low, count) + step


class ItemIndex:
    """Fingerprints and shingles of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        words = hash_texts(fold_case(pa.array(texts, pa.large_string())))
        shingles = words.shingles()
        self.ids = np.array(ids, np.int64)
        self.lengths = np.diff(words.bounds)
        self.bags = [np.unique(shingles.hashes[lo:hi], return_counts=True)
                     for lo, hi in zip(shingles.bounds, shingles.bounds[1:])]
        bits = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(_bits(words.hashes), axis=0, dtype=np.int64)])
        self.prints = _simhash(bits[words.bounds[1:]] - bits[words.bounds[:-1]], self.lengths)
        filled = np.flatnonzero(self.lengths)
        self.sizes = np.unique(self.lengths[filled])
        self.shingles = np.unique(shingles.hashes)
        by_hash = np.argsort(shingles.hashes, kind="stable")
        self.posted, self.posters = shingles.hashes[by_hash], shingles.rows[by_hash]
        self.shingle_counts = np.diff(shingles.bounds)
        self.seen = np.zeros(1 << _SEEN_BITS, bool)
        self.seen[self.shingles & _U((1 << _SEEN_BITS) - 1)] = True
        # Items by window size, block number and block value, one bit apart at most.
        size = np.searchsorted(self.sizes, self.lengths[filled])
        block = np.arange(8)
        values = self.prints[filled][:, :, None] ^ _ONE_BIT
        keys = ((size[:, None, None] * 8 + block[None, :, None]) << 8) + values
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys = keys.ravel()[order]
        self.items = np.broadcast_to(filled[:, None, None], keys.shape).ravel()[order]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` are shingles of any item."""
        at = np.flatnonzero(self.seen[hashes & _U((1 << _SEEN_BITS) - 1)])
        return at[np.isin(hashes[at], self.shingles)]

    def candidates(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item of its size within ``RADIUS`` bits."""
        windows, items = [], []
        for block in range(8):
            keys = ((size * 8 + block) << 8) + prints[:, block].astype(np.int64)
            window, at = _matches(self.keys, keys)
            item = self.items[at]
            apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
            windows.append(window[apart <= RADIUS])
            items.append(item[apart <= RADIUS])
        pairs = np.unique(np.stack([np.concatenate(windows), np.concatenate(items)]), axis=1)
        return pairs[0], pairs[1]

    def longer(self, hashes: np.ndarray, length: int, similarity: float) -> np.ndarray:
        """Items of more than ``length`` words that can be similar enough to a text with the shingles ``hashes``."""
        shared = np.bincount(self.posters[_matches(self.posted, hashes)[1]], minlength=len(self.ids))
        return np.flatnonzero((self.lengths > length) & (shared / np.maximum(self.shingle_counts, 1) >= similarity))

    def overlap(self, item: int, hashes: np.ndarray) -> float:
        keys, counts = self.bags[item]
        own, own_counts = np.unique(hashes, return_counts=True)
        _, a, b = np.intersect1d(keys, own, assume_unique=True, return_indices=True)
        shared = int(np.minimum(counts[a], own_counts[b]).sum())
        return shared / (int(counts.sum()) + len(hashes) - shared)

    def search(self, words: np.ndarray, shingles: np.ndarray,
               found: np.ndarray, similarity: float) -> dict[int, tuple[float, int]]:
        """Best similarity and first word of each item in one document.

        ``found`` are the document's places with a shingle of any item.
        """
        best: dict[int, tuple[float, int]] = {}
        # Windows reach at most one window's length to either side of such a place.
        longest = int(self.sizes[-1])
        if len(words) < longest:
            for item in self.longer(shingles[found], len(words), similarity).tolist():
                best[item] = self.overlap(item, shingles), 0
        for run in np.split(found, np.flatnonzero(np.diff(found) > longest) + 1):
            low, high = max(0, int(run[0]) - longest), min(len(words), int(run[-1]) + longest + SHINGLE_WORDS)
            sums = np.concatenate([np.zeros((1, 64), np.int32),
                                   np.cumsum(_bits(words[low:high]), axis=0, dtype=np.int32)])
            near = np.zeros(high - low + 1, np.int64)
            near[run - low + 1] = 1
            near = np.cumsum(near)
            for i, size in enumerate(self.sizes.tolist()):
                starts = np.arange(high - low - size + 1)
                inner = np.maximum(size - SHINGLE_WORDS, 0) + 1
                starts = starts[near[np.minimum(starts + inner, high - low)] > near[starts]]
                if not len(starts):
                    continue
                prints = _simhash(sums[starts + size] - sums[starts], np.full(len(starts), size))
                for window, item in zip(*(x.tolist() for x in self.candidates(prints, i))):
                    start = low + int(starts[window])
                    overlap = self.overlap(item, shingles[start:start + int(inner)])
                    if overlap > best.get(item, (0.0, 0))[0]:
                        best[item] = overlap, start
        return best


def _finder(index: ItemIndex, similarity: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rows, texts in text_slices(batch.column("text")):
                words = hash_texts(fold_case(texts))
                shingles = words.shingles()
                hits = index.holds(shingles.hashes)
                owners = np.searchsorted(shingles.bounds, hits, "right") - 1
                for row in np.unique(owners).tolist():
                    lo, hi = shingles.bounds[row], shingles.bounds[row + 1]
                    best = index.search(words.hashes[words.bounds[row]:words.bounds[row + 1]],
                                        shingles.hashes[lo:hi], hits[owners == row] - lo, similarity)
                    length = int(words.bounds[row + 1] - words.bounds[row])
                    doc_id = batch.column("id")[rows.start + row].as_py()
                    out += [(doc_id, int(index.ids[item]), start, min(length, int(index.lengths[item])), overlap)
                            for item, (overlap, start) in best.items() if overlap >= similarity]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*out) if out else [()] * 5,
                    (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                ["id", "item_id", "first_word", "n_words", "similarity"])
    return find


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       similarity: float = SIMILARITY) -> DataFrame:
    """Each document's passages that match a benchmark item.

    Columns ``id, item_id, first_word, n_words, similarity``: the best window
    for each document and item whose five-word shingles have a weighted
    Jaccard similarity of at least ``similarity``. A document with fewer words
    than the item is one window. Words are runs of letters, digits and
    non-ASCII characters, whatever their case. An item under five words
    matches only a document of the same words. Null or empty texts on either side match nothing. Benchmarks of any size work: they are
    taken in blocks of bounded size, each against all documents.
    """
    items = benchmark.select(F.monotonically_increasing_id().alias("n"), F.col("item_id").cast("long"), "text").where(
        "text IS NOT NULL")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item_id", "text").collect()
        index = ItemIndex([-1 if r["item_id"] is None else r["item_id"] for r in rows], [r["text"] for r in rows])
        if len(index.sizes):
            found.append(given.mapInArrow(
                _finder(index, similarity),
                "id long, item_id long, first_word long, n_words long, similarity double"))
    if not found:
        return given.sparkSession.createDataFrame(
            [], "id long, item_id long, first_word long, n_words long, similarity double")
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that holds a benchmark passage, with the items it matches."""
    return benchmark_passages(docs, benchmark).groupBy(F.col("id").alias("doc_id")).agg(
        F.array_join(F.array_sort(F.collect_set("item_id")).cast("array<string>"), ",").alias("items"),
        F.max("similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without documents that hold a benchmark passage; rows without an id stay."""
    found = materialize(benchmark_passages(docs.where(F.col(id_col).isNotNull()), benchmark, id_col).select(
        F.col("id").alias("_found")).distinct(), "contaminated")
    return docs.join(found, docs[id_col] == found["_found"], "left_anti")
