"""Words that differ by one character, found through rotations of each word.

A word is closed with a terminator and read as a ring. Cutting the ring just
behind a character and leaving that character out gives a string that every
word with another character, or none, in that place has too:

    cart$  without its r   ->  t$ca      cast$ without its s  ->  t$ca
    cat$   turned           ->  t$ca

Sorting these strings brings such words together, so neighbours are read off
runs of equal strings: no word is compared with all others. Strings are held as
128-bit hashes taken from prefix sums, so a word of n characters costs n short
rows however long it is, and a run has a row per letter of the alphabet at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.wordhash import mix
from larder.session import materialize

LEAST_LENGTH = 5
LEAST_COUNT = 3
# A word is a variant of a neighbour that occurs at least this many times as often.
DOMINANCE = 2

# Letters of a word: Basic Latin, and the range of accented Latin-1 letters.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What a rotation says of its word: the whole ring, one character left out, or one
# left out that does not repeat the character before it.
WHOLE, SKIPPED, SKIPPED_FIRST = 0, 1, 2

# Words are turned in slices of about this many characters, which bounds a task's memory.
SLICE_CHARS = 1 << 18

_U = np.uint64
_BASES = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_TERMINATOR = 0x110000


def word_runs(df: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id`` and ``word`` of every run of letters in every text, A to Z in lower case.

    A null text has no words. Repeats stay.
    """
    folded = F.translate(F.col(text_col), UPPER, LOWER)
    return df.select(F.col(id_col).alias("id"), F.explode(
        F.regexp_extract_all(folded, F.lit(f"[{LETTERS}]+"), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, without short and rare words."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def _powers(base: int, n: int) -> np.ndarray:
    table = np.full(n, base, _U)
    table[:1] = 1
    return np.cumprod(table, dtype=_U)


def rotations(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two hashes of every rotation of ``words``, the number of its word and its kind."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(_U)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    starts, total = ends - lengths, len(codes)
    # The rest of the ring behind cut i is y, the part before it is x: y, terminator, x.
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    cut = np.arange(total + len(words)) - owner
    skipping = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(total)
    hashes = []
    for base in _BASES:
        powers, inverses = _powers(base, total + 2), _powers(pow(base, -1, 1 << 64), total + 2)
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(codes + _U(1)) * powers[:total], dtype=_U)))
        closing = mix(np.array([_TERMINATOR], _U))[0]

        def ring(word, x_end, y_start):
            y = (sums[ends[word]] - sums[y_start]) * inverses[y_start]
            x = (sums[x_end] - sums[starts[word]]) * inverses[starts[word]]
            behind = ends[word] - y_start
            return mix(y + closing * powers[behind] + x * powers[behind + 1])

        hashes.append(np.concatenate((ring(owner, cut, cut), ring(skipping, at, at + 1))).view(np.int64))
    first = np.ones(total, bool)
    first[1:] = codes[1:] != codes[:-1]
    first[starts[lengths > 0]] = True
    kinds = np.concatenate((np.full(len(owner), WHOLE), np.where(first, SKIPPED_FIRST, SKIPPED))).astype(np.int8)
    return *hashes, np.concatenate((owner, skipping)), kinds


def _rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, places = batch["word"], batch["place"].to_numpy(zero_copy_only=False)
        piece = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False)) // SLICE_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(words)]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                a, b, word, kind = rotations(words.slice(low, high - low))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a), pa.array(b), pa.array(places[low:high][word]), pa.array(kind)],
                    ["a", "b", "place", "kind"])


def _scan(a: np.ndarray, b: np.ndarray, place: np.ndarray, kind: np.ndarray) -> pa.RecordBatch:
    """Number and first of the neighbours that each word has within its run of equal rotations.

    Two words that differ by a replaced character meet in one run only. A
    longer word meets a shorter one wherever a repeated character can be left
    out; only the first of those places counts.
    """
    fresh = np.ones(len(a), bool)
    fresh[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    start = np.flatnonzero(fresh)
    run = np.cumsum(fresh) - 1
    none = np.iinfo(np.int64).max

    def lowest(chosen):
        return np.minimum.reduceat(np.where(chosen, place, none), start)[run]

    skipped, first, whole = kind != WHOLE, kind == SKIPPED_FIRST, kind == WHOLE
    best = lowest(skipped)
    second = lowest(skipped & (place != best))
    shorter, longer = lowest(whole), lowest(first)
    others = np.add.reduceat(skipped.astype(np.int64), start)[run] - 1
    near = np.where(whole, np.add.reduceat(first.astype(np.int64), start)[run],
                    others + (first & (shorter != none)))
    form = np.where(whole, longer, np.minimum(np.where(place == best, second, best), np.where(first, shorter, none)))
    keep = near > 0
    return pa.RecordBatch.from_arrays([pa.array(place[keep]), pa.array(near[keep]), pa.array(form[keep])],
                                      ["place", "n_near", "nearest"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rotations; a run that a batch leaves open goes on in the next."""
    held = None
    for batch in batches:
        columns = [batch[name].to_numpy(zero_copy_only=False) for name in ("a", "b", "place", "kind")]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        a, b = columns[:2]
        if not len(a):
            continue
        open_from = int(np.flatnonzero((a != a[-1]) | (b != b[-1]))[-1]) + 1 if (a[0], b[0]) != (a[-1], b[-1]) else 0
        if open_from:
            yield _scan(*(c[:open_from] for c in columns))
        held = [c[open_from:] for c in columns]
    if held is not None:
        yield _scan(*held)


def _follow(links: DataFrame) -> DataFrame:
    """The last place that each ``place`` leads to by its ``form``.

    Every step leads to a word at least ``DOMINANCE`` times as frequent, so
    there are no rings. Each pass doubles the steps taken.
    """
    reached = materialize(links.select("place", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("place").alias("root"), F.col("root").alias("_next"))
        joined = reached.join(onward, "root", "left")
        longer = materialize(joined.select(
            "place", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "roots")
        reached = longer.select("place", "root")
        if longer.where("moved").isEmpty():
            return reached


def variant_forms(counts: DataFrame, dominance: float = DOMINANCE) -> DataFrame:
    """The usual spelling of every word that is a variant of a more frequent one.

    ``counts`` has distinct, non-null ``word`` s and their number ``n``. Returns
    ``word``, ``n``, ``n_near`` (words that one inserted, deleted or replaced
    character away), ``form`` (the most frequent of them, ties to the first in
    code-point order, if it is at least ``dominance`` times as frequent as the
    word, else null), ``form_n`` and ``root`` (the word reached by following
    forms to the end). An empty table gives an empty result.
    """
    # Places number words by falling count and then by code points, so a word's
    # most frequent neighbour is the one with the smallest place.
    placed = materialize(counts.select("word", "n").orderBy(F.desc("n"), "word").withColumn(
        "place", F.monotonically_increasing_id()), "words")
    turned = placed.select("word", "place").mapInArrow(_rotate, "a long, b long, place long, kind byte")
    runs = turned.repartition("a", "b").sortWithinPartitions("a", "b")
    near = runs.mapInArrow(_neighbours, "place long, n_near long, nearest long").groupBy("place").agg(
        F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))
    usual = placed.select(F.col("place").alias("nearest"), F.col("word").alias("_form"), F.col("n").alias("_form_n"))
    is_form: Column = F.col("_form_n") >= F.col("n") * F.lit(dominance)
    found = materialize(placed.join(near, "place", "left").join(usual, "nearest", "left").select(
        "place", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("nearest")).alias("form_place"),
        F.when(is_form, F.col("_form")).alias("form"), F.when(is_form, F.col("_form_n")).alias("form_n")), "forms")
    ends = _follow(found.where("form_place is not null").select("place", F.col("form_place").alias("form")))
    last = placed.select(F.col("place").alias("root"), F.col("word").alias("_root"))
    roots = ends.join(last, "root").select("place", "_root")
    return found.join(roots, "place", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("_root", "word").alias("root"))
