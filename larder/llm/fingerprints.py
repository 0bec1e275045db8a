"""Bottom-k fingerprints of texts.

A fingerprint holds the ``K`` smallest distinct hashes of a text's five-word
shingles. The smallest hashes of a union are among the smallest of its parts,
so fingerprints of parts merge into the fingerprint of the whole. Two of them
estimate how much the texts resemble each other or how much of one lies in the
other, and one alone estimates its number of distinct shingles. Below ``K``
shingles all of these are exact.

White space separates words here and case counts, so that any visible edit
changes a fingerprint. A fingerprint is text: six bytes per hash in Base64,
smallest hash first. A text without words has the empty fingerprint.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from larder.llm.wordhash import NON_SPACE, hash_texts, text_slices

K = 256
_HASH_BYTES = 6


def sketch_texts(texts: list[str]) -> list[np.ndarray]:
    """The ``K`` smallest distinct 48-bit shingle hashes of each text, ascending."""
    sketches = []
    for _, part in text_slices(pa.array(texts, pa.large_string())):
        shingles = hash_texts(part, NON_SPACE).shingles()
        hashes = shingles.hashes >> np.uint64(16)
        bounds = shingles.bounds.tolist()
        sketches += [np.unique(hashes[lo:hi])[:K] for lo, hi in zip(bounds, bounds[1:])]
    return sketches


def to_text(sketch: np.ndarray) -> str:
    raw = sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _HASH_BYTES:]
    return base64.b64encode(raw.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, _HASH_BYTES)
    padded = np.zeros((len(raw), 8), np.uint8)
    padded[:, 8 - _HASH_BYTES:] = raw
    return padded.view(">u8").ravel().astype(np.uint64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of shingles, of all in either text, that both have; 1 for two empty texts."""
    union = np.union1d(a, b)[:K]
    if not len(union):
        return 1.0
    shared = np.intersect1d(a, b, assume_unique=True)
    return float(np.count_nonzero(shared <= union[-1]) / len(union))


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles behind a fingerprint."""
    return float(len(a)) if len(a) < K else (K - 1) / ((float(a[-1]) + 1) / 2.0 ** 48)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    if not len(a):
        return 1.0
    union = np.union1d(a, b)[:K]
    shared = resemblance(a, b) * distinct_shingles(union)
    return min(1.0, shared / distinct_shingles(a))


def merge_fingerprints(parts: DataFrame, key: str, fingerprint: str = "fingerprint") -> DataFrame:
    """One fingerprint per ``key`` over the texts behind all its fingerprints.

    A null fingerprint adds nothing. Each task first keeps the ``K`` smallest
    hashes of a key, so a key with very many parts stays small in the shuffle.
    """
    raw = F.unbase64(F.coalesce(F.col(fingerprint), F.lit("")))
    hashes = parts.select(F.col(key), raw.alias("_raw")).where(F.length("_raw") > 0).select(key, F.explode(F.transform(
        F.sequence(F.lit(1), F.length("_raw"), F.lit(_HASH_BYTES)),
        lambda i: F.substring(F.col("_raw"), i, F.lit(_HASH_BYTES)))).alias("_hash")).distinct()
    lowest = hashes.withColumn("_rank", F.row_number().over(
        Window.partitionBy(key).orderBy("_hash"))).where(F.col("_rank") <= K)
    merged = lowest.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list("_hash")).alias("_hashes"))
    joined = F.aggregate("_hashes", F.lit(b"").cast("binary"), lambda out, h: F.concat(out, h))
    return parts.select(key).distinct().join(merged, F.col(key).eqNullSafe(F.col("_key")), "left").select(
        key, F.coalesce(F.translate(F.base64(joined), "\r\n", ""), F.lit("")).alias(fingerprint))


def _neighbour_ranges(docs: DataFrame, id_col: str) -> DataFrame:
    """Deal rows out in ranges of ascending id, each followed by the row after its last.

    Adds ``_range``, and ``_extra`` for the rows repeated in that way; the last
    range is followed by the first row of all. Only range bounds, a number for
    each shuffle partition, pass through the driver.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges)
                    ).first()[0] or []
    bounds = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf(LongType())
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.to_numpy(), side="left"))

    firsts = {row["_range"]: row["first"] for row in docs.select(
        F.col(id_col).alias("_id")).withColumn("_range", range_of("_id")).groupBy("_range").agg(
        F.min("_id").alias("first")).collect()}
    filled = sorted(firsts)
    before = {firsts[r]: filled[i - 1] for i, r in enumerate(filled)}

    @F.pandas_udf(ArrayType(LongType()))
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, ids.to_numpy(), side="left")
        return pd.Series([[r, before[i]] if i in before else [r] for r, i in zip(own.tolist(), ids.tolist())])

    dealt = docs.select("*", F.posexplode(places(id_col)).alias("_extra", "_range"))
    return dealt.repartitionByRange(ranges, "_range").sortWithinPartitions(
        "_range", "_extra", id_col, F.xxhash64("text"))


def _fingerprint_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row, its edited text and the likeness to the row after it."""
    waiting = None  # the last row so far, whose successor has not come yet
    for batch in batches:
        for _, texts in ((rows, batch.slice(rows.start, rows.stop - rows.start))
                         for rows, _ in text_slices(batch.column("text"))):
            ids, extra = texts.column("id").to_pylist(), texts.column("extra").to_pylist()
            text = [t or "" for t in texts.column("text").to_pylist()]
            sketch = sketch_texts(text)
            rows = list(zip(ids, extra, text, sketch))
            if waiting:
                rows.insert(0, waiting)
            waiting = rows[-1]
            own = [(now, after) for now, after in zip(rows, rows[1:]) if not now[1]]
            edited = [now[2][:len(now[2]) - len(now[2]) // 2] + after[2][:len(now[2]) // 2]
                      for now, after in own]
            edited_sketch = sketch_texts(edited)
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([now[0] for now, _ in own], pa.int64()),
                "n_chars": pa.array([len(now[2]) for now, _ in own], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                "fingerprint": pa.array([to_text(now[3]) for now, _ in own], pa.string()),
                "edited_fingerprint": pa.array([to_text(s) for s in edited_sketch], pa.string()),
                "near_edited": pa.array([resemblance(now[3], s) for (now, _), s in zip(own, edited_sketch)],
                                        pa.float64()),
                "near_next": pa.array([resemblance(now[3], after[3]) for now, after in own], pa.float64())})


def fingerprint_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and show how the fingerprint reacts to a large edit.

    The edited text has its second half replaced by the start of the document
    with the next higher id; the last document continues with the first. One
    row per document: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, where the last two are the
    resemblance to the edited text and to the next document.

    A null text is an empty one. Rows that share an id are ordered by a hash
    of their texts. Rows without an id have no place in the order and are left out.
    An empty table gives an empty result.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL")
    return _neighbour_ranges(given, "id").select(
        "id", (F.col("_extra") > 0).alias("extra"), "text").mapInArrow(
        _fingerprint_pairs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
