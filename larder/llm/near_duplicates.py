"""Near-duplicate documents by weighted MinHash signatures.

A document is the bag of its five-word shingles, each weighted by how often
it occurs. A bag's signature comes from BagMinHash: every shingle owns Poisson
processes over its possible weights, laid out in ranges 1, 2, 3-4, 5-8 and so
on. A point of such a process has a time, a signature slot and a weight level,
and counts where the level does not exceed the shingle's weight. A slot keeps
its earliest time, so two bags agree in a slot with a probability equal to
their weighted Jaccard similarity, and points later than a full signature need
never be generated.

Signatures are cut into bands. Documents that agree in a band are candidates,
and only candidates whose bags overlap enough by exact count are linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.components import connected_components
from larder.llm.wordhash import Words, bag_overlap, fold_case, hash_texts, mix, text_slices
from larder.session import materialize

SIMILARITY = 0.8

# A pair at the similarity bound shares none of the bands with a probability
# of (1 - 0.8 ** 5) ** 25, about 5 in 100,000.
BANDS = 25
BAND_SLOTS = 5
SLOTS = BANDS * BAND_SLOTS

# Texts that a band's lead does not settle are compared by longer signatures,
# whose estimate is close enough to leave few pairs for the exact count.
FINE_SLOTS = 1024

# These texts meet in blocks of about this many, whatever the size of their band.
BLOCK_TEXTS = 1_000
_BLOCK_ROWS = 64
_ROUGH_WORDS = 8
_SLOTS_PER_WORD = 16

_U = np.uint64


def bag_signatures(shingles: Words, slots: int) -> np.ndarray:
    """Earliest time in each slot, one line per row; infinite for rows without shingles."""
    n_rows = len(shingles.bounds) - 1
    times = np.full(n_rows * slots, np.inf)
    rows = shingles.rows
    # One process for each shingle and weight range that its count reaches.
    order = np.lexsort((shingles.hashes, rows))
    row, key = rows[order], shingles.hashes[order]
    first = np.ones(len(key), bool)
    first[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(first)
    row, key, weight = row[at], key[at], np.diff(np.append(at, len(key)))
    processes = []
    low, width = 0, 1
    while len(key):
        processes.append((row, mix(key + _U(low)), weight - low, np.full(len(key), width)))
        low, width = low + width, max(low + width, 1)
        more = weight > low
        row, key, weight = row[more], key[more], weight[more]
    if not processes:
        return times.reshape(n_rows, slots)
    row, seed, reach, width = (np.concatenate(x) for x in zip(*processes))

    clock = np.zeros(len(row))
    drawn, block = 0, 1
    while len(row):
        # The next ``block`` points of every process that can still matter.
        draw = _U(drawn) + np.arange(1, block + 1, dtype=_U)
        bits = mix(seed[:, None] + draw[None, :] * _U(0x9E3779B97F4A7C15))
        uniform = ((bits >> _U(24)).astype(np.float64) + 0.5) / float(1 << 40)
        when = clock[:, None] + np.cumsum(-np.log(uniform), axis=1) / (slots * width)[:, None]
        slot = ((bits & _U(0xFFFFFF)) * _U(slots)) >> _U(24)
        target = row[:, None] * slots + slot.astype(np.int64)
        if (width > 1).any():
            level = (mix(bits) % width.astype(_U)[:, None]).astype(np.int64)
            counts = level < reach[:, None]
            np.minimum.at(times, target[counts], when[counts])
        else:
            np.minimum.at(times, target.ravel(), when.ravel())
        clock = when[:, -1]
        latest = times.reshape(n_rows, slots).max(axis=1)
        alive = clock < latest[row]
        row, seed, reach, width, clock = (x[alive] for x in (row, seed, reach, width, clock))
        drawn, block = drawn + block, min(2 * block, 64)
    return times.reshape(n_rows, slots)


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bits = np.ascontiguousarray(signatures).view(_U).reshape(len(signatures), BANDS, BAND_SLOTS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=_U), bits.shape[:2]).copy()
    for i in range(BAND_SLOTS):
        keys = mix(keys * _U(31) + bits[:, :, i])
    return keys.view(np.int64)


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """Four bits of every slot, packed into 64-bit words for quick comparison."""
    bits = mix(signatures.view(_U)) & _U(15)
    words = -(-bits.shape[1] // 16)
    padded = np.zeros((len(bits), words * 16), _U)
    padded[:, :bits.shape[1]] = bits
    shifts = np.arange(16, dtype=_U) * _U(4)
    return np.bitwise_or.reduce(padded.reshape(len(bits), words, 16) << shifts, axis=2).view(np.int64)


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.ListArray:
    """One list per row of ``values``, empty where not ``filled``."""
    offsets = np.concatenate(([0], np.cumsum(filled * values.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values[filled].ravel()))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch.column("text")):
            shingles = hash_texts(fold_case(texts)).shingles()
            signatures = bag_signatures(shingles, SLOTS)
            filled = np.diff(shingles.bounds) > 0
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("digest"), _lists(_band_keys(signatures), filled),
                 _lists(_sketches(signatures), filled)], ["id", "digest", "bands", "sketch"])


def _sign_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch.column("text")):
            shingles = hash_texts(fold_case(texts)).shingles()
            every = np.ones(len(texts), bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(rows.start, len(texts)),
                 _lists(_band_keys(bag_signatures(shingles, SLOTS)), every),
                 _lists(_sketches(bag_signatures(shingles, FINE_SLOTS)), every)], ["id", "bands", "fine"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch.column("text")):
            part = batch.slice(rows.start, rows.stop - rows.start)
            # The other text of a pair may be much longer, so it is sliced as well.
            for inner, others in text_slices(part.column("other_text")):
                length = inner.stop - inner.start
                overlap = bag_overlap(hash_texts(fold_case(texts.slice(inner.start, length))).shingles(),
                                      hash_texts(fold_case(others)).shingles())
                ids = part.slice(inner.start, length)
                yield pa.RecordBatch.from_arrays(
                    [ids.column("a"), ids.column("b"), pa.array(overlap)], ["a", "b", "overlap"])


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of text ids whose bags overlap enough, by exact count.

    Texts meet the pairs by ordinary joins, first on ``a``, then on ``b``, so
    adaptive execution can split an id that occurs in very many pairs.
    """
    both = materialize(pairs, "pairs").join(texts.select(F.col("id").alias("a"), "text"), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("other_text")), "b")
    compared = both.select("a", "b", "text", "other_text").mapInArrow(
        _compare, "a long, b long, overlap double")
    return materialize(compared.where(F.col("overlap") >= similarity).select("a", "b"), "links")


def _differing(x: Column, y: Column) -> Column:
    """In how many of its 16 slots one word of a sketch differs from another."""
    bits = x.bitwiseXOR(y)
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
    bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
    return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))


def _may_link(differing: Column, slots: int, similarity: float) -> Column:
    """True unless more slots differ than ever do between linked texts."""
    spread = (similarity * (1 - similarity) / slots) ** 0.5
    return differing <= slots * (1 - similarity + 4 * spread)


def _sketches_agree(a: str, b: str, similarity: float) -> Column:
    words = range(-(-SLOTS // 16))
    return _may_link(sum((_differing(F.get(a, F.lit(i)), F.get(b, F.lit(i))) for i in words), F.lit(0)),
                     SLOTS, similarity)


def _count_differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """As ``_differing``, for arrays of sketch words."""
    bits = x ^ y
    bits |= bits >> _U(1)
    bits |= bits >> _U(2)
    return np.bitwise_count(bits & _U(0x1111111111111111)).astype(np.int32)


def _pair_blocks(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the texts of one block of a band with those of another, or of the same one.

    Pairs already in one group are left out, and a pair that meets in several
    bands counts in the first of them.
    """
    def pair(rows: pa.Table) -> pa.Table:
        def matrix(name: str) -> np.ndarray:
            return rows[name].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)

        band, low, high = (rows[c][0].as_py() for c in ("band", "low", "high"))
        ids, component, block = (rows[c].to_numpy() for c in ("id", "component", "block"))
        bands, fine = matrix("bands"), matrix("fine").view(_U)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = [np.empty((0, 2), np.int64)]
        for start in range(0, len(left), _BLOCK_ROWS):
            some = left[start:start + _BLOCK_ROWS]
            rough = sum(_count_differing(fine[some, w][:, None], fine[right, w][None, :])
                        for w in range(_ROUGH_WORDS))
            at, other = np.nonzero(_may_link(rough, _ROUGH_WORDS * _SLOTS_PER_WORD, similarity)
                                   & (component[some][:, None] != component[right][None, :]))
            a, b = some[at], right[other]
            if low == high:
                a, b = a[ids[a] < ids[b]], b[ids[a] < ids[b]]
            shared = bands[a] == bands[b]
            first = bands[a, shared.argmax(axis=1)] == band
            a, b = a[first], b[first]
            alike = _may_link(_count_differing(fine[a], fine[b]).sum(axis=1), FINE_SLOTS, similarity)
            found.append(np.sort(np.stack([ids[a[alike]], ids[b[alike]]], axis=1), axis=1))
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return pair


def _pairs_within_bands(unsettled: DataFrame, fine: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` of texts that share a band but no group and whose long sketches agree.

    A band is cut into blocks and every two blocks meet in a group of their
    own, so a large band is spread over many tasks and only pairs that agree
    are ever written.
    """
    blocks = F.ceil(F.col("members") / BLOCK_TEXTS).cast("int")
    return unsettled.select(
        "band", "id", "component", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("partner")).join(fine, "id").withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}).groupBy(
        "band", "low", "high").applyInArrow(_pair_blocks(similarity), "a long, b long")


def _shared_bands(signed: DataFrame) -> DataFrame:
    """Columns ``band``, ``id``, ``sketch`` and ``lead``, ``lead_sketch`` of each band that
    several texts share. The lead is the text that meets most others over all
    its bands, which in a group of edited copies is the one closest to the rest.
    """
    banded = signed.select("id", F.explode("bands").alias("band"))
    common = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = materialize(banded.join(common, "band"), "bands")
    met = members.groupBy("id").agg(F.sum("members").alias("met"))
    known = members.select("band", "id").join(met.join(signed.select("id", "sketch"), "id"), "id")
    leads = known.groupBy("band").agg(
        F.max(F.struct("met", F.negative("id").alias("minus_id"), "sketch")).alias("top"))
    return known.join(leads, "band").select(
        "band", "id", "sketch", F.negative("top.minus_id").alias("lead"),
        F.col("top.sketch").alias("lead_sketch"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """Columns ``id`` and ``group_id`` for every row of ``docs``.

    Rows are in one group if a chain of links joins them. Equal texts are
    linked, a null text being an empty one, and so are texts whose bags of
    five-word shingles, whatever their case, have a weighted Jaccard similarity of at least
    ``similarity``. ``group_id`` is the smallest id of the group. Rows that
    share an id, or have none, are grouped by their own texts; a group
    whose rows all lack an id has a null ``group_id``. Texts without any
    letter or digit match only equal texts. Ids are integers.

    Every distinct text is compared once, however many copies it has. Within
    a band each text is first compared with the band's lead, so a band of n
    texts gives n - 1 pairs. Only texts of a band that are then still in
    different groups meet one another, block by block, and of those only the
    pairs whose sketches agree reach the exact comparison.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    every = materialize(
        given.select("id", "text", F.unhex(F.sha2("text", 256)).alias("digest")).mapInArrow(
            _sign, "id long, digest binary, bands array<long>, sketch array<long>"), "signatures")
    distinct = every.groupBy("digest").agg(F.min("id").alias("text_id"))
    membership = every.select("id", "digest").join(distinct, "digest")
    signed = materialize(every.join(distinct, "digest").where("id = text_id and size(bands) > 0").select(
        "id", "bands", "sketch").dropDuplicates(["id"]), "signed")
    shared = materialize(_shared_bands(signed), "leads")

    # The ids grow with the documents, so they are never broadcast.
    texts = materialize(given.join(shared.select("id").distinct().hint("merge"), "id", "left_semi").dropDuplicates(
        ["id"]), "texts")

    led = shared.where("id != lead").where(_sketches_agree("sketch", "lead_sketch", similarity)).select(
        F.col("id").alias("a"), F.col("lead").alias("b")).distinct()
    links = _links(led, texts, similarity)
    groups = connected_components(links)

    placed = shared.where("id != lead").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    apart = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("members")).where("low < high").select("band", "members")
    unsettled = materialize(placed.join(apart, "band"), "unsettled")
    fine = texts.join(unsettled.select("id").distinct(), "id", "left_semi").select("id", "text").mapInArrow(
        _sign_finely, "id long, bands array<long>, fine array<long>")
    rest = _pairs_within_bands(unsettled, fine, similarity)
    late = _links(rest, texts, similarity)
    if not late.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(late))
    return membership.join(groups, F.col("text_id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "text_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` per group: the one with the group's smallest id.

    Of rows that share that id a single one stays. Rows without an id are all
    kept, since nothing could name the one to keep.
    """
    named = docs.where(F.col(id_col).isNotNull())
    groups = near_duplicate_groups(named, id_col, text_col, similarity).groupBy(F.col("id").alias("_id")).agg(
        F.min("group_id").alias("_group"), F.count("*").alias("_rows"))
    verdicts = materialize(groups.where("_id != _group OR _rows > 1"), "verdicts")
    repeated = verdicts.where("_id = _group").select("_id")
    return docs.join(verdicts, docs[id_col] == verdicts["_id"], "left_anti").unionByName(
        named.join(repeated, named[id_col] == repeated["_id"], "left_semi").dropDuplicates([id_col]))
