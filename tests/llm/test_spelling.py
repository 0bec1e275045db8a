"""Neighbours found through rotations equal those found by comparing all pairs."""

import itertools
import random

import pyarrow as pa

from larder.llm import spelling


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(counts):
    near = {w: [u for u in counts if one_edit_apart(w, u)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda u: (-counts[u], u), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def found(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(r) for r in spelling.variant_forms(df).collect()}


def test_forms_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randint(5, 8))) for _ in range(300)}
    counts = {w: rng.choice([3, 3, 4, 6, 12, 30, 100]) for w in words}
    # Repeated letters, a chain of forms, and long words that differ at either end or not at all.
    counts |= {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "x" * 40_000: 5, "y" + "x" * 40_000: 10, "x" * 39_999 + "z": 3, "lonely": 9}
    assert found(spark, counts) == expected(counts)


def test_one_change_gives_a_shared_rotation_once():
    words = ["aabb", "abb", "acbb", "zabb"]
    a, b, owner, kind = spelling.rotations(pa.array(words))
    for u, w in itertools.combinations(range(len(words)), 2):
        left = {(x, y): k for x, y, o, k in zip(a, b, owner, kind) if o == u}
        right = {(x, y): k for x, y, o, k in zip(a, b, owner, kind) if o == w}
        meetings = [key for key in left.keys() & right.keys()
                    if {left[key], right[key]} not in ({spelling.WHOLE}, {spelling.WHOLE, spelling.SKIPPED})]
        assert len(meetings) == one_edit_apart(words[u], words[w])


def test_runs_that_span_batches_are_scanned_whole():
    a, b, owner, kind = spelling.rotations(pa.array(["later", "latex", "lager", "late", "water"]))
    rows = sorted(zip(a.tolist(), b.tolist(), owner.tolist(), kind.tolist()))

    def scan(size):
        batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[i:i + size])], ["a", "b", "place", "kind"])
                   for i in range(0, len(rows), size)]
        return sorted(tuple(r.values()) for out in spelling._neighbours(iter(batches)) for r in out.to_pylist())

    assert scan(1) == scan(3) == scan(1000) != []


def test_words_of_odd_texts(spark):
    rows = [(1, "CafÉ cafÉ-CAFÉ", "x"), (2, None, "x"), (3, "", None), (4, "12 !?", "x"), (None, "cafÉ tiny", "x"),
            (5, "tiny tiny tiny", "x")]
    words = spelling.word_runs(spark.createDataFrame(rows, "doc_id long, text string, word string"))
    assert {tuple(r) for r in spelling.count_words(words, least_length=4).collect()} == {("cafÉ", 4), ("tiny", 4)}
    assert {tuple(r) for r in spelling.count_words(words).collect()} == set()


def test_no_words(spark):
    assert found(spark, {}) == set()
