"""Operators on small made-up rows, with nulls, empty texts, repeated rows and empty tables."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import (decontamination, fingerprints, html_extraction, language, license_scan, mixing,
                        near_duplicates, quality, sharding, token_files)
from larder.operators.components import connected_components
from larder.llm.wordhash import bag_overlap, hash_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else "a", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows and repeated ids."""
    rows = [(1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27),
            (2, None, None, None, None), (3, "", "en", "b", 0), (None, "lost and found", "en", "a", 14),
            (4, "!!! ???", "fr", "b", 7), (5, "word " * 30_000, "en", "a", 150_000), (6, "x", None, "b", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def bag(text, size=5):
    w = text.lower().split()
    return Counter(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w else Counter()


def overlap(a, b):
    a, b = bag(a), bag(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_signatures_estimate_weighted_jaccard():
    rng = random.Random(3)
    left, right = [], []
    for _ in range(200):
        w = words(rng, rng.choice([3, 20, 200])) * rng.choice([1, 3])
        v = [x if rng.random() > 0.03 else "new" for x in w]
        left.append(" ".join(w))
        right.append(" ".join(v))
    a, b = hash_texts(pa.array(left)).shingles(), hash_texts(pa.array(right)).shingles()
    exact = np.array([overlap(x, y) for x, y in zip(left, right)])
    assert np.allclose(bag_overlap(a, b), exact)
    estimate = (near_duplicates.bag_signatures(a, 512) == near_duplicates.bag_signatures(b, 512)).mean(axis=1)
    assert abs((estimate - exact).mean()) < 0.01
    assert np.abs(estimate - exact).max() < 0.12


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = words(rng, 150)
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(1000)}"
            texts.append(" ".join(copy))
    texts += [texts[0], None, "", "!!!"]
    groups = {r["id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(documents(spark, texts)).collect()}
    root = list(range(len(texts)))
    for j in range(len(texts)):
        for i in range(j):
            a, b = texts[i] or "", texts[j] or ""
            if a == b or (a.strip("!") and b.strip("!") and overlap(a, b) >= 0.8):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    assert groups == dict(enumerate(root))


def test_dropping_near_duplicates_handles_odd_rows(odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 2, None, 4, 5, 6])
    assert near_duplicates.drop_near_duplicates(odd.limit(0)).count() == 0


def test_connected_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (100, 101)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}


def test_benchmark_passages_are_found_and_others_left_alone(spark):
    rng = random.Random(7)
    items = [" ".join(words(rng, n, 5000)) for n in (15, 30, 59)]
    edited = items[2].split()
    edited[30] = "changed"
    filler = [" ".join(words(rng, 80, 5000)) for _ in range(5)]
    texts = [filler[0] + " " + items[0] + ". " + filler[1], items[1].upper(), filler[2] + "\n" + " ".join(edited),
             filler[3], " ".join(items[1].split()[:12]) + " " + filler[4], None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r["id"], r["item_id"]): r for r in decontamination.benchmark_passages(
        documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2)}
    assert found[0, 0]["first_word"] == 80 and found[0, 0]["similarity"] == 1
    assert decontamination.drop_contaminated(documents(spark, texts), benchmark).count() == 4
    assert decontamination.drop_contaminated(documents(spark, texts), benchmark.limit(0)).count() == 7


def test_documents_shorter_than_a_benchmark_item_are_found(spark):
    item = words(random.Random(8), 38, 5000)
    texts = [" ".join(item[:37]), " ".join(item[3:36]), " ".join(item[:20]), " ".join(item[:4])]
    found = {r["id"]: r for r in decontamination.benchmark_passages(
        documents(spark, texts), spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()}
    assert set(found) == {0, 1}
    assert (found[0]["first_word"], found[0]["n_words"]) == (0, 37)
    assert found[0]["similarity"] == pytest.approx(33 / 34) and found[1]["similarity"] == pytest.approx(29 / 34)


def test_fingerprints(spark, odd):
    rng = random.Random(9)
    a = " ".join(words(rng, 3000, 10 ** 6))
    b = a[:len(a) // 2]
    left, right = fingerprints.sketch_texts([a, b])
    assert abs(fingerprints.distinct_shingles(left) / 2996 - 1) < 0.2
    assert fingerprints.containment(right, left) > 0.9
    assert abs(fingerprints.resemblance(left, right) - 0.5) < 0.1
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(left)), left)
    parts = spark.createDataFrame([("k", fingerprints.to_text(left)), ("k", fingerprints.to_text(right)), ("n", None)],
                                  "part string, fingerprint string")
    merged = {r["part"]: r["fingerprint"] for r in fingerprints.merge_fingerprints(parts, "part").collect()}
    assert merged == {"k": fingerprints.to_text(left), "n": ""}

    texts = ["abcdef", "XY", None, "éü z"]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_with_edits(documents(spark, texts)).collect()}
    assert [rows[i]["n_chars"] for i in range(4)] == [6, 2, 0, 4]
    import hashlib
    assert [rows[i]["edited_sha256"] for i in range(4)] == [
        hashlib.sha256(t.encode()).hexdigest() for t in ("abcXY", "X", "", "éüab")]
    assert fingerprints.fingerprint_with_edits(odd).count() == 7
    assert fingerprints.fingerprint_with_edits(odd.limit(0)).count() == 0


def test_shards_are_equal_and_keep_the_mixture(spark, odd):
    sources = ["big"] * 600 + ["mid"] * 250 + [None] * 148 + ["one", "other"]
    docs = documents(spark, ["t"] * 1000, sources).withColumnRenamed("n_chars", "shard")
    rows = sharding.assign_shards(docs, 7).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    by_source = Counter((r["row"]["source"], r["shard"]) for r in rows)
    assert all(abs(by_source["big", s] - 600 / 7) <= 2 for s in sizes)
    assert sharding.assign_shards(odd, 3).count() == 8
    assert sharding.assign_shards(odd.limit(0), 3).count() == 0


def test_mixture_meets_targets(spark, odd):
    assert mixing.targets([100, 100, 100]) == [200, 250 / 3, 500 / 3]
    assert mixing.targets([0, 0]) == [0, 0] and mixing.targets([]) == []
    shares = mixing.split_quotas([500, 3, 0, 97], 8, seed=1)
    assert shares.sum(axis=0).tolist() == [500, 3, 0, 97] and set(shares.sum(axis=1).tolist()) == {75}
    sources = ["a"] * 400 + ["b"] * 400 + [None] * 400
    docs = documents(spark, ["one two three"] * 1200, sources)
    rows = mixing.mixture_by_document(docs).collect()
    taken = Counter()
    for r in rows:
        assert r["taken"] in (0, 3, 6) and r["source_size"] == 1200
        taken[r["target"]] += r["taken"]
    assert all(abs(words - target) < 60 for target, words in taken.items())
    mixed = mixing.mix_sources(docs)
    assert mixed.count() == sum(r["taken"] for r in rows) // 3
    assert mixing.mix_sources(odd).select("row.*").columns == odd.columns
    assert mixing.mix_sources(odd.limit(0)).count() == 0


def test_words_encoded_by_pieces_equal_whole_texts():
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = token_files.Encoder(vocabulary)
    assert encoder.pieces is not None
    # Odd texts made up for the test: white space of all kinds, marks, contractions, a special token's marker.
    texts = ["", " ", "a  b\tc\x85d\x1ce f", "\u0130stanbul \u0391\u03a3 E\u0301 it's IT'S 'S' x's3 \u00bd\u00b29 \u0301x\n\n",
             "<|endoftext|> x", "\u65e5\u672c\u8a9e\u3002\u3002 (word),%%% Word", "\u200bzero\ufeff", "\x00a\x01"]
    for _ in range(2):
        got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
        assert got == [[*encoder.tokenizer.encode(t, add_special_tokens=False).ids, token_files.END_ID] for t in texts]


def test_token_files_round_trip(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Some words, and more words!", None, "", "a<|endoftext|>b  c\tÉtude", "x " * 5000]
    docs = documents(spark, texts)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, vocabulary)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    index = {r["doc_id"]: r for r in token_files.read_token_index(spark, path).collect()}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(index[i]) == (i, start, len(ids), crc)
        assert token_files.read_document(spark, path, i) == ids
        start += len(ids)
    assert token_files.read_document(spark, path, 99) is None
    assert token_files.encode_collection(odd, vocabulary).count() == 8
    assert token_files.encode_collection(odd.limit(0), vocabulary).count() == 0


def test_license_statements(spark, odd):
    texts = ["Released under the GNU General Public License version 3. All rights reserved.",
             "CC-BY 4.0 and cc by", "SPDX-License-Identifier: Apache-2.0", "small licence talk", None]
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"]) == (2, 4, 9)
    assert (rows[0]["base_labels"], rows[0]["labels"]) == ("gpl,reserved", "gpl,gpl-3.0,reserved")
    assert (rows[1]["n_base"], rows[1]["last_word"], rows[1]["labels"]) == (2, 5, "cc-by,cc-by-4.0")
    assert rows[2]["labels"] == "apache-2.0" and rows[2]["n_base"] == 0 and rows[2]["first_word"] is None
    assert rows[3]["score"] == 0 and rows[4]["n_words"] == 0
    assert len(license_scan.rules()) > 300
    assert license_scan.scan_licenses(odd).count() == 8


def spellings(name):
    """Texts that a license's name matches: every choice of its groups, the first of its character sets."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", name)
    if group:
        for choice in group[1].split("|") + [""] * len(group[2]):
            yield from spellings(name[:group.start()] + choice + name[group.end():])
    else:
        yield from re.sub(r"(.)\?", r"\1", re.sub(r"\[(.)[^]]*\]", r"\1", name)).split("|")


def test_every_license_name_is_found_on_its_own(spark):
    names = sorted({(label, text) for label, _, _, name in license_scan.LICENSES for text in spellings(name)})
    found = {r["doc_id"]: r["labels"].split(",") for r in license_scan.scan_licenses(
        documents(spark, [text for _, text in names])).collect()}
    assert {"expat license", "universal permissive license"} < {text for _, text in names}
    assert [(label, text, found[i]) for i, (label, text) in enumerate(names) if label not in found[i]] == []


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 20)
    rows = [(i, "the and with thing " * 5, "en", "a", 0) for i in range(2000)]
    rows += [(i, "nicht schön über und " * 5, "de", "a", 0) for i in range(2000, 2003)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.TrigramModel.fit(docs)
    assert model.languages == ["de", "en"]
    found = language.identify_language(language.document_records(docs), model).where("language = 'de'").collect()
    assert {r["id"] for r in found} == {2000, 2001, 2002}


def test_texts_in_no_known_language(spark):
    # Made-up languages of random syllables, and random letters, all for this test.
    rng = random.Random(12)
    syllables = {"en": ["the", "an", "wi", "ing", "ou", "sh"], "de": ["ich", "nd", "sch", "über", "ge", "au"],
                 "xx": ["zy", "ków", "prz", "ło", "cze", "wą"]}
    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    def noise(n):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n))
    labelled = [(i, text(lang, 80), lang, "a", 0) for i, lang in enumerate(["en", "de"] * 100)]
    model = language.TrigramModel.fit(spark.createDataFrame(labelled, SCHEMA))
    clean = [text(lang, n) for lang in ("en", "de") for n in (1, 2, 3, 5, 100) for _ in range(10)]
    strange = [make(n) for make in (noise, lambda n: text("xx", n)) for n in (5, 20, 100) for _ in range(10)]
    found = language.identify_language(language.document_records(documents(spark, clean + strange)), model).collect()
    unknown = {r["id"] for r in found if r["language"] == "und"}
    assert unknown == set(range(len(clean), len(clean) + len(strange)))
    # The stage that drops them learns from the same table, where they are labelled too.
    docs = spark.createDataFrame(labelled + [(1000, noise(50), "en", "a", 0), (1001, text("de", 2), "de", "a", 0)], SCHEMA)
    assert {r["doc_id"] for r in language.drop_unknown_language(docs).collect()} == {*range(200), 1001}


def test_language_fuses_text_markup_and_host(spark, odd):
    rng = random.Random(11)
    letters = {"en": ["the", "and", "with", "thing"], "de": ["und", "nicht", "schön", "über"]}
    rows = [(i, " ".join(rng.choices(letters[lang], k=40)), lang, lang + ".example", 0)
            for i, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.TrigramModel.fit(docs)
    records = language.document_records(docs.unionByName(spark.createDataFrame(
        [(1000, "zz", "de", "de.example", 2), (1001, "zz", "en", "en.example", 2), (1002, "12 !", "en", None, 4)], SCHEMA)))
    found = {r["id"]: r for r in language.identify_language(records, model).collect()}
    assert all(found[i]["language"] == lang for i, _, lang, _, _ in rows)
    assert (found[1000]["language"], found[1001]["language"], found[1002]["language"]) == ("de", "en", "und")
    kept = language.drop_unknown_language(odd)
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 1, None, 5, 6])
    assert language.drop_unknown_language(odd.limit(0)).count() == 0


def test_page_records_read_markup_and_address(spark):
    pages = spark.createDataFrame(
        [(1, "https://Shop.Example.de:80/x", '<html lang="de"><style>p{}</style><p>Text</p>'), (2, None, None)],
        "page_id long, url string, html string")
    a, b = language.page_records(pages).collect()
    assert (a["declared"], a["host"], a["suffix"], a["text"].strip()) == ("de", "shop.example.de", "de", "Text")
    assert b["host"] is None and b["declared"] is None


def test_quality_on_held_out_documents(spark, odd):
    rng = random.Random(13)
    good = [" ".join(words(rng, 60)) for _ in range(150)]
    bad = [" ".join("$$" + w + "%%" for w in words(rng, 60)) for _ in range(150)]
    docs = documents(spark, good + bad, ["a"] * 150 + ["b"] * 150)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)], "doc_id long, quality int")
    model = quality.QualityModel.fit(docs, labels)
    held_out = [r for r in quality.score_quality(docs, model).collect() if r["id"] % 2]
    assert np.mean([(r["quality"] > 0.5) == (r["id"] < 150) for r in held_out]) > 0.95
    site = {r["id"]: r["site_score"] for r in held_out}
    assert site[1] > 0.8 > 0.2 > site[151]
    assert quality.score_quality(odd, model).count() == 8
    assert quality.score_quality(odd, quality.QualityModel.fit(odd, labels.limit(0))).count() == 8


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=/a>Home</a></ul></nav>'
            '<div class="cookie-notice">We use cookies</div><article><h1>Title &amp; more</h1><p><b>First  line<br>goes\non.<p>'
            'Second, with <i>style</i>.</p><form>Subscribe <input></form><div class="comments"><p>Nice post</p></div>'
            '</article><aside>Related</aside><footer>&copy; Owner</footer>')
    pages = spark.createDataFrame([(i, "u", page) for i in range(30)] + [(90, None, None), (91, "u", "")],
                                  "page_id long, url string, html string")
    expected = "Title & more\n\nFirst line goes on.\n\nSecond, with style."
    for model in (html_extraction.ElementModel.fit(pages), html_extraction.ElementModel([])):
        rows = {r["page_id"]: r for r in html_extraction.extract_text(pages, model).collect()}
        assert rows[0]["text"] == expected and rows[0]["n_chars"] == len(expected)
        assert rows[90]["text"] == rows[91]["text"] == ""
    assert html_extraction.extract_text(pages.limit(0), html_extraction.ElementModel.fit(pages.limit(0))).count() == 0
