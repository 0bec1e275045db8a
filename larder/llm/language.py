"""Language of texts, from several kinds of evidence joined by Bayes' rule.

* The text: likelihoods of its letter trigrams under each language.
* The language that its markup or metadata declares, weighed by how far such
  declarations agree with the texts that carry them.
* Its host: the languages found on the same host, smoothed toward those of all
  hosts under the same address suffix, and these toward those of all texts.

What declarations and hosts are worth is counted over the whole collection by
grouped sums of the text evidence. Long texts speak for themselves; the
rest decides for short ones.

A text is in no known language if its trigrams are far less likely, even each
under the language that suits it best, than those of the known languages' texts.
A text that mixes known languages is thus not taken for an unknown one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.sampling import about_each
from larder.llm.wordhash import text_slices
from larder.session import materialize

UNKNOWN = "und"

# Trigram counts come from about this many labelled texts of each language.
TRAINING_ROWS = 8_000
_BUCKETS = 1 << 15
# Neighbouring trigrams overlap, so each counts as a third of a piece of evidence.
_TRIGRAM_WEIGHT = 1 / 3
# How much less likely, in logs per trigram, a text may be than the median text of its language,
# and the evidence beyond that, at odds of about 1,000 to 1, at which its language is unknown.
_UNLIKE = 2.0
_DOUBT = 7.0
# Texts' worth of evidence that a wider group lends to a narrower one.
_SMOOTHING = 10.0

_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0
                     for b in range(256)], np.uint32)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every trigram with a letter in its middle."""
    raw = [b" " + t.encode() + b" " for t in texts.to_pylist()]
    data = _LETTERS[np.frombuffer(b"".join(raw), np.uint8)]
    rows = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
    keys = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (
        data[2:] * np.uint32(0xC2B2AE3D))
    middle = data[1:-1] != 0
    return (keys ^ (keys >> np.uint32(15)))[middle] & np.uint32(_BUCKETS - 1), rows[1:-1][middle]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for rows, texts in text_slices(batch.column("text")):
            langs, codes = np.unique(batch.column("lang").slice(rows.start, len(texts)).to_pylist(),
                                     return_inverse=True)
            buckets, owners = _trigrams(texts)
            counts = np.bincount(codes[owners] * _BUCKETS + buckets, minlength=len(langs) * _BUCKETS)
            for lang, own in zip(langs.tolist(), counts.reshape(-1, _BUCKETS)):
                totals[lang] = totals.get(lang, 0) + own
    for lang, counts in totals.items():
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(filled), pa.string()), pa.array(filled, pa.int32()),
             pa.array(counts[filled], pa.int64())], ["lang", "bucket", "n"])


class TrigramModel:
    """Log probability of each trigram bucket in each language.

    ``highest`` is the largest over all languages, and ``typical`` its mean in each language's median text.
    """

    def __init__(self, languages: list[str], scores: np.ndarray) -> None:
        self.languages, self.scores = languages, scores
        self.highest = scores.max(axis=1, initial=-np.inf)
        self.typical = np.full(len(languages), -np.inf)

    @classmethod
    def fit(cls, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> TrigramModel:
        """Learn every language that labels a text with letters, from about ``TRAINING_ROWS`` texts of each.

        Without any, the model knows no language and every text stays unknown.
        """
        labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                               F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
        sample = about_each(labelled, "lang", "id", TRAINING_ROWS).select("lang", "text")
        counts = sample.mapInArrow(
            _count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(counts["lang"].unique())
        table = np.full((_BUCKETS, len(languages)), 0.5)
        for i, lang in enumerate(languages):
            own = counts[counts["lang"] == lang]
            table[own["bucket"], i] += own["n"]
        if not languages:
            return cls(languages, table)
        model = cls(languages, np.log(table / table.sum(axis=0)).astype(np.float32))
        own = sample.mapInArrow(model._means, "lang string, mean double").groupBy("lang").agg(
            F.count("*").alias("n"), F.percentile_approx("mean", 0.5).alias("median")).toPandas().set_index(
            "lang").loc[languages]
        # A language with few texts fits these too closely, so it borrows from the others.
        overall = np.average(own["median"], weights=own["n"])
        model.typical = ((own["n"] * own["median"] + _SMOOTHING * overall) / (own["n"] + _SMOOTHING)).to_numpy()
        return model

    def _means(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Mean highest log probability of the trigrams of every text with letters."""
        for batch in batches:
            for rows, texts in text_slices(batch.column("text")):
                langs = batch.column("lang").slice(rows.start, len(texts))
                buckets, owners = _trigrams(texts)
                sizes = np.bincount(owners, minlength=len(texts))
                sums = np.bincount(owners, self.highest[buckets], len(texts))
                filled = np.flatnonzero(sizes)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(filled)), pa.array(sums[filled] / sizes[filled])], ["lang", "mean"])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` by ``evidence``, a log likelihood per language; null if it is in none of them."""
        for batch in batches:
            for rows, texts in text_slices(batch.column("text")):
                buckets, owners = _trigrams(texts)
                n = len(texts)
                sums = np.stack([np.bincount(owners, self.scores[buckets, i], n) * _TRIGRAM_WEIGHT
                                 for i in range(len(self.languages))], axis=1)
                sizes = np.bincount(owners, minlength=n)
                least = sizes * _TRIGRAM_WEIGHT * (self.typical[sums.argmax(axis=1)] - _UNLIKE) - _DOUBT
                known = (sizes > 0) & (np.bincount(owners, self.highest[buckets], n) * _TRIGRAM_WEIGHT >= least)
                sums -= sums.max(axis=1, keepdims=True)
                lists = pa.array([s if k else None for s, k in zip(sums.tolist(), known.tolist())],
                                 pa.list_(pa.float64()))
                part = batch.slice(rows.start, n).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "evidence"])


def _softmax(logs: Column) -> Column:
    """Probabilities from log scores whose largest is 0 or close to it."""
    highest = F.array_max(logs)
    odds = F.transform(logs, lambda x: F.exp(x - highest))
    total = F.aggregate(odds, F.lit(0.0), lambda a, x: a + x)
    return F.transform(odds, lambda x: x / total)


def _sums(shares: DataFrame, keys: list[str], languages: int) -> DataFrame:
    """Texts per language in each group, by summed shares; ``keys`` become ``_key0`` and so on."""
    return shares.groupBy(*(F.col(k).alias(f"_key{i}") for i, k in enumerate(keys))).agg(
        F.array(*(F.sum(F.get("share", F.lit(i))) for i in range(languages))).alias("found"))


def _smooth(found: Column, wider: Column) -> Column:
    total = F.aggregate(found, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(found, wider, lambda n, w: (n + _SMOOTHING * w) / (total + _SMOOTHING))


def identify_language(records: DataFrame, model: TrigramModel) -> DataFrame:
    """Columns ``id, language, confidence`` for every row of ``records``.

    ``records`` has ``id``, ``text`` and the evidence ``declared``, ``host``
    and ``suffix``; null evidence is a value of its own and so carries little
    weight. A text without letters, an empty or a null one, and one unlike all
    texts of the known languages, is of unknown language, ``und``, with
    confidence 0, whatever its markup says. Equal scores go to the language
    that sorts first.
    """
    count = len(model.languages)
    if not count:
        return records.select("id", F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("confidence"))
    kind = dict(records.dtypes)["id"]
    scored = materialize(records.select("id", "declared", "host", "suffix", "text").mapInArrow(
        model.score, f"id {kind}, declared string, host string, suffix string, evidence array<double>"), "languages")
    shares = scored.where("evidence IS NOT NULL").select(
        "declared", "host", "suffix", _softmax(F.col("evidence")).alias("share"))

    overall = _sums(shares, [], count).select(
        _smooth(F.col("found"), F.array(*[F.lit(1 / count)] * count)).alias("all"))
    suffixes = _sums(shares, ["suffix"], count).crossJoin(F.broadcast(overall)).select(
        F.col("_key0").alias("_suffix"), "all", _smooth(F.col("found"), F.col("all")).alias("wider"))
    hosts = _sums(shares, ["host", "suffix"], count).join(
        suffixes, F.col("_key1").eqNullSafe(F.col("_suffix"))).select(
        F.col("_key0").alias("_host"), F.col("_suffix"), _smooth(F.col("found"), F.col("wider")).alias("prior"))
    # How often a language's texts carry a declaration, against how often any text does.
    declared = _sums(shares, ["declared"], count).crossJoin(F.broadcast(overall)).select(
        F.col("_key0").alias("_declared"),
        F.zip_with(_smooth(F.col("found"), F.col("all")), F.col("all"), lambda p, a: F.log(p / a)).alias("speaks"))

    joined = scored.join(hosts, F.col("host").eqNullSafe(F.col("_host"))
                         & F.col("suffix").eqNullSafe(F.col("_suffix")), "left").join(
        declared, F.col("declared").eqNullSafe(F.col("_declared")), "left")
    total = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y),
                   [F.col("evidence"), F.transform("prior", lambda x: F.log(x)), F.col("speaks")])
    names = F.array(*(F.lit(x) for x in model.languages))
    return joined.withColumn("_odds", _softmax(total)).select(
        "id", F.coalesce(F.get(names, F.array_position("_odds", F.array_max("_odds")).cast("int") - 1),
                         F.lit(UNKNOWN)).alias("language"),
        F.coalesce(F.array_max("_odds"), F.lit(0.0)).alias("confidence"))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records: ``lang`` is what they declare, their source is their host."""
    return docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"),
                       F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as records, with the markup's ``lang``, the host and the last part of its name."""
    host = F.regexp_extract(F.lower("url"), r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1)
    visible = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    return pages.select(
        F.col("page_id").alias("id"), visible.alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit("")
                 ).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"))


def drop_unknown_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose text is in no language; rows without an id stay."""
    found = identify_language(document_records(docs.where("doc_id IS NOT NULL")), TrigramModel.fit(docs))
    unknown = materialize(found.where(F.col("language") == UNKNOWN).select(
        F.col("id").alias("_unknown")).distinct(), "unknown")
    return docs.join(unknown, docs["doc_id"] == unknown["_unknown"], "left_anti")
