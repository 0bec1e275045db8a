"""Quality of documents from their own text and from where they come from.

A classifier turns a text's make-up into evidence for or against it. The sites
that documents come from add a prior: each host, and each section (path) within
a host, has a share of good documents, estimated from the classifier's verdicts
on all of its documents. Shares of small sites say little, so they shrink toward
the wider group: a path toward its host, a host toward the whole collection.
How strongly is itself estimated from how much the groups really differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.sampling import about
from larder.llm.wordhash import NON_SPACE, hash_texts, text_slices
from larder.session import materialize

# The classifier is fitted on about this many labelled documents.
TRAINING_ROWS = 20_000


def _is(test) -> np.ndarray:
    return np.array([test(b) for b in range(256)], np.float64)


_KINDS = [
    _is(lambda b: b >= 128 or chr(b).isalpha()),
    _is(lambda b: 65 <= b <= 90),
    _is(lambda b: 48 <= b <= 57),
    _is(lambda b: b < 128 and chr(b) in ".,;:?'\"()-"),
    _is(lambda b: 32 < b < 128 and not chr(b).isalnum() and chr(b) not in ".,;:?'\"()-"),
    _is(lambda b: b == 10),
]
N_FEATURES = len(_KINDS) + 4


def text_features(texts: pa.Array) -> np.ndarray:
    """Make-up of each text: shares of kinds of characters, word length, variety and size."""
    words = hash_texts(texts, NON_SPACE)
    raw = [t.encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"".join(raw), np.uint8)
    sizes = np.array([len(r) for r in raw])
    rows = np.repeat(np.arange(len(raw)), sizes)
    n_words = np.diff(words.bounds)
    columns = [np.bincount(rows, kind[data], len(raw)) / np.maximum(sizes, 1) for kind in _KINDS]
    distinct, common = np.zeros(len(raw)), np.zeros(len(raw))
    for i, (lo, hi) in enumerate(zip(words.bounds, words.bounds[1:])):
        if hi > lo:
            counts = np.unique(words.hashes[lo:hi], return_counts=True)[1]
            # Long texts repeat more words, so variety is taken relative to length.
            distinct[i] = np.log(len(counts)) / np.log(hi - lo) if hi - lo > 1 else 1.0
            common[i] = counts.max() / (hi - lo)
    columns += [sizes / np.maximum(n_words, 1) / 10, distinct, common, np.log1p(sizes) / 10]
    return np.stack(columns, axis=1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in text_slices(batch.column("text")):
            label = batch.column("label").slice(rows.start, len(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(text_features(texts).tolist(), pa.list_(pa.float64())), label], ["features", "label"])


@dataclass(frozen=True)
class QualityModel:
    """Weights of the text classifier and the share of good documents it was fitted on."""

    weights: np.ndarray
    bias: float
    base: float

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame) -> QualityModel:
        """Fit on about ``TRAINING_ROWS`` documents that ``labels`` call good (1) or bad (0).

        If all labels agree, or there are none, texts carry no evidence.
        """
        known = about(labels.where("doc_id IS NOT NULL AND quality IN (0, 1)"), "doc_id", TRAINING_ROWS)
        sample = materialize(docs.join(known.select("doc_id", F.col("quality").cast("double").alias("label")),
                                       "doc_id").select("text", "label").mapInArrow(
            _features, "features array<double>, label double"), "quality-sample")
        base = sample.agg(F.avg("label")).first()[0]
        if not base or base == 1:
            return cls(np.zeros(N_FEATURES), 0.0, 0.5 if base is None else base)
        fitted = LogisticRegression(maxIter=50, regParam=1e-4).fit(
            sample.select(array_to_vector("features").alias("features"), "label"))
        return cls(fitted.coefficients.toArray(), float(fitted.intercept - np.log(base / (1 - base))), float(base))

    def evidence(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` by the log odds that it adds to any prior."""
        for batch in batches:
            for rows, texts in text_slices(batch.column("text")):
                part = batch.slice(rows.start, len(texts)).drop_columns(["text"])
                found = text_features(texts) @ self.weights + self.bias
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*part.schema.names, "evidence"])


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, wider: str) -> float:
    """Documents' worth of prior that fits how far group shares spread around ``wider``.

    By moments: shares of groups vary by chance and by real differences, and
    the less is left for the latter, the stronger the prior.
    """
    share = F.col("good") / F.col("n")
    chance = F.col(wider) * (1 - F.col(wider))
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (share - F.col(wider)) ** 2).alias("spread"), F.sum(chance).alias("chance"),
        F.sum((F.col("n") - 1) * chance).alias("room")).first()
    if not row["room"]:
        return 1.0
    real = (row["spread"] - row["chance"]) / row["room"]
    return float(min(1e4, max(1.0, 1 / real - 1))) if real > 0 else 1e4


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
                  host_col: str = "source", path_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: ``id, text_score, site_score, quality``.

    All three are probabilities of a good document: from the text alone, from
    its host and path alone, and from both. A null text is an empty one. Null hosts
    form one host, null paths one path of their host.
    """
    kind = dict(docs.dtypes)[id_col]
    scored = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
        F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text")).mapInArrow(
        model.evidence, f"id {kind}, host string, path string, evidence double"), "quality")
    base = min(0.999, max(0.001, model.base))
    prior = float(np.log(base / (1 - base)))
    paths = materialize(scored.groupBy("host", "path").agg(
        F.sum(_logistic(F.col("evidence") + prior)).alias("good"), F.count("*").alias("n")), "paths")
    overall = paths.agg(F.sum("good") / F.sum("n")).first()[0] or base
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).withColumn(
        "overall", F.lit(overall))
    k = _strength(hosts, "overall")
    hosts = hosts.select(F.col("host").alias("_host"),
                         ((F.col("good") + k * F.col("overall")) / (F.col("n") + k)).alias("host_share"))
    within = paths.join(hosts, F.col("host").eqNullSafe(F.col("_host")))
    k = _strength(within, "host_share")
    shares = within.select("_host", F.col("path").alias("_path"),
                           ((F.col("good") + k * F.col("host_share")) / (F.col("n") + k)).alias("share"))
    site = _log_odds(F.least(F.greatest("share", F.lit(1e-6)), F.lit(1 - 1e-6)))
    return scored.join(shares, F.col("host").eqNullSafe(F.col("_host"))
                       & F.col("path").eqNullSafe(F.col("_path"))).select(
        "id", _logistic(F.col("evidence") + prior).alias("text_score"), F.col("share").alias("site_score"),
        _logistic(F.col("evidence") + site).alias("quality"))
