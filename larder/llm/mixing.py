"""Mixtures of sources at target weights.

Each source is cut into blocks of documents by a seeded hash, which is also the
order in which blocks are drawn. A source's target says how many of its blocks
the mixture takes, going round again once all are used. Those block quotas are
then divided among output shards by a splitting tree: each half of the shards
draws its share of blocks as if all quota blocks lay shuffled in one urn, which
is a multivariate hypergeometric draw, and so on down to single shards. The
totals per source stay exact, while shards vary as in a full random shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
SHARDS = 24
# A source's words come within about half a block of its target.
BLOCKS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, taken as runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt out by weight.

    Weights repeat along the sources. No source gives more than ``most`` times
    its size; what it cannot give is dealt out again among the others.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    result = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if unit * weight[i] > most * sizes[i]}
        for i in full or open_:
            result[i] = float(most * sizes[i]) if full else unit * weight[i]
        if not full:
            break
        left -= sum(result[i] for i in full)
        open_ -= full
    return result


def split_quotas(quotas: list[int], shards: int, seed: int = 0) -> np.ndarray:
    """Deal exact block quotas per source out to shards; one line per shard.

    Shards get equal numbers of blocks, to within one.
    """
    result = np.zeros((shards, len(quotas)), np.int64)
    total = int(sum(quotas))
    edges = [total * i // shards for i in range(shards + 1)]
    nodes = [(0, shards, np.array(quotas, np.int64))]
    while nodes:
        low, high, blocks = nodes.pop()
        if high - low == 1:
            result[low] = blocks
            continue
        middle = (low + high) // 2
        need, rest, left = edges[middle] - edges[low], int(blocks.sum()), blocks.copy()
        rng = np.random.default_rng([seed, low, high])
        for i, n in enumerate(blocks.tolist()):
            rest -= n
            left[i] = rng.hypergeometric(n, rest, need) if n + rest and need else 0
            need -= int(left[i])
        nodes += [(low, middle, left), (middle, high, blocks - left)]
    return result


def plan_mixture(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                 id_col: str = "doc_id", seed: int = 0,
                 shards: int = SHARDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents, sources and block draws of a mixture.

    Returns ``sized`` (id, source, size, block), ``sources`` (source,
    source_size, target) and ``draws`` (source, block, round, shard). Sources
    are weighted in code-point order, null last. The mixture's list of sources
    passes through the driver, three numbers each; documents and blocks do not.
    """
    sized = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        block_of(F.col(id_col), seed).alias("block")), "sized")
    blocks = materialize(sized.groupBy("source", "block").agg(F.sum("size").alias("words")), "blocks")
    spark = docs.sparkSession
    found = sorted(((r["source"], r["words"], r["blocks"]) for r in blocks.groupBy("source").agg(
        F.sum("words").alias("words"), F.count("*").alias("blocks")).collect()),
        key=lambda r: (r[0] is None, r[0] or ""))
    wanted = targets([r[1] for r in found])
    table = spark.createDataFrame(
        [(*r, t) for r, t in zip(found, wanted)],
        "source string, source_size long, source_blocks long, target double")

    # Blocks of a source in drawing order, with the words up to and including each.
    running = Window.partitionBy("source").orderBy("block")
    ordered = blocks.withColumn("through", F.sum("words").over(running)).withColumn(
        "number", F.row_number().over(running) - 1)
    joined = ordered.join(F.broadcast(table), ordered["source"].eqNullSafe(table["source"])).select(
        ordered["source"], "block", "number", "words", "through", "source_size", "source_blocks", "target")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    over = F.col("target") - whole * F.col("source_size")
    # The last round stops at the block end nearest to the target.
    partly = joined.withColumn("rounds", whole + F.when(
        F.col("through") - F.col("words") / 2 < over, 1).otherwise(0))
    quota = {r["source"]: r["quota"] for r in partly.groupBy("source").agg(
        F.sum("rounds").alias("quota")).collect()}
    shares = split_quotas([quota[r[0]] for r in found], shards, seed)
    ends = np.cumsum(shares, axis=0)
    cuts = spark.createDataFrame(
        [(r[0], [int(x) for x in ends[:, i]]) for i, r in enumerate(found)],
        "source string, ends array<long>")
    rounds = partly.where("rounds > 0").select(
        "source", "block", "number", "source_blocks", F.explode(F.sequence(F.lit(1), F.col("rounds"))).alias("round"))
    place = F.col("number") + (F.col("round") - 1) * F.col("source_blocks")
    draws = rounds.join(F.broadcast(cuts), rounds["source"].eqNullSafe(cuts["source"])).select(
        rounds["source"], "block", "round",
        F.size(F.filter("ends", lambda end: end <= place)).alias("shard"))
    return sized, table.drop("source_blocks"), draws


def block_of(doc_id: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(BLOCKS)).cast("int")


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id", seed: int = 0, shards: int = SHARDS) -> DataFrame:
    """The mixture itself: ``row``, a struct of a document's columns, with its ``shard`` and ``place``.

    A document appears once for each time that it is drawn, at most
    ``MOST_REPEATS`` times, or not at all. ``place`` orders a shard's rows at random. Null texts have
    no words and come along with their block; rows with a null source form a source of their own. Rows
    that share an id, or have none, are drawn together. An empty table gives an empty mixture.
    """
    _, _, draws = plan_mixture(docs, source_col, text_col, id_col, seed, shards)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("_source"),
                       block_of(F.col(id_col), seed).alias("_block"), F.col(id_col).alias("_id"))
    return rows.join(draws, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_block") == F.col("block"))
                     ).select("row", "shard", F.xxhash64("_id", "round", F.lit(seed)).alias("place"))


def mixture_by_document(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Per document, its size in words, the words that the mixture takes from it and the shards they go to."""
    sized, sources, draws = plan_mixture(docs, seed=seed)
    drawn = draws.groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    counted = sized.join(drawn, sized["source"].eqNullSafe(drawn["source"]) & (sized["block"] == drawn["block"]),
                         "left").select("id", sized["source"], "size", F.coalesce("shards", F.array()).alias("shards"))
    return counted.join(F.broadcast(sources), counted["source"].eqNullSafe(sources["source"])).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"), "shards")
