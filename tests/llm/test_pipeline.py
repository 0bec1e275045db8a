"""The stages of the corpus pipeline, on made-up documents with columns named like those the operators add."""

import random

import corpus_pipeline
from larder.llm import sharding

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, _id long, _found long, _unknown long, "
          "shard long, slot long, _key long, _place double, row string")


def documents(spark):
    rng = random.Random(1)
    vocabulary = [f"{a}{b}{c}" for a in ("an", "ber", "co", "dis") for b in ("ta", "ne", "lo") for c in ("ring", "ment", "ly", "s")]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(80)) for _ in range(300)]
    texts[10] = texts[11] = texts[12]
    texts[20] = texts[21] + " again"
    texts[30] = None
    item = " ".join(rng.choice(vocabulary) for _ in range(40))
    texts[40] = f"{texts[40]} {item} {texts[41]}"
    rows = [(i, t, "en", "abc"[i % 3] if i % 50 else None, 1, i, i, i, 7, 8, 9, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, item)], "item_id long, text string")


def test_stages_filter_mix_and_shard(spark, tmp_path):
    docs, benchmark = documents(spark)
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = {}
    for (name, stage), columns in zip(corpus_pipeline.STAGES, [docs.columns] * 4 + [None]):
        if columns is None:
            docs = docs.drop("shard", "slot")
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), "stage")
        assert columns is None or docs.columns == columns
        seen[name] = [r["doc_id"] for r in docs.select("doc_id").collect()]
    known, single, clean, mixed, sharded = seen.values()
    assert set(range(300)) - set(known) <= {30}
    assert set(known) - set(single) >= {11, 12, 21} and len(single) >= len(known) - 4
    assert set(single) - set(clean) == {40}
    assert set(mixed) <= set(clean) and len(mixed) > len(set(mixed))
    assert sorted(sharded) == sorted(mixed)
    assert docs.select("shard", "slot").distinct().count() == len(sharded)


def test_repeated_rows_get_places_of_their_own(spark):
    rows = [(1, "same", "a")] * 50 + [(i, "x", None) for i in range(2, 40)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), 4)
    found = placed.select("row.*", "shard", "slot").collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert len({(r["shard"], r["slot"]) for r in found}) == len(rows)
