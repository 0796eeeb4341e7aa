"""The whole pipeline over a small made-up corpus."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm.storage import stored


def text(seed: int, kind: str, n: int = 120) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{kind}{i}" for i in rng.integers(0, 900, n))


def test_stages_drop_copies_bad_texts_and_benchmark_passages(spark, scratch):
    passage = text(999, "bench", 14)
    good = [text(i, "fine") for i in range(60)]
    good[5] += " " + passage
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(
        [*good, good[0], good[1] + " end", good[2] + " more", *[text(100 + i, "junk") for i in range(40)], None, ""])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint") \
        .write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 63), 0) for i in range(103)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, scratch), "stage")
        kept.append({r[0] for r in docs.select("doc_id").collect()})
        assert set(columns) <= set(docs.columns), name
    assert kept[0] <= set(range(63)) and len(kept[0]) >= 58
    assert not kept[1] & {60, 61, 62} and kept[1] >= kept[0] - {60, 61, 62}
    assert kept[2] == kept[1]
    assert docs.where(F.col("text").contains(passage)).isEmpty()
    assert docs.agg(F.min("shard"), F.max("shard")).first()[1] < corpus_pipeline.SHARDS
