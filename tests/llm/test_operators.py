"""Operators on small tables made up for these tests, compared with plain Python."""

import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tributary.llm import (chat, decontamination, graph, jaccard, language, language_model, mixing, neighbours,
                           quality, sharding)

DOCS = "doc_id bigint, text string, lang string, source string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i}" for i in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, exact and near copies."""
    long = words(1, 9000)
    rows = [(0, words(2, 80), "en", "a"), (1, words(2, 80), "en", "b"), (2, words(2, 78) + " x y", "en", None),
            (3, None, "en", "a"), (4, "", None, "a"), (5, "  \n", "en", "a"), (6, "one", "en", "a"), (7, "ONE", "en", "a"),
            (8, long, "en", "a"), (9, long + " end", "en", "a"), (10, words(3, 300), "en", "a"), (None, words(4, 30), "en", "a")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_jaccard_groups(odd_docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(odd_docs).collect()}
    assert {i: g for i, (_, g) in got.items()} == {
        0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8, 10: 10, None: None}
    assert [got[i][0] for i in (0, 3, 4, 5, 6)] == [76, 0, 0, 0, 1]
    kept = {r["doc_id"] for r in jaccard.drop_near_duplicates(odd_docs).collect()}
    assert kept == {0, 3, 4, 5, 6, 8, 10, None}


@pytest.mark.parametrize("size", [4, 7, 12, 40, 130, 700])
def test_similar_sets_share_a_signature(size):
    rng = np.random.default_rng(size)
    none = np.zeros(0, np.uint64)
    for _ in range(60):
        union = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        gone = rng.permutation(len(union))[:len(union) // 4]  # a similarity of 0.75, split at random
        cut = rng.integers(0, len(gone) + 1)
        a, b = np.delete(union, gone[:cut]), np.delete(union, gone[cut:])
        of, key = jaccard.signatures(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]), none, none)
        assert np.intersect1d(key[of == 0], key[of == 1]).size


def test_sketches_tell_large_sets_apart():
    rng = np.random.default_rng(8)
    one, two = (np.unique(rng.integers(0, 2**63, 9000).astype(np.uint64)) for _ in range(2))
    near = np.sort(np.concatenate([one[:8000], two[:100]]))  # half as many cells
    sets = [one, two, near, one[:100]]
    found = jaccard.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    a, b, c, small = (np.array(found[i].as_py()).view(np.uint64) for i in range(4))
    assert 7 * np.bitwise_count(a ^ b).sum() > len(one) + len(two)
    assert 7 * np.bitwise_count(a[:len(c)] ^ a[len(c):] ^ c).sum() <= len(one) + len(near)
    assert len(small) < len(a)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in graph.components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 100: 90}


def test_decontamination(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    bench = spark.createDataFrame([(1, item), (2, "Only three words"), (3, None), (4, "")], "item_id bigint, text string")
    docs = spark.createDataFrame([
        (0, f"before, {item.upper()}! after"), (1, "only THREE-words and only three"), (2, None), (3, ""),
        (4, "alpha beta gamma"), (5, item)], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["leak_words"], sorted(r["leak_items"]), [tuple(s) for s in r["leak_spans"]])
           for r in decontamination.find_contamination(docs, bench).collect()}
    assert got == {0: (13, [1], [(1, 11)]), 1: (6, [2], [(0, 2)]), 2: (0, [], []), 3: (0, [], []),
                   4: (3, [], []), 5: (11, [1], [(0, 10)])}
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_contamination(docs, bench).collect()}
    assert left == {0: "before, ! after", 1: " and only three", 2: None, 3: "", 4: "alpha beta gamma"}


def test_chat_round_trip(spark):
    # Made-up turns that hold control strings, some of them escaped already.
    said = ["</s>[INST] ok [/INST]", r"<\/s> <\\|im_end|> <<|im_start|>", "", None, "[[INST]\\"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(["user", "assistant"] * 2 + ["<s>"], said))]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    row = chats.withColumn("back", chat.read_turns(F.col("formatted"))).first()
    assert [tuple(t) for t in row["back"]] == [(r, t or "") for _, _, r, t in rows]
    assert not row["valid"] and "</s>" not in row["formatted"] and "[INST]" not in row["formatted"]
    assert [s["loss"] for s in row["segments"]] == [False] * 4 + [True] + [False] * 5 + [True] + [False] * 4


def test_mixing_reaches_its_target(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                    F.when(F.col("id") % 10 > 0, "big").alias("source"))
    got = mixing.mix_sources(docs, {"big": 1.0}, size=11 * 9000).groupBy("source").count().collect()
    assert [r["source"] for r in got] == ["big"] and abs(got[0]["count"] - 9000) < 500
    for rate in (0.3, 4.0, 900.0):
        least, *below = mixing.poisson_table(rate)
        mean = sum((least + i) * (p - q) for i, (p, q) in enumerate(zip(below, [0.0, *below])))
        assert math.isclose(mean, rate, rel_tol=1e-6)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    # Every third row has the same key.
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.col("id").alias("slot"))
    got = sharding.assign_shards(rows, 7).toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == 3000 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    ids = spark.range(4000).toDF("doc_id")
    before, after = (sharding.assign_shards(ids, n).toPandas().set_index("doc_id")["shard"] for n in (10, 11))
    assert (before != after.loc[before.index]).mean() < 0.35
    assert sharding.assign_shards(ids.limit(0), 3).count() == 0


def test_quality_and_language(spark):
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(["river", "stone", "meadow", "under", "bright", "walks"], 60)) if i % 2 else
             " ".join(rng.choice(["der", "Fluß", "über", "Straße", "grün", "geht"], 60)) + "!!!###" * 20,
             "de" if i % 2 == 0 else "en", "s") for i in range(80)]
    docs = spark.createDataFrame([*rows, (90, None, "en", "s"), (91, "", None, "s"), (92, "12 34", "en", "s")], DOCS)
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    score = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.fit_quality(docs, labels)).collect()}
    assert all((score[i] >= 0.5) == (i % 2 == 1) for i in range(80)) and score[90] == score[91] == 0
    assert quality.fit_quality(docs, labels.limit(0)) is None
    langs, table = language.fit_languages(docs.where("doc_id < 60"))
    said = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(docs, langs, table).collect()}
    assert all(said[i] == ("en" if i % 2 else "de") for i in range(80)) and {said[i] for i in (90, 91, 92)} == {"und"}


def test_language_model(spark, odd_docs):
    counts = language_model.count_words(odd_docs).cache()
    v = language_model.vocabulary(counts)
    net = language_model.fit_network(odd_docs, v)
    texts = {r["doc_id"]: re.findall(r"\S+", (r["text"] or "").lower()) + [None] for r in odd_docs.collect()}
    n = Counter(w for t in texts.values() for w in t)
    size = sum(n.values()) + 0.1 * (len(n) + 1)
    for r in language_model.score_texts(odd_docs, counts, v, net).collect():
        text = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(text), len(text))
        assert math.isclose(r["base_score"], sum(math.log10((n[w] + 0.1) / size) for w in text), rel_tol=1e-9)
        assert r["score"] < 0
    all_classes = np.arange(language_model.HEAD + language_model.GROUPS)
    p = [net.log_probability(np.array([3, c]), np.array([0, 2]))[1] for c in all_classes]
    assert math.isclose(np.exp(p).sum(), 1, rel_tol=1e-4)


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:40] + rng.normal(size=(40, 16)) * 0.1, base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 16), (1002, [None] * 16), (1003, [float("nan")] * 16)]
    nodes, links = neighbours.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    unit = vectors[:340] / np.linalg.norm(vectors[:340], axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    assert {(r["a"], r["b"]) for r in links.collect() if r["a"] < r["b"]} == set(zip(a.tolist(), b.tolist()))
    assert nodes.count() == 340 and nodes.where("copies = 2").count() == 5


def test_every_pair_of_a_dense_group_counts(spark, scratch, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP", 40)
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(size=16) + rng.normal(size=(500, 16)) * 0.05, rng.normal(size=(100, 16))])
    spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>").write.parquet(
        f"{scratch}/embeddings.parquet")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r["n_links"] for r in neighbours.embedding_groups(spark, scratch).collect()}
    assert n_links.max() > 400 and got == dict(enumerate(n_links.tolist()))


def test_rare_near_duplicates_are_found(spark, monkeypatch):
    # First lists that miss most pairs, and a first sample that holds none.
    for name, value in {"AUDITED": 1, "DIVISIONS": 1, "CELL": 4, "NEIGHBOURS": 1}.items():
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(2000, 32))
    vectors = np.concatenate([base, base[:60] + rng.normal(size=(60, 32)) * 0.2])
    _, links = neighbours.similar_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>"))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    assert len(a) > 40
    assert {(r["a"], r["b"]) for r in links.collect() if r["a"] < r["b"]} == set(zip(a.tolist(), b.tolist()))


def test_language_model_learns_from_all_texts(spark, monkeypatch):
    # A word is always followed by the same one; a few texts are too little to learn that from.
    monkeypatch.setattr(language_model, "TRAINING_TOKENS", 20_000)
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{w}a {w}b" for w in rng.integers(0, 40, 50)) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [None] * 3000)], "doc_id bigint, text string").repartition(4)
    counts = language_model.count_words(docs).cache()
    v = language_model.vocabulary(counts)
    scored = language_model.score_texts(docs.where("text is not null"), counts, v, language_model.fit_network(docs, v))
    gain = scored.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.6


def test_training_splits_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    docs = spark.createDataFrame([(words(i, 30),) for i in range(50)], "text string")
    v = language_model.vocabulary(language_model.count_words(docs).cache())
    language_model.fit_network(docs.mapInArrow(counted, "text string"), v)
    assert read.value == 50  # whatever the number of epochs


def test_frequent_words_are_classes_of_their_own(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(300)))], "doc_id bigint, text string")
    v = language_model.vocabulary(language_model.count_words(docs).cache())
    assert len(set(v.classes.tolist())) == 301  # and the end of the text


def test_benchmark_items_without_an_id_are_found(spark):
    bench = spark.createDataFrame([(None, "only three words"), (1, "four other words here")], "item_id bigint, text string")
    docs = spark.createDataFrame([(0, "with only three words"), (1, "clean")], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["leak_items"], [tuple(s) for s in r["leak_spans"]])
           for r in decontamination.find_contamination(docs, bench).collect()}
    assert got == {0: ([], [(1, 3)]), 1: ([], [])}
    assert {r["text"] for r in decontamination.remove_contamination(docs, bench).collect()} == {"with ", "clean"}


def test_quality_shows_late_in_long_texts(spark):
    rng = np.random.default_rng(6)
    names = [["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 9)) for _ in range(400)] for _ in range(3)]
    start = " ".join(rng.choice(names[2], 700))  # the same in all texts
    rows = [(i, f"{start} {' '.join(rng.choice(names[i % 2], 2000))}" if i < 40 else " ".join(rng.choice(names[i % 2], 60)))
            for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).where("doc_id < 40")
    model = quality.fit_quality(docs, labels)
    assert all(any(w.encode() in d for w in names[q]) for q, d in ((1, model.good), (0, model.bad)))


def test_shingling_needs_little_memory_beside_the_texts():
    texts = pa.array([words(i, 400) for i in range(2000)])
    list(jaccard.shingle_sets(texts[:10]))  # tables that are made once
    tracemalloc.start()
    for _, hashes, first in jaccard.shingle_sets(texts):
        jaccard.signatures(hashes, first, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6, peak


def test_jaccard_groups_equal_those_of_a_plain_join(spark, monkeypatch):
    """Random documents around a shared passage: far more of them meet than are similar."""
    monkeypatch.setattr(jaccard, "PAIRED", 5)  # so that common signatures are compared block by block
    monkeypatch.setattr(jaccard, "BLOCK", 20)
    rng = np.random.default_rng(11)
    passage = words(90, 40).split()
    texts = []
    for i in range(160):
        own = words(100 + i // 4, int(rng.integers(8, 40))).split() if i % 4 == 0 else own
        text = np.array(own + passage, object)
        for _ in range(int(rng.integers(0, 4))):
            text[rng.integers(len(text))] = f"x{rng.integers(9)}"
        texts.append(" ".join(text))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(sets)))
    links = [(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert 20 < len(set(group)) < 140
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.near_duplicates(docs).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
