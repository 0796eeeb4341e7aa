"""Removal of repeated byte strings, compared with a plain search."""

import random

from tributary.llm.repeats import LENGTH, remove_repeats


def test_repeats_match_a_plain_search(spark):
    rng = random.Random(4)
    text = ["".join(rng.choice("abcdé ") for _ in range(400)) for _ in range(4)]
    texts = [text[0], text[0][50:300] + text[1], None, "", text[1][:99], "x" * 250, text[2] + "-" + text[2][:180],
             text[3] + "x" * 120, text[0], "é" * 70]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - LENGTH + 1):
            s = data[p:p + LENGTH]
            if s in seen:
                gone[p:p + LENGTH] = [True] * LENGTH
            seen.add(s)
        want[i] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone),
                   sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeats(docs).collect()}
    assert got == want


def test_rows_without_an_id_or_with_the_same_one(spark):
    text = "".join(random.Random(7).choices("abcdefgh ", k=300))
    rows = [(None, text), (None, text + text), (5, text), (5, text), (6, text), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"], r["n_spans"]) for r in remove_repeats(docs).collect())
    assert got == [(0, 300, 0, 0), (0, 600, 300, 1), (5, 300, 0, 0), (5, 300, 0, 0), (6, 300, 300, 1), (7, 0, 0, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0
