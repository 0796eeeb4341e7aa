"""Language-model scoring with a log-bilinear neural model.

The model predicts the next token from the ones before it: each preceding
token adds a vector for its distance, and the sum is compared with a vector
for every possible class of next token.  It is trained by noise-contrastive
estimation on all texts, in parallel, and scored with full matrix products, so
its probabilities add up to one.  The most frequent words are classes of their own; all others are
grouped by their last letters, and within a group a word counts by its
frequency.  Word counts come from the whole corpus and stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.words import NON_BLANK, SLICE_BYTES, mixed, slices, split_words, text_bytes
from tributary.sources.tables import load_table

#: Words that are classes of their own, and groups for the others.
HEAD, GROUPS = 320, 320
CONTEXT, WIDTH = 5, 40
#: Words with at least this share of all tokens are broadcast, so no more than its inverse; the end token always is.
FREQUENT_SHARE = 2.0**-19
#: Small inputs are trained on in few tasks, so that each has about this many tokens.
TRAINING_TOKENS = 1_500_000
#: Bytes of text whose tokens are shuffled together in training.
TRAINING_BYTES = 2 << 20
EPOCHS, BATCH, NOISE = 3, 1_000, 200
RATE = 0.1
SMOOTHING = 0.1
#: Logits are halved so often before their exponentials are taken.
HALVINGS = 7
#: The token that ends every text; no word has this hash in practice.
END = 0x5EED


@dataclass
class Vocabulary:
    """What every task needs to know about words: counts of frequent ones, sizes of groups."""

    hashes: np.ndarray  # sorted
    counts: np.ndarray
    classes: np.ndarray
    group_sizes: np.ndarray  # smoothed number of tokens in each class
    tokens: int
    words: int


def _exponentials(halved: np.ndarray) -> np.ndarray:
    """exp of the logits: a short series for the halved ones, squared as often as they were halved.

    Plain products are vectorised on every processor, which exp is not.  The
    relative error stays below 0.0002 for logits up to 10 (without bias).
    """
    out = halved * np.float32(1 / 6)
    out += np.float32(0.5)
    for _ in range(2):
        out *= halved
        out += np.float32(1)
    for _ in range(HALVINGS):
        np.multiply(out, out, out=out)
    return out


@dataclass
class Network:
    """Vectors for context tokens by distance, and for next tokens with their biases."""

    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_probability(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token's class; texts start at ``first``.

        The exponential of a sum is a product, so it is taken once for each
        class at each distance, not for each token.
        """
        before = contexts(classes, first).T.astype(np.int64)
        logits = self.context @ self.output.T
        real = sum(logits[d][before[d], classes] for d in range(CONTEXT)) + self.bias[classes]
        factors = np.exp(logits)
        factors[0] *= np.exp(self.bias)
        total = np.empty(len(classes), np.float32)
        product, factor = np.empty((2, 64, len(self.bias)), np.float32)
        for i in range(0, len(classes), 64):
            past = before[:, i:i + 64]
            product, factor = product[:past.shape[1]], factor[:past.shape[1]]
            factors[0].take(past[0], axis=0, out=product, mode="clip")
            for d in range(1, CONTEXT):
                factors[d].take(past[d], axis=0, out=factor, mode="clip")
                if d < CONTEXT - 1:
                    product *= factor
            np.einsum("ij,ij->i", product, factor, out=total[i:i + 64])
        return real - np.log(total)


def contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes of the CONTEXT tokens before each token; before a text stands the end of another."""
    place = np.arange(len(classes)) - np.repeat(first[:-1], np.diff(first))
    out = np.zeros((len(classes), CONTEXT), np.int32)  # class 0 is the end token
    for d in range(CONTEXT):
        out[d + 1:, d] = classes[:-d - 1]
        out[place <= d, d] = 0
    return out


def _groups(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A group for each word, from its last three bytes without a final comma or stop."""
    lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    mark = ((data[end - 1] == 44) | (data[end - 1] == 46)) & (end - start > 1)
    last = end - 1 - mark
    key = mark.astype(np.uint64) + np.uint64(2) * lower[last]
    for back in (1, 2):
        key += np.where(last - back >= start, lower[np.maximum(last - back, 0)], 0).astype(np.uint64) << np.uint64(1 + 8 * back)
    return HEAD + (mixed(key) % np.uint64(GROUPS)).astype(np.int64)


def _tokens(column: pa.Array, size: int = SLICE_BYTES):
    """Per slice: first row, token borders of its texts, hashes and groups, with an end token after each text."""
    for row, _, data, offsets in slices(column, size):
        words = split_words(data, offsets, NON_BLANK)
        at = words.first[1:]
        hashes = np.insert(words.hash, at, np.uint64(END))
        groups = np.insert(_groups(data, words.start, words.end), at, 0)
        yield row, words.first + np.arange(len(offsets)), hashes, groups


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (its hash), ``group`` and ``n`` for all tokens of all texts."""
    def count(batches):
        for b in batches:
            parts = [(h, g) for _, _, h, g in _tokens(b.column("text"))]
            if parts:
                hashes, at, n = np.unique(np.concatenate([h for h, _ in parts]), return_index=True, return_counts=True)
                groups = np.concatenate([g for _, g in parts])[at]
                yield pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(groups.astype(np.int32)), pa.array(n)],
                                      names=["word", "group", "n"])

    return (docs.select("text").mapInArrow(count, "word bigint, group int, n bigint")
            .groupBy("word").agg(F.min("group").alias("group"), F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Sizes of all groups and the frequent words, from the counts of all words."""
    per_group = counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()
    tokens, words = int(per_group["n"].sum()), int(per_group["words"].sum())
    frequent = counts.where((F.col("n") >= max(1.0, tokens * FREQUENT_SHARE)) | (F.col("word") == END)).toArrow().to_pandas()
    frequent["word"] = frequent["word"].to_numpy(np.int64).view(np.uint64)
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True])
    classes = frequent["group"].to_numpy(np.int64).copy()
    own = np.flatnonzero(classes > 0)[:HEAD - 1]
    size = np.zeros(HEAD + GROUPS)
    distinct = np.zeros(HEAD + GROUPS)
    size[per_group["group"]], distinct[per_group["group"]] = per_group["n"], per_group["words"]
    np.subtract.at(size, classes[own], frequent["n"].to_numpy()[own])
    np.subtract.at(distinct, classes[own], 1)
    classes[own] = np.arange(1, len(own) + 1)
    order = np.argsort(frequent["word"].to_numpy())
    return Vocabulary(frequent["word"].to_numpy()[order], frequent["n"].to_numpy(np.int64)[order], classes[order],
                      size + SMOOTHING * (distinct + 1), tokens, words)


def _classes(hashes: np.ndarray, groups: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class, and its place among the frequent words (-1: not there)."""
    if not len(v.hashes):
        return groups, np.full(len(groups), -1)
    at = np.minimum(np.searchsorted(v.hashes, hashes), len(v.hashes) - 1)
    at = np.where(v.hashes[at] == hashes, at, -1)
    return np.where(at >= 0, v.classes[at], groups), at


def _class_shares(v: Vocabulary) -> np.ndarray:
    """Each class's share of all tokens."""
    size = v.group_sizes.copy()
    own = (v.classes > 0) & (v.classes < HEAD)
    size[v.classes[own]] += v.counts[own]
    return size / size.sum()


def train(state: np.ndarray, shares: np.ndarray, classes: np.ndarray, first: np.ndarray, rng: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation: tell real next tokens from ones drawn by frequency.

    ``state`` is changed in place.  It holds the parameters and the squares of
    their gradients, each as CONTEXT + 1 matrices with a row for each class;
    the last one is for next tokens, with the bias as its last column.  All
    tokens of a step share their noise, so a step is a few small matrix products.
    Steps adapt to the gradients seen so far.
    """
    parameters, seen = state
    output, n = parameters[CONTEXT], len(shares)
    noise_log, upto = np.log(NOISE * shares).astype(np.float32), np.cumsum(shares)
    order = rng.permutation(len(classes))
    past, classes = contexts(classes, first)[order].T.astype(np.int64), classes[order].astype(np.int64)
    gradient, spare = np.zeros_like(parameters), np.empty_like(parameters)
    # Rows are added up as complex numbers, two values at once.
    pairs = gradient.reshape(-1).view(np.complex64)
    places = np.arange(len(pairs)).reshape(CONTEXT + 1, n, -1)
    drawn_noise = np.minimum(np.searchsorted(upto, rng.random((-(-len(order) // BATCH), NOISE)), "right"), n - 1)
    for i in range(0, len(order), BATCH):
        real, before = classes[i:i + BATCH], past[:, i:i + BATCH]
        # Noise that is drawn several times is computed once.
        times = np.bincount(drawn_noise[i // BATCH])
        noise = np.flatnonzero(times)
        r = parameters[0].take(before[0], axis=0)
        for d in range(1, CONTEXT):
            r += parameters[d].take(before[d], axis=0)
        r[:, -1] = 1  # meets the bias
        back, drawn = output.take(real, axis=0), output[noise]
        real_wrong = 1 / (1 + np.exp(noise_log[real] - np.einsum("ij,ij->i", r, back))) - 1
        odds = -drawn
        odds[:, -1] += noise_log[noise]
        noise_wrong = _exponentials(r @ (odds / np.float32(2**HALVINGS)).T)
        noise_wrong += 1
        np.divide(times[noise].astype(np.float32), noise_wrong, out=noise_wrong)
        back *= real_wrong[:, None]
        back += noise_wrong @ drawn
        back /= np.float32(len(real))
        back[:, -1] = 0
        gradient[CONTEXT, noise] = noise_wrong.T @ r / np.float32(len(real))
        r *= (real_wrong / np.float32(len(real)))[:, None]
        np.add.at(pairs, places[CONTEXT].take(real, axis=0).ravel(), r.view(np.complex64).ravel())
        for d in range(CONTEXT):
            np.add.at(pairs, places[d].take(before[d], axis=0).ravel(), back.view(np.complex64).ravel())
        seen += np.multiply(gradient, gradient, out=spare)
        gradient /= np.sqrt(seen, out=spare)
        gradient *= np.float32(RATE)
        parameters -= gradient
        gradient[:] = 0


def class_numbers(docs: DataFrame, v: Broadcast) -> DataFrame:
    """``classes``: the class of every token of each text, two bytes each; texts of a ``part`` are trained on together."""
    def number(batches):
        part = 0
        for b in batches:
            for _, first, hashes, groups in _tokens(b.column("text"), TRAINING_BYTES):
                part += 1
                classes = _classes(hashes, groups, v.value)[0].astype(np.int16)
                yield pa.record_batch([pa.array(np.full(len(first) - 1, part)), pa.Array.from_buffers(
                    pa.binary(), len(first) - 1, [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(classes)])],
                    names=["part", "classes"])

    return docs.select("text").mapInArrow(number, "part bigint, classes binary")


def fit_network(docs: DataFrame, v: Vocabulary) -> Network:
    """Train on all texts: each task on its own ones, with the results averaged after every epoch."""
    n, shares = HEAD + GROUPS, _class_shares(v)
    width = WIDTH + 1 + (WIDTH + 1) % 2  # an even number, the bias last
    state = np.full((2, CONTEXT + 1, n, width), 1e-3, np.float32)
    state[0] = 0
    state[0, :, :, :WIDTH] = np.random.default_rng(5).normal(0, 0.1, (CONTEXT + 1, n, WIDTH + 1))[:, :, :WIDTH]
    state[0, CONTEXT, :, -1] = np.log(shares)
    context = docs.sparkSession.sparkContext
    texts = docs.select("text").coalesce(max(1, -(-v.tokens // TRAINING_TOKENS)))
    numbers = class_numbers(texts, context.broadcast(v)).persist(StorageLevel.DISK_ONLY)

    def average(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")  # the same sum in every run
        values = rows.column("state").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        mean = np.average(values, axis=0, weights=rows.column("tokens").to_numpy())
        return pa.table({"class": rows.column("class")[:1], "state": pa.array([mean.astype(np.float32)])})

    for epoch in range(EPOCHS):
        start = context.broadcast(state)

        def learn(batches):
            state, tokens, task = start.value.copy(), 0, TaskContext.get().partitionId()
            rng = np.random.default_rng([epoch, task])
            for b in batches:
                borders = np.flatnonzero(np.diff(b.column("part").to_numpy(), prepend=0, append=0))
                for begin, end in zip(borders, borders[1:]):
                    data, offsets = text_bytes(b.column("classes").slice(begin, end - begin))
                    train(state, shares, data.view(np.int16), offsets // 2, rng)
                    tokens += len(data) // 2
            if tokens:
                rows = np.moveaxis(state, 2, 0).reshape(n, -1)
                yield pa.record_batch([pa.array(np.arange(n)), pa.array(np.full(n, task)), pa.array(np.full(n, tokens)),
                                       pa.array(list(rows), pa.list_(pa.float32()))], names=["class", "task", "tokens", "state"])

        means = (numbers.mapInArrow(learn, "class bigint, task bigint, tokens bigint, state array<float>")
                 .groupBy("class").applyInArrow(average, "class bigint, state array<float>").toArrow().sort_by("class"))
        if len(means):
            rows = means.column("state").combine_chunks().flatten().to_numpy()
            state = np.ascontiguousarray(np.moveaxis(rows.reshape(n, 2, CONTEXT + 1, width), 0, 2))
    numbers.unpersist()
    return Network(state[0, :CONTEXT, :, :WIDTH].copy(), state[0, CONTEXT, :, :WIDTH].copy(), state[0, CONTEXT, :, -1].copy())


def score_texts(docs: DataFrame, counts: DataFrame, v: Vocabulary, net: Network) -> DataFrame:
    """``docs`` without ``text``, with the base-10 log-probability of each text.

    Adds ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score`` (by smoothed word frequency alone) and ``score``
    (by the model).  A null or empty text is scored as its end token.
    """
    shared = docs.sparkSession.sparkContext.broadcast((v, net))
    docs = docs.withColumn("__row", F.monotonically_increasing_id())

    def score(batches):
        v, net = shared.value
        weights = np.append(np.log10(v.counts + SMOOTHING), 0.0)
        for b in batches:
            kept = [n for n in b.schema.names if n != "text"]
            for row, first, hashes, groups in _tokens(b.column("text")):
                classes, at = _classes(hashes, groups, v)
                model = net.log_probability(classes, first) / np.log(10)
                grouped = classes >= HEAD
                word = weights[at]
                base = np.add.reduceat(word, first[:-1])
                model += np.where(grouped, word - np.log10(v.group_sizes[classes]), 0.0)
                rare = np.flatnonzero(at < 0)
                yield pa.record_batch(
                    [*[b.column(n).slice(row, len(first) - 1) for n in kept], pa.array(np.diff(first)),
                     pa.array(np.add.reduceat((at >= 0).astype(np.int64), first[:-1])), pa.array(base),
                     pa.array(np.add.reduceat(model, first[:-1])),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)),
                                              pa.array(hashes[rare].view(np.int64)))],
                    names=[*kept, "n_tokens", "n_known", "base_score", "score", "__rare"])

    kept = docs.drop("text", "n_tokens", "n_known", "base_score", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    partial = stored(docs.select(*kept.columns, "text").mapInArrow(score, f"{fields}, n_tokens bigint, n_known bigint, "
                     "base_score double, score double, __rare array<bigint>"), "token-scores")
    # Rare words are looked up in the distributed counts; each text gets one sum back.
    rare = (partial.select(F.col("__row").alias("__of"), F.explode("__rare").alias("word"))
            .groupBy("__of", "word").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word", "left").groupBy("__of")
            .agg(F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("__known"),
                 F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("__word")))
    size = float(np.log10(v.tokens + SMOOTHING * (v.words + 1)))

    def with_rare(name: str, more: str) -> Column:
        return F.col(name) + F.coalesce(F.col(more), F.lit(0))

    return partial.join(rare, F.col("__row") == F.col("__of"), "left").select(
        *[c for c in kept.columns if c != "__row"], "n_tokens", with_rare("n_known", "__known").alias("n_known"),
        (with_rare("base_score", "__word") - F.col("n_tokens") * size).alias("base_score"),
        with_rare("score", "__word").alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log-probability of every document under a model learned from nine tenths of them.

    Documents with ``crc32(doc_id) % 10 = 0`` are held out; ``base_score`` is
    what word frequencies alone give, for comparison.
    """
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False)))
    learned = docs.where(~F.col("held_out"))
    counts = stored(count_words(learned), "word-counts")
    v = vocabulary(counts)
    return score_texts(docs, counts, v, fit_network(learned, v)).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(v.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
