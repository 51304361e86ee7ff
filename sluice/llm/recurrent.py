"""Log-likelihood of whole texts under a gated recurrent language model.

The model reads words and keeps its state from one window to the next, so a text of any
length is scored as one sequence. Its output is factored: a softmax over classes,
then one over the words of the class. Frequent words have classes of their own; the rest
fall into groups by their endings, inside which a word's share follows from its
count in the whole corpus. Training runs where the texts are: every task continues from
the same weights on its own texts by truncated backpropagation, and the results are averaged.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import byte_texts, least_count, map_batches, record_batch, ship_library, store
from sluice.llm.language import held_out
from sluice.sources.tables import load_table

END = b"\n"  # follows the last word of every text; no word holds white space
CLASSES, CLASS_SIZE, GROUPS = 32, 32, 16
FREQUENT = CLASSES * CLASS_SIZE
EMBEDDING, HIDDEN, WINDOW = 16, 32, 32
_PARTS = {
    "embedding": (FREQUENT + GROUPS, EMBEDDING), "inner": (EMBEDDING, 3 * HIDDEN), "bias": (3 * HIDDEN,),
    "state": (HIDDEN, 3 * HIDDEN), "group": (HIDDEN, CLASSES + GROUPS), "group_bias": (CLASSES + GROUPS,),
    "word": (CLASSES, HIDDEN, CLASS_SIZE), "word_bias": (CLASSES, CLASS_SIZE),
}


def words(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def ending_group(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % GROUPS


@dataclass
class Vocabulary:
    """``known`` gives a frequent or fairly frequent word's place in ``symbols`` and ``counts``; symbols below ``FREQUENT``
    are single words, later ones groups. ``group_size`` is a group's total count with its smoothing."""

    known: dict[bytes, int]
    symbols: np.ndarray
    counts: np.ndarray
    group_size: np.ndarray
    tokens: int
    distinct: int

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, Counter[bytes]]:
        """Symbols of a text, counts of its known words, and its other words with their frequency."""
        split = words(text)
        places = np.fromiter(map(self.known.get, split, repeat(-1)), np.int64, len(split))
        symbols, rare = self.symbols[places], places < 0
        others = [split[i] for i in np.flatnonzero(rare)]
        symbols[rare] = [FREQUENT + ending_group(word) for word in others]
        return symbols, self.counts[places[~rare]], Counter(others)


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts, summed within each batch before they are moved."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: Counter[bytes] = Counter()
        for text in byte_texts(batch["text"]):
            counts.update(words(text))
        return record_batch(word=pa.array(counts.keys(), pa.binary()), n=pa.array(counts.values(), pa.int64()))

    return map_batches(texts.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, known_words: int = 200_000) -> tuple[Vocabulary, int]:
    """The vocabulary, with at most ``known_words`` words, and the least count of those."""
    least = least_count(counts, "n", known_words)
    group = F.pmod(F.crc32(F.substring("word", -3, 3)), F.lit(GROUPS))
    sums = counts.groupBy(group.alias("group")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    size, distinct = np.zeros(GROUPS), np.zeros(GROUPS)
    for row in sums:
        size[row["group"]], distinct[row["group"]] = row["n"], row["words"]
    tokens, kinds = int(size.sum()), int(distinct.sum())
    found = {bytes(row["word"]): row["n"] for row in counts.where(F.col("n") >= least).toLocalIterator()}
    ranked = [END, *sorted(found.keys() - {END}, key=lambda word: (-found[word], word))]
    symbols = [i if i < FREQUENT else FREQUENT + ending_group(word) for i, word in enumerate(ranked)]
    for word in ranked[:FREQUENT]:
        size[ending_group(word)] -= found.get(word, 0)
        distinct[ending_group(word)] -= word in found
    return Vocabulary({word: i for i, word in enumerate(ranked)}, np.array(symbols),
                      np.array([found.get(word, 0) for word in ranked]), size + 0.1 * (distinct + 1), tokens, kinds), least


def start_model(vocabulary: Vocabulary, seed: int = 11) -> dict[str, np.ndarray]:
    """Small random weights, and biases that give every word its share of the corpus."""
    rng = np.random.default_rng(seed)
    model = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in _PARTS.items()}
    share = np.full(FREQUENT, 1e-3)
    own = vocabulary.counts[:FREQUENT]
    share[:len(own)] += own
    share = share.reshape(CLASSES, CLASS_SIZE)
    groups = np.concatenate([share.sum(axis=1), vocabulary.group_size])
    model["bias"][:] = 0
    model["group_bias"][:] = np.log(groups / groups.sum())
    model["word_bias"][:] = np.log(share / share.sum(axis=1, keepdims=True))
    return model


def _by_gate(weights: np.ndarray) -> np.ndarray:
    """Weights of the update gate, the reset gate and the new state, one after the other.

    Those of the gates are halved, as ``_run`` takes the logistic function from tanh(x / 2).
    """
    parts = np.stack(np.split(weights, 3, axis=-1))
    parts[:2] *= 0.5
    return parts


def _run(model: dict[str, np.ndarray], inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """States before the first and after each step of a window (steps x texts); also each step's gates with the recalled
    part of the new state, and the new states."""
    given = model["embedding"].take(inputs.ravel(), axis=0) @ _by_gate(model["inner"])
    given += _by_gate(model["bias"])[:, None]
    given, weights = given.reshape(3, *inputs.shape, HIDDEN), _by_gate(model["state"])
    states = np.empty((len(inputs) + 1, *state.shape), state.dtype)
    gates, news = np.empty((len(inputs), 3, *state.shape), state.dtype), np.empty((len(inputs), *state.shape), state.dtype)
    states[0] = state
    for step, (own, new) in enumerate(zip(gates, news)):
        np.matmul(states[step], weights, out=own)
        both, after = own[:2], states[step + 1]
        both += given[:2, step]
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        np.multiply(own[1], own[2], out=new)
        new += given[2, step]
        np.tanh(new, out=new)
        np.subtract(states[step], new, out=after)
        after *= own[0]
        after += new
    return states, gates, news


def _softmax(x: np.ndarray, axis: int) -> np.ndarray:
    """Softmax along ``axis``, in place."""
    x -= x.max(axis=axis, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=axis, keepdims=True)
    return x


def _output(model: dict[str, np.ndarray], states: np.ndarray, symbols: np.ndarray,
            grads: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each symbol after its state; with ``grads``, also the error passed to the states."""
    groups = np.where(symbols < FREQUENT, symbols // CLASS_SIZE, symbols - FREQUENT + CLASSES)
    at = np.arange(len(symbols))
    chance = _softmax(model["group"].T @ states.T + model["group_bias"][:, None], axis=0)
    out, back = np.log(chance[groups, at] + 1e-30), None
    if grads is not None:
        chance[groups, at] -= 1
        grads["group"] += (chance @ states).T
        grads["group_bias"] += chance.sum(axis=1)
        back = chance.T @ model["group"].T
    # Single words, ordered by class; only the products with a class's weights are taken class by class.
    single = np.flatnonzero(symbols < FREQUENT)
    single = single[np.argsort(groups[single].astype(np.int8), kind="stable")]
    own, word, before = groups[single], symbols[single] % CLASS_SIZE, states[single]
    ends = np.searchsorted(own, np.arange(CLASSES + 1)).tolist()
    ranges = [(i, slice(first, last)) for i, (first, last) in enumerate(zip(ends, ends[1:])) if first < last]
    chance, at = model["word_bias"][own], at[:len(single)]
    for i, rows in ranges:
        chance[rows] += before[rows] @ model["word"][i]
    chance = _softmax(chance, axis=1)
    out[single] += np.log(chance[at, word] + 1e-30)
    if grads is not None:
        chance[at, word] -= 1
        places = symbols[single, None] // CLASS_SIZE * CLASS_SIZE + np.arange(CLASS_SIZE)
        grads["word_bias"] += np.bincount(places.ravel(), chance.ravel(), FREQUENT).reshape(CLASSES, CLASS_SIZE)
        error, turned = np.empty_like(before), model["word"].swapaxes(1, 2)
        for i, rows in ranges:
            np.matmul(before[rows].T, chance[rows], out=grads["word"][i])
            np.matmul(chance[rows], turned[i], out=error[rows])
        back[single] += error
    return out, back


def _gradients(model: dict[str, np.ndarray], inputs: np.ndarray, targets: np.ndarray,
               state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
    """Gradients of a window's mean loss, cut off at its start; also the last state and the loss."""
    grads = {name: np.zeros_like(part) for name, part in model.items()}
    states, gates, new = _run(model, inputs, state)
    chance, back = _output(model, states[1:].reshape(-1, HIDDEN), targets.ravel(), grads)
    back /= targets.size
    errors, (update, reset, held) = back.reshape(new.shape), gates.swapaxes(0, 1)
    # What share of a state's error reaches its gates and the recalled part of its new state, for all steps at once.
    keep = 1 - update
    to_new = keep * (1 - new * new)
    recalled = np.empty((*inputs.shape, 3, HIDDEN), state.dtype)
    np.multiply((states[:-1] - new) * update, keep, out=recalled[:, :, 0])
    np.multiply(to_new, reset, out=recalled[:, :, 2])
    np.multiply(recalled[:, :, 2], held * (1 - reset), out=recalled[:, :, 1])
    weights, earlier = model["state"].T.copy(), np.zeros_like(state)
    for error, own, kept in zip(errors[::-1], recalled[::-1], update[::-1]):
        error += earlier
        own *= error[:, None]
        np.multiply(error, kept, out=earlier)
        earlier += own.reshape(-1, 3 * HIDDEN) @ weights
    given = recalled.reshape(-1, 3 * HIDDEN)
    grads["state"] += states[:-1].reshape(-1, HIDDEN).T @ given
    np.multiply(errors, to_new, out=recalled[:, :, 2])
    symbols = inputs.ravel()
    grads["bias"] += given.sum(axis=0)
    grads["inner"] += model["embedding"].take(symbols, axis=0).T @ given
    places = symbols[:, None] * EMBEDDING + np.arange(EMBEDDING)
    by_symbol = np.bincount(places.ravel(), (given @ model["inner"].T).ravel(), model["embedding"].size)
    grads["embedding"] += by_symbol.reshape(-1, EMBEDDING)
    for name in ("group", "group_bias", "word", "word_bias"):
        grads[name] /= targets.size
    return grads, states[-1], -float(chance.mean())


def learn(model: dict[str, np.ndarray], streams: Iterator[np.ndarray], rate: float = 0.005, texts: int = 32,
          windows: int = 4) -> int:
    """Improve ``model`` in place on streams of symbols and return the number of steps.

    Streams are cut into stretches of a few windows; the state goes on from window to window, the error does not.
    What is left at the end is a shorter stretch.
    """
    length, steps, stretches = WINDOW * windows, 0, []
    mean, square = [{name: np.zeros_like(part) for name, part in model.items()} for _ in range(2)]

    def train(batch: list[np.ndarray]) -> int:
        n = steps
        data, state = np.stack(batch, axis=1), np.zeros((len(batch), HIDDEN), np.float32)
        for at in range(0, len(data) - 1, WINDOW):
            targets = data[at + 1:at + WINDOW + 1]
            grads, state, _ = _gradients(model, data[at:at + len(targets)], targets, state)
            n += 1
            for name, grad in grads.items():  # Adam, in place
                mean[name] *= 0.9
                mean[name] += 0.1 * grad
                square[name] *= 0.999
                grad *= grad
                grad *= 0.001
                square[name] += grad
                np.multiply(square[name], 1 / (1 - 0.999 ** n), out=grad)
                np.sqrt(grad, out=grad)
                grad += 1e-6
                np.divide(mean[name], grad, out=grad)
                grad *= rate / (1 - 0.9 ** n)
                model[name] -= grad
        return n

    pending = np.zeros(1, np.int64)  # texts follow each other, each closed by END, which is symbol 0
    for stream in streams:
        pending = np.concatenate([pending, stream])
        while len(pending) > length:
            stretches.append(pending[:length + 1])
            pending = pending[length:]
            if len(stretches) == texts:
                steps = train(stretches)
                stretches = []
    for rest in (stretches, [pending] if len(pending) > 1 else []):
        if rest:
            steps = train(rest)
    return steps


def log_likelihood(model: dict[str, np.ndarray], streams: list[np.ndarray], together: int = 512) -> np.ndarray:
    """Natural log-probability of each whole stream; streams of similar length run side by side."""
    order = sorted(range(len(streams)), key=lambda i: -len(streams[i]))
    out = np.zeros(len(streams))
    for first in range(0, len(order), together):
        own = order[first:first + together]
        lengths = np.array([len(streams[i]) for i in own])
        flat = np.concatenate([np.concatenate([[0], streams[i]]) for i in own])
        starts = np.cumsum(lengths + 1) - lengths - 1
        state, sums = np.zeros((len(own), HIDDEN), np.float32), np.zeros(len(own))
        for at in range(0, lengths[0], WINDOW):
            active = int(np.searchsorted(-lengths, -at, side="left"))
            steps = at + np.arange(min(WINDOW, lengths[0] - at))[:, None]
            places = starts[:active] + np.minimum(steps, lengths[:active] - 1)
            states, _, _ = _run(model, flat[places], state[:active])
            state = states[-1]
            real = steps < lengths[:active]
            chance, _ = _output(model, states[1:][real], flat[places + 1][real])
            sums[:active] += np.bincount(np.nonzero(real)[1], chance, active)
        out[own] = sums
    return out


def train_model(texts: DataFrame, vocabulary: Vocabulary, key: str, rounds: int = 2) -> dict[str, np.ndarray]:
    """Train on all texts, dealt by a hash of ``key`` to ``rounds`` equal parts.

    In each round every task starts from the shared weights; their average, by steps taken, is shared next.
    """
    spark, model = texts.sparkSession, start_model(vocabulary)
    words_shared, place = spark.sparkContext.broadcast(vocabulary), F.pmod(F.xxhash64(key, F.lit("train")), F.lit(rounds))
    ship_library(spark)
    for part in range(rounds):
        weights = spark.sparkContext.broadcast(model)

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = {name: value.copy() for name, value in weights.value.items()}
            steps = learn(own, (words_shared.value.read(text)[0] for batch in batches for text in byte_texts(batch["text"])))
            if steps:
                values = np.concatenate([value.ravel() for value in own.values()]).astype(np.float64)
                yield record_batch(place=pa.array(np.arange(len(values))), value=pa.array(values * steps),
                                   steps=pa.array(np.full(len(values), steps)))

        fitted = texts.where(place == part).select("text").mapInArrow(fit, "place long, value double, steps long")
        average = fitted.groupBy("place").agg((F.sum("value") / F.sum("steps")).alias("value")).toPandas()
        if len(average):
            flat = average.sort_values("place")["value"].to_numpy(np.float32)
            cuts = np.cumsum([value.size for value in model.values()])[:-1]
            model = {name: values.reshape(_PARTS[name]) for name, values in zip(model, np.split(flat, cuts))}
    return model


def score_texts(documents: DataFrame, learn_from: Column, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Score every whole text with a model learned from the rows for which ``learn_from`` holds.

    Columns: ``key``, ``learned``, ``n_tokens`` (words and the end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (the recurrent model), both as log10 probabilities of
    the text. A null text is empty; repeated rows are scored each.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), learn_from.alias("learned"))
    counts = store(count_words(rows.where("learned")), "word-counts")
    vocabulary, least = build_vocabulary(counts)
    model = train_model(rows.where("learned"), vocabulary, "key")
    shared = spark.sparkContext.broadcast((vocabulary, model))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, model = shared.value
        read = [vocabulary.read(own) for own in byte_texts(batch["text"])]
        inner = log_likelihood(model, [symbols for symbols, _, _ in read]) / np.log(10)
        group, frequent = np.log10(vocabulary.group_size), vocabulary.counts[:FREQUENT]
        n, known, all_counts, tail = [], [], [], []
        for symbols, seen, _ in read:
            logs = np.log10(seen + 0.1)
            single = symbols[symbols < FREQUENT]
            n.append(len(symbols))
            known.append(int((seen > 0).sum()))
            all_counts.append(logs.sum())
            # Words of a group have their share of its size; frequent ones are scored by the model alone.
            tail.append(logs.sum() - np.log10(frequent[single] + 0.1).sum() - group[symbols[symbols >= FREQUENT] - FREQUENT].sum())
        rare = [[{"word": word, "n": times} for word, times in others.items()] for _, _, others in read]
        kind = pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))
        return record_batch(key=batch["key"], learned=batch["learned"], row=batch["row"], n_tokens=pa.array(n, pa.int64()),
                            n_known=pa.array(known, pa.int64()), base=pa.array(all_counts, pa.float64()),
                            score=pa.array(inner + np.array(tail)), rare=pa.array(rare, kind))

    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    scored = store(map_batches(numbered, score, f"key {dict(rows.dtypes)['key']}, learned boolean, row long, n_tokens long, "
                               "n_known long, base double, score double, rare array<struct<word: binary, n: long>>"), "scored")
    # The counts of rarer words are too many to send everywhere; they are joined.
    rare = (scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.word", F.col("rare.n").alias("times"))
            .join(counts.where(F.col("n") < least), "word", "left").groupBy("row")
            .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more"),
                 F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known")))
    scale = float(np.log10(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "learned", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * scale).alias("base_score"), (F.col("score") + more).alias("score"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from nine tenths of them; ``held_out`` marks the others."""
    scored = score_texts(load_table(spark, data_dir, "documents"), ~held_out("doc_id", 10, 0))
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
