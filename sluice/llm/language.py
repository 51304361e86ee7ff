"""Language identification with a convolutional network over bytes.

Filters two, three and four bytes wide slide over fixed-length windows of a text;
the highest response of each filter in a window feeds a softmax over languages.
A filter on one-hot bytes is a sum of table rows, so a response costs a few
lookups and additions. The network is trained in numpy on a bounded sample of
labelled texts; every window of every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import byte_texts, map_batches, portions, record_batch, ship_library
from sluice.sources.tables import load_table

WIDTHS = (2, 3, 4)
WINDOW = 256
FILTERS = 16
UNDETERMINED = "und"
JUDGED = 60  # letter triples that a text needs before it can count as being in another language
# Bytes are read in lower case, and digits and control characters as spaces.
_FOLD = bytes(32 if b < 33 or 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else b for b in range(256))


@dataclass
class ByteNetwork:
    """``tables[w][k]`` holds, for each byte at place ``k`` of a filter of width ``w``, its weights.

    The network can only choose among its languages. ``familiar`` marks the letter triples that they use, as bits, and
    ``least_familiar`` is the share of such triples below which a text must be in another language.
    """

    languages: list[str]
    tables: dict[int, np.ndarray]
    dense: np.ndarray
    bias: np.ndarray
    familiar: np.ndarray | None = None
    least_familiar: float = 0.0

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Weights of two neighbouring bytes summed, which halves the lookups when scoring."""
        def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return (a[:, None, :] + b[None, :, :]).reshape(65536, -1)

        t = self.tables
        return {2: [pair(t[2][0], t[2][1])], 3: [pair(t[3][0], t[3][1]), t[3][2]],
                4: [pair(t[4][0], t[4][1]), pair(t[4][2], t[4][3])]}


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _windows(text: bytes) -> bytes:
    """The folded text, padded to whole windows with at least a filter's width of spaces."""
    size = -(-(len(text) + max(WIDTHS)) // WINDOW) * WINDOW
    return text.translate(_FOLD).ljust(size)


def train(samples: list[tuple[bytes, str]], epochs: int = 8, batch: int = 64, rate: float = 0.01,
          seed: int = 7, min_steps: int = 300) -> ByteNetwork:
    """Fit the network on labelled windows with Adam; languages weigh alike, however frequent.

    Few samples are gone through more often, until ``min_steps`` steps have been made.
    """
    epochs = max(epochs, -(-min_steps * batch // max(len(samples), batch)))
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    labels = np.array([languages.index(language) for _, language in samples])
    data = np.frombuffer(b"".join(text[:WINDOW].translate(_FOLD).ljust(WINDOW + 3) for text, _ in samples), np.uint8)
    data = data.reshape(len(samples), -1)
    weights = len(samples) / (len(languages) * np.bincount(labels, minlength=len(languages)))
    parts = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    parts += [rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
              np.zeros(len(languages), np.float32)]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step, columns = 0, np.arange(FILTERS)
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for chosen in np.split(order, range(batch, len(order), batch)):
            x, y = data[chosen], labels[chosen]
            peaks, features = [], []
            for table, width in zip(parts, WIDTHS):
                response = sum(table[k][x[:, k:k + WINDOW]] for k in range(width))
                peaks.append(response.argmax(axis=1))
                features.append(response.max(axis=1))
            feature = np.concatenate(features, axis=1)
            error = _softmax(feature @ parts[3] + parts[4])
            error[np.arange(len(y)), y] -= 1
            error *= (weights[y] / len(y))[:, None]
            back = error @ parts[3].T
            grads = [np.zeros_like(p) for p in parts[:3]] + [feature.T @ error, error.sum(axis=0)]
            for i, width in enumerate(WIDTHS):
                own = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(width):  # only the strongest place of a filter passes its error on
                    np.add.at(grads[i][k], (np.take_along_axis(x, peaks[i] + k, axis=1), columns), own)
            step += 1
            for p, g, m, s in zip(parts, grads, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(languages, dict(zip(WIDTHS, parts)), parts[3], parts[4])


def _window_scores(network: ByteNetwork, tables: dict[int, list[np.ndarray]], data: np.ndarray) -> np.ndarray:
    """Softmax of each window of a stream of whole windows."""
    out, size = [], 256 * WINDOW
    stream = np.concatenate([data, np.full(4, 32, np.uint8)])
    for at in range(0, len(data), size):
        own = stream[at:at + size + 4].astype(np.intp)
        pairs, n = own[:-1] * 256 + own[1:], min(size, len(data) - at)
        two = tables[2][0].take(pairs[:n], axis=0)
        three = tables[3][0].take(pairs[:n], axis=0)
        three += tables[3][1].take(own[2:2 + n], axis=0)
        four = tables[4][0].take(pairs[:n], axis=0)
        four += tables[4][1].take(pairs[2:2 + n], axis=0)
        feature = np.concatenate([r.reshape(-1, WINDOW, FILTERS).max(axis=1) for r in (two, three, four)], axis=1)
        out.append(_softmax(feature @ network.dense + network.bias))
    return np.concatenate(out)


def _has_letter(text: bytes) -> bool:
    return text.upper() != text.lower() or (not text.isascii() and any(map(str.isalpha, text.decode())))


def predict(network: ByteNetwork, documents: list[bytes],
            tables: dict[int, list[np.ndarray]] | None = None) -> tuple[list[str], np.ndarray]:
    """Language and score of each text: its windows' softmax outputs, averaged by their number of letters.

    A text without letters, or with no language learned, gets ``und`` and score 0.
    """
    names, scores = [UNDETERMINED] * len(documents), np.zeros(len(documents))
    known = [i for i, text in enumerate(documents) if network.languages and _has_letter(text)]
    if not known:
        return names, scores
    padded = [_windows(documents[i]) for i in known]
    data = np.frombuffer(b"".join(padded), np.uint8)
    outputs = _window_scores(network, tables or network.pair_tables(), data)
    letters = (data > 64).reshape(-1, WINDOW).sum(axis=1) + 1e-3
    starts = np.cumsum([0] + [len(text) // WINDOW for text in padded[:-1]])
    mixed = np.add.reduceat(outputs * letters[:, None], starts) / np.add.reduceat(letters, starts)[:, None]
    scores[known] = mixed.max(axis=1).clip(0, 1)
    for i, best in zip(known, mixed.argmax(axis=1)):
        names[i] = network.languages[best]
    return names, scores


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                    texts_per_language: int = 1500, windows_per_text: int = 3) -> ByteNetwork:
    """Train on at most about ``texts_per_language`` texts of each language, chosen by a hash of ``key``,
    with ``windows_per_text`` windows spread over each. Rows without text or language are left out."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language"))
    rows = rows.where(F.col("text").isNotNull() & F.col("language").isNotNull())
    counts = {r.language: r["count"] for r in rows.groupBy("language").count().collect()}
    if not counts:
        return ByteNetwork([], {}, np.zeros((0, 0)), np.zeros(0))
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col("language") == name, F.lit(texts_per_language / count)).otherwise(share)
    place = F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        windows, names = [], []
        for text_, name in zip(byte_texts(batch["text"]), batch["language"].to_pylist()):
            step = max(WINDOW, len(text_) // windows_per_text)
            for at in range(0, max(1, len(text_) - WINDOW // 4), step):
                windows.append(text_[at:at + WINDOW])
                names.append(name)
        return record_batch(window=pa.array(windows, pa.binary()), language=pa.array(names, pa.string()))

    sample = map_batches(rows.where(place < share), cut, "window binary, language string").collect()
    windows = [(bytes(row.window), row.language) for row in sample]
    usable = sorted(own for own in windows if _has_letter(own[0].decode(errors="ignore").encode()))  # cuts may split a character
    return learn_triples(train(usable), [text for text, _ in usable]) if usable else ByteNetwork([], {}, np.zeros((0, 0)), np.zeros(0))


def _triples(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each three neighbouring letters in the texts as a number, and the number of the text."""
    folded = [text.translate(_FOLD) + b"  " for text in documents]
    data = np.frombuffer(b"".join(folded), np.uint8)
    letter = data > 64
    at = np.flatnonzero(letter[:-2] & letter[1:-1] & letter[2:])
    code = (data[at].astype(np.int64) << 16) | (data[at + 1].astype(np.int64) << 8) | data[at + 2]
    return code, np.searchsorted(np.cumsum([len(text) for text in folded]), at, side="right")


def familiarity(known: np.ndarray, documents: list[bytes]) -> np.ndarray:
    """Share of each text's letter triples that are ``known``; 1 for a text with too few to judge."""
    code, text = _triples(documents)
    found = known[code >> 3] >> (7 - (code & 7)).astype(np.uint8) & 1
    total = np.bincount(text, minlength=len(documents))
    return np.where(total >= JUDGED, np.bincount(text, found, len(documents)) / np.maximum(total, 1), 1.0)


def is_familiar(network: ByteNetwork, documents: list[bytes]) -> list[bool]:
    return (familiarity(network.familiar, documents) >= network.least_familiar).tolist()


def learn_triples(network: ByteNetwork, windows: list[bytes]) -> ByteNetwork:
    """``network`` with the letter triples of ``windows``.

    Half of the windows show how familiar texts in a learned language are that were not learned from: 99 in 100 of them
    set the mark, and two thirds of it are asked for.
    """
    known = np.zeros(1 << 24, bool)
    known[_triples(windows[::2])[0]] = True
    held_out = familiarity(np.packbits(known), windows[1::2] or windows)
    known[_triples(windows[1::2])[0] if windows[1:] else []] = True
    return replace(network, familiar=np.packbits(known), least_familiar=float(np.quantile(held_out, 0.01)) * 2 / 3)


def language_of(network: ByteNetwork, spark: SparkSession, text: Column, judge: bool = False) -> Column:
    """A column with ``lang_pred`` and ``score`` of each whole text, and with ``judge`` whether it is ``familiar``: enough of its
    letter triples are those of the learned languages."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang_pred string, score double, familiar boolean>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = shared.value.pair_tables() if shared.value.languages else None
        for batch in batches:
            names, scores, familiar = [], [np.zeros(0)], []
            for own in portions(byte_texts(batch)):
                found, certainty = predict(shared.value, own, tables)
                names += found
                scores.append(certainty)
                for part in portions(own, 1 << 18) if judge and tables else [own]:
                    familiar += is_familiar(shared.value, part) if judge and tables else [None] * len(part)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores)),
                                              pa.array(familiar, pa.bool_())], ["lang_pred", "score", "familiar"])

    return identify.asNondeterministic()(text)  # costly: never evaluate it twice for one row


def keep_identified(documents: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """The rows whose text has letters and is in a learned language, with all their columns."""
    found = documents.withColumn("_language", language_of(network, documents.sparkSession, F.col(text), judge=True))
    return found.where((F.col("_language.lang_pred") != UNDETERMINED) & F.col("_language.familiar")).select(documents.columns)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the held-out fold, by the CRC-32 of its key as text (null: empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones.

    Columns: ``doc_id``, ``held_out`` (true for the third not learned from), ``lang_pred`` and ``score``.
    A null text, or one without letters, gets ``und`` and 0. Repeated rows give repeated results.
    """
    documents = load_table(spark, data_dir, "documents")
    network = learn_languages(documents.where(~held_out("doc_id", 3, 1)))
    return (documents.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"),
                             language_of(network, spark, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
