"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, from both ends, and gives
every byte a probability for each language; a document's probabilities are the
means over all its bytes. It is trained here, in numpy, by backpropagation
through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicledger.session import bound_batches
from civicledger.sources.tables import table_path

UNKNOWN = "und"
#: Units that read in each direction.
UNITS = 8
#: The training sample: so many documents of a language at most, so many windows
#: from anywhere in each, so many bytes a window.
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS, SAMPLE_BYTES = 200, 12, 64
#: Windows in a training step, steps, and the step size at the start.
BATCH, STEPS, RATE = 256, 500, 0.02
#: Bytes a window and windows at a time when documents are labelled.
WINDOW_BYTES, WINDOWS = 128, 1024


@dataclass
class Network:
    """Weights by direction: input rows by byte, recurrent weights and biases for
    the update, reset and candidate gates; then the output layer."""

    languages: list[str]
    inputs: np.ndarray      # direction, byte, 3 * units
    recurrent: np.ndarray   # direction, 3 * units, units
    bias: np.ndarray        # direction, units: the candidate's recurrent bias
    output: np.ndarray      # languages, 2 * units
    offset: np.ndarray      # languages

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.bias, self.output, self.offset]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(0))
    return e / e.sum(0)


def read_windows(net: Network, windows: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
    """States after each byte (steps, units, windows), read forwards (0) or
    backwards (1). ``windows`` has a row of bytes for each step. ``keep`` gets what
    backpropagation needs."""
    units = net.recurrent.shape[2]
    state = np.zeros((units, windows.shape[1]), np.float32)
    states = np.empty((len(windows), units, windows.shape[1]), np.float32)
    table, weights, bias = net.inputs[direction].T.copy(), net.recurrent[direction], net.bias[direction][:, None]
    for t in range(len(windows)) if direction == 0 else range(len(windows) - 1, -1, -1):
        given, own = table.take(windows[t], axis=1), weights @ state
        gates = sigmoid(given[:2 * units] + own[:2 * units])
        update, reset = gates[:units], gates[units:]
        inner = own[2 * units:] + bias
        candidate = np.tanh(given[2 * units:] + reset * inner)
        if keep is not None:
            keep.append((t, state, update, reset, inner, candidate))
        state = candidate + update * (state - candidate)
        states[t] = state
    return states


def position_probabilities(net: Network, windows: np.ndarray) -> np.ndarray:
    """Probability of each language at every byte: (languages, steps, windows)."""
    both = np.concatenate([read_windows(net, windows, 0), read_windows(net, windows, 1)], axis=1)
    scores = np.matmul(net.output, both) + net.offset[:, None]
    return softmax(scores.transpose(1, 0, 2))


def gradients(net: Network, windows: np.ndarray, answers: np.ndarray,
              lengths: np.ndarray | None = None) -> list[np.ndarray]:
    """Backpropagation through time of the mean cross-entropy over all bytes. With
    ``lengths``, only so many bytes of each window count; the others are padding."""
    units, kept = net.recurrent.shape[2], ([], [])
    states = np.concatenate([read_windows(net, windows, d, kept[d]) for d in (0, 1)], axis=1)
    error = softmax((np.matmul(net.output, states) + net.offset[:, None]).transpose(1, 0, 2))
    error[answers, :, np.arange(len(answers))] -= 1
    error = error.transpose(1, 0, 2) / (windows.size if lengths is None else int(lengths.sum()))
    if lengths is not None:
        error *= np.arange(len(windows))[:, None, None] < lengths
    grads = [np.zeros_like(w) for w in net.weights()]
    inputs, recurrent, bias, output, offset = grads
    output += np.einsum("tlb,tub->lu", error, states, optimize=True)
    offset += error.sum((0, 2))
    into = np.matmul(net.output.T, error)
    for d in (0, 1):
        later, rows = np.zeros((units, windows.shape[1]), np.float32), np.empty((windows.size, 3 * units), np.float32)
        for t, before, update, reset, inner, candidate in reversed(kept[d]):
            now = later + into[t, d * units:(d + 1) * units]
            pre = now * (1 - update) * (1 - candidate ** 2)
            own = np.concatenate([now * (before - candidate) * update * (1 - update),
                                  pre * inner * reset * (1 - reset), pre * reset])
            rows[t * windows.shape[1]:(t + 1) * windows.shape[1]] = np.concatenate([own[:2 * units], pre]).T
            recurrent[d] += own @ before.T
            bias[d] += own[2 * units:].sum(1)
            later = now * update + net.recurrent[d].T @ own
        order = np.argsort(windows, axis=None, kind="stable")
        values, starts = np.unique(windows.ravel()[order], return_index=True)
        inputs[d][values] = np.add.reduceat(rows[order], starts, axis=0)
    return grads


def train(samples: list[tuple[str, bytes]], seed: int = 0) -> Network:
    """A network for the languages of ``samples`` (language, bytes of a window).
    Shorter windows are padded. Languages are drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted({name for name, _ in samples})
    small = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    net = Network(languages, small(2, 256, 3 * UNITS), small(2, 3 * UNITS, UNITS), small(2, UNITS) * 0,
                  small(len(languages), 2 * UNITS), small(len(languages)) * 0)
    lengths = np.array([len(data) for _, data in samples])
    windows = np.frombuffer(b"".join(data.ljust(lengths.max(), b"\0") for _, data in samples), np.uint8)
    windows = windows.reshape(len(samples), -1)
    known = np.array([languages.index(name) for name, _ in samples])
    members = [np.flatnonzero(known == i) for i in range(len(languages))]
    means, squares = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, STEPS + 1):
        answers = rng.integers(len(languages), size=BATCH)
        drawn = np.array([rng.choice(members[a]) for a in answers])
        rate = RATE * (1 - (step - 1) / STEPS)
        for w, g, m, s in zip(net.weights(), gradients(net, windows[drawn].T, answers, lengths[drawn]), means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text (not empty)."""
    counts = [-(-len(t) // WINDOW_BYTES) for t in texts]
    owner = np.repeat(np.arange(len(texts)), counts)
    pooled = np.zeros((len(texts), len(net.languages)))
    data = np.frombuffer(b"".join(t.ljust(c * WINDOW_BYTES, b"\0") for t, c in zip(texts, counts)), np.uint8)
    data = data.reshape(-1, WINDOW_BYTES)
    lengths = np.full(len(data), WINDOW_BYTES)
    lengths[np.cumsum(counts) - 1] = [len(t) - (c - 1) * WINDOW_BYTES for t, c in zip(texts, counts)]
    for i in range(0, len(data), WINDOWS):
        part, own = np.ascontiguousarray(data[i:i + WINDOWS].T), lengths[i:i + WINDOWS]
        found = position_probabilities(net, part)
        if (own < WINDOW_BYTES).any():
            found = found * (np.arange(WINDOW_BYTES)[:, None] < own)
        np.add.at(pooled, owner[i:i + WINDOWS], found.sum(1).T)
    return pooled / np.array([len(t) for t in texts])[:, None]


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter, by its ID's checksum."""
    return F.coalesce(F.crc32(F.encode(F.col(doc_id).cast("string"), "UTF-8")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame) -> Network | None:
    """Train on labelled documents that are not held out; None if there are none.

    Takes at most ``SAMPLE_DOCUMENTS`` documents a language, those with the
    smallest ID hashes, and ``SAMPLE_WINDOWS`` windows of each. A text shorter than
    a window is one as a whole.
    """
    size = F.octet_length("text")
    starts = F.transform(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS)), lambda i: F.substring(
        F.encode("text", "UTF-8"), F.pmod(F.xxhash64("doc_id", i), F.greatest(size - SAMPLE_BYTES, F.lit(0)) + 1).cast("int") + 1,
        F.lit(SAMPLE_BYTES)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = (documents.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
            .select("doc_id", "lang", starts.alias("windows")).withColumn("rank", rank)
            .filter(F.col("rank") <= SAMPLE_DOCUMENTS).orderBy("lang", "rank").collect())
    return train([(r.lang, bytes(w)) for r in rows for w in r.windows]) if rows else None


def predict(net: Network | None, text: str = "text") -> Column:
    """The language of a text column and its probability, as a struct.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if there was nothing to learn from.
    """
    def label(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": np.zeros(len(texts))})
        known, texts = texts.notna().to_numpy(), [t.encode() for t in texts[texts.notna()]]
        best, score = [], []
        for i in range(0, len(texts), 500):
            found = document_probabilities(net, texts[i:i + 500])
            best += [net.languages[k] for k in found.argmax(1)]
            score += found.max(1).clip(0, 1).tolist()
        out.loc[known, "lang"], out.loc[known, "score"] = best, score
        return out

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return nothing
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return F.pandas_udf(label, "lang string, score double")(lettered)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out."""
    bound_batches(spark)
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    return (documents.select("doc_id", held_out().alias("held_out"), predict(fit(documents)).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose text is in some language: null texts and those without
    letters go. All others stay if there was nothing to learn from."""
    bound_batches(documents.sparkSession)
    net = fit(documents)
    if net is None:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    return (documents.withColumn("_found", predict(net)["lang"])
            .filter(F.col("_found") != UNKNOWN).select(documents.columns))
