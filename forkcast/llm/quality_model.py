"""A quality classifier on random-indexing word vectors.

Every word's vector is the sum of fixed random sparse vectors of the words
next to it, over the whole corpus, so words in like company get like
vectors. Words share ``BUCKETS`` rows by a hash, which bounds the table. A
document is pooled to the mean vector of its words, beside the mean random
vector of their shapes (letter case, digits and signs) and how often a word
repeats the one before it. A two-layer network on these gives the
probability of good quality; a temperature, fitted on rows that training
didn't use, calibrates it.

The word vectors count all documents; the network learns from at most
``MAX_LABELLED`` labelled ones, picked by a hash of their id. Null and empty
texts pool to zeros and get a score too. Rows with repeated ids are scored
row by row. Without labelled documents of both kinds every score is 0.5.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.learning import labelled_sample
from forkcast.llm.words import arrow_function, portions, split_words
from forkcast.session import ship_package

BUCKETS, SIZE, NONZERO = 1 << 14, 32, 2
MAX_LABELLED = 20_000
HIDDEN, EPOCHS, BATCH = 16, 60, 256
PORTION = 2 << 20
CHUNK = 128  # buckets in a row of partial sums
FAN_IN = 1000


@functools.lru_cache(1)
def random_index() -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's fixed sparse vector: the places of its nonzero entries
    and their signs."""
    random = np.random.default_rng(42)
    return random.integers(0, SIZE, (BUCKETS, NONZERO)), random.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def buckets(strings: pa.Array) -> np.ndarray:
    return np.fromiter((zlib.crc32(s.encode()) % BUCKETS for s in strings.to_pylist()), np.int64, len(strings))


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Per word its bucket and its number among the different words; those
    words; and where each text's words begin."""
    words, bounds = split_words(texts)
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy()
    return buckets(pc.utf8_lower(coded.dictionary))[codes], codes, coded.dictionary, bounds


def neighbour_sums(texts: pa.Array) -> np.ndarray:
    """For each bucket the summed random vectors of its words' neighbours."""
    bucket, _, _, bounds = read_words(texts)
    places, signs = random_index()
    inside = np.ones(max(len(bucket) - 1, 0), bool)
    edges = bounds[(bounds > 0) & (bounds < len(bucket))]
    inside[edges - 1] = False
    left, right = bucket[:-1][inside], bucket[1:][inside]
    total = np.zeros(BUCKETS * SIZE)
    for word, other in ((left, right), (right, left)):
        for i in range(NONZERO):
            total += np.bincount(word * SIZE + places[other, i], weights=signs[other, i], minlength=BUCKETS * SIZE)
    return total


def word_vectors(docs: DataFrame, text_column: str) -> np.ndarray:
    """The table of word vectors, of unit length: 2 MB whatever the corpus.

    Tasks send partial sums in small chunks, which are added up in two
    steps so that no task gathers those of all others."""
    ship_package(docs.sparkSession)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for part in portions(batch.column(0)):
                total += neighbour_sums(part)
        rows = total.astype("<f4").reshape(-1, CHUNK * SIZE)
        used = np.flatnonzero(rows.any(axis=1))
        salt = np.full(len(used), TaskContext.get().partitionId() % FAN_IN)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(salt), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["chunk", "salt", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(s.as_buffer(), "<f4") for s in rows.column("sums")], axis=0, dtype=np.float64)
        return pa.table({"chunk": rows.column("chunk")[:1], "salt": rows.column("salt")[:1], "sums": pa.array([total.astype("<f4").tobytes()], pa.binary())})

    kind = "chunk long, salt long, sums binary"
    sums = docs.select(text_column).mapInArrow(partial, kind).groupBy("chunk", "salt").applyInArrow(add, kind).groupBy("chunk").applyInArrow(add, kind)
    table = np.zeros((BUCKETS // CHUNK, CHUNK * SIZE), np.float32)
    for row in sums.collect():
        table[row["chunk"]] = np.frombuffer(row["sums"], "<f4")
    table = table.reshape(BUCKETS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def shapes(words: pa.Array) -> pa.Array:
    """Words with each run of small letters, capitals and digits cut to one
    sign, as ``Aa.`` or ``a###``."""
    for run, sign in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "9")):
        words = pc.replace_substring_regex(words, run, sign)
    return words


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """A row per text: mean word vector, mean shape vector, share of words
    that repeat the one before, log of the number of words."""
    places, signs = random_index()
    parts = [np.zeros((0, 2 * SIZE + 2), np.float32)]
    for part in portions(texts, PORTION):
        bucket, codes, words, bounds = read_words(part)
        n = np.diff(bounds)
        out = np.zeros((len(part), 2 * SIZE + 2), np.float32)
        full = np.flatnonzero(n)
        if len(full):
            starts = bounds[full]
            coded = shapes(words).dictionary_encode()
            index = np.zeros((len(coded.dictionary), SIZE), np.float32)
            at = buckets(coded.dictionary)
            for i in range(NONZERO):
                np.add.at(index, (np.arange(len(at)), places[at, i]), signs[at, i])
            repeats = np.concatenate(([False], codes[1:] == codes[:-1])).astype(np.float32)
            repeats[starts] = 0
            out[full, :SIZE] = np.add.reduceat(vectors[bucket], starts, axis=0)
            out[full, SIZE : 2 * SIZE] = np.add.reduceat(index[coded.indices.to_numpy()[codes]], starts, axis=0)
            out[full, -2] = np.add.reduceat(repeats, starts)
            out[full] /= n[full, None]
            out[full, -1] = np.log1p(n[full])
        parts.append(out)
    return np.concatenate(parts)


class Network:
    """Two layers with a temperature on the output."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        random = np.random.default_rng(0)
        self.mean, self.spread, self.temperature = x.mean(axis=0), x.std(axis=0) + 1e-3, 1.0
        held = np.arange(len(x)) % 5 == 0
        x = (x - self.mean) / self.spread
        w = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
        first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
        rows = np.flatnonzero(~held)
        for _ in range(max(EPOCHS, 300 * BATCH // max(len(rows), 1))):
            random.shuffle(rows)
            for start in range(0, len(rows), BATCH):
                some, step = rows[start : start + BATCH], step + 1
                hidden = np.tanh(x[some] @ w[0] + w[1])
                error = (1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -30, 30))) - y[some]) / len(some)
                back = error[:, None] * w[2] * (1 - hidden**2)
                slopes = [x[some].T @ back + 1e-4 * w[0], back.sum(axis=0), hidden.T @ error + 1e-4 * w[2], error.sum(keepdims=True)]
                for i, slope in enumerate(slopes):  # Adam
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    w[i] = w[i] - 0.005 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        self.weights = w
        if held.any():
            odds, truth = self.log_odds(x[held]), y[held]
            loss = lambda t: np.mean(np.logaddexp(0, odds / t) - truth * odds / t)
            self.temperature = min(np.geomspace(0.5, 10, 40), key=loss)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.tanh(x @ w[0] + w[1]) @ w[2] + w[3]

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds((x - self.mean) / self.spread) / self.temperature, -500, 500)))


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
    """A function from a text column to its probability of good quality,
    learned from ``docs`` and ``labels`` (rows ``id_column, label``, label
    boolean)."""
    vectors = word_vectors(docs, text_column)
    sample = labelled_sample(docs, labels, id_column, text_column, MAX_LABELLED)

    @arrow_function("binary")
    def pooled(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in pool(texts, vectors)], pa.binary())

    rows = sample.select(pooled("text").alias("x"), F.col("label").cast("double").alias("y")).toArrow()
    y = rows["y"].to_numpy()
    network = Network(np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(len(y), -1).astype(float), y) if 0 < y.sum() < len(y) else None

    @arrow_function("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(network.predict(pool(texts, vectors)) if network else np.full(len(texts), 0.5))

    return quality
