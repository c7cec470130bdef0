"""Toxicity scores that see through disguised spelling.

Disguises are a noisy channel: letters became look-alike signs (``1d1ot``),
were repeated (``stuuupid``) or set apart (``s.c.u.m``, ``s c u m``). Each
such word is a lattice of the letters that may stand behind its characters,
and a Viterbi search under a character model of the corpus restores the
likeliest word, or words where letters are set apart. Where a word may be plain
as well (``good``, ``stupid!``), both readings count.

Restored words and their beginnings are then looked up in a lexicon learned
from labelled documents, and a small logistic model turns a document's
strongest entries into a probability. The character model counts all
documents. Lexicon and logistic model learn from at most ``MAX_LABELLED``
labelled ones, picked by a hash of their id.

Null and empty texts get the probability of a text without lexicon words.
Rows with repeated ids are scored row by row. Without labelled documents of
both kinds every score is 0.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.learning import labelled_sample
from forkcast.llm.words import arrow_function, kept_for_stage, portions, split_words
from forkcast.session import ship_package

MAX_LABELLED = 20_000
# Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
SEPARATORS = ".-_*~'"
# Log probabilities of the channel.
REPLACED, SEPARATED, REPEATED = -1.0, -0.5, -1.5
PREFIXES = (4, 5, 6)
MIN_DOCUMENTS = 4
SPACED_LETTERS = 4
ALPHABET = 27  # the word's edge, then a to z
THRICE = "|".join(3 * chr(c) for c in range(97, 123))


def letter_counts(texts: pa.Array) -> np.ndarray:
    """How often each letter follows each two, over words of a to z."""
    counted = split_words(pc.ascii_lower(texts))[0].value_counts()
    words, times = counted.field(0), counted.field(1)
    # words with a letter three times in a row may be disguised themselves
    plain = pc.and_not(pc.match_substring_regex(words, "^[a-z]+$"), pc.match_substring_regex(words, THRICE))
    words, times = words.filter(plain), times.filter(plain).to_numpy()
    if not len(words):
        return np.zeros(ALPHABET**3)
    data = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "  ")[0].as_py() + " "
    codes = np.frombuffer(f"  {data}".encode(), np.uint8).astype(np.int64)
    codes = np.where(codes == 0x20, 0, codes - 0x60)
    cells = (codes[:-2] * ALPHABET + codes[1:-1]) * ALPHABET + codes[2:]
    length = pc.binary_length(words).to_numpy(zero_copy_only=False) + 2
    weight = np.repeat(times, length)[: len(cells)]
    # the second of two edges between words says nothing
    return np.bincount(cells, weights=weight * ((codes[1:-1] > 0) | (codes[2:] > 0)), minlength=ALPHABET**3)


def letter_model(docs: DataFrame, text_column: str) -> np.ndarray:
    """Log probabilities of a letter after two others, from all documents:
    27 cubed numbers."""
    ship_package(docs.sparkSession)

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ALPHABET**3)
        for batch in batches:
            for part in portions(batch.column(0)):
                total += letter_counts(part)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    found = docs.select(text_column).mapInArrow(counts, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    table = np.full(ALPHABET**3, 0.1)
    for row in found:
        table[row["cell"]] += row["n"]
    table = table.reshape(-1, ALPHABET)
    return np.log(table / table.sum(axis=1, keepdims=True)).ravel()


def restore(word: str, model: list[float], breaks: bool = False) -> str:
    """The likeliest plain word behind ``word``; ``word`` itself where it
    holds other characters than letters a to z, look-alikes and separators.
    With ``breaks`` it may be several words, with spaces between them."""
    # By the last two letters: the best score so far, and its letters as a
    # chain back from the last one, so that no step copies the word.
    best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    before = ""
    for char in word:
        options = [(char, 0.0)] if "a" <= char <= "z" else [(letter, REPLACED) for letter in LOOK_ALIKES.get(char, "")]
        skip = SEPARATED if char in SEPARATORS else REPEATED if char == before else None
        if not options and skip is None:
            return word
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, chain) in best.items():
            found = [((b, ord(letter) - 96), score + cost + model[(a * ALPHABET + b) * ALPHABET + ord(letter) - 96], (letter, chain)) for letter, cost in options]
            if skip is not None:
                found.append(((a, b), score + skip, chain))
            for state, value, letters in found:
                if state not in after or value > after[state][0]:
                    after[state] = (value, letters)
        if breaks:
            score, chain = likeliest_end(after, model)
            after[0, 0] = (score, (" ", chain))
        best, before = after, char
    chain, letters = likeliest_end(best, model, breaks)[1], []
    while chain:
        letter, chain = chain
        letters.append(letter)
    return "".join(reversed(letters))


def likeliest_end(states: dict[tuple[int, int], tuple[float, tuple]], model: list[float], in_word: bool = True) -> tuple[float, tuple]:
    """The best score and letters if the word ends here; with ``in_word`` only
    after a letter."""
    ends = ((score + model[(a * ALPHABET + b) * ALPHABET], chain) for (a, b), (score, chain) in states.items() if b or not in_word)
    return max(ends, key=lambda end: end[0])


DISGUISED = r"^.*[a-z].*[^\p{L}].*$|^[^\p{L}]+[a-z]|" + THRICE
TWICE = "|".join(2 * chr(c) for c in range(97, 123))
# Around a word: signs that never stand for a letter, and those that may.
OPENING, CLOSING = "#%&.,;:?\"'([{", "#%&.,;:?\"')]}"
MAYBE_OPENING, MAYBE_CLOSING = "|", "*$!|"


class Reader:
    """Restores words under one character model; keeps what it has restored."""

    def __init__(self, model: bytes):
        self.restore = functools.lru_cache(200_000)(functools.partial(restore, model=np.frombuffer(model).tolist()))

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The different restored words, each occurrence's number among them,
        and the text it occurs in."""
        words, bounds = split_words(pc.ascii_lower(texts))
        texts_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
        coded = words.dictionary_encode()
        whole = pc.utf8_ltrim(pc.utf8_rtrim(coded.dictionary, CLOSING), OPENING)
        plain = pc.utf8_ltrim(pc.utf8_rtrim(coded.dictionary, CLOSING + MAYBE_CLOSING), OPENING + MAYBE_OPENING)
        odd = pc.fill_null(pc.match_substring_regex(plain, DISGUISED), False)
        if pc.any(odd).as_py():
            plain = pc.replace_with_mask(plain, odd, pa.array([self.restore(w) for w in plain.filter(odd).to_pylist()], pa.string()))
        codes = coded.indices.to_numpy()
        # second readings: signs around a word as letters, double letters as one
        signs = pc.and_(pc.not_equal(whole, plain), pc.match_substring_regex(whole, "[a-z]"))
        again = pc.if_else(signs, whole, plain)
        unsure = np.flatnonzero(pc.or_(signs, pc.match_substring_regex(plain, TWICE)).to_numpy(zero_copy_only=False))
        second = [self.restore(w) for w in again.take(pa.array(unsure)).to_pylist()]
        new = [(at, word) for at, word, first in zip(unsure, second, plain.take(pa.array(unsure)).to_pylist()) if word != first]
        # runs of single letters, as in "s c u m"
        single = pc.match_substring_regex(whole, "^[a-z0-9@$!]$").to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, bool)
        change = np.flatnonzero(np.diff(np.concatenate(([0], single, [0]))) | np.concatenate(([1], np.diff(texts_of) != 0, [1])) if len(codes) else np.zeros(0))
        runs = [(a, b) for a, b in zip(change, change[1:]) if b - a >= SPACED_LETTERS and single[a]]
        joined = []
        for a, b in runs:
            letters = "".join(whole.take(pa.array(codes[a:b])).to_pylist())
            joined += [(texts_of[a], word) for word in {self.restore(letters), *self.restore(letters, breaks=True).split()}]
        number = np.full(len(plain), -1)
        number[[at for at, _ in new]] = len(plain) + np.arange(len(new))
        more = number[codes]
        codes = np.concatenate((codes, more[more >= 0], len(plain) + len(new) + np.arange(len(joined))))
        texts_of = np.concatenate((texts_of, texts_of[more >= 0], np.array([text for text, _ in joined], np.int64)))
        plain = pa.concat_arrays([plain, pa.array([word for _, word in [*new, *joined]], pa.string())])
        return plain, codes, texts_of


@kept_for_stage
def reader(model: bytes) -> Reader:
    return Reader(model)


def entries(words: pa.Array) -> list[pa.Array]:
    """What the lexicon may hold of each word: itself and its beginnings."""
    length = pc.utf8_length(words)
    begun = [pc.if_else(pc.greater_equal(length, n), pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "", "*"), None) for n in PREFIXES]
    return [pc.if_else(pc.greater_equal(length, 3), words, None), *begun]


def learn_lexicon(sample: DataFrame, model: bytes) -> list[tuple[str, float]]:
    """Words and beginnings that set toxic documents apart, with their log
    odds, from rows ``text, label``. An entry's excess must be larger than
    chance gives to the best of all entries tried."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in portions(batch.column(0)):
                words, codes, texts = reader(model).words(part)
                label = batch.column(1).slice(done, len(part)).to_numpy()
                done += len(part)
                for strings in entries(words):
                    coded = strings.dictionary_encode()
                    of_word = pc.fill_null(coded.indices, -1).to_numpy()
                    seen = np.unique(texts * (len(coded.dictionary) + 1) + of_word[codes] + 1)
                    text, entry = np.divmod(seen, len(coded.dictionary) + 1)
                    text, entry = text[entry > 0], entry[entry > 0] - 1
                    toxic = np.bincount(entry, weights=label[text], minlength=len(coded.dictionary))
                    total = np.bincount(entry, minlength=len(coded.dictionary))
                    yield pa.RecordBatch.from_arrays([coded.dictionary, pa.array(toxic), pa.array(total - toxic)], ["entry", "toxic", "clean"])

    found = sample.select("text", F.col("label").cast("int")).mapInArrow(counts, "entry string, toxic double, clean double").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic_docs, clean_docs = (row := sample.agg(F.count_if("label"), F.count_if(~F.col("label"))).first())[0], row[1]
    if not toxic_docs or not clean_docs:
        return []
    share = toxic_docs / (toxic_docs + clean_docs)
    n = F.col("toxic") + F.col("clean")
    excess = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0))
    tried = 2 * math.log(1000 * (toxic_docs + clean_docs))
    weight = F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log((F.col("clean") + 0.5) / (clean_docs + 1))
    chosen = found.where(F.col("toxic") >= MIN_DOCUMENTS).where((excess > tried) & (weight > math.log(5))).select("entry", weight.alias("weight"))
    return sorted((row["entry"], row["weight"]) for row in chosen.collect())


def evidence(texts: pa.Array, model: bytes, lexicon: list[tuple[str, float]]) -> np.ndarray:
    """Per text: a one, its strongest entry's log odds, and the log of one
    plus its number of different lexicon words."""
    keys, weights = pa.array([e for e, _ in lexicon], pa.string()), np.array([0.0, *[w for _, w in lexicon]])
    parts = [np.zeros((0, 3))]
    for part in portions(texts):
        words, codes, owner = reader(model).words(part)
        of_word = np.max([weights[pc.fill_null(pc.index_in(strings, keys), -1).to_numpy() + 1] for strings in entries(words)], axis=0) if len(words) else np.zeros(0)
        hit = of_word[codes] > 0
        strongest = np.zeros(len(part))
        np.maximum.at(strongest, owner[hit], of_word[codes[hit]])
        different = np.unique(owner[hit] * len(words) + codes[hit]) // max(len(words), 1)
        parts.append(np.stack([np.ones(len(part)), strongest, np.log1p(np.bincount(different, minlength=len(part)))], axis=1))
    return np.concatenate(parts)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method with a weak pull to zero."""
    weights, pull = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ weights)
    return weights


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"):
    """A function from a text column to its toxicity (0 to 1), learned from
    ``docs`` and ``labels`` (rows ``id_column, label``, label boolean)."""
    model = letter_model(docs, text_column).tobytes()
    sample = labelled_sample(docs, labels, id_column, text_column, MAX_LABELLED)
    lexicon = learn_lexicon(sample, model)

    @arrow_function("array<double>")
    def signals(texts: pa.Array) -> pa.Array:
        return pa.array(list(evidence(texts, model, lexicon)), pa.list_(pa.float64()))

    weights = None
    if lexicon:
        rows = sample.select(signals("text").alias("x"), F.col("label").cast("double").alias("y")).toArrow()
        weights = fit_logistic(np.array(rows["x"].to_pylist()), rows["y"].to_numpy())

    @arrow_function("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        if weights is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array(1 / (1 + np.exp(-evidence(texts, model, lexicon) @ weights)))

    return toxicity

