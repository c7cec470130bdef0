"""Language model, classifiers and quality rules on small invented texts."""

from __future__ import annotations

import collections
import functools
import itertools
import math
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkcast.llm import context_tree, quality_model, quality_rules, toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")


def prose(draw: random.Random, n: int) -> str:
    parts = ["an", "be", "co", "du", "el", "fi", "go", "ha"]
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n))


def made_up(n: int = 300) -> list[tuple]:
    """Invented documents; every third is full of signs (poor quality), every
    fifth holds an insult, some of them in disguise."""
    draw, rows = random.Random(5), []
    for i in range(n):
        words = prose(draw, 80).split()
        if i % 5 == 0:
            words[draw.randint(0, 79)] = draw.choice(["stupid", "stupid", "stupid", "stuuupid", "$tup1d", "s.t.u.p.i.d", "s t u p i d"])
        text = " ".join(f"{w}###" if i % 3 == 0 and "t" not in w else w for w in words)
        rows.append((i, text, i % 3 != 0, i % 5 == 0, "x"))
    return [*rows, (n, None, None, None, "x"), (n + 1, "", None, None, None), (n + 1, "word " * 20_000, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), "doc_id long, text string, good boolean, toxic boolean, word string")


def held_out_accuracy(docs, labels, classify, name):
    rows = docs.select("doc_id", name, classify("text").alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in rows)
    held = [r for r in rows if r.doc_id % 4 == 0 and r[name] is not None]
    return np.mean([(r.p >= 0.5) == r[name] for r in held])


def test_quality_model(docs):
    labels = docs.where("doc_id % 4 != 0").select("doc_id", F.col("good").alias("label"))
    assert held_out_accuracy(docs, labels, quality_model.learn(docs, labels), "good") > 0.95


def test_toxicity(docs):
    labels = docs.where("doc_id % 4 != 0").select("doc_id", F.col("toxic").alias("label"))
    assert held_out_accuracy(docs, labels, toxicity.learn(docs, labels), "toxic") > 0.95


@pytest.mark.parametrize("learner", [quality_model, toxicity])
def test_without_labels_or_rows(spark, docs, learner):
    none = spark.createDataFrame([], "doc_id long, label boolean")
    assert docs.select(learner.learn(docs, none)("text").alias("p")).distinct().count() == 1
    assert docs.limit(0).select(learner.learn(docs.limit(0), none)("text")).count() == 0


def test_restored_words():
    counts = toxicity.letter_counts(pa.array(["the idiot is a stupid clown and the scum is stupid"] * 50)) + 0.01
    model = np.log(counts.reshape(-1, toxicity.ALPHABET) / counts.reshape(-1, toxicity.ALPHABET).sum(axis=1, keepdims=True)).ravel().tolist()
    for disguised, plain in (("1d10t", "idiot"), ("stuuupid", "stupid"), ("s.c.u.m", "scum"), ("cl0wn", "clown"), ("straße1", "straße1")):
        assert toxicity.restore(disguised, model) == plain


def test_restored_words_are_the_likeliest():
    """Against trying every letter or omission behind each character."""
    draw = random.Random(8)
    table = np.log(np.random.default_rng(8).dirichlet(np.ones(toxicity.ALPHABET), toxicity.ALPHABET**2)).ravel().tolist()

    def score(letters: str) -> float:
        codes = [0, 0, *[ord(c) - 96 for c in letters], 0]
        return sum(table[(a * toxicity.ALPHABET + b) * toxicity.ALPHABET + c] for a, b, c in zip(codes, codes[1:], codes[2:]))

    for _ in range(60):
        word = "".join(draw.choices("aabst1350*.-", k=draw.randint(1, 7)))
        choices, before = [], ""
        for char in word:
            options = [(char, 0.0)] if char.isalpha() else [(letter, toxicity.REPLACED) for letter in toxicity.LOOK_ALIKES.get(char, "")]
            if char in toxicity.SEPARATORS or char == before:
                options.append(("", toxicity.SEPARATED if char in toxicity.SEPARATORS else toxicity.REPEATED))
            choices.append(options)
            before = char
        readings = {}
        for reading in itertools.product(*choices):
            letters = "".join(letter for letter, _ in reading)
            readings[letters] = max(readings.get(letters, -math.inf), sum(cost for _, cost in reading) + score(letters))
        assert readings[toxicity.restore(word, table)] == pytest.approx(max(readings.values()))


def test_very_long_words_take_linear_time():
    model = [-3.0] * toxicity.ALPHABET**3
    times = []
    for length in (50_000, 400_000):
        started = time.perf_counter()
        assert len(toxicity.restore("st0p" * (length // 4), model)) == length
        times.append(time.perf_counter() - started)
    assert times[1] < 30 * times[0]  # eight times the length; 64 if quadratic


def test_disguised_words_are_read():
    """Insults in made-up spellings: set apart after another word, with a
    doubled letter, with a sign as first or last letter."""
    lines = ["he is a moron and you are an idiot", "the stupid clown is good", "you idiot", "a moron", "what a mess it was"]
    counts = toxicity.letter_counts(pa.array(lines * 50)) + 0.01
    model = np.log(counts.reshape(-1, toxicity.ALPHABET) / counts.reshape(-1, toxicity.ALPHABET).sum(axis=1, keepdims=True)).ravel()
    texts = {"he is a m o r o n": "moron", "y o u i d i o t": "idiot", "so stuupid": "stupid", "an |diot": "idiot", "a mes$": "mess", "stupid!": "stupid", "good": "good"}
    words, codes, owner = toxicity.Reader(model.tobytes()).words(pa.array(texts))
    for text, want in enumerate(texts.values()):
        assert want in words.take(pa.array(codes[owner == text])).to_pylist()


def test_language_model(docs):
    learn = F.col("doc_id") % 3 != 1
    found = context_tree.score(docs, learn).collect()
    rows = made_up()
    counts = collections.Counter()
    for doc_id, text, *_ in rows:
        if doc_id % 3 != 1:
            counts.update([*WORD.findall((text or "").lower()), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    want = []
    for doc_id, text, *_ in rows:
        tokens = [*WORD.findall((text or "").lower()), "\n"]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (kinds + 1))) for t in tokens)
        want.append((doc_id, len(tokens), sum(counts[t] > 0 for t in tokens), total, round(base, 4)))
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == sorted(want)
    assert all(r.score < 0 for r in found)
    # eight syllables of two letters: about two bits a byte
    assert np.median([r.bits_per_byte for r in found]) < 2.5
    assert context_tree.score(docs.limit(0), learn).count() == 0


def test_order_of_words_counts(spark):
    """Shuffled words are less likely than the same words in their order, and
    a text's score depends on no other text in its block."""
    line = "we go to the sea and sit by a big old oak so it is an ok day"
    shuffled = " ".join(random.Random(3).sample(line.split(), len(line.split())))
    texts = [*[f"{line} {line}"] * 50, line, "", shuffled, "b", line]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    scores = {r.doc_id: r.score for r in context_tree.score(docs, F.col("doc_id") < 50).collect()}
    assert scores[52] < 2 * scores[50]
    assert scores[50] == pytest.approx(scores[54])


def test_contexts_of_running_text(monkeypatch):
    words, tokens = pa.array(["\n", "ab", "c"]), np.array([0, 1, 2, 0, 0, 2, 1, 0], np.uint32)
    texts, want = ["ab c \n", "\n", "c ab \n"], []
    for text in texts:
        seen = b"\0" * (context_tree.DEPTH - 1) + b"\n" + text.encode()
        want += [int.from_bytes(seen[i : i + context_tree.DEPTH + 1]) for i in range(len(text))]
    for at_once in (1, 3, 100):
        monkeypatch.setattr(context_tree, "WORDS_AT_ONCE", at_once)
        assert np.concatenate([key for key, _ in context_tree.byte_contexts(words, tokens)]).tolist() == want


def test_probabilities_of_a_byte_add_up():
    """Over all bytes that may follow a context."""
    pair = np.arange(256) | 0x6120 << 8
    predicted, *_ = context_tree.grow(pair, np.arange(256) % 7)
    node, bit = context_tree.choices(pair)
    assert math.isclose(np.where(bit == 1, predicted, 1 - predicted).prod(axis=1).sum(), 1)


def brute_context_tree(texts: list[str], learn: list[bool]) -> list[float]:
    """Log10 probability of each text by plain recursion over the contexts."""
    depth, seen = context_tree.DEPTH, collections.defaultdict(lambda: [0, 0])
    children = collections.defaultdict(set)

    def steps(text: str):
        data = b"\0" * (depth - 1) + b"\n" + "".join(f"{w} " for w in WORD.findall(text.lower())).encode() + b"\n"
        for i in range(depth, len(data)):
            for k in range(8):
                yield data[i - depth : i], (256 | data[i]) >> 8 - k, data[i] >> 7 - k & 1

    for text, used in zip(texts, learn):
        for context, node, bit in steps(text):
            for d in range(depth + 1):
                seen[context[depth - d :], node][bit] += used
                if d < depth:
                    children[context[depth - d :], node].add(context[depth - d - 1 :])

    @functools.cache
    def mixed(context: bytes, node: int) -> float:
        zeros, ones = seen[context, node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == depth:
            return own
        return np.logaddexp(own, sum(mixed(c, node) for c in sorted(children[context, node]))) - math.log(2)

    @functools.cache
    def next_one(context: bytes, node: int, d: int) -> float:
        zeros, ones = seen[context[depth - d :], node]
        own, one = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi), (ones + 0.5) / (zeros + ones + 1)
        if d == depth:
            return one
        weight = math.exp(own - mixed(context[depth - d :], node)) / 2
        return weight * one + (1 - weight) * next_one(context, node, d + 1)

    return [sum(math.log10(p if bit else 1 - p) for p, bit in ((next_one(c, node, 0), bit) for c, node, bit in steps(text))) for text in texts]


def test_language_model_equals_recursion(spark):
    draw = random.Random(9)
    texts = [*(prose(draw, draw.randint(0, 30)) for _ in range(40)), "", "Éa b", "ha ha ha", "ha ha ha"]
    rows = [(i, text, i % 4 != 0) for i, text in enumerate(texts)]
    found = context_tree.score(spark.createDataFrame(rows, "doc_id long, text string, used boolean"), F.col("used"))
    got = [r.score for r in sorted(found.collect(), key=lambda r: r.doc_id)]
    assert got == pytest.approx(brute_context_tree(texts, [r[2] for r in rows]), rel=1e-6)


def test_quality_signals(spark):
    texts = [None, "", "one", "a b c", "a b c a b c", "a a a a a", "x y\nx y\n\n \n\nx  y", "a b c d a b c", "É #1 | <b> & a$ 100%", "\ta b\x0bc ", " ".join("abcdefghij" * 30)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.judge(rows).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_rules_keep_prose(docs):
    rows = {r.doc_id: r.kept for r in quality_rules.judge(docs.where("good is not null")).collect()}
    assert [rows[i] for i in range(300)] == [i % 3 != 0 for i in range(300)]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_rules_fail_in_one_way():
    """Texts that fail a single rule are told from good ones."""
    patterns = [([1] * 6, 900), *[([-1 if i == k else 1 for i in range(6)], 20) for k in range(5)]]
    classes = quality_rules.estimate_rates(patterns)
    assert [quality_rules.posteriors(p, classes)[0] > 0.5 for p, _ in patterns] == [True, *itertools.repeat(False, 5)]


def test_packed_words_are_small_and_come_back():
    words = pa.array([context_tree.END, "", "naïve", "語", *(f"word{n}" for n in range(5000))])
    packed = context_tree.pack_words(words)
    assert len(packed) < words.nbytes / 3
    assert context_tree.unpack_words(packed, len(" ".join(words.to_pylist()).encode())) == words
    end = words.slice(0, 1)
    assert context_tree.unpack_words(context_tree.pack_words(end), 1) == end
