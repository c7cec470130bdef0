"""Quality filtering by weak supervision.

Simple rules on a text's shape each vote good (1), bad (-1) or abstain (0).
None is trusted fully: expectation-maximisation over the counts of all vote
patterns estimates how each rule votes on good and on other texts and how
many texts are good, and a text's verdict is the posterior probability of
being good. The six rules allow at most 3^6 = 729 patterns, so the
estimation works on a small table whatever the size of the corpus.
Everything else is DataFrame operations over whole texts.

A null or empty text has no words, fails the base rules and is not kept.
Repeated rows and ids are judged row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.session import run_folder

WHITE = " \t\n\x0b\f\r"
WHITE_CLASS = r"[\x20\x09-\x0D]"
SYMBOL_CLASS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 0.5
KEEP_FROM = 0.5
ROUNDS = 50


def with_signals(docs: DataFrame, text: Column) -> DataFrame:
    """Counts of each text, beside the columns of ``docs``: ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_dup_lines`` (lines with
    a word that equal an earlier line), ``n_windows`` (different three-word
    windows) and ``n_repeat_words`` (words in windows that occur twice or
    more).

    Windows are compared by 64-bit hashes; a text of a million words has a
    chance of about 1 in 10^7 of one false repetition."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    count = lambda characters: F.regexp_count(text, F.lit(characters)).cast("long")
    # Each step's arrays are used more than once by the next, which keeps
    # them computed once per text.
    split = docs.select(
        "*",
        F.array_remove(F.split(text, f"{WHITE_CLASS}+"), "").alias("_words"),
        lines.alias("_lines"),
        (F.length(text) - count(WHITE_CLASS)).alias("word_chars"),
        count(SYMBOL_CLASS).alias("n_symbols"),
        count("[A-Z]").alias("n_capitals"),
    )
    words = F.col("_words")
    window = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    hashed = split.select(
        *[c for c in split.columns if c not in ("_words", "_lines")],
        F.size(words).cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(words) > 3, window).alias("_windows"),
    )
    windows = F.col("_windows")
    hashed = hashed.withColumn("n_windows", F.coalesce(F.size(F.array_distinct(windows)), F.lit(0)).cast("long"))
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.withColumn("_windows", F.when(F.col("n_windows") < F.size(windows), placed))
    # Starts of repeated windows, in order; each covers itself and the two
    # words after it, as far as the next start.
    same = lambda x, i, d: F.coalesce(F.get(windows, i + d)["h"] == x["h"], F.lit(False))
    starts = F.filter(windows, lambda x, i: same(x, i, 1) | F.when(i > 0, same(x, i, -1)).otherwise(F.lit(False)))
    starts = sorted_.withColumn("_windows", F.array_sort(F.transform(starts, lambda x: x["i"])))
    covered = F.aggregate(
        windows,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
    )["n"]
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_windows")


def vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> list[Column]:
    """Each rule's vote, from the signals."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    per_word = lambda name: F.col(name) / words
    mean_length = per_word("word_chars")
    capitals = F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1))
    return [
        vote(per_word("n_symbols") < 0.02, per_word("n_symbols") > 0.2),
        vote(per_word("n_repeat_words") < 0.1, per_word("n_repeat_words") > 0.3),
        vote(F.col("n_dup_lines") == 0, per_word("n_dup_lines") > 0.05),
        vote((mean_length > 3) & (mean_length < 9), (mean_length < 2) | (mean_length > 14)),
        vote(capitals < 0.1, capitals > 0.4),
        vote(per_word("n_windows") > 0.8, per_word("n_windows") < 0.4),
    ]


Rates = list[dict[int, float]]  # by rule: how often it casts each vote


def estimate_rates(patterns: list[tuple[list[int], int]]) -> list[tuple[float, Rates]]:
    """Classes of texts from counts of vote patterns, each with its share and
    how the rules vote on it: good texts first, then for each rule the texts
    that fail it. Poor texts tend to fail in one way and to pass the other
    rules, which a single class for all of them would take for good.

    Two things are given: a rule votes bad on at most two in a thousand good
    texts, and it does vote bad on the texts that fail it."""
    rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)
    usual = {1: 0.8, 0: 0.198, -1: 0.002}
    failing = {1: 0.01, 0: 0.01, -1: 0.98}
    mixed = {1: 0.6, 0: 0.2, -1: 0.2}
    classes = [(0.8, [dict(usual) for _ in range(rules)])]
    classes += [(0.2 / rules, [dict(failing if i == k else mixed) for i in range(rules)]) for k in range(rules)]
    for _ in range(ROUNDS if total else 0):
        weighed = [(pattern, [n * p for p in posteriors(pattern, classes)]) for pattern, n in patterns]
        found = []
        for k in range(rules + 1):
            size = sum(w[k] for _, w in weighed)
            start = [usual if k == 0 else failing if i == k - 1 else mixed for i in range(rules)]
            rates = [{v: (sum(w[k] for pattern, w in weighed if pattern[i] == v) + start[i][v]) / (size + 1) for v in (-1, 0, 1)} for i in range(rules)]
            if k == 0:
                for rate in rates:
                    rate[-1] = min(rate[-1], usual[-1])
            else:
                rates[k - 1] = failing
            found.append(((size + 0.1) / (total + 0.1 * (rules + 1)), rates))
        classes = found
    return classes


def posteriors(pattern: list[int], classes: list[tuple[float, Rates]]) -> list[float]:
    """The probability of each class given a text's votes."""
    joint = [share * math.prod(rate[v] for rate, v in zip(rates, pattern)) for share, rates in classes]
    return [p / sum(joint) for p in joint]


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, its signals, ``base_failed`` (too short
    or mostly repetition), ``quality`` (posterior probability) and ``kept``."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "quality-signals")
    signals = with_signals(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("_text")), F.col("_text")).drop("_text")
    signals.withColumn("votes", F.array(*votes())).write.parquet(folder)
    rows = spark.read.parquet(folder)
    patterns = [(row["votes"], row["count"]) for row in rows.groupBy("votes").count().orderBy("votes").collect()]
    classes = estimate_rates(patterns)
    verdicts = spark.createDataFrame([(p, posteriors(p, classes)[0]) for p, _ in patterns], "votes array<int>, quality double")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = rows.join(F.broadcast(verdicts), "votes").withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)).withColumnRenamed("id", id_column)
