"""Words that set one group of texts apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.operators.rankings import rank_top
from forkcast.session import store

WORD = r"\p{L}{3,}"


def distinct_words(text: Column) -> Column:
    """The different words of a text, lower-cased: its longest runs of at
    least three letters of any script."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def group_keywords(texts: DataFrame, group: str, n: int) -> DataFrame:
    """The ``n`` words that most set each group's texts apart:
    ``group, rank, word, n_texts, score``.

    ``texts`` has a row per text with its ``words`` (distinct). A word's score
    is the number of the group's texts that hold it, times the log of how rare
    it is: all texts over the texts with the word. Ties go by the word.

    Counts are combined before each shuffle. What is joined by word is one row
    per group, read from storage, so that adaptive execution can split a word
    that most groups use."""
    texts = store(texts.select(group, "words"), "text-words")
    total = texts.count()
    words = texts.select(group, F.explode("words").alias("word"))
    counts = store(words.groupBy(group, "word").agg(F.count(F.lit(1)).alias("n_texts")), "word-counts")
    spread = store(counts.groupBy("word").agg(F.sum("n_texts").alias("texts_with_word")), "word-spread")
    score = F.round(F.col("n_texts") * F.log(F.lit(float(total)) / F.col("texts_with_word")), 6)
    scored = counts.join(spread, "word").withColumn("score", score)
    ranked = rank_top(scored, [group], [F.desc("score"), F.asc("word")], n)
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "n_texts", "score")
