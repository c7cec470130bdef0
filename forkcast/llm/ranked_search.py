"""The best documents for each of a set of items, by the terms they share.

A term weighs more the fewer documents hold it, and counts for more the more
often it occurs in a document that isn't long; scores are whole numbers, so
ties are real. The search is exact and walks two hierarchies at once, one of
items and one of a batch's documents. Each of their nodes holds, term by term,
the largest value of all below it. Two nodes' values multiplied and added up
bound every score between them, so where the bound is under the weakest score
that any of the items still lists, the whole pair is passed over.

Items are searched for some at a time, each time in all documents. A null text
has no terms. Rows with repeated ids are ranked one by one, nulls last among
equal scores. Items without a matching document have no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forkcast.llm.words import portions, release_memory, split_words
from forkcast.session import run_folder, ship_package

ITEMS_AT_ONCE = 2000
FAN = 8
DOCUMENTS_AT_ONCE = 4096
LEVELS = 3  # of a batch's documents: groups of 64, groups of 8, single ones
# Letters and digits, lower-cased, and all but ASCII characters make up terms.
IN_TERMS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and where each text's terms begin (one
    entry more than texts)."""
    texts = pa.concat_arrays([texts]) if texts.offset == 0 else texts.take(pa.array(np.arange(len(texts))))
    data = texts.buffers()[2]
    if data is None:
        return pa.array([], pa.string()), np.zeros(len(texts) + 1, np.int64)
    return split_words(pa.StringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(data.to_pybytes().translate(IN_TERMS))))


def frequencies(texts: pa.Array, known: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of terms of each text; then text, place in ``known`` and number
    of occurrences of each known term in a text."""
    terms, bounds = split_terms(texts)
    place = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy()
    of_text = np.repeat(np.arange(len(texts)), np.diff(bounds))[place >= 0]
    pairs, tf = np.unique(of_text * max(1, len(known)) + place[place >= 0], return_counts=True)
    return np.diff(bounds), *np.divmod(pairs, max(1, len(known))), tf


@dataclass
class Items:
    """A node of the items' hierarchy: ``weights`` are the largest of each term."""

    members: list[int]
    weights: np.ndarray
    children: list[Items] = field(default_factory=list)


def item_tree(vectors: np.ndarray) -> Items:
    """Items that share a rare term are put side by side."""
    order = np.lexsort((vectors.argmax(axis=1), vectors.max(axis=1, initial=0))) if vectors.size else range(len(vectors))
    nodes = [Items([int(i)], vectors[i]) for i in order]
    while len(nodes) > 1:
        groups = [nodes[i : i + FAN] for i in range(0, len(nodes), FAN)]
        nodes = [Items(sum((n.members for n in g), []), reduce(np.maximum, (n.weights for n in g)), g) for g in groups]
    return nodes[0]


class Search:
    """The best documents so far of each item, over a task's batches."""

    def __init__(self, root: Items, idf: np.ndarray, k: int):
        self.root, self.idf, self.k = root, idf, k
        self.weakest = np.ones(len(root.members))
        self.best: pa.Table | None = None

    def add(self, ids: pa.Array, document: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Search a batch: ``value`` is what each term adds to a document's
        score for each unit of the term's weight."""
        # Documents with the same heaviest term become neighbours.
        heaviest = np.lexsort((value * self.idf[term], document))
        last = heaviest[np.flatnonzero(np.diff(document[heaviest], append=-1))]
        order = np.full(len(ids), len(self.idf))
        order[document[last]] = term[last]
        order = np.argsort(order, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        levels, group = [], place[document]
        for _ in range(LEVELS):
            keys = group * len(self.idf) + term
            by_key = np.argsort(keys, kind="stable")
            first = np.flatnonzero(np.diff(keys[by_key], prepend=-1))
            value = np.maximum.reduceat(value[by_key], first) if len(first) else value[:0]
            group, term = np.divmod(keys[by_key][first], len(self.idf))
            levels.append((group, term, value))
            group = group // FAN
        found: list[tuple] = []
        self.walk(self.root, levels, np.ones(-(-len(ids) // FAN ** (LEVELS - 1)), bool), found)
        if found:
            item, at, score = (np.concatenate(parts) for parts in zip(*found))
            self.keep(pa.table({"item": item, "score": score, "id": ids.take(pa.array(order[at]))}))

    def walk(self, node: Items, levels: list[tuple], alive: np.ndarray, found: list) -> None:
        """Bound the scores of the groups still ``alive`` at the last level
        with all items of the node, and go down where they may matter."""
        group, term, value = levels[-1]
        some = alive[group]
        bound = np.bincount(group[some], weights=value[some] * node.weights[term[some]], minlength=len(alive))
        alive = alive & (bound >= self.weakest[node.members].min())
        if not alive.any():
            return
        if len(levels) > 1:
            below = np.repeat(alive, FAN)
            for child in node.children or [node]:
                self.walk(child, levels[:-1], below, found)
        elif node.children:
            for child in node.children:
                self.walk(child, levels, alive, found)
        else:  # one item, single documents: the bound is the score
            item, at = node.members[0], np.flatnonzero(alive)
            score = bound[at]
            if len(at) > self.k:
                self.weakest[item] = max(self.weakest[item], np.partition(score, len(at) - self.k)[len(at) - self.k])
                at, score = at[score >= self.weakest[item]], score[score >= self.weakest[item]]
            found.append((np.full(len(at), item), at, score.astype(np.int64)))

    def keep(self, found: pa.Table) -> None:
        rows = found if self.best is None else pa.concat_tables([self.best, found])
        rows = rows.take(pc.sort_indices(rows, [("item", "ascending"), ("score", "descending"), ("id", "ascending")], null_placement="at_end"))
        item = rows.column("item").to_numpy()
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        self.best = rows.filter(pa.array(rank < self.k)).combine_chunks()
        full = rank == self.k - 1
        self.weakest[item[full]] = rows.column("score").to_numpy()[full]


def search(items: DataFrame, docs: DataFrame, k: int = 10, item_column: str = "item_id", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ``k`` best documents of ``docs`` for every item: the item's id,
    ``rank`` from 1, the document's id and ``score``."""
    ship_package(docs.sparkSession)
    items = items.select(F.col(item_column).alias("item_key"), F.coalesce(text_column, F.lit("")).alias("text"))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    part = F.pmod(F.xxhash64("item_key", "text"), F.lit(passes))
    found = [search_some(items.where(part == i), docs, k).withColumn("item", F.col("item") + i * ITEMS_AT_ONCE**2) for i in range(passes)]
    order = Window.partitionBy("item_key", "item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_key").alias(item_column), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")


def search_some(items: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Candidates for at most some ``ITEMS_AT_ONCE`` items, which travel with the tasks."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "term-frequencies")
    kind, item_kind = (frame.schema[0].dataType.simpleString() for frame in (docs, items))
    rows = items.toArrow().combine_chunks()
    keys, texts = (column.combine_chunks() for column in rows.columns)
    known = split_terms(texts)[0].unique()
    _, of_item, term, _ = frequencies(texts, known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for some in portions(batch.column(1)):
                n, document, place, tf = frequencies(some, known)
                bounds = pa.array(np.searchsorted(document, np.arange(len(some) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32())) for values in (place, tf)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(some)), pa.array(n), *lists], ["id", "n", "terms", "tf"])
                done += len(some)
            release_memory()

    schema = f"id {kind}, n long, terms array<int>, tf array<int>"
    docs.mapInArrow(count, schema).where("n > 0").write.parquet(folder)
    counted = spark.read.schema(schema).parquet(folder)
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One number for each term of the items.
    held_by = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df")).toArrow()
    df = np.zeros(len(known), np.int64)
    df[held_by.column("term").to_numpy()] = held_by.column("df").to_numpy()
    idf = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], float)
    vectors = np.zeros((len(keys), len(known)), np.float32)  # whole numbers, exact below 2^24
    vectors[of_item, term] = idf[term]
    tree = item_tree(vectors) if len(keys) and len(known) else None

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = Search(tree, idf, k) if tree else None
        for batch in batches if task else ():
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                some = batch.slice(start, DOCUMENTS_AT_ONCE)
                ids, n, terms, tf = some.columns
                document = np.repeat(np.arange(len(some)), pc.list_value_length(terms).to_numpy())
                length = 10 + 90 * n.to_numpy() * n_docs // n_terms
                tf = tf.flatten().to_numpy().astype(np.int64)
                value = 1_000_000_000 * tf // (1000 * tf + 8 * length[document])
                task.add(ids, document, terms.flatten().to_numpy().astype(np.int64), value.astype(float))
        if task and task.best is not None:
            item = task.best.column("item").combine_chunks()
            columns = [keys.take(item), item, task.best.column("id").combine_chunks(), task.best.column("score").combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, ["item_key", "item", "id", "score"])
        release_memory()

    return counted.mapInArrow(best, f"item_key {item_kind}, item long, id {kind}, score long")
