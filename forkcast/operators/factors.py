"""Scoring with a factor model (one feature vector per user and per venue).

A prediction is the dot product of a user's and a venue's vectors, computed
in double precision in index order and rounded to 6 decimals, so rankings
are reproducible. Ids that occur more than once in a factor table are
ambiguous and ignored.

Top-n per user is exact and blocked: users and venues are grouped into
blocks, each pair of blocks is scored as one matrix product inside a Python
task (NumPy), and a task keeps only the best ``n`` of each user over the
venue blocks it has seen. Once a user has ``n`` venues, others are scored only
if their vectors are long enough to reach the last of these. User blocks are dealt to an explicit number of
tasks. Nothing per user-venue pair is ever materialised as a row, and the
venue blocks are broadcast only when the venue table's size has been checked.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.session import shared_root, store

SCORE_DECIMALS = 6
BLOCK_SIZE = 4096
# Users per block: small, so that user blocks spread over many tasks.
USER_BLOCK_SIZE = 1024
MAX_SCORING_TASKS = 20_000
# Venue vectors are 4 + 4*rank bytes (44 at rank 10): two million venues
# broadcast as about 90 MB of blocks; beyond that the grid is not broadcast.
MAX_BROADCAST_VENUES = 2_000_000


def unique_factors(factors: DataFrame) -> DataFrame:
    """Drop every id that occurs more than once (its vector is ambiguous).

    ``min`` picks the single vector of a kept id; unlike ``first`` it is
    deterministic, which lets the optimizer push id filters (semi-joins)
    below this aggregate."""
    return (
        factors.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("features").alias("features"))
        .where(F.col("copies") == 1)
        .select("id", "features")
    )


MODEL_RANK = 10


def dot(a: Column, b: Column, rank: int | None = MODEL_RANK) -> Column:
    """Dot product of two float arrays in double, summed in index order.

    With a known ``rank`` the sum is written out term by term, which stays
    inside whole-stage code generation (it runs once per scored pair); with
    ``rank=None`` it folds over arrays of any length. Both add the products
    in the same order, so they give identical doubles."""
    if rank is None:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    total = F.lit(0.0).cast("double")
    for i in range(1, rank + 1):
        total = total + F.try_element_at(a, F.lit(i)).cast("double") * F.try_element_at(b, F.lit(i)).cast("double")
    return total


def score(a: Column, b: Column, rank: int | None = MODEL_RANK) -> Column:
    return F.round(dot(a, b, rank), SCORE_DECIMALS)


def score_pairs(
    pairs: DataFrame, user_factors: DataFrame, venue_factors: DataFrame, rank: int | None = MODEL_RANK
) -> DataFrame:
    """Score distinct (user, item) pairs, keeping their other columns; pairs
    with an unknown id drop out.

    Pairs are shuffled by user for the user-vector join and by item for the
    venue-vector join, or a small factor table is broadcast. Adaptive
    execution splits a hot user's or venue's partition when the factor tables
    are read from storage (see :meth:`FactorModel.prepared`): the output of an
    aggregate by id would be joined in place, in one task per id.
    """
    uf = user_factors.select(F.col("id").alias("user"), F.col("features").alias("uvec"))
    vf = venue_factors.select(F.col("id").alias("item"), F.col("features").alias("vvec"))
    joined = pairs.join(uf, "user", "inner").join(vf, "item", "inner")
    return joined.select(*pairs.columns, score(F.col("uvec"), F.col("vvec"), rank).alias("prediction"))


def _round_half_up(values: np.ndarray) -> np.ndarray:
    """Round to SCORE_DECIMALS, halves away from zero (as Spark's round), in place."""
    scale = 10.0**SCORE_DECIMALS
    signs = np.sign(values)
    np.abs(values, out=values)
    values *= scale
    values += 0.5
    np.floor(values, out=values)
    values /= scale
    values *= signs
    return values


def _block_scores(user_mat: np.ndarray, item_mat: np.ndarray) -> np.ndarray:
    """Rounded scores of every user-item pair of two small blocks.

    Products are accumulated in index order, like the column expression
    :func:`dot`, so both paths give identical doubles."""
    acc = np.zeros((user_mat.shape[0], item_mat.shape[0]), dtype=np.float64)
    term = np.empty_like(acc)
    for k in range(user_mat.shape[1]):
        np.multiply(user_mat[:, k, None], item_mat[None, :, k], out=term)
        acc += term
    return _round_half_up(acc)


def _pair_scores(user_rows: np.ndarray, item_rows: np.ndarray) -> np.ndarray:
    """Rounded scores of users and items side by side, as :func:`_block_scores` has them."""
    acc = np.zeros(len(user_rows), dtype=np.float64)
    for k in range(user_rows.shape[1]):
        acc += user_rows[:, k] * item_rows[:, k]
    return _round_half_up(acc)


# Users are scored in slices of this many rows, so a slice's score matrix
# stays cache-sized however large the venue block is.
USER_SLICE = 256


def _top_n_slice(scores: np.ndarray, iids: np.ndarray, label_rank: np.ndarray, keep: int) -> np.ndarray:
    """Column indices of each row's ``keep`` best items (score descending,
    then item id, then label)."""
    n_items = scores.shape[1]
    # Every item scoring at least a row's keep-th best score is a candidate,
    # so ties at the cut are all kept; the `width` best items of each row
    # (width = the largest candidate count) contain all of them.
    cut = np.partition(scores, n_items - keep, axis=1)[:, n_items - keep]
    width = int((scores >= cut[:, None]).sum(axis=1).max())
    if width < n_items:
        cand = np.argpartition(scores, n_items - width, axis=1)[:, n_items - width :]
    else:
        cand = np.broadcast_to(np.arange(n_items), scores.shape)
    rows = np.arange(scores.shape[0])[:, None]
    order = np.lexsort((label_rank[cand], iids[cand], -scores[rows, cand]), axis=1)[:, :keep]
    return cand[rows, order]


@dataclass
class Best:
    """The best items of a block's users, one row per user, best first."""

    items: np.ndarray
    labels: np.ndarray
    scores: np.ndarray

    def merge(self, other: Best, n: int) -> Best:
        items = np.concatenate([self.items, other.items], axis=1)
        labels = np.concatenate([self.labels, other.labels], axis=1)
        scores = np.concatenate([self.scores, other.scores], axis=1)
        order = np.lexsort((_label_rank(labels), items, -scores), axis=1)[:, :n]
        return Best(*(np.take_along_axis(a, order, axis=1) for a in (items, labels, scores)))

    def insert(self, users: np.ndarray, items: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Best:
        """Rank single items, each for the user in row ``users``, among these; as many stay."""
        changed, n = np.unique(users), self.items.shape[1]
        users = np.concatenate([np.repeat(changed, n), users])
        items = np.concatenate([self.items[changed].reshape(-1), items])
        labels = np.concatenate([self.labels[changed].reshape(-1), labels])
        scores = np.concatenate([self.scores[changed].reshape(-1), scores])
        order = np.lexsort((_label_rank(labels), items, -scores, users))
        first = np.searchsorted(users[order], changed)
        kept = order[first[:, None] + np.arange(n)]
        merged = Best(self.items.copy(), self.labels.copy(), self.scores.copy())
        merged.items[changed], merged.labels[changed], merged.scores[changed] = items[kept], labels[kept], scores[kept]
        return merged


def _label_rank(labels: np.ndarray) -> np.ndarray:
    return np.unique(labels, return_inverse=True)[1].reshape(labels.shape)


def _leave_out(scores: np.ndarray, left_out: list, iids: np.ndarray) -> None:
    """Give the items that each user leaves out the lowest score, in place."""
    ids, which = np.unique(iids, return_inverse=True)
    items = np.concatenate([np.asarray(some, dtype=np.int64) for some in left_out])
    users = np.repeat(np.arange(len(left_out)), [len(some) for some in left_out])
    at = np.minimum(np.searchsorted(ids, items), len(ids) - 1)
    found = ids[at] == items
    out = np.zeros((len(scores), len(ids)), dtype=bool)
    out[users[found], at[found]] = True
    scores[out[:, which]] = -np.inf


def _best_of_block(user_mat: np.ndarray, item_ids, item_labels, item_feats, n: int, left_out=None) -> Best:
    """Top ``n`` items of every user of a block pair, ordered by score
    descending, then item id, then label (vectorised per slice of users)."""
    iids = np.asarray(item_ids, dtype=np.int64)
    labels = np.zeros(len(iids), dtype=np.int8) if item_labels is None else np.asarray(item_labels, dtype=object)
    label_rank = _label_rank(labels)
    imat = np.asarray(item_feats, dtype=np.float64).reshape(len(iids), user_mat.shape[1])
    keep = min(n, len(iids))
    chosen, best = [], []
    for start in range(0, len(user_mat), USER_SLICE):
        scores = _block_scores(user_mat[start : start + USER_SLICE], imat)
        if left_out is not None:
            _leave_out(scores, left_out[start : start + USER_SLICE], iids)
        picked = _top_n_slice(scores, iids, label_rank, keep)
        chosen.append(picked)
        best.append(np.take_along_axis(scores, picked, axis=1))
    picked = np.concatenate(chosen)
    return Best(iids[picked], labels[picked], np.concatenate(best))


def _improve(best: Best, user_mat: np.ndarray, item_ids, item_labels, item_feats, left_out=None) -> Best:
    """``best`` with those items of a further block that rank among its items.

    A score is at most the product of the two vectors' lengths, so items too
    short for a user's last score are passed over. A plain matrix product finds
    the others that may reach it; only these get their exact scores."""
    iids = np.asarray(item_ids, dtype=np.int64)
    labels = np.zeros(len(iids), dtype=np.int8) if item_labels is None else np.asarray(item_labels, dtype=object)
    imat = np.asarray(item_feats, dtype=np.float64).reshape(len(iids), user_mat.shape[1])
    lengths = np.sqrt((imat * imat).sum(axis=1))
    longest_first = np.argsort(-lengths)
    iids, labels, imat, lengths = (a[longest_first] for a in (iids, labels, imat, lengths))
    user_lengths = np.sqrt((user_mat * user_mat).sum(axis=1))
    # Allows for rounded scores and for products added in another order.
    slack = 10.0**-SCORE_DECIMALS + 1e-14 * user_lengths * lengths[0]
    least = np.maximum(best.scores[:, -1] - slack, np.finfo(np.float64).min)
    with np.errstate(divide="ignore", invalid="ignore"):
        least_length = np.where(least > 0, least / user_lengths, 0.0)
    # Users that need items of like length are compared together.
    by_length = np.argsort(least_length)
    users, items = [], []
    for start in range(0, len(user_mat), USER_SLICE):
        some = by_length[start : start + USER_SLICE]
        n_items = np.searchsorted(-lengths, -least_length[some[0]] * (1 - 1e-14), side="right")
        if n_items == 0:
            break
        products = user_mat[some] @ imat[:n_items].T
        if left_out is not None:
            _leave_out(products, [left_out[u] for u in some], iids[:n_items])
        row, item = np.nonzero(products >= least[some, None])
        users.append(some[row])
        items.append(item)
    if not any(len(found) for found in users):
        return best
    users, items = np.concatenate(users), np.concatenate(items)
    return best.insert(users, iids[items], labels[items], _pair_scores(user_mat[users], imat[items]))


# Optional column of the users: ids of items that are not to be listed.
LEFT_OUT = "left_out"


def _block_ids(vectors: DataFrame, keys, block_size: int, name: str) -> DataFrame:
    """Assign each vector to a block of at most about ``block_size`` vectors
    within its key group: the group's block count comes from its size (one
    small aggregate per group, broadcast back), and members spread over the
    blocks by a hash of their id."""
    keys = list(keys)
    sizes = vectors.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")) if keys else None
    if keys:
        # One row per group; adaptive execution broadcasts it when small.
        counted = vectors.join(sizes, keys, "inner")
        n_blocks = F.ceil(F.col("_n") / F.lit(block_size))
    else:
        total = vectors.count()
        counted = vectors.withColumn("_n", F.lit(total))
        n_blocks = F.lit(max(1, math.ceil(total / block_size)))
    return counted.withColumn(name, F.pmod(F.xxhash64("id"), n_blocks.cast("bigint"))).drop("_n")


def _blocks(
    vectors: DataFrame, keys, block_size: int, name: str, with_labels: bool, tasks: int | None = None
) -> DataFrame:
    """One row per block, holding its members' ids and vectors; with ``tasks``
    the blocks are dealt to that many tasks."""
    keyed = _block_ids(vectors, keys, block_size, name)
    if tasks:
        keyed = keyed.repartition(tasks, *keys, name)
    with_left_out = LEFT_OUT in vectors.columns
    members = [F.col("id"), F.col("features")] + ([F.col("label")] if with_labels else []) + ([F.col(LEFT_OUT)] if with_left_out else [])
    grouped = keyed.groupBy(*keys, name).agg(F.collect_list(F.struct(*members)).alias("members"))
    cols = [
        *keys,
        name,
        F.transform("members", lambda m: m["id"]).alias(f"{name}_ids"),
        F.flatten(F.transform("members", lambda m: m["features"])).alias(f"{name}_feats"),
    ]
    if with_labels:
        cols.append(F.transform("members", lambda m: m["label"]).alias(f"{name}_labels"))
    if with_left_out:
        cols.append(F.transform("members", lambda m: m[LEFT_OUT]).alias(f"{name}_{LEFT_OUT}"))
    return grouped.select(*cols)


@dataclass
class VenueBlocks:
    """Venue vectors in blocks, ready to be scored."""

    frame: DataFrame
    n_venues: int
    block_size: int
    with_labels: bool

    def stored(self) -> VenueBlocks:
        """The same blocks read from storage, for jobs that score repeatedly."""
        return replace(self, frame=store(self.frame, "venue-blocks"))


def venue_blocks(venues: DataFrame, keys=(), block_size: int = BLOCK_SIZE) -> VenueBlocks:
    """Group ``venues`` ``(id int, features array<float>, *keys[, label
    string])`` into blocks within each key group. They are stored first, as
    they are counted to size the blocks and then read."""
    venues = store(venues, "venues")
    with_labels = "label" in venues.columns
    blocks = _blocks(venues, keys, block_size, "vblk", with_labels)
    return VenueBlocks(blocks, venues.count(), block_size, with_labels)


def _user_blocks(users: DataFrame, keys, block_size: int) -> DataFrame:
    """Blocks of users, dealt to about one task each."""
    tasks = min(MAX_SCORING_TASKS, max(1, math.ceil(users.count() / block_size)))
    return _blocks(users, keys, block_size, "ublk", False, tasks)


def top_n_by_score(
    users: DataFrame,
    venues: DataFrame | VenueBlocks,
    n: int,
    keys=(),
    rank: int = MODEL_RANK,
    block_size: int = BLOCK_SIZE,
    max_broadcast_venues: int = MAX_BROADCAST_VENUES,
) -> DataFrame:
    """Exact top ``n`` venues per user (and per ``keys`` group) by rounded
    score; ties by venue id, then by venue ``label`` when given.

    ``users`` is ``(id int, features array<float>, *keys)``; ``venues`` is a
    table for :func:`venue_blocks` or its result. Within a key group, user ids
    are unique. Users may have a column ``left_out array<int>`` of venues that
    their lists leave out: they are passed over before the cut, so a list is
    shorter than ``n`` only where no other venue remains. Returns ``(*keys, user, rank, item[, label], score)``. With
    keys, only blocks of the same group meet (an equi-join on the keys);
    without keys every user block meets every venue block.
    """
    keys = list(keys)
    blocks = venues if isinstance(venues, VenueBlocks) else venue_blocks(venues, keys, block_size)
    with_labels = blocks.with_labels
    # Users are counted and then scored, so they are computed once, into the
    # shared checkpoint folder.
    shared_root(users.sparkSession)
    users = users.checkpoint(eager=True)
    user_blocks = _user_blocks(users, keys, min(block_size, USER_BLOCK_SIZE))
    right = F.broadcast(blocks.frame) if blocks.n_venues <= max_broadcast_venues else blocks.frame
    # The scoring grid has one row per pair of blocks that meet, each a
    # bounded matrix product.
    grid = user_blocks.join(right, keys, "inner") if keys else user_blocks.crossJoin(right)
    schema = _result_schema(users, keys, with_labels)

    def frame(block: tuple, user_ids: np.ndarray, best: Best) -> pd.DataFrame:
        n_users, kept = best.items.shape
        columns = {name: [value] * (n_users * kept) for name, value in zip(keys, block)}
        columns["user"] = np.repeat(user_ids, kept).astype(np.int32)
        columns["rank"] = np.tile(np.arange(1, kept + 1, dtype=np.int32), n_users)
        columns["item"] = best.items.reshape(-1).astype(np.int32)
        if with_labels:
            columns["label"] = best.labels.reshape(-1)
        columns["score"] = best.scores.reshape(-1)
        rows = pd.DataFrame(columns)
        return rows[rows["score"] != -np.inf]

    def score_blocks(batches):
        # Pairs of one user block mostly follow each other; their results are
        # merged here and leave as one frame. Where they don't, the ranking
        # below merges them.
        current = best = user_ids = user_mat = None
        for batch in batches:
            for row in batch.to_dict("records"):
                block = (*(row[k] for k in keys), row["ublk"])
                if block != current:
                    if best is not None:
                        yield frame(current, user_ids, best)
                    current, best = block, None
                    user_ids = np.asarray(row["ublk_ids"], dtype=np.int64)
                    user_mat = np.asarray(row["ublk_feats"], dtype=np.float64).reshape(len(user_ids), rank)
                items, left_out = (row["vblk_ids"], row.get("vblk_labels"), row["vblk_feats"]), row.get(f"ublk_{LEFT_OUT}")
                if best is not None and best.items.shape[1] == n:
                    best = _improve(best, user_mat, *items, left_out)
                else:
                    found = _best_of_block(user_mat, *items, n, left_out)
                    best = found if best is None else best.merge(found, n)
        if best is not None:
            yield frame(current, user_ids, best)

    # The scoring code travels with the task, so executors need numpy but
    # not this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    candidates = grid.mapInPandas(score_blocks, schema)
    if blocks.n_venues <= blocks.block_size:  # one venue block per group: already final
        return candidates
    order = [F.desc("score"), F.asc("item")] + ([F.asc("label")] if with_labels else [])
    w = Window.partitionBy(*keys, "user").orderBy(*order)
    merged = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return merged.select(*schema.fieldNames()).withColumn("rank", F.col("rank").cast("int"))


def _result_schema(users: DataFrame, keys, with_labels: bool) -> T.StructType:
    fields = [users.schema[k] for k in keys]
    fields += [
        T.StructField("user", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
    ]
    if with_labels:
        fields.append(T.StructField("label", T.StringType()))
    fields.append(T.StructField("score", T.DoubleType()))
    return T.StructType(fields)


def with_vectors(ids: DataFrame, factors: DataFrame, id_col: str) -> DataFrame:
    """Distinct ids of ``ids[id_col]`` that have an unambiguous vector, as
    (id, features). The factor table is cut to the wanted ids before its
    repeated ids are looked for, so only those rows are shuffled."""
    wanted = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    return unique_factors(factors.join(wanted, "id", "left_semi"))


def ratings_per_pair(rows: DataFrame) -> DataFrame:
    """Rating ``rows`` (user, item, rating) reduced to one row per pair: count,
    mean and centred sum of squares, which merge exactly map-side."""
    return rows.groupBy("user", "item").agg(
        F.count(F.lit(1)).alias("k"),
        F.avg("rating").alias("mean_rating"),
        (F.var_pop("rating") * F.count(F.lit(1))).alias("m2"),
    )


def squared_error_totals(scored: DataFrame) -> DataFrame:
    """Error of the ``prediction`` of each row of :func:`ratings_per_pair`.

    ``mse`` has one term per rating; ``mse_pair_joined`` weights each rating's
    error by its pair's count k (the k^2 terms a join of ratings with
    per-rating predictions yields).
    """
    sse = F.col("m2") + F.col("k") * F.pow(F.col("mean_rating") - F.col("prediction"), 2)
    totals = scored.agg(
        F.sum("k").alias("n"),
        F.sum(sse).alias("sse"),
        F.sum(F.col("k") * sse).alias("weighted_sse"),
        F.sum(F.col("k") * F.col("k")).alias("weights"),
    )
    return totals.select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.col("sse"), F.col("n").cast("double")).alias("mse"),
        F.try_divide(F.col("weighted_sse"), F.col("weights").cast("double")).alias("mse_pair_joined"),
    )


def squared_error_summary(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Training error of ``predictions`` (user, item, prediction) over rating
    ``rows`` (user, item, rating) whose pair was scored."""
    return squared_error_totals(ratings_per_pair(rows).join(predictions, ["user", "item"], "inner"))
