"""Splitting Arrow text columns into words, in bounded portions."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from forkcast.session import ship_package

# Texts are worked on in portions of about this many bytes, so that a task's
# memory depends on neither the batch size nor the number of long texts. A
# single longer text makes a portion of its own.
PORTION_BYTES = 8 << 20


def arrow_function(returns: str) -> Callable:
    """Like Spark's ``arrow_udf``, for functions that use this package."""
    ship_package(SparkSession.active())
    return F.arrow_udf(returns)


def release_memory() -> None:
    """Give freed memory back to the system. Python workers are used again,
    and what idle ones keep is missing to the others of an executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


_stores: list = []
_stage: int | None = None


def kept_for_stage(make: Callable) -> Callable:
    """Like ``functools.lru_cache``, for what a Python worker keeps from task
    to task: vocabularies, words and their ids. It goes when the worker takes
    up texts of another stage, which may need the memory for its own."""
    kept = functools.lru_cache(2)(make)
    _stores.append(kept)
    return kept


def drop_earlier_stores() -> None:
    """Drop what this worker keeps from other stages than the present one."""
    global _stage
    context = TaskContext.get()
    stage = context.stageId() if context else None
    if stage != _stage:
        _stage = stage
        for kept in _stores:
            kept.cache_clear()
        gc.collect()
        release_memory()


def portions(texts: pa.Array, max_bytes: int = PORTION_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into consecutive slices of at most ``max_bytes``
    (one text at least); nulls become empty texts."""
    drop_earlier_stores()
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end
        release_memory()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in order, and the number of words up to each
    text's start (one entry more than texts). Words are runs of anything but
    ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    real = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate(([0], np.cumsum(real)))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds = before[bounds - bounds[0]]
    if not real.all():
        words = words.filter(pa.array(real))
    return words, bounds


def lists_at(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


class WordCodes:
    """Token ids of whole texts from the token ids of their distinct words.

    For tokenizers that never join characters across white space. Each
    distinct word is encoded once and kept; when the store reaches
    ``max_words``, which bounds a worker's memory, only words that have just
    occurred again stay."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], max_words: int = 500_000):
        self.encode, self.max_words = encode, max_words
        self.known: dict[str, bytes] = {}

    def of_words(self, words: list[str]) -> pa.Array:
        if len(self.known) + len(words) > self.max_words:
            self.known = {word: self.known[word] for word in words if word in self.known}
        found = list(map(self.known.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        self.known.update(zip(new, self.encode(new), strict=True))
        found = [self.known[word] if ids is None else ids for word, ids in zip(words, found)]
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))) // 4
        return lists_at(pa.array(np.frombuffer(b"".join(found), "<i4")), bounds)

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and where each text's ids begin (one entry more
        than texts)."""
        words, bounds = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # ten times as fast as to_pylist
        taken = self.of_words(distinct).take(coded.indices)
        return taken.flatten().to_numpy(), taken.offsets.to_numpy().astype(np.int64)[bounds]
