"""Near copies of texts by SimHash fingerprints.

A fingerprint bit is the majority of that bit over the hashes of a text's
word shingles. Two texts are linked when their fingerprints differ in at
most ``MAX_BITS`` (4) of 64 bits. The fingerprint is cut into three
segments, so that one of them differs in at most one bit; each is indexed
once per bit with that bit left out, and fingerprints that agree on such a
variant are compared in full. So no link is missed.

Equal fingerprints are compared once, whatever the number of their texts.
Fingerprints that share a variant are linked by a search that takes each
from the rest at most once: it yields a tree of links, not all pairs.

Null and empty texts have fingerprint zero. Texts with fewer words than a
shingle count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.components import connected_components
from forkcast.llm.words import arrow_function, portions, split_words
from forkcast.session import run_folder, ship_package, store

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# First bit and width of each segment; a pair of fingerprints within
# MAX_BITS differs in at most MAX_BITS // 3 = 1 bit of one of them.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Runs of equal variants up to this length are compared by shifting.
SHORT_RUN = 32
PORTION = 2 << 20


def text_fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Unsigned 64-bit fingerprints of texts without nulls."""
    words, bounds = split_words(pc.ascii_lower(texts))
    counts = np.diff(bounds)
    out = np.zeros(len(texts), np.uint64)
    if not len(words):
        return out
    line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer().to_pybytes()
    ends = np.cumsum(pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    before = np.concatenate(([0], np.cumsum(shingles)))
    first = np.arange(before[-1]) + np.repeat(bounds[:-1] - before[:-1], shingles)
    last = np.minimum(first + size, np.repeat(bounds[1:], shingles)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    full = np.flatnonzero(shingles)
    sums = np.add.reduceat(bits, before[full], axis=0, dtype=np.int32)
    out[full] = np.packbits(2 * sums > shingles[full, None], axis=1).view(">u8").ravel()
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Each text's fingerprint as a (signed) long."""

    @arrow_function("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        parts = [text_fingerprints(part, shingle_words) for part in portions(texts, PORTION)]
        return pa.array(np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64))

    return fingerprints(text)


def variants(prints: DataFrame) -> DataFrame:
    """``key, fp``: for each distinct fingerprint its 64 one-wildcard
    segment variants, the left-out bit's number in the key's lowest six."""
    keys = []
    for start, width in SEGMENTS:
        for bit in range(start, start + width):
            mask = ((1 << width) - 1 << start) & ~(1 << bit)
            mask -= (mask >> 63) << 64  # as a signed long
            segment = F.shiftrightunsigned(F.col("fp").bitwiseAND(F.lit(mask).cast("long")), start)
            keys.append(F.shiftleft(segment, 6).bitwiseOR(F.lit(bit).cast("long")))
    return prints.select("fp", F.explode(F.array(*keys)).alias("key"))


def tree_of_links(run: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all of ``run`` that its close pairs connect."""
    rest = run
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            close = np.bitwise_count(rest ^ one) <= max_bits
            if close.any():
                found, rest = rest[close], rest[~close]
                reached.extend(found)
                yield np.full(len(found), one), found


def links_of_variants(max_bits: int):
    """A task over rows ``key, fp`` sorted by key: the links within each key."""

    def linked(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(starts, len(keys)))
        for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN]):
            yield from tree_of_links(prints[start : start + size], max_bits)
        short = np.repeat((sizes > 1) & (sizes <= SHORT_RUN), sizes)
        keys, prints = keys[short], prints[short]
        for shift in range(1, SHORT_RUN):
            same = np.flatnonzero(keys[shift:] == keys[:-shift])
            if not len(same):
                break
            close = same[np.bitwise_count(prints[same] ^ prints[same + shift]) <= max_bits]
            yield prints[close], prints[close + shift]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            found = list(linked(keys, prints))
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

        held, count = [], 0
        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            count += batch.num_rows
            if count >= 500_000:
                keys, prints = map(np.concatenate, zip(*held))
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                yield from out(keys[:whole], prints[:whole])
                held, count = [(keys[whole:], prints[whole:])], 0
        if held:
            yield from out(*map(np.concatenate, zip(*held)))

    return task


def stored_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id, mark, fp`` of all documents, written once to the shared folder;
    ``mark`` is a hash that tells texts of a repeated or missing id apart."""
    folder = run_folder(docs.sparkSession, "fingerprints")
    text = F.col(text_column)
    docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), fingerprint(text, shingle_words).alias("fp")).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def first_of_components(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, first``: for every fingerprint the first row (smallest id, null
    last, then mark) that a chain of links reaches."""
    if max_bits >= 2 * len(SEGMENTS):
        raise ValueError(f"max_bits must be below {2 * len(SEGMENTS)}")
    ship_package(prints.sparkSession)
    row = F.struct(F.isnull("id").alias("no_id"), "id", "mark")
    distinct = prints.groupBy("fp").agg(F.min(row).alias("first"))
    keyed = variants(distinct).select("key", "fp").repartition("key").sortWithinPartitions("key")
    roots = connected_components(keyed.mapInArrow(links_of_variants(max_bits), "a long, b long"))
    rooted = store(distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root")), "rooted")
    # Stored, so that the join can split a component of very many fingerprints.
    firsts = store(rooted.groupBy("root").agg(F.min("first").alias("first")), "component-firsts")
    return rooted.select("fp", "root").join(firsts, "root").select("fp", "first")


def find_near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links reach from it."""
    prints = stored_fingerprints(docs, id_column, text_column, shingle_words)
    found = prints.join(first_of_components(prints, max_bits), "fp")
    return found.select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id"))


def drop_near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """The documents with all their columns, one of each component: that
    with the smallest id. Rows that repeat both an id and a text count as
    one document and stay together; remove exact copies first."""
    prints = stored_fingerprints(docs, id_column, text_column, shingle_words)
    gone = prints.join(first_of_components(prints, max_bits), "fp").where("not (id <=> first.id and mark = first.mark)").select("id", "mark")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"), F.xxhash64(F.col(text_column)).alias("row_mark"))
    return rows.join(gone, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_mark") == F.col("mark")), "left_anti").select("row.*")
