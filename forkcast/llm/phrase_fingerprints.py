"""Fingerprints of documents from locally consistent parsing.

A text is cut into phrases of a few characters, then into phrases of phrases,
and so on. Where a cut falls depends only on a few symbols around it: coin
tossing turns each symbol and the one before it into a small number, of which
neighbours never share one, and a phrase begins at each local maximum. So equal
passages are cut alike wherever they stand, but for their edges. A phrase's
name is a hash of its symbols. The fingerprint keeps the smallest names, an
even sample of a text's phrases, and two texts are as alike as the share of
phrases in common.

Null and empty texts have empty fingerprints, which are entirely like each
other and unlike all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from forkcast.llm.words import arrow_function, portions

NAMES = 64
# Phrases of the first level (about three characters) are common to all texts
# of a language and say little.
LEVELS = (2, 3)
PORTION_BYTES = 1 << 19  # what stays in a processor's cache
FACTOR = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
POWERS = np.cumprod(np.full(64, FACTOR))
PLACE = np.zeros(67, np.uint8)  # of a single bit, by its remainder
PLACE[[pow(2, i, 67) for i in range(64)]] = range(64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A well spread 64-bit number for each number."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def toss(now: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where two different numbers first differ, and which bit ``now`` has."""
    differ = now ^ before
    lowest = differ & (~differ + now.dtype.type(1))
    return PLACE[lowest % now.dtype.type(67)] * np.uint8(2) + (now & lowest != 0)


SMALL = np.arange(128, dtype=np.uint64)
TOSSED = toss(np.tile(SMALL, 128), np.repeat(SMALL, 128))  # by before * 128 + now


def phrases(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of all texts in order, and where each text's begin.
    ``starts`` are the texts' first symbols; no text is empty."""
    first = np.zeros(len(symbols), bool)
    first[starts] = True
    # Runs of a symbol become one symbol, so that neighbours differ.
    heads = np.flatnonzero(first | (np.diff(symbols, prepend=symbols[:1]) != 0))
    length = np.diff(np.append(heads, len(symbols)))
    symbols, first = symbols[heads], first[heads]
    long = length > 1
    symbols[long] = mixed(symbols[long] * FACTOR + length[long].astype(np.uint64))
    label = np.zeros(len(symbols), np.uint8)
    label[1:] = toss(symbols[1:], symbols[:-1])
    label[first] = symbols[first] & np.uint64(1)
    for _ in range(3):  # 128 labels, then 14, 8 and 6
        again = TOSSED[label[:-1].astype(np.uint16) * 128 + label[1:]]
        label[1:], label[first] = again, label[first] & 1
    after = np.append(label[1:], 0)
    after[np.flatnonzero(first[1:])] = 0
    begins = np.append(False, label[1:] > label[:-1]) & (label >= after) | first
    heads = np.flatnonzero(begins)
    place = np.arange(len(symbols)) - np.repeat(heads, np.diff(np.append(heads, len(symbols))))
    names = mixed(np.add.reduceat(mixed(symbols) * POWERS[place & 63], heads))
    return names, np.flatnonzero(first[heads])


def fingerprints(texts: pa.Array) -> pa.Array:
    """Each text's smallest phrase names, ascending, eight digits a name."""
    n_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = np.flatnonzero(n_chars)
    if not len(filled):
        return pa.array([""] * len(texts), pa.string())
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")[0].as_py()
    symbols = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = (np.cumsum(n_chars) - n_chars)[filled]
    found = []
    for level in range(1, max(LEVELS) + 1):
        symbols, starts = phrases(symbols, starts)
        if level in LEVELS:
            of_text = np.repeat(filled.astype(np.uint64), np.diff(np.append(starts, len(symbols))))
            found.append(of_text << np.uint64(32) | symbols >> np.uint64(32))
    names = np.concatenate(found)
    names.sort()
    names = names[np.flatnonzero(np.diff(names, prepend=names[:1] + np.uint64(1)))]
    bounds = np.searchsorted(names, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(32))
    sizes = np.diff(bounds)
    kept = names[np.arange(len(names)) - np.repeat(bounds[:-1], sizes) < NAMES]
    digits = kept.astype(">u4").tobytes().hex()
    ends = np.append(0, np.cumsum(np.minimum(sizes, NAMES))) * 8
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(digits.encode()))


def shares(a: pa.Array, b: pa.Array) -> np.ndarray:
    """How much two columns of fingerprints have in common, row by row."""
    keys = []
    for side in (a, b):
        n_names = pc.binary_length(side).to_numpy(zero_copy_only=False) // 8
        row = np.repeat(np.arange(len(side), dtype=np.uint64), n_names)
        keys.append(row << np.uint64(32) | np.frombuffer(bytes.fromhex("".join(side.to_pylist())), ">u4"))
    keys = np.concatenate(keys)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)))
    in_both = np.diff(np.append(first, len(keys))) > 1
    row = (keys[first] >> np.uint64(32)).astype(np.int64)
    # Of all names of the two, only the smallest are sure to be in a
    # fingerprint if they are in its text.
    sampled = np.arange(len(row)) - np.searchsorted(row, np.arange(len(a)))[row] < NAMES
    either = np.bincount(row[sampled], minlength=len(a))
    both = np.bincount(row[sampled & in_both], minlength=len(a))
    return np.where(either == 0, 1.0, 2 * both / np.maximum(either + both, 1))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text: up to ``NAMES`` phrase names as hexadecimal digits."""

    @arrow_function("string")
    def found(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([fingerprints(part) for part in portions(texts, PORTION_BYTES)] or [pa.array([], pa.string())])

    return found(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of phrases that two texts have in common, from 0 to
    1, by their fingerprints (null: as of an empty text)."""

    @arrow_function("double")
    def found(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(shares(pc.fill_null(a, ""), pc.fill_null(b, "")))

    return found(a, b)
