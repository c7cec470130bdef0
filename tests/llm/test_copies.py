"""Exact and near copies against brute force, with odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from forkcast.llm import exact_copies, near_copies
from forkcast.llm.components import connected_components

SCHEMA = "doc_id long, text string, digest string, Row int"


def made_up_docs() -> list[tuple]:
    """Invented texts: groups of exact and near copies, empty, null and
    repeated rows."""
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=n)) for n in (1, 3, 4, 80, 200, 3000)]
    texts += [texts[3], texts[3].replace(" ", "\n \t"), texts[4] + " end", "last " + texts[5], "", " ", None, None]
    near = texts[4].split()
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in range(40)]
    return [(i, text, "x", i) for i, text in enumerate(texts)] + [(3, texts[3], "x", 3), (None, "alone", None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


def test_exact_copies(docs):
    groups: dict[str, list] = {}
    for doc_id, text, *_ in made_up_docs():
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    want = sorted(((i, min(g, key=lambda x: (x is None, x)), len(g)) for g in groups.values() for i in g), key=str)
    found = exact_copies.find_copies(docs).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=str) == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((min(g, key=lambda x: (x is None, x)) for g in groups.values()), key=str)


def brute_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), seed=42) for i in range(max(len(words) - 3, min(len(words), 1)))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs):
    rows = made_up_docs()
    prints = [brute_fingerprint(text) for _, text, *_ in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    least = {c: min((r[0] for r, x in zip(rows, label) if x == c and r[0] is not None), default=None) for c in label}
    want = sorted(((r[0], f"{p:016x}", least[c]) for r, p, c in zip(rows, prints, label)), key=str)
    assert sorted((tuple(r) for r in near_copies.find_near_copies(docs).collect()), key=str) == want
    kept = near_copies.drop_near_copies(exact_copies.drop_copies(docs))
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted(set(least.values()), key=str)


def test_links_of_long_runs():
    """The tree of links joins what close pairs join."""
    random_ = np.random.default_rng(3)
    centre = random_.integers(0, 2**63, 30, dtype=np.uint64)
    run = np.unique(np.concatenate([c ^ (np.uint64(1) << random_.integers(0, 64, 20).astype(np.uint64)) for c in centre]))
    links = [(int(a), int(b)) for x, y in near_copies.tree_of_links(run, 4) for a, b in zip(x, y)]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert len(links) == len(run) - len(centre)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (exact_copies.find_copies(empty), exact_copies.drop_copies(empty), near_copies.find_near_copies(empty), near_copies.drop_near_copies(empty)):
        assert result.count() == 0
