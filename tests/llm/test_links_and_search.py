"""Phrase fingerprints, links between two tokenizers and ranked search against
plain Python, on small invented texts with odd rows."""

from __future__ import annotations

import bisect
import collections
import math
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forkcast.llm import phrase_fingerprints, ranked_search, token_links
from forkcast.llm.bpe import byte_symbols

SCHEMA = "doc_id long, text string, item string, score string, terms int"


def made_up_docs() -> list[tuple]:
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(120)]
    texts += [None, "", " ", "\n\t", "  two  spaces ", "Tab\there", "a▁b", "<|endoftext|> <s> <0x41>", "naïve ÉCOLE 漢字かな 🙂", "x" * 3000, "\0 null", texts[0], texts[0], texts[1].upper()]
    return [(i, text, "x", "y", 1) for i, text in enumerate(texts)] + [(3, texts[3], None, None, None), (None, texts[4], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA)


def test_fingerprints_follow_passages():
    draw = random.Random(1)
    text = lambda n: "".join(draw.choices("abcdefghij ", k=n))
    a, b, c = text(4000), text(4000), text(3000)
    prints = phrase_fingerprints.fingerprints(pa.array([a, a, b, "some words before " + a, a[:2000] + b[:2000], "", c + a + c]))
    like = lambda i, j: phrase_fingerprints.shares(prints.slice(i, 1), prints.slice(j, 1))[0]
    assert prints[0] == prints[1] and like(0, 1) == 1 and like(5, 5) == 1 and like(0, 5) == 0
    assert like(0, 2) < 0.1 and like(0, 3) > 0.9
    assert like(0, 4) == pytest.approx(1 / 2, abs=0.15)
    # The passage c stands twice, its phrases count once: 2 * 4000 / (4000 + 7000).
    assert like(0, 6) == pytest.approx(8 / 11, abs=0.15)


def test_phrases_are_the_same_wherever_they_stand():
    draw = random.Random(2)
    passage = "".join(draw.choices("abcd", k=600))
    names = []
    for before in ("", "x", "some other text "):
        symbols = pa.array([before + passage])[0].as_py().encode("utf-32-le")
        symbols = phrase_fingerprints.np.frombuffer(symbols, "<u4").astype("u8")
        names.append(phrase_fingerprints.phrases(symbols, phrase_fingerprints.np.array([0]))[0].tolist())
    assert names[0][5:] == names[1][-len(names[0]) + 5 :] == names[2][-len(names[0]) + 5 :]


def test_fingerprint_columns(docs):
    prints = docs.withColumn("print", phrase_fingerprints.fingerprint(F.col("text")))
    rows = prints.select("text", "print", phrase_fingerprints.likeness(F.col("print"), F.col("print")).alias("same")).collect()
    assert len(rows) == len(made_up_docs()) and all(r.same == 1 for r in rows)
    assert all((r.print == "") == (not r.text) for r in rows)
    assert len({r.print for r in rows}) == len({r.text or "" for r in rows})
    assert prints.limit(0).count() == 0


def brute_links(texts: list[str | None], bytes_path: str, pieces_path: str) -> list[tuple]:
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(bytes_path), sentencepiece.SentencePieceProcessor(model_file=pieces_path)
    first.encode_special_tokens = True
    byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
    rows, counts = [], collections.Counter()
    for text in texts:
        coded, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text or "")
        a, of_a = coded.ids, [bytes(byte[c] for c in token) for token in coded.tokens]
        of_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(of_a) == b"".join(of_b) == f" {text}".encode():
            rows.append((0, 0, "", []))
            continue
        ends_a, ends_b = ([sum(map(len, side[:i])) for i in range(len(side) + 1)] for side in (of_a, of_b))
        both = sorted({*ends_a} & {*ends_b})
        groups = [",".join(str(i) for i, end in zip(a, ends_a) if x <= end < y) + "|" + ",".join(str(i) for i, end in zip(b, ends_b) if x <= end < y) for x, y in zip(both, both[1:])]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(bisect.bisect_right(ends_b, ends_a[i]) - 1, bisect.bisect_left(ends_b, ends_a[i + 1]))]
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    best = collections.Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, groups.count("|"), len(links), groups, sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links)) for n_a, n_b, groups, links in rows]


def test_token_links(docs, monkeypatch):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = made_up_docs()
    want = sorted(((r[0], *found) for r, found in zip(rows, brute_links([r[1] for r in rows], *paths))), key=str)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    for parts in (1, 5):
        found = token_links.link_tokens(docs.repartition(parts), *paths)
        assert sorted((tuple(r) for r in found.select(columns).collect()), key=str) == want
    assert token_links.link_tokens(docs.limit(0), *paths).count() == 0


def test_merged_runs():
    array = phrase_fingerprints.np.array
    back, pairs, totals = token_links.merged_counts([array([1, 5, 9]), array([5]), array([1, 9])], [array([2, 1, 1]), array([7]), array([3, 4])])
    assert ([b.tolist() for b in back], pairs.tolist(), totals.tolist()) == ([[5, 8, 5], [8], [5, 5]], [1, 5, 9], [5, 8, 5])


def brute_search(items: list[tuple], docs: list[tuple], k: int) -> list[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    counted = [(i, collections.Counter(terms(text))) for i, text, *_ in docs if terms(text)]
    n_docs, length = len(counted), sum(sum(c.values()) for _, c in counted)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, count in counted:
            m = 10 + 90 * sum(count.values()) * n_docs // length
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counted) + 1)))
            score = sum(weight(t) * (10**9 * count[t] // (1000 * count[t] + 8 * m)) for t in set(terms(text)) if t in count)
            scores += [(-score, doc_id is None, doc_id or 0, doc_id)] if score > 0 else []
        rows += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores, key=lambda s: s[:3])[:k], 1)]
    return sorted(rows, key=str)


def test_ranked_search(spark, docs, monkeypatch):
    rows = made_up_docs()
    items = [(i, " ".join((text or "").split()[:12])) for i, text, *_ in rows[:30]] + [(100, "École naïve"), (101, "nothing-of-this"), (102, None), (103, "")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = brute_search(items, rows, 4)
    for at_once, batch in ((2000, 4096), (7, 16)):
        monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", at_once)
        monkeypatch.setattr(ranked_search, "DOCUMENTS_AT_ONCE", batch)
        assert sorted((tuple(r) for r in ranked_search.search(table, docs, 4).collect()), key=str) == want
    assert ranked_search.search(table.limit(0), docs).count() == ranked_search.search(table, docs.limit(0)).count() == 0
