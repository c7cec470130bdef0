"""Tokens and packing against the tokenizers library."""

from __future__ import annotations

import functools
import json
import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkcast.llm import bpe, packing, token_counts, words

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Invented texts with odd spacing, scripts, signs and special strings.
TEXTS = [
    "", " ", None, "It's HERE, isn't it?", "a  b   c\n\n d \t e ", " leading", "Straße ÉCOLE Σίσυφος ΟΔΟΣ é  x y",
    "say <|endoftext|> or <|startoftext|>now", "日本語 🙂 12345 ½", "word " * 3000, "x" * 5000, "\x00\x1c\x85",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, 1) for i, text in enumerate([*TEXTS, TEXTS[3]])], "doc_id long, text string, start int")


def test_encode_and_decode(docs):
    library = Tokenizer.from_file(WORD_BPE)
    ids = bpe.encode(F.col("text"), WORD_BPE)
    for row in docs.select("text", ids.alias("ids")).withColumn("back", bpe.decode(F.col("ids"), WORD_BPE)).collect():
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.back == library.decode(want, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x4FF, exclude_categories=["Cs"]) | st.sampled_from("漢字かな🙂\u2003")))
def test_any_text_encodes_and_counts_like_the_library(text):
    words, counts = codecs()
    assert words[0].encode(pa.array([text])).to_pylist() == [words[1].encode(text, add_special_tokens=False).ids]
    assert counts[0].of_texts(pa.array([text])).tolist() == [len(counts[1].encode(text, add_special_tokens=False).ids)]


def codecs():
    found = getattr(codecs, "found", None)
    if not found:
        found = codecs.found = (
            (bpe.codec(bpe.read_spec(WORD_BPE)), Tokenizer.from_file(WORD_BPE)),
            (token_counts.counter(bpe.read_spec(BYTE_BPE)), Tokenizer.from_file(BYTE_BPE)),
        )
    return found


def test_counts(docs):
    library = Tokenizer.from_file(BYTE_BPE)
    for row in docs.select("text", token_counts.count_tokens(F.col("text"), BYTE_BPE).alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_packing(docs):
    library = Tokenizer.from_file(WORD_BPE)
    many = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 100))
    pieces = packing.pack(many, WORD_BPE, closing_id=1).collect()
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        by_doc.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for row in many.collect():
        found = sorted(by_doc[row.doc_id], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in found])
        assert ids.tolist() == [*library.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in found] == np.cumsum([0, *[p.length for p in found]])[:-1].tolist()
        assert {p.doc_tokens for p in found} == {len(ids)}
    for found in by_sequence.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == np.cumsum([0, *[p.length for p in found]])[:-1].tolist()
        size = sum(p.length for p in found)
        assert size <= 2048 and size & (size - 1) == 0


def test_step_groups_hold_equal_totals():
    """All groups but the last of each tier."""
    packer, draw = packing.Packer(0), np.random.default_rng(1)
    for key, size in enumerate(draw.integers(1, 2500, 1000)):
        packer.add(key, bytes(4 * int(size)))
    packer.finish()
    totals = {}
    for _, _, length, *_, tier, group in packer.rows:
        of_tier = totals.setdefault(tier, {})
        of_tier[group] = of_tier.get(group, 0) + length
    assert len({group for found in totals.values() for group in found}) == sum(map(len, totals.values()))
    for found in totals.values():
        assert all(found[group] == packing.STEP_TOKENS for group in sorted(found)[:-1])


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id string, text string"), WORD_BPE, closing_id=1).count() == 0


def test_every_character_is_encoded_as_by_the_library():
    """Newer ones too, which Python and the library may know differently."""
    library, codec = Tokenizer.from_file(WORD_BPE), bpe.codec(bpe.read_spec(WORD_BPE))
    characters = [chr(i) for i in range(0x80, 0x32000) if not 0xD800 <= i < 0xE000]
    words = [f"a{c}b{c}{c}1{c}" for c in characters]
    for word, coded in zip(words, library.encode_batch(words, add_special_tokens=False)):
        assert codec.encode_word(word) == coded.ids, hex(ord(word[1]))


def test_a_worker_keeps_words_for_one_stage(monkeypatch):
    """The next stage finds the memory free."""
    spec, texts = bpe.read_spec(WORD_BPE), pa.array(["one two"])
    for stage, kept in ((1, 0), (1, 1), (2, 0)):
        monkeypatch.setattr(TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage))
        for part in words.portions(texts):
            assert packing.library_codes.cache_info().currsize == kept
            packing.library_codes(spec).of_texts(part)


def test_a_full_store_keeps_words_that_recur():
    encoded = []

    def encode(new):
        encoded.extend(new)
        return [bytes(4)] * len(new)

    codes = words.WordCodes(encode, max_words=3)
    codes.of_words(["a", "b"])
    codes.of_words(["a", "c"])
    assert encoded == ["a", "b", "c"]
    assert set(codes.known) == {"a", "c"}


def test_a_word_is_encoded_once_whatever_sign_follows():
    codes = packing.LibraryCodes(bpe.read_spec(WORD_BPE))
    codes.of_texts(pa.array(["word word, word. (word) word;"]))
    assert set(codes.known) == {"word", ",", ".", ";", "(word", ")"}


def other_rules(change):
    spec = json.loads(bpe.read_spec(WORD_BPE))
    change(spec)
    return json.dumps(spec)


# Vocabularies that keep capitals, or look for added words or signs first.
SPECS = [
    bpe.read_spec(WORD_BPE),
    other_rules(lambda spec: spec["normalizer"]["normalizers"].pop()),
    other_rules(lambda spec: spec["added_tokens"][0].update(content="the")),
    other_rules(lambda spec: spec["added_tokens"][0].update(content="e.g")),
]
FRAGMENTS = ["The", "the", "other", "e.g.", "it's", "IT'S", ".'s", "x'", "é,", "Й", "İ", "\u0331", "\u0338", "=", "...", "a-b", "<|endoftext|>", "<|ENDOFTEXT|>", "ª", "ÿ", " ", "\n"]


@functools.cache
def packing_codes(spec):
    return packing.LibraryCodes(spec), Tokenizer.from_str(spec)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(st.characters(max_codepoint=0x4FF, exclude_categories=["Cs"]), max_size=4)).map("".join))
def test_packing_encodes_any_text_like_the_library(text):
    for codes, library in map(packing_codes, SPECS):
        assert codes.of_texts(pa.array([text]))[0].tolist() == library.encode(text, add_special_tokens=False).ids
