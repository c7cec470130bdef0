"""Personal data in invented texts; all addresses and numbers are made up."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forkcast.llm import personal_data

TEXTS = [
    None, "", "Mail a.b@mail.example.com, c@d or x@@y.z@w.org.", "at 10.0.0.1 or 1.2.3.4.5.6.7.8 or 300.1.1.1", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +1 (555) 010-9999 now, +12 or +44 20 7946 0000", "é 4111111111111111", "+1 555 010 9999 " * 2000,
]


def brute(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m.group())
    checks = (
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    )
    return [(kind, *m.span()) for kind, (pattern, keep) in enumerate(checks) for m in re.finditer(pattern, text) if keep(m)]


@settings(max_examples=500, deadline=None)
@given(st.text("ab@.-+ 0123456789()%_٠", max_size=60))
def test_fixed_patterns(text):
    assert personal_data.seeds(text) == brute(text)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", 0) for i, text in enumerate([*TEXTS, TEXTS[2]])]
    # Seeds after "reach me at" teach the pattern that finds the odd one out.
    rows += [(100 + i, f"please reach me at user{i}@mail.example.com today", "x", 0) for i in range(30)]
    rows += [(200, "please reach me at someone7(at)mail today", "x", 0), (201, "the year 1999 was long", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, found string, id int")


def test_patterns_find_unseen_identifiers(docs):
    found = {r.id: r for r in personal_data.find(docs).collect()}
    for doc_id, text in enumerate(TEXTS):
        assert [tuple(s) for s in found[doc_id].seeds] == brute(text or "")
    assert [tuple(s) for s in found[200].found] == [(0, 19, 35)] and not found[200].seeds
    assert not found[201].found


def test_many_findings_in_one_text(spark, docs):
    """Each place is found once, also where a second pattern surrounds it."""
    n, part = 2_000, "please reach me at x7(at)mail today "
    seeds = "".join(f"please reach me at user{i}@mail.example.com today " for i in range(6 * n))
    more = spark.createDataFrame([(300, part * n, "x", 0), (301, seeds, "x", 0)], docs.schema)
    found = personal_data.find(docs.union(more)).where("id = 300").first().found
    assert [tuple(s) for s in found] == [(0, len(part) * i + 19, len(part) * i + 29) for i in range(n)]


def test_masked_texts(docs):
    masked = personal_data.mask(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[200] == "please reach me at [EMAIL] today"
    assert texts[0] is None and texts[1] == "" and texts[201] == "the year 1999 was long"
    assert texts[4].startswith("card [CARD] and 4111-")
    assert personal_data.mask(docs.limit(0)).count() == 0


def test_common_words_are_no_patterns(spark):
    """A word before seeds and ordinary numbers alike says nothing, however
    often both occur."""
    for size in (20, 400):
        texts = [text for i in range(size) for text in (f"sold the user{i}@mail.example.com house", f"sold the {i + 1000} house", f"built in {i % 7} days")]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        assert all(r.found == r.seeds for r in personal_data.find(docs).collect())
