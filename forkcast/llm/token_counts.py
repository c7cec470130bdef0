"""Token counts of whole texts under a byte-level vocabulary.

Texts are cut where a single space stands between two other characters:
such a vocabulary never joins symbols across that place, so counts of the
parts add up. Each distinct part of a portion goes to the ``tokenizers``
library once, portions being balanced by bytes, and only counts leave the
task. Null and empty texts have no tokens.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from forkcast.llm.bpe import read_spec
from forkcast.llm.words import arrow_function, kept_for_stage, portions

# Unicode white space, as a character class for RE2 (whose \s is ASCII only).
WHITE = r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
DOUBTFUL = f"[{WHITE}] | [{WHITE}]|^ | $"
SAFE = regex.compile(r"(?<=\S) (?=\S)")
MAX_KNOWN = 500_000


def safe_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts in order, without the spaces between them, and
    where each text's parts begin (one entry more than texts)."""
    doubtful = pc.match_substring_regex(texts, DOUBTFUL)
    lists = pc.split_pattern(texts, " ")
    if pc.any(doubtful).as_py():
        lists = pc.if_else(doubtful, pa.array([SAFE.split(t.as_py()) if d.as_py() else [] for t, d in zip(texts, doubtful)], pa.list_(pa.string())), lists)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), bounds - bounds[0]


class Counter:
    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def of_parts(self, parts: list[str]) -> np.ndarray:
        """Tokens in each part; parts are distinct."""
        if len(self.known) + len(parts) > MAX_KNOWN:
            self.known.clear()
        new = [part for part in parts if part not in self.known]
        for start in range(0, len(new), 20_000):
            some = new[start : start + 20_000]
            self.known.update(zip(some, map(len, self.tokenizer.encode_batch_fast(some, add_special_tokens=False))))
        return np.fromiter((self.known[part] for part in parts), np.int64, len(parts))

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        parts, bounds = safe_parts(texts)
        # every part but a text's first has the space before it
        first = np.zeros(len(parts), bool)
        first[bounds[:-1]] = True
        total = np.zeros(len(parts), np.int64)
        for chosen, space in ((first, ""), (~first, " ")):
            coded = parts.filter(pa.array(chosen)).dictionary_encode()
            total[chosen] = self.of_parts([space + part for part in coded.dictionary.to_pylist()])[coded.indices.to_numpy()]
        return np.add.reduceat(total, bounds[:-1])


@kept_for_stage
def counter(spec: str) -> Counter:
    return Counter(spec)


def count_tokens(text: Column, path: str) -> Column:
    """Tokens of each text under the vocabulary file ``path``, without added
    special tokens; special strings inside texts count as the library's
    default has it."""
    spec = read_spec(path)

    @arrow_function("long")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([counter(spec).of_texts(part) for part in portions(texts)] or [np.zeros(0, np.int64)]))

    return counts(text)
