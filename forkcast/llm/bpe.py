"""Byte-pair encoding and decoding from a vocabulary file.

Encoding keeps a word's symbols in a doubly linked list and its possible
merges in a priority queue ordered by merge rank; entries whose symbols have
changed since are skipped. Decoding joins the vocabulary's strings.

The file is the JSON form of the ``tokenizers`` library for a lower-casing
vocabulary with word ends, and ids equal that library's. Characters newer than
Python's Unicode table are normalised and split by the library itself, as its
own table may be of another age. Null and empty texts have no ids; their decoded text is empty. Texts of any length are
encoded whole, word by word.
"""

from __future__ import annotations

import array
import functools
import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from tokenizers import Tokenizer

from forkcast.llm.words import WordCodes, arrow_function, kept_for_stage, lists_at, portions


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where printable, else the next from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Codec:
    """A vocabulary and its merge ranks, with encoding and decoding."""

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec)
        spec = json.loads(spec)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocabulary: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"])
        self.around_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = byte_symbols()
        self.bytes = {symbol: byte for byte, symbol in enumerate(self.symbols)}
        strings = [""] * (1 + max([*self.vocabulary.values(), *self.special.values()]))
        for string, i in [*self.vocabulary.items(), *self.special.items()]:
            strings[i] = string + " "
        self.strings = pa.array(strings)
        self.words = WordCodes(self.encode_words)
        self.merged = functools.lru_cache(200_000)(self.merge)

    def merge(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece, by merging its lowest-ranked neighbours first."""
        text = [self.symbols[b] for b in piece.encode()]
        text[-1] += self.end
        size = len(text)
        left, right = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []
        for i in range(size - 1):
            rank = self.ranks.get((text[i], text[i + 1]))
            if rank is not None:
                queue.append((rank, i, text[i], text[i + 1]))
        heapq.heapify(queue)
        while queue:
            _, i, first, second = heapq.heappop(queue)
            j = right[i]
            if text[i] != first or j >= size or text[j] != second:
                continue  # stale: one of the two has been merged since
            text[i], text[j] = first + second, ""
            right[i] = right[j]
            if right[j] < size:
                left[right[j]] = i
            for a, b in ((left[i], i), (i, right[i])):
                if a >= 0 and b < size and (rank := self.ranks.get((text[a], text[b]))) is not None:
                    heapq.heappush(queue, (rank, a, text[a], text[b]))
        return tuple(self.vocabulary[s] for s in text if s in self.vocabulary)

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for part in self.around_special.split(word) if "<" in word else (word,):
            if part in self.special:
                ids.append(self.special[part])
                continue
            for piece in self.split(part):
                ids += self.merged(piece)
        return ids

    def split(self, part: str) -> list[str]:
        """The pieces of a normalised word, within which symbols merge."""
        if not part.isascii() and any(unicodedata.category(c) == "Cn" for c in part):
            split = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
            return [bytes(self.bytes[c] for c in piece).decode() for piece, _ in split]
        part = unicodedata.normalize("NFC", part)
        # a capital sigma has the same lower case wherever it stands
        return self.pieces.findall(part.replace("Σ", "σ").lower())

    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        return (array.array("i", self.encode_word(word)).tobytes() for word in words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids, one per text."""
        return lists_at(*map(np.asarray, self.words.of_texts(texts)))

    def decode(self, ids: pa.Array) -> list[bytes]:
        """UTF-8 texts, one per list of ids: vocabulary strings with a space
        between."""
        taken = self.strings.take(ids.flatten())
        ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(taken) + 1]
        bounds = ends[ids.offsets.to_numpy() - ids.offsets[0].as_py()].tolist() if len(taken) else [0] * (len(ids) + 1)
        data = taken.buffers()[2].to_pybytes() if len(taken) else b""
        return [data[a : max(a, b - 1)] for a, b in zip(bounds, bounds[1:])]


@kept_for_stage
def codec(spec: str) -> Codec:
    return Codec(spec)


def read_spec(path: str) -> str:
    """A vocabulary file's text, which travels with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, path: str) -> Column:
    """Ids of each text (``array<int>``) under the vocabulary file ``path``."""
    spec = read_spec(path)

    @arrow_function("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([codec(spec).encode(part) for part in portions(texts)] or [pa.array([], pa.list_(pa.int32()))])

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text that each list of ids stands for."""
    spec = read_spec(path)

    @arrow_function("string")
    def texts(lists: pa.Array) -> pa.Array:
        return pa.array([t.decode() for t in codec(spec).decode(lists.fill_null([]))], pa.string())

    return texts(ids)


def round_trip_digests(text: Column, path: str) -> Column:
    """Encode and decode each text and keep only digests: the number of ids,
    and SHA-256 of the ids (little-endian, 32 bits each) and of the decoded
    text. For comparing encoders without moving ids and texts about."""
    spec = read_spec(path)

    @arrow_function("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pa.Array) -> pa.Array:
        counts, of_ids, of_texts = [], [], []
        for part in portions(texts, 4 << 20):
            ids = codec(spec).encode(part)
            flat, bounds = ids.flatten().to_numpy().astype("<u4").tobytes(), ids.offsets.to_numpy().astype(np.int64)
            counts += np.diff(bounds).tolist()
            at = (bounds * 4).tolist()
            of_ids += [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(at, at[1:])]
            of_texts += [hashlib.sha256(t).hexdigest() for t in codec(spec).decode(ids)]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"],
        )

    return digests(text)
