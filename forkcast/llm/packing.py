"""Packing tokenized documents into training sequences of several lengths.

Documents go to the shortest context tier that holds them (256, 512, 1024 or
2048 tokens); longer ones first fill whole longest windows. Each tier's
windows start with its longest document; the gap takes the best-fitting
documents of the same or shorter tiers, and what gap is left takes the
beginning of one more document, whose rest goes back to its tier. So windows
are full, and most documents stay whole. The few tokens left at the end of
a task make sequences of falling powers of two, so nothing is padded.

Windows of a tier are numbered into step groups of equal token totals, so
that training steps which take one group each do the same work.

Packing happens inside the tasks that tokenize, without a shuffle, and a
task holds at most ``POOL_TOKENS`` tokens that wait for a place. A null or
empty text is a document of just its closing id. Ids may repeat or be null:
each row is a document of its own.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.bpe import byte_symbols, read_spec
from forkcast.llm.words import WordCodes, kept_for_stage, portions
from forkcast.session import ship_package

TIERS = (256, 512, 1024, 2048)
LONGEST = TIERS[-1]
POOL_TOKENS = 1 << 20
STEP_TOKENS = 1 << 16
TIER_GROUPS = 1 << 30  # each tier's own range of group numbers in a task
OUTPUT_ROWS = 4_000
PORTION = 4 << 20
LETTERS = re.compile("[A-Za-zªµºÀ-ÖØ-öø-ÿЀ-џ]+")
SIGNS = '!"#$%&()*+,-./:;=?@[]^_`{|}~'  # an apostrophe may begin a word's ending


class Piece(NamedTuple):
    length: int
    order: int
    start: int
    document: tuple  # its id, its ids as bytes


class Packer:
    """Packs documents as they come; ``rows`` collects the placed pieces."""

    def __init__(self, first_sequence: int):
        self.first, self.sequences, self.order, self.tokens = first_sequence, 0, 0, 0
        self.pool: list[list[Piece]] = [[] for _ in TIERS]
        self.placed = dict.fromkeys(TIERS, 0)  # tokens
        self.rows: list[tuple] = []

    def add(self, key: object, ids: bytes) -> None:
        document, size = (key, ids), len(ids) // 4
        whole = size - size % LONGEST
        for start in range(0, whole, LONGEST):
            self.close(LONGEST, [Piece(LONGEST, 0, start, document)])
        if size > whole:
            self.wait(Piece(size - whole, 0, whole, document))
        if self.tokens > POOL_TOKENS:
            self.pack(POOL_TOKENS // 2)

    def wait(self, piece: Piece) -> None:
        self.order += 1
        self.tokens += piece.length
        insort(self.pool[bisect_left(TIERS, piece.length)], piece._replace(order=self.order))

    def take(self, tier: int, at: int) -> Piece:
        piece = self.pool[tier].pop(at)
        self.tokens -= piece.length
        return piece

    def pack(self, most: int) -> None:
        """Fill windows until at most ``most`` tokens wait."""
        while self.tokens > most and self.tokens >= LONGEST:
            tier = max(range(len(TIERS)), key=lambda t: len(self.pool[t]) * TIERS[t])
            self.fill(TIERS[tier], tier)

    def fill(self, size: int, tier: int) -> None:
        pieces, gap = [], size
        while gap:
            best = next(((t, at - 1) for t in range(tier, -1, -1) if (at := bisect_right(self.pool[t], gap, key=lambda p: p.length))), None)
            if best:
                piece = self.take(*best)
            else:  # all that wait are longer than the gap: cut the shortest
                shortest = next(t for t in range(len(TIERS)) if self.pool[t])
                piece = self.take(shortest, 0)
                self.wait(piece._replace(start=piece.start + gap, length=piece.length - gap))
                piece = piece._replace(length=gap)
            pieces.append(piece)
            gap -= piece.length
        self.close(size, pieces)

    def finish(self) -> None:
        self.pack(LONGEST - 1)
        while self.tokens:
            size = 1 << (self.tokens.bit_length() - 1)
            self.fill(size, min(bisect_left(TIERS, size), len(TIERS) - 1))

    def close(self, size: int, pieces: list[Piece]) -> None:
        tier = TIERS[min(bisect_left(TIERS, size), len(TIERS) - 1)]
        group = TIERS.index(tier) * TIER_GROUPS + self.placed[tier] // STEP_TOKENS
        self.placed[tier] += size
        offset = 0
        for piece in pieces:
            key, ids = piece.document
            self.rows.append((key, piece.start, piece.length, ids[4 * piece.start : 4 * (piece.start + piece.length)], len(ids) // 4, self.first + self.sequences, offset, tier, self.first + group))
            offset += piece.length
        self.sequences += 1


PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context_length int, step_group long"
PIECE_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


class LibraryCodes(WordCodes):
    """Ids of words as the ``tokenizers`` library gives them.

    Most new words are runs of letters. Where the vocabulary's rules only put
    them into lower case, they go straight to the library's merging model,
    which takes a quarter of the time. Signs that the rules part from letters
    are words of their own, so that a word is encoded once whatever follows it."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__(self.encode_words, max_words=1_000_000)
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.symbols = dict(enumerate(byte_symbols()))
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        letters = "".join(c for c in map(chr, range(0x500)) if LETTERS.fullmatch(c))
        self.direct = self.pieces(letters) == [self.lowered(letters)] and not any(map(LETTERS.fullmatch, added))
        signs = [s for s in SIGNS if self.pieces(f"a{s}") == ["a", s] and not any(s in token for token in added)]
        self.sign_after_letter = f"([A-Za-z])([{''.join(map(re.escape, signs))}])" if signs else None

    def pieces(self, text: str) -> list[str]:
        """The parts of a text within which symbols merge."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def lowered(self, word: str) -> str:
        """A run of letters in lower case, a symbol for each byte."""
        word = word.lower()
        return word if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        for word in words:
            if self.direct and LETTERS.fullmatch(word):
                ids = [token.id for token in self.model.tokenize(self.lowered(word))]
            else:
                ids = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids
            yield array("I", ids).tobytes()

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.sign_after_letter:
            texts = pc.replace_substring_regex(texts, self.sign_after_letter, r"\1 \2")
        return super().of_texts(texts)


@kept_for_stage
def library_codes(spec: str) -> LibraryCodes:
    return LibraryCodes(spec)


def pack(docs: DataFrame, path: str, closing_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack every document into sequences.

    ``path`` is a vocabulary file whose tokenizer never joins characters
    across white space; ``closing_id`` ends each document. Returns a row per
    piece: the document's id, where the piece starts in it and its length,
    its ids (little-endian, 32 bits each), the document's token count, the
    sequence and the piece's offset in it, the tier and the step group.
    Sequence and group numbers are unique over all tasks."""
    ship_package(docs.sparkSession)
    spec = read_spec(path)
    closing = closing_id.to_bytes(4, "little")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 32)
        kind = None

        def batch() -> pa.RecordBatch:
            columns, packer.rows = list(zip(*packer.rows)), []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *PIECE_TYPES])], ["id", *[x.split()[0] for x in PIECE.split(", ")]])

        for rows in batches:
            kind, done = rows.column(0).type, 0
            for part in portions(rows.column(1), PORTION):
                ids, bounds = library_codes(spec).of_texts(part)
                data, at = ids.tobytes(), (4 * bounds).tolist()
                for key, a, b in zip(rows.column(0).slice(done, len(part)).to_pylist(), at, at[1:]):
                    packer.add(key, data[a:b] + closing)
                    if len(packer.rows) >= OUTPUT_ROWS:
                        yield batch()
                done += len(part)
        packer.finish()
        if packer.rows:
            yield batch()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(packed, f"id {kind}, {PIECE}").withColumnRenamed("id", id_column)
