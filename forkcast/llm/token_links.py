"""How the tokens of two vocabularies overlap, in each text and in the corpus.

Both tokenizers encode the same bytes, so their tokens can be laid side by
side. Where both end a token, a group ends; inside a group each token of one
side is linked with those of the other whose bytes it shares. How often a pair
of ids is linked in the whole corpus tells which ids stand for each other.

Pairs are counted as in an external sort. Each block of documents keeps its
pair-document records compressed and hands out sorted runs of its pairs, dealt
by their last digits, so that the pairs of a very common id spread over tasks.
A task merges one digit's runs with a heap: equal pairs meet there whatever
their block, their count goes back to every run, and as the second side's id
leads the order, an id's highest count is known when the next id begins.

One vocabulary is byte-level (the ``tokenizers`` library), the other one of
pieces with bytes to fall back on (``sentencepiece``). Texts are read with a
space before them. Null and empty texts have no tokens, nor has a text that
one of the two can't give back exactly. Every row counts by itself.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.bpe import byte_symbols, read_spec
from forkcast.llm.token_counts import safe_parts
from forkcast.llm.words import kept_for_stage, lists_at, portions, release_memory
from forkcast.session import run_folder, ship_package

BLOCK_BYTES = 8 << 20
PORTION_BYTES = 4 << 20
MAX_RADIX = 4096


def joined(strings: pa.Array, of: np.ndarray, size: int, separator: str) -> pa.Array:
    """Strings that belong to the same of ``size`` places (ascending), joined."""
    return pc.binary_join(lists_at(strings, np.searchsorted(of, np.arange(size + 1))), separator)


class Aligner:
    """Links within parts of texts, each different part being encoded once."""

    def __init__(self, spec: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(spec)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            bytes_a[i] = bytes(byte[c] for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        self.bytes = [pa.array(side, pa.binary()) for side in (bytes_a, bytes_b)]
        self.sizes = [np.array(list(map(len, side))) for side in (bytes_a, bytes_b)]
        self.names = pa.array(map(str, range(max(len(bytes_a), len(bytes_b)))))
        self.size_a, self.size_b = len(bytes_a), len(bytes_b)

    def encode(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Both sides' ids in order, and the part that each belongs to."""
        a = [e.ids for e in self.a.encode_batch_fast([f" {part}" for part in parts], add_special_tokens=False)]
        sides = []
        for ids in (a, self.b.encode(parts, num_threads=1)):
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            sides.append((np.fromiter(itertools.chain.from_iterable(ids), np.int64, sizes.sum()), np.repeat(np.arange(len(ids)), sizes)))
        return sides

    def lossless(self, parts: list[str], sides: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Which parts both sides give back byte by byte."""
        texts = pc.binary_join_element_wise("", pa.array(parts, pa.string()), " ").cast(pa.binary())
        sizes = pc.binary_length(texts).to_numpy()
        found = [np.bincount(of, weights=size[ids], minlength=len(parts)) for size, (ids, of) in zip(self.sizes, sides)]
        same = (found[0] == sizes) & (found[1] == sizes)
        whole = b"".join(texts.filter(pa.array(same)).to_pylist())
        ends, sizes = np.cumsum(sizes[same]).tolist(), sizes[same].tolist()
        alike = np.ones(len(ends), bool)
        for table, (ids, of) in zip(self.bytes, sides):
            given = table.take(pa.array(ids[same[of]])).buffers()[2]
            data = given.to_pybytes() if whole else b""
            if data[: len(whole)] != whole:
                alike &= [data[end - n : end] == whole[end - n : end] for end, n in zip(ends, sizes)]
        same[same] = alike
        return same

    def of_parts(self, parts: list[str]) -> tuple[np.ndarray, list[np.ndarray], pa.Array, np.ndarray]:
        """Of each part: whether both sides give it back; its numbers of tokens
        (both sides), groups and links; its groups. Then all links in order, as
        numbers led by the second side's id."""
        n, sides = len(parts), self.encode(parts)
        same = self.lossless(parts, sides)
        sides = [(ids[same[of]], of[same[of]]) for ids, of in sides]
        (a, part_a), (b, part_b) = sides
        end_a, end_b = (np.cumsum(size[ids]) for size, (ids, _) in zip(self.sizes, sides))
        # Bytes between two ends next to each other lie in one token of each
        # side, and in no other such stretch do the two meet.
        ends = np.concatenate([end_a, end_b])
        ends.sort(kind="stable")
        ends = ends[np.flatnonzero(np.diff(ends, prepend=0))]
        link_a, link_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        both = np.intersect1d(end_a, end_b, assume_unique=True)
        part_group = part_a[np.searchsorted(end_a, both)]
        texts = [joined(self.names.take(pa.array(ids)), np.searchsorted(both, end), len(both), ",") for ids, end in ((a, end_a), (b, end_b))]
        groups = joined(pc.binary_join_element_wise(*texts, "|"), part_group, n, ";")
        counts = [np.bincount(of, minlength=n) for of in (part_a, part_b, part_group, part_a[link_a])]
        return same, counts, groups, b[link_b] * self.size_a + a[link_a]

    def of_texts(self, texts: pa.Array) -> tuple[dict[str, pa.Array], np.ndarray, np.ndarray]:
        """Counts and groups of each text; all links, and each one's text."""
        parts, bounds = safe_parts(texts)
        coded = parts.dictionary_encode()
        same, counts, groups, links = self.of_parts(coded.dictionary.to_pylist())
        codes = coded.indices.to_numpy()
        whole = np.minimum.reduceat(same[codes], bounds[:-1]) & (pc.binary_length(texts).to_numpy(zero_copy_only=False) > 0)
        sums = [np.add.reduceat(n[codes], bounds[:-1]) * whole for n in counts]
        described = pc.if_else(pa.array(whole), pc.binary_join(lists_at(groups.take(coded.indices), bounds), ";"), "")
        of_parts = lists_at(pa.array(links), np.append(0, np.cumsum(counts[3])))
        of_text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(bounds)), counts[3][codes])
        kept = whole[of_text]
        named = {name: pa.array(n) for name, n in zip(("n_a", "n_b", "n_groups", "n_links"), sums)}
        return named | {"groups": described}, of_parts.take(coded.indices).flatten().to_numpy()[kept], of_text[kept]


@kept_for_stage
def aligner(spec: str, pieces: bytes) -> Aligner:
    return Aligner(spec, pieces)


def packed(numbers: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


TEXT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "groups")
RUN = "block long, digit int, size int, pairs binary, counts binary"


def merged_counts(runs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Merge sorted runs of pairs with a heap. Returns for each run the total
    count of each of its pairs, then all different pairs and their totals."""
    k = len(runs)

    def numbered(run: np.ndarray, i: int) -> Iterator[int]:
        for start in range(0, len(run), 4096):
            yield from (run[start : start + 4096] * k + i).tolist()

    sizes = [len(run) for run in runs]
    merged = np.fromiter(heapq.merge(*(numbered(run, i) for i, run in enumerate(runs))), np.int64, sum(sizes))
    at = np.argsort(merged % k, kind="stable")  # where each run's pairs went
    pairs, first = np.unique(merged // k, return_index=True)
    count = np.empty(len(merged), np.int64)
    count[at] = np.concatenate(counts)
    totals = np.add.reduceat(count, first)
    back = np.repeat(totals, np.diff(np.append(first, len(merged))))[at]
    return np.split(back, np.cumsum(sizes)[:-1]), pairs, totals


def link_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, id_column: str = "doc_id", text_column: str = "text", digests: bool = False) -> DataFrame:
    """Align each text's tokens under the vocabulary files ``bytes_path`` (A)
    and ``pieces_path`` (B).

    Returns a row per document: its id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``groups`` (ids of both sides, ``a1,a2|b1;a3|b2,b3``),
    ``n_best``, the links whose pair is the commonest of its B id in the corpus
    (ties included), and ``count_sum``, the corpus-wide counts of its links'
    pairs added up. With ``digests``, ``groups`` holds the SHA-256 of that text
    (empty where there are no tokens), for comparisons that needn't move it."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "token-links")
    ship_package(spark)
    spec = read_spec(bytes_path)
    with open(pieces_path, "rb") as file:
        pieces = file.read()
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    # As many digits as there are parts of the input, so a task's share of the
    # pairs stays the same.
    radix = min(MAX_RADIX, max(1, docs.rdd.getNumPartitions()))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block(parts: list[tuple]) -> Iterator[pa.RecordBatch]:
            ids, columns, records, counts = zip(*parts)
            n_texts = np.cumsum([0, *map(len, ids)])
            text = np.concatenate([r[0] + before for r, before in zip(records, n_texts)])
            pairs, at = np.unique(np.concatenate([r[1] for r in records]), return_inverse=True)
            count = np.concatenate(counts)
            totals = np.bincount(at, weights=count, minlength=len(pairs)).astype(np.int64)
            one = lambda name: pa.ListArray.from_arrays(pa.array([0, n_texts[-1]], pa.int32()), pa.concat_arrays([c[name] for c in columns]))
            stored = [pa.array([packed(x)], pa.binary()) for x in (pairs, text, at, count)]
            rows = [pa.array([number]), pa.nulls(1, pa.int32()), pa.array([len(pairs)], pa.int32()), stored[0], pa.nulls(1, pa.binary())]
            texts = [pa.ListArray.from_arrays(pa.array([0, n_texts[-1]], pa.int32()), pa.concat_arrays(ids)), *map(one, TEXT_COLUMNS)]
            yield pa.RecordBatch.from_arrays([*rows, *texts, pa.array([len(text)]), *stored[1:]], names)
            digit = pairs % radix
            order = np.argsort(digit, kind="stable")
            bounds = np.searchsorted(digit[order], np.arange(radix + 1))
            chosen = [(d, order[a:b]) for d, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            runs = [pa.array([number] * len(chosen), pa.int64()), pa.array([d for d, _ in chosen], pa.int32()), pa.array([len(o) for _, o in chosen], pa.int32())]
            runs += [pa.array([packed(values[o]) for _, o in chosen], pa.binary()) for values in (pairs, totals)]
            yield pa.RecordBatch.from_arrays([*runs, *(pa.nulls(len(chosen), field.type) for field in [*texts, pa.array([0]), *stored[1:]])], names)

        for batch in batches:
            done = 0
            for texts in portions(batch.column(1), PORTION_BYTES):
                if held and size + texts.nbytes > BLOCK_BYTES:
                    yield from block(held)
                    number, held, size = number + 1, [], 0
                    release_memory()
                tool = aligner(spec, pieces)
                columns, links, of_text = tool.of_texts(texts)
                if digests:
                    columns["groups"] = pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in columns["groups"].to_pylist()], pa.string())
                # Pair-document records: each pair once a text, with its count.
                records, count = np.unique(of_text * (tool.size_a * tool.size_b) + links, return_counts=True)
                ids = batch.column(0).take(pa.array(np.arange(done, done + len(texts))))
                held.append((ids, columns, np.divmod(records, tool.size_a * tool.size_b), count))
                done += len(texts)
                size += texts.nbytes
        if held:
            yield from block(held)
            held.clear()
            release_memory()

    of_texts = f"ids array<{kind}>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>"
    schema = f"{RUN}, {of_texts}, n_records long, record_texts binary, record_pairs binary, record_counts binary"
    names = [part.split()[0] for part in schema.split(", ")]
    docs.mapInArrow(blocks, schema).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    stored = spark.read.schema(schema).parquet(f"{folder}/blocks")
    size_a = aligner(spec, pieces).size_a
    size_b = aligner(spec, pieces).size_b

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task over runs sorted by digit: totals for each run, and for each
        B id the highest count among the digit's pairs."""

        def rows(digit: int, runs: list[tuple]) -> Iterator[pa.RecordBatch]:
            back, pairs, totals = merged_counts([unpacked(p, n) for _, n, p, _ in runs], [unpacked(c, n) for _, n, _, c in runs])
            first = np.flatnonzero(np.diff(pairs // size_a, prepend=-1))
            best = [pa.array(pairs[first] // size_a), pa.array(np.maximum.reduceat(totals, first))]
            yield pa.RecordBatch.from_arrays([pa.array([run[0] for run in runs]), pa.array([digit] * len(runs), pa.int32()), pa.array([packed(b) for b in back], pa.binary()), pa.nulls(len(runs), pa.int64()), pa.nulls(len(runs), pa.int64())], ["of", "digit", "totals", "b", "top"])
            yield pa.RecordBatch.from_arrays([pa.nulls(len(first), pa.int64()), pa.nulls(len(first), pa.int32()), pa.nulls(len(first), pa.binary()), *best], ["of", "digit", "totals", "b", "top"])

        now, held = None, []
        for batch in batches:
            for block, digit, *run in zip(*(column.to_pylist() for column in batch.columns)):
                if held and digit != now:
                    yield from rows(now, held)
                    held = []
                now = digit
                held.append((block, *run))
        if held:
            yield from rows(now, held)
            release_memory()

    runs = stored.where("digit is not null").select(*(part.split()[0] for part in RUN.split(", ")))
    merged = runs.repartition(radix, "digit").sortWithinPartitions("digit").mapInArrow(merge, "of long, digit int, totals binary, b long, top long")
    merged.write.option("compression", "zstd").parquet(f"{folder}/merged")
    merged = spark.read.parquet(f"{folder}/merged")
    # One number for each id of the vocabulary at most.
    b, top = (column.to_numpy() for column in merged.where("b is not null").groupBy("b").agg(F.max("top").alias("top")).toArrow().columns)
    highest = np.zeros(size_b, np.int64)
    highest[b] = top

    def finish(block: pa.Table, totals: pa.Table) -> pa.Table:
        row = {name: block.column(name)[0] for name in block.column_names}
        size, n = row["size"].as_py(), row["n_records"].as_py()
        pairs = unpacked(row["pairs"].as_py(), size)
        text, at, count = (unpacked(row[f"record_{name}"].as_py(), n) for name in ("texts", "pairs", "counts"))
        total, digits = np.zeros(size, np.int64), pairs % radix
        order = np.argsort(digits, kind="stable")
        bounds = np.searchsorted(digits[order], np.arange(radix + 1))
        for digit, some in zip(totals.column("digit").to_pylist(), totals.column("totals").to_pylist()):
            places = order[bounds[digit] : bounds[digit + 1]]
            total[places] = unpacked(some, len(places))
        is_best = total == highest[pairs // size_a]
        sums = np.zeros((2, len(row["ids"])), np.int64)
        first = np.flatnonzero(np.diff(text, prepend=-1))  # records lie text by text
        if len(first):
            sums[:, text[first]] = [np.add.reduceat(count * is_best[at], first), np.add.reduceat(count * total[at], first)]
        release_memory()
        columns = {"id": row["ids"].values} | {name: row[name].values for name in TEXT_COLUMNS}
        return pa.table(columns | {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})

    result = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    blocks_alone = stored.where("digit is null").drop("digit", "counts")
    found = blocks_alone.groupBy("block").cogroup(merged.where("of is not null").select("of", "digit", "totals").groupBy("of")).applyInArrow(finish, result)
    return found.withColumnRenamed("id", id_column)
