"""Language-model scores of texts by context-tree weighting over bytes.

A text is a sequence of tokens: its lower-cased words, then one end token.
A word is its bytes and a closing space. Each byte is eight binary choices,
and each choice is predicted from the bytes before it in the running text, at
all depths from none to ``DEPTH`` at once. Every node of the context tree
keeps a Krichevsky-Trofimov estimate; a node's weighted probability is the
even mix of its own and the product of its children's, which gives the weight
of each depth. The probabilities of all token sequences add up to one.

Contexts reach over the spaces between words, so the order of words counts,
but never beyond a text's start. Texts are kept as numbered words in blocks.
Each block counts its different contexts before they are shuffled, and the
tree grows in separate subtrees, its size following the corpus. Only its top,
of bounded size, and two totals pass through the driver.

Null and empty texts consist of the end token. Each row is scored by itself,
whatever its id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.words import portions, release_memory, split_words
from forkcast.session import run_folder, ship_package

DEPTH = 5
BLOCK_BYTES = 28 << 20
END = "\n"
WORDS_AT_ONCE = 250_000


def running_text(codes: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in order, with the end token (0) before the
    first and after each, and where each text begins."""
    ends = np.cumsum(n_words, dtype=np.int64)
    return np.insert(codes, np.append(0, ends), 0), ends - n_words + np.arange(1, len(ends) + 1)


def byte_contexts(words: pa.Array, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of a running text one number: the ``DEPTH`` bytes before
    it, the latest lowest, then the byte itself. The end of the text before is
    the first byte seen, what lies before it is zero. Also where each token's
    bytes begin. Works on some tokens at a time to save memory."""
    closed = pa.concat_arrays([words.slice(0, 1), pc.binary_join_element_wise(words.slice(1), "", " ")])
    for first in range(1, len(tokens), WORDS_AT_ONCE):
        lead = min(first, DEPTH)  # as many tokens have at least as many bytes
        part = tokens[first - lead : first + WORDS_AT_ONCE]
        taken = closed.take(pa.array(part))
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(taken).to_numpy(), dtype=np.int64)))
        data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(taken)], pa.int32()), taken), "")[0].as_buffer(), np.uint8)
        key = np.zeros(len(data), np.int64)
        for back in range(DEPTH, -1, -1):
            key <<= 8
            key[back:] |= data[: max(len(data) - back, 0)]
        begins = bounds[1:][part == 0]
        for place in range(DEPTH - 1):
            at = begins + place
            key[at[at < len(key)]] &= (1 << 8 * (place + 2)) - 1
        yield key[bounds[lead] :], bounds[lead:-1] - bounds[lead]


def count_contexts(words: pa.Array, tokens: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers of :func:`byte_contexts`, sorted, and how often
    each occurs in tokens to learn from."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pair, n = map(np.concatenate, zip(*parts))
        order = np.argsort(pair, kind="stable")  # of sorted runs: a merge
        pair, n = pair[order], n[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        return pair[first], np.add.reduceat(n, first)

    runs, done = [], 1
    for key, starts in byte_contexts(words, tokens):
        key <<= 1
        key |= np.repeat(learn[done : done + len(starts)], np.diff(np.append(starts, len(key))))
        done += len(starts)
        key.sort()
        first = np.flatnonzero(np.diff(key, prepend=-1))
        runs.append(merged([(key[first] >> 1, np.diff(np.append(first, len(key))) * (key[first] & 1))]))
        while len(runs) > 1 and len(runs[-2][0]) < 2 * len(runs[-1][0]):
            runs[-2:] = [merged(runs[-2:])]
    return merged(runs)


def pack_codes(codes: np.ndarray) -> bytes:
    """Word numbers, compressed by byte place: they are most of what is
    stored and shuffled."""
    return pa.compress(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_codes(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view("<u4").ravel()


def pack_words(words: pa.Array) -> bytes:
    """Words, which hold no spaces, compressed together. As an array each would
    take a place and padding besides its bytes."""
    return pa.compress(pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_buffer(), "zstd", asbytes=True)


def unpack_words(data: bytes, size: int) -> pa.Array:
    text = pa.StringArray.from_buffers(1, pa.array([0, size], pa.int32()).buffers()[1], pa.decompress(data, size, "zstd"))
    return pc.split_pattern(text, " ").values


def packed_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with their words and counts packed, to be shuffled."""
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            words, counts = one.column("words")[0].values, one.column("counts")[0].values
            size = pc.sum(pc.binary_length(words)).as_py() + len(words) - 1
            packed = {"words": pa.array([pack_words(words)], pa.binary()), "words_size": pa.array([size], pa.int32()), "counts": pa.array([pack_codes(counts.to_numpy())], pa.binary())}
            yield pa.RecordBatch.from_pydict({name: one.column(name) for name in ("block", "ids", "n_words", "codes")} | packed)
            release_memory()


def to_blocks(docs: DataFrame) -> DataFrame:
    """Rows ``id, text, learn`` as blocks of numbered words. ``counts`` has
    how often each word occurs in texts to learn from."""
    kind = docs.schema["id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block(parts: list[tuple]) -> pa.RecordBatch:
            ids, words, n_words, learn = zip(*parts)
            n_words, learn = np.concatenate(n_words), np.concatenate(learn)
            coded = pa.chunked_array([pa.array([END]), *words]).dictionary_encode()
            codes, words = np.concatenate([chunk.indices.to_numpy() for chunk in coded.chunks])[1:], coded.chunk(0).dictionary
            counts = np.bincount(codes[np.repeat(learn, n_words)], minlength=len(words))
            counts[0] = learn.sum()
            one = lambda values, of: pa.array([values], pa.list_(of))
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(learn)], pa.int32()), pa.concat_arrays(ids)), one(learn, pa.bool_()), one(n_words, pa.int32()), pa.array([pack_codes(codes)], pa.binary()), pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), one(counts, pa.int64())],
                ["block", "ids", "learn", "n_words", "codes", "words", "counts"],
            )

        for batch in batches:
            done = 0
            for texts in portions(batch.column(1)):
                if held and size + texts.nbytes > BLOCK_BYTES:
                    yield block(held)
                    number, held, size = number + 1, [], 0
                    release_memory()
                words, bounds = split_words(pc.ascii_lower(texts))
                these = pa.array(np.arange(done, done + len(texts)))
                # taken, not sliced: a slice would keep the batch's texts
                held.append((batch.column(0).take(these), words, np.diff(bounds), batch.column(2).take(these).to_numpy(zero_copy_only=False)))
                done += len(texts)
                size += texts.nbytes
        if held:
            yield block(held)
            held.clear()
            release_memory()

    return docs.mapInArrow(blocks, f"block long, ids array<{kind}>, learn array<boolean>, n_words array<int>, codes binary, words array<string>, counts array<long>")


def context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block, pair, n`` for each block's different contexts."""

    def rows(block: pa.Scalar, learn: np.ndarray, n_words: np.ndarray, codes: bytes, words: pa.Array) -> pa.RecordBatch:
        tokens, _ = running_text(unpack_codes(codes, int(n_words.sum())), n_words)
        pairs, n = count_contexts(words, tokens, np.append(False, np.repeat(learn, n_words + 1)))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block.as_py())), pa.array(pairs), pa.array(n)], ["block", "pair", "n"])

    for batch in batches:
        for block, learn, n_words, codes, words in zip(*batch.columns):
            yield rows(block, learn.values.to_numpy(zero_copy_only=False), n_words.values.to_numpy(), codes.as_py(), words.values)
            release_memory()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, brought back by the recurrence."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + i) for i in range(8))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence's bits."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def choices(pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight binary choices of each pair's byte: their places in the
    byte's binary tree (1 to 255) and what was chosen."""
    byte = (pair & 255)[:, None]
    return (256 | byte) >> np.arange(8, 0, -1), byte >> np.arange(7, -1, -1) & 1


class Level:
    """All nodes of one depth: their own estimates, mixed with those below."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        own = log_estimate(zeros, ones)
        self.one = (ones + 0.5) / (zeros + ones + 1)
        self.mixed = own if below is None else np.logaddexp(own, below) - np.log(2)
        self.weight = np.ones(len(own)) if below is None else np.exp(own - self.mixed) / 2


# The tree is cut at contexts of this many bytes: the many subtrees below grow
# in separate tasks, and none of them holds a whole common shorter context.
CUT = 3
GROW_PAIRS = 100_000


def grow(pair: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """What whole subtrees predict for each of a pair's choices, which root
    each choice belongs to, and the roots: context and choice (sorted), zeros,
    ones, mixed log probability."""
    node, bit = choices(pair)
    times, ones = np.repeat(n, 8).astype(float), (n[:, None] * bit).ravel().astype(float)
    levels, below = [], None
    for depth in range(DEPTH, CUT - 1, -1):
        key = ((pair >> 8 & (1 << 8 * depth) - 1)[:, None] << 8 | node).ravel()
        keys, first, which = np.unique(key, return_index=True, return_inverse=True)
        if levels:
            below = np.bincount(which[child], weights=levels[-1][0].mixed, minlength=len(keys))
        one = np.bincount(which, weights=ones)
        zero = np.bincount(which, weights=times) - one
        levels.append((Level(zero, one, below), which))
        child = first
    predicted, left = np.zeros(len(times)), np.ones(len(times))
    for level, of in reversed(levels):
        predicted += left * (level.weight * level.one)[of]
        left *= 1 - level.weight[of]
    return predicted.reshape(-1, 8), which.reshape(-1, 8), (keys, zero, one, levels[-1][0].mixed)


def context_of(pair: np.ndarray | Column) -> np.ndarray | Column:
    """The subtree of a pair, or of a root given as ``-1 - place``."""
    if isinstance(pair, Column):
        return F.when(pair < 0, F.shiftright(-1 - pair, 8)).otherwise(F.shiftright(pair, 8).bitwiseAND(F.lit((1 << 8 * CUT) - 1)))
    return np.where(pair < 0, -1 - pair >> 8, pair >> 8 & (1 << 8 * CUT) - 1)


def whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Rows sorted by :func:`context_of` their first column, in portions that
    split no subtree."""
    held, count = [], 0
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        count += batch.num_rows
        if count >= GROW_PAIRS:
            columns = [np.concatenate(parts) for parts in zip(*held)]
            context = context_of(columns[0])
            whole = int(np.searchsorted(context, context[-1]))  # the last one may go on
            if whole:
                yield [column[:whole] for column in columns]
                release_memory()
            held, count = [[column[whole:] for column in columns]], 0
    if held:
        yield [np.concatenate(parts) for parts in zip(*held)]
        release_memory()


TREE = "pair long, n long, place long, zeros double, ones double, mixed double"


def subtree_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows ``pair, n`` as they come, and a row per choice at the subtrees' roots."""
    names = [part.split()[0] for part in TREE.split(", ")]
    for pair, n in whole_subtrees(batches):
        roots = grow(pair, n)[2]
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n), pa.nulls(len(pair), pa.int64()), *(pa.nulls(len(pair), pa.float64()) for _ in range(3))], names)
        yield pa.RecordBatch.from_arrays([pa.nulls(len(roots[0]), pa.int64()), pa.nulls(len(roots[0]), pa.int64()), *map(pa.array, roots)], names)


def middle_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Estimates of the nodes that join subtrees, from ``place, zeros, ones, below``."""
    for batch in batches:
        place, zeros, ones, below = (column.to_numpy() for column in batch.columns)
        level = Level(zeros, ones, below)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (place, zeros, ones, level.mixed, level.weight, level.one)], ["place", "zeros", "ones", "mixed", "weight", "one"])


def subtree_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``pair, log_p``, from rows ``pair, n, left``. Those of a root have as
    ``n`` what its shorter contexts predict, and in ``left`` their rest."""
    for pair, n, left in whole_subtrees(batches):
        at = pair < 0
        order = np.argsort(-1 - pair[at])  # as grow() has them
        above, left, pair = n[at][order], left[at][order], pair[~at]
        predicted, root, _ = grow(pair, n[~at])
        one = above[root] + left[root] * predicted
        chosen = np.where(choices(pair)[1] == 1, one, 1 - one)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(np.log10(chosen).sum(axis=1).astype(np.float32))], ["pair", "log_p"])


def low_bytes(column: str, size: int) -> Column:
    return F.col(column).bitwiseAND(F.lit((1 << 8 * size) - 1))


def code_lengths(pairs: DataFrame) -> DataFrame:
    """``pair, log_p``: the weighted probability (log10) of each pair's byte
    in its context, from rows ``pair, n``. Lengths are single precision, as
    they are most of what is shuffled; texts add them up in double.

    Subtrees grow twice: first for their roots alone, from which all shorter
    contexts follow, then for the lengths. That stores less than keeping what
    each subtree predicts."""
    spark, folder = pairs.sparkSession, run_folder(pairs.sparkSession, "context-tree")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    def by_subtree(rows: DataFrame) -> DataFrame:
        return rows.repartition(context_of(F.col("pair"))).sortWithinPartitions(context_of(F.col("pair")))

    tree = stored(by_subtree(pairs).mapInArrow(subtree_roots, TREE), "tree")
    pairs, roots = tree.where("pair is not null").select("pair", "n"), tree.where("place is not null").drop("pair", "n")
    joined = roots.groupBy(low_bytes("place", CUT).alias("place")).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("below"))
    middle = stored(joined.mapInArrow(middle_nodes, "place long, zeros double, ones double, mixed double, weight double, one double"), "middle")
    # The two top levels: at most 65,280 rows.
    top = middle.groupBy(low_bytes("place", 2).alias("place")).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("mixed").alias("below")).toArrow()
    place, zeros, ones, below = (column.to_numpy() for column in top.columns)
    context, node = place >> 8, place & 255
    first = Level(zeros, ones, below)
    root = Level(*(np.bincount(node, weights=w, minlength=256) for w in (zeros, ones, first.mixed)))
    sums, left = np.zeros(1 << 16), np.ones(1 << 16)
    sums[place] = (root.weight * root.one)[node] + (1 - root.weight[node]) * first.weight * first.one
    left[place] = (1 - root.weight[node]) * (1 - first.weight)

    def add_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, weight, one = (column.to_numpy() for column in batch.columns)
            low = at & 0xFFFF
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums[low] + left[low] * weight * one), pa.array(left[low] * (1 - weight))], ["place", "above", "left"])

    above = middle.select("place", "weight", "one").mapInArrow(add_top, "place long, above double, left double")
    known = roots.select("place", low_bytes("place", CUT).alias("low")).join(above.withColumnRenamed("place", "low"), "low")
    rows = pairs.select("pair", F.col("n").cast("double"), F.lit(0.0).alias("left")).union(known.select(-1 - F.col("place"), "above", "left"))
    return by_subtree(rows).mapInArrow(subtree_lengths, "pair long, log_p float")


def looked_up(key: np.ndarray, value: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key. Some are sorted at a time, each with its
    place in the low bits, since neighbours are found much faster."""
    found, places = np.empty(len(wanted)), np.arange(1 << 15)
    for start in range(0, len(wanted), len(places)):
        some = wanted[start : start + len(places)] << 15 | places[: len(wanted) - start]
        some.sort()
        found[start + (some & len(places) - 1)] = value[np.searchsorted(key, some >> 15)]
    return found


def score(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all texts with a model of those for which ``learn`` is true.

    Returns a row per document: its id, ``n_tokens``, ``n_known`` (tokens
    that occur in the texts learned from), ``train_tokens``, ``n_bytes``
    (tokens with their closing spaces), ``base_score`` (log10 probability
    under smoothed token frequencies), ``score`` (under the context tree)
    and ``bits_per_byte``, the code length of the context tree."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "word-blocks")
    ship_package(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    to_blocks(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("slot", "w")).select("block", "slot", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    words.groupBy("word").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("blocks")).write.option("compression", "zstd").parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    tokens_learned, distinct = vocabulary.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
    pairs = blocks.select("block", "learn", "n_words", "codes", "words").mapInArrow(context_rows, "block long, pair long, n long")
    model = code_lengths(pairs.groupBy("pair").agg(F.sum("n").alias("n")))
    # Most words occur in one block only, whose own count is then the total:
    # only the others are looked up.
    # Words have keys below zero, contexts their own numbers.
    values = words.join(vocabulary.where("blocks > 1"), "word").where("total != n").select(F.col("block").alias("of"), (-1 - F.col("slot").cast("long")).alias("key"), "total", F.lit(None).cast("float").alias("log_p"))
    values = values.union(pairs.select("block", "pair").join(model, "pair").select("block", "pair", F.lit(None).cast("long"), "log_p"))

    def scored(block: pa.Table, values: pa.Table) -> pa.Table:
        texts = scored_texts(block, values)
        release_memory()
        return texts

    def scored_texts(block: pa.Table, values: pa.Table) -> pa.Table:
        ids, n_words, codes, words, size, counts = (block.column(name)[0] for name in ("ids", "n_words", "codes", "words", "words_size", "counts"))
        words, n_words = unpack_words(words.as_py(), size.as_py()), n_words.values.to_numpy()
        tokens, begins = running_text(unpack_codes(codes.as_py(), int(n_words.sum())), n_words)
        total = unpack_codes(counts.as_py(), len(words)).astype(float)
        of_words = values.filter(pc.less(values.column("key"), 0))
        total[-1 - of_words.column("key").to_numpy()] = of_words.column("total").to_numpy()
        key, value = values.column("key").to_numpy(), values.column("log_p").to_numpy()
        order = np.argsort(key)[len(of_words) :]
        key, value = key[order], value[order].astype(float)
        base = np.log10((total + 0.5) / (tokens_learned + 0.5 * (distinct + 1)))
        # Summed text by text as the contexts come, so nothing else is as long as the block.
        model_score, n_bytes, base_score, n_known = (np.zeros(len(n_words)) for _ in range(4))
        done = 1
        for found, starts in byte_contexts(words, tokens):
            part = tokens[done : done + len(starts)]
            text = int(np.searchsorted(begins, done, side="right")) - 1
            cuts = begins[text + 1 : np.searchsorted(begins, done + len(starts))]
            cuts = np.append(done, cuts) - done
            these = slice(text, text + len(cuts))
            model_score[these] += np.add.reduceat(looked_up(key, value, found), starts[cuts])
            n_bytes[these] += np.diff(np.append(starts[cuts], len(found)))
            base_score[these] += np.add.reduceat(base[part], cuts)
            n_known[these] += np.add.reduceat((total > 0)[part], cuts, dtype=float)
            done += len(starts)
        out = {"id": ids.values, "n_tokens": n_words + 1, "n_known": n_known, "train_tokens": np.full(len(n_words), tokens_learned), "n_bytes": n_bytes, "base_score": base_score, "score": model_score, "bits_per_byte": -model_score / np.log10(2) / n_bytes}
        return pa.table({name: pc.cast(pa.array(column) if isinstance(column, np.ndarray) else column, pa.int64()) if name[:2] in ("n_", "tr") else column for name, column in out.items()})

    columns = f"id {kind}, n_tokens long, n_known long, train_tokens long, n_bytes long, base_score double, score double, bits_per_byte double"
    packed = blocks.mapInArrow(packed_blocks, f"block long, ids array<{kind}>, n_words array<int>, codes binary, words binary, words_size int, counts binary")
    return packed.groupBy("block").cogroup(values.groupBy("of")).applyInArrow(scored, columns).withColumnRenamed("id", id_column)
