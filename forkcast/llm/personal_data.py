"""Finding and masking personal data.

Fixed patterns find e-mail and IP addresses, payment cards and telephone
numbers. These seeds then teach lexical patterns: the words before and after
them. Every other token with a digit or an at sign is a possible identifier,
and patterns and instances form a graph: a pattern is as reliable as the
instances it surrounds, an instance as the reliable patterns it occurs in. A
few rounds of scoring on Spark spread the seeds' certainty over the patterns
around which seeds stand out, and those that score high turn the other tokens
they surround into findings of the seeds' kind.

Texts are searched whole, in linear time. Null and empty texts have no
findings. Positions are code points, ends exclusive.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.words import arrow_function
from forkcast.session import run_folder

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_SCORE = 0.8
MIN_ODDS = 4.0

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number's first digit only: if no address starts there, none starts later
# in the same number.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
POSSIBLE = re.compile(r"[^\x20\x09-\x0D]+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
NOT_DIGIT = re.compile(r"[^0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and not NOT_LOCAL.match(text, start - 1):
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(done, at + 1))


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def seeds(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of what the fixed patterns find, in order."""
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15]
    return found


def word_beside(text: str, at: int, step: int) -> str:
    """The nearest word before (-1) or after (1) a position, lower case and
    without punctuation around it; at most 60 characters away."""
    part = text[max(0, at - 60) : at] if step < 0 else text[at : at + 60]
    words = part.split()
    return (words[-1 if step < 0 else 0] if words else "").strip(".,;:!?()[]\"'=").lower()


def mentions(text: str, found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, str, str]]:
    """Seeds and possible identifiers with their surroundings: kind (-1 if
    unknown), start, end, the identifier and the pattern."""
    taken = sorted((a, b, kind) for kind, a, b in found)
    spots = [(a, b, kind) for a, b, kind in taken]
    i = 0
    for m in POSSIBLE.finditer(text):
        a, b = m.span()
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if (i == len(taken) or taken[i][0] >= b) and re.search("[0-9@]", m.group()):
            spots.append((a, b, -1))
    for a, b, kind in spots:
        left, right = word_beside(text, a, -1), word_beside(text, b, 1)
        if left or right:
            yield kind, a, b, text[a:b].strip(".,;:!?()[]\"'").lower(), f"{left} _ {right}"
        if left:
            yield kind, a, b, text[a:b].strip(".,;:!?()[]\"'").lower(), f"{left} _"


def scan(text: Column) -> Column:
    """A struct of each text's ``seeds`` and ``mentions``."""

    @arrow_function("seeds array<struct<kind:int,start:int,end:int>>, mentions array<struct<kind:int,start:int,end:int,instance:string,pattern:string>>")
    def scanned(texts: pa.Array) -> pa.Array:
        worth = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
        at = iter(texts.filter(worth))
        all_seeds, all_mentions = [], []
        for look in worth.to_pylist():
            text = next(at).as_py() if look else ""
            found = seeds(text) if look else []
            all_seeds.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            all_mentions.append([dict(zip(("kind", "start", "end", "instance", "pattern"), m)) for m in mentions(text, found)] if look else [])
        span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
        return pa.StructArray.from_arrays(
            [pa.array(all_seeds, pa.list_(pa.struct(span))), pa.array(all_mentions, pa.list_(pa.struct([*span, ("instance", pa.string()), ("pattern", pa.string())])))],
            ["seeds", "mentions"],
        )

    return scanned(text)


def supported_patterns(edges: DataFrame, folder: str) -> DataFrame:
    """``pattern, pattern_kind`` where seeds of one kind stand out.

    Their odds among the pattern's different instances must be ``MIN_ODDS``
    times those everywhere else, and the excess larger than chance gives to
    the best of all patterns. Both compare shares, so common words, which
    meet seeds more often the larger a table is, gain nothing from that."""
    spark = edges.sparkSession
    edges.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    everywhere = {row["kind"]: row["n"] for row in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect()}
    every = float(sum(everywhere.values()))
    seeds_of = F.when(F.col("kind") >= 0, F.struct("n", "kind"))
    patterns = counts.groupBy("pattern").agg(F.sum("n").alias("all"), F.max(seeds_of).alias("best")).where("best is not null")
    tried = 2 * math.log(max(patterns.count(), 1))
    here, size = F.col("best.n"), F.col("all")
    total = F.get(F.array(*[F.lit(float(everywhere.get(kind, 0))) for kind in range(len(KINDS))]), F.col("best.kind"))
    odds = (here + 0.5) / (size - here + 0.5) * (every - size - total + here + 0.5) / (total - here + 0.5)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    excess = 2 * (part(here, size * total / every) + part(size - here, size * (every - total) / every))
    return patterns.where((odds >= MIN_ODDS) & (excess > tried)).select("pattern", F.col("best.kind").alias("pattern_kind"))


def reliable_patterns(found: DataFrame) -> DataFrame:
    """``pattern, kind`` of the patterns to trust, from rows ``kind, instance,
    pattern``.

    Counts of equal rows come first, so a pattern or instance with many
    mentions is one row per partner in every later step."""
    spark = found.sparkSession
    folder = run_folder(spark, "patterns")
    edges = found.groupBy("pattern", "instance").agg(F.count(F.lit(1)).alias("n"), F.max("kind").alias("kind"))
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    supported_patterns(edges, folder).write.parquet(f"{folder}/support")
    edges = edges.join(spark.read.parquet(f"{folder}/support"), "pattern")
    reliable = spark.createDataFrame([], "pattern string, kind int, score double")
    for turn in range(ROUNDS):
        # Only patterns that are reliable already lend trust, and their own
        # scores stay: no pattern vouches for itself.
        trusted = reliable.select("pattern", "score")
        believed = edges.join(trusted, "pattern").groupBy("instance", "pattern_kind").agg(F.max("score").alias("believed"))
        others = edges.join(trusted, "pattern", "left_anti").join(believed, ["instance", "pattern_kind"], "left")
        trust = F.when(F.col("kind") >= 0, (F.col("kind") == F.col("pattern_kind")).cast("double")).otherwise(F.coalesce("believed", F.lit(0.0)))
        scores = others.groupBy("pattern", F.col("pattern_kind").alias("kind")).agg((F.sum(trust * F.col("n")) / (F.sum("n") + 1)).alias("score"))
        scores.where(F.col("score") >= MIN_SCORE).write.parquet(f"{folder}/reliable-{turn}")
        reliable = spark.read.parquet(*[f"{folder}/reliable-{t}" for t in range(turn + 1)])
    return reliable.select("pattern", "kind")


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, mark, seeds, found``: per document the seeds and all findings
    (arrays of kind, start, end, sorted). ``mark`` is a hash of the text
    that tells rows with the same id apart."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "personal-data")
    text = F.col(text_column)
    docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("mark"), scan(text).alias("s")).select("id", "mark", "s.*").write.parquet(folder)
    scanned = spark.read.parquet(folder)
    rows = scanned.where(F.size("mentions") > 0).select("id", "mark", F.explode("mentions").alias("m")).select("id", "mark", "m.*")
    new = rows.where("kind < 0").drop("kind").join(reliable_patterns(rows.select("kind", "instance", "pattern")), "pattern")
    # one finding per place, should patterns disagree about its kind
    new = new.groupBy("id", "mark", "start").agg(F.min(F.struct("kind", "start", "end")).alias("one"))
    new = new.groupBy("id", "mark").agg(F.collect_list("one").alias("new"))
    joined = scanned.alias("s").join(new.alias("n"), F.expr("s.id <=> n.id and s.mark = n.mark"), "left")
    found = F.when(F.isnull("new"), F.col("seeds")).otherwise(F.array_sort(F.concat("seeds", "new")))
    return joined.select("s.id", "s.mark", "seeds", found.alias("found"))


def mask(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with each finding replaced by its kind in brackets, as
    ``[EMAIL]``; all other columns and texts stay as they are."""
    found = find(docs, id_column, text_column).where(F.size("found") > 0).select("id", "mark", "found").dropDuplicates(["id", "mark"])

    @arrow_function("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(texts, spans):
            text, at, parts = text.as_py(), 0, []
            if places.is_valid:
                for place in sorted(places.as_py(), key=lambda p: (p["start"], -p["end"])):
                    if place["end"] > at:
                        parts += [text[at : max(at, place["start"])], f"[{KINDS[place['kind']].upper()}]" if place["start"] >= at else ""]
                        at = place["end"]
                text = "".join(parts) + text[at:]
            out.append(text)
        return pa.array(out, pa.string())

    text = F.col(text_column)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"), F.xxhash64(text).alias("row_mark"), text.alias("row_text"))
    joined = rows.join(found, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_mark") == F.col("mark")), "left")
    return joined.select("row", F.when(F.isnull("found"), F.col("row_text")).otherwise(masked("row_text", "found")).alias("new_text")).select(
        *[F.col("new_text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns]
    )


def span_list(spans: Column) -> Column:
    """Findings as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
