"""Phrases of two to four words that belong together, found by dynamic itemset counting.

The corpus lies in SHARDS parts, which are scanned again and again in the same order. Single
words are counted from the first scan on; a longer phrase as soon as both phrases that are one
word shorter have reached the threshold, from the next scan on, while the shorter ones are
still being counted. Each phrase is counted for one full cycle, so its count is exact, and
phrases of all lengths are counted in the same scans. The search ends when no phrase is open.

Phrases are counted by their 64-bit hash. Which of them have reached the threshold is kept
for cells of the hash space: a cell can only be too early, which costs counting, not results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table, written
from fleetpulse.llm.words import Block, blocks, mix

MOST_WORDS = 4
SHARDS = 4
#: Cells of the hash space, by powers of two: about one for 64 bytes of text, within these bounds.
LEAST_CELLS, MOST_CELLS = 16, 26
#: Bytes of text for each slice of the hash space; one task adds up the counts of a slice.
SLICE_BYTES = 1 << 24
#: Different phrases that a task holds before it sends them.
HELD_PHRASES = 1 << 21
NEVER = 255

#: Pieces end at these bytes; words also at spaces and tabs. A-Z become a-z.
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
FOLD = np.arange(1, 257, dtype=np.uint64)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[[0x20, 0x09]] = 0
FOLD[ENDS_PIECE] = 0

_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _seeds(langs: pa.Array) -> np.ndarray:
    """A number for each row's language, so that equal phrases of two languages differ."""
    codes = langs.dictionary_encode()
    numbers = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in codes.dictionary.to_pylist()]
    return np.array(numbers, np.uint64)[codes.indices.to_numpy()]


def _by_length(block: Block, seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For lengths from one word up: the hash of the phrase at each word, and whether it lies in one piece."""
    n = len(block.hashes)
    ends = np.append(0, np.cumsum(ENDS_PIECE[block.data], dtype=np.int32))
    linked = np.zeros(n, bool)
    linked[:-1] = ends[block.start[1:]] == ends[block.end[:-1]]
    last = block.doc[1:][np.diff(block.doc) > 0] - 1
    linked[last] = False
    keys = mix(block.hashes + np.repeat(seeds[block.first:block.first + len(block)], np.diff(block.doc)))
    inside = np.ones(n, bool)
    yield keys, inside
    for more in range(1, MOST_WORDS):
        inside = inside.copy()
        inside[n - more:] = False
        inside[:n - more] &= linked[more - 1:n - 1]
        longer = keys.copy()
        longer[:n - more] = mix(keys[:n - more] * _NEXT + block.hashes[more:])
        keys = longer
        yield keys, inside


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in ascending order, and the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _top(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def _sent(spark: SparkSession, cells: np.ndarray, usual: int | bool) -> Callable[[], np.ndarray]:
    """Send cells to all tasks, which call the result. Only those with another value than the usual one travel."""
    at = np.flatnonzero(cells != usual).astype(np.uint32)
    sent = spark.sparkContext.broadcast((len(cells), at, cells[at]))

    def received() -> np.ndarray:
        n, at, values = sent.value
        cells = np.full(n, usual, values.dtype)
        cells[at] = values
        return cells

    return received


def _scan(shard: DataFrame, step: int, since: np.ndarray, bits: int, slices: int) -> DataFrame:
    """Counts of the phrases that are open in this step, in rows of one slice: slice, keys, counts.

    since: the step in which each cell reached the threshold."""
    known = _sent(shard.sparkSession, since, NEVER)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        reached_in = known()

        def flush() -> pa.RecordBatch:
            keys, counts = _added(*(np.concatenate(x) for x in zip(*held, strict=True)))
            held.clear()
            edges = np.flatnonzero(np.append(True, np.diff(_top(keys, slices)) > 0))
            parts = list(zip(edges, np.append(edges[1:], len(keys)), strict=True))
            return pa.RecordBatch.from_arrays([pa.array(_top(keys[edges], slices), pa.int32()), pa.array([keys[a:b].tobytes() for a, b in parts], pa.binary()),
                                               pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())], ["slice", "keys", "counts"])

        for batch in batches:
            seeds = _seeds(batch.column("lang"))
            for block in blocks(batch.column("text"), FOLD):
                if not len(block.hashes):
                    continue
                start, open_ = np.zeros(len(block.hashes), np.int16), []
                for keys, inside in _by_length(block, seeds):
                    open_.append(keys[inside & (start <= step) & (step < start + SHARDS)])
                    reached = reached_in[_top(keys, bits)].astype(np.int16)
                    start = 1 + np.maximum(reached, np.append(reached[1:], NEVER))
                keys, counts = np.unique(np.concatenate(open_), return_counts=True)
                if len(keys):
                    held.append((keys, counts))
                if sum(len(k) for k, _ in held) >= HELD_PHRASES:
                    yield flush()
        if held:
            yield flush()

    return shard.select("lang", "text").mapInArrow(count, "slice int, keys binary, counts binary")


def _totals(parts: DataFrame, least: int, bits: int, slices: int, only_frequent: bool = False) -> DataFrame:
    """The sums of each slice: slice, keys, counts, and for each of its cells the count (up to ``least``)."""
    per_slice, kind = 1 << (bits - slices), np.min_scalar_type(2 * least)

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = key[0].as_py()
        found = [(np.frombuffer(k, np.uint64), np.frombuffer(c, np.int64)) for b in batches for k, c in zip(*(b.column(x).to_pylist() for x in ("keys", "counts")), strict=True)]
        keys, counts = _added(*(np.concatenate(x) for x in zip(*found, strict=True)))
        if only_frequent:
            keys, counts = keys[counts >= least], counts[counts >= least]
        cells = np.minimum(np.bincount(_top(keys, bits) - own * per_slice, np.minimum(counts, least), per_slice), least).astype(kind)
        yield pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in (keys, counts, cells)]],
                                         ["slice", "keys", "counts", "cells"])

    return parts.groupBy("slice").applyInArrow(add, "slice int, keys binary, counts binary, cells binary")


def _in_cells(parts: DataFrame, wanted: np.ndarray, bits: int) -> DataFrame:
    """The keys and counts of these cells only."""
    known = _sent(parts.sparkSession, wanted, False)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = known()
        for batch in batches:
            for own, keys, counts in zip(*(batch.column(x).to_pylist() for x in ("slice", "keys", "counts")), strict=True):
                keys = np.frombuffer(keys, np.uint64)
                kept = wanted[_top(keys, bits)]
                if kept.any():
                    yield pa.RecordBatch.from_arrays([pa.array([own], pa.int32()), *[pa.array([x[kept].tobytes()], pa.binary()) for x in (
                        keys, np.frombuffer(counts, np.int64))]], ["slice", "keys", "counts"])

    return parts.select("slice", "keys", "counts").mapInArrow(keep, "slice int, keys binary, counts binary")


def _cells(totals: DataFrame, least: int, bits: int, slices: int) -> np.ndarray:
    """The counts of all cells. Their number is bounded, whatever the corpus holds."""
    cells = np.zeros((1 << slices, 1 << (bits - slices)), np.min_scalar_type(2 * least))
    for row in totals.select("slice", "cells").collect():
        cells[row["slice"]] = np.frombuffer(row["cells"], cells.dtype)
    return cells.reshape(-1)


def _names(docs: DataFrame, frequent: np.ndarray, bits: int) -> DataFrame:
    """lang, key, phrase and words of phrases in frequent cells, at least once each; and for
    each language its number of words, in rows without phrase."""
    known = _sent(docs.sparkSession, frequent, False)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told, totals, frequent = np.zeros(0, np.uint64), {}, known()
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            seeds, rows = _seeds(batch.column("lang")), []
            for block in blocks(batch.column("text"), FOLD):
                own = langs[block.first:block.first + len(block)]
                for lang, n in zip(own, np.diff(block.doc).tolist(), strict=True):
                    totals[lang] = totals.get(lang, 0) + n
                if not len(block.hashes):
                    continue
                data, of_word = block.data.tobytes().lower(), block.of_word()
                for length, (keys, inside) in enumerate(_by_length(block, seeds), 1):
                    at = np.flatnonzero(inside)
                    at = at[frequent[_top(keys[at], bits)]]
                    new, first = np.unique(keys[at], return_index=True)
                    fresh = ~np.isin(new, told, assume_unique=True)
                    told = np.concatenate([told, new[fresh]])
                    at = at[first[fresh]]
                    rows += [(own[t], k, b" ".join(data[a:b].split()).decode(), length) for t, k, a, b in zip(
                        of_word[at].tolist(), new[fresh].view(np.int64).tolist(), block.start[at].tolist(), block.end[at + length - 1].tolist(), strict=True)]
                if len(told) > HELD_PHRASES:
                    told = told[:0]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema, strict=True)], names)
        if totals:
            rows = [(lang, None, None, n) for lang, n in totals.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema, strict=True)], names)

    schema, names = (pa.string(), pa.int64(), pa.string(), pa.int64()), ["lang", "key", "phrase", "words"]
    return docs.select("lang", "text").mapInArrow(name, "lang string, key long, phrase string, words long")


def frequent_phrases(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur ``least`` times or more in one language
    (lang, phrase, words, f), and each language's number of words (lang, n)."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                       F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(SHARDS)).cast("int").alias("shard"))
    docs = written(docs, "phrase-shards")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MOST_CELLS, max(LEAST_CELLS, (size // 64).bit_length()))
    slices = min(bits, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // SLICE_BYTES).bit_length())

    reached = np.zeros(1 << bits, np.min_scalar_type(2 * least))
    since = np.full(1 << bits, NEVER, np.uint8)
    steps, step, last = [], 0, 0
    while step < last + SHARDS:
        counted = written(_totals(_scan(docs.where(F.col("shard") == step % SHARDS), step, since, bits, slices), least, bits, slices), f"phrase-counts-{step}")
        reached = np.minimum(reached + _cells(counted, least, bits, slices), least).astype(reached.dtype)
        new = (reached >= least) & (since == NEVER)
        steps.append(counted.drop("cells"))
        since[new] = step
        step += 1
        last = step if new.any() and step <= (MOST_WORDS - 1) * SHARDS else last
    counts = steps[0]
    for more in steps[1:]:
        counts = counts.unionByName(more)
    # A frequent phrase lies in a cell that reached the threshold, so the others are not sent again.
    totals = written(_totals(_in_cells(counts, reached >= least, bits), least, bits, slices, only_frequent=True), "phrase-totals")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(*(batch.column(x).to_pylist() for x in ("keys", "counts")), strict=True):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in (keys, counts)], ["key", "f"])

    named = written(_names(docs, _cells(totals, least, bits, slices) > 0, bits), "phrase-names")
    phrases = named.where("phrase IS NOT NULL").distinct().join(totals.mapInArrow(unpack, "key long, f long"), "key")
    words = named.where("phrase IS NULL").groupBy("lang").agg(F.sum("words").alias("n"))
    return written(phrases.select("lang", "phrase", "words", "f"), "frequent-phrases"), words


def _score(whole: str, left: str, right: str) -> F.Column:
    """2,000,000 times the phrase's count by the sum of its parts' counts, rounded down, in exact arithmetic."""
    exact = [F.col(c).cast("decimal(19,0)") for c in (whole, left, right)]
    top, bottom = F.lit(2_000_000).cast("decimal(7,0)") * exact[0], exact[1] + exact[2]
    return ((top - top % bottom) / bottom).cast("long")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, swallowed: int = 80) -> DataFrame:
    """Each language's phrases whose words most belong together: lang, rank, phrase, a, l, r, n, score.

    a, l and r count the phrase and the two parts of its weakest cut, n all words of the
    language; the score is two million times a by l + r. Phrases occur at least ``least`` times
    and do not reach over a punctuation mark or line end. A phrase is left out if a longer one
    holds it and occurs in ``swallowed`` percent of its places or more. At most ``most`` per
    language are returned, the best first; ties go to the more frequent, then to the first in
    byte order. A-Z are read as a-z. Null texts are empty, a null language is ``und``; repeated
    rows count each time; an empty table gives no rows. Other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, least)
    found = phrases.where("words > 1")
    words = F.split("phrase", " ")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k")).select(
        "lang", "phrase", "f", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("words").cast("int")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    scored = cuts.groupBy("lang", "phrase", "f").agg(F.min(F.struct(_score("f", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    size, at = F.col("size"), F.col("at")
    inner = (found.where("words > 2").select("lang", "f", "words", words.alias("all"), F.explode(F.sequence(F.lit(2), F.col("words").cast("int") - 1)).alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - size + 1)).alias("at"))
             .groupBy("lang", F.array_join(F.slice("all", at, size), " ").alias("phrase")).agg(F.max("f").alias("longer")))
    exact = [F.col(c).cast("decimal(19,0)") for c in ("longer", "f")]
    kept = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (exact[0] * 100 < exact[1] * swallowed))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best 2,000 collocations of each language of all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
