"""Near copies among documents, by weighted Jaccard similarity of their word shingles.

A shingle weighs as often as it occurs in the text, times how rare it is in the corpus:
1 + ln(documents / documents with it), where everything in fewer than a sixteenth of the
documents counts as equally rare. Document frequencies come from a count sketch of fixed
size over all documents.

A large group of copies makes its own shingles common. So that it does not lose similarity
by that, two texts are also near copies if they are similar with all shingles equally rare.

Improved consistent weighted sampling draws SAMPLES shingles from each text by either
weight, so that two texts agree in a draw with a probability equal to their similarity.
Equal draws in one of BANDS bands make candidates (a pair at 0.8 is missed with a
probability under 1e-4); the draws all together sort out chance hits; and the whole texts
of what remains decide exactly. Texts with equal words are one text with many ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.alike import tie_alike
from fleetpulse.llm.components import connected_components
from fleetpulse.llm.storage import read_table, written
from fleetpulse.llm.words import FOLDED, blocks, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS_PER_BAND = 14, 3
SAMPLES = BANDS * ROWS_PER_BAND
#: Draws that must agree for a closer look: a pair at 0.8 has fewer with a probability under 1e-4.
LEAST_EQUAL = 23
COMMON_SHARE = 1 / 16
#: Added to the number of documents, so that small tables have no common shingles.
PRIOR_DOCUMENTS = 1000
SLOTS = 1 << 16
_LOW = np.uint64((1 << 48) - 1)
_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: pa.Array) -> Iterator[tuple]:
    for block in blocks(pc.utf8_lower(texts), FOLDED):
        yield block, *block.shingles(SHINGLE_WORDS)


def shingle_rarity(docs: DataFrame) -> np.ndarray:
    """Two rows of SLOTS values; the rarity of a shingle is the larger of its two."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2 * SLOTS + 1, np.int64)
        for batch in batches:
            found[-1] += batch.num_rows
            for _, _, keys, _ in _shingles(batch.column(0)):
                for row, slot in enumerate(_slots(keys)):
                    found[row * SLOTS:(row + 1) * SLOTS] += np.bincount(slot, minlength=SLOTS)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["slot", "n"])

    total = np.zeros(2 * SLOTS + 1)
    for r in docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator():
        total[r.slot] = r.n
    counts = total[:-1].reshape(2, SLOTS)
    share = (counts - counts.mean(axis=1, keepdims=True)) / (total[-1] + PRIOR_DOCUMENTS)
    return (1 - np.log(np.clip(share, COMMON_SHARE, 1))).astype(np.float32)


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys & np.uint64(SLOTS - 1)).astype(np.int64), (keys >> np.uint64(48)).astype(np.int64)


def _weights(keys: np.ndarray, times: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    first, second = _slots(keys)
    return times * np.maximum(rarity[0][first], rarity[1][second])


class Sampler:
    """Improved consistent weighted sampling. Each draw reads its random variates (r, c and
    beta of a shingle) from one fixed table, at a place that the shingle's hash gives."""

    def __init__(self) -> None:
        rng, n = np.random.default_rng(23), 1 << 16
        self.r, self.log_c, self.beta = rng.gamma(2, 1, n), np.log(rng.gamma(2, 1, n)), rng.random(n)
        self.usual = 1 - np.log(COMMON_SHARE)
        self.usual_draw = self._draw(np.arange(n), np.full(n, self.usual))

    def _draw(self, place: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The value that the smallest draw wins by in the upper 16 bits, its step t below."""
        r, beta = self.r[place], self.beta[place]
        t = np.floor(np.log(weight) / r + beta)
        log_a = self.log_c[place] - r * (t - beta) - r
        rank = np.clip((log_a + 30) * 1300, 0, 65535).astype(np.uint64)
        return (rank << np.uint64(48)) | (mix(t.astype(np.int64).view(np.uint64)) & _LOW)

    def samples(self, first: np.ndarray, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """SAMPLES draws for each text, whose shingles begin at first."""
        other = np.flatnonzero(np.abs(weights - self.usual) > 1e-4)
        low, out = keys & _LOW, np.empty((len(first), SAMPLES), np.uint32)
        for j, factor in enumerate(_FACTORS):
            place = ((keys * factor) >> np.uint64(48)).astype(np.int64)
            drawn = self.usual_draw[place]
            if len(other):
                drawn[other] = self._draw(place[other], weights[other])
            drawn ^= low
            out[:, j] = np.minimum.reduceat(drawn, first) & np.uint64(0xFFFFFFFF)
        return out


def _sampled(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """doc_id, a hash of all words and the draws, of every text that has words: SAMPLES draws
    with all shingles equally rare, then as many by rarity."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler()
        for batch in batches:
            for block, text, keys, times in _shingles(batch.column(1)):
                if not len(text):
                    continue
                first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
                plain, weights = times * sampler.usual, _weights(keys, times, rarity)
                draws = np.tile(sampler.samples(first, keys, plain), 2)
                # The draws differ only for texts with common shingles.
                common = np.logical_or.reduceat(weights < 0.9999 * plain, first)
                if common.any():
                    sizes = np.diff(np.append(first, len(keys)))
                    own, sizes = np.repeat(common, sizes), sizes[common]
                    draws[common, SAMPLES:] = sampler.samples(np.cumsum(sizes) - sizes, keys[own], weights[own])
                words = np.stack([block.whole(1), block.whole(2)], axis=1)[text[first]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(block.first + text[first])), pa.array([w.tobytes() for w in words], pa.binary()),
                     pa.array([d.tobytes() for d in draws], pa.binary())], ["doc_id", "words", "draws"])

    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL").mapInArrow(sample, "doc_id long, words binary, draws binary")


def _equal_draws(draws: pa.Array):
    values = np.frombuffer(b"".join(draws.to_pylist()), np.uint32).reshape(-1, 2, SAMPLES)
    return lambda a, b: ((values[a] == values[b]).sum(axis=2) >= LEAST_EQUAL).any(axis=1)


def _similar_texts(rarity: np.ndarray, similarity: float):
    """A test of pairs by the Jaccard similarity of their whole texts, with all shingles
    equally rare or weighted by rarity."""
    def comparer(texts: pa.Array):
        keys, plain, weights, sizes = [], [], [], []
        for block, text, key, times in _shingles(texts):
            keys.append(key)
            plain.append(times)
            weights.append(_weights(key, times, rarity))
            sizes.append(np.bincount(text, minlength=len(block)))
        # Shingles as numbers from 0 on, so that a text's weights can stand in a table.
        codes = np.unique(np.concatenate(keys), return_inverse=True)[1]
        plain, weights = (np.concatenate(w).astype(np.float64) for w in (plain, weights))
        sizes = np.concatenate(sizes)
        similar = _reaching(similarity, codes, plain, sizes)
        if not (weights < 0.9999 * (1 - np.log(COMMON_SHARE)) * plain).any():
            return similar
        similar_by_rarity = _reaching(similarity, codes, weights, sizes)

        def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            out = similar(a, b)
            rest = np.flatnonzero(~out)
            out[rest] = similar_by_rarity(a[rest], b[rest])
            return out
        return alike
    return comparer


def _reaching(similarity: float, codes: np.ndarray, weights: np.ndarray, sizes: np.ndarray):
    """A test of pairs of texts, whose shingles stand in a row: codes and weights, sizes of each text."""
    start = np.cumsum(sizes) - sizes
    totals = np.add.reduceat(np.append(weights, 0), start) * (sizes > 0)
    table = np.zeros(codes.max(initial=0) + 1)

    def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        out = np.zeros(len(a), bool)
        if len(np.unique(a)) > len(np.unique(b)):
            a, b = b, a
        able = np.flatnonzero(np.minimum(totals[a], totals[b]) >= similarity * np.maximum(totals[a], totals[b]) - 1e-6)
        able = able[np.argsort(a[able], kind="stable")]
        edges = np.flatnonzero(np.append(True, np.diff(a[able]) != 0)) if len(able) else able
        for pairs in np.split(able, edges[1:]) if len(able) else ():
            x, others = a[pairs[0]], b[pairs]
            own = slice(start[x], start[x] + sizes[x])
            table[codes[own]] = weights[own]
            ends = np.cumsum(sizes[others])
            at = np.arange(ends[-1]) + np.repeat(start[others] - ends + sizes[others], sizes[others])
            shared = np.add.reduceat(np.minimum(weights[at], table[codes[at]]), ends - sizes[others])
            out[pairs] = shared >= similarity * (totals[x] + totals[others] - shared) - 1e-6
            table[codes[own]] = 0
        return out
    return alike


def near_copy_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Per document id: doc_id, group_id (the smallest doc_id that it is tied to by near
    copies) and kept (its own group's).

    Words are runs of letters and digits, compared without case. Texts without words (null
    and empty ones too) are near copies of nothing. Rows that repeat a doc_id give one row; rows
    without one are left out. An empty table gives no rows. Other columns are ignored.
    """
    rarity = shingle_rarity(docs)
    sampled = written(_sampled(docs, rarity), "samples")
    texts = written(sampled.groupBy("words").agg(F.min("doc_id").alias("id"), F.any_value("draws").alias("payload")), "distinct-texts")
    copies = sampled.select("doc_id", "words").join(texts.select("words", "id"), "words").where("doc_id != id").selectExpr("doc_id AS a", "id AS b")

    bands = F.array_distinct(F.array(*[F.xxhash64(F.lit(i % BANDS), F.substring("payload", 4 * ROWS_PER_BAND * i + 1, 4 * ROWS_PER_BAND)) for i in range(2 * BANDS)]))
    # An id that repeats with different texts stands for each of them.
    keyed = texts.groupBy("id").agg(F.min("payload").alias("payload"))
    members = keyed.select(F.explode(bands).alias("group_key"), "id")
    shared = members.groupBy("group_key").agg(F.count("*").alias("n")).where("n > 1").select("group_key")
    members = members.join(shared, "group_key").join(keyed, "id").select("group_key", "id", "payload")
    candidates = connected_components(tie_alike(members, _equal_draws, "draws"))

    whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("payload"))
    whole = whole.join(candidates, "id").select(F.col("component").alias("group_key"), "id", "payload").dropDuplicates(["group_key", "id"])
    near = tie_alike(whole, _similar_texts(rarity, similarity), "texts")
    groups = connected_components(copies.union(near))
    ids = docs.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    return (ids.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", F.coalesce("component", "doc_id").alias("group_id"))
            .withColumn("kept", F.col("doc_id") == F.col("group_id")))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents, with all their columns, less all but one of each group of near copies.
    Of rows that repeat both doc_id and text, one stays; rows without a doc_id all stay."""
    dropped = near_copy_groups(docs, similarity).where("NOT kept").select("doc_id")
    left = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    place = "_place_among_equals"
    return left.withColumn(place, F.row_number().over(same)).where(F.col("doc_id").isNull() | (F.col(place) == 1)).drop(place)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
