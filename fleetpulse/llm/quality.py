"""Score how likely a document is good training text, learned from labelled documents.

Every word gives two units: itself (case folded) and its shape (first, second and last
character by kind). Units share a fixed table of UNITS rows by hash. Random indexing
gives each unit a vector: the sum of fixed sparse random vectors of the units around it.
A document is the mean of its units' vectors, with how alike neighbouring words are. A
two-layer network on top is fitted with numpy, and a temperature, fitted on labelled
documents kept out of training, calibrates its probabilities.

Only the fit uses a sample: at most SAMPLE_ROWS labelled documents per label, those with
the smallest hashed ids. It reads their whole texts, and scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table, written
from fleetpulse.llm.words import EXACT, FOLDED, Block, blocks, mix

UNITS = 1 << 13
DIMENSIONS = 32
SAMPLE_ROWS = 4000
HIDDEN = 24
EPOCHS = 80
THRESHOLD = 0.3

# Kinds of characters: digits, capitals, small letters, letters beyond ASCII; every ASCII mark is a kind of its own.
_KIND = np.array([1 if chr(b).isdigit() and b < 0x80 else 2 if 0x41 <= b <= 0x5A else 3 if 0x61 <= b <= 0x7A else 4 if b >= 0x80 else b + 5
                  for b in range(256)], np.uint64)
_MARKED = np.where(FOLDED > 0, FOLDED, EXACT + np.uint64(256)) * (EXACT > 0)


def _random_vectors() -> np.ndarray:
    """Fixed sparse vectors of -1, 0 and 1."""
    return np.random.default_rng(11).choice([-1, 0, 1], (UNITS, DIMENSIONS), p=[0.1, 0.8, 0.1]).astype(np.float32)


def _units(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of each word and of its shape."""
    kinds = _KIND[block.data]
    second = np.minimum(block.start + 1, block.end - 1)
    shape = (kinds[block.start] << np.uint64(20)) | (kinds[second] << np.uint64(10)) | kinds[block.end - 1]
    rows = np.uint64(UNITS - 1)
    return (block.hashes & rows).astype(np.int64), (mix(shape) & rows).astype(np.int64)


def _per_text(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Mean of each text's rows; zeros for a text without words."""
    counts = np.diff(doc)
    out = np.zeros((len(counts), values.shape[1]), np.float32)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, doc[:-1][full], axis=0) / counts[full, None]
    return out


def _features(block: Block, vectors: np.ndarray) -> np.ndarray:
    word, shape = _units(block)
    own = vectors[word]
    alike = np.zeros((len(word), 2), np.float32)
    if len(word) > 1:
        alike[1:, 0] = np.einsum("ij,ij->i", own[1:], own[:-1])
        alike[1:, 1] = word[1:] == word[:-1]
    return np.hstack([_per_text(own + vectors[shape], block.doc), _per_text(alike, block.doc)])


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text."""
        out = [self.logits(_features(block, self.vectors)) for block in blocks(texts, _MARKED)]
        return _sigmoid(np.concatenate(out or [np.zeros(0)]).astype(np.float64) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of all learning: a fifth of them, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled training documents: doc_id, text, quality."""
    rows = labels.select("doc_id", "quality").where("quality IN (0, 1) AND doc_id IS NOT NULL").where(~held_out(F.col("doc_id")))
    rows = rows.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64("doc_id")
    picked = [rows.where(F.col("quality") == q).orderBy(order, "doc_id").limit(SAMPLE_ROWS) for q in (0, 1)]
    picked = F.broadcast(picked[0].union(picked[1]))  # at most 2 * SAMPLE_ROWS narrow rows
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(picked, "doc_id")


def _context_sums(sample: DataFrame) -> np.ndarray:
    """For every unit, the sum of the random vectors of the units up to two words away."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fixed, total = _random_vectors(), np.zeros((UNITS, DIMENSIONS))
        for batch in batches:
            for block in blocks(batch.column(0), _MARKED):
                word, shape = _units(block)
                text, around = block.of_word(), np.zeros((len(word), DIMENSIONS), np.float32)
                own = fixed[word] + fixed[shape]
                for step in (1, 2):
                    near = (text[step:] == text[:-step])[:, None]
                    around[step:] += own[:-step] * near
                    around[:-step] += own[step:] * near
                for units in (word, shape):
                    for d in range(DIMENSIONS):
                        total[:, d] += np.bincount(units, around[:, d], UNITS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = sample.select("text").repartition(4).mapInArrow(add, "total binary").collect()
    return np.sum([np.frombuffer(p.total).reshape(UNITS, DIMENSIONS) for p in parts], axis=0)


def _fit_network(x: np.ndarray, y: np.ndarray) -> tuple:
    """Two layers fitted by Adam on the cross entropy."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // 128)):
            w1, b1, w2, b2 = layers
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = (_sigmoid(hidden @ w2 + b2) - y[rows]) / len(rows)
            back = error[:, None] * w2 * (1 - hidden ** 2)
            step += 1
            for k, g in enumerate((x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                layers[k] = layers[k] - 0.003 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from the labelled documents that are not held out; None without any."""
    sample = written(_sample(docs, labels), "labelled-sample")
    vectors = _context_sums(sample)
    vectors = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_features(block, vectors) for block in blocks(batch.column(1), _MARKED)]
            values = [r.tobytes() for r in np.concatenate(rows)] if rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary()), batch.column(2)], ["doc_id", "x", "y"])

    kinds = [sample.schema[c].dataType.simpleString() for c in ("doc_id", "quality")]
    rows = sorted(sample.select("doc_id", "text", "quality").mapInArrow(describe, f"doc_id {kinds[0]}, x binary, y {kinds[1]}").collect())
    if not rows:
        return None
    x = np.stack([np.frombuffer(r.x, np.float32) for r in rows]).astype(np.float64)
    y = np.array([r.y for r in rows], np.float64)
    mean, scale = x.mean(0), x.std(0) + 1e-6
    kept = np.arange(len(x)) % 5 == 0 if len(x) >= 50 else np.ones(len(x), bool)
    train = ~kept if len(x) >= 50 else kept
    model = QualityModel(vectors, mean, scale, _fit_network((x[train] - mean) / scale, y[train]))
    logits = model.logits(x[kept])
    loss = {t: -np.mean(np.log(np.clip(_sigmoid((2 * y[kept] - 1) * logits / t), 1e-12, 1))) for t in np.geomspace(0.5, 8, 25)}
    model.temperature = float(min(loss, key=loss.get))
    return model


def quality_scores(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: doc_id, held_out, score (0 to 1) and predicted (1 from the threshold on).

    Null and empty texts are scored as texts without words; without a model every score is
    0.5. Repeated rows are scored each; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column(1)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, model: QualityModel | None, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, with all their columns, that score at least the threshold."""
    if model is None:
        return docs
    column = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(column)) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_scores(docs, fit_quality(docs, read_table(spark, tables_dir, "labels")))
