"""Find test items of benchmarks inside documents.

A test item is far shorter than the documents that may quote it, so the share of the
*item's* word shingles found in a document (containment) decides, not how alike the
two are. Items are partitioned by size. Each partition keeps, of every item, the
shingles with the smallest hashes (its MinHash sample), more of them for larger items.
A document that holds one sampled shingle is a candidate; the item's whole shingle set
then decides exactly. An item held to 80 % is missed with a probability under 1e-11;
items of up to 16 shingles are sampled whole.

Documents are read once per block of items and never shuffled; a block holds at most
ITEM_BLOCK_BYTES of item text, so the index sent to the executors has a fixed bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table
from fleetpulse.llm.words import FOLDED, Block, blocks

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
ITEM_BLOCK_BYTES = 8 << 20
#: Shingles sampled of an item, by the largest number of shingles in its partition.
SAMPLES = {16: 16, 128: 24, 1024: 32, 1 << 62: 48}


class ItemIndex:
    """Shingles of one block of items, by shingle width: items with fewer words than a
    shingle are one shingle of all their words."""

    def __init__(self, item_ids: list, texts: list, containment: float):
        self.items, self.containment = [], containment
        sampled: dict[int, list] = {}
        for block in blocks(pc.utf8_lower(pa.array(texts, pa.large_string())), FOLDED):
            for i in range(len(block)):
                words = block.doc[i + 1] - block.doc[i]
                if not words:
                    continue
                width = int(min(words, SHINGLE_WORDS))
                shingles = np.unique(block.windows(width)[0][block.doc[i]:block.doc[i + 1] - width + 1])
                size = next(k for most, k in SAMPLES.items() if len(shingles) <= most)
                sampled.setdefault(width, []).append((shingles[:size], len(self.items)))
                self.items.append((item_ids[block.first + i], shingles))
        self.samples = {}
        for width, found in sampled.items():
            keys = np.concatenate([s for s, _ in found])
            owner = np.repeat([i for _, i in found], [len(s) for s, _ in found])
            order = np.argsort(keys, kind="stable")
            self.samples[width] = keys[order], owner[order]

    def search(self, block: Block) -> Iterator[tuple[int, int, int]]:
        """(text, item, shared shingles) of each pair that reaches the containment."""
        for width, (keys, owner) in self.samples.items():
            hashes, inside = block.windows(width)
            at = np.searchsorted(keys, hashes)
            hit = np.flatnonzero((keys[np.minimum(at, len(keys) - 1)] == hashes) & inside)
            if not len(hit):
                continue
            texts = np.searchsorted(block.doc, hit, "right") - 1
            for text in np.unique(texts):
                own = np.unique(hashes[block.doc[text]:block.doc[text + 1] - width + 1])
                low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
                held = np.flatnonzero(high > low)
                candidates = np.unique(np.concatenate([owner[low[k]:high[k]] for k in held]))
                for item in candidates:
                    shingles = self.items[item][1]
                    shared = int(np.isin(shingles, own, assume_unique=True).sum())
                    if shared >= self.containment * len(shingles):
                        yield int(text), int(item), shared


def _indexes(items: DataFrame, containment: float) -> Iterator[ItemIndex]:
    items = items.select("item_id", "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // ITEM_BLOCK_BYTES)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows], containment)


def benchmark_matches(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and test item of which the document holds at least the given
    share of five-word shingles: doc_id, item_id, n_shingles, n_shared, containment.

    Words are runs of letters and digits, compared without case. Null or empty texts and
    items match nothing; repeated documents and items match each on their own; an empty
    table gives no rows. Other columns are ignored.
    """
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, n_shingles long, n_shared long, containment double")
    docs = docs.select("doc_id", "text")

    def matches(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0)
                found = [(block.first + text, item, shared)
                         for block in blocks(pc.utf8_lower(batch.column(1)), FOLDED)
                         for text, item, shared in index.search(block)]
                sizes = [len(index.items[item][1]) for _, item, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([t for t, _, _ in found], pa.int64())),
                     pa.array([index.items[item][0] for _, item, _ in found], items_type),
                     pa.array(sizes, pa.int64()), pa.array([s for *_, s in found], pa.int64()),
                     pa.array([s / n for (*_, s), n in zip(found, sizes, strict=True)], pa.float64())],
                    ["doc_id", "item_id", "n_shingles", "n_shared", "containment"])
        return run

    from pyspark.sql.pandas.types import to_arrow_type
    items_type = to_arrow_type(items.schema["item_id"].dataType)
    parts = [docs.mapInArrow(matches(index), schema) for index in _indexes(items, containment)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def without_benchmarks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents, with all their columns, that hold no test item (see benchmark_matches)."""
    def clean(index: ItemIndex, column: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for block in blocks(pc.utf8_lower(batch.column(column)), FOLDED):
                    for text, *_ in index.search(block):
                        keep[block.first + text] = False
                yield batch.filter(pa.array(keep))
        return run

    for index in _indexes(items, containment):
        docs = docs.mapInArrow(clean(index, docs.columns.index("text")), docs.schema)
    return docs


def document_benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a test item of the benchmark table, with the item."""
    return benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
