"""Near copies among embedding vectors: exact links by cosine, and one vector kept per group.

Spherical k-means, fitted on a bounded sample, gives each vector a home cell. Two unit
vectors with cosine c lie sqrt(2 - 2c) apart, so a vector can only have a partner in
another cell if it lies at most that far beyond the border between the two; it visits
exactly those cells. Each vector thus meets all its partners in its home cell, whatever
the centroids. Large cells are compared block by block, so no task holds a whole cell.
Equal unit vectors are compared once, for all their copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.storage import read_table, written

COSINE = 0.98
SAMPLE_ROWS = 20_000
VECTORS_PER_CELL = 4000
MAX_CELLS = 1024
BLOCK_ROWS = 2048


def _matrix(vectors: list) -> np.ndarray:
    return np.stack([np.frombuffer(v) for v in vectors])


def fit_cells(vectors: DataFrame, cells: int) -> np.ndarray:
    """Centroids of spherical k-means over at most SAMPLE_ROWS unit vectors (smallest hashed ids)."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("unit").collect()
    by_size: dict[int, list] = {}
    for r in rows:
        by_size.setdefault(len(r.unit), []).append(r.unit)
    if not by_size:
        return np.zeros((0, 0))
    x = _matrix(max(by_size.values(), key=len))
    centroids = x[np.random.default_rng(3).permutation(len(x))[:cells]]
    for _ in range(8):
        nearest = np.argmax(x @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centroids)
    return centroids


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, label and the unit vector in doubles, of the vectors that can have links."""
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for v in batch.column(2).to_pylist():
                x = np.array(v if v is not None and None not in v else [], np.float64)
                top = np.abs(x).max() if len(x) else 0
                x = x / top if 0 < top < np.inf else x[:0]  # no over- or underflow in the norm
                units.append((x / np.linalg.norm(x)).tobytes() if len(x) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])

    kind = vectors.schema["label"].dataType.simpleString()
    return (vectors.select(F.col("vec_id").cast("long"), "label", "embedding").where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
            .mapInArrow(scale, f"vec_id long, label {kind}, unit binary").where("unit IS NOT NULL"))


def _placed(vectors: DataFrame, centroids: np.ndarray, cosine: float) -> DataFrame:
    """A row for each cell that a vector lives in (home) or visits. Vectors of another
    length than the centroids' share cell -1."""
    gap = np.sqrt(2 - 2 * cosine) + 1e-9
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2) if len(centroids) else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(2).to_pylist()
            usual = np.array([len(u) == centroids.shape[1] * 8 for u in units], bool)
            row, cell, home = [np.flatnonzero(~usual)], [np.full((~usual).sum(), -1)], [np.ones((~usual).sum(), bool)]
            for rows in np.array_split(np.flatnonzero(usual), -(-int(usual.sum()) // 1024) or 1):
                if len(rows):
                    near = _matrix([units[i] for i in rows]) @ centroids.T
                    best = np.argmax(near, axis=1)
                    at, to = np.nonzero(near[np.arange(len(rows)), best][:, None] - near <= gap * apart[best])
                    row.append(rows[at])
                    cell.append(to)
                    home.append(to == best[at])
            out = batch.take(pa.array(np.concatenate(row)))
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(np.concatenate(cell), pa.int32()), pa.array(np.concatenate(home))],
                                             ["vec_id", "label", "unit", "copies", "cell", "home"])

    kind = vectors.schema["label"].dataType.simpleString()
    return (vectors.select("vec_id", "label", "unit", "copies")
            .mapInArrow(place, f"vec_id long, label {kind}, unit binary, copies long, cell int, home boolean"))


def _compare(cosine: float):
    """Links between the home vectors and the members of one pair of blocks."""
    def run(table: pa.Table) -> pa.Table:
        ids, copies, side = table["vec_id"].to_numpy(), table["copies"].to_numpy(), table["home_side"].to_numpy(zero_copy_only=False)
        units = np.array(table["unit"].to_pylist(), object)
        order = np.argsort(ids, kind="stable")
        left, right = order[side[order]], order[~side[order]]
        out_id, out_links, out_low = [], [], []
        if len(left) and len(right):
            linked = _matrix(list(units[left])) @ _matrix(list(units[right])).T >= cosine
            linked &= ids[left][:, None] != ids[right][None]
            rows, columns = np.nonzero(linked)
            # Tie all that hangs together here to its smallest id: few rows, no connection lost.
            a, b = ids[left][rows], ids[right][columns]
            nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
            p, q, low = place[:len(a)], place[len(a):], np.arange(len(nodes))
            while len(p):
                new = low.copy()
                np.minimum.at(new, p, low[q])
                np.minimum.at(new, q, low[p])
                new = new[new]
                if (new == low).all():
                    break
                low = new
            counts = np.zeros(len(nodes), np.int64)
            np.add.at(counts, p, copies[right][columns])
            out_id, out_links, out_low = nodes, counts, nodes[low]
        return pa.table({"vec_id": pa.array(out_id, pa.int64()), "links": pa.array(out_links, pa.int64()), "low": pa.array(out_low, pa.int64())})
    return run


def vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors of the same label with at least this
    cosine), component_id (smallest vec_id reachable by links) and kept (its own component's).

    Vectors that are null, zero or hold a null or non-finite component link with nothing,
    nor do vectors without a label or of different lengths. Rows that repeat a vec_id count
    as one vector, the first by value. A null vec_id gives a row without links. Other columns are ignored.
    """
    # repeated ids would count as partners of others twice
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    single = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.label", "v.embedding")
    units = written(_unit_vectors(single).withColumn("value", F.unhex(F.md5("unit"))), "unit-vectors")
    distinct = written(units.groupBy("label", "value").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")), "distinct-vectors")
    cells = min(MAX_CELLS, -(-distinct.count() // VECTORS_PER_CELL))
    placed = written(_placed(distinct, fit_cells(distinct, max(1, cells)), cosine), "cells")

    key = ["label", "cell"]
    sizes = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    spread = placed.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = [*key, F.length("unit").alias("bytes"), "vec_id", "unit", "copies"]
    left = spread.where("home").select(*columns, F.col("own").alias("i"), others.alias("j"), F.lit(True).alias("home_side"))
    right = spread.select(*columns, others.alias("i"), F.col("own").alias("j"), F.lit(False).alias("home_side"))
    found = written(left.union(right).groupBy(*key, "bytes", "i", "j").applyInArrow(_compare(cosine), "vec_id long, links long, low long"), "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.selectExpr("vec_id AS a", "low AS b")).withColumnRenamed("id", "vec_id")
    shared = (distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left")
              .select("label", "value", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "vec_id").alias("component_id")))
    linked = units.select("vec_id", "label", "value").join(shared, ["label", "value"]).select("vec_id", "n_links", "component_id")
    return (single.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all embedding vectors."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"))
