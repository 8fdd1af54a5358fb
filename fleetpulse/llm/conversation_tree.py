"""The tree of conversation beginnings: which conversations share their first turns.

A node stands for the first turns of some conversations; training on each node once, not
once for each conversation, saves the tokens that conversations share. Each beginning gets
a 128-bit digest. Most beginnings belong to one conversation only, and a count-min sketch
proves that for nearly all of them: their nodes are made where they are read. Only
beginnings that may be shared are shuffled and grouped.

The least conversation id of a node represents it. Along one conversation it represents
every node from some depth on, so what a node needs about all the nodes below it is a sum
over its conversations, and no task walks the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import written

#: Turn numbers in one stretch of a conversation; stretches are sorted in tasks of their own.
STRETCH = 4096
#: Conversation ids whose list is held as one text.
ID_BLOCK = 1 << 16
#: Cells in a row of the sketch: 8 for each beginning, within these bounds.
LEAST_CELLS, MOST_CELLS = 1 << 12, 1 << 26
#: Cells of the sketch that are added up in one task.
SLICE = 1 << 18

_WORDS = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


def numbered_turns(turns: DataFrame, by: tuple[str, ...] = ("role", "text")) -> DataFrame:
    """The turns with position, from 1 in their conversation, and n_turns, its length.

    Turns are ordered by turn, null first, and equal ones by the columns ``by``. Long
    conversations are ordered in stretches, so none of them needs one task."""
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 60))
    parts = turns.withColumn("_stretch", stretch)
    sizes = parts.groupBy("conv_id", "_stretch").agg(F.count("*").alias("_size"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "_stretch", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
                         F.sum("_size").over(whole).alias("n_turns"))
    place = F.row_number().over(Window.partitionBy("conv_id", "_stretch").orderBy("turn", *by))
    return (parts.withColumn("_place", place).join(sizes, ["conv_id", "_stretch"])
            .select(*turns.columns, (F.col("_place") + F.col("_before")).alias("position"), "n_turns", "_stretch"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """For each turn the digest (a, b) of the beginning that it ends, that of the one before
    it (up_a, up_b), its words and all words up to it."""
    slim = turns.select("conv_id", "turn", F.xxhash64("role", "text").alias("_h1"), F.xxhash64("text", "role").alias("_h2"),
                        F.expr(_WORDS).cast("long").alias("words"))
    placed = written(numbered_turns(slim, by=("_h1", "_h2")).select(
        "conv_id", "_stretch", "n_turns", F.col("position").alias("depth"), "words",
        F.xxhash64("position", "_h1").alias("_a"), F.xxhash64("_h2", "position").alias("_b")), "turn-digests")
    # The digest of a beginning is the exclusive or of its turns' hashes, each made with its position.
    sums = placed.groupBy("conv_id", "_stretch").agg(F.bit_xor("_a").alias("_xa"), F.bit_xor("_b").alias("_xb"), F.sum("words").alias("_w"))
    before = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("conv_id", "_stretch", *[F.coalesce(f(c).over(before), F.lit(0)).alias(c) for f, c in (
        (F.bit_xor, "_xa"), (F.bit_xor, "_xb"), (F.sum, "_w"))])
    here = Window.partitionBy("conv_id", "_stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    run = placed.select("*", F.bit_xor("_a").over(here).alias("_ra"), F.bit_xor("_b").over(here).alias("_rb"), F.sum("words").over(here).alias("_rw"))
    a, b = F.col("_ra").bitwiseXOR(F.col("_xa")), F.col("_rb").bitwiseXOR(F.col("_xb"))
    return run.join(carried, ["conv_id", "_stretch"]).select(
        "conv_id", "depth", "n_turns", "words", (F.col("_rw") + F.col("_w")).alias("words_so_far"), a.alias("a"), b.alias("b"),
        a.bitwiseXOR(F.col("_a")).alias("up_a"), b.bitwiseXOR(F.col("_b")).alias("up_b"))


def _often_hit(beginnings: DataFrame, cells: int) -> list[bytes]:
    """A count-min sketch of two rows, as one bit for each cell: was it hit more than once?

    A beginning with a cell that was hit once belongs to one conversation."""
    slice_cells = min(SLICE, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(2 * cells, np.uint8)
        for batch in batches:
            for row in (0, 1):
                at, n = np.unique(batch.column(row).to_numpy() & (cells - 1), return_counts=True)
                at += row * cells
                hits[at] = np.minimum(hits[at] + np.minimum(n, 2), 2)
        parts = hits.reshape(-1, slice_cells)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([parts[i].tobytes() for i in some], pa.binary())], ["slice", "hits"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slice_cells, np.uint8)
        for batch in batches:
            for hits in batch.column("hits"):
                total = np.minimum(total + np.frombuffer(hits.as_buffer(), np.uint8), 2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], ["slice", "often"])

    rows = (beginnings.select("a", "b").mapInArrow(count, "slice int, hits binary")
            .groupBy("slice").applyInArrow(add, "slice int, often binary").collect())
    bits = {r["slice"]: bytes(r["often"]) for r in rows}
    per_row = cells // slice_cells
    return [b"".join(bits.get(row * per_row + i, bytes(slice_cells // 8)) for i in range(per_row)) for row in (0, 1)]


def _screened(beginnings: DataFrame) -> DataFrame:
    """The beginnings with shared and up_shared: may another conversation begin so, too?"""
    spark = beginnings.sparkSession
    wanted = 8 * max(1, beginnings.count())
    cells = min(MOST_CELLS, max(LEAST_CELLS, 1 << (wanted - 1).bit_length()))
    sketch = spark.sparkContext.broadcast(_often_hit(beginnings, cells))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = [np.frombuffer(bits, np.uint8) for bits in sketch.value]

        def may_be_shared(batch: pa.RecordBatch, names: tuple[str, str]) -> np.ndarray:
            at = [batch.column(n).to_numpy() & (cells - 1) for n in names]
            return np.logical_and(*[(bits[i >> 3] >> (7 - (i & 7)).astype(np.uint8)) & 1 for bits, i in zip(often, at, strict=True)])

        for batch in batches:
            flags = [pa.array(may_be_shared(batch, n)) for n in (("a", "b"), ("up_a", "up_b"))]
            first = pa.compute.equal(batch.column("depth"), 1)  # the root is everybody's
            yield pa.RecordBatch.from_arrays([*batch.columns, flags[0], pa.compute.or_(flags[1], first)], [*batch.schema.names, "shared", "up_shared"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in beginnings.schema)
    return beginnings.mapInArrow(look_up, f"{schema}, shared boolean, up_shared boolean")


def _digest_of_ids(ends: DataFrame, keys: list[str]) -> DataFrame:
    """keys and ends_sha256, the SHA-256 of each group's ids in ascending order, joined by commas.

    Ids come as texts of at most ID_BLOCK ids, which a task reads one after the other."""
    blocks = (ends.groupBy(*keys, F.floor(F.col("conv_id") / ID_BLOCK).alias("_block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sha = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*[batch.column(i).to_pylist() for i in range(len(keys))], batch.column("ids").to_pylist(), strict=True):
                if at != key:
                    if key is not None:
                        done.append((*key, sha.hexdigest()))
                    key, sha = at, hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], [*keys, "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, sha.hexdigest())], [*keys, "ends_sha256"])

    ordered = blocks.repartition(*keys).sortWithinPartitions(*keys, "_block").select(*keys, "ids")
    return ordered.mapInArrow(digest, ", ".join(f"{k} long" for k in keys) + ", ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all conversations' beginnings, one row per node.

    turns has conv_id, turn, role and text; turns are ordered by turn, null first. A node at
    depth d stands for d turns (role and text) with which conversations begin; the root, at
    depth 0, for all conversations. Returned are conv_id, the least of its conversations;
    depth; parent_conv_id (root: null); n_convs; n_children; n_leaves, the nodes without
    children under it, itself included; saved_tokens, the words that conversations under it
    repeat; ends_sha256, a digest of the ids of conversations that end there.

    Null roles and texts equal empty ones; turns without conv_id are left out. Turns with the
    same number stay, in an order that depends on role and text only, so repeated rows are
    turns like others. Ids in ``conversations`` that have no turns end at the root. An empty
    table gives no rows. Other columns are ignored.
    """
    turns = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[
        F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = written(_screened(written(_beginnings(turns), "beginnings")), "screened-beginnings")
    digest = ["a", "b"]
    shared = rows.where("shared")
    groups = shared.groupBy("depth", *digest).agg(F.min("conv_id").alias("least"), F.count("*").alias("n_convs"), F.max("n_turns").alias("longest"))
    met = written(shared.join(groups, ["depth", *digest]), "shared-beginnings")

    # Of each conversation: up to where another one represents it, and whether it ends in a leaf of its own.
    other = F.col("least") != F.col("conv_id")
    convs = met.groupBy("conv_id").agg(
        F.coalesce(F.max(F.when(other, F.col("depth"))), F.lit(0)).alias("led"),
        F.coalesce(F.max(F.when(other, F.col("words_so_far"))), F.lit(0)).alias("led_words"),
        F.max_by(F.when(other, F.col("least")), F.when(other, F.col("depth"))).alias("leader"),
        (~F.bool_or((F.col("depth") == F.col("n_turns")) & (other | (F.col("longest") > F.col("depth"))))).cast("long").alias("leaf"))
    convs = written(convs, "shared-conversations")
    led = met.where(other).join(convs, "conv_id").groupBy("depth", *digest).agg(
        F.sum(((F.col("led") == F.col("depth")) & (F.col("n_turns") > F.col("depth"))).cast("long")).alias("more_children"),
        F.sum("leaf").alias("more_leaves"), F.sum(F.col("led_words") - F.col("words_so_far") + F.col("words")).alias("saved"))
    ends = _digest_of_ids(met.where("depth = n_turns").select(*digest, "conv_id"), digest)

    goes_on = (F.col("n_turns") > F.col("depth")).cast("long")
    nothing, itself = F.lit(hashlib.sha256(b"").hexdigest()), F.sha2(F.col("conv_id").cast("string"), 256)
    parent = F.when(F.col("depth") > F.coalesce("led", F.lit(0)) + 1, F.col("conv_id")).otherwise(F.col("leader"))
    many = (met.where(~other).join(convs, "conv_id").join(led, ["depth", *digest], "left").join(ends, digest, "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", (goes_on + F.coalesce("more_children", F.lit(0))).alias("n_children"),
        (F.col("leaf") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"), "words"))

    def alone(df: DataFrame, parent: F.Column) -> DataFrame:
        return df.select("conv_id", "depth", parent.alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), goes_on.alias("n_children"),
                         F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                         F.when(goes_on == 0, itself).otherwise(nothing).alias("ends_sha256"), "words")

    tails = alone(rows.where("NOT shared AND NOT up_shared"), F.col("conv_id"))
    forks = alone(rows.where("NOT shared AND up_shared").join(convs, "conv_id", "left"), parent)
    nodes = written(tails.unionByName(forks).unionByName(many), "tree-nodes")

    without = None
    members = rows.where("depth = 1").select("conv_id")
    if conversations is not None:
        without = (conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
                   .join(members, "conv_id", "left_anti"))
        members = members.unionByName(without)
    first = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    below = nodes.agg(F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"),
                      F.greatest(F.count(F.when(F.col("n_children") == 0, 1)), F.lit(1)).alias("n_leaves"),
                      F.coalesce(F.sum((F.col("n_convs") - 1) * F.col("words")), F.lit(0)).alias("saved_tokens"))
    one = F.lit(1).cast("long").alias("_one")
    root = first.withColumn("_one", one).join(below.withColumn("_one", one), "_one")
    if without is not None:
        root = root.join(_digest_of_ids(without.select(one, "conv_id"), ["_one"]), "_one", "left")
    else:
        root = root.withColumn("ends_sha256", F.lit(None).cast("string"))
    least = F.lit(first.first()["conv_id"] if first.first() else None).cast("long")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    top = root.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
                      "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    nodes = nodes.withColumn("parent_conv_id", F.when(F.col("depth") == 1, least).otherwise(F.col("parent_conv_id")))
    return nodes.select(columns).unionByName(top.select(columns))
