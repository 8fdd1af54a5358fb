"""Tie together the members of groups that are alike, without forming all pairs.

A group may hold any share of all rows. It is cut into blocks of bounded size; its
leader (the smallest id) joins every block. Inside a block, members are compared until
no pair of different classes is left open. Then only the members of large groups that
are not like their leader still have to meet the other blocks. A group of true copies
thus costs time in proportion to its size, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import written

BLOCK_ROWS = 256
#: Roles of a row in its block: tied to the leader already, or still to be compared with all others.
PLAIN, TIED, ASKED = 0, 1, 2

#: Makes, of a column of payloads, a test of pairs: (rows, rows) -> whether each pair is alike.
Comparer = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def _tie_block(rows: np.ndarray, role: np.ndarray, alike) -> tuple[np.ndarray, np.ndarray]:
    """Ties among rows: between the asked ones and all others, or without any asked,
    enough to connect all that are alike."""
    n, left, right = len(rows), [], []
    low, open_ = np.arange(n), np.ones(n, bool)
    asked = np.flatnonzero(role == ASKED).tolist()
    late = bool(asked)
    if (role == TIED).any():
        low[role == TIED] = np.flatnonzero(role == TIED)[0]
    while late or open_.any():
        if late:
            if not asked:
                break
            at = asked.pop()
        else:
            # Leave the class with most open members for last: the pairs inside it need no test.
            sizes = np.bincount(low[open_], minlength=n)
            rest = np.flatnonzero(open_ & (low != np.argmax(sizes))) if left else np.zeros(1, np.int64)
            if not len(rest):
                break
            at = rest[0]
        others = np.flatnonzero(low != low[at])
        hit = others[alike(np.full(len(others), rows[at]), rows[others])]
        hit = hit[np.unique(low[hit], return_index=True)[1]]  # one tie to a class is enough
        left.append(np.full(len(hit), at))
        right.append(hit)
        for one in np.unique(low[hit]):
            low[low == one] = low[at]
        open_[at] = False
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def _tie(comparer: Comparer):
    """Over rows sorted by group (key, id, role, payload): ties of two ids each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def ties(table: pa.Table) -> pa.RecordBatch:
            key, ids = table["key"].to_numpy(), table["id"].to_numpy()
            role = table["role"].to_numpy()
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            sizes = np.diff(np.append(first, len(key)))
            alike = comparer(table["payload"].combine_chunks())
            # All members against the first of their group at once; most groups need no more.
            leader = np.repeat(first, sizes)
            late = np.maximum.reduceat(role, first) > PLAIN
            rows = np.flatnonzero((leader != np.arange(len(key))) & ~np.repeat(late, sizes))
            ok = alike(rows, leader[rows])
            a, b = [ids[rows[ok]]], [ids[leader[rows[ok]]]]
            unlike = np.isin(first, leader[rows[~ok]]) & (sizes > 2)
            for f, n, is_open in zip(first, sizes, unlike | late, strict=True):
                if is_open:
                    own = np.arange(f, f + n)
                    i, j = _tie_block(own, role[own], alike)
                    a.append(ids[own[i]])
                    b.append(ids[own[j]])
            a, b = np.concatenate(a), np.concatenate(b)
            return pa.RecordBatch.from_arrays([pa.array(a[a != b], pa.int64()), pa.array(b[a != b], pa.int64())], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            key = table["key"].to_numpy()
            cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
            if cut:
                yield ties(table.slice(0, cut))
            held = table.slice(cut)
        if held is not None:
            yield ties(held)
    return run


def tie_alike(members: DataFrame, comparer: Comparer, name: str) -> DataFrame:
    """Ties (a, b) that connect all members of a group that are alike, directly or through others.

    ``members`` has the columns group_key (long), id (long) and payload, without nulls; an
    id occurs once in a group. ``comparer`` must give the same answer for a pair in either order.
    """
    def compared(rows: DataFrame, *key: str) -> DataFrame:
        rows = rows.select(F.xxhash64(*key).alias("key"), "id", "role", "payload")
        return rows.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_tie(comparer), "a long, b long")

    sizes = members.groupBy("group_key").agg(F.count("*").alias("n"), F.min("id").alias("leader")).where("n > 1")
    sizes = sizes.select("group_key", "leader", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = members.join(sizes, "group_key").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).withColumn("role", F.lit(PLAIN))
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    spread = members.withColumn("block", F.explode(F.when(F.col("id") == F.col("leader"), all_blocks).otherwise(F.array("block"))))
    ties = written(compared(spread, "group_key", "block").distinct(), f"{name}-ties")

    large = written(members.where("blocks > 1"), f"{name}-large-groups")
    if large.isEmpty():
        return ties
    direct = ties.selectExpr("a AS id", "b AS leader").union(ties.selectExpr("b", "a")).distinct().withColumn("tied", F.lit(True))
    tied = F.col("tied").isNotNull() | (F.col("id") == F.col("leader"))
    large = written(large.drop("role").join(direct, ["id", "leader"], "left").withColumn("role", F.when(tied, TIED).otherwise(PLAIN)), f"{name}-led-groups")
    # Those apart from their leader meet every block, in portions of bounded size.
    apart = large.where(F.col("role") == PLAIN)
    portions = apart.groupBy("group_key").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("portions"))
    asked = (apart.join(portions, "group_key").withColumn("portion", F.pmod(F.xxhash64("id"), F.col("portions")).cast("int"))
             .withColumn("block", F.explode(all_blocks)).withColumn("role", F.lit(ASKED)))
    met = large.join(portions, "group_key").withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
    columns = ["group_key", "block", "portion", "id", "role", "payload"]
    return ties.union(written(compared(asked.select(columns).union(met.select(columns)), "group_key", "block", "portion").distinct(), f"{name}-late-ties"))
