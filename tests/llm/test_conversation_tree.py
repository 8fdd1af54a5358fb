import collections
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import conversation_tree as ct

SCHEMA = "conv_id long, turn long, role string, text string, shared string"


def brute_force(convs: dict) -> set:
    nodes = {}
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children, leaves, saved = (collections.Counter() for _ in range(3))
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node, members in nodes.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(members) - 1) * words
            leaves[node[:depth]] += not children[node]
    return {(min(m), len(n), min(nodes[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(convs[c]) == len(n)).encode()).hexdigest())
            for n, m in nodes.items()}


def test_tree_equals_brute_force(spark, monkeypatch):
    # Made-up chats: shared beginnings, copies, one inside another, nulls, equal turn numbers, no turns.
    monkeypatch.setattr(ct, "STRETCH", 4)
    monkeypatch.setattr(ct, "ID_BLOCK", 8)
    convs = {c: [("user", f"question {c % 3}")] + [("bot", "a b\tc " * (k % 3) + str(c % (k + 2))) for k in range(c % 12)] for c in range(60)}
    convs[100] = [("user", "long talk")] + [("bot", f"turn {k}") for k in range(30)]
    convs[90] = convs[100][:20]
    convs[101] = convs[100] + [("", "")]
    rows = [(c, k or None, r or None, x or None, "clash") for c, turns in convs.items() for k, (r, x) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody", None), (200, 5, "user", "same", None), (200, 5, "user", "same", None)]
    convs[200] = [("user", "same")] * 2
    convs[300] = convs[-7] = []
    got = ct.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(c,) for c in convs], "conv_id long")).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(convs)


def test_a_full_sketch_costs_no_result(spark, monkeypatch):
    monkeypatch.setattr(ct, "LEAST_CELLS", 8)
    monkeypatch.setattr(ct, "MOST_CELLS", 8)
    convs = {c: [("user", f"hello {c % 7}"), ("bot", f"reply {c}")] for c in range(50)}
    rows = [(c, k, *t, None) for c, turns in convs.items() for k, t in enumerate(turns)]
    assert {tuple(r) for r in ct.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(convs)


def test_empty_table(spark):
    assert ct.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("stretch", [2, 4096])
def test_positions_do_not_depend_on_stretches(spark, monkeypatch, stretch):
    monkeypatch.setattr(ct, "STRETCH", stretch)
    rows = [(1, t, "user", str(t), None) for t in (7, 3, 12, 5)] + [(1, None, "user", "first", None)]
    placed = ct.numbered_turns(spark.createDataFrame(rows, SCHEMA)).orderBy(F.col("position")).collect()
    assert [(r.position, r.text, r.n_turns) for r in placed] == [(1, "first", 5), (2, "3", 5), (3, "5", 5), (4, "7", 5), (5, "12", 5)]
