"""Vector groups equal a comparison of all pairs."""

import numpy as np

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.vector_copies import vector_groups


def groups_by_all_pairs(rows, cosine=0.98):
    unit = {}
    for vec_id, v, label in rows:
        x = np.array([np.nan if c is None else c for c in v or []], np.float64)
        if label is not None and vec_id is not None and len(x) and np.isfinite(x).all() and x.any():
            unit[vec_id] = label, x / np.linalg.norm(x)
    links = {r[0]: set() for r in rows}
    for a, (la, xa) in unit.items():
        for b, (lb, xb) in unit.items():
            if a != b and la == lb and len(xa) == len(xb) and xa @ xb >= cosine:
                links[a].add(b)
    out = {}
    for a in links:
        seen, todo = {a}, [a]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        low = min(seen) if a is not None else None
        out[a] = len(links[a]), low, a == low
    return out


def check(spark, rows):
    df = spark.createDataFrame([(i, v and [None if c is None else float(c) for c in v], k, 1) for i, v, k in rows], "vec_id long, embedding array<float>, label int, home int")
    made = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_groups(df).collect()}
    rows = [(i, None if v is None else [None if c is None else float(np.float32(c)) for c in v], k) for i, v, k in rows]
    expected = groups_by_all_pairs(rows)
    assert {k: v for k, v in made.items() if k is not None} == {k: v for k, v in expected.items() if k is not None}


def test_odd_vectors(spark):
    check(spark, [(1, [1, 0], 1), (2, [2, 0.01], 1), (3, [1, 0], 2), (4, [1, 0], None), (5, None, 1), (6, [0, 0], 1), (7, [1, None], 1),
                  (8, [float("nan"), 1], 1), (9, [float("inf"), 1], 1), (10, [3, 0], 1), (11, [1, 0, 0], 1), (12, [], 1), (-3, [1e30, 0], 1), (13, [1e-30, 0], 1)])
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_groups(empty).collect() == []


def test_chains_and_copies(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    rows = [(i, (base[i % 40] + rng.normal(size=8) * 0.12 * (i % 5)).tolist(), int(i % 2)) for i in range(400)]
    rows += [(1000 + i, base[0].tolist(), 0) for i in range(60)]
    check(spark, rows)


def test_given_vectors(spark, tiny):
    check(spark, [tuple(r) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding", "label").collect()])


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, None), (7, 7)]
    made = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert made == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1200)}
