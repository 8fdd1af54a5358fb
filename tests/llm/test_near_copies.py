"""Near-copy groups equal a comparison of all pairs of whole texts."""

import random
import re
from collections import Counter

import numpy as np

from fleetpulse.llm.near_copies import SAMPLES, Sampler, document_near_copies, near_copy_groups, without_near_copies


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles_of(text):
    w = words_of(text)
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def groups_by_all_pairs(rows, least=0.8):
    sets = {i: shingles_of(t) for i, t in rows}
    low = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and similarity(sets[a], sets[b]) >= least]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def corpus():
    """Made up for the test: texts with copies, light and heavy edits, shared passages and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 7)))
    texts = []
    passage = [word() for _ in range(60)]
    for _ in range(40):
        base = [word() for _ in range(rng.randint(3, 400))]
        texts.append(base)
        for edits in (0, 1, 2, 5, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    texts += [[word() for _ in range(40)] + passage for _ in range(30)]
    rows = [" ".join(t) for t in texts] + ["", None, "...", "one", "One!", "one two", "Été été", "été  ÉTÉ"]
    return list(enumerate(rows))


def test_groups_of_odd_and_edited_texts(spark):
    rows = corpus()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, group_id string")
    made = {r.doc_id: r.group_id for r in near_copy_groups(df).collect()}
    assert made == groups_by_all_pairs(rows)
    assert near_copy_groups(df.limit(0)).collect() == []


def test_large_group_of_near_copies(spark):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(900):
        text = list(base)
        text[rng.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join(f"y{rng.randrange(9999)}" for _ in range(50))) for i in range(50)]
    made = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").count()
    assert made == 51


def test_copies_that_make_a_third_of_all_documents(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(205)]
    rows = [(0, " ".join(base))]
    for i in range(1, 1000):
        text = list(base)
        for at in rng.sample(range(5, 200, 6), 4):  # 181 of 221 shingles stay shared with the base: 0.82
            text[at] = f"x{i}y{at}"
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join(f"z{rng.randrange(99999)}" for _ in range(12))) for i in range(2000)]
    made = near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).where("group_id = 0").count()
    assert made == 1000


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e f g", 1), (1, "a b c d e f g", 2), (2, "A b c d e f g!", 3), (3, "other words here", 4), (None, "a b c d e f g", 5), (4, None, 6), (5, "", 7)]
    left = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, n long"))
    assert left.columns == ["doc_id", "text", "n"]
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 1, 3, 4, 5]


def test_draws_agree_as_often_as_weighted_similarity_says():
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    one, two = rng.choice([1, 2.5, 3.77], 400), rng.choice([1, 2.5, 3.77], 400)
    equal = []
    for _ in range(40):
        keys = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
        a, b = (Sampler().samples(np.zeros(1, int), keys, w)[0] for w in (one, two))
        equal.append((a == b).mean())
    assert abs(np.mean(equal) - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 4 / (40 * SAMPLES) ** 0.5


def test_given_documents(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    made = {r.doc_id: r.group_id for r in document_near_copies(spark, tiny).collect()}
    assert made == groups_by_all_pairs(rows)
