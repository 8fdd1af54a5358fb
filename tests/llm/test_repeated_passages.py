"""Repeated passages are found exactly as by comparing every window of words."""

import hashlib
import random
import re
from collections import Counter

from fleetpulse.llm import repeated_passages
from fleetpulse.llm.repeated_passages import COVER, PERIOD, documents_without_repeats, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def cut_by_all_windows(rows, width=35):
    words = [WORD.findall(t or "") for _, t in rows]
    seen = Counter(tuple(w[i:i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for (doc_id, _), w in zip(rows, words, strict=True):
        covered = set()
        for i in range(len(w) - width + 1):
            if seen[tuple(w[i:i + width])] > 1:
                covered.update(range(i, i + width))
        kept = " ".join(x for i, x in enumerate(w) if i not in covered)
        out.append((doc_id, len(w), len(covered), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_cover_meets_every_pair_of_positions():
    for i in range(PERIOD):
        assert any((d in COVER) and ((d + i) % PERIOD in COVER) for d in range(PERIOD))


def test_passages_of_all_lengths_and_places(spark):
    # Made up for the test.
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefgh") * rng.randint(1, 3) + rng.choice(["", ".", "é", " x", " "])
    passages = [[word() for _ in range(n)] for n in (20, 34, 35, 36, 50, 80)]
    rows = []
    for i in range(120):
        text = [word() for _ in range(rng.randint(0, 60))]
        for p in rng.sample(passages, rng.randint(0, 3)):
            text += p + [word() for _ in range(rng.randint(0, 30))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(500, "go " * 34), (501, "run " * 35), (502, "stop " * 36), (503, None), (504, ""), (505, " \n "), (506, rows[3][1]), (507, rows[3][1]), (3, rows[3][1]), (None, rows[4][1])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, key int").repartition(5)
    assert sorted(map(tuple, without_repeats(df, digest=True).collect()), key=repr) == cut_by_all_windows(rows)
    plain = without_repeats(df.where("doc_id = 502")).first()
    assert (plain.n_words, plain.n_removed, plain.text) == (36, 36, "")
    assert without_repeats(df.limit(0)).collect() == []


def test_given_documents(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, documents_without_repeats(spark, tiny).collect()), key=repr) == cut_by_all_windows(rows)


def test_answers_do_not_grow_with_partitions(spark):
    """One row for each document with repeats, whatever the number of parts, and the same places."""
    words = [f"w{i}" for i in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(words[i * 10:i * 10 + 400])) for i in range(200)], "key long, text string").repartition(6)
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), {}
    try:
        for parts in (8, 160):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            rows = repeated_passages._repeats(docs, repeated_passages._anchors, "anchors").collect()
            found[parts] = {r.key: sorted(repeated_passages._positions(r.places).tolist()) for r in rows}
            assert len(rows) == len(found[parts]) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[8] == found[160]
