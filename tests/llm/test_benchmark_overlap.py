"""Test items are found in documents exactly as by comparing all shingles."""

import random
import re

from fleetpulse.llm.benchmark_overlap import benchmark_matches, document_benchmark_matches, without_benchmarks


def shingles(text, width=5):
    w = re.findall(r"[^\W_]+", (text or "").lower())
    width = min(width, len(w))
    return {tuple(w[i:i + width]) for i in range(len(w) - width + 1)} if w else set()


def expected(docs, items, least=0.8):
    out = []
    for doc_id, text in docs:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        for item_id, item in items:
            own = shingles(item)
            width = len(next(iter(own))) if own else 0
            there = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
            if own and len(own & there) >= least * len(own):
                out.append((doc_id, item_id, len(own), len(own & there)))
    return sorted(out, key=repr)


def test_quoted_edited_and_odd_items(spark):
    # Made up for the test.
    rng = random.Random(6)
    words = lambda n: [rng.choice("abcdefghijklm") + str(rng.randint(0, 99)) for _ in range(n)]
    items = [(i, " ".join(words(rng.choice([2, 4, 5, 6, 12, 40, 300])))) for i in range(60)]
    items += [(100, None), (101, ""), (102, items[5][1]), (102, items[5][1] + " more")]
    docs = []
    for i in range(150):
        quoted = items[i % 60][1].split()
        for _ in range(i % 4):
            quoted[rng.randrange(len(quoted))] = "changed"
        docs.append((i, " ".join(words(rng.randint(0, 200)) + quoted + words(rng.randint(0, 50))).upper()))
    docs += [(200, None), (201, ""), (3, docs[3][1]), (None, docs[4][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, doc_id int")
    made = sorted((tuple(r)[:4] for r in benchmark_matches(df, bench).collect()), key=repr)
    assert made == expected(docs, items)
    held = {r[0] for r in made}
    clean = without_benchmarks(df, bench)
    assert clean.columns == df.columns and {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - held
    assert benchmark_matches(df, bench.limit(0)).collect() == [] == benchmark_matches(df.limit(0), bench).collect()


def test_given_tables(spark, tiny):
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{tiny}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    made = sorted((tuple(r)[:4] for r in document_benchmark_matches(spark, tiny).collect()), key=repr)
    assert made == expected(docs, items)
