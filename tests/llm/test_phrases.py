import collections
import random
import re

import numpy as np
import pytest

from fleetpulse.llm import phrases

SCHEMA = "doc_id long, lang string, text string, words string, f string"


def brute_force(docs: list, least: int, most: int) -> set:
    f, n = collections.Counter(), collections.Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if a >= least and len(p[1]) > 1}
    inner = collections.defaultdict(int)
    for (lang, p), a in found.items():
        for size in range(2, len(p)):
            for i in range(len(p) - size + 1):
                inner[lang, p[i:i + size]] = max(inner[lang, p[i:i + size]], a)
    rows = collections.defaultdict(list)
    for (lang, p), a in found.items():
        if 100 * inner[lang, p] < 80 * a:
            score, _, left, right = min((2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
            rows[lang].append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i, p.decode(), -a, left, right, n[lang], -s) for lang, r in rows.items() for i, (s, a, p, left, right) in enumerate(sorted(r)[:most], 1)}


@pytest.mark.parametrize("most", [2000, 7])
def test_phrases_equal_brute_force(spark, monkeypatch, most):
    # Made-up texts: fixed phrases among random words, two languages, capitals, nulls, repeated rows.
    monkeypatch.setattr(phrases, "HELD_PHRASES", 200)
    rng = random.Random(3)
    fixed = ["New york City hall", "ad\thoc", "Élan  vital", "a a a a", "über. den"]
    docs = []
    for i in range(400):
        words = [rng.choice([*fixed, *"abcdefgh", "x,", "y.\n", "\x0b", "ß"]) for _ in range(rng.randrange(40))]
        docs.append((rng.choice(["en", "de", None]), " ".join(words)))
    docs += [("en", None), ("en", ""), ("fr", "only once"), ("de", "a b " * 5000)] + docs[:50]
    rows = [(i % 390, *d, "clash", None) for i, d in enumerate(docs)]
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=12, most=most).collect()
    assert {tuple(r) for r in got} == brute_force(docs, 12, most)


def test_score_is_exact_beyond_64_bits(spark):
    a, left, right = 2**62 - 1, 2**62 + 12345, 2**62 + 6789
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases._score("a", "l", "r")).first()
    assert row[0] == 2000000 * a // (left + right)


def test_each_phrase_is_counted_in_every_shard_once(spark):
    """A phrase whose words become frequent only in the last shard still gets its full count."""
    docs = [(i, "en", "rare pair here" if i >= 60 else "filler", None, None) for i in range(100)]
    found, totals = phrases.frequent_phrases(spark.createDataFrame(docs, SCHEMA), least=40)
    assert {(r.phrase, r.f) for r in found.collect()} == {(p, 40) for p in ("rare", "pair", "here", "rare pair", "pair here", "rare pair here")} | {("filler", 60)}
    assert totals.first().n == 60 + 120


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sums_of_equal_keys():
    keys, counts = phrases._added(np.array([5, 2, 5], np.uint64), np.array([1, 2, 3]))
    assert keys.tolist() == [2, 5] and counts.tolist() == [2, 4]
