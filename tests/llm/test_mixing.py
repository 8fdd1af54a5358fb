"""Mixing rates meet the wanted shares; the classifier finds held-out domains."""

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm.mixing import TARGETS, document_rates, domain_shares, language_labels, mixed


@pytest.fixture(scope="module")
def docs(spark, tiny):
    return spark.read.parquet(f"{tiny}/documents.parquet")


def test_held_out_domains_are_found(spark, docs):
    known = docs.where("doc_id % 2 = 0").selectExpr("doc_id", "lang AS domain")
    domains = list(TARGETS)
    shares = domain_shares(docs, known, domains).join(docs.where("doc_id % 2 = 1 AND n_chars > 200").select("doc_id", "lang"), "doc_id").collect()
    right = [domains[max(range(4), key=lambda d: r[f"p{d}"])] == r.lang for r in shares]
    assert sum(right) / len(right) > 0.9
    assert all(abs(sum(r[f"p{d}"] for d in range(4)) - 1) < 1e-9 for r in shares)


@pytest.mark.parametrize("least", [0.0, 1.0])
def test_expected_tokens_match_targets(spark, docs, tiny, least):
    labelled = language_labels(docs, spark.read.parquet(f"{tiny}/labels.parquet"))
    rates = document_rates(docs, labelled, TARGETS, least)
    assert rates.count() == docs.count()
    assert rates.agg(F.min("rate")).first()[0] >= least
    shares = domain_shares(docs, labelled, list(TARGETS)).drop("n_tokens").join(rates, "doc_id")
    tokens = shares.agg(*[F.sum(F.col("n_tokens") * F.col("rate") * F.col(f"p{d}")) for d in range(4)]).first()
    for made, wanted in zip(tokens, TARGETS.values(), strict=True):
        assert abs(made / sum(tokens) - wanted) < 2e-3


def test_odd_rows(spark):
    # Made up for the test: null and empty texts, repeated and missing ids, clashing column names.
    rows = [(1, "the water in the well", "a", 1), (2, None, "b", 2), (2, None, "b", 2), (None, "x", None, 3), (3, "", "a", 4), (4, "qqq " * 900, "b", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rate string, p0 int")
    labelled = df.selectExpr("doc_id", "rate AS domain")
    out = mixed(df, labelled, {"a": 0.5, "b": 0.5})
    assert out.columns == df.columns
    assert {(r.doc_id, r.p0) for r in out.collect()} == {(r[0], r[3]) for r in rows}
    assert mixed(df.limit(0), labelled.limit(0), {"a": 1}).collect() == []


def test_columns_of_any_name_stay(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", i, i, i, None) for i in range(40)] + [(None, None, None, 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, copies long, _rated long, row long, `a.b` long")
    labelled = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("lang").alias("domain"))
    got = mixed(docs, labelled, {"en": 0.5, "de": 0.5})
    assert got.columns == docs.columns and set(map(tuple, got.collect())) == set(rows)
