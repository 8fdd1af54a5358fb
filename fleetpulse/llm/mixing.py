"""Repeat documents so that a corpus holds its domains in wanted shares of tokens.

A document need not belong to one domain. A classifier learned from labelled documents
gives every document a share in each domain: naive Bayes over how often the SYMBOLS occur,
softened so that a long text is not more certain than one of CERTAINTY characters. The
rate of a document (how often the corpus holds it, on average) then solves a least-squares
problem: expected tokens per domain should match the targets, no rate below ``least_rate``.
Projected gradient steps solve it; each step is one aggregation over a narrow table.

All steps are built-in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table, written

SYMBOLS = tuple("etanihsrdlwuqp") + ("é", "è", "ñ", "ó", "ü", "ä")
CERTAINTY = 100
#: Wanted shares of tokens by language.
TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
STEPS = 100
TOLERANCE = 1e-4


def token_estimate(text: Column) -> Column:
    """About four bytes make a token."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def _symbol_counts(text: Column) -> list[Column]:
    text = F.coalesce(F.lower(text), F.lit(""))
    size = F.octet_length(text)
    return [((size - F.octet_length(F.replace(text, F.lit(s), F.lit("")))) / len(s.encode())).alias(f"s{i}") for i, s in enumerate(SYMBOLS)]


def _sum(columns) -> Column:
    return reduce(Column.__add__, columns)


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Log share of each domain among the labelled documents, and log shares of the symbols in it.

    ``labelled`` has doc_id and domain. Domains without a labelled document are given one
    that holds every symbol once."""
    labelled = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull()).select("doc_id", "domain").distinct()
    counts = docs.select("doc_id", *_symbol_counts(F.col("text"))).join(labelled, "doc_id")
    sums = counts.groupBy("domain").agg(F.count("*").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(len(SYMBOLS))])
    found = {r.domain: r for r in sums.collect()}
    n = np.array([1 + (found[d].n if d in found else 0) for d in domains], float)
    s = np.array([[1 + (found[d][f"s{i}"] if d in found else 0) for i in range(len(SYMBOLS))] for d in domains], float)
    return np.log(n / n.sum()), np.log(s / s.sum(axis=1, keepdims=True))


def domain_shares(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """doc_id, n_tokens and p0, p1, ...: each document's share in the domains (they add up to 1)."""
    prior, symbols = fit_domains(docs, labelled, domains)
    counted = docs.select("doc_id", token_estimate(F.col("text")).alias("n_tokens"), *_symbol_counts(F.col("text")))
    total = _sum(F.col(f"s{i}") for i in range(len(SYMBOLS)))
    scale = F.least(F.lit(1.0), CERTAINTY / F.greatest(total, F.lit(1.0)))
    scores = counted.select("doc_id", "n_tokens", *[
        (F.lit(float(prior[d])) + scale * _sum(F.col(f"s{i}") * float(symbols[d][i]) for i in range(len(SYMBOLS)))).alias(f"z{d}")
        for d in range(len(domains))])
    top = F.greatest(*[F.col(f"z{d}") for d in range(len(domains))]) if len(domains) > 1 else F.col("z0")
    odds = scores.select("doc_id", "n_tokens", *[F.exp(F.col(f"z{d}") - top).alias(f"e{d}") for d in range(len(domains))])
    return odds.select("doc_id", "n_tokens", *[(F.col(f"e{d}") / _sum(F.col(f"e{k}") for k in range(len(domains)))).alias(f"p{d}")
                                               for d in range(len(domains))])


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 1.0) -> DataFrame:
    """Per row of docs: doc_id, n_tokens (estimate), domain (the likeliest), rate and copies.

    ``copies`` is the rate rounded up or down by a hash of the id, so that it is right on
    average. With a least rate of 1 no document is dropped: domains below their target are
    repeated. With 0, the corpus keeps its size and documents may go. Null texts have no
    tokens and count as texts without symbols; rows without a doc_id are rated, too. An
    empty table gives no rows. Other columns are ignored.
    """
    domains = [d for d, share in targets.items() if share > 0]
    wanted = np.array([targets[d] for d in domains], float)
    wanted /= wanted.sum()
    shares = written(domain_shares(docs, labelled, domains), "domain-shares")
    p = [F.col(f"p{d}") for d in range(len(domains))]
    both = [(i, j) for i in range(len(p)) for j in range(i, len(p))]
    first = shares.agg(F.sum("n_tokens").alias("total"), *[F.sum(F.col("n_tokens") * q).alias(f"t{d}") for d, q in enumerate(p)],
                       *[F.sum(F.col("n_tokens") * p[i] * p[j]).alias(f"m{i}_{j}") for i, j in both]).first()
    total = float(first.total or 1)
    now = np.array([first[f"t{d}"] or 0 for d in range(len(p))], float) / total
    curve = np.zeros((len(p), len(p)))
    for i, j in both:
        curve[i, j] = curve[j, i] = (first[f"m{i}_{j}"] or 0) / total
    # The smallest corpus in which no domain has to shrink below its least rate.
    goal = wanted * (max(1.0, least_rate * float((now / wanted).max())) if least_rate else 1.0)
    largest = max(1e-9, float(np.linalg.eigvalsh(curve)[-1]))
    # Steps scaled by the curvature take few passes; plain ones take over where a bound makes those stall.
    steps = [np.linalg.inv(curve + 1e-3 * largest * np.eye(len(p))), np.eye(len(p)) / largest]
    rate, rated, error = F.lit(1.0), shares, np.linalg.norm(goal - now)
    for k in range(1, STEPS + 1):
        missing = goal - now
        if not first.total or np.abs(missing).max() < TOLERANCE * goal.sum():
            break
        rate = F.greatest(F.lit(float(least_rate)), rate + _sum(q * float(m) for q, m in zip(p, steps[0] @ missing, strict=True)))
        if k % 20 == 0:  # keep the expression short
            rated = written(rated.withColumn("rate", rate), "rates")
            rate = F.col("rate")
        row = rated.select((F.col("n_tokens") * rate).alias("w"), *p).agg(*[F.sum(F.col("w") * q) for q in p]).first()
        now = np.array([x or 0 for x in row], float) / total
        before, error = error, np.linalg.norm(goal - now)
        if error > 0.99 * before:
            steps = steps[1:]
            if not steps:
                break
    likeliest = F.element_at(F.array(*map(F.lit, domains)), F.array_position(F.array(*p), F.array_max(F.array(*p))).cast("int"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    return (rated.select("doc_id", "n_tokens", likeliest.alias("domain"), rate.alias("rate"))
            .withColumn("copies", F.floor(F.col("rate") + chance)))


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least_rate: float = 1.0) -> DataFrame:
    """The documents, with all their columns, each as many times as its rate says."""
    rates = document_rates(docs, labelled, targets, least_rate).where("copies != 1 AND doc_id IS NOT NULL")
    rates = rates.groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # Rows travel as one value, so that no column of theirs can clash.
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    taken = rows.join(rates, "doc_id", "left").where("copies IS NULL OR copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1))).cast("array<long>"))).select("row.*")


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that people have labelled, with their language as the domain."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")


def document_mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take each document for the wanted shares of languages."""
    docs = read_table(spark, tables_dir, "documents")
    return document_rates(docs, language_labels(docs, read_table(spark, tables_dir, "labels")), TARGETS)
