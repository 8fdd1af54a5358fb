"""The quality model tells held-out documents apart and scores every row."""

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.llm.quality import document_quality, fit_quality, good_documents, held_out, quality_scores


def test_held_out_accuracy(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    rows = document_quality(spark, small).where("held_out").join(labels, "doc_id").select("score", "predicted", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad])
    assert ranked > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93
    assert np.mean([s >= 0.3 for s in good]) > 0.98


def test_odd_rows_and_missing_labels(spark, tiny):
    docs, labels = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a b", 6), (2, "long text " * 50_000, 7)], "doc_id long, text string, score int")
    model = fit_quality(docs, labels)
    scored = quality_scores(odd, model).collect()
    assert len(scored) == 4 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)
    assert good_documents(odd, model).columns == odd.columns
    assert quality_scores(odd.limit(0), model).collect() == []
    assert fit_quality(docs, labels.limit(0)) is None
    assert {r.score for r in quality_scores(odd, None).collect()} == {0.5}
    assert good_documents(odd, None).count() == 4


def test_held_out_labels_are_never_read(spark, tiny):
    docs, labels = (spark.read.parquet(f"{tiny}/{t}.parquet") for t in ("documents", "labels"))
    turned = labels.withColumn("quality", (labels.quality + held_out(labels.doc_id).cast("int")) % 2)
    one, two = (sorted(map(tuple, quality_scores(docs, fit_quality(docs, x)).collect())) for x in (labels, turned))
    assert one == two


def test_texts_that_differ_only_far_from_their_start(spark):
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    end = F.when(F.col("quality") == 1, F.repeat(F.lit("Good tales end well. "), 2000)).otherwise(F.repeat(F.lit("77 %% 12 || "), 2000))
    docs = labels.select("doc_id", F.concat(F.repeat(F.lit("same words "), 16_000), end).alias("text"))
    scores = {r.doc_id: r.score for r in quality_scores(docs, fit_quality(docs, labels)).collect()}
    assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if i % 2 == 0)
