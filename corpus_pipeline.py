"""From raw documents to token files for training, as five stages over whole tables.

Each stage takes the documents that the one before it kept and returns documents again;
the last one returns where each document stands in the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.benchmark_overlap import without_benchmarks
from fleetpulse.llm.mixing import TARGETS, language_labels, mixed
from fleetpulse.llm.near_copies import without_near_copies
from fleetpulse.llm.quality import fit_quality, good_documents
from fleetpulse.llm.storage import read_table, written
from fleetpulse.llm.token_files import encoded_corpus
from fleetpulse.llm.tokenizing import tokenizer_file


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of the benchmark table."""
    return without_benchmarks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of languages below their target repeated; every document stays."""
    return mixed(docs, language_labels(docs, read_table(spark, sf_dir, "labels")), TARGETS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, written to files and read back."""
    return encoded_corpus(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
