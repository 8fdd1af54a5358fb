"""Count the tokens of documents, to plan context lengths and training budgets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm.storage import read_table
from fleetpulse.llm.tokenizing import encoder, tokenizer_file

LIMIT = 512


def token_counts(docs: DataFrame, tokenizer: bytes, limit: int = LIMIT) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more tokens than limit).

    ``tokenizer`` is the content of a tokenizer file. Whole texts are counted, without
    begin, end or padding tokens. A null text counts as empty (no bytes, no tokens);
    repeated rows are counted each. Only lengths leave the Python workers, and there is
    no shuffle. Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            tokens = [sum(map(len, parts)) // 4 for parts in own.encode(batch.column(1))]
            size = pc.binary_length(batch.column(1).cast(pa.large_binary())).fill_null(0).cast(pa.int64())
            tokens = pa.array(tokens, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), size, tokens, pc.greater(tokens, limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document with the 50k byte-level BPE vocabulary."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
