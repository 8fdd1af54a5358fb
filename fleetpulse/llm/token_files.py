"""Token ids of a corpus in a compact binary form, for training jobs to read.

Documents stand in ascending doc_id order, each followed by an end id. Every id takes
the fewest bits that hold the vocabulary (little-endian bit order). Ids are packed in
blocks; a block is one row of a Parquet table, so any storage that Spark reaches can
hold it and a lost task is simply run again:

    shard, block   place in the order of the corpus
    doc_ids        the documents of the block
    ends           for each of them, the number of ids in the block up to its end
    width, payload bits per id; the packed ids

A reader finds any document by the block's columns and unpacks it with numpy alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table
from fleetpulse.llm.tokenizing import encoder, tokenizer_file
from fleetpulse.session import new_run_dir

BLOCK_IDS = 1 << 19
END_ID = 2


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in width bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids start up to stop of a packed block, reading only their bytes."""
    if width in (8, 16, 32):
        size = width // 8
        return np.frombuffer(payload, f"<u{size}", stop - start, start * size).astype("<u4")
    first = start * width // 8
    part = np.frombuffer(payload, np.uint8, -(-stop * width // 8) - first, first)
    bits = np.unpackbits(part, bitorder="little")[start * width - first * 8:][:(stop - start) * width]
    return (bits.reshape(-1, width).astype("<u4") << np.arange(width, dtype="<u4")).sum(axis=1, dtype="<u4")


def write_token_files(docs: DataFrame, tokenizer: bytes, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write the corpus to path.

    A null text is empty: only its end id is stored. Rows without a doc_id come first;
    rows with the same doc_id stand in the order of their texts. Other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, shard, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        width = max(own.size - 1, end_id).bit_length()
        end = np.array([end_id], "<u4").tobytes()
        held: list[bytes] = []
        doc_ids: list = []
        ends: list[int] = []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([doc_ids], pa.list_(id_type)),
                 pa.array([ends], pa.list_(pa.int64())), pa.array([width], pa.int32()), pa.array([pack(ids, width)], pa.binary())],
                ["shard", "block", "doc_ids", "ends", "width", "payload"])

        id_type = None
        for batch in batches:
            id_type = batch.column(0).type
            for doc_id, parts in zip(batch.column(0).to_pylist(), own.encode(batch.column(1)), strict=True):
                ids = b"".join(parts) + end
                held.append(ids)
                doc_ids.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(ids) // 4)
                if ends[-1] >= BLOCK_IDS:
                    yield block()
                    number += 1
                    held, doc_ids, ends = [], [], []
        if ends:
            yield block()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"shard int, block int, doc_ids array<{kind}>, ends array<long>, width int, payload binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, columns: str,
                     digest: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens (with the end
    id), and what ``digest`` makes of its ids, named and typed by ``columns``."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    # One row per shard, then per block: places come from counts, not from the ids.
    sizes = blocks.select("shard", "block", F.element_at("ends", -1).alias("n"))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    places = sizes.select("shard", "block", (F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")).alias("block_start"))
    places = places.join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("place"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pandas as pd
        for batch in batches:
            for shard, block, doc_ids, ends, width, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = unpack(payload, width, 0, ends[-1])
                starts = [0, *ends[:-1]]
                made = list(zip(*(digest(ids[a:b]) for a, b in zip(starts, ends, strict=True)), strict=True))
                fixed = [pa.array([shard] * len(ends), pa.int32()), pa.array([block] * len(ends), pa.int32()),
                         pa.array(doc_ids, batch.schema.field("doc_ids").type.value_type),
                         pa.array(starts, pa.int64()), pa.array(np.diff([0, *ends]), pa.int64())]
                yield pa.RecordBatch.from_arrays(fixed + [pa.array(pd.Series(list(x))) for x in made],
                                                 [f"c{i}" for i in range(len(fixed) + len(made))])

    names = [c.split()[0] for c in columns.split(", ")]
    docs = blocks.mapInArrow(decode, f"shard int, block int, doc_id {kind}, own_start long, n_tokens long, {columns}")
    return docs.join(places, ["shard", "block"]).select(
        "doc_id", (F.col("place") + F.col("own_start")).alias("start"), "n_tokens", *names)


def encoded_corpus(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Write the documents' token ids to a new folder on shared storage, read them back and
    return per document doc_id, start, n_tokens and ids_crc32, the checksum of its ids."""
    path = new_run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, path)
    return read_token_files(docs.sparkSession, path, "ids_crc32 long", lambda ids: (zlib.crc32(ids),))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids with the 50k byte-level BPE vocabulary, written and read back."""
    return encoded_corpus(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
