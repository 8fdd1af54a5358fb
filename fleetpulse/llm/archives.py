"""Web archives (WARC 1.1) of pages: write them with Spark and read them back, in splits.

Every record starts with the magic line WARC/1.1, says in Content-Length how long its
payload is, and ends with two empty lines. Pages may hold that magic, too, so a reader that
starts in the middle of a file cannot trust it. Tasks cut their splits at every magic and
report, for each piece that looks like a record, where the next record would start and
where the chain of records from there leaves the split. Only pieces on the chain that leads
from the start of the file are records: pointer jumping finds where it enters each split,
and one walk over each split finds the rest. All other pieces belong to the payload of the
record before them.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table, written
from fleetpulse.session import new_run_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Shorter payloads are stored each, however often they repeat.
REVISIT_BYTES = 1000
#: The profile of revisit records whose payload equals that of an earlier one.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, path: str) -> None:
    """One record per page with its html as payload (null: empty), in gzip files under path.

    Of pages with equal payloads of at least REVISIT_BYTES, the one with the largest page_id is
    stored; the others become revisit records that refer to it. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("string").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", " ").alias("url"),
                         html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    long = F.col("page_id").cast("long")
    stored = pages.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(F.max(long).alias("stored"), F.count("*").alias("n"))
    stored = stored.where("n > 1").select("digest", "stored")
    # Written first, so that Spark knows its size: while it is small, the payloads stay where they are read.
    again = pages.select("page_id", "digest").join(stored, "digest").where(long < F.col("stored")).select("page_id", "digest", "stored").distinct()
    again = written(again, "revisits")
    pages = pages.join(again, ["page_id", "digest"], "left")
    revisit = F.col("stored").isNotNull()
    header = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("page_id", F.lit("")), F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
        F.lit(f"\r\nWARC-Date: {dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"), F.when(revisit, f"\r\nWARC-Profile: {SAME_PAYLOAD}").otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nWARC-Payload-Length: "), F.col("size").cast("string"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("stored").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Length: "), F.when(revisit, "0").otherwise(F.col("size").cast("string")), F.lit(END))
    pages.select(F.concat(header, F.when(revisit, "").otherwise(F.col("html"))).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


def _numbered(batch: pa.RecordBatch, at: list[int]) -> Iterator[tuple[tuple, int, memoryview]]:
    """Split, offset in it and text of every piece of a batch; ``at`` carries split and offset on."""
    for file, start, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
        if at[:1] != [(file, start)]:
            at[:] = (file, start), 0
        text = memoryview(content.as_buffer())
        yield at[0], at[1], text
        at[1] += len(text) + len(MAGIC)


def _next_record(at: int, text: memoryview) -> int:
    """Where the record after this piece would start; -1 if the piece names no length."""
    end = re.search(END.encode(), text)
    head = bytes(text[:end.start()] if end else text)
    length = next((line[15:].strip() for line in head.split(b"\r\n") if line[:15].lower() == b"content-length:"), b"")
    return at + len(MAGIC) + len(head) + 2 * len(END) + int(length) if length.isdigit() else -1


def _exits(at: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Where the chain from each piece goes when it finds no further piece in its split."""
    place = np.minimum(np.searchsorted(at, following), len(at) - 1)
    hop = np.where((at[place] == following) & (following[place] >= 0), place, np.arange(len(at)))
    while (hop[hop] != hop).any():
        hop = hop[hop]
    return following[hop]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of every piece: file, split, at (offset in the split), size, next and exit."""
    def table(split: tuple, rows: list[tuple]) -> pa.RecordBatch:
        at, size, following = np.array(rows, np.int64).T
        unknown, n = following < 0, len(rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([split[0]] * n, pa.string()), pa.array(np.full(n, split[1], np.int64)), pa.array(at), pa.array(size),
             pa.array(following, mask=unknown), pa.array(_exits(at, following), mask=unknown)], ["file", "split", "at", "size", "next", "exit"])

    position, last, rows = [], None, []
    for batch in batches:
        for split, at, text in _numbered(batch, position):
            if split != last and rows:
                yield table(last, rows)
                rows = []
            last = split
            rows.append((at, len(text) + len(MAGIC), _next_record(at, text)))
    if rows:
        yield table(last, rows)


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    position = []
    for batch in batches:
        places = pa.array([at for _, at, _ in _numbered(batch, position)], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), places, batch.column(2)], ["file", "split", "at", "content"])


def _walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over the pieces of whole splits in order: the record that each belongs to, and its end."""
    split = following = record = None
    for batch in batches:
        records, ends = [], []
        for file, start, place, after, entry in zip(*(batch.column(c).to_pylist() for c in ("file", "split", "place", "next", "entry")), strict=True):
            if (file, start) != split:
                split, following, record = (file, start), None, None
            if after is not None and (entry or place == following):
                record, following = place, after
            records.append(record)
            ends.append(following)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("file", "split", "at", "size", "place")), pa.array(records, pa.int64()),
                                          pa.array(ends, pa.int64())], ["file", "split", "at", "size", "place", "record", "end"])


def _entries(places: DataFrame) -> DataFrame:
    """file and place where the chain from the start of each file enters a split.

    Chains inside a split are followed already, so the rounds grow with the logarithm of the
    splits in a file; files in one split need none."""
    known = places.where("next IS NOT NULL")
    reached = known.where("place = 0").select("file", "place")
    leaving = known.where("exit >= split_end AND exit < file_end").select("file", "place", F.col("exit").alias("next"))
    if leaving.isEmpty():
        return reached
    jumps = written(leaving.join(known.select("file", F.col("place").alias("next")), ["file", "next"], "left_semi").select("file", "place", "next"), "record-jumps")
    n, before = reached.count(), 0
    while n > before:
        step = reached.join(jumps, ["file", "place"]).select("file", F.col("next").alias("place"))
        reached, before = written(reached.union(step).distinct(), "record-starts"), n
        n = reached.count()
        ahead = jumps.select("file", F.col("place").alias("next"), F.col("next").alias("far"))
        jumps = written(jumps.join(ahead, ["file", "next"]).select("file", "place", F.col("far").alias("next")), "record-jumps")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under path: file, place (offset), header (its lines) and payload.
    A file with a broken record, or one that is cut short, raises a ValueError that names the place."""
    lines = spark.read.option("lineSep", MAGIC).text(path).select(
        "_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    pieces = written(lines.mapInArrow(_measured, "file string, split long, at long, size long, next long, exit long"), "archive-pieces")
    # A split ends where the next one begins, so sizes give every piece its place in the file.
    file = Window.partitionBy("file")
    splits = pieces.groupBy("file", "split").agg(F.sum("size").alias("length"))
    # The text before the first magic of a file is empty and counts as one magic too many.
    splits = splits.select("file", "split", "length", (F.sum("length").over(file.orderBy("split")) - len(MAGIC)).alias("split_end"),
                           (F.sum("length").over(file) - len(MAGIC)).alias("file_end")).withColumn("start", F.col("split_end") - F.col("length"))
    splits = written(splits, "archive-splits")
    places = pieces.join(splits, ["file", "split"]).select(
        "file", "split", "at", "size", "split_end", "file_end", *[(F.col("start") + F.col(c)).alias(name) for c, name in (("at", "place"), ("next", "next"), ("exit", "exit"))]).where("place >= 0")

    entered = places.join(_entries(places).withColumn("entry", F.lit(True)), ["file", "place"], "left").select("file", "split", "at", "size", "place", "next", "entry")
    walked = written(entered.repartition("file", "split").sortWithinPartitions("file", "split", "at").mapInArrow(
        _walked, "file string, split long, at long, size long, place long, record long, end long"), "archive-records")
    # Pieces before the first record of a split go on with the last record of the splits before.
    owner = F.when(F.col("record").isNotNull(), F.struct("record", "end"))
    earlier = walked.groupBy("file", "split").agg(F.max(owner).alias("last")).select(
        "file", "split", F.max("last").over(file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    owned = walked.join(earlier, ["file", "split"]).withColumn("owner", F.coalesce(owner, "earlier"))
    # Most pieces are whole records. Only the others are looked up: parts of a record, and what no record holds.
    inside = F.coalesce(F.col("place") < F.col("owner.end"), F.lit(False))
    others = owned.where(~inside | (F.col("place") != F.col("owner.record")) | (F.col("owner.end") > F.col("place") + F.col("size")))
    others = written(others.select("file", "split", "at", F.when(inside, F.col("owner.record")).alias("record"), F.lit(True).alias("other")), "archive-parts")

    # The chain of records must lead through every piece and stop where the file does.
    astray = others.where("record IS NULL").join(splits, ["file", "split"]).select("file", (F.col("start") + F.col("at")).alias("place"))
    last = walked.groupBy("file").agg(F.max("end").alias("end"), F.max("record").alias("place")).join(splits.select("file", "file_end").distinct(), "file")
    if broken := astray.union(last.where("end > file_end").select("file", "place")).orderBy("file", "place").first():
        raise ValueError(f"{broken.file} holds no whole record at byte {broken.place}")

    located = lines.mapInArrow(_located, "file string, split long, at long, content binary")
    located = located.join(splits.select("file", "split", "start"), ["file", "split"]).select(
        "file", "split", "at", (F.col("start") + F.col("at")).alias("place"), F.col("content").cast("string").alias("content")).where("place >= 0")
    whole = located.join(others, ["file", "split", "at"], "left").where("other IS NULL").select("file", F.col("place").alias("record"), "content")
    parts = located.join(others.where("record IS NOT NULL"), ["file", "split", "at"])
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "content"))), lambda piece: piece.content)
    records = whole.union(parts.groupBy("file", "record").agg(F.array_join(in_order, MAGIC).alias("content")))
    head = F.substring_index("content", END, 1)
    body = F.octet_length(head) + len(END) + 1
    size = F.regexp_extract(head, "(?i)(?:^|\\n)content-length:\\s*(\\d+)", 1).cast("int")
    return records.select("file", F.col("record").alias("place"), head.alias("header"), F.col("content").cast("binary").substr(body, size).alias("payload"))


def _field(name: str):
    return F.regexp_extract("header", f"(?:^|\\n){name}: ([^\\r\\n]*)", 1)


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write the pages to archives on shared storage and read them back. Per page: page_id,
    payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to (of revisits)."""
    path = new_run_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    revisit = _field("WARC-Type") == "revisit"
    page = lambda name: F.regexp_extract(_field(name), "<urn:page:(-?\\d+)>", 1)
    to_id = lambda text: F.when(text != "", text).cast("long")
    return read_archives(pages.sparkSession, path).select(
        to_id(page("WARC-Record-ID")).alias("page_id"),
        F.when(revisit, _field("WARC-Payload-Length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring(_field("WARC-Payload-Digest"), 6, 40)).otherwise(F.sha1("payload")).alias("payload_digest"),
        _field("WARC-Type").alias("record_type"), to_id(page("WARC-Refers-To")).alias("refers_to"))


def page_archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page written to archives and read back."""
    return archived_pages(read_table(spark, tables_dir, "pages"))
