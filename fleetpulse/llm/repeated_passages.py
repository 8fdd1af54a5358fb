"""Cut out passages that occur more than once in a corpus, wherever they start.

A window is WINDOW consecutive words; every word under a window that also starts elsewhere
goes. Hashing all windows would move more data than the corpus itself, so the search has
two steps. First, anchors (windows of ANCHOR words) are hashed only where their position
modulo PERIOD is in a difference cover: for any two positions some shift below PERIOD takes
both into the cover, so two equal windows always share an anchor at equal offsets. Second,
only windows around anchors that occur twice are hashed whole and decide.

Both steps find repeats in the same way: tasks send each distinct hash once, to the part
of the hash space that it belongs to, so a passage in a third of all documents puts no
more on one task than any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import read_table, written
from fleetpulse.llm.words import EXACT, Block, blocks

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1
#: Hashes that a task holds before it sends them.
HELD_HASHES = 1 << 20
#: Texts that are split into words at a time.
HELD_TEXTS = 256
#: Bytes of text for each part of the hash space; one task answers for a part.
PART_BYTES = 1 << 25

#: Of a block and its row numbers: word positions to test, their hashes, and an independent hash that picks the part.
Hashes = Callable[[Block, pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _groups(values: np.ndarray) -> list[tuple[int, int]]:
    """Runs of equal values."""
    if not len(values):
        return []
    edges = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return list(zip(edges, np.append(edges[1:], len(values)), strict=True))


def _packed(part: np.ndarray, keys: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """Keys and places as one row for each part that they go to."""
    order = np.argsort(part, kind="stable")
    for a, b in _groups(part[order]):
        own = order[a:b]
        yield int(part[own[0]]), keys[own].tobytes(), places[own].tobytes()


def _repeats(docs: DataFrame, hashes: Hashes, name: str) -> DataFrame:
    """key and places (32-bit word positions, as binary) of what occurs more than once, a row for each key.

    docs has key (long) and text first; other columns are for ``hashes``. Answers go back in
    rows that hold many documents, so their number does not grow with that of the documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            values, route, key, place = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            order = np.lexsort((values, route))
            same = (values[order][1:] == values[order][:-1]) & (route[order][1:] == route[order][:-1])
            again, before = np.append(False, same), np.append(same, False)
            known = order[again | before]
            first = order[~again]                   # one of each distinct hash is asked for
            asks = ~before[~again]                  # and needs an answer, unless it is known to repeat
            rows = [(to, None, *own) for to, *own in _packed(key[known] % np.uint64(parts), key[known], place[known])]
            for a, b in _groups(route[first]):
                own = first[a:b][np.argsort(~asks[a:b], kind="stable")]
                n = int(asks[a:b].sum())
                rows.append((int(route[own[0]]), values[own].tobytes(), key[own[:n]].tobytes(), place[own[:n]].tobytes()))
            part, value, keys, places = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), *[pa.array(x, pa.binary()) for x in (value, keys, places)]],
                                              ["part", "hashes", "keys", "places"])

        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            for block in blocks(batch.column(1), EXACT):
                at, values, route = hashes(block, batch)
                if len(at):
                    text = np.searchsorted(block.doc, at, "right") - 1
                    held.append((values, route % np.uint64(parts), keys[block.first + text], (at - block.doc[text]).astype(np.uint32)))
                if sum(len(h[0]) for h in held) >= HELD_HASHES:
                    yield flush()
        if held:
            yield flush()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of the keys and places that came with a hash, those whose hash came again."""
        asked = []
        for batch in batches:
            known = batch.filter(pa.compute.is_null(batch.column("hashes")))
            if known.num_rows:
                yield known.select(["part", "keys", "places"])
            asked += [x for x in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True) if x[0] is not None]
        if not asked:
            return
        values = [np.frombuffer(v, kind) for v, _, _ in asked]
        keys, places = (np.concatenate([np.frombuffer(x[i], t) for x in asked]) for i, t in ((1, np.uint64), (2, np.uint32)))
        asks = np.concatenate([np.arange(len(v)) < len(x[2]) // 4 for v, x in zip(values, asked, strict=True)])
        values = np.concatenate(values)
        ordered = np.sort(values)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.minimum(np.searchsorted(twice, values[asks]), len(twice) - 1)
            hit = twice[at] == values[asks]
            rows = list(_packed(keys[hit] % np.uint64(parts), keys[hit], places[hit]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                                                 ["part", "keys", "places"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [x for batch in batches for x in zip(*(batch.column(c).to_pylist() for c in ("keys", "places")), strict=True)]
        if got:
            keys, places = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*got, strict=True), (np.uint64, np.uint32), strict=True))
            order = np.argsort(keys, kind="stable")
            keys, places = keys[order], places[order]
            runs = _groups(keys)
            for at in range(0, len(runs), HELD_TEXTS):
                some = runs[at:at + HELD_TEXTS]
                yield pa.RecordBatch.from_arrays([pa.array(keys[[a for a, _ in some]].view(np.int64)), pa.array([places[a:b].tobytes() for a, b in some], pa.binary())],
                                                 ["key", "places"])

    kind = np.uint32 if name == "anchors" else np.uint64
    sent = docs.mapInArrow(send, "part int, hashes binary, keys binary, places binary").repartitionById(parts, "part")
    answers = sent.mapInArrow(answer, "part int, keys binary, places binary").repartitionById(parts, "part")
    return written(answers.mapInArrow(unpack, "key long, places binary"), name)


def _anchors(block: Block, _: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, inside = block.windows(ANCHOR)
    in_text = np.arange(len(values)) - np.repeat(block.doc[:-1], np.diff(block.doc))
    at = np.flatnonzero(inside & np.isin(np.arange(PERIOD), COVER)[in_text % PERIOD])
    # A chance hit only costs a closer look, so half of the hash is enough here.
    return at, (values[at] & np.uint64(0xFFFFFFFF)).astype(np.uint32), values[at] >> np.uint64(32)


def _windows_at_anchors(block: Block, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    near = np.zeros(len(block.hashes) + 1, np.int64)
    for i, places in enumerate(batch.column(2).slice(block.first, len(block)).to_pylist()):
        at = _positions(places)
        np.add.at(near, block.doc[i] + np.maximum(at - PERIOD + 1, 0), 1)
        np.subtract.at(near, block.doc[i] + at + 1, 1)
    values, inside = block.windows(WINDOW)
    at = np.flatnonzero((np.cumsum(near)[:-1] > 0) & inside)
    return at, values[at], block.windows(WINDOW, salt=1)[0][at]


def _positions(places: bytes | None) -> np.ndarray:
    return np.frombuffer(places or b"", np.uint32).astype(np.int64)


def _cut(text: str | None, windows: np.ndarray) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the words left, of a text and its repeated windows."""
    words = (text or "").encode().split()  # at ASCII white space only
    if not len(windows):
        return len(words), 0, b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, windows, 1)
    np.subtract.at(edge, windows + WINDOW, 1)
    keep = np.flatnonzero(np.cumsum(edge)[:-1] == 0).tolist()
    return len(words), len(words) - len(keep), b" ".join([words[i] for i in keep])


def without_repeats(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and text, the words left joined by one space
    (with ``digest``, instead of it kept_sha256, their SHA-256 in hex).

    Words part at ASCII white space and are compared as they are. Windows are judged on the
    input, within one document, too. Null texts have no words. Repeated rows are documents of
    their own, so they repeat each other. An empty table gives no rows. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    last = "kept_sha256" if digest else "text"
    docs = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text", "doc_id")
    result = f"doc_id {id_type}, n_words long, n_removed long, {last} string"

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, HELD_TEXTS) for b in batches for i in range(0, b.num_rows, HELD_TEXTS)):
            made = [_cut(text, _positions(places)) for text, places in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            words = [hashlib.sha256(w).hexdigest() if digest else w.decode() for *_, w in made]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([m[0] for m in made], pa.int64()), pa.array([m[1] for m in made], pa.int64()),
                                              pa.array(words, pa.string())], ["doc_id", "n_words", "n_removed", last])

    anchors = _repeats(docs.select("key", "text"), _anchors, "anchors")
    # Texts are met with their anchors once; those without any are done.
    met = written(docs.join(anchors, "key", "left"), "texts-with-anchors")
    open_ = met.where("places IS NOT NULL").select("key", "text", "places", "doc_id")
    windows = _repeats(open_.select("key", "text", "places"), _windows_at_anchors, "windows")
    done = met.where("places IS NULL").select("doc_id", "text", "places")
    cut = open_.drop("places").join(windows, "key", "left").select("doc_id", "text", "places")
    return done.union(cut).mapInArrow(left, result)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document less its repeated passages, as counts and a digest of what is left."""
    return without_repeats(read_table(spark, tables_dir, "documents"), digest=True)
