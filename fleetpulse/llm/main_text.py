"""The main text of web pages, without what surrounds it.

Where a page marks its article, that is its main text. Elsewhere text that the site repeats
tells: the token streams of a host's pages are set in a suffix array, and long substrings
that stand in different pages are menus, notices and the like. The array is sorted to RUN
words only, and suffixes that agree so far share a key, so that it is built by one grouping
over all tasks and no host needs a task for itself.

Sites also put notices into their articles, and they repeat whole articles and quotations. So
the words of marked articles are searched for repeats as well, but only what stands in most
articles of a host is a notice. What most articles share, most articles of some part of them
share, too: each task first sorts the suffixes of its own pages, and only runs that are common
there are counted over all pages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.page_markup import read_blocks
from fleetpulse.llm.storage import read_table, written
from fleetpulse.llm.url_rules import host_and_path
from fleetpulse.llm.words import EXACT, blocks, mix

#: Words that two pages must share in a row.
RUN = 6
#: A repeated block with as many words is a copied passage, not part of a page's frame.
PASSAGE = 40
#: Different articles that a host must have before what most of them share is a notice.
FEW_ARTICLES = 5
#: Pages whose articles a task sorts at a time.
SORTED_PAGES = 2048
BETWEEN = "\n\n"

_READ = "page_id {id}, url string, host string, page long, text string, blocks array<string>, places array<int>, stream string"


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def _read(pages: DataFrame) -> DataFrame:
    """Per page its text if it marks one; else the blocks that may be main text, with the place
    of each in the stream. The stream holds all words outside marked text."""
    schema = _READ.format(id=pages.schema["page_id"].dataType.simpleString())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            made = []
            for html in batch.column("html").to_pylist():
                found = read_blocks(html)
                text = BETWEEN.join(b.text for b in found if b.marked and not b.around)
                stream = [b for b in found if not b.marked or b.around or not text]
                sizes = np.cumsum([0, *(len(b.text.split()) for b in stream)]).tolist()
                own = [] if text else [(b.text, at) for b, at in zip(stream, sizes) if not b.around]
                made.append((_number("\n".join(b.text for b in found)), text or None, [b for b, _ in own], [at for _, at in own], " ".join(b.text for b in stream)))
            types = (pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int32()), pa.string())
            columns = [pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), *columns],
                                             ["page_id", "url", "host", "page", "text", "blocks", "places", "stream"])

    return pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html").mapInArrow(read, schema)


def _seeds(hosts: pa.Array) -> np.ndarray:
    """A number for each row's host, so that equal words of different hosts get different keys."""
    hosts = hosts.dictionary_encode()
    return np.array([_number(h) for h in hosts.dictionary.to_pylist()], np.int64).view(np.uint64)[hosts.indices.to_numpy()]


def _suffixes(pages: DataFrame) -> DataFrame:
    """Each suffix of the pages' streams: key (of the host and the suffix's first RUN words), page and place."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = _seeds(batch.column("host"))
            page = batch.column("page").to_numpy()
            for block in blocks(batch.column("stream"), EXACT):
                keys, inside = block.windows(RUN)
                at = np.flatnonzero(inside)
                text = block.of_word()[at]
                columns = (mix(keys[at] + seeds[block.first + text]).view(np.int64), page[block.first + text], (at - block.doc[text]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "page", "place"])

    return pages.select("host", "page", "stream").mapInArrow(suffixes, "key long, page long, place int")


def _article_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The runs of RUN words in the articles of a batch, each once for a page, in order: keys and rows."""
    seeds = _seeds(batch.column("host"))
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in blocks(batch.column("text"), EXACT):
        values, inside = block.windows(RUN)
        at = np.flatnonzero(inside)
        row = block.first + block.of_word()[at]
        keys.append(mix(values[at] + seeds[row]))
        rows.append(row)
    keys, rows = np.concatenate(keys), np.concatenate(rows)
    order = np.lexsort((rows, keys))
    keys, rows = keys[order], rows[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]))[:len(keys)]
    return keys[new], rows[new]


def _notices(articles: DataFrame) -> DataFrame:
    """Per host the keys of the runs that are in the articles of more than half of its pages, and
    in more than half of its different articles: host and notices. Hosts without any are left out."""
    def common_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SORTED_PAGES) for b in batches for i in range(0, b.num_rows, SORTED_PAGES)):
            hosts = batch.column("host").dictionary_encode()
            host = hosts.indices.to_numpy()
            keys, rows = _article_runs(batch)
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            of = host[rows[first]]
            common = 2 * np.diff(np.append(first, len(keys))) > np.bincount(host)[of]
            yield pa.RecordBatch.from_arrays([hosts.dictionary.take(pa.array(of[common])), pa.array(keys[first[common]].view(np.int64))], ["host", "key"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SORTED_PAGES) for b in batches for i in range(0, b.num_rows, SORTED_PAGES)):
            keys, rows = _article_runs(batch)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("article").take(pa.array(rows))], ["key", "article"])

    articles = articles.select("host", "text", F.xxhash64("text").alias("article"))
    hosts = articles.groupBy("host", "article").agg(F.count("*").alias("n")).groupBy("host").agg(F.sum("n").alias("pages"), F.count("*").alias("articles"))
    hosts = written(hosts.where(F.col("articles") >= FEW_ARTICLES), "hosts-with-articles")
    articles = articles.join(hosts, "host", "left_semi")
    common = written(articles.select("host", "text").mapInArrow(common_here, "host string, key long").distinct(), "common-runs")
    found = articles.mapInArrow(runs, "key long, article long").join(common, "key")
    counts = found.groupBy("host", "key", "article").agg(F.count("*").alias("n")).groupBy("host", "key").agg(F.sum("n").alias("n"), F.count("*").alias("m"))
    most = counts.join(hosts, "host").where("2 * n > pages AND 2 * m > articles")
    return written(most.groupBy("host").agg(F.collect_list("key").alias("notices")), "notices")


def _without_notices(batch: pa.RecordBatch) -> list[str]:
    """The batch's articles without the blocks that are notices for the most part. An article
    of which nothing would be left stays whole."""
    texts = batch.column("text").to_pylist()
    known = [None if n is None else np.array(n, np.int64) for n in batch.column("notices").to_pylist()]
    seeds = _seeds(batch.column("host"))
    for block in blocks(batch.column("text"), EXACT) if any(n is not None for n in known) else ():
        values, inside = block.windows(RUN)
        for i in range(len(block)):
            row, own = block.first + i, slice(block.doc[i], block.doc[i + 1])
            if known[row] is not None:
                found = np.isin(mix(values[own] + seeds[row]).view(np.int64), known[row]) & inside[own]
                parts = texts[row].split(BETWEEN)
                places = np.cumsum([0, *(len(p.encode().split()) for p in parts[:-1])]).tolist()
                texts[row] = _unframed(parts, places, np.flatnonzero(found).tolist()) or texts[row]
    return texts


def _unframed(texts: list[str], places: list[int], covered: list[int]) -> str:
    """The blocks that are unique for the most part, or long."""
    ends = max(covered, default=0) + RUN
    cover = np.zeros(ends + 1, np.int64)
    np.add.at(cover, covered, 1)
    np.subtract.at(cover, np.add(covered, RUN), 1) if covered else None
    repeated = np.append(0, np.cumsum(np.cumsum(cover) > 0))
    kept = []
    for text, at in zip(texts, places, strict=True):
        n = len(text.split())
        if n >= PASSAGE or 2 * (repeated[min(at + n, ends)] - repeated[min(at, ends)]) < n:
            kept.append(text)
    return BETWEEN.join(kept)


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text (its main text; empty if there is none) and n_chars.

    The text comes in blocks, joined by an empty line; references are decoded and white space
    in a block is one space. Main text is what lies in article or main elements, less notices
    that most articles of the host hold, or else every block that no markup names as a page's
    frame (navigation, header, footer, form, comments, adverts ...) and that other pages of the
    host do not repeat. Equal pages count as one, so copies do not remove each other. Null pages are empty; repeated rows are answered each; a
    null url has the empty host; an empty table gives no rows. Other columns are ignored.
    """
    read = written(_read(pages), "read-pages")
    asked = read.where("text IS NULL AND size(blocks) > 0").select("host", "page", "stream").distinct()
    suffixes = _suffixes(read)
    repeated = suffixes.groupBy("key").agg(F.min("page").alias("one"), F.max("page").alias("other")).where("one <> other").select("key")
    covered = _suffixes(asked).join(repeated, "key").groupBy("page").agg(F.collect_set("place").alias("covered"))
    open_ = read.where("text IS NULL").select("page_id", "url", "page", "blocks", "places").join(covered, "page", "left")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"

    def unframe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_unframed(b, p, c or []) for b, p, c in zip(*(batch.column(x).to_pylist() for x in ("blocks", "places", "covered")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(_without_notices(batch), pa.string())], ["page_id", "url", "text"])

    articles = read.where("text IS NOT NULL").select("page_id", "url", "host", "text")
    articles = articles.join(_notices(articles), "host", "left").select("page_id", "url", "host", "text", "notices")
    texts = articles.mapInArrow(clean, schema).unionByName(open_.mapInArrow(unframe, schema))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return main_text(read_table(spark, tables_dir, "pages"))
