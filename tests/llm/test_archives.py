"""Archives give back every page, whatever the payloads hold and wherever splits fall."""

import hashlib
import re

import pytest

from fleetpulse.llm.archives import archived_pages, read_archives, write_archives


def expected(rows):
    largest = {}
    for page_id, html in rows:
        largest[html or ""] = max(page_id, largest.get(html or "", page_id))
    out = []
    for page_id, html in rows:
        data = (html or "").encode()
        to = largest[html or ""]
        again = len(data) >= 1000 and page_id < to
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", to if again else None))
    return sorted(out)


def test_payloads_with_records_inside(spark):
    # Made up for the test: payloads that hold magic lines, headers and whole records.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = [None, "", inner, inner * 40, "x" + inner + "WARC/1.1\r\n", "é" * 700, "é" * 700, "WARC/1.1\r\nContent-Length: 9999999\r\n\r\n", "\r\n\r\n", "a\r\n\r\n" * 400,
             "WARC/1.1\r\n" * 3, "y" * 999, "y" * 999, "z" * 1000, "z" * 1000, "z" * 1000]
    rows = list(enumerate(texts))
    df = spark.createDataFrame([(*r, "u\r\nContent-Length: 1", "q") for r in rows], "page_id long, html string, url string, file string")
    assert sorted(map(tuple, archived_pages(df).collect()), key=lambda r: r[0]) == expected(rows)
    assert archived_pages(df.limit(0)).collect() == []


def test_long_urls(spark):
    rows = [(i, f"<p>{i}</p>") for i in range(6)]
    df = spark.createDataFrame([(*r, "http://a.example/" + "u" * (20_000 if r[0] in (1, 3) else 5)) for r in rows], "page_id long, html string, url string")
    assert sorted(map(tuple, archived_pages(df.coalesce(1)).collect()), key=lambda r: r[0]) == expected(rows)


def test_records_across_small_splits(spark, tmp_path):
    records = []
    for i in range(60):
        payload = (f"<p>{i}</p>" * i + ("WARC/1.1\r\nContent-Length: 0\r\n\r\n" if i % 3 else "")).encode()
        records.append((f"WARC/1.1\r\nWARC-Record-ID: {i}\r\nContent-Length: {len(payload)}\r\n\r\n".encode(), payload))
    (tmp_path / "a.warc").write_bytes(b"".join(h + p + b"\r\n\r\n" for h, p in records))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        read = sorted(read_archives(spark, str(tmp_path)).collect(), key=lambda r: r.place)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [bytes(r.payload) for r in read] == [p for _, p in records]


def test_given_pages(spark, tiny):
    rows = [tuple(r) for r in spark.read.parquet(f"{tiny}/pages.parquet").select("page_id", "html").collect()]
    pages = spark.read.parquet(f"{tiny}/pages.parquet")
    assert sorted(map(tuple, archived_pages(pages).collect())) == expected(rows)


def test_mandatory_fields(spark, tmp_path):
    df = spark.createDataFrame([(i, "x" * 2000, "http://a/") for i in range(3)], "page_id long, html string, url string")
    write_archives(df, str(tmp_path / "w"))
    heads = [dict(line.split(": ", 1) for line in r.header.split("\r\n") if ": " in line) for r in read_archives(spark, str(tmp_path / "w")).collect()]
    assert sorted(h["WARC-Type"] for h in heads) == ["response", "revisit", "revisit"]
    for h in heads:
        assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= h.keys() and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", h["WARC-Date"])
        assert ("WARC-Profile" in h) == ("WARC-Refers-To" in h) == (h["WARC-Type"] == "revisit")


@pytest.mark.parametrize("damage", ["length", "cut"])
def test_broken_records_are_reported(spark, tmp_path, damage):
    # Made up for the test: the third record names a wrong length, or the file ends inside the last one.
    records = [f"WARC/1.1\r\nContent-Length: {5 if (i, damage) == (2, 'length') else 9}\r\n\r\npayload {i}\r\n\r\n" for i in range(6)]
    text = "".join(records)
    (tmp_path / "a.warc").write_text(text if damage == "length" else text[:-8], newline="")
    with pytest.raises(ValueError, match="a.warc"):
        read_archives(spark, str(tmp_path))
