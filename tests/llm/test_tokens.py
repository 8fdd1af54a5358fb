"""Token counts and token files agree with the tokenizer library on whole texts."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import tokenizing
from fleetpulse.llm.token_counts import document_token_counts, token_counts
from fleetpulse.llm.token_files import encoded_corpus, pack, unpack
from fleetpulse.llm.tokenizing import encoder, tokenizer_file

# Made up for the test: special strings, odd spaces, marks, scripts and a very long run.
TEXTS = ["", None, " ", "  two  spaces \n\n and\tlines  ", "<|endoftext|> inside <|endoftext|>x", "it's  we'll 'quoted' ’s",
         "naïve ﬁ ½ ٣ 語 é́ 👩‍🚀 done", "a" * 5000, " no-break  wide", "x = [1, 2];  # note\r\n" * 50, " lead", "trail ", "\0 zero"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_ids_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        library = Tokenizer.from_file(path)
        expected = [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    else:
        import sentencepiece
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        expected = [library.encode(t or "") for t in TEXTS]
    made = [np.frombuffer(b"".join(parts), "<u4").tolist() for parts in encoder(tokenizer_file(name)).encode(TEXTS)]
    assert made == expected


def test_distinct_pieces_reach_the_library_once_and_together():
    content, sent = tokenizer_file("byte_bpe_50k.json"), []
    own, library = tokenizing.Encoder(content), Tokenizer.from_str(content.decode())
    ids = own._ids
    own._ids = lambda texts: sent.extend(texts) or ids(texts)
    texts = [" ".join(f"word{i * j}" for j in range(300)) for i in range(40)] * 3
    made = [np.frombuffer(b"".join(parts), "<u4").tolist() for parts in own.encode(texts)]
    assert made == [library.encode(t, add_special_tokens=False).ids for t in texts]
    pieces = {" " + w for t in texts for w in t.split()[1:]} | {"word0"}
    assert sum(map(len, sent)) == sum(map(len, pieces))
    assert len(sent) < len(pieces) / 20


def test_ids_of_mixed_texts_with_a_small_memory(monkeypatch):
    monkeypatch.setattr(tokenizing, "PART_BYTES", 1 << 12)
    monkeypatch.setattr(tokenizing, "KNOWN_BYTES", 1 << 14)
    # Made up for the test: words, marks, special strings and all kinds of white space in any order.
    parts = [" "] * 9 + ["  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\u00a0", "\u1680", "\u2003", "\u2028", "\u3000", "\ufeff", "'s", "'", "a", "The",
                         "\u00e9", "\u00d7", "\u00bd", "7", "\u8a9e", "\u3072", "\u1ea1", "\u0436", ".", "!!", "<|endoftext|>", "<|", "|>", "\0"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(4000)]
    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_str(content.decode())
    made = [np.frombuffer(b"".join(x), "<u4").tolist() for x in tokenizing.Encoder(content).encode(texts)]
    assert made == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_counts_of_odd_rows_and_extra_columns(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = token_counts(docs, tokenizer_file("byte_bpe_50k.json"), limit=40).collect()
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 40)
    assert len(rows) == len(TEXTS)
    assert token_counts(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).collect() == []


def test_every_document_is_counted(spark, tiny):
    assert document_token_counts(spark, tiny).count() == spark.read.parquet(f"{tiny}/documents.parquet").count()


@pytest.mark.parametrize("width", [1, 8, 13, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000, dtype=np.uint64).astype("<u4")
    packed = pack(ids, width)
    assert len(packed) == -(-1000 * width // 8)
    for start, stop in ((0, 1000), (0, 0), (7, 8), (333, 999)):
        assert (unpack(packed, width, start, stop) == ids[start:stop]).all()


def test_token_files_round_trip(spark):
    rows = [(10 - i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    made = encoded_corpus(docs, tokenizer_file("byte_bpe_50k.json"))
    assert sorted(map(tuple, made.collect())) == expected
    assert encoded_corpus(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).collect() == []
