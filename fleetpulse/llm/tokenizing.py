"""Token ids of whole texts, exactly as a tokenizer's library gives them.

Byte-level BPE works on one pre-token at a time, and no pre-token reaches over a space
that a letter, digit or ASCII mark follows. Texts are cut there, column by column; the
library encodes each distinct piece once, and later texts look it up. Tokenizers that
promise no such boundary get every text whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that the library gets in one call.
BATCH_BYTES = 1 << 20
#: Text that is cut and looked up at once.
PART_BYTES = 1 << 23
#: Pieces and ids that one Python worker remembers; beyond it, the memory starts anew.
KNOWN_BYTES = 1 << 25
#: New pieces are joined to texts of about this size, as each text costs the library some time.
JOINED_BYTES = 512
# Bytes that show, after a space, that no white space follows: printable ASCII, and first bytes
# of longer characters except C2, E1, E2 and E3, which also begin Unicode's other spaces.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = _SOLID[0xC3:0xE1] = _SOLID[0xE4:0xF5] = True


def _cuttable(spec: dict, vocabulary: dict[str, int]) -> bool:
    from tokenizers.pre_tokenizers import ByteLevel
    steps, model = spec.get("pre_tokenizer") or {}, spec["model"]
    return (spec.get("normalizer") is None and steps.get("type") == "ByteLevel"
            and steps.get("use_regex", True) and not steps.get("add_prefix_space", True)
            and not model.get("continuing_subword_prefix") and not model.get("end_of_word_suffix")
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(" " in t["content"] or not t["content"].isascii() or t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in spec.get("added_tokens", [])))


def _offsets(column: pa.Array) -> np.ndarray:
    return np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]


class Encoder:
    """Encodes texts with the tokenizer of a .json (tokenizers) or .model (sentencepiece) file."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if content[:1] == b"{":
            from tokenizers import Tokenizer
            tokenizer = Tokenizer.from_str(content.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            spec, vocabulary = json.loads(content), tokenizer.get_vocab()
            self.cut = _cuttable(spec, vocabulary)
            self.size = tokenizer.get_vocab_size()
            self._ids = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        else:
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.cut, self.size = False, model.get_piece_size()
            self._ids = lambda texts: model.encode(texts, num_threads=1)
        if self.cut:
            # A byte-level token has one character per byte.
            self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
            special = b"|".join(re.escape(t["content"].encode()) for t in spec.get("added_tokens", []))
            self.special = re.compile(b" (?:" + (special or b"(?!)") + b")")
            self._forget()

    def _forget(self) -> None:
        self.known, self.known_ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def _encoded(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= BATCH_BYTES:
                yield from (np.array(ids, "<u4") for ids in self._ids(held))
                held, size = [], 0
        if held:
            yield from (np.array(ids, "<u4") for ids in self._ids(held))

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces of all texts, and how many of them precede each text and the end."""
        ends = _offsets(texts)
        content = (texts.buffers()[2] or pa.py_buffer(b""))[ends[0]:ends[-1]]
        ends = ends - ends[0]
        data = np.frombuffer(content, np.uint8)
        solid = np.append(_SOLID[data], False)
        solid[ends] = False
        # Spaces before a special string end their text for the library, so they stay together.
        solid[[m.start() + 1 for m in self.special.finditer(content)]] = False
        cut = np.append((data == ord(" ")) & solid[1:], False)
        cut[ends] = True
        at = np.flatnonzero(cut).astype(np.int32)
        return (pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), content]),
                np.searchsorted(at, ends))

    def _piece_ids(self, pieces: pa.Array, joins: np.ndarray) -> pa.Array:
        """Ids of each piece; those that a cut began may follow another piece in one text."""
        ends = _offsets(pieces)
        first = ~joins
        first[1:] |= np.diff(ends[:-1] // JOINED_BYTES) > 0
        first[0] = True
        content = pieces.buffers()[2]
        texts = (content[a:b].to_pybytes().decode() for a, b in pairwise([*ends[:-1][first].tolist(), int(ends[-1])]))
        ids = np.concatenate(list(self._encoded(texts)))
        stops = np.searchsorted(ends[0] + np.cumsum(self.token_bytes[ids]), ends[1:]) + 1
        return pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(ids))

    def _looked_up(self, texts: pa.Array) -> Iterator[list[bytes]]:
        pieces, starts = self._pieces(texts)
        coded = pieces.dictionary_encode()
        codes, distinct = coded.indices.to_numpy(), coded.dictionary
        place = pc.index_in(distinct, value_set=self.known)
        new = place.is_null().to_numpy(zero_copy_only=False)
        place = place.fill_null(0).to_numpy().copy()
        if new.any():
            after_cut = np.ones(len(codes) + 1, bool)
            after_cut[starts] = False
            joins = np.zeros(len(distinct), bool)
            joins[codes[after_cut[:-1]]] = True
            place[new] = len(self.known) + np.arange(new.sum())
            added = distinct.filter(pa.array(new))
            self.known_ids = pa.concat_arrays([self.known_ids, self._piece_ids(added, joins[new])])
            self.known = pa.concat_arrays([self.known, added])
        made = self.known_ids.take(pa.array(place[codes]))
        ids = made.values.to_numpy()
        yield from ([ids[a:b].tobytes()] for a, b in pairwise(_offsets(made)[starts].tolist()))
        if self.known.nbytes + self.known_ids.nbytes > KNOWN_BYTES:
            self._forget()

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[list[bytes]]:
        """For each text, its ids as little-endian 32-bit integers, in parts."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())).fill_null("")
        if not self.cut:
            yield from ([ids.tobytes()] for ids in self._encoded(texts.to_pylist()))
            return
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(sizes // PART_BYTES)) + 1).tolist(), len(texts)]):
            if b > a:
                yield from self._looked_up(texts[a:b].cast(pa.string()))


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """The encoder of this Python process for a tokenizer file's content."""
    return Encoder(content)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
