"""Words of whole texts as 64-bit hashes, for a block of texts at a time.

A text is a run of UTF-8 bytes. A *fold* table maps each byte to a code, 0 for
bytes that part words. Hashes of words and of windows of words come from prefix
sums of a polynomial modulo 2**64, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Words part at space, tab, line feed, vertical tab, form feed and carriage return only.
EXACT = np.arange(1, 257, dtype=np.uint64)
EXACT[[0x20, *range(0x09, 0x0E)]] = 0

#: Letters and digits in lower case; ASCII punctuation parts words, other bytes are letters.
FOLDED = np.zeros(256, np.uint64)
for _b in range(256):
    if _b >= 0x80 or chr(_b).isalnum():
        FOLDED[_b] = ord(chr(_b).lower()) if _b < 0x80 else _b


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least n of each."""
    if len(_powers[0]) < n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((_ODD, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """Some texts in a row: text i has the words doc[i] up to doc[i + 1]."""

    first: int            # index of its first text in the batch
    data: np.ndarray      # bytes of all its texts
    doc: np.ndarray
    start: np.ndarray     # byte positions in data, by word
    end: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.doc) - 1

    def of_word(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self)), np.diff(self.doc))

    def windows(self, width: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the width words from each word on, and whether they lie in one text.
        Another salt gives an independent hash."""
        n = len(self.hashes)
        if n < width:
            return np.zeros(n, np.uint64), np.zeros(n, bool)
        up, down = _power_tables(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((mix(self.hashes + np.uint64(salt)) if salt else self.hashes) * up[:n], out=sums[1:])
        out = np.zeros(n, np.uint64)
        m = n - width + 1
        out[:m] = mix((sums[width:] - sums[:m]) * down[:m] + np.uint64(width))
        inside = np.arange(n) + width <= np.repeat(self.doc[1:], np.diff(self.doc))
        return out, inside

    def whole(self, salt: int) -> np.ndarray:
        """Hash of each text's sequence of words."""
        up, down = _power_tables(len(self.hashes) + 1)
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(mix(self.hashes + np.uint64(salt)) * up[:len(self.hashes)], out=sums[1:])
        return mix((sums[self.doc[1:]] - sums[self.doc[:-1]]) * down[self.doc[:-1]] + np.diff(self.doc).astype(np.uint64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct windows of width words by text: text, hash and how often it occurs.
        A text with fewer words than that is one shingle of them all."""
        hashes, inside = self.windows(width)
        at = np.flatnonzero(inside)
        text, keys = [self.of_word()[at]], [hashes[at]]
        for words in range(1, width):
            short = np.flatnonzero(np.diff(self.doc) == words)
            if len(short):
                text.append(short)
                keys.append(self.windows(words)[0][self.doc[short]])
        text, keys = np.concatenate(text), np.concatenate(keys)
        order = np.lexsort((keys, text))
        text, keys = text[order], keys[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        return text[first], keys[first], np.diff(np.append(first, len(keys)))


def _hash_words(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = max(at + 1, int(np.searchsorted(end, low + BLOCK_BYTES, "right")))
        part = codes[low:end[to - 1]]
        up, down = _power_tables(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        s = start[at:to] - low
        out[at:to] = mix((sums[end[at:to] - low] - sums[s]) * down[s])
        at = to
    return out


def blocks(texts: pa.Array, fold: np.ndarray) -> Iterator[Block]:
    """The texts of an Arrow column in blocks of about a megabyte (a longer text is
    a block of its own). A null text has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        part = data[offsets[at]:offsets[to]]
        edges = offsets[at:to + 1] - offsets[at]
        codes = fold[part]
        word = codes != 0
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = edges[(edges > 0) & (edges < len(part))]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        yield Block(at, part, np.searchsorted(start, edges), start, end, _hash_words(codes, start, end))
        at = to
