"""Token ids of whole texts with the tokenizers library.

A byte-level tokenizer never joins text across certain places: before a space
or line feed that a visible character follows, after such a line feed, and
between letters, digits and punctuation.  So the ids of the pieces between such
places, joined, are the ids of the text.  Pieces repeat a lot: the library
encodes each when it is first seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from revcell.llm.words import blocks, ranges_hash, seeds, utf8

_BYTES = seeds(256, 5)
#: Bytes of text encoded at a time, and pieces remembered between blocks.
_BLOCK, _KNOWN = 1 << 19, 1 << 21
_TABLE_BITS = 22

# Letters 1 (those of ASCII and Latin-1), digits 2, punctuation 4.  The apostrophe has no kind: it
# can belong to the letters after it, as in "it's".
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 4
_KIND[48:58] = 2
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[39] = 0
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = True


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself if printable in Latin-1, or the next one from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


BYTE_LETTERS = _byte_letters()


def load(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class Encoder:
    """Encodes texts with the byte-level tokenizer in the file at ``path``."""

    def __init__(self, path: str, end_id: int | None = 2):
        self.tokenizer, self.end_id = load(path), end_id
        self.model = self.tokenizer.model
        # Added tokens such as <|endoftext|> are cut out before any split, so
        # texts that hold one are encoded whole.
        self._added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self):
        self._tables = np.full((2, 1 << _TABLE_BITS), -1, np.int32)
        self._keys, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of texts: all its ids (uint32), each text's followed
        by the end id, and the bounds between texts.  Null is empty."""
        data, offsets = utf8(texts)
        for first, last in blocks(offsets, _BLOCK):
            part = offsets[first:last + 1]
            ids, bounds = self._block(data[part[0]:part[-1]], part - part[0])
            if self.end_id is not None:
                ids, bounds = np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))
            yield ids, bounds

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        text = data.tobytes()
        if any(token in text for token in self._added):
            ids = [self._whole(text[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            return np.array([i for one in ids for i in one], np.uint32), np.cumsum([0, *map(len, ids)])
        kind = _KIND[data]
        latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))  # not the signs × and ÷
        kind[latin] = kind[latin + 1] = 1
        seen = _VISIBLE[data[1:]] | (kind[1:] > 0)
        seen[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        line = (data[:-1] == 10) & seen
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 32) & seen | line
        cut[1:-1] |= line | (kind[1:] != kind[:-1]) & (kind[1:] > 0) & (kind[:-1] > 0)
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        slots = self._find(ranges_hash(data, edges[:-1], edges[1:], _BYTES), text, edges)
        starts = self._starts[slots]
        sums = np.concatenate([[0], np.cumsum(self._starts[slots + 1] - starts)])
        ids = self._ids[np.repeat(starts - sums[:-1], np.diff(sums)) + np.arange(sums[-1])]
        return ids, sums[np.searchsorted(edges, offsets)]

    def _whole(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(text.decode(), add_special_tokens=False).ids

    def _piece(self, piece: bytes) -> list[int]:
        # One Latin word is one unit for the model, without any further split.
        word = piece[1:] if piece[0] == 32 else piece
        if len(word) < 100 and (word.isalpha() or max(word, default=0) < 0xC9 and word.decode().isalpha()):
            return [t.id for t in self.model.tokenize(piece.decode("latin-1").translate(BYTE_LETTERS))]
        return self._whole(piece)

    def _find(self, keys: np.ndarray, text: bytes, edges: np.ndarray) -> np.ndarray:
        """The slot of each piece; pieces not seen before are encoded."""
        if len(self._keys) > _KNOWN:
            self._forget()
        places = keys >> np.uint64(64 - _TABLE_BITS), keys & np.uint64((1 << _TABLE_BITS) - 1)
        slots = np.full(len(keys), -1, np.int64)
        if len(self._keys):
            for table, place in zip(self._tables, places):
                at = table[place]
                slots = np.where((at >= 0) & (self._keys[at] == keys), at, slots)
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            new, first, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            first = missing[first]
            ids = [self._piece(text[a:b]) for a, b in zip(edges[first].tolist(), edges[first + 1].tolist())]
            added = len(self._keys) + np.arange(len(new))
            slots[missing] = added[inverse]
            self._keys = np.concatenate([self._keys, new])
            self._ids = np.concatenate([self._ids, np.array([i for one in ids for i in one], np.uint32)])
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum([*map(len, ids)])])
            free = self._tables[0][places[0][first]] < 0
            self._tables[0][places[0][first[free]]] = added[free]
            self._tables[1][places[1][first[~free]]] = added[~free]
        return slots
