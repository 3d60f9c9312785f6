"""Documents rearranged so that a model learns to fill in a missing middle.

Two cuts part a text into prefix, middle and suffix.  Marks are inserted before
each part, and parts change places by rotation within the same buffer: each of
the two blocks is reversed, then both together.  The inverse rotation restores
the text exactly.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcell.llm.words import small_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percent of the documents to rearrange, and of these with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: Bytes of a text looked at or moved at a time.
_BLOCK = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

_RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def _units(text: np.ndarray, at: int) -> np.ndarray:
    """Whether each byte of the block at ``at`` starts a unit: a run of letters
    A-Z, or any other character."""
    part = text[at:at + _BLOCK]
    starts = (part & 0xC0) != 0x80
    letters = _LETTER[part]
    starts[1:] &= ~(letters[1:] & letters[:-1])
    if at and letters[0] and _LETTER[text[at - 1]]:
        starts[0] = False
    return starts


def _place(text: np.ndarray, counts: np.ndarray, unit: int) -> int:
    """The byte where a unit starts; ``counts`` has the units up to each block's
    end.  The text's end for the number of all units."""
    if not len(counts) or unit == counts[-1]:
        return len(text)
    block = int(np.searchsorted(counts, unit, side="right"))
    before = int(counts[block - 1]) if block else 0
    return block * _BLOCK + int(np.flatnonzero(_units(text, block * _BLOCK))[unit - before])


def _characters(text: np.ndarray) -> int:
    return sum(int(np.count_nonzero((text[at:at + _BLOCK] & 0xC0) != 0x80)) for at in range(0, len(text), _BLOCK))


def _reverse(row: np.ndarray) -> None:
    n = len(row)
    for a in range(0, n // 2, _BLOCK):
        b = min(a + _BLOCK, n // 2)
        left = row[a:b][::-1].copy()
        row[a:b] = row[n - b:n - a][::-1]
        row[n - b:n - a] = left


def rotate(row: np.ndarray, first: int) -> None:
    """Exchange the first ``first`` values with the rest, in place."""
    _reverse(row[:first])
    _reverse(row[first:])
    _reverse(row)


def rearrange(text: bytes, draws: tuple[int, int, int, int], rearranged: int = REARRANGED,
              suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, bytes]:
    """(units, form, characters of the prefix and of the middle, output) of one
    text, decided by four random numbers."""
    data = np.frombuffer(text, np.uint8)
    counts = np.cumsum([np.count_nonzero(_units(data, at)) for at in range(0, len(data), _BLOCK)], dtype=np.int64)
    n = int(counts[-1]) if len(counts) else 0
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= rearranged:
        return n, "plain", None, None, text
    first, second = (_place(data, counts, unit) for unit in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    row = bytearray(text)
    row[second:second] = SUFFIX
    row[first:first] = MIDDLE
    row[:0] = PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    view = np.frombuffer(row, np.uint8)
    if form == "spm":
        rotate(view, suffix)
    else:
        rotate(view[middle:], suffix - middle)
    return n, form, _characters(data[:first]), _characters(data[first:second]), bytes(row)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` got."""
    if form == "plain":
        return output
    row = bytearray(output)
    view = np.frombuffer(row, np.uint8)
    if form == "spm":
        rotate(view, row.index(PREFIX))
    else:
        suffix = row.index(SUFFIX)
        rotate(view[suffix:], row.index(MIDDLE) - suffix)
    del view  # a buffer in use can't shrink
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = row.index(mark)
        del row[at:at + len(mark)]
    return bytes(row)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``docs`` with these columns, which replace columns of the same names: n
    (units the text can be cut between), form, prefix_chars, middle_chars and
    output.

    Form psm is prefix, suffix, middle, each behind its mark; spm starts with
    the suffix; plain is the text as it is, without lengths.  Empty texts and
    those that hold a mark stay plain; a null text counts as empty.  Cuts and form
    depend on the seed and the id alone, so repeated rows get the same result; rows
    without id share one draw."""
    small_batches(docs.sparkSession)

    @F.arrow_udf(f"struct<{_RESULT}>")
    def change(ids: pa.Array, texts: pa.Array) -> pa.Array:
        found = []
        for id_, text in zip(ids.to_pylist(), texts.cast(pa.binary())):
            digest = sha256(f"{seed}:{'' if id_ is None else id_}".encode()).digest()
            draws = tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))
            found.append(rearrange(text.as_py() or b"", draws, rearranged, suffix_first))
        n, form, prefix, middle, output = zip(*found) if found else [()] * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
             pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
            ["n", "form", "prefix_chars", "middle_chars", "output"])

    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    changed = change(F.col(id_col).cast("string"), F.col(text_col))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), changed.alias("changed"))
    kept = [c for c in docs.columns if c.lower() not in names]
    return rows.select(*[F.col("row")[c].alias(c) for c in kept], *[F.col("changed")[c].alias(c) for c in names])


def restored(output: Column | str, form: Column | str) -> Column:
    """The original text from the columns output and form; null if one is."""

    @F.arrow_udf("string")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        texts = [restore(text.as_py(), form) if text.is_valid and form is not None else None
                 for text, form in zip(outputs.cast(pa.binary()), forms.to_pylist())]
        return pa.array(texts, pa.binary()).cast(pa.string())

    return back(output, form)
