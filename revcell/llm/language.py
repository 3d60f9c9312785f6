"""Language of a text from n-grams in a bit-sliced Bloom filter.

Every cell of the filter is a bitmask of languages.  The bitwise and of the
cells an n-gram hashes to is the set of languages that contain it, so one
lookup serves all languages.  A text's hits per language are corrected for the
filter's false positives and for how much of its own text a language's n-grams
cover; the largest share decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.llm.words import ALNUM, blocks, mix, small_batches, utf8

UNKNOWN = "und"
#: Learning reads about so many texts a language, and keeps so many n-grams.
SAMPLE, GRAMS = 2000, 1000
HASHES = 2
#: The n-gram of four spaces.
_BLANK = 0x20202020

_LOWER = np.where(ALNUM, np.arange(256), 32).astype(np.uint8)
_LOWER[65:91] = np.arange(97, 123)
_LOWER[48:58] = 32


def four_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every run of four bytes of each text between two spaces, lower-cased,
    with all but letters and characters beyond ASCII as spaces; and bounds."""
    sizes = np.diff(offsets) + 2
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    text = np.full(bounds[-1] + 3, 32, np.uint8)
    text[np.arange(len(data)) + np.repeat(2 * np.arange(len(sizes)) + 1, sizes - 2)] = _LOWER[data]
    wide = text.astype(np.uint32)
    return wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24, bounds


class Model:
    """Languages, and the filter that knows which of them have an n-gram."""

    def __init__(self, grams: dict[str, tuple[np.ndarray, float]]):
        """``grams``: each language's n-grams, and their share of its text."""
        self.languages = np.array([*grams, UNKNOWN])
        kept = sum(len(g) for g, _ in grams.values())
        self.bits = max(10, int(8 * kept).bit_length())
        kinds = (np.uint8, np.uint16, np.uint32, np.uint64)
        kind = next((k for k in kinds if np.dtype(k).itemsize * 8 >= len(grams)), np.uint64)
        self.width = np.dtype(kind).itemsize * 8
        # One row of masks for every ``width`` languages.
        self.cells = np.zeros((-(-len(grams) // self.width), 1 << self.bits), kind)
        for i, (own, _) in enumerate(grams.values()):
            for places in self._places(own):
                np.bitwise_or.at(self.cells[i // self.width], places, kind(1 << i % self.width))
        self.wrong = np.array([np.mean(self._has(self.cells[i // self.width], i)) ** HASHES for i in range(len(grams))])
        self.known = np.unique(np.concatenate([np.array([_BLANK], np.uint32), *(own for own, _ in grams.values())]))
        self.cover = np.array([max(share, 1e-6) for _, share in grams.values()])

    def _has(self, masks: np.ndarray, i: int) -> np.ndarray:
        return masks >> masks.dtype.type(i % self.width) & masks.dtype.type(1)

    def _places(self, grams: np.ndarray):
        hashes = mix(grams.astype(np.uint64) + np.uint64(1))
        for k in range(HASHES):
            yield (hashes >> np.uint64(32 * k)) & np.uint64((1 << self.bits) - 1)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text and language, the corrected share of its n-grams."""
        grams, bounds = four_grams(data, offsets)
        places = [*self._places(grams)]
        out = np.zeros((len(offsets) - 1, len(self.cover)))
        for i in range(len(self.cover)):
            if i % self.width == 0:
                masks = np.bitwise_and.reduce([self.cells[i // self.width][p] for p in places])
            hits = np.add.reduceat(self._has(masks, i), bounds[:-1], dtype=np.int64)
            out[:, i] = (hits / np.diff(bounds) - self.wrong[i]) / (1 - self.wrong[i]) / self.cover[i]
        # The filter can err: a text needs one n-gram that surely is some language's.
        sure = (self.known[np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)] == grams) & (grams != _BLANK)
        # The last two reach into the next text.
        sure[bounds[1:] - 1] = sure[bounds[1:] - 2] = False
        out[~np.logical_or.reduceat(sure, bounds[:-1])] = 0
        return np.maximum(out, 0)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each text's language and the winner's share of all hits, 0 to 1."""
        data, offsets = utf8(texts)
        names, scores = [], []
        for first, last in blocks(offsets):
            part = offsets[first:last + 1]
            own = data[part[0]:part[-1]]
            lettered = np.array([_has_letter(own[a:b]) for a, b in zip(part[:-1] - part[0], part[1:] - part[0])])
            if len(self.cover):
                shares = self.shares(own, part - part[0])
                best, total = shares.argmax(axis=1), shares.sum(axis=1)
                score = np.divide(shares.max(axis=1), total, out=np.zeros(len(total)), where=total > 0)
            else:
                best, score = np.zeros(last - first, np.int64), np.zeros(last - first)
            names.append(np.where(lettered, self.languages[best], UNKNOWN))
            scores.append(np.where(lettered, score, 0.0))
        return np.concatenate([np.zeros(0, "U3"), *names]), np.concatenate([np.zeros(0), *scores])


def _has_letter(text: np.ndarray) -> bool:
    start = text[:1000]
    if (((start | 32) >= 97) & ((start | 32) <= 122)).any():
        return True
    return any(c.isalpha() for c in text.tobytes().decode())


def _count(batches):
    """(lang, gram, n) of each batch."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist())
        for lang in np.unique(langs):
            texts = batch.column(1).filter(pa.array(langs == lang))
            data, offsets = utf8(texts)
            for first, last in blocks(offsets):
                part = offsets[first:last + 1]
                grams, n = np.unique(four_grams(data[part[0]:part[-1]], part - part[0])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array(grams, pa.int64()), pa.array(n)],
                    ["lang", "gram", "n"])


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE, grams: int = GRAMS) -> Model:
    """Learn every value of ``lang_col`` from about ``sample`` texts of each,
    picked by a hash of the id.  Rows with a null id,
    text or language teach nothing."""
    small_batches(labelled.sparkSession)
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "id is not null and text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    picked = rows.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("id", F.lit("sample")), "n") < sample)
    counts = picked.select("lang", "text").mapInArrow(_count, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    total = F.sum("n").over(Window.partitionBy("lang"))
    kept = counts.select("*", rank.alias("rank"), total.alias("total")).where(F.col("rank") <= grams).toPandas()
    return Model({lang: (own["gram"].to_numpy(np.uint32), own["n"].sum() / own["total"].iloc[0])
                  for lang, own in kept.groupby("lang", sort=True)})


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns lang_pred and score (0 to 1) added; they
    replace columns of these names.  A null text, or one without letters, is
    "und" with score 0.  A text that shares no n-gram with any language gets
    the first language with score 0."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("struct<lang_pred string, score double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names.tolist(), pa.string()), pa.array(scores)], ["lang_pred", "score"])

    found = docs.drop("lang_pred", "score").withColumn("lang_pred", predict(text_col))
    return found.withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
