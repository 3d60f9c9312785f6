"""Find benchmark passages in a corpus with a positional inverted index.

The index holds every word of every document.  It lies in shards of whole
documents; a shard is one row with, for each of its terms, the sorted positions.
Documents are numbered through with a free position between them, so no match
runs from one into the next.

A search looks up each window of benchmark words by its rarest word in the
shard, and intersects that word's positions with those of its neighbours, moved
by their distance, until no candidate or the whole window is left.  Benchmarks
are searched in blocks, so their size is not bounded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.llm.near_copies import row_key
from revcell.llm.words import ALNUM, blocks, hashes, small_batches, utf8
from revcell.sources.storage import Workspace

WINDOW = 10
#: Bytes of text in a shard, and benchmark words searched at a time.
SHARD_BYTES, BLOCK_WORDS = 1 << 22, 1 << 19


def _build(batches):
    """Rows of the index: a shard's documents with their first positions and
    word counts, and its terms with the positions of each."""
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        for first, last in blocks(offsets, SHARD_BYTES):
            part = offsets[first:last + 1]
            words, bounds = hashes(data[part[0]:part[-1]], part - part[0], ALNUM)
            counts = np.diff(bounds)
            at = np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)
            order = np.argsort(words, kind="stable")
            terms, starts = np.unique(words[order], return_index=True)
            docs = batch.column(0).slice(first, last - first)
            one = pa.array([0, len(docs)], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(one, docs),
                pa.ListArray.from_arrays(one, pa.array((bounds[:-1] + np.arange(len(docs))).astype(np.int32))),
                pa.ListArray.from_arrays(one, pa.array(counts.astype(np.int32))),
                pa.array([terms.astype("<u8").tobytes()]), pa.array([starts.astype("<u4").tobytes()]),
                pa.array([at[order].astype("<u4").tobytes()]),
            ], ["doc_ids", "firsts", "counts", "terms", "starts", "positions"])


class Postings:
    """One shard's terms and positions."""

    def __init__(self, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray):
        self.terms, self.positions = terms, positions
        self.bounds = np.append(starts, len(positions)).astype(np.int64)
        self._keys = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, np.diff(self.bounds)) | positions

    def lookup(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each term's number here and its frequency; 0 if it is absent."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        if not len(self.terms):
            return at, np.zeros(len(terms), np.int64)
        return at, np.where(self.terms[at] == terms, self.bounds[at + 1] - self.bounds[at], 0)

    def all_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every position of each term, with the term's place in ``numbers``."""
        counts = self.bounds[numbers + 1] - self.bounds[numbers]
        sums = np.cumsum(counts)
        at = np.repeat(self.bounds[numbers] - sums + counts, counts) + np.arange(counts.sum())
        return np.repeat(np.arange(len(numbers)), counts), self.positions[at].astype(np.int64)

    def has(self, numbers: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Whether each term is at the position beside it."""
        return self.next(numbers, positions) == positions

    def next(self, numbers: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The term's first position from the given one on, or -1."""
        keys = numbers << 32 | np.maximum(positions, 0)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        found = self._keys[at]
        return np.where((found >= keys) & (found >> 32 == numbers), found & 0xFFFFFFFF, -1)


def _windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of every window of each item."""
    counts = np.diff(bounds)
    each = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    starts = np.repeat(bounds[:-1], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    return starts, np.repeat(np.minimum(counts, width), each)


def _rarest(frequency: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The rarest word of each window."""
    best = starts.copy()
    for k in range(1, int(lengths.max(initial=0))):
        at = np.minimum(starts + k, len(frequency) - 1)
        best = np.where((k < lengths) & (frequency[at] < frequency[best]), at, best)
    return best


def phrases(index: Postings, terms: np.ndarray, bounds: np.ndarray, width: int = WINDOW):
    """(item, first position, end position) of every run of words that holds a
    whole window of the item."""
    numbers, frequency = index.lookup(terms)
    starts, lengths = _windows(bounds, width)
    anchors = np.unique(_rarest(frequency, starts, lengths))
    anchors = anchors[frequency[anchors] > 0]
    which, at = index.all_of(numbers[anchors])
    anchor = anchors[which]
    item = np.searchsorted(bounds, anchor, side="right") - 1
    reach = {}
    for step in (-1, 1):
        reach[step] = np.zeros(len(at), np.int64)
        alive = np.arange(len(at))
        for k in range(1, width):
            word = anchor[alive] + step * k
            inside = (word >= bounds[item[alive]]) & (word < bounds[item[alive] + 1])
            alive, word = alive[inside], word[inside]
            met = (frequency[word] > 0) & index.has(numbers[word], at[alive] + step * k)
            alive = alive[met]
            reach[step][alive] = k
    needed = np.minimum(np.diff(bounds), width)[item]
    full = reach[-1] + reach[1] + 1 >= needed
    return item[full], (at - reach[-1])[full], (at + reach[1] + 1)[full]


def proximities(index: Postings, terms: np.ndarray, bounds: np.ndarray, within: int, width: int = WINDOW):
    """(item, first position, end position) of places where every word of a
    window stands within ``within`` positions of its rarest one, in any order."""
    numbers, frequency = index.lookup(terms)
    starts, lengths = _windows(bounds, width)
    anchors = _rarest(frequency, starts, lengths)
    known = frequency[anchors] > 0
    starts, lengths, anchors = starts[known], lengths[known], anchors[known]
    window, at = index.all_of(numbers[anchors])
    low, high = at.copy(), at.copy()
    for k in range(int(lengths.max(initial=0))):
        word = np.minimum(starts[window] + k, len(terms) - 1)
        found = np.where(frequency[word] > 0, index.next(numbers[word], at - within), -1)
        met = (k >= lengths[window]) | (found >= 0) & (found <= at + within)
        used = met & (k < lengths[window])
        low, high = np.where(used, np.minimum(low, found), low), np.where(used, np.maximum(high, found), high)
        window, at, low, high = window[met], at[met], low[met], high[met]
    item = np.searchsorted(bounds, starts[window], side="right") - 1
    return item, low, high + 1


def _search(items: pa.Array, terms: np.ndarray, bounds: np.ndarray, within: int | None):
    def matches(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                index = Postings(np.frombuffer(row["terms"].as_py(), "<u8"),
                                 *(np.frombuffer(row[n].as_py(), "<u4") for n in ("starts", "positions")))
                find = phrases(index, terms, bounds) if within is None else proximities(index, terms, bounds, within)
                item, first, end = find
                firsts, counts = row["firsts"].values.to_numpy(), row["counts"].values.to_numpy()
                doc = np.searchsorted(firsts, first, side="right") - 1
                first, end = first - firsts[doc], end - firsts[doc]
                keep = end <= counts[doc]
                yield pa.RecordBatch.from_arrays([
                    row["doc_ids"].values.take(pa.array(doc[keep])), items.take(pa.array(item[keep])),
                    pa.array(first[keep].astype(np.int64)), pa.array(end[keep].astype(np.int64)),
                ], ["id", "item", "first", "end"])
    return matches


def write_phrase_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Index every word of ``docs``: runs of a-z, 0-9 and characters beyond
    ASCII, after lower-casing A-Z.  A null text has no words."""
    small_batches(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(_build, (
        f"doc_ids array<{kind}>, firsts array<int>, counts array<int>, "
        "terms binary, starts binary, positions binary")).write.parquet(path)


def find_passages(spark: SparkSession, index_path: str, benchmark: DataFrame, item_col: str = "item_id",
                  text_col: str = "text", within: int | None = None) -> DataFrame:
    """Where the indexed documents hold ten consecutive words of a benchmark
    item, or all words of a shorter one: (id, item, first, end), in words of the
    document.  With ``within``, the words may stand in any order, that many
    positions around the rarest.  Items without id or words match nothing."""
    index = spark.read.parquet(index_path)
    known = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where(
        "item is not null and text is not null")
    size = known.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + size // (6 * BLOCK_WORDS)
    kinds = dict(index.dtypes)["doc_ids"][len("array<"):-1], dict(known.dtypes)["item"]
    found = []
    for part in range(parts):
        block = known.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        words, bounds = hashes(*utf8(block["text"]), ALNUM)
        found.append(index.mapInArrow(
            _search(pa.array(block["item"].to_pylist(), block["item"].type), words, bounds, within),
            f"id {kinds[0]}, item {kinds[1]}, first long, end long"))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    return matches


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id") -> DataFrame:
    """How much of each document a benchmark covers: (id_col, n_words, n_hit:
    words inside a matching window, items: ids of the items found, as sorted
    text, contaminated), one row for each of ``docs``.  Documents with the same id,
    or none, are told apart by their text.  Documents and items without words
    have no hits; other columns are ignored."""
    docs = docs.select(row_key(F.col(id_col), F.col(text_col)).alias("key"), text_col)
    work = Workspace(docs.sparkSession, "phrases")
    path = f"{work.path}/index"
    write_phrase_index(docs, path, "key", text_col)
    matches = work.save(find_passages(docs.sparkSession, path, benchmark, item_col).distinct())
    before = Window.partitionBy("id").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.lit(0), F.col("end") - F.greatest("first", F.coalesce(F.max("end").over(before), F.lit(0))))
    hits = work.save(matches.withColumn("new", covered).groupBy("id").agg(
        F.sum("new").alias("n_hit"), F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))
    words = docs.sparkSession.read.parquet(path).select(
        F.explode(F.arrays_zip("doc_ids", "counts")).alias("d")).select(
        F.col("d.doc_ids").alias("id"), F.col("d.counts").cast("long").alias("n_words"))
    return words.join(hits, "id", "left").select(
        F.col("id.id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items")).withColumn(
        "contaminated", F.col("n_hit") > 0)
