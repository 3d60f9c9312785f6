"""Spelling variants of the words of a corpus, by search in a suffix index.

Two words one error apart agree in the first or in the second half of either.
So every word is searched twice: one half exactly, then letter by letter across
the other half, with one error anywhere in it.  The search walks suffix ranks
of an FM-index: all words with the same beginning are one range of ranks, and
one more letter narrows it.  Words are stored once as they are, for the first
half, and once reversed, so that the second half comes first.

The vocabulary is spread by half words: a shard holds all words that begin with
the halves it is asked for, so each word is looked up in two shards, however
many there are.  Halves that very many words share are spread over several.
"""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcell.llm.words import small_batches
from revcell.sources.storage import Workspace

#: Shortest words, and the occurrences they need.
MIN_LENGTH, MIN_COUNT = 5, 3
#: One occurrence in so many loses a letter, picked by a hash of document and word.
NOISE = 97
#: Letters a shard's index holds, and words with the same half in one shard.
SHARD, SAME_HALF = 1 << 20, 20_000
#: Words searched at a time.
_QUERIES = 1 << 15

# Letters A-Z and those from U+00C0 to U+00FF, as lower-cased UTF-8.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_BETWEEN = re.compile(rb"[\x00-`{-\x7f]")
_BLOCK = 1 << 20


def _runs(text: bytes) -> Counter:
    """The runs of letters of a text with their counts."""
    text, counts, at = text.lower(), Counter(), 0
    while at < len(text):
        cut = _BETWEEN.search(text, at + _BLOCK)
        end = cut.start() if cut else len(text)
        counts.update(_RUN.findall(text, at, end))
        at = end
    return counts


def _without_letter(run: bytes, place: int) -> bytes:
    letters = run.decode()
    place %= len(letters)
    return (letters[:place] + letters[place + 1:]).encode()


def _count(batches):
    """(word, n) of each batch."""
    for batch in batches:
        total = Counter()
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            seed = crc32(f"{'' if id_ is None else id_}:".encode())
            for run, n in _runs(text.as_py() or b"").items():
                hashed = crc32(run, seed)
                total[run if hashed % NOISE else _without_letter(run, hashed)] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([*total], pa.binary()).cast(pa.string()), pa.array([*total.values()], pa.int64())], ["word", "n"])


def vocabulary(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for the words of ``min_length`` letters or more that occur
    ``min_count`` times.  A word is a run of letters A-Z, lower-cased, and
    U+00C0 to U+00FF; some occurrences lose a letter (see ``NOISE``), as a test of
    the search.  Null and empty texts have no words; repeated rows count each time."""
    small_batches(docs.sparkSession)
    counted = docs.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).mapInArrow(
        _count, "word string, n long")
    return counted.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= min_count)


class SuffixIndex:
    """An FM-index over words that are parted by a delimiter and stored
    backwards, so that a search starts with a word's first letter."""

    def __init__(self, words: list[str]):
        letters = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), np.uint32)[::-1]
        self.alphabet, text = np.unique(letters, return_inverse=True)
        self.size, self.words = len(text) + 1, len(words)
        order = self._sorted_suffixes(text)
        self.before = text[order - 1]
        # Sorted pairs of a letter and a rank that follows it: the place of (letter, rank) is the
        # rank of the suffix that begins with that letter and goes on as the other one.
        self.pairs = np.sort(self.before * self.size + np.arange(len(text)))
        starts = order[self.before == 0]
        self.owner = len(words) - np.cumsum(text == 0)[starts]

    @staticmethod
    def _sorted_suffixes(text: np.ndarray) -> np.ndarray:
        # Every delimiter has a rank of its own, so no comparison reaches past one.
        ends = text == 0
        ranks = np.where(ends, np.cumsum(ends) - 1, text + ends.sum())
        width = 1
        while True:
            later = np.zeros(len(text), np.int64)
            later[:-width] = ranks[width:]
            keys = ranks * (max(len(text), int(ranks.max())) + 1) + later
            order = np.argsort(keys, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
            ranks[order] = new
            if new[-1] == len(text) - 1:
                return order
            width *= 2

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Each letter's number in the index, or one that no word has."""
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at, len(self.alphabet))

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges of ranks after one more letter."""
        return (np.searchsorted(self.pairs, letters * self.size + low),
                np.searchsorted(self.pairs, letters * self.size + high))

    def _next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range, letter) for every letter that follows in some word.  Ranges
        of equal depth are the same or disjoint, so each is read once."""
        ranges, which = np.unique(low * self.size + high, return_inverse=True)
        first, last = np.divmod(ranges, self.size)
        sizes = last - first
        ends = np.cumsum(sizes)
        ranks = np.arange(ends[-1]) + np.repeat(first - ends + sizes, sizes)
        kinds = len(self.alphabet)
        found = np.unique(np.repeat(np.arange(len(ranges)), sizes) * kinds + self.before[ranks])
        found = found[found % kinds > 0]
        bounds = np.searchsorted(found, np.arange(len(ranges) + 1) * kinds)
        counts = np.diff(bounds)[which]
        ends = np.cumsum(counts)
        at = np.arange(counts.sum()) + np.repeat(bounds[which] - ends + counts, counts)
        return np.repeat(np.arange(len(which)), counts), found[at] % kinds

    def one_error(self, queries: list[str], halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for all words that begin with the first ``halves``
        letters of a query and differ from it by one letter after them."""
        sizes = np.array([len(q) for q in queries], np.int64)
        text = self.codes(np.frombuffer(("".join(queries) + "\0").encode("utf-32-le"), np.uint32))
        starts = np.cumsum(sizes) - sizes
        alive = np.arange(len(queries))
        low, high = np.zeros(len(queries), np.int64), np.full(len(queries), self.words + 1, np.int64)
        branches, depth = [], 0
        while len(alive):
            late = halves[alive] <= depth
            some, first, last = alive[late], low[late], high[late]
            if len(some):
                more = sizes[some] > depth
                letter = np.where(more, text[starts[some] + np.where(more, depth, 0)], -1)
                # In a run of one letter, any of them may be lost or added: the first is lost, and one is added at the end.
                lost = more & ((halves[some] == depth) | (letter != text[starts[some] + max(depth - 1, 0)]))
                branches.append((some[lost], np.full(lost.sum(), depth + 1), first[lost], last[lost]))
                at, other = self._next_letters(first, last)
                keep = other != letter[at]
                at, other = at[keep], other[keep]
                changed = self.extend(other, first[at], last[at])
                branches.append((some[at], np.full(len(at), depth), *changed))
                swap = more[at]
                branches.append((some[at[swap]], np.full(swap.sum(), depth + 1), changed[0][swap], changed[1][swap]))
            going = sizes[alive] > depth
            alive = alive[going]
            low, high = self.extend(text[starts[alive] + depth], low[going], high[going])
            alive, low, high = (x[low < high] for x in (alive, low, high))
            depth += 1
        return self._rest(text, starts, sizes, *map(np.concatenate, zip(*branches))) if branches else (alive, alive)

    def _rest(self, text, starts, sizes, query, place, low, high) -> tuple[np.ndarray, np.ndarray]:
        """Match the rest of each query exactly, up to the word's end."""
        found = [(query[:0], query[:0])]
        while len(query):
            ended = place == sizes[query]
            first, last = self.extend(np.zeros(ended.sum(), np.int64), low[ended], high[ended])
            found.append((query[ended][first < last], self.owner[first[first < last]]))
            query, place, low, high = (x[~ended] for x in (query, place, low, high))
            low, high = self.extend(text[starts[query] + place], low, high)
            query, place, low, high = (x[low < high] for x in (query, place + 1, low, high))
        return tuple(map(np.concatenate, zip(*found)))


def _search_shard(table: pa.Table) -> pa.Table:
    """(side, word, near, near_n) for a shard's rows (side, word, n, half);
    those to be searched have a half, the others are indexed."""
    table = table.combine_chunks()
    asked = table.filter(table["half"].is_valid()).sort_by("word")
    stored = table.filter(table["half"].is_null()).group_by("word").aggregate([("n", "min")])
    found = [pa.table({"word": asked["word"][:0], "near": asked["word"][:0], "near_n": asked["n"][:0]})]
    if len(stored) and len(asked):
        index = SuffixIndex(stored["word"].to_pylist())
        for at in range(0, len(asked), _QUERIES):
            part = asked.slice(at, _QUERIES)
            queries, words = index.one_error(part["word"].to_pylist(), part["half"].to_numpy())
            found.append(pa.table({"word": part["word"].take(queries), "near": stored["word"].take(words),
                                   "near_n": stored["n_min"].take(words)}))
    found = pa.concat_tables(found)
    side = pa.array(np.full(len(found), table["side"][0].as_py()), pa.int32())
    return found.add_column(0, "side", side)


def near_words(words: DataFrame, shard: int = SHARD, same_half: int = SAME_HALF) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that differ by
    exactly one inserted, deleted or replaced character, in both directions.
    Words must be distinct, of two characters or more, and free of U+0000."""
    letters = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    shards = -(-4 * letters // shard) + 1
    # The half to match exactly has length / 2 letters, rounded up for reversed words.  Others
    # that are one letter shorter or longer look for halves of their own lengths.
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("word")),
                    F.struct(F.lit(1).alias("side"), F.reverse("word").alias("word")))
    rows = words.select(F.explode(sides).alias("s"), "n").select("s.*", "n", F.explode(F.array(*map(F.lit, (-1, 0, 1)))).alias("longer"))
    half = F.floor((F.length("word") + F.col("longer") + F.col("side")) / 2).cast("int")
    rows = rows.withColumn("key", F.col("word").substr(F.lit(1), half)).withColumn(
        "half", F.when(F.col("longer") == 0, half)).drop("longer")
    hot = rows.where("half is null").groupBy("side", "key").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > same_half).select("side", "key", F.ceil(F.col("n") / same_half).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.when(F.col("half").isNull(), F.array(F.pmod(F.xxhash64("word"), parts).cast("int"))).otherwise(
        F.sequence(F.lit(0), parts - 1))
    spread = rows.join(hot, ["side", "key"], "left").withColumn("part", F.explode(part))
    place = F.pmod(F.xxhash64("key", "part"), F.lit(shards)) * 2 + F.col("side")
    found = spread.select(place.alias("shard"), "side", "word", "n", "half").groupBy("shard").applyInArrow(
        _search_shard, "side int, word string, near string, near_n long")
    ahead = lambda c: F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)).alias(c)
    # Where the error is between the halves, both searches find it.
    return found.select(ahead("word"), ahead("near"), "near_n").repartition("word").distinct()


def _last_forms(forms: DataFrame, work: Workspace) -> DataFrame:
    """(word, root) from (word, form): every round doubles the steps taken.
    Counts at least double with each step, so chains are short."""
    links = work.save(forms.withColumnRenamed("form", "root"))
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("after"))
        longer = work.save(links.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"), "after"))
        links = longer.select("word", "root")
        if longer.where("after is not null").isEmpty():
            return links


def spelling_variants(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of ``vocabulary`` with its usual spelling.

    Returns one row per word: (word, form: the near word that occurs most, if at
    least twice as often, else null; of equals the first by code points; root: the
    last form reached from form to form, or the word; n; n_near: how many near words
    it has; form_n).  An empty table gives none."""
    work = Workspace(docs.sparkSession, "spelling")
    words = work.save(vocabulary(docs, id_col, text_col))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.less") >= 2 * F.col("n")
    found = work.save(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(found.where("form is not null").select("word", "form"), work)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
