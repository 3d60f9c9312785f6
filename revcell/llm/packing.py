"""Pack documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for a plan, and lengths are
bounded by the sequence, so the plan is made from that small table however many
documents there are.  The longest pieces come first: single lengths, then sums
of two, then of three that exactly fill the gap are looked up and used as often
as their counts allow.  What has no exact complement is placed by best fit.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.llm.token_ids import Encoder
from revcell.llm.words import small_batches
from revcell.sources.storage import Workspace

CAPACITY = 1024


class Complements:
    """Lengths still to be placed, with lookup of exact fillers of a gap."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = Counter({n: c for n, c in counts.items() if 0 < n < capacity and c})
        self.pairs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        lengths = sorted(self.left, reverse=True)
        for i, a in enumerate(lengths):
            for b in lengths[i:]:
                if a + b < capacity:
                    self.pairs[a + b].append((a, b))

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often these lengths can be taken together."""
        return min(self.left[n] // k for n, k in Counter(lengths).items())

    def filler(self, longest: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths, larger ones first, that fill the gap."""
        if self.times((longest, gap)):
            return (gap,)
        for pair in self.pairs.get(gap, ()):
            if self.times((longest, *pair)):
                return pair
        for a in sorted((n for n in self.left if n < gap and self.left[n]), reverse=True):
            for pair in self.pairs.get(gap - a, ()):
                if pair[0] <= a and self.times((longest, a, *pair)):
                    return a, *pair
        return None

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for n in lengths:
            self.left[n] -= times


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first; equal bins are handled together."""
    bins: dict[int, list[list]] = defaultdict(list)
    gaps: list[int] = []

    def put(lengths, times):
        gap = capacity - sum(lengths)
        bins[gap].append([lengths, times])
        if len(bins[gap]) == 1:
            gaps.append(gap)
            gaps.sort()

    for n in sorted(left, reverse=True):
        count = left[n]
        while count:
            gap = next((g for g in gaps if g >= n), None)
            if gap is None:
                each = min(capacity // n, count)
                put((n,) * each, count // each)
                count %= each
                continue
            lengths, times = bins[gap].pop()
            if not bins[gap]:
                gaps.remove(gap)
            each = min(gap // n, max(1, count // times))
            used = min(times, count // each)
            if used < times:
                put(lengths, times - used)
            put(lengths + (n,) * each, used)
            count -= used * each
    return [(tuple(lengths), times) for found in bins.values() for lengths, times in found]


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, number of such sequences) for all pieces."""
    patterns = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    rest = Complements(counts, capacity)
    unmatched = {}
    for longest in sorted(rest.left, reverse=True):
        while rest.left[longest]:
            filler = rest.filler(longest, capacity - longest)
            if filler is None:
                unmatched[longest] = rest.left.pop(longest)
                break
            pattern = (longest, *filler)
            times = rest.times(pattern)
            rest.take(pattern, times)
            patterns.append((pattern, times))
    return patterns + best_fit(unmatched, capacity)


def places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first, end, sequence, copies, offset): of the pieces of a
    length, those numbered ``first`` to ``end`` go to sequences from
    ``sequence`` on, ``copies`` to each, side by side from ``offset``."""
    used, rows, sequence = Counter(), [], 0
    for lengths, times in patterns:
        offset = 0
        for n, same in groupby(sorted(lengths, reverse=True)):
            copies = len([*same])
            rows.append((n, used[n], used[n] + copies * times, sequence, copies, offset))
            used[n] += copies * times
            offset += copies * n
        sequence += times
    return rows


def _cut(tokenizer_path: str, capacity: int):
    """Encode documents and cut them into pieces, numbered by length within
    the partition."""
    def pieces(batches):
        encoder, part = Encoder(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            done = 0
            for ids, bounds in encoder.encode(batch.column(1)):
                sizes = np.diff(bounds)
                counts = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), counts)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                lead = sizes - (counts - 1) * capacity
                start = np.where(piece > 0, lead[owner] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, lead[owner])
                order = np.argsort(length, kind="stable")
                first = np.searchsorted(length[order], length[order])
                nth = np.empty_like(length)
                nth[order] = seen[length[order]] + np.arange(len(order)) - first
                seen += np.bincount(length, minlength=capacity + 1)
                at = bounds[owner] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + length).tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(sizes)).take(pa.array(owner)), pa.array(piece, pa.int32()),
                    pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                    pa.array(np.full(len(owner), part, np.int32)), pa.array(nth),
                ], ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])
                done += len(sizes)
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's token ids into sequences of at most ``capacity``.

    A document is the ids of its text and the end id 2; a null or empty text is
    the end id alone.  Only longer documents are cut, into pieces of
    ``capacity``, of which the first may be shorter.  Repeated rows are packed
    each on their own; other columns are ignored.  Returns one row per piece:
    (id_col, piece, start, length, ids_crc32, sequence_id, offset)."""
    small_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession, "packing")
    kind = dict(docs.dtypes)[id_col]
    pieces = work.save(docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        _cut(tokenizer_path, capacity),
        f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, nth long"))
    counts = work.save(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    # At most one row per length.
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = docs.sparkSession.createDataFrame(
        places(plan(lengths, capacity)),
        "length long, first long, end long, sequence long, copies long, at long")
    numbered = pieces.join(firsts, ["length", "part"]).withColumn("number", F.col("nth") + F.col("before"))
    # The plan's size depends on the capacity alone.
    placed = numbered.join(F.broadcast(table), (numbered["length"] == table["length"])
                           & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")))
    nth = F.col("number") - F.col("first")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", numbered["length"], "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("copies") * numbered["length"]).alias("offset"))
