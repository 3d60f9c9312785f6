"""A corpus as files of token ids with near-minimal document boundaries.

The ids of all documents, in ascending order of document id, lie in shards.
A shard is one row of a Parquet table:

* ``part``, ``start``: the writing partition and the ids before the shard there
* ``doc_ids``: the documents; ``n_ids``: how many ids they have together
* ``ids``: the ids, little-endian, ``id_bytes`` bytes each (2 if all fit)
* ``low``, ``high``, ``low_bits``, ``ones``: where each document ends, in
  Elias-Fano form.  An end's lowest ``low_bits`` bits are packed in ``low``; the
  rest is unary in ``high``: bit ``(end >> low_bits) + i`` is set for end i.
  ``ones`` has the position of every 256th set bit, so any end is found by
  reading a short stretch of ``high``.

That is about 2 + log2(mean document length) bits per document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.llm.token_ids import Encoder
from revcell.llm.words import small_batches
from revcell.sources.storage import Workspace

SAMPLE = 256
SHARD_IDS = 1 << 21


@dataclass
class EliasFano:
    """A non-decreasing sequence in Elias-Fano form."""

    low: bytes
    high: bytes
    low_bits: int
    ones: np.ndarray
    size: int

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits)) & 1
        at = (values >> bits) + np.arange(n)
        high = np.zeros((top >> bits) + n + 1, np.uint8)
        high[at] = 1
        return cls(np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), bits, at[::SAMPLE].astype(np.int32), n)

    def select(self, i: int) -> int:
        """Value i, from one sample and the bits that follow it."""
        first = int(self.ones[i // SAMPLE])
        rest, at = i % SAMPLE, first // 8
        seen = bin(self.high[at] & (1 << first % 8) - 1).count("1")
        while (ones := self.high[at].bit_count() - seen) <= rest:
            rest, seen, at = rest - ones, 0, at + 1
        where = [b for b in range(8) if self.high[at] >> b & 1][rest + seen]
        start = i * self.low_bits
        chunk = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8], "little")
        low = chunk >> start % 8 & (1 << self.low_bits) - 1
        return (at * 8 + where - i << self.low_bits) | low

    def decode(self) -> np.ndarray:
        """All values."""
        high = np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little")
        values = np.flatnonzero(high) - np.arange(self.size) << self.low_bits
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[:self.size * self.low_bits]
        return values | low.reshape(self.size, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))


_SHARD = ("part int, start long, doc_ids array<{kind}>, n_ids long, id_bytes int, ids binary, "
          "low binary, high binary, low_bits int, ones array<int>")


def _shard(part, start, docs, ids, ends) -> pa.RecordBatch:
    size = 2 if len(ids) == 0 or ids.max() < 1 << 16 else 4
    form = EliasFano.encode(ends)
    row = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([start], pa.int64()), row(docs), pa.array([len(ids)], pa.int64()),
        pa.array([size], pa.int32()), pa.array([ids.astype(f"<u{size}").tobytes()]), pa.array([form.low], pa.binary()),
        pa.array([form.high], pa.binary()), pa.array([form.low_bits], pa.int32()), row(pa.array(form.ones)),
    ], ["part", "start", "doc_ids", "n_ids", "id_bytes", "ids", "low", "high", "low_bits", "ones"])


def _write(tokenizer_path: str, shard_ids: int):
    def shards(batches):
        encoder, part, start = Encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        docs, ids, sizes = [], [], []
        for batch in batches:
            done = 0
            for found, bounds in encoder.encode(batch.column(1)):
                docs.append(batch.column(0).slice(done, len(bounds) - 1))
                ids.append(found)
                sizes.append(np.diff(bounds))
                done += len(bounds) - 1
                if sum(map(len, ids)) >= shard_ids:
                    whole = np.concatenate(ids)
                    yield _shard(part, start, pa.concat_arrays(docs), whole, np.cumsum(np.concatenate(sizes)))
                    start += len(whole)
                    docs, ids, sizes = [], [], []
        if docs:
            yield _shard(part, start, pa.concat_arrays(docs), np.concatenate(ids), np.cumsum(np.concatenate(sizes)))
    return shards


def _read(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            docs, high = row["doc_ids"].values, row["high"].as_py()
            ends = EliasFano(row["low"].as_py(), high, row["low_bits"].as_py(),
                             row["ones"].values.to_numpy(), len(docs)).decode()
            ids = np.frombuffer(row["ids"].as_py(), f"<u{row['id_bytes'].as_py()}").astype("<u4")
            starts = np.concatenate([[0], ends[:-1]])
            data = pa.Array.from_buffers(pa.binary(), len(docs), [
                None, pa.py_buffer((4 * np.append(starts, ends[-1])).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(docs), row["part"].as_py(), np.int32)), docs,
                pa.array(starts + row["start"].as_py()), pa.array(ends - starts), data,
            ], ["part", "id", "within", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text (null: empty) followed by the end id 2, and
    write the shards to ``path`` in ascending order of document id.  A shard
    has about ``shard_ids`` ids; documents are not split between shards."""
    small_batches(docs.sparkSession)
    kind = dict(docs.dtypes)[id_col]
    docs.select(F.col(id_col).alias("id"), text_col).repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _write(tokenizer_path, shard_ids), _SHARD.format(kind=kind)).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files at ``path``: (id_col, start: ids of
    all documents before it, n_tokens, ids: little-endian, 4 bytes each)."""
    shards = spark.read.parquet(path)
    kind = dict(shards.dtypes)["doc_ids"][len("array<"):-1]
    work = Workspace(spark, "token-files")
    parts = work.save(shards.groupBy("part").agg(F.sum("n_ids").alias("n")))
    # One row per partition that wrote: a small table for one window.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = work.save(parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    rows = shards.mapInArrow(_read, f"part int, id {kind}, within long, n_tokens long, ids binary")
    return rows.join(parts, "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids")
