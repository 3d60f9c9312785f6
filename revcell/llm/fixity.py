"""Fixity of replicated WARC files by hash trees.

Each record is hashed, then each range of offsets over the hashes of its
records in order, then each sixteen ranges, up to one root per file.  Replicas
are compared root by root; only below roots and ranges that differ are nodes
compared any further, down to the records that were altered, lost or added.
"""

from __future__ import annotations

import gzip
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.sources.storage import Workspace

#: Bytes of a file under the lowest range, and ranges under the next.
RANGE, FANOUT = 1 << 16, 16
FILE_PAGES = 1000


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 date: str = "2024-01-01T00:00:00Z", file_pages: int = FILE_PAGES) -> DataFrame:
    """Pages as records of WARC files: (file, offset, record).  Files have about
    ``file_pages`` pages each, in order of id; a null page is empty."""
    files = max(1, -(-pages.count() // file_pages))
    html = F.coalesce(F.col(html_col), F.lit(""))
    name = F.md5(F.concat_ws(" ", F.col(id_col).cast("string"), url_col))
    uuid = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.coalesce(F.col(url_col), F.lit("about:blank")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select(
        F.pmod(F.xxhash64(id_col), F.lit(files)).cast("int").alias("file"), F.col(id_col).alias("id"),
        F.concat(head, html, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    before = Window.partitionBy("file").orderBy("id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record")


def _split(batches):
    length = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
    for batch in batches:
        for path, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data, at, rows = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data, 0, []
            while at < len(data):
                body = data.find(b"\r\n\r\n", at) + 4
                size = length.search(data, at, body)
                end = body + int(size[1]) + 4 if body > 3 and size else len(data)
                rows.append((path, at, data[at:end]))
                at = end
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((), (), ()), (pa.string(), pa.int64(), pa.binary()))], ["file", "offset", "record"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files, plain or gzipped: (file: its name, offset in
    the unpacked file, record).  What cannot be parsed is one record up to the
    end of its file.  A file must fit in a task's memory."""
    files = spark.read.format("binaryFile").load(path).select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(_split, "file string, offset long, record binary")


def _nodes(below: DataFrame, width: int) -> DataFrame:
    """(file, node, hash) over the rows (file, node, hash) below, in order."""
    ordered = F.sort_array(F.collect_list(F.struct("node", "hash")))
    text = F.array_join(F.transform(ordered, lambda n: F.concat_ws(":", n["node"], n["hash"])), ",")
    return below.groupBy("file", F.floor(F.col("node") / width).alias("parent")).agg(
        F.sha2(text, 256).alias("hash")).withColumnRenamed("parent", "node")


def _different(one: DataFrame, other: DataFrame, within: DataFrame | None, width: int) -> DataFrame:
    """(file, node, hash, length, other_hash, other_length) where the two
    differ, below the nodes ``within``."""
    if within is not None:
        key = within.select("file", F.col("node").alias("parent"))
        one, other = (side.withColumn("parent", F.floor(F.col("node") / width)).join(
            key, ["file", "parent"], "left_semi").drop("parent") for side in (one, other))
    other = other.select("file", "node", *(F.col(c).alias(f"other_{c}") for c in other.columns[2:]))
    return one.join(other, ["file", "node"], "full").where(~F.col("hash").eqNullSafe(F.col("other_hash")))


def audit(archive: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas, both (file, offset, record):
    (file, offset, state: altered, missing or extra in ``replica``, length,
    replica_length, hash, replica_hash).

    Rows without file or offset take no part; a null record is empty.  Records
    with the same file and offset count as one, the one with the least hash.
    Equal or empty replicas give no rows."""
    work = Workspace(archive.sparkSession, "fixity")
    levels = []
    for side in (archive, replica):
        record = F.coalesce("record", F.lit("").cast("binary"))
        leaves = side.where("file is not null and offset is not null").select(
            "file", F.col("offset").alias("node"), F.sha2(record, 256).alias("hash"),
            F.octet_length(record).cast("long").alias("length"))
        least = F.min(F.struct("hash", "length")).alias("r")
        levels.append([work.save(leaves.groupBy("file", "node").agg(least).select("file", "node", "r.*"))])
    widths = [RANGE]
    end = max(side[0].agg(F.max("node")).first()[0] or 0 for side in levels) // RANGE
    while True:
        for side in levels:
            side.append(work.save(_nodes(side[-1].select("file", "node", "hash"), widths[-1])))
        if not end:
            break
        widths.append(FANOUT)
        end //= FANOUT
    found = None
    for one, other, width in zip(reversed(levels[0]), reversed(levels[1]), reversed([*widths, 1])):
        found = work.save(_different(one, other, found, width))
    state = F.when(F.col("other_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra").otherwise("altered")
    return found.select("file", F.col("node").alias("offset"), state.alias("state"), "length",
                        F.col("other_length").alias("replica_length"), "hash", F.col("other_hash").alias("replica_hash"))
