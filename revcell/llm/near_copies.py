"""Near-copies by min-max hashing.

A document's set is its distinct runs of five words.  Each permutation of the
hash space gives two signature values, the set's smallest and largest image,
so a signature costs half the hash evaluations of plain MinHash.  Values are
banded; documents that share a band are compared on their full sets.

Equal sets are one class, so copies are never compared.  A band's group larger
than ``group_size`` is cut into blocks: all blocks meet one of them, and only
members that stay outside the group's main component then meet every block.
No group is capped, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcell.llm.rows import whole_rows, with_columns
from revcell.llm.words import Words, blocks, mix, seeds, small_batches, utf8
from revcell.operators.components import connected_components
from revcell.sources.storage import Workspace

WIDTH = 5
PERCENT = 75
#: Two sets of similarity 0.75 share one of 40 bands of 5 values with a
#: probability of 0.99998.
BANDS, ROWS = 40, 5
#: The extremes of small sets depend on each other, so bands alone miss more of
#: their links.  Sets of so many shingles are also compared by every shingle.
SMALL = 16
GROUP_SIZE = 1000


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[list[np.ndarray]]:
    """For each block of texts, every text's sorted distinct shingle hashes."""
    data, offsets = utf8(texts)
    for first, last in blocks(offsets):
        part = offsets[first:last + 1]
        hashes, bounds = Words(data[part[0]:part[-1]], part - part[0]).shingles(width)
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            one = np.sort(hashes[a:b])
            sets.append(one[np.append(True, one[1:] != one[:-1])] if b > a else one)
        yield sets


def band_keys(sets: list[np.ndarray], bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One key per set and band, from the extremes of ``bands * rows / 2``
    permutations.  No set may be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    keys = np.zeros((len(sets), bands), np.uint64)
    images = np.empty_like(values)
    weights = seeds(rows, 4) | np.uint64(1)
    for k, factor in enumerate(seeds((bands * rows + 1) // 2, 3) | np.uint64(1)):
        np.multiply(values, factor, out=images)
        for j, extreme in ((2 * k, np.minimum), (2 * k + 1, np.maximum)):
            if j < bands * rows:
                keys[:, j // rows] += extreme.reduceat(images, starts) * weights[j % rows]
    return mix(keys + np.arange(bands, dtype=np.uint64))


def _sketches(batches):
    for batch in batches:
        ids, done = batch.column(0), 0
        for sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            counts = (sizes > 0) * BANDS + np.where(sizes <= SMALL, sizes, 0)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            keys = np.zeros(offsets[-1], np.uint64)
            whole = np.zeros((2, len(sets)), np.uint64)
            if len(full):
                some = [sets[i] for i in full]
                values, starts = np.concatenate(some), np.cumsum([0, *sizes[full][:-1]])
                banded = np.zeros(len(keys), bool)
                banded[offsets[full][:, None] + np.arange(BANDS)] = True
                keys[banded] = band_keys(some).ravel()
                keys[~banded] = mix(values[np.repeat(sizes[full] <= SMALL, sizes[full])] + np.uint64(BANDS))
                whole[0, full] = np.add.reduceat(values, starts)
                whole[1, full] = np.add.reduceat(mix(values), starts)
            yield pa.RecordBatch.from_arrays([
                ids.slice(done, len(sets)), pa.array(sizes, pa.int64()),
                pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64))),
            ], ["id", "n_shingles", "sum", "mixed", "bands"])
            done += len(sets)


def _sets(batches):
    for batch in batches:
        done = 0
        for sets in shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "shingles"])
            done += len(sets)


def links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs do whose similarity reaches
    ``percent``.  A set is counted against the others only while some of them
    lie outside its component."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders = owners[order]
    starts = np.concatenate([[0], np.cumsum(np.bincount(codes))])
    ends = np.cumsum(sizes)
    labels, found = np.arange(len(sets)), []
    for i in range(len(sets)):
        if (labels == labels[i]).all():
            break
        mine = codes[ends[i] - sizes[i]:ends[i]]
        lengths = starts[mine + 1] - starts[mine]
        at = np.repeat(starts[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        near = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(near & (labels != labels[i])):
            if labels[j] != labels[i]:
                labels[labels == labels[j]] = labels[i]
                found.append((i, int(j)))
    return found


def _group_links(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    pairs = links([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
    src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"src": table["id"].take(pa.array(src)), "dst": table["id"].take(pa.array(dst))})


def _compare(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links within each group; ``groups`` has (group, id)."""
    kind = dict(groups.dtypes)["id"]
    return groups.join(sets, "id").select("group", "id", "shingles").groupBy("group").applyInArrow(
        _group_links, f"src {kind}, dst {kind}")


def _first_blocks(members: DataFrame) -> DataFrame:
    """(group, id): small groups once for each different membership; of a cut
    group, its first block together with each of the others."""
    whole = members.where("parts = 1").groupBy("band").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    whole = whole.groupBy(F.xxhash64("ids").alias("group")).agg(F.first("ids").alias("ids")).select(
        "group", F.explode("ids").alias("id"))
    others = F.when(F.col("part") == 0, F.sequence(F.lit(1), F.col("parts") - 1)).otherwise(F.array("part"))
    cut = members.where("parts > 1").select("band", "id", F.explode(others).alias("with"))
    return whole.unionByName(cut.select(F.xxhash64("band", "with").alias("group"), "id"))


def _left_over(cut: DataFrame, components: DataFrame, group_size: int) -> DataFrame:
    """(group, id): members outside the main component of a cut group, block
    by block, with each block of the whole group."""
    known = cut.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    sizes = known.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("band").agg(F.max_by("component", "n").alias("main"), (F.sum("n") - F.max("n")).alias("rest"))
    known = known.join(main.where("rest > 0"), "band").withColumn(
        "rows", F.ceil(F.col("rest") / group_size).cast("int"))
    row = F.pmod(F.xxhash64("id", F.lit(1)), "rows").cast("int")
    outside = known.where("component != main").select(
        "band", "id", row.alias("row"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    every = known.select("band", "id", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), "part")
    return outside.unionByName(every).select(F.xxhash64("band", "row", "part").alias("group"), "id").distinct()


def row_key(id_: Column, text: Column) -> Column:
    """Tells rows apart by id and text.  Keys sort by id, those without one last."""
    return F.struct(id_.isNull().alias("missing"), id_.alias("id"), F.xxhash64(text).alias("text"))


def grouped(texts: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """(id, n_shingles, component: the group's smallest id) for each different
    id of ``texts`` (id, text).  Rows with the same id must have the same text."""
    small_batches(texts.sparkSession)
    work = Workspace(texts.sparkSession, "near-copies")
    kind = dict(texts.dtypes)["id"]
    sketches = work.save(texts.mapInArrow(
        _sketches, f"id {kind}, n_shingles long, sum long, mixed long, bands array<long>"))
    same = ["n_shingles", "sum", "mixed"]
    classes = work.save(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("class")))

    banded = sketches.join(classes.select(F.col("class").alias("id")), "id", "left_semi").dropDuplicates(["id"]).select(
        "id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = work.save(banded.join(shared, "band").select(
        "band", "id", F.ceil(F.col("n") / group_size).cast("int").alias("parts")).withColumn(
        "part", F.pmod(F.xxhash64("id"), "parts").cast("int")))
    compared = texts.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    sets = work.save(compared.mapInArrow(_sets, f"id {kind}, shingles binary"))

    edges = work.save(_compare(_first_blocks(members), sets).distinct())
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst"))
    components = connected_components(nodes, edges)
    cut = members.where("parts > 1")
    if not cut.isEmpty():
        more = work.save(_compare(_left_over(cut, components, group_size), sets).distinct().unionByName(edges))
        components = connected_components(more.select(F.col("src").alias("node")).union(more.select("dst")), more)

    return sketches.select("id", *same).distinct().join(classes, same, "left").join(
        components.withColumnRenamed("node", "class"), "class", "left").select(
        "id", "n_shingles", F.coalesce("component", "class", "id").alias("component"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     group_size: int = GROUP_SIZE) -> DataFrame:
    """Group documents whose five-word sets have a similarity of 0.75 or more,
    directly or through others.

    Words are lower-cased (A-Z) and parted by ASCII white space.  A document
    of one to four words has its whole sequence as its only shingle; one with a
    null, empty or blank text has none and is a group of its own.  Rows of the
    same id and text are one document; those without id are told apart by their
    text.  Returns one row per document: (id_col, n_shingles, component_id: the
    group's smallest id, null if it has none, kept: true for one document of
    each group, of the smallest id).  Other columns of ``docs`` are ignored."""
    key = row_key(F.col(id_col), F.col(text_col))
    return grouped(docs.select(key.alias("id"), F.col(text_col).alias("text")), group_size).select(
        F.col("id.id").alias(id_col), "n_shingles", F.col("component.id").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of ``near_copy_groups``."""
    rows = whole_rows(docs).withColumn("id", row_key(F.col("row")[id_col], F.col("row")[text_col]))
    groups = grouped(rows.select("id", F.col("row")[text_col].alias("text")))
    kept = rows.join(groups.where("id = component").select("id"), "id", "left_semi").dropDuplicates(["id"])
    return with_columns(kept, docs.columns, {})
