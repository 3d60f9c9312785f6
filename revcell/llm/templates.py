"""Boilerplate lines by a log-template tree.

Lines are parsed to a fixed depth: by their number of words, then by their
leading words; words with digits are variable.  Below that, a longer line has
four templates: as it is, and with one of three parts of the rest left open for
a variable field.  The more words a line has, the fewer documents make it
recurring: documents times words must reach 80.

A template that recurs in ten documents is boilerplate, and its lines are
dropped.  In fewer documents, a recurring line is a passage rather than a
phrase: it goes only where it is repeated word for word, and its first
occurrence stays.

Near-copies of a document count once, so they do not make their own lines
common: they stay for deduplication of documents to decide.  For that, texts
with recurring lines are compared by sketches: the smallest hashes of every
second word in their runs of five.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcell.llm.near_copies import row_key
from revcell.llm.rows import whole_rows, with_columns
from revcell.operators.components import connected_components
from revcell.sources.storage import Workspace

#: Words that a line must repeat over all documents, and documents from which
#: on a template is boilerplate.
MIN_REPEATED, MIN_DOCS = 80, 10
#: Leading words of a line, and words from which on a part may vary.
LEAD, OPEN_FROM = 2, 8
#: Hashes in a text's sketch, how many of them find similar texts, and the
#: percentage of common ones that makes two texts copies.
SKETCH, SOUGHT, COPIES = 128, 8, 70

_VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _parts(line: Column, unmasked: Column) -> Column:
    """The line's words counted, its lead, and thirds of the rest."""
    words = F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1
    return F.struct(line.alias("line"), unmasked.alias("unmasked"), words.alias("words"),
                    (F.lit(LEAD) + F.floor((words - LEAD) / 3)).cast("int").alias("one"),
                    (F.lit(LEAD) + F.floor((words - LEAD) * 2 / 3)).cast("int").alias("two"))


def _is_exact(key: Column) -> Column:
    return key.bitwiseAND(F.lit(1)) == 1


def _templates(p: Column) -> Column:
    """The line's words, and its keys: even ones of its templates, and an odd
    one of the line as it is, where fewer documents than make a template
    boilerplate can be enough."""
    first = lambda text, n: F.call_function("substring_index", text, F.lit(" "), n)
    lead = first(p["line"], F.lit(LEAD))
    head, upto = first(p["line"], p["one"]), first(p["line"], p["two"])
    middle, last = first(upto, p["one"] - p["two"]), first(p["line"], p["two"] - p["words"])
    key = lambda part, *texts: F.xxhash64(p["words"], F.lit(part), *texts).bitwiseAND(F.lit(-2))
    none = F.array().cast("array<long>")
    exact = F.when(p["words"] * MIN_DOCS > MIN_REPEATED, F.array(F.xxhash64(p["unmasked"]).bitwiseOR(F.lit(1)))).otherwise(none)
    keys = F.when(F.trim(p["line"]) == "", none).when(p["words"] < OPEN_FROM, F.array(key(0, p["line"]))).otherwise(
        F.concat(F.array(key(0, p["line"]), key(1, lead, middle, last), key(2, head, last), key(3, upto)), exact))
    return F.struct(p["words"].alias("words"), keys.alias("keys"))


def _recurs(n: Column, words: Column, key: Column, min_docs: int) -> Column:
    return (n * words >= MIN_REPEATED) & (n >= F.when(_is_exact(key), 2).otherwise(min_docs))


def _sketch(text: Column) -> Column:
    """The smallest hashes of the first, third and fifth word of each run of
    five; a shorter text is one run."""
    # A one-element array binds the hashes to a name, so that they are made once.
    words = F.array(F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w)))
    run = lambda h, i: F.xxhash64(*[F.get(h, i + k) for k in (0, 2, 4)])
    runs = F.transform(words, lambda h: F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - 5, F.lit(0))), lambda i: run(h, i)))
    return F.slice(F.sort_array(F.array_distinct(runs[0])), 1, SKETCH)


def _copies(texts: DataFrame, work: Workspace) -> DataFrame:
    """(id, component: smallest id among its copies) for texts (id, text)."""
    sketches = work.save(texts.dropDuplicates(["id"]).select("id", _sketch(F.col("text")).alias("sketch")))
    # Equal texts are one class, so copies are never compared.
    same = F.xxhash64("sketch")
    classes = work.save(sketches.groupBy(same.alias("same")).agg(F.min("id").alias("node"), F.first("sketch").alias("sketch")))
    sought = classes.select("node", F.explode(F.slice("sketch", 1, SOUGHT)).alias("hash"))
    centres = sought.groupBy("hash").agg(F.min("node").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = sought.join(centres, "hash").where("node != centre").select("node", "centre").distinct()
    pairs = pairs.join(classes.select("node", F.col("sketch").alias("one")), "node").join(
        classes.select(F.col("node").alias("centre"), F.col("sketch").alias("other")), "centre")
    union = F.slice(F.sort_array(F.array_union("one", "other")), 1, SKETCH)
    common = F.size(F.array_intersect(union, F.array_intersect("one", "other")))
    edges = work.save(pairs.where(common * 100 >= F.size(union) * COPIES).select(
        F.col("node").alias("src"), F.col("centre").alias("dst")))
    components = connected_components(classes.select("node"), edges)
    return sketches.select("id", same.alias("same")).join(classes.select("same", "node"), "same").join(
        components, "node").select("id", "component")


def drop_templates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without recurring lines, and with the column lines_dropped,
    which replaces one of that name.

    A line goes if its template recurs in ``min_docs`` documents that are no
    near-copies of each other, or where it repeats a line of an earlier document
    word for word; either way documents times words must reach ``MIN_REPEATED``.
    Lines end at line feeds; blank ones stay.  A document of such lines alone is
    left with an empty text; null texts stay null, and repeated rows lose the same
    lines."""
    work = Workspace(docs.sparkSession, "templates")
    text = F.col(text_col)
    masked = F.regexp_replace(text, _VARIABLE, "<*>")
    own = F.split(text, "\n")
    parts = F.when(text.rlike("[0-9]"), F.zip_with(F.split(masked, "\n"), own, _parts)).otherwise(
        F.transform(own, lambda line: _parts(line, line)))
    lines = F.transform(parts, _templates)
    key = row_key(F.col(id_col), text)
    keyed = work.save(docs.where(text.isNotNull()).select(key.alias("id"), lines.alias("lines")))
    every = keyed.select(F.explode("lines").alias("p")).select("p.words", F.explode("p.keys").alias("key"))
    counts = every.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("words").alias("words"))
    # Lines are at least as many as different documents, which only these need.
    often = work.save(counts.where(_recurs(F.col("n"), F.col("words"), F.col("key"), min_docs)).select("key", "words"))
    hits = keyed.select("id", F.posexplode("lines").alias("line", "p")).select("id", "line", F.explode("p.keys").alias("key"))
    hits = work.save(hits.join(often, "key"))
    work.drop(keyed)
    texts = docs.select(key.alias("id"), text.alias("text")).join(hits.select("id").distinct(), "id", "left_semi")
    # Of near-copies the one with the smallest id is kept later, so a passage rather stays there.
    compared = Workspace(docs.sparkSession, "copies")
    groups = _copies(texts, compared).select("id", F.xxhash64("component").alias("group"), (F.col("id") != F.col("component")).alias("copy"))
    lines, hits = hits, work.save(hits.join(groups, "id"))
    work.drop(lines)
    compared.clear()
    place = F.when(_is_exact(F.col("key")), F.struct("copy", "id", "group"))
    common = hits.groupBy("key", "group").agg(F.min(place).alias("first"), F.min("words").alias("words")).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("first")["group"].alias("first"), F.min("words").alias("words"))
    common = work.save(common.where(_recurs(F.col("n"), F.col("words"), F.col("key"), min_docs)).select("key", "first"))
    dropped = work.save(hits.join(common, "key").where(F.col("first").isNull() | (F.col("group") != F.col("first"))).groupBy("id").agg(F.collect_set("line").alias("dropped")))

    rows = whole_rows(docs)
    text = F.col("row")[text_col]
    joined = rows.withColumn("id", row_key(F.col("row")[id_col], text)).join(dropped, "id", "left")
    rest = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("dropped", i)), "\n")
    return with_columns(joined, docs.columns, {
        text_col: F.when(F.col("dropped").isNotNull(), rest).otherwise(text),
        "lines_dropped": F.when(F.col("dropped").isNotNull(), F.size("dropped")).otherwise(0)})
