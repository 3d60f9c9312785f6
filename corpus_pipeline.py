"""A training corpus from raw documents, stage by stage.

Every stage is a function of (spark, docs, folder of the tables) and gets what
the one before it kept.  ``run`` writes each result to the shared folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell.llm import language, near_copies, packing, phrase_index, templates
from revcell.llm.rows import with_columns
from revcell.sources.storage import Workspace
from revcell.sources.tables import scan_table


def _beside(docs: DataFrame, *columns: str) -> DataFrame:
    """The documents as one column, ``row``, beside those that an operator
    reads: what it adds then replaces no column of theirs."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language, and fill in missing
    language labels; the labels there are teach the model, and a labelled
    document stays if it has letters.  Without any label, all documents with
    letters stay, unlabelled.  Null and empty texts go; repeated rows stay."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    model = language.learn(docs)
    if not len(model.cover):
        return lettered
    found = language.identify(_beside(lettered, "text"), model)
    lang = F.coalesce(F.col("row.lang"), "lang_pred")
    known = F.col("row.lang").isNotNull() | (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0)
    return with_columns(found.where(known), docs.columns, {"lang": lang})


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines whose template recurs in many documents, and documents that
    nothing is left of.  Repeated rows lose the same lines."""
    found = templates.drop_templates(_beside(docs, "doc_id", "text"))
    left = found.where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"\S"))
    return with_columns(left, docs.columns, {"text": F.col("text"), "n_chars": F.length("text").cast("long")})


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one of the smallest
    id, and one of repeated rows."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item, with or without
    an id of their own."""
    # Documents are known by their text, since some may have no id.
    key = F.xxhash64("text")
    found = phrase_index.contamination(
        docs.select(key.alias("key"), "text"), scan_table(spark, sf_dir, "benchmark"), id_col="key")
    return docs.join(found.where("contaminated"), key == found["key"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens.  A null or
    empty text is its end id alone."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("line dedup", without_boilerplate),
    ("near-copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the places of what is kept."""
    work = Workspace(spark, "pipeline")
    docs = scan_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
