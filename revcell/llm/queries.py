"""The operators applied to whole tables, each as a job of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell.llm import (
    byte_bpe, fill_in_middle, language, near_copies, packing, phrase_index, secrets, spelling, surrogates, templates,
    token_files, vector_search,
)
from revcell.sources.storage import new_job_dir
from revcell.sources.tables import scan_table


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near-copy group, and whether it is the one to keep."""
    return near_copies.near_copy_groups(scan_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens."""
    return packing.pack_documents(scan_table(spark, root, "documents"), _tokenizer(tokenizer_dir))


def token_file_contents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files, read them back, and give each
    document's place in them with a checksum of its ids."""
    path = new_job_dir(spark, "tokens")
    token_files.write_token_files(scan_table(spark, root, "documents"), path, _tokenizer(tokenizer_dir))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten-word windows of a benchmark."""
    found = phrase_index.contamination(scan_table(spark, root, "documents"), scan_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labels;
    the last quarter is held out to measure accuracy."""
    docs = scan_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = scan_table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document, with a ledger of its own."""
    found = secrets.scan(scan_table(spark, root, "documents").select("doc_id", "text"), new_job_dir(spark, "ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["rule"] == kind)).cast("long")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def documents_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines of recurring templates."""
    return templates.drop_templates(scan_table(spark, root, "documents"))


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "change this key") -> DataFrame:
    """Every document with surrogates for personal data."""
    return surrogates.replace_personal_data(scan_table(spark, root, "documents"), key)


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every word of the corpus with its usual spelling."""
    return spelling.spelling_variants(scan_table(spark, root, "documents"))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document rearranged for filling in the middle, and restored from
    that, as checksums."""
    found = fill_in_middle.fill_in_middle(scan_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"))


def byte_bpe_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token ids and the text decoded from them, as checksums."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(byte_bpe.piece_model(byte_bpe.read_vocabulary(path)))
    encoded = byte_bpe.encode(scan_table(spark, root, "documents").select("doc_id", "text"), bpe)
    return byte_bpe.decode(encoded, bpe).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
