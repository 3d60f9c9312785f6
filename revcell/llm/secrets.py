"""Secrets in all versions of all files, each text scanned once per rule.

A text is known by its SHA-256 as a blob.  A ledger in shared storage records
which blobs were scanned with which version of which rule, and what was found.
A run scans only pairs that the ledger lacks, adds them, and joins the findings
of all its blobs back to every path that has them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revcell.llm.rows import whole_rows, with_columns
from revcell.sources.storage import Workspace


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates, leftmost first and without overlap; those
    whose group ``value`` has fewer than ``least`` characters are dropped.
    Raise ``version`` with every change, so that known blobs are scanned again."""

    name: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}/{self.version}"


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

_LEDGER = "blob binary, rule string, start long, end long"


def _matches(blobs: DataFrame, rule: Rule) -> DataFrame:
    """(blob, rule, start, end) of the texts whose ``todo`` names the rule."""
    pattern = F.lit(rule.pattern)
    hits = blobs.where(F.array_contains("todo", rule.key) & F.col("text").rlike(rule.pattern)).select(
        "blob", F.posexplode(F.arrays_zip(
            F.regexp_extract_all("text", pattern, F.lit(0)).alias("all"),
            F.regexp_extract_all("text", pattern, F.lit(rule.value)).alias("value"),
            F.split("text", rule.pattern, -1).alias("between"))).alias("nth", "m"))
    # What lies between the matches tells where each of them is.
    size = F.coalesce(F.length("m.all"), F.lit(0))
    so_far = Window.partitionBy("blob").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("m.between") + size).over(so_far)
    return hits.select("blob", F.lit(rule.key).alias("rule"), (end - size).alias("start"), end.alias("end"),
                       F.length("m.value").alias("value")).where(F.col("value") >= rule.least).drop("value")


def scan(versions: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with the columns blob and findings; they replace columns of
    these names.  ``findings`` is an array of (start, kind, end, rule) in order
    of start, then of the rules; ``kind`` is the rule's place among them.
    Positions are code points from 0, the end exclusive.  A null text is empty.

    ``ledger`` is a folder that runs share; it is made when it is missing."""
    spark = versions.sparkSession
    work = Workspace(spark, "secrets")
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    blob = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    known = spark.read.schema(_LEDGER).parquet(ledger)
    keys = [r.key for r in rules]
    done = work.save(known.where(F.col("rule").isin(keys)).groupBy("blob").agg(F.collect_set("rule").alias("done")))
    # One text of each blob; copies meet before the shuffle.
    texts = versions.select(blob.alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    todo = F.array_except(F.array(*map(F.lit, keys)), F.coalesce("done", F.array().cast("array<string>")))
    unseen = texts.join(done, "blob", "left").withColumn("todo", todo).where(F.size("todo") > 0)
    unseen = work.save(unseen.groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo")))
    # A row without a span says that the pair was scanned.
    new = unseen.select("blob", F.explode("todo").alias("rule"), F.lit(None).cast("long").alias("start"),
                        F.lit(None).cast("long").alias("end"))
    for rule in rules:
        new = new.unionByName(_matches(unseen, rule))
    new.write.mode("append").parquet(ledger)

    order = F.array_position(F.array(*map(F.lit, keys)), F.col("rule"))
    found = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rule").isin(keys) & F.col("start").isNotNull())
    found = work.save(found.distinct().groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        "start", order.alias("kind"), "end", F.split_part("rule", F.lit("/"), F.lit(1)).alias("rule")))).alias("findings")))
    none = F.array().cast(found.schema["findings"].dataType)
    text = F.col("row")[text_col]
    rows = whole_rows(versions).withColumn("blob", F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)))
    return with_columns(rows.join(found, "blob", "left"), versions.columns, {
        "blob": F.col("blob"), "findings": F.coalesce("findings", none)})
