"""Scoring pairs of phone numbers for being the same person.

Reviewers judged some pairs of numbers (`reviewed_pairs`); a model learns from
these how one person's records (`subscriber_records`) resemble each other, and
scores every pair of numbers that have a value in common.

A value held by a few numbers, as in a household, makes candidates of all
pairs of its holders.  A value held by many, such as a shop's mailbox, would
give a square of pairs: there each holder is paired with the smallest holder
only, and `value_holders` tells who else holds the value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcell.functions.text import trim_text
from revcell.sources.storage import Workspace
from revcell.sources.tables import scan_table

LABELS = ("idcard", "name", "bankcard", "imei", "imsi", "email", "wx")
#: Labels whose values can also be alike without being equal.
SPELLED = ("name", "email", "wx")
#: Up to this many holders of a value, all pairs of them are candidates.
FEW_HOLDERS = 16


def value_holders(records: DataFrame) -> DataFrame:
    """(phonenum, label, value, holders, hub): each value once per number,
    regardless of case and padding, with the number of its holders and the
    smallest of them.  Missing values, blank ones and the word null are left
    out, and so are records without a number."""
    held = records.where("phonenum is not null").unpivot("phonenum", list(LABELS), "label", "value").select(
        "phonenum", "label", F.lower(trim_text("value")).alias("value")).where(
        "value is not null and value not in ('', 'null')").distinct()
    groups = held.groupBy("label", "value").agg(F.count(F.lit(1)).alias("holders"), F.min("phonenum").alias("hub"))
    return held.join(groups, ["label", "value"]).select("phonenum", "label", "value", "holders", "hub")


def candidate_pairs(held: DataFrame, few: int = FEW_HOLDERS) -> DataFrame:
    """Pairs (phonenum_a < phonenum_b) of numbers with a common value."""
    shared = held.where("holders > 1")
    small = shared.where(F.col("holders") <= few).select("label", "value", "phonenum")
    within = small.withColumnRenamed("phonenum", "phonenum_a").join(
        small.withColumnRenamed("phonenum", "phonenum_b"), ["label", "value"]).where("phonenum_a < phonenum_b")
    with_hub = shared.where((F.col("holders") > few) & (F.col("hub") < F.col("phonenum"))).select(
        F.col("hub").alias("phonenum_a"), F.col("phonenum").alias("phonenum_b"))
    return within.select("phonenum_a", "phonenum_b").unionByName(with_hub).distinct()


def _profiles(held: DataFrame) -> DataFrame:
    """One row per number: how many values it has of each label, and one of
    each spelled label."""
    of = lambda label: F.when(F.col("label") == label, F.col("value"))
    return held.groupBy("phonenum").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(of(c)).alias(f"n_{c}") for c in LABELS], *[F.min(of(c)).alias(c) for c in SPELLED])


def pair_features(pairs: DataFrame, held: DataFrame) -> DataFrame:
    """`pairs` with, per label, how far the values agree: the sum of
    1 / (holders - 1) over common values, or -1 where both numbers have values
    and none in common; `shared`, the number of common values; and how alike the
    spelled values are, 0 to 1.

    Common values are looked up from the number that has fewer, so a number with
    very many values is not expanded for each of its pairs."""
    profiles = _profiles(held)
    for side in ("a", "b"):
        profile = F.struct(*[c for c in profiles.columns if c != "phonenum"]).alias(side)
        pairs = pairs.join(profiles.select(F.col("phonenum").alias(f"phonenum_{side}"), profile), f"phonenum_{side}", "left")
    swap = F.coalesce(F.col("a.n") > F.col("b.n"), F.lit(False))
    ends = pairs.select("phonenum_a", "phonenum_b", F.when(swap, F.col("phonenum_b")).otherwise(F.col("phonenum_a")).alias("phonenum"),
                        F.when(swap, F.col("phonenum_a")).otherwise(F.col("phonenum_b")).alias("other"))
    common = ends.join(held.where("holders > 1").drop("hub"), "phonenum").join(
        held.select(F.col("phonenum").alias("other"), "label", "value"), ["other", "label", "value"], "left_semi")
    weight = 1 / (F.col("holders") - 1)
    common = common.groupBy("phonenum_a", "phonenum_b").agg(
        F.count(F.lit(1)).alias("shared"), *[F.sum(F.when(F.col("label") == c, weight)).alias(f"same_{c}") for c in LABELS])
    joined = pairs.join(common, ["phonenum_a", "phonenum_b"], "left")
    apart = lambda c: F.when((F.col(f"a.n_{c}") > 0) & (F.col(f"b.n_{c}") > 0), -1.0).otherwise(0.0)
    a, b = (lambda c: F.col(f"a.{c}")), (lambda c: F.col(f"b.{c}"))
    alike = lambda c: 1 - F.levenshtein(a(c), b(c)) / F.greatest(F.length(a(c)), F.length(b(c)))
    return joined.select(
        "phonenum_a", "phonenum_b", F.coalesce("shared", F.lit(0)).alias("shared"),
        *[F.coalesce(f"same_{c}", apart(c)).alias(c) for c in LABELS],
        *[F.coalesce(alike(c), F.lit(0.0)).alias(f"{c}_alike") for c in SPELLED])


def reviewed(pairs: DataFrame) -> DataFrame:
    """Judged pairs with the smaller number first, each once; where reviewers
    disagree, the pair is taken not to be one person."""
    return pairs.where("phonenum_a <> phonenum_b and same_person is not null").groupBy(
        F.least("phonenum_a", "phonenum_b").alias("phonenum_a"), F.greatest("phonenum_a", "phonenum_b").alias("phonenum_b")
    ).agg(F.min("same_person").alias("same_person"))


def score_pairs(records: DataFrame, judged: DataFrame, held_out_percent: int = 30) -> DataFrame:
    """Every candidate pair and every judged one with its features, the model's
    `score` (0 to 1), the judgement `same_person` (null if there is none) and
    `held_out`: judged pairs the model did not learn from, to measure it by.

    With no judgements of both kinds to learn from, `score` is null."""
    work = Workspace(records.sparkSession, "pairs")
    held, judged = work.save(value_holders(records)), reviewed(judged)
    keys = ["phonenum_a", "phonenum_b"]
    pairs = candidate_pairs(held).unionByName(judged.select(*keys)).distinct()
    rows = work.save(pair_features(pairs, held).join(judged, keys, "left").withColumn(
        "held_out", F.col("same_person").isNotNull() & (F.pmod(F.xxhash64(*keys), F.lit(100)) < held_out_percent)))
    learned = rows.where("same_person is not null and not held_out").withColumn("label", F.col("same_person").cast("double"))
    inputs = [c for c in rows.columns if c not in (*keys, "same_person", "held_out")]
    if learned.select("label").distinct().count() < 2:
        return rows.select(*keys, *inputs, F.lit(None).cast("double").alias("score"), "same_person", "held_out")
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                             GBTClassifier(maxDepth=3, maxIter=20, seed=7)]).fit(learned)
    return model.transform(rows).select(
        *keys, *inputs, vector_to_array("probability")[1].alias("score"), "same_person", "held_out")


def linked_entity_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of numbers on record, scored for being one person; see
    `score_pairs`."""
    return score_pairs(scan_table(spark, root, "subscriber_records"), scan_table(spark, root, "reviewed_pairs"))


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out pairs."""
    test = scored.where("held_out").select(F.col("score").alias("rawPrediction"), F.col("same_person").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
