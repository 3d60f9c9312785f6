"""Pair scoring: which pairs are candidates, what is compared, and how well the
model does on judgements it never saw."""

from itertools import combinations

from pyspark.sql import functions as F

from revcell.plans import scoring

RECORD = "phonenum string, " + ", ".join(f"{c} string" for c in scoring.LABELS)


def _records(spark, rows):
    return spark.createDataFrame([(n, *[values.get(c) for c in scoring.LABELS]) for n, values in rows], RECORD)


def test_candidates_and_holders(spark):
    # Made-up records: a household of three shares a device, forty numbers a mailbox.
    rows = [(f"a{i}", {"imei": " 35A " if i else "35a"}) for i in range(3)]
    rows += [(f"b{i:02}", {"email": "shop@x.test", "name": "null", "wx": ""}) for i in range(40)]
    rows += [("b00", {"email": "shop@x.test"}), (None, {"imei": "35a"}), ("c", {})]
    held = scoring.value_holders(_records(spark, rows)).cache()
    assert {(r.label, r.value, r.holders, r.hub) for r in held.collect()} == {
        ("imei", "35a", 3, "a0"), ("email", "shop@x.test", 40, "b00")}
    pairs = {tuple(r) for r in scoring.candidate_pairs(held).collect()}
    assert pairs == {*combinations(["a0", "a1", "a2"], 2), *[("b00", f"b{i:02}") for i in range(1, 40)]}


def test_features(spark):
    rows = [("a", {"imei": "1", "name": "anna", "imsi": "7"}), ("b", {"imei": "1", "name": "anne", "imsi": "8"}),
            ("b", {"imei": "2"}), ("c", {"imei": "2"})]
    held = scoring.value_holders(_records(spark, rows))
    pairs = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "unknown")], "phonenum_a string, phonenum_b string")
    found = {(r.phonenum_a, r.phonenum_b): r for r in scoring.pair_features(pairs, held).collect()}
    ab, bc, unknown = found["a", "b"], found["b", "c"], found["c", "unknown"]
    assert (ab.shared, ab.imei, ab.imsi, ab["name"], ab.name_alike) == (1, 1.0, -1.0, -1.0, 0.75)
    assert (bc.shared, bc.imei, bc.imsi) == (1, 1.0, 0.0)
    assert (unknown.shared, unknown.imei) == (0, 0.0)


def test_nothing_to_learn_from(spark):
    judged = spark.createDataFrame([("b", "a", True), ("a", "b", False), ("a", "a", True), ("a", None, True)],
                                   "phonenum_a string, phonenum_b string, same_person boolean")
    assert [tuple(r) for r in scoring.reviewed(judged).collect()] == [("a", "b", False)]
    (row,) = scoring.score_pairs(_records(spark, []), judged).collect()
    assert (row.phonenum_a, row.phonenum_b, row.score) == ("a", "b", None)


def test_held_out_accuracy(spark, sf001):
    scored = scoring.linked_entity_scoring(spark, sf001).cache()
    assert scored.where("held_out").count() > 100
    assert scored.where(F.col("phonenum_a") >= F.col("phonenum_b")).count() == 0
    assert scored.count() == scored.select("phonenum_a", "phonenum_b").distinct().count()
    assert scoring.held_out_auc(scored) > 0.85
