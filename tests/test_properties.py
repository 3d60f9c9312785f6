"""Property tests: key rules against a plain statement of them, catalog
reads, and plans free of Python before the sinks."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revcell.functions.keys import backfill_key, daily_key_valid
from revcell.functions.text import trim_text
from revcell.plans import index, wide
from revcell.sources.tables import scan_table

CHARS = st.sampled_from(list("0123456789_- \t\n+x") + ["　", "１", "\u0000", " "])
KEYS = st.lists(st.text(CHARS, max_size=20), min_size=1, max_size=60)


def strip_controls(s: str) -> str:
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def daily_ok(s: str) -> bool:
    t = strip_controls(s).replace("_", "")
    return t != "" and all(c.isdecimal() for c in t)


def canonical(s: str):
    t = strip_controls(s)
    d = t.replace("-", "")
    if d == "" or not all(c.isdecimal() for c in d):
        return None
    if len(t) == 18:
        t = t.replace("-", "_")
    elif len(t) == 13 and t.startswith("861"):
        t = t[-4:] + "_" + t
    return t if len(t) == 18 else None


@settings(max_examples=8, deadline=None)
@given(KEYS)
def test_key_rules_match_their_statement(spark, keys):
    keys = keys + ["8610000000001", "0001-8610000000001", " 861000000000１ "]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(daily_key_valid(trim_text("k")).alias("d"), backfill_key("k").alias("b")).collect()
    for k, r in zip(keys, got):
        assert r.d == daily_ok(k), repr(k)
        assert r.b == canonical(k), repr(k)


def test_catalog_root(spark, sf0001):
    spark.sql("CREATE DATABASE IF NOT EXISTS revcell_test")
    spark.read.parquet(f"{sf0001}/s_vid.parquet").createOrReplaceTempView("s_vid_tmp")
    spark.sql("DROP TABLE IF EXISTS revcell_test.s_vid")
    spark.sql("CREATE TABLE revcell_test.s_vid USING parquet AS SELECT * FROM s_vid_tmp")
    assert scan_table(spark, "catalog:revcell_test", "s_vid").count() == spark.table("s_vid_tmp").count()


def test_core_plans_run_no_python(spark, sf001):
    for df in (index.daily_documents(spark, sf001, "20240310"), index.backfill_documents(spark, sf001),
               wide.daily_cell_set(spark, sf001, "20240310")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"EvalPython|MapInArrow|MapInPandas|PythonUDF", plan)
        assert plan.count("Exchange") == 1


def _varint(buf, i):
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (result >> 1) ^ -(result & 1), i


def _decode(payload, n):
    """Decoder written for the test from the Avro spec: string, union of
    null and string, long."""
    out, i = [], 0
    for _ in range(n):
        ln, i = _varint(payload, i)
        s = payload[i:i + ln].decode("utf-8")
        i += ln
        branch, i = _varint(payload, i)
        v = None
        if branch == 1:
            ln, i = _varint(payload, i)
            v = payload[i:i + ln].decode("utf-8")
            i += ln
        n_, i = _varint(payload, i)
        out.append((s, v, n_))
    assert i == len(payload)
    return out


RECORDS = st.lists(
    st.tuples(st.text(max_size=12), st.one_of(st.none(), st.text(max_size=12)),
              st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1)),
    min_size=0, max_size=40)


CELLS = st.lists(
    st.tuples(st.sampled_from(["r1", "r2", "0001_r"]), st.sampled_from(["f", "g"]), st.sampled_from(["q", "Q", "q "]),
              st.integers(min_value=0, max_value=5), st.text(alphabet="ab é", max_size=3)),
    min_size=1, max_size=50)


@settings(max_examples=6, deadline=None)
@given(CELLS)
def test_latest_view_matches_brute_force(spark, cells):
    from revcell.operators.cells import latest_cells

    best = {}
    for rk, fam, q, v, val in cells:
        key = (rk, fam, q)
        cand = (v, val.encode("utf-8"))
        if key not in best or cand > best[key]:
            best[key] = cand
    want = sorted((k[0], k[1], k[2], v, b.decode("utf-8")) for k, (v, b) in best.items())
    df = spark.createDataFrame(cells, "row_key string, family string, qualifier string, version bigint, value string")
    got = sorted(map(tuple, latest_cells(df.union(df).repartition(4)).collect()))
    assert got == want


INT_RANGE = {"int": 2 ** 31, "long": 2 ** 63}


def convert_ref(value, avro_type):
    """The conversion rules stated in Python: (failed, text or None)."""
    if value is None:
        return False, None
    s = strip_controls(value)
    blank = s in ("", "null")
    if isinstance(avro_type, list):
        for m in avro_type:
            if m == "null":
                continue
            failed, out = convert_ref(value, m)
            if failed:
                return True, None
            if out is not None:
                return False, out
        return False, None
    if avro_type in ("string", "bytes"):
        return False, s
    if avro_type == "boolean":
        return False, None if blank else ("true" if s.lower() == "true" else "false")
    if isinstance(avro_type, str) and avro_type in INT_RANGE:
        if blank:
            return False, None
        if not re.fullmatch(r"[+-]?[0-9]+", s):
            return True, None
        n = int(s)
        lim = INT_RANGE[avro_type]
        return (True, None) if not -lim <= n < lim else (False, str(n))
    return (False, None) if blank else (True, None)


TEXTS = st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789+- \tnulTRUEabc", max_size=12),
    st.integers(min_value=-(2 ** 64), max_value=2 ** 64).map(str),
    st.sampled_from(["", "null", " 007 ", "+128", "2147483648", "-2147483648", "true", "TRUE", "yes", "１"]),
), min_size=1, max_size=40)
TYPES = ["int", "long", ["null", "int"], ["int", "string"], ["string", "long"], "boolean", ["null", "boolean"],
         "string", {"type": "array", "items": "string"}]


@settings(max_examples=6, deadline=None)
@given(TEXTS)
def test_coercion_matches_its_statement(spark, values):
    from revcell.operators.coerce import coerce_column, conversion_fails

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    for t in TYPES:
        fails = {r.i: r.f for r in df.select("i", conversion_fails("v", t).alias("f")).collect()}
        ok_rows = df.where(~conversion_fails("v", t))
        got = {r.i: r.c for r in ok_rows.select("i", coerce_column("v", t, "v").alias("c")).collect()}
        for i, v in enumerate(values):
            failed, out = convert_ref(v, t)
            assert bool(fails[i]) == failed, (t, v)
            if not failed:
                assert got[i] == out, (t, v)


def key_class_ref(raw):
    if raw is None:
        return "null"
    t = strip_controls(raw)
    if re.fullmatch(r"861[0-9]{10}", t):
        return "clean13"
    if re.fullmatch(r"[0-9]{4}_861[0-9]{10}", t):
        return "salted_underscore"
    if re.fullmatch(r"[0-9]{4}-861[0-9]{10}", t):
        return "salted_dash"
    if re.fullmatch(r"[0-9]+", t):
        return "other_digits"
    return "other"


def outcome_ref(raw):
    t = strip_controls(raw)
    d = t.replace("-", "")
    if d == "" or not all(c.isdecimal() for c in d):
        return "not_numeric"
    return "ok" if canonical(raw) is not None else "bad_length"


FORMS = st.lists(st.one_of(
    st.none(),
    st.text(CHARS, max_size=20),
    st.from_regex(r"\A[ \t]?(861[0-9]{10}|[0-9]{4}[_-]861[0-9]{10}|[0-9]{1,15}|1[0-9]{10})[ \n]?\Z"),
), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(FORMS)
def test_key_classes_and_outcomes_match_their_statement(spark, keys):
    from revcell.functions.keys import backfill_key_outcome, key_class

    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select(key_class("k").alias("c"), backfill_key_outcome("k").alias("o")).collect()
    for k, r in zip(keys, got):
        assert r.c == key_class_ref(k), repr(k)
        if k is not None:
            assert r.o == outcome_ref(k), repr(k)
