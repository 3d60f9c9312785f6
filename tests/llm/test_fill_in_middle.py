"""Rearranged texts against a plain statement of the rule, and restored.  All
texts are made up."""

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from revcell.llm import fill_in_middle as fim


def expected(id_, text):
    text = text or ""
    digest = sha256(f"1:{'' if id_ is None else id_}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return id_, n, "plain", None, None, text
    one, two = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if draws[3] % 100 < 20:
        return id_, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return id_, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    draw = random.Random(8)
    parts = ["a", "Bc", " ", "\n", "é", "日本", "🙂", "<", "P>", "<S", ">", "1"]
    return [None, "", "a", "<M>", "x<P>y", "x" * 5000, *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(600))]


def check(spark):
    docs = [*enumerate(texts()), (None, "no id"), (None, "no id"), (3, "again")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"n": F.lit(1), "OUTPUT": F.lit(2), "row": F.lit(3)})
    found = fim.fill_in_middle(frame)
    assert found.columns == ["doc_id", "text", "row", "n", "form", "prefix_chars", "middle_chars", "output"]
    rows = found.withColumn("back", fim.restored("output", "form")).collect()
    key = lambda row: repr(row)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in rows), key=key) == sorted(
        (expected(*doc) for doc in docs), key=key)
    assert all(r.back == (r.text or "") for r in rows)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_every_form_is_right_and_restored(spark):
    check(spark)


def test_texts_longer_than_a_block(monkeypatch):
    monkeypatch.setattr(fim, "_BLOCK", 7)
    for i, text in enumerate(texts()):
        digest = sha256(f"1:{i}".encode()).digest()
        n, form, prefix, middle, output = fim.rearrange(
            (text or "").encode(), tuple(int.from_bytes(digest[k:k + 4]) for k in range(0, 16, 4)))
        assert (i, n, form, prefix, middle, output.decode()) == expected(i, text)
        assert fim.restore(output, form) == (text or "").encode()


def test_rotation_exchanges_blocks():
    for n in range(9):
        for first in range(n + 1):
            row = np.arange(n)
            fim.rotate(row, first)
            assert row.tolist() == [*range(first, n), *range(first)]
