"""Spelling variants against a comparison of all pairs.  All words are made up."""

import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from revcell.llm import spelling

WORDS = ["colour", "color", "colours", "coloured", "favourite", "favorite", "xxxxxx", "xxxxxxx", "Élément", "élément",
         "aaaab", "baaaa", "aaaaa", "abababab", "babababa", "strasse", "straße"]


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def pairs(words):
    return {(a, b) for a in words for b in words if near(a, b)}


def test_search_finds_one_error_after_the_half():
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("ab", k=draw.randint(2, 9))) for _ in range(300)} | {"y" * 3000, "y" * 3001})
    halves = np.array([len(w) // 2 for w in words])
    queries, found = spelling.SuffixIndex(words).one_error(words, halves)
    got = [(words[q], words[w]) for q, w in zip(queries, found)]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a, b in pairs(words) if a[:len(a) // 2] == b[:len(a) // 2]}


@pytest.mark.parametrize("shard, same_half", [(1 << 20, 20_000), (300, 20_000), (300, 7)])
def test_near_words_against_all_pairs(spark, shard, same_half):
    draw = random.Random(6)
    words = {*WORDS, *("".join(draw.choices("abcé", k=draw.randint(5, 8))) for _ in range(400)),
             *("start" + "".join(draw.choices("abc", k=5)) for _ in range(60))}
    given = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n long")
    counts = {row.word: row.n for row in given.collect()}
    found = [tuple(row) for row in spelling.near_words(given, shard, same_half).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b, counts[b]) for a, b in pairs(words)}


def expected(docs):
    counts = Counter()
    for id_, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            hashed = crc32(f"{'' if id_ is None else id_}:{run}".encode())
            counts[run if hashed % 97 else run[:hashed % len(run)] + run[hashed % len(run) + 1:]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, rows = {}, []
    for word, n in counts.items():
        others = sorted((-counts[other], other) for other in counts if near(word, other))
        form = others[0][1] if others and -others[0][0] >= 2 * n else None
        forms[word] = form
        rows.append([word, form, word, n, len(others), -others[0][0] if form else None])
    for row in rows:
        while forms[row[2]]:
            row[2] = forms[row[2]]
    return {tuple(row) for row in rows}


def test_variants_of_a_corpus(spark):
    draw = random.Random(7)
    weights = [2 ** (i % 9) for i in range(len(WORDS))]
    docs = [(i, " ".join(draw.choices(WORDS, weights, k=200))) for i in range(60)]
    chain = " ".join(w for i, w in enumerate(("bcdefg", "bcdefh", "bcdeih", "bcdjih", "bckjih")) for _ in range(3 * 2 ** i))
    docs += [(None, "COLOUR Colour"), (None, None), (7, ""), (7, "1 2 ÷÷÷÷÷ ÷÷÷÷÷ ÷÷÷÷÷"), (8, chain), (9, "z" * 40_000), (9, "z" * 40_000),
             (10, "z" * 40_000 + " " + "z" * 40_001), (11, ("z" * 40_001 + " ") * 3)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as word", "3 as id")
    found = spelling.spelling_variants(frame)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected(docs)
    assert {"bckjih"} == {root for word, _, root, *_ in rows if word.startswith("bc")}


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
