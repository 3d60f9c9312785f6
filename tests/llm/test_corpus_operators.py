"""Corpus operators on small built rows, odd ones included, against plain
statements of what they return.  All texts, secrets and personal data are made
up for the tests."""

import os
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revcell.llm import (
    fixity, language, near_copies, packing, phrase_index, secrets, surrogates, templates, token_files, vector_search,
)
from revcell.llm.token_ids import Encoder, load

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = [f"{a}{b}" for a in "ba ce di fo gu ha je ki lo mu".split() for b in "nar pel sit tor vun".split()]
ODD = [None, "", " \n ", "one two", "ONE two", "x" * 50_000, "é ß 日本 🙂", "same text here", "same text here"]
# Columns whose names an operator could use itself.
EXTRA = {"id": 1, "row": 2, "blob": 3, "dropped": 4, "score": 5, "group": 6}


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, texts):
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return frame.withColumns({name: F.lit(value) for name, value in EXTRA.items()})


def rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()))


@pytest.mark.parametrize("group_size", [1000, 5])
def test_near_copies_against_all_pairs(spark, group_size):
    base, texts = prose(1, 200).split(), [*ODD]
    for i in range(40):
        copy = list(base)
        for at in random.Random(i).sample(range(200), i % 8):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    texts += [prose(i, 60) for i in range(5, 15)]
    words = [re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    label = [*range(len(texts))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = near_copies.near_copy_groups(docs(spark, texts), group_size=group_size)
    assert rows(found, "doc_id", "n_shingles", "component_id", "kept") == [
        (i, len(sets[i]), label[i], label[i] == i) for i in range(len(texts))]


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    a, b, c = (prose(i, 40) for i in (700, 701, 702))
    given = [(1, a)] * 30 + [(None, a), (None, b), (None, b), (None, c), (2, c + " more"), (3, None), (3, prose(703, 9))]
    frame = spark.createDataFrame(given, "doc_id long, text string").withColumn("id", F.lit(7))
    kept = near_copies.drop_near_copies(frame)
    assert kept.columns == frame.columns
    assert {*map(tuple, kept.collect())} == {(1, a, 7), (None, b, 7), (2, c + " more", 7), (3, None, 7), (3, prose(703, 9), 7)}
    assert kept.count() == 5
    found = near_copies.near_copy_groups(frame)
    assert found.count() == 7 and found.where("kept").count() == 5


def test_ids_equal_those_of_whole_texts():
    parts = [" ", "  ", "\n", "\t", "a", "B", "é", "É", "×", "1", "!", "　", "'s", "'", "日本", "🙂", " the", "<|endoftext|>"]
    draw = random.Random(3)
    texts = [None, *ODD, *("".join(draw.choices(parts[:draw.choice([-1, 18])], k=draw.randint(0, 30))) for _ in range(2000))]
    found = [ids[a:b].tolist() for ids, bounds in Encoder(TOKENIZER).encode(pa.array(texts))
             for a, b in zip(bounds[:-1], bounds[1:])]
    assert found == [load(TOKENIZER).encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_packing_places_every_piece(spark):
    texts = [*ODD, *(prose(i, 20 + 37 * i % 900) for i in range(150))]
    ids = [np.array(load(TOKENIZER).encode(t or "", add_special_tokens=False).ids + [2], "<u4") for t in texts]
    found = packing.pack_documents(docs(spark, texts), TOKENIZER).toPandas().sort_values(["sequence_id", "offset"])
    ends = found.groupby("sequence_id")["length"].cumsum()
    assert (ends - found["length"] == found["offset"]).all() and ends.max() <= 1024
    assert len(set(found["sequence_id"])) <= 1.03 * sum(map(len, ids)) / 1024 + 1
    for doc_id, own in found.sort_values("piece").groupby("doc_id"):
        assert [zlib.crc32(ids[doc_id][s:s + n]) for s, n in zip(own["start"], own["length"])] == own["ids_crc32"].tolist()
        assert own["length"].sum() == len(ids[doc_id]) and (own["length"].iloc[1:] == 1024).all()


def test_plan_fills_gaps_exactly():
    assert sorted(packing.plan({600: 2, 424: 1, 300: 1, 124: 1, 1024: 3})) == [((600, 300, 124), 1), ((600, 424), 1), ((1024,), 3)]


def test_token_files_round_trip(spark):
    texts = [*ODD, *(prose(i, 30) for i in range(50))]
    path = f"{tempfile.mkdtemp()}/tokens"
    token_files.write_token_files(docs(spark, texts).orderBy(F.desc("doc_id")), path, TOKENIZER, shard_ids=500)
    at = 0
    for row in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = load(TOKENIZER).encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_elias_fano_selects_every_value():
    for n, top in ((1, 0), (3, 5), (700, 90), (700, 10**6)):
        values = np.sort(np.random.default_rng(n).integers(0, top + 1, n))
        form = token_files.EliasFano.encode(values)
        assert form.decode().tolist() == [form.select(i) for i in range(n)] == values.tolist()


def test_passages_against_a_plain_search(spark):
    items = [prose(i, n) for i, n in ((90, 25), (91, 10), (92, 4), (93, 0))] + [None]
    words = [(t or "").split() for t in items]
    texts = [*ODD, prose(1, 30) + " " + " ".join(words[0][3:15]).upper() + ". " + prose(2, 5),
             " ".join(words[1]) + "!" + " ".join(words[1][:9]), " ".join(words[0][:9]), " ".join(words[2] * 2)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    for row in phrase_index.contamination(docs(spark, texts), benchmark).collect():
        own = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (texts[row.doc_id] or "").lower())
        hit, found = set(), set()
        for item, w in enumerate(words):
            size = min(10, len(w))
            windows = {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else ()
            for i in range(len(own)):
                if tuple(own[i:i + size]) in windows:
                    hit |= {*range(i, i + size)}
                    found.add(str(item))
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(own), len(hit), sorted(found), bool(hit))


def test_words_near_each_other(spark):
    path = f"{tempfile.mkdtemp()}/index"
    phrase_index.write_phrase_index(docs(spark, ["x gamma y alpha beta", "alpha x x x x x beta gamma"]), path)
    item = spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string")
    assert rows(phrase_index.find_passages(spark, path, item, within=3), "id", "item", "first", "end") == [(0, 7, 1, 5)]


def test_languages_of_held_out_texts(spark):
    own = {"aa": "the and that with this from they have".split(), "bb": "der und nicht mit auch sich eine wird".split()}
    texts = [(i, " ".join(random.Random(i).choices(own[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    learned = spark.createDataFrame([*texts, (900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    model = language.learn(learned.where("doc_id % 4 != 2"))
    found = language.identify(learned.where("doc_id % 4 = 2"), model)
    assert found.where("lang_pred != lang").count() == 0
    odd = {r.doc_id: r for r in language.identify(docs(spark, [*ODD, "12 ?!"]), model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 9)] == ["und"] * 4
    assert all(0 <= r.score <= 1 and r.id == 1 for r in odd.values())
    assert language.identify(docs(spark, ["text"]), language.learn(learned.limit(0))).first().lang_pred == "und"


def test_documents_pass_without_labels_and_foreign_ones_do_not(spark):
    texts = [(i, prose(i, 20), None) for i in range(5)] + [(5, "12 ?!", None), (6, None, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert rows(corpus_pipeline.known_language(spark, frame, ""), "doc_id") == [(i,) for i in range(5)]
    labelled = frame.withColumn("lang", F.when(F.col("doc_id") < 3, "aa")).union(
        spark.createDataFrame([(7, "日本語の文章です", None)], frame.schema))
    assert rows(corpus_pipeline.known_language(spark, labelled, ""), "doc_id", "lang") == [(i, "aa") for i in range(5)]


def test_every_language_is_learned(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [(3 * i + k, " ".join(random.Random(i).choices(letters, k=8)) + " " + "".join(
        random.Random(i).choices(letters, k=30)), f"l{i}") for i in range(150) for k in range(3)]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    assert language.identify(frame, language.learn(frame)).where("lang_pred != lang").isEmpty()


def test_nearest_vectors_against_brute_force(spark):
    random_ = np.random.default_rng(5)
    vectors = (random_.normal(size=(900, 12)) * random_.uniform(0.5, 2, (900, 1))).round(3).tolist()
    vectors += [vectors[0]] * 60 + [None, [], [0.0] * 12, [float("nan")] * 12, [1.0, None] * 6, [1.0, 2.0]]
    frame = spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(frame, frame.where("vec_id % 20 = 0"), k=10, shard=300, block=20)
    matrix, hits, total = np.array(vectors[:960], np.float32).astype(float), 0, 0
    got = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")).collect()
    assert {r.query_id for r in got} == {*range(0, 960, 20)}
    for row in got:
        scores = matrix @ matrix[row.query_id]
        order = [i for i in np.lexsort((np.arange(960), -scores.round(9))) if i != row.query_id][:10]
        hits, total = hits + len({n.vec_id for n in row.near} & {*order}), total + 10
        assert [n.score for n in row.near] == pytest.approx([scores[n.vec_id] for n in row.near])
    assert hits >= 0.95 * total


def test_secrets_and_what_a_second_run_scans(spark):
    texts = [*ODD, "🙂 password = 'abcdefghijkl12' x", "Token:short token:short", "AKIA" + "B7" * 8, "f" * 16 + " " + "0" * 15,
             "PASSWD=secret: " + "9a" * 10]
    ledger = f"{tempfile.mkdtemp()}/ledger"
    found = secrets.scan(docs(spark, texts), ledger).collect()
    spans = {r.doc_id: [(f.rule, f.start, f.end) for f in r.findings] for r in found if r.findings}
    assert spans == {9: [("assign", 2, 28)], 11: [("access", 0, 20)], 12: [("hex", 0, 16)], 13: [("hex", 15, 35)]}
    scanned = spark.read.parquet(ledger).where("start is null")
    assert scanned.count() == 3 * len({t or "" for t in texts})
    again = secrets.scan(docs(spark, [*texts, "AKIA" + "C8" * 8]), ledger)
    assert again.where("size(findings) > 0").count() == 5
    assert spark.read.parquet(ledger).where("start is null").count() == 3 * len({t or "" for t in texts}) + 3


def test_recurring_lines_go_and_copies_stay(spark):
    texts = [f"{prose(i, 40)}\nShared by user{i} on the great example site\n{prose(i + 99, 9)} {i}" for i in range(12)]
    texts += [prose(500, 30)] * 12 + ODD
    found = {r.doc_id: r for r in templates.drop_templates(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        assert found[i].text == ("\n".join([lines[0], lines[2]]) if i < 12 else text)
        assert (found[i].lines_dropped, found[i].dropped) == (int(i < 12), 4)


def test_pages_of_boilerplate_lose_it_and_near_copies_stay(spark):
    line, base = "Read more on the great example site", prose(600, 60).split()
    texts = [f"{line}\nnew {i}" for i in range(12)] + [f"{line}\n{prose(i, 30)}" for i in range(620, 632)]
    near = [" ".join([*base[:50 + i % 10], f"changed{i}"]) + "\n" + " ".join(base) for i in range(12)]
    frame = spark.createDataFrame([*enumerate(texts + near), (None, texts[0])], "doc_id long, text string")
    found = {r.doc_id: r.text for r in templates.drop_templates(frame).collect()}
    assert [found[i] for i in range(36)] == [t.split("\n")[1] for t in texts] + near
    assert found[None] == "new 0"


def test_long_lines_stay_in_their_first_document(spark):
    passage = prose(640, 60) + " 2024"
    texts = [f"{prose(i, 30)}\n{passage}" for i in (641, 642, 643)] + [f"{prose(644, 30)}\n{passage[:-1]}5"]
    texts.append(texts[0])
    found = {r.doc_id: r.text for r in templates.drop_templates(docs(spark, texts)).collect()}
    assert [found[i] for i in range(5)] == [texts[0], prose(642, 30), prose(643, 30), texts[3], texts[0]]


def test_audit_finds_each_damaged_record(spark):
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", prose(i, 400)) for i in range(300)] + [(300, None, None)],
                                  "page_id long, url string, html string")
    archive = fixity.warc_records(pages, file_pages=150).cache()
    assert fixity.audit(archive, archive).isEmpty() and fixity.audit(archive.limit(0), archive.limit(0)).isEmpty()
    places = [(r.file, r.offset) for r in archive.orderBy("file", "offset").collect()]
    at = lambda i: (F.col("file") == places[i][0]) & (F.col("offset") == places[i][1])
    replica = archive.where(~at(250)).withColumn("record", F.when(at(3), F.lit(b"?")).otherwise(F.col("record")))
    replica = replica.union(spark.createDataFrame([(0, 10**9, bytearray(b"new"))], archive.schema))
    assert rows(fixity.audit(archive, replica), "file", "offset", "state") == sorted(
        [(*places[3], "altered"), (*places[250], "missing"), (0, 10**9, "extra")])


def test_warc_files_are_read_by_their_lengths(spark):
    pages = spark.createDataFrame([(1, "a", "x\r\n\r\nWARC/1.1\r\n"), (2, "b", "é")], "page_id long, url string, html string")
    records = fixity.warc_records(pages).orderBy("offset").collect()
    folder = tempfile.mkdtemp()
    with open(f"{folder}/one.warc", "wb") as file:
        file.write(b"".join(r.record for r in records))
    found = fixity.read_warc(spark, folder).orderBy("offset").collect()
    assert [(r.offset, r.record) for r in found] == [(r.offset, r.record) for r in records]


def test_surrogates_hide_data_and_keep_entities_apart(spark):
    data = ["ann.lee@mail.example.com", "+1 (202) 555-0143", "10.20.30.40", "4111111111111111", "123-45-6789"]
    texts = [*ODD, *(f"{prose(i, 5)} {d}, {prose(i, 5)}" for i, d in enumerate(data * 2)),
             "Mrs Anna Schmidt met Herr Bodo Klein. Schmidt left.", "Order 4111111111111112 is no card"]
    found = {r.doc_id: r for r in surrogates.replace_personal_data(docs(spark, texts), "key").collect()}
    assert [found[i].text for i in range(9)] == ODD and found[20].text == texts[20]
    for i, value in enumerate(data):
        first, second = (found[9 + k + i].text.split(" ", 5)[5].split(",")[0] for k in (0, 5))
        assert first == second != value and value not in first
        assert re.sub(r"\w", "x", value) in re.sub(r"\w", "x", first) or "." in value
    new = found[19].text
    assert not re.search("Anna|Schmidt|Bodo|Klein", new) and found[19].replaced == 5
    assert re.fullmatch(r"Mrs \w+ (\w+) met Herr \w+ \w+\. \1 left\.", new)


def test_addresses_in_other_letters_and_cards_in_other_groups():
    # Made-up address and card numbers.
    for value in ("иван.петров@почта.рф", "3782 822463 10005", "3782-822463-10005", "3056 930902 5904"):
        new, count = surrogates.rewrite(f"Write {value} down", b"key", {})
        assert count == 1 and value not in new
        assert not {*re.findall(r"\w{5,}", value)} & {*re.findall(r"\w+", new)}
    first, second = (surrogates.same_form(t, b"key", "") for t in ("Жук", "Жуки"))
    assert first[0].isupper() and first[1:].islower() and len(second) == 4


def test_one_person_has_one_surrogate_everywhere(spark):
    # Made-up people.
    texts = ["Mrs Anna Schmidt called.", "Mrs Anna left.", "Dr Anna Schmidt wrote.", "Then Anna Schmidt's dog ran.", "No annals."]
    rows = [(None, text) for text in texts]
    new = {r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    given, family = next(re.match(r"Mrs (\w+) (\w+) called", t) for t in new if "called" in t).groups()
    assert {given, family}.isdisjoint({"Anna", "Schmidt"})
    assert new == {f"Mrs {given} {family} called.", f"Mrs {given} left.", f"Dr {given} {family} wrote.",
                   f"Then {given} {family}'s dog ran.", "No annals."}


def test_accounts_and_long_addresses_are_replaced():
    # Made-up account numbers with right check digits, and documentation addresses.
    for value, kind in {"DE89 3704 0044 0532 0130 00": "iban", "GB82WEST12345698765432": "iban",
                        "2001:db8::8a2e:370:7334": "ipv6", "2001:0db8:85a3:0000:0000:8a2e:0370:7334": "ipv6"}.items():
        assert (2, 2 + len(value), kind) in [*surrogates.entities(f"a {value}.")]
        new = surrogates.surrogate(value, kind, b"key")
        assert new != value and [*surrogates.entities(new)][0] == (0, len(new), kind)
    for plain in ("at 12:30:45", "+5 10 20", "DE88 3704 0044 0532 0130 00", "std::vector::size", "fe80::1", ""):
        assert not [e for e in surrogates.entities(plain) if e[2] != "card"]


def test_numbers_of_a_form_that_is_used_up_get_longer(spark):
    from revcell.sources.storage import Workspace

    found = spark.createDataFrame([("phone", f"+1 {i:02}") for i in range(100)], "kind string, value string")
    drawn = surrogates.checked(found, b"key", Workspace(spark, "test")).collect()
    assert len({r.surrogate for r in drawn} | {r.value for r in drawn}) == 200


def test_permutation_keeps_all_numbers_apart():
    assert sorted(surrogates.permute(i, 1000, b"k", "t") for i in range(1000)) == [*range(1000)]


def test_refused_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "_draw", lambda key: F.concat(
        F.when(F.col("again") == 0, F.lit("b")).otherwise(F.concat("value", F.col("again").cast("string")))))
    from revcell.sources.storage import Workspace

    found = spark.createDataFrame([("family", v) for v in "abc"], "kind string, value string")
    drawn = surrogates.checked(found, b"", Workspace(spark, "test")).collect()
    assert len({r.surrogate for r in drawn}) == 3 and not {r.surrogate for r in drawn} & {*"abc"}


def test_empty_tables(spark):
    none = docs(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    path = f"{tempfile.mkdtemp()}/tokens"
    token_files.write_token_files(none, path, TOKENIZER)
    for result in (
        near_copies.near_copy_groups(none), packing.pack_documents(none, TOKENIZER), token_files.read_token_files(spark, path),
        phrase_index.contamination(none, benchmark), vector_search.nearest(vectors, vectors),
        secrets.scan(none, f"{tempfile.mkdtemp()}/ledger"), templates.drop_templates(none),
        surrogates.replace_personal_data(none, "key"),
    ):
        assert result.isEmpty()
