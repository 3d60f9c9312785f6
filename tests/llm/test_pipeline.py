"""All stages of the corpus pipeline on built rows.  All texts are made up."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_corpus_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_every_stage_takes_effect(spark):
    footer, item = "All rights reserved by the great example site 2024", prose(900, 15)
    clean = {i: prose(i, 60) for i in range(40)}
    given = [(i, f"{text}\n{footer}", "aa" if i % 2 else None) for i, text in clean.items()]
    given += [
        (100, clean[3] + " changed", None),  # a near-copy of document 3
        (101, f"{prose(901, 30)} {item} {prose(902, 30)}", None),  # a benchmark passage
        (102, footer, "aa"),  # nothing is left of it
        (103, "1 2 3", None), (104, None, "aa"), (105, "", None),  # no text in a language
        (106, "zq", "bb"),  # labelled, though no model knows its text
        (None, prose(903, 60), None), (107, prose(904, 60), None), (107, prose(904, 60), None),
    ]
    docs = spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in given], COLUMNS)
    docs = docs.withColumns({name: F.lit(name) for name in ("score", "lang_pred", "lines_dropped", "row", "id")})
    root = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + "/pipeline-test"
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")

    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, root)
        kept = spark.createDataFrame(kept.collect(), docs.schema)
        after[name] = sorted((r.doc_id for r in kept.collect()), key=str)
        assert all(r[name] == name for r in kept.collect() for name in ("score", "lang_pred", "lines_dropped", "row", "id"))
    ids = sorted([*clean, 100, 101, 102, 106, 107, 107, None], key=str)
    assert after["language"] == ids
    ids.remove(102)
    assert after["line dedup"] == ids
    ids.remove(100), ids.remove(107)
    assert after["near-copies"] == ids
    ids.remove(101)
    assert after["decontamination"] == ids
    texts = {r.doc_id: (r.text, r.lang, r.n_chars) for r in kept.collect()}
    assert texts[106] == ("zq", "bb", 2)
    assert all(texts[i] == (text, "aa", len(text)) for i, text in clean.items())

    packed = corpus_pipeline.run(spark, root)
    assert sorted({r.doc_id for r in packed.collect()}, key=str) == sorted(set(ids), key=str)
