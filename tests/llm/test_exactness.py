"""Cases that coarse hashes get wrong.  All texts are made up."""

import random

from revcell.llm import near_copies, phrase_index


def test_all_links_of_short_texts_are_found(spark):
    pairs, draw = 20_000, random.Random(11)
    rows = []
    for i in range(pairs):  # three of four runs of five words in common
        words = [f"w{draw.randrange(10**9)}" for _ in range(8)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:7]))]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("component_id = doc_id - doc_id % 2").count() == 2 * pairs


def test_words_with_half_a_hash_in_common_differ(spark):
    docs = spark.createDataFrame([(1, "w243383"), (None, "x w259814"), (None, "y"), (2, "w259814"), (2, "w259814")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "w259814")], "item_id string, text string")
    found = phrase_index.contamination(docs, items)
    assert sorted(((r.doc_id, r.n_words, r.n_hit) for r in found.collect()), key=str) == sorted(
        [(1, 1, 0), (None, 2, 1), (None, 1, 0), (2, 1, 1), (2, 1, 1)], key=str)
