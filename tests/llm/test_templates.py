"""Recurring lines against a plain statement of the rule.  All texts are made up."""

import random

import pytest

from revcell.llm import templates
from tests.llm.test_corpus_operators import docs, prose


@pytest.mark.parametrize("words, documents", [(1, 80), (1, 79), (3, 27), (3, 26), (7, 12), (7, 11), (20, 4), (20, 3), (40, 2), (39, 2), (45, 9)])
def test_words_times_documents_decide(spark, words, documents):
    line = prose(700 + words, words)
    texts = [f"{prose(i, 12)}\n{line}\n{prose(i + 1000, 12)}" for i in range(documents)]
    found = {r.doc_id: r.text for r in templates.drop_templates(docs(spark, texts)).collect()}
    recurs = words * documents >= 80
    kept = [text if not recurs or i == 0 and documents < 10 else text.replace(f"{line}\n", "") for i, text in enumerate(texts)]
    assert [found[i] for i in range(documents)] == kept


def test_many_near_copies_keep_their_lines(spark):
    draw, base = random.Random(4), [prose(i, 12) for i in range(30)]
    texts = []
    for i in range(60):
        lines = [*base]
        lines[draw.randrange(30)] = prose(2000 + i, 12)
        texts.append("\n".join(lines))
    found = {r.doc_id: r.text for r in templates.drop_templates(docs(spark, texts)).collect()}
    assert [found[i] for i in range(60)] == texts
