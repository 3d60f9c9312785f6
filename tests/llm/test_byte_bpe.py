"""Ids of the serialised model against the tiktoken library, and round trips.
All texts are made up."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from revcell.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(PATH)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, special_tokens={},
                             mergeable_ranks={piece: rank for rank, piece in enumerate(vocabulary)})


def texts():
    draw = random.Random(9)
    parts = [" ", "  ", "\n", "\t", "a", "The", " house", "é", "É", "1", "23", "!", "'s", "'LL", "日本語", "🙂", "\0", "　", "\x1c", "▁", "<|endoftext|>"]
    return [None, "", " ", "x" * 50_000, " \n " * 5000, *("".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(1500))]


def test_ids_equal_those_of_the_library(spark, vocabulary, library):
    bpe = byte_bpe.ByteBpe(byte_bpe.piece_model(vocabulary))
    given = [*enumerate(texts()), (None, "no id"), (3, "again"), (3, "again")]
    docs = spark.createDataFrame(given, "doc_id long, text string").withColumns({"IDS": F.lit(1), "decoded": F.lit(2)})
    rows = byte_bpe.decode(byte_bpe.encode(docs, bpe), bpe).collect()
    assert len(rows) == len(given)
    for row in rows:
        ids = library.encode_ordinary(row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert bytes(row.decoded).decode() == (row.text or "")


def test_blocks_and_forgetting_change_nothing(monkeypatch, vocabulary, library):
    monkeypatch.setattr(byte_bpe, "_BLOCK", 5)
    monkeypatch.setattr(byte_bpe, "_KNOWN", len(vocabulary))
    bpe = byte_bpe.ByteBpe(byte_bpe.piece_model(vocabulary))
    for text in texts()[5:300]:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_every_piece_is_its_own_id(vocabulary):
    bpe = byte_bpe.ByteBpe(byte_bpe.piece_model(vocabulary))
    assert bpe.decode(np.arange(len(vocabulary), dtype="<u4").tobytes()) == b"".join(vocabulary)


def test_a_vocabulary_needs_every_byte(vocabulary):
    with pytest.raises(ValueError):
        byte_bpe.piece_model(vocabulary[300:])
