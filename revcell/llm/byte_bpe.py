"""Byte-level BPE with sentencepiece.

A sentencepiece model is written straight from a vocabulary of byte strings
and their ranks.  Every byte becomes a printable letter, a piece's score is its
negative rank, and normalisation is off, so the best merge is always the one of
the lowest rank: the rule of byte-level BPE.  Texts are split by a pattern, and
each different part is encoded once.  Decoding maps the letters of the pieces
back to bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from revcell.llm.token_ids import BYTE_LETTERS
from revcell.llm.words import small_batches

#: The split pattern of the public byte-level vocabularies with 50,000 merges.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: No part reaches over such a place, so long texts can be cut there.
_CUT = regex.compile(r"(?<=\S) (?=\S)")
#: Characters or ids worked on at a time, and parts remembered.
_BLOCK, _KNOWN = 1 << 20, 1 << 20


def read_vocabulary(path: str) -> list[bytes]:
    """The byte strings of a rank file (base64 and rank on each line) by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def piece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the vocabulary's
    ranks.  The vocabulary must hold every single byte."""
    missing = {bytes([b]) for b in range(256)}.difference(vocabulary)
    if missing:
        raise ValueError(f"{len(missing)} single bytes are not in the vocabulary")
    model = sentencepiece_model_pb2.ModelProto()
    for rank, piece in enumerate(vocabulary):
        model.pieces.add(piece=piece.decode("latin-1").translate(BYTE_LETTERS), score=-rank)
    # The library asks for an unknown piece; no text can reach it.
    model.pieces.add(piece="<unk>", type=sentencepiece_model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.BPE
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class _Parts(dict):
    """The ids of parts seen before; a new one is encoded when asked for."""

    def __init__(self, known: dict[str, bytes], processor: SentencePieceProcessor):
        super().__init__(known)
        self.processor = processor

    def __missing__(self, part: str) -> bytes:
        letters = part.encode().decode("latin-1").translate(BYTE_LETTERS)
        self[part] = ids = np.array(self.processor.encode(letters), "<u4").tobytes()
        return ids


class ByteBpe:
    """Encodes and decodes with a model of ``piece_model``.  Only the model
    travels to the executors; they need no vocabulary file."""

    def __init__(self, model: bytes, pattern: str = PATTERN):
        self.model, self.pattern = model, pattern

    def __getstate__(self) -> dict:
        return {"model": self.model, "pattern": self.pattern}

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _pieces(self) -> list[bytes]:
        """Each id's bytes."""
        back = {ord(letter): byte for byte, letter in BYTE_LETTERS.items()}
        ids = range(self._processor.get_piece_size() - 1)
        return [piece.translate(back).encode("latin-1") for piece in self._processor.id_to_piece([*ids])]

    @cached_property
    def _parts(self) -> _Parts:
        # Parts that are pieces themselves keep their rank, whatever merges lead there.
        known = {}
        for i, piece in enumerate(self._pieces):
            try:
                known[piece.decode()] = i.to_bytes(4, "little")
            except UnicodeDecodeError:
                pass
        return _Parts(known, self._processor)

    def _blocks(self, text: str) -> Iterator[list[str]]:
        at = 0
        while at < len(text):
            cut = _CUT.search(text, at + _BLOCK) if at + _BLOCK < len(text) else None
            end = cut.start() if cut else len(text)
            yield self._split.findall(text, at, end)
            at = end

    def encode(self, text: str) -> bytes:
        """The text's ids, each as four bytes, the lowest first."""
        encoded = []
        for parts in self._blocks(text):
            if len(self._parts) > _KNOWN:
                del self._parts  # it starts again from the vocabulary
            encoded.append(b"".join(map(self._parts.__getitem__, parts)))
        return b"".join(encoded)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for.  An id beyond the vocabulary is an
        IndexError."""
        every = np.frombuffer(ids, "<u4")
        return b"".join(b"".join(map(self._pieces.__getitem__, every[at:at + _BLOCK].tolist()))
                        for at in range(0, len(every), _BLOCK))


def encode(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns n_tokens and ids (binary, four bytes an id,
    the lowest first); they replace columns of these names.  A null or empty
    text has no ids."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("struct<ids binary, n_tokens long>")
    def tokens(texts: pa.Array) -> pa.Array:
        ids = pa.array([bpe.encode(text.as_py() or "") for text in texts], pa.binary())
        return pa.StructArray.from_arrays([ids, pc.divide(pc.binary_length(ids), 4).cast(pa.int64())], ["ids", "n_tokens"])

    found = docs.withColumn("ids", tokens(text_col))
    return found.withColumns({"n_tokens": F.col("ids.n_tokens"), "ids": F.col("ids.ids")})


def decode(encoded: DataFrame, bpe: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the column decoded (binary: ids can end within a
    character), which replaces one of that name.  Null stays null."""
    small_batches(encoded.sparkSession)

    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        return pa.array([None if one is None else bpe.decode(one) for one in ids.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", text(ids_col))
