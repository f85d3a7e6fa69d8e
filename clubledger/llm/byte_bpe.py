"""Byte-level BPE encoding and decoding through a sentencepiece model built from the vocabulary."""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and the word after it, as the split pattern sees white space: no match crosses the end of a word.
STRETCH = re.compile(r"[{0}]*[^{0}]+|[{0}]+".format(r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"))
RESULT = "struct<ids:binary,decoded:binary>"


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (base64 token, rank), placed by rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


def _byte_letters() -> list[str]:
    """A printable letter for each byte, so that no piece holds a space or a control character."""
    return [chr(0x100 + b) for b in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a length-delimited, float or varint value."""
    def varint(n: int) -> bytes:
        n &= (1 << 64) - 1
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the token ranks.

    Pieces are the tokens with each byte mapped to a letter, scored by negative
    rank, so the merge of lowest rank comes first. Texts are not normalised. One
    unknown piece, which no text reaches, follows the vocabulary.
    """
    letters = _byte_letters()
    pieces = [_field(1, "".join(letters[b] for b in t).encode()) + _field(2, -float(i)) for i, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = (_field(3, 2) + _field(4, len(pieces))  # model type BPE, vocabulary size
               + _field(40, len(tokens)) + _field(41, -1) + _field(42, -1) + _field(43, -1))  # unk, bos, eos, pad
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class StretchEncoder(dict):
    """A stretch of text -> its ids as little-endian unsigned 32-bit integers.

    Each match of the split pattern is encoded alone. Short stretches, which
    repeat, are remembered up to a fixed number; frequent ones come early.
    """

    def __init__(self, model: bytes, split: str = SPLIT, remember: int = 500_000):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(split)
        self.letters = dict(enumerate(_byte_letters()))
        self.remember = remember

    def __missing__(self, stretch: str) -> bytes:
        words = self.split.findall(stretch)
        if len(words) > 1:
            packed = b"".join([self[word] for word in words])
        else:
            mapped = stretch.encode().decode("latin-1").translate(self.letters)
            packed = np.array(self.pieces.encode(mapped), "<u4").tobytes()
        if len(stretch) <= 32 and len(self) < self.remember:
            self[stretch] = packed
        return packed


def codec(tokens: list[bytes], model: bytes, split: str = SPLIT) -> tuple[Callable, Callable]:
    """encode(text) -> packed ids, and decode(packed ids) -> bytes."""
    encoder = StretchEncoder(model, split)

    def encode(text: str | None) -> bytes:
        return b"".join(map(encoder.__getitem__, STRETCH.findall(text or "")))

    def decode(ids: bytes) -> bytes:
        return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    return encode, decode


def encode_and_decode(docs: DataFrame, rank_file: str, split: str = SPLIT) -> DataFrame:
    """``docs`` plus ``ids`` (packed little-endian unsigned 32-bit token ids) and ``decoded`` bytes.

    Each match of ``split`` (which must not cross from a word into white space) is encoded alone, by the merges of the rank file,
    without special tokens; ``decoded`` is the inverse mapping of the ids. A NULL
    text counts as empty and has no ids. Rows are independent: repeated rows give
    repeated results. Columns already named ``ids`` or ``decoded`` are replaced.

    The vocabulary is read once, where the job starts, and broadcast; its size
    does not depend on the data.
    """
    tokens = read_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((tokens, piece_model(tokens)))
    made: list = []

    def run(texts: pa.Array) -> pa.Array:
        if not made:
            made.extend(codec(*shared.value, split))
        encode, decode = made
        ids = [encode(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array([decode(i) for i in ids], pa.binary())], ["ids", "decoded"])

    names = [c for c in docs.columns if c not in ("ids", "decoded")]
    coded = docs.select(*names, F.arrow_udf(run, RESULT)("text").alias("_coded"))
    return coded.select(*names, "_coded.ids", "_coded.decoded")
