"""Byte-level BPE encoding and decoding with a sentencepiece model made from a rank file.

The vocabulary is serialised directly as a sentencepiece BPE model: every token's bytes are mapped to one
character each, its score is its negative rank, and normalisation is the identity. Merging the best score first is then the same as
merging the lowest rank first, so the ids are those of the rank file's own tokenizer. Nothing is trained.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.llm.batches import pieces

#: How the tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pre-tokens whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED = 300_000

#: Byte b is written as the character 256 + b: no white space, nothing that a normaliser would touch.
TO_CHARS = {byte: 256 + byte for byte in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _varint(value: int) -> bytes:
    value &= 2**64 - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: bytes | float | int) -> bytes:
    """One protocol-buffer field: bytes length-delimited, floats 32 bits, integers as varint."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def as_chars(data: bytes) -> str:
    return data.decode("latin-1").translate(TO_CHARS)


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ``i + 1`` is the ``i``-th token by rank."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)]
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        pieces.append(_field(1, as_chars(token).encode()) + _field(2, -float(rank)) + _field(3, normal))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + b"".join(_field(n, -1) for n in (41, 42, 43))
    normaliser = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(_field(1, piece) for piece in pieces) + _field(2, trainer) + _field(3, normaliser)


class Encoder:
    """Encodes texts with a rank file's vocabulary; one per worker process."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.rank_of_piece = np.array([-1, *sorted(ranks.values())], dtype="<i4")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.whole = {token: struct.pack("<i", rank) for token, rank in ranks.items()}
        self.known: dict[str, bytes] = {}

    def learn(self, tokens: list[str]) -> None:
        """Remember the ids of pre-tokens: a token of the vocabulary is itself, others are merged."""
        data = [token.encode("utf-8", "replace") for token in tokens]
        merge = []
        for token, own in zip(tokens, data, strict=True):
            if own in self.whole:
                self.known[token] = self.whole[own]
            else:
                merge.append((token, own))
        if merge:
            # 255 occurs in no UTF-8 text, so all pre-tokens can be mapped to characters in one go.
            chars = as_chars(b"\xff".join(own for _, own in merge)).split(as_chars(b"\xff"))
            merged = self.model.encode(chars, num_threads=1)
            ids = self.rank_of_piece[np.fromiter(chain.from_iterable(merged), np.int64)].tobytes()
            start = 0
            for (token, _), found in zip(merge, merged, strict=True):
                self.known[token] = ids[start : (start := start + 4 * len(found))]

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[np.ndarray]]:
        """Token ids of each text in order, in lists of bounded size."""
        for piece in pieces(texts):
            split = [self.split(text) for text in piece]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            if new := set(chain.from_iterable(split)).difference(self.known):
                self.learn(list(new))
            yield [np.frombuffer(b"".join(map(self.known.__getitem__, tokens)), dtype="<i4") for tokens in split]


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(_parsed(rank_file))


@lru_cache(maxsize=2)
def _parsed(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of each whole text as ``array<int>``; null and empty texts have no tokens.

    ``rank_file`` is the content of a ``.tiktoken`` file, which travels with the tasks (under 1 MB).
    Each match of the split pattern is encoded separately, without special tokens.
    """

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(rank_file)
        for texts in batches:
            for ids in encoder.encode(texts):
                yield pd.Series(ids, dtype=object)

    return token_ids(text)


class Decoder:
    """The bytes that token ids stand for, by the inverse of the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _decoder(rank_file: bytes) -> Decoder:
    return Decoder(_parsed(rank_file))


def decode(ids: Column, rank_file: bytes) -> Column:
    """The bytes that the token ids stand for; null for null, empty for no ids."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _decoder(rank_file)
        for rows in batches:
            yield pd.Series([None if ids is None else decoder.decode(ids) for ids in rows], dtype=object)

    return decoded(ids)


def round_trip(text: Column, rank_file: bytes) -> Column:
    """Struct of the token ``ids`` of each whole text and the bytes ``decoded`` from them.

    Both in one pass over the texts, where ``decode`` after ``encode`` would hold every batch in two workers.
    """

    @F.pandas_udf("ids array<int>, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _encoder(rank_file), _decoder(rank_file)
        for texts in batches:
            for ids in encoder.encode(texts):
                yield pd.DataFrame({"ids": ids, "decoded": list(map(decoder.decode, ids))}, dtype=object)

    return both(text)
