"""Token counts against the tokenizer library itself, given the same unigram vocabulary."""

import os
import struct

import pytest

from marketlake.llm import token_counts

ODD_TEXTS = ["", " ", "ab aba  abba", "  baab", "xyab éab☃☃", "a▁b", "ab" * 500, "abababa ba ", "\t\n  a", "🎉 🎉🎉", "x" * 3000, " " * 70]


def varint(value: int) -> bytes:
    return bytes([value]) if value < 128 else bytes([value & 127 | 128]) + varint(value >> 7)


def field(number: int, value: bytes | float | int) -> bytes:
    """A protocol-buffer field."""
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def tokenizer(vocabulary: token_counts.Vocabulary):
    """The library's unigram tokenizer over the vocabulary's pieces and scores; texts aren't normalised."""
    sentencepiece = pytest.importorskip("sentencepiece")
    normal, unknown, byte = 1, 2, 6
    rows = [("<unk>", 0.0, unknown)]
    rows += [(f"<0x{i:02X}>", 0.0, byte) for i in range(256)] * vocabulary.byte_fallback
    rows += [(piece, score, normal) for piece, score in zip(vocabulary.pieces, vocabulary.scores, strict=True)]
    pieces = b"".join(field(1, field(1, piece.encode()) + field(2, score) + field(3, kind)) for piece, score, kind in rows)
    missing = b"".join(varint(n << 3) + b"\xff" * 9 + b"\x01" for n in (41, 42, 43))  # no begin, end and padding pieces: -1
    trainer = field(3, 1) + field(4, len(rows)) + field(35, int(vocabulary.byte_fallback)) + missing
    normaliser = field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1)
    return sentencepiece.SentencePieceProcessor(model_proto=pieces + field(2, trainer) + field(3, normaliser))


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_ties_and_unknown_characters_count_as_in_the_tokenizer(byte_fallback):
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -5.0, "ba": -4.0, "aba": -6.0, "▁ab": -7.0, "▁▁": -6.0}
    # Many of these scores tie on purpose.
    for extra in ({}, {"a▁b": -6.0}):
        known = pieces | extra
        vocabulary = token_counts.Vocabulary(tuple(known), tuple(known.values()), byte_fallback)
        counter, library = token_counts.Counter(vocabulary), tokenizer(vocabulary)
        assert [counter.count(x) for x in ODD_TEXTS] == [len(library.encode(x)) for x in ODD_TEXTS]
        assert counter.count(None) == 0


def test_counts_of_documents_equal_the_tokenizer(spark, sf001):
    vocabulary = token_counts.ranked(token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", token_counts.token_count("text", vocabulary).alias("n"))
    rows, library = docs.collect(), tokenizer(vocabulary)
    assert library.encode("hello world", out_type=str)[-1] == "▁world"
    assert [row.n for row in rows] == [len(library.encode(row.text or "")) for row in rows]
