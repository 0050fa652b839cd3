"""Token counts under a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton enumerates all vocabulary entries that occur in a text in one pass, and a
Viterbi recursion over their end positions carries only the best score and the number of pieces on the best path.
Ties are broken as the tokenizer does: of equal scores the one whose last piece is longest stays.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0

#: Distinct words whose counts a worker remembers, and the longest of them; beyond that many, it starts afresh.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 40

#: Scores made from ranks are multiples of this, so that the tokenizer's 32-bit sums of them are exact.
GRID = 1 / 32


class Vocabulary(NamedTuple):
    """Pieces and scores of a unigram tokenizer; with ``byte_fallback`` unknown characters become bytes."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_fallback: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a sentencepiece model file with their stored scores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary(
        tuple(map(model.id_to_piece, plain)), tuple(map(model.get_score, plain)), any(map(model.is_byte, ids))
    )


def ranked(vocabulary: Vocabulary) -> Vocabulary:
    """The same pieces with log probabilities in place of merge ranks, for files that store only an order.

    Word frequencies fall with their rank (Zipf's law): the n-th piece has a share of 1 / n, divided by the sum of all shares.
    """
    order = sorted(range(len(vocabulary.pieces)), key=lambda i: -vocabulary.scores[i])
    total = math.log(sum(1 / n for n in range(1, len(order) + 1)))
    scores = [0.0] * len(order)
    for n, i in enumerate(order, 1):
        scores[i] = -round((math.log(n) + total) / GRID) * GRID
    return vocabulary._replace(scores=tuple(scores))


class Counter:
    """Counts the tokens of texts; one per worker process."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.matches = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores, strict=True):
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.longest = max(map(len, vocabulary.pieces))
        self.single = {piece for piece in vocabulary.pieces if len(piece) == 1}
        self.unknown = min(vocabulary.scores) - UNKNOWN_PENALTY
        self.byte_fallback = vocabulary.byte_fallback
        # No piece reaches over the start of a run of spaces, unless the vocabulary has one that does.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in vocabulary.pieces)
        self.split = re.compile(f"{SPACE}+[^{SPACE}]*" if apart else "(?s:.+)").findall
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces on the best path through ``word``, which may be of any length: only the last few positions are kept."""
        size = self.longest + 1
        best, count, unknown = [0.0] * size, [0] * size, [False] * size
        matches = self.matches.iter(word)
        end, match = next(matches, (-1, (0, 0.0)))
        for at, char in enumerate(word):
            top, pieces, is_unknown = -math.inf, 0, False
            while end == at:  # the longest piece comes first: it wins a tie
                length, score = match
                start = (at + 1 - length) % size
                if best[start] + score > top:
                    top, pieces = best[start] + score, count[start] + 1
                end, match = next(matches, (-1, (0, 0.0)))
            here = at % size
            if char not in self.single and best[here] + self.unknown > top:
                top, is_unknown = best[here] + self.unknown, True
                if self.byte_fallback:
                    pieces = count[here] + len(char.encode("utf-8", "replace"))
                else:  # neighbouring unknown characters form one piece
                    pieces = count[here] + (not unknown[here])
            after = (at + 1) % size
            best[after], count[after], unknown[after] = top, pieces, is_unknown
        return count[len(word) % size]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, which gets a space in front as every word has one."""
        if not text:
            return 0
        total, known = 0, self.known
        if len(known) > REMEMBERED:
            known.clear()
        for word in self.split(SPACE + text.replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                found = self.count_word(word)
                if len(word) <= LONGEST_REMEMBERED:
                    known[word] = found
            total += found
        return total


@lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> Counter:
    return Counter(vocabulary)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Number of tokens of each whole text as ``bigint``; 0 for null and empty texts.

    Rows are counted one by one: repeated rows get equal counts, and an empty table gives an empty result.
    """

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.count(text) for text in texts], dtype="int64")

    return counts(text)
