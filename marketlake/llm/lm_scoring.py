"""Language-model scoring by cross-entropy difference.

Two bigram models share one vocabulary, every token of the corpus: one counts the texts one would like to have more of,
the other the whole corpus. They are matched: the corpus' counts are scaled to the amount of target text, so both are
smoothed alike, and a document's own tokens are taken out of both before it is scored. Its score is the difference of
their losses per token, so neither rarity nor having been a target text moves it, only likeness to the other targets.

Frequent words and frequent bigrams, whose number is bounded, are looked up where the texts are. All others are sent, as
packed arrays, to groups in which every occurrence of a rare bigram or rare word meets, and are counted there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import pieces
from marketlake.llm.hashing import mixed, powers
from marketlake.llm.joins import broadcast_if_small
from marketlake.session import run_folder

#: Weight of the word's own frequency against the counts of its bigrams, and what each word's count is raised by.
SMOOTHING, LEAST_COUNT = 5.0, 0.1

#: Frequent words and bigrams are at least one in so many tokens, and occur twice; there can't be more of them than that.
FREQUENT = 10_000_000

#: Tokens of the corpus for each group in which bigrams meet, and the least number of groups, to keep all cores busy.
TOKENS_PER_GROUP, LEAST_GROUPS = 4_000_000, 64

#: Losses are added as whole millionths of a nat, so that sums don't depend on their order.
UNITS = 1_000_000

#: Scripts written without spaces, in which every character is a token: South-East Asian, Tibetan, Chinese and Japanese.
UNSPACED = (
    (0x0E00, 0x109F),
    (0x1780, 0x17FF),
    (0x2E80, 0x31FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
)
SPACE, IN_WORD, ALONE = 0, 1, 2

#: Arrays that travel as bytes, and what is summed for each text.
PACKED = {"losses": np.int64, "tokens": np.int64, "target": np.bool_, "sizes": np.int32, "pair": np.int64, "n": np.int32,
          "own": np.int32, "word": np.int64}
LOSSES = ("copies", "tokens", "target_loss", "background_loss")

_MULTIPLIER = 0x9E3779B97F4A7C15


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point: space, part of a word, or a token of its own such as punctuation."""
    kinds = np.full(0x110000, ALONE, np.uint8)
    for point in range(0x110000):
        character = chr(point)
        if character.isspace():
            kinds[point] = SPACE
        elif unicodedata.category(character)[0] in "LMN":
            kinds[point] = IN_WORD
    for first, last in UNSPACED:
        kinds[first : last + 1][kinds[first : last + 1] == IN_WORD] = ALONE
    return kinds


def bigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token and of the one before it, text by text, and tokens per text (with its end).

    The edge of a text is a token too, with hash 0: the first token follows it and it follows the last.
    """
    edged = "\0" + "\0".join(text.replace("\0", " ") for text in texts) + "\0"
    points = np.frombuffer(edged.encode("utf-32-le", "replace"), dtype=np.uint32)
    kinds = _kinds()[points]
    begins = kinds == ALONE
    begins[1:] |= (kinds[1:] == IN_WORD) & (kinds[:-1] != IN_WORD)
    starts = np.flatnonzero(begins)
    terms = np.where(kinds == SPACE, 0, points).astype(np.uint64) * powers(_MULTIPLIER, len(points))
    inverse = powers(pow(_MULTIPLIER, -1, 2**64), len(points))
    tokens = mixed(np.add.reduceat(terms, starts) * inverse[starts])
    return tokens[:-1], tokens[1:], np.diff(np.flatnonzero(points[starts] == 0))


def _places(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value is in the sorted known ones, or -1."""
    at = np.searchsorted(known, wanted)
    return np.where(np.append(known, 0)[at] == wanted, at, -1) if len(known) else np.full(len(wanted), -1)


class Counts:
    """Counts of sorted keys in the target texts and in all texts, the latter scaled to the amount of target text."""

    def __init__(self, keys: np.ndarray, target: np.ndarray, background: np.ndarray, scale: float):
        # One more place, without counts, for keys that aren't known: index -1.
        self.keys, self.scale = keys, scale
        self.target, self.background = np.append(target, 0), np.append(background, 0)

    def others(self, at: np.ndarray, own: np.ndarray, is_target: np.ndarray) -> np.ndarray:
        """Both counts of the keys at these places, without the ``own`` ones of the text that is scored."""
        known = np.where(at >= 0, own, 0)
        return np.stack([self.target[at] - known * is_target, (self.background[at] - known) * self.scale])


def _own_counts(text: np.ndarray, at: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """How often each text holds the key at each of its places, there alone where ``counted`` is true."""
    _, place = np.unique(text * (int(at.max(initial=-1)) + 2) + at + 1, return_inverse=True)
    return np.bincount(place, counted)[place].astype(np.int64)


def _flagged(docs: DataFrame, wanted: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``id``, ``text`` and whether the text is a target; ids are broadcast when few enough, so that texts needn't move."""
    ids = wanted.select(F.col(id_col).alias("id")).distinct().withColumn("target", F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(broadcast_if_small(ids), "id", "left").withColumn("target", F.coalesce("target", F.lit(False)))


def _counted(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """``key``, ``target`` and ``background``: how often each key of the texts' bigrams occurs in target texts and in all."""

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wanted = batch["target"].to_numpy(bool)
            for share, texts in ((1, batch["text"][wanted]), (0, batch["text"][~wanted])):
                for piece in pieces(texts):
                    found, n = np.unique(keys(*bigrams(piece)[:2]), return_counts=True)
                    yield pd.DataFrame({"key": found, "target": n * share, "background": n})

    return texts.select("text", "target").mapInPandas(counts, "key long, target long, background long").groupBy("key").agg(
        F.sum("target").alias("target"), F.sum("background").alias("background"))


def _pair_keys(words: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each bigram of two frequent words, and -1 for the others."""
    a, b = _places(words, first.view(np.int64)), _places(words, second.view(np.int64))
    return np.where((a >= 0) & (b >= 0), a * len(words) + b, -1)


def _group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    return (mixed(keys.view(np.uint64)) % np.uint64(groups)).astype(np.int64)


def _frequent_pairs(texts: DataFrame, words: np.ndarray, groups: int, least: float) -> DataFrame:
    """``key``, ``target`` and ``background`` of the bigrams of these words that occur ``least`` times or more.

    Counts of each piece of text travel packed by group, sorted and byte by byte, in which form they compress well.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, done = np.array(batch.column("target").to_pylist(), bool), 0
            for piece in pieces(batch.column("text").to_pylist()):
                first, second, tokens = bigrams(piece)
                is_target = np.repeat(wanted[done : done + len(piece)], tokens)
                done += len(piece)
                keys = _pair_keys(words, first, second)
                known = keys >= 0
                found, place, n = np.unique(keys[known], return_inverse=True, return_counts=True)
                target = np.bincount(place, is_target[known], len(found)).astype(np.int32)
                group = _group_of(found, groups)
                order = np.argsort(group, kind="stable")
                parts = [p for p in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(p)]
                columns = ([found[p].view(np.uint8).reshape(-1, 8).T.tobytes() for p in parts],
                           [target[p].tobytes() for p in parts], [n[p].astype(np.int32).tobytes() for p in parts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([group[p[0]] for p in parts], pa.int64()), *(pa.array(c, pa.binary()) for c in columns)],
                    ["group", "keys", "target", "background"])

    def summed(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel() for x in table["keys"].to_pylist()])
        found, place = np.unique(keys, return_inverse=True)
        target, background = (
            np.bincount(place, np.frombuffer(b"".join(table[c].to_pylist()), np.int32)).astype(np.int64) for c in ("target", "background"))
        held = background >= least
        return pa.table({"key": found[held], "target": target[held], "background": background[held]})

    packed = texts.select("text", "target").mapInArrow(counts, "group long, keys binary, target binary, background binary")
    return packed.groupBy("group").applyInArrow(summed, "key long, target long, background long")


def _open_bigrams(text: np.ndarray, pair: np.ndarray, word: np.ndarray, own: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray, dict]]:
    """Each text's distinct bigrams by the group they meet in: the group, the texts that hold them, and packed arrays.

    Numbers of rare words and of bigrams with one are negative. All bigrams that end with the same rare word share a group.
    """
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    starts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(text)])
    n = np.diff(np.append(starts, len(text)))
    text, pair, word, own = text[starts], pair[starts], word[order][starts], own[order][starts]
    group = _group_of(np.where(word < 0, word, pair), groups)
    order = np.argsort(group, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        if len(part):
            holders, sizes = np.unique(text[part], return_counts=True)
            ends = word[part][pair[part] < 0]
            yield int(group[part[0]]), holders, {"sizes": sizes.astype(np.int32), "pair": pair[part], "n": n[part].astype(np.int32),
                                                 "own": own[part].astype(np.int32), "word": ends}


def _summed(keys: np.ndarray, n: np.ndarray, is_target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each key among the distinct ones, and their counts in target texts and in all."""
    place = np.unique(keys, return_inverse=True)[1]
    return place, *(np.bincount(place, x).astype(np.int64) for x in (n * is_target, n))


def cross_entropy(docs: DataFrame, wanted: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``tokens``, ``target_loss``, ``background_loss`` and ``score``.

    ``wanted`` holds the ids of the target texts, in ``id_col``. Both models learn from every whole text but the scored one.
    Losses are nats per token; ``score`` is background loss less target loss, higher for texts like the targets, and 0
    without any target. Tokens are words, punctuation marks, characters of scripts without spaces, and the text's end, the
    only one of null and empty texts. Rows that share an id get the mean over them. An empty table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "language-model")
    texts = _flagged(docs, wanted, text_col, id_col)
    # Every token is the second of exactly one bigram, and the first of exactly one.
    _counted(texts, lambda first, second: second.view(np.int64)).write.parquet(f"{folder}/words")
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    size = words.agg(F.count("*").alias("n"), F.sum("target").alias("target"), F.sum("background").alias("background")).first()
    n_words, n_target, n_all = size["n"], size["target"] or 0, size["background"] or 0
    scale = n_target / max(n_all, 1)
    frequent = F.col("background") >= max(2, n_all / FREQUENT)
    groups = max(LEAST_GROUPS, n_all // TOKENS_PER_GROUP)

    def counts(found: DataFrame) -> Counts:
        table = found.toArrow().sort_by("key")
        return Counts(*(table[c].to_numpy() for c in ("key", "target", "background")), scale)

    single = counts(words.filter(frequent))
    # A frequent bigram consists of frequent words, so only those are counted in pairs.
    pairs = counts(_frequent_pairs(texts, single.keys, groups, max(2, n_all / FREQUENT)))

    def all_words(tokens: np.ndarray, is_target: np.ndarray) -> np.ndarray:
        """Smoothed number of words in both models without a text of so many tokens."""
        return np.stack([n_target - tokens * is_target, (n_all - tokens) * scale]) + LEAST_COUNT * n_words

    def known_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Losses of the texts as if no other text held their rare words and bigrams, and those for the groups they meet in."""
        for batch in batches:
            done = 0
            for piece in pieces(batch.column("text").to_pylist()):
                ids = batch.column("id").slice(done, len(piece))
                wanted = np.array(batch.column("target").slice(done, len(piece)).to_pylist(), bool)
                done += len(piece)
                first, second, tokens = bigrams(piece)
                text = np.repeat(np.arange(len(piece)), tokens)
                is_target = wanted[text]
                before, at = _places(single.keys, first.view(np.int64)), _places(single.keys, second.view(np.int64))
                code = np.where((before >= 0) & (at >= 0), before * len(single.keys) + at, -1)
                pair, own = _places(pairs.keys, code), _own_counts(text, at)
                chance = (single.others(at, own, is_target) + LEAST_COUNT) / all_words(tokens, wanted)[:, text]
                both = pairs.others(pair, _own_counts(text, pair), is_target)
                context = single.others(before, _own_counts(text, before), is_target)
                loss = -np.log((both + SMOOTHING * chance) / (context + SMOOTHING))
                sums = np.round(np.add.reduceat(loss, np.cumsum(tokens) - tokens, axis=1) * UNITS).astype(np.int64)

                rare = pair < 0
                negative = np.uint64(1 << 63)
                mixture = (mixed(first[rare]) + second[rare] * np.uint64(_MULTIPLIER) | negative).view(np.int64)
                opened = _open_bigrams(
                    text[rare],
                    np.where(code[rare] >= 0, code[rare], mixture),
                    np.where(at[rare] >= 0, at[rare], (second[rare] | negative).view(np.int64)),
                    own[rare], groups)
                everyone = np.arange(len(piece))
                for group, holders, arrays in chain([(int(tokens.sum()) % groups, everyone, {"losses": sums})], opened):
                    listed = pa.ListArray.from_arrays(pa.array([0, len(holders)], pa.int32()), ids.take(pa.array(holders)))
                    arrays |= {"tokens": tokens[holders].astype(np.int64), "target": wanted[holders]}
                    packed = [pa.array([arrays[c].tobytes() if c in arrays else None], pa.binary()) for c in PACKED]
                    yield pa.RecordBatch.from_arrays([pa.array([group], pa.int64()), listed, *packed], ["group", "ids", *PACKED])

    def met(table: pa.Table) -> pa.Table:
        """Losses of whole texts as they came, and what the rare bigrams and words that others hold too change in them."""

        def rows(part: pa.Table, columns: list[np.ndarray]) -> pa.Table:
            ids = pa.concat_arrays([x.flatten() for x in part["ids"].chunks]) if part.num_rows else pa.array([], part["ids"].type.value_type)
            return pa.table([ids, *(pa.array(x, pa.int64()) for x in columns)], names=["id", *LOSSES])

        def unpacked(part: pa.Table, column: str) -> np.ndarray:
            return np.frombuffer(b"".join(part[column].to_pylist()), PACKED[column])

        whole, opened = table.filter(table["losses"].is_valid()), table.filter(table["losses"].is_null())
        tokens = unpacked(whole, "tokens")
        sums = [np.frombuffer(x, np.int64).reshape(2, -1) for x in whole["losses"].to_pylist()]
        out = rows(whole, [np.ones(len(tokens), np.int64), tokens, *np.hstack([np.zeros((2, 0), np.int64), *sums])])

        sizes, tokens, wanted = (unpacked(opened, c) for c in ("sizes", "tokens", "target"))
        text = np.repeat(np.arange(len(sizes)), sizes)
        pair, n, own, is_target = unpacked(opened, "pair"), unpacked(opened, "n").astype(np.int64), unpacked(opened, "own"), wanted[text]
        word = pair % max(len(single.keys), 1)
        word[pair < 0] = unpacked(opened, "word")
        place, *both = _summed(pair, n, is_target)
        both = Counts(place, *both, scale).others(place, n, is_target)
        total = all_words(tokens, wanted)[:, text]
        chance = (single.others(np.maximum(word, -1), own, is_target) + LEAST_COUNT) / total
        change = np.log(SMOOTHING * chance)
        rare = word < 0
        # All bigrams that end with a rare word are here, so its own count is that of those.
        place, *alone = _summed(word[rare], n[rare], is_target[rare])
        alone = Counts(place, *alone, scale).others(place, _own_counts(text[rare], place, n[rare]), is_target[rare])
        chance[:, rare] = (alone + LEAST_COUNT) / total[:, rare]
        change -= np.log(both + SMOOTHING * chance)
        change[:, rare] += np.log(alone / SMOOTHING + 1)
        change = np.round(change * n * UNITS)
        none = np.zeros(len(sizes), np.int64)
        changes = [np.bincount(text, x, len(sizes)).astype(np.int64) for x in change]
        return pa.concat_tables([out, rows(opened, [none, none, *changes])])

    id_type = texts.schema["id"].dataType.simpleString()
    packed = ", ".join(f"{c} binary" for c in PACKED)
    found = texts.mapInArrow(known_losses, f"group long, ids array<{id_type}>, {packed}")
    added = found.groupBy("group").applyInArrow(met, f"id {id_type}, " + ", ".join(f"{c} long" for c in LOSSES)).groupBy("id").agg(
        *(F.sum(c).alias(c) for c in LOSSES))
    target, background = (F.col(k) / F.col("tokens") / UNITS for k in ("target_loss", "background_loss"))
    return added.select(
        F.col("id").alias(id_col),
        (F.col("tokens") / F.col("copies")).cast("long").alias("tokens"),
        target.alias("target_loss"),
        background.alias("background_loss"),
        (background - target).alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
