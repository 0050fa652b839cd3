"""Language identification word by word with a linear-chain conditional random field.

Every word is described by its lexicon entry, its affixes and its character n-grams. Learned transitions tie
neighbouring words together, and forward-backward gives each word's probability of each language, so a
text that switches between languages is cut where it switches. A document's language is the one that
holds the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import pieces
from marketlake.llm.hashing import joined_bytes, mixed, powers, word_bytes, word_spans
from marketlake.llm.labelled import labelled_sample

UNDETERMINED = "und"

#: Labelled texts to learn from, per language, and the longest of them.
TEXTS_PER_LANGUAGE = 150
LONGEST_TEXT = 20_000

FEATURES = 2**17
AFFIXES = (1, 2, 3, 4)
ROUNDS = 30
STEP = 0.3


def has_letter(text: str) -> bool:
    """Whether any character is a letter; fractions, circled digits and Roman numeral signs are numbers."""
    return any(map(str.isalpha, text))


class Model(NamedTuple):
    """Languages, their feature weights (FEATURES, languages), transitions and shares among the labelled texts.

    ``seen`` tells which n-grams a language's labelled texts hold, and ``coverage`` which share of a text's words
    has only n-grams that other texts of its language hold too.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    prior: np.ndarray
    seen: np.ndarray
    coverage: np.ndarray


class Words(NamedTuple):
    """Feature numbers of words: ``own`` (words, n), ``grams`` one per byte, grouped by word from ``starts``; ``lettered`` words aren't numbers."""

    own: np.ndarray
    grams: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    lettered: np.ndarray


def describe(texts: list[str]) -> Words:
    """Features of all words of the texts, one after another, and the number of words of each text."""
    data, ends = joined_bytes(texts)
    inside = word_bytes(data)
    starts, stops, counts = word_spans(inside, ends)
    letters = np.where(inside, data, 0).astype(np.uint64)
    if not len(starts):
        return Words(np.zeros((0, 2 * len(AFFIXES) + 1), np.int64), np.zeros(0, np.int64), starts, counts, np.zeros(0, bool))

    def numbered(hashes: np.ndarray, kind: int) -> np.ndarray:
        return (mixed(hashes + np.uint64(kind << 56)) % np.uint64(FEATURES)).astype(np.int64)

    own = []
    for kind, (edge, forward) in enumerate(((starts, 1), (stops - 1, -1))):
        affix, open_ = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
        for n in range(len(AFFIXES)):
            at = np.clip(edge + forward * n, 0, len(data) - 1)
            open_ = open_ & inside[at]
            affix = affix * np.uint64(257) + np.where(open_, letters[at], 0)
            own.append(numbered(affix, 1 + kind * len(AFFIXES) + n))
    terms = letters * powers(0x9E3779B97F4A7C15, len(data))
    lexicon = np.add.reduceat(terms, starts) * powers(pow(0x9E3779B97F4A7C15, -1, 2**64), len(data))[starts]
    own.append(numbered(lexicon, 20))

    # One trigram around each byte of a word; bytes outside words count as the word's edge.
    grams = (letters[:-2] << np.uint64(16) | letters[1:-1] << np.uint64(8) | letters[2:])[inside[1:-1]]
    lengths = stops - starts
    lettered = np.maximum.reduceat(letters, starts) > ord("9")
    return Words(np.stack(own, axis=1), numbered(grams, 30), np.cumsum(lengths) - lengths, counts, lettered)


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language."""
    out = np.zeros((len(words.own), weights.shape[1]), dtype=np.float32)
    if len(out):
        for language in range(weights.shape[1]):
            column = np.ascontiguousarray(weights[:, language])
            out[:, language] = column[words.own].sum(axis=1) + np.add.reduceat(column[words.grams], words.starts)
    return out


def _learned_grams(words: Words, label: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``seen`` and ``coverage`` of a model, from labelled texts."""
    text = np.repeat(np.arange(len(label)), words.counts)
    pairs = np.unique(np.repeat(text, np.diff(words.starts, append=len(words.grams))) * FEATURES + words.grams)
    seen, coverage = np.zeros((FEATURES, n), bool), np.zeros(n)
    for k in range(n):
        texts_with = np.bincount(pairs[label[pairs // FEATURES] == k] % FEATURES, minlength=FEATURES)
        seen[:, k] = texts_with > 0
        own = (label[text] == k) & words.lettered
        if own.any():
            coverage[k] = np.logical_and.reduceat((texts_with > 1)[words.grams], words.starts)[own].mean()
    return seen, coverage


def known_words(words: Words, best: np.ndarray, model: Model) -> np.ndarray:
    """Evidence that each word belongs to its ``best`` language: 1 on average for words that do, near 0 for unlearned languages.

    A language whose few labelled texts share no words can't tell, and its words count as known.
    """
    out = np.ones(len(best))
    for k in np.flatnonzero(model.coverage > 0) if len(best) else []:
        found = np.logical_and.reduceat(np.ascontiguousarray(model.seen[:, k])[words.grams], words.starts)
        out = np.where(best == k, found / model.coverage[k], out)
    return out


def forward_backward(scores: np.ndarray, counts: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each language, and the expected number of transitions, over all chains.

    ``scores`` holds the chains one after another, ``counts`` their lengths. Chains run side by side, longest first.
    """
    order = np.argsort(-counts, kind="stable")
    lengths = counts[order]
    firsts = (np.cumsum(counts) - counts)[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # chains longer than each step
    offsets = np.concatenate([[0], np.cumsum(active)]).astype(np.int64)
    step = np.repeat(np.arange(steps), active)
    at = firsts[np.arange(offsets[-1]) - offsets[step]] + step
    local = np.exp(scores[at] - scores[at].max(axis=1, keepdims=True)).astype(np.float64) + 1e-30
    move = np.exp(transitions - transitions.max())

    ahead, behind = np.empty_like(local), np.ones_like(local)
    for t in range(steps):
        a, b = offsets[t], offsets[t + 1]
        now = local[a:b] if t == 0 else (ahead[offsets[t - 1] : offsets[t - 1] + b - a] @ move) * local[a:b]
        ahead[a:b] = now / now.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        a, b, n = offsets[t], offsets[t + 1], offsets[t + 2] - offsets[t + 1]
        now = (behind[b : b + n] * local[b : b + n]) @ move.T
        behind[a : a + n] = now / now.sum(axis=1, keepdims=True)
    both = ahead * behind
    found = np.empty_like(both)
    found[at] = both / both.sum(axis=1, keepdims=True)

    second = np.flatnonzero(step > 0)
    first = offsets[step[second] - 1] + second - offsets[step[second]]
    right = behind[second] * local[second]
    scale = 1 / np.einsum("ni,ij,nj->n", ahead[first], move, right, optimize=True)
    return found, (ahead[first].T @ (right * scale[:, None])) * move


def _chains(words: Words, label: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of the training chains and their lengths: passages of the texts, a third of them spliced.

    Labelled texts hold one language each, so passages of different texts are put together for the
    model to see switches.
    """
    cuts = []
    for first, count in zip(np.cumsum(words.counts) - words.counts, words.counts, strict=True):
        edges = np.unique(np.append(np.arange(0, count, 40), count))
        cuts += [np.arange(first + a, first + b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    random.shuffle(cuts)
    third = len(cuts) // 3
    spliced = [np.concatenate(cuts[i : i + 3]) for i in range(0, third, 3)]
    chains = spliced + cuts[third:]
    return np.concatenate(chains), np.array([len(x) for x in chains])


def fit(texts: pd.DataFrame) -> Model:
    """Learn a model from ``texts`` (``text``, ``label``) by gradient steps on the conditional likelihood."""
    texts = texts[np.array([has_letter(x) for x in texts["text"]], dtype=bool)]
    languages = sorted(texts["label"].unique())
    n = len(languages)
    weights, transitions = np.zeros((FEATURES, n), np.float32), np.zeros((n, n))
    if not n:
        return Model([], weights, transitions, np.zeros(0), np.zeros((FEATURES, 0), bool), np.zeros(0))
    words = describe(list(texts["text"]))
    label = texts["label"].map({x: i for i, x in enumerate(languages)}).to_numpy()
    gold = np.repeat(label, words.counts)
    order, lengths = _chains(words, gold, np.random.default_rng(7))
    first = np.cumsum(lengths) - lengths
    inner = np.ones(len(order), bool)
    inner[first] = False
    pairs = np.flatnonzero(inner)
    truth = np.bincount(gold[order[pairs - 1]] * n + gold[order[pairs]], minlength=n * n).reshape(n, n)

    word_of_gram = np.repeat(np.arange(len(words.own)), np.diff(words.starts, append=len(words.grams)))
    slope, slope_t = np.full(weights.shape, 1e-3), np.full((n, n), 1e-3)
    for _ in range(ROUNDS):
        found, moves = forward_backward(emissions(words, weights)[order], lengths, transitions)
        missing = np.zeros((len(words.own), n))
        missing[order] = -found
        missing[np.arange(len(gold)), gold] += 1
        missing /= len(gold)
        for k in range(n):
            gradient = np.bincount(words.grams, missing[word_of_gram, k], FEATURES)
            for column in words.own.T:
                gradient += np.bincount(column, missing[:, k], FEATURES)
            slope[:, k] += gradient**2 * 1e6
            weights[:, k] += STEP * 1e3 * gradient / np.sqrt(slope[:, k])
        gradient = (truth - moves) / len(gold)
        slope_t += gradient**2 * 1e6
        transitions += STEP * 1e3 * gradient / np.sqrt(slope_t)
    return Model(languages, weights, transitions, np.bincount(label, minlength=n) / len(label), *_learned_grams(words, label, n))


def learn(docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id") -> Model:
    """A model fitted on a bounded sample of the labelled rows of ``docs``; the key only draws the sample."""
    rows = docs.select(F.col(key_col).alias("key"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    return fit(labelled_sample(rows.filter(F.length("text") <= LONGEST_TEXT), TEXTS_PER_LANGUAGE))


def _segments(best: np.ndarray, languages: list[str]) -> tuple[list[str], list[int]]:
    """Runs of words of one language: the languages and the number of words of each run."""
    first = np.flatnonzero(np.diff(best, prepend=-1))
    return [languages[i] for i in best[first]], np.diff(first, append=len(best)).tolist()


def identify(text: Column, model: Model) -> Column:
    """Struct ``language``, ``score``, ``known``, ``run_languages``, ``run_words`` of each whole text.

    ``score`` is the share of the words that the language holds, between 0 and 1, and ``known`` the share that
    belongs to any learned language at all; numbers don't count for it. ``run_languages`` and
    ``run_words`` give the text's runs of words of one language in order. Texts that are null or have
    no letter are ``und`` with score 0 and no runs, and so is every text when there was nothing to learn from.
    """

    @F.pandas_udf("language string, score double, known double, run_languages array<string>, run_words array<int>")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for piece in pieces(texts):
                words = describe(piece)
                if not model.languages:
                    rows += [(UNDETERMINED, 0.0, 0.0, [], [])] * len(piece)
                    continue
                found, _ = forward_backward(emissions(words, model.weights), words.counts, model.transitions)
                best = found.argmax(axis=1)
                evidence = known_words(words, best, model)
                last = np.cumsum(words.counts)
                for whole, a, b in zip(piece, last - words.counts, last, strict=True):
                    if not has_letter(whole):
                        rows.append((UNDETERMINED, 0.0, 0.0, [], []))
                        continue
                    share = found[a:b].mean(axis=0) if b > a else model.prior
                    top = int(share.argmax())
                    lettered = evidence[a:b][words.lettered[a:b]]
                    known = min(1.0, float(lettered.mean())) if len(lettered) else 0.0
                    rows.append((model.languages[top], min(1.0, float(share[top])), known, *_segments(best[a:b], model.languages)))
            yield pd.DataFrame(rows, columns=["language", "score", "known", "run_languages", "run_words"])

    return identified(text)
