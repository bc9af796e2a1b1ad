"""Toxicity of documents, after undoing disguised spellings.

A noisy channel explains odd spellings: letters may be written as look-alike
signs, repeated, or set apart by spaces and dots. A Viterbi search over the
letters each sign can stand for, under a character model of the corpus,
restores the likeliest word. In letters set apart, a word may begin and end
anywhere. Restored words are then scored by what they, or words that begin
alike, say about the labels, and the evidence of all words is combined.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled documents that the model is fitted on, at most
PAIRS = 20_000  # letter pairs in the character model, the most frequent ones
STEMS = (4, 5, 6)  # lengths of the word beginnings looked at
EDGE = ".,;:!?\"'()[]{}<>*#%&|~`_-+=/\\…«»“”‘’¡¿"

# Signs and the letters they are written for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
_SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+€£(])(?:[ .*_-]{1,2}(?:[^\W_]|[@$!|+€£(])){2,}(?![^\s.,;:!?])")
_LONG = re.compile(r"(.)\1{3,}", re.S)  # repeats that say no more than three signs do
_ODD = re.compile(r"[^\W\d_].*[\d@$!|+€£(.*_-]|[\d@$!|+€£(.*_-].*[^\W\d_]|(.)\1\1")


class LetterModel:
    """Log probabilities of letter pairs, from word counts."""

    def __init__(self, pairs: dict[str, int]):
        self.pairs, self.totals = pairs, {}
        for pair, n in pairs.items():
            self.totals[pair[0]] = self.totals.get(pair[0], 0) + n

    def __call__(self, before: str, letter: str) -> float:
        return log((self.pairs.get(before + letter, 0) + 0.1) / (self.totals.get(before, 0) + 10))


def restore_word(token: str, letters: LetterModel) -> str:
    """The likeliest word behind a disguised token.

    Each state is the last letter written; a sign may also be a separator or
    repeat the letter before it, at a price.
    """
    states: dict[str, tuple[float, tuple]] = {"^": (0.0, ())}  # words are chains of (rest, letter)
    for i, sign in enumerate(token):
        reached: dict[str, tuple[float, tuple]] = {}

        def offer(last: str, score: float, word: tuple) -> None:
            if last not in reached or score > reached[last][0]:
                reached[last] = (score, word)

        choices = sign if sign.isalpha() else LOOKALIKES.get(sign, "")
        again = i and token[i - 1] == sign
        for last, (score, word) in states.items():
            for letter in choices:
                offer(letter, score + letters(last, letter) - (0.5 if letter != sign else 0), (word, letter))
                if again and last == letter:
                    offer(last, score - 1.5, word)
            if not sign.isalnum():
                offer(last, score - (8.0 if choices else 2.0), word)
            elif not choices:
                offer(last, score - 8.0, word)
        states = reached or states
    word = max((score + letters(last, "$"), last, word) for last, (score, word) in states.items())[2]
    found = []
    while word:
        word, letter = word
        found.append(letter)
    return "".join(reversed(found))


class Speller:
    """Finds the words behind the tokens of texts, and remembers disguised ones."""

    def __init__(self, letters: LetterModel):
        self.letters = letters
        self.seen: dict[str, str] = {}

    def words(self, token: str) -> set[str]:
        """A lower-cased token without its punctuation, and restored if disguised."""
        word = token if token.isalpha() else token.strip(EDGE)
        found = {word} if word else set()
        # triple letters and signs inside a word are worth a search
        if _ODD.search(token) and (not word.isalpha() or _ODD.search(word)):
            short = _LONG.sub(r"\1\1\1", token).strip(".,;:?\"'").rstrip("!")
            if short not in self.seen:
                if len(self.seen) > 200_000:
                    self.seen.clear()
                self.seen[short] = restore_word(short, self.letters)
            found.add(self.seen[short])
            found.discard("")
        return found


def letters_apart(text: str) -> list[str]:
    """The runs of letters set apart in a lower-cased text, joined."""
    return [re.sub(r"[ .*_-]", "", run) for run in _SPACED.findall(text)]


def _features(words: set[str]) -> set[str]:
    return words.union(w[:n] + "-" for w in words for n in STEMS if len(w) > n)


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs: Counter[str] = Counter()
        counts: Counter[str] = Counter()
        for text in batch.column("text").to_pylist():
            counts.update(text.lower().split())
        for word, n in counts.items():
            word = word.strip(EDGE)
            if word.isalpha():
                for pair in map("".join, zip("^" + word, word + "$")):
                    pairs[pair] += n
        yield pa.record_batch([pa.array(pairs, pa.string()), pa.array(pairs.values(), pa.int64())], names=["pair", "n"])


def anchor(tokens: list[str]) -> int:
    """A passage of five words that near copies of a text are likely to share."""
    return min(crc32(" ".join(tokens[i : i + 5]).encode("utf-8", "replace")) for i in range(max(1, len(tokens) - 4)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn: Column) -> tuple[LetterModel, dict[str, float]]:
    """The letter model and the telling features with their probabilities.

    The letters are counted in all documents, the features in at most
    ``SAMPLE`` labelled ones where ``learn`` holds, chosen by a hash of their
    id. A feature is kept if nine in ten documents that hold it are toxic, and
    if such a share would be a coincidence even among all features looked at.

    Copies of one toxic document would make its rare words look telling. So
    toxic documents count by how varied their anchors are: those of copies are
    mostly the same.
    """
    known = labels.where(learn & F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = texts.select("text").mapInArrow(_spell, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    letters = LetterModel({r.pair: r.n for r in pairs.orderBy(F.desc("n"), "pair").limit(PAIRS).collect()})
    # bounded by SAMPLE; equal texts count once
    rows = texts.join(F.broadcast(sample), "doc_id").dropDuplicates(["text", "toxic"]).select("text", "toxic").checkpoint()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(letters)
        for batch in batches:
            clean: Counter[tuple[str, int]] = Counter()
            toxic: Counter[tuple[str, int]] = Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                tokens = text.lower().split()
                features = _features(set().union(*map(speller.words, set(tokens))))
                if label == 1:
                    toxic.update(zip(features, repeat(anchor(tokens))))
                else:
                    clean.update(zip(features, repeat(0)))
            for counts, label in ((clean, 0), (toxic, 1)):
                features, anchors = zip(*counts) if counts else ((), ())
                n = pa.array(counts.values(), pa.int64())
                yield pa.record_batch(
                    [pa.array(features, pa.string()), pa.array(anchors, pa.int64()), n, pa.array([label] * len(n), pa.int64())],
                    names=["feature", "anchor", "n", "label"],
                )

    total, toxic = rows.agg(F.count(F.lit(1)), F.count_if(F.col("toxic") == 1)).first()
    base = (toxic + 1) / (total + 2)
    counts = (
        rows.mapInArrow(spread, "feature string, anchor long, n long, label long")
        .groupBy("feature", "anchor")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("toxic"))
        .groupBy("feature")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"), F.sum(F.col("toxic") * F.col("toxic")).alias("alike"))
        .checkpoint()
    )
    tried = counts.where("toxic > 1").count() + 1
    share = F.col("toxic") / F.col("n")
    rest = F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0)
    varied = F.col("toxic") / F.col("alike")  # 1 if no two anchors are equal
    surprise = (F.col("toxic") * F.log(share / base) + rest) * varied
    # each needs several toxic documents of the sample, which bounds their number
    telling = counts.where((F.col("toxic") > 1) & (share > F.greatest(F.lit(base), F.lit(0.9))) & (surprise > log(tried)))
    return letters, {r.feature: (r.toxic + base) / (r.n + 1) for r in telling.collect()}


def score_toxicity(
    docs: DataFrame, letters: LetterModel, telling: dict[str, float], threshold: float = 0.3
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1: the chance that any of the telling words
    in the whole text makes it toxic) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts, and texts without a telling word, score 0. Each row
    is scored alone, so equal texts score alike; an empty table gives an
    empty result; other columns are ignored.
    """

    sizes = sorted({len(f) for f in telling if f[-1:] != "-" and len(f) >= STEMS[0]})

    def weigh(word: str) -> float:
        """What the word, or the most telling of its beginnings, says."""
        return max(telling.get(f, 0.0) for f in _features({word}))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(letters)
        told: dict[str, list[str]] = {}  # the telling words behind a token, mostly none

        def tell(token: str) -> list[str]:
            if token not in told:
                if len(told) > 200_000:
                    told.clear()
                told[token] = [word for word in speller.words(token) if weigh(word)]
            return told[token]

        for batch in batches:
            scores = []
            for text in batch.column("text").to_pylist():
                text = text.lower()
                words = {word for token in set(text.split()) for word in tell(token)}
                for run in letters_apart(text):
                    plain = set().union({run}, speller.words(run))
                    words |= {w[i : i + n] for w in plain for n in sizes for i in range(len(w) - n + 1)} & telling.keys()
                clean = 1.0
                for word in sorted(words):
                    clean *= 1 - weigh(word)
                scores.append(1 - clean)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
