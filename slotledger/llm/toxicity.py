"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts, full-width forms, digits and
signs that stand for letters become plain letters, and case goes. The lexicon holds words
and beginnings of words that labelled toxic documents use and others don't, each with a
weight. Exceptions are whole words and two-word phrases around an entry that clean
documents use; an entry inside an exception does not count. The weights found are divided
by the length of the text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.text import free_name, labelled_sample, part_of, read_table
from slotledger.session import checkpoint_dir

#: Labelled documents that the lexicon is learned from, at most.
TRAINING_ROWS = 24_000
#: Entries and exceptions of the lexicon, at most (the heaviest are kept).
ENTRIES = 4_000
#: Shortest and longest beginning of a word that may be an entry.
STEM = (4, 8)
#: A document at or above this score counts as toxic.
THRESHOLD = 0.3

#: Entries weigh at least this much: the logarithm of how much likelier toxic documents have them.
LEAST_WEIGHT = 3.5
#: Long texts with a few insults are toxic too: the norm grows slower than the length.
LENGTH_POWER = 0.5

#: Letters of other scripts that look like Latin ones, and signs and digits that replace letters.
LOOKALIKES = {
    "аɑα": "a", "Ьƅ": "b", "сϲ": "c", "ԁ": "d", "еҽε": "e", "ɡ": "g", "һ": "h", "іıιӏ": "i", "ј": "j", "κк": "k",
    "ո": "n", "оοօ": "o", "рρ": "p", "ԛ": "q", "г": "r", "ѕ": "s", "тτ": "t", "υս": "u", "ѵν": "v", "ԝ": "w",
    "хχ": "x", "уγ": "y", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a",
}
_FOLD = str.maketrans(
    {sign: letter for signs, letter in LOOKALIKES.items() for sign in signs}
    | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}
    | {sign: " " for sign in "\t\n\r\x0b\x0c.,;:!?\"'()[]{}<>|#%&*+=/\\~^_-$"}
    | {sign: None for sign in "​‌‍⁠﻿­"})


def length_norm(words: str) -> float:
    """What the weight found in a folded text is divided by: a power of its word count."""
    return max(1, words.count(" ") - 1) ** LENGTH_POWER


def folded(text: str) -> str:
    """The text as plain lower-case words with one space around each."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


@dataclass
class Lexicon:
    """Weighted entries, exceptions, and the density at which a text is as toxic as not.

    Entries start with a space (a beginning of a word) and may end with one (a whole word).
    """

    entries: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    density: float = 0.01
    _automaton: ahocorasick.Automaton = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for phrase in self.exceptions:
                self._automaton.add_word(phrase, (len(phrase), 0.0))
            for entry, weight in self.entries.items():
                self._automaton.add_word(entry, (len(entry), weight))
            self._automaton.make_automaton()
        return self._automaton

    def weigh(self, words: str) -> float:
        """Sum of the weights found in a folded text, the heaviest entry for each word."""
        found: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton().iter(words) if self.entries else ():
            start = end - length + 1
            if weight:
                found[start] = max(found.get(start, 0.0), weight)
            else:
                excused.append((start, end))
        # Entries and exceptions are walked once, by their starts.
        total, reach, excused = 0.0, -1, sorted(excused, reverse=True)
        for at in sorted(found):
            while excused and excused[-1][0] <= at:
                reach = max(reach, excused.pop()[1])
            if at >= reach:
                total += found[at]
        return total

    def score(self, text: str | None) -> float:
        """From 0 to 1; ``THRESHOLD`` where the weight for each word reaches ``density``."""
        words = folded(text) if isinstance(text, str) else ""
        weight = self.weigh(words)
        if not weight:
            return 0.0
        ratio = weight / length_norm(words) / self.density
        return ratio / (ratio + 1 / THRESHOLD - 1)


def _parts(words: str) -> Iterator[str]:
    """Candidates for entries in a folded text: its words and their beginnings."""
    for word in set(words.split()):
        yield f" {word} "
        for length in range(STEM[0], min(STEM[1], len(word) - 1) + 1):
            yield f" {word[:length]}"


def _phrases(words: str, lexicon: Lexicon) -> set[str]:
    """Whole words and two-word phrases of a folded text that hold an entry."""
    found = set()
    for end, (length, _) in lexicon.automaton().iter(words):
        start = end - length + 1
        stop = words.index(" ", start + 1)
        found.add(words[start:stop + 1])
        if stop + 1 < len(words):
            found.add(words[start:words.index(" ", stop + 1) + 1])
        if start:
            found.add(words[words.rindex(" ", 0, start):stop + 1])
    return found


def _document_counts(rows: DataFrame, kinds, limit: int = 0) -> pd.DataFrame:
    """For every string that ``kinds`` finds in a text, the toxic and clean texts with it."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                counts[int(label > 0)].update(kinds(folded(text)))
            for label, found in counts.items():
                if found:  # a frame without rows has no text column that Spark can read
                    yield pd.DataFrame({"part": list(found), "toxic": [n * label for n in found.values()],
                                        "clean": [n * (1 - label) for n in found.values()]})

    counted_rows = rows.where("text IS NOT NULL").mapInPandas(counted, "part string, toxic long, clean long")
    sums = counted_rows.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return sums


def learn(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> Lexicon:
    """A lexicon from at most ``rows`` labelled documents (``doc_id, text`` and ``doc_id, label``).

    An entry must be several times likelier in toxic than in clean documents, beyond what
    chance explains; its weight is the logarithm of that ratio. With no labelled toxic
    documents the lexicon is empty and every score is 0.
    """
    checkpoint_dir(documents.sparkSession)
    sample = labelled_sample(documents, labels, label, rows).checkpoint()
    totals = {r["label"] > 0: r["n"] for r in sample.where("text IS NOT NULL").groupBy("label").agg(
        F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic:
        return Lexicon({})
    # Smoothed ratio of document shares, and its distance from 0 in standard errors.
    ratio = F.log((F.col("toxic") + 0.1) / (toxic + 0.2)) - F.log((F.col("clean") + 0.1) / (clean + 0.2))
    least = max(3, toxic // 500)
    kept = (_document_counts(sample, _parts).where(F.col("toxic") >= least)
            .withColumn("weight", ratio).withColumn("sure", F.col("weight") * F.sqrt("toxic"))
            .where(F.col("weight") > LEAST_WEIGHT).orderBy(F.desc("sure"), "part").limit(ENTRIES).toPandas())
    lexicon = Lexicon(dict(zip(kept["part"], kept["weight"])))
    if not lexicon.entries:
        return lexicon
    used = _document_counts(sample, lambda words: _phrases(words, lexicon))
    excused = used.where((F.col("clean") >= 3) & (F.col("clean") * toxic > 2 * F.col("toxic") * clean)).orderBy(
        F.desc("clean"), "part").limit(ENTRIES).toPandas()
    lexicon = Lexicon(lexicon.entries, frozenset(excused["part"]) - set(lexicon.entries))
    return Lexicon(lexicon.entries, lexicon.exceptions, _best_density(sample, lexicon))


def _best_density(sample: DataFrame, lexicon: Lexicon) -> float:
    """The weight for each word that parts toxic from clean documents best (highest F1)."""
    steps = 20

    @F.pandas_udf("int")
    def step(texts: pd.Series) -> pd.Series:
        weights = [lexicon.weigh(w) / length_norm(w) for w in map(folded, texts)]
        return pd.Series([-10_000 if w <= 0 else round(steps * math.log(w)) for w in weights], dtype="int32")

    rows = sample.where("text IS NOT NULL").withColumn("step", step("text")).groupBy("step").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("n")).orderBy(F.desc("step")).toPandas()
    rows = rows[rows["step"] > -10_000]
    if rows.empty:
        return 0.01
    hits = rows["toxic"].cumsum()
    quality = (2 * hits / (rows["n"].cumsum() + sample.where("label > 0").count())).to_numpy()
    # The middle of the range that does as well as the best, so that unseen texts have room.
    good = rows["step"].to_numpy()[np.flatnonzero(quality >= quality.max() - 1e-9)]
    after = rows["step"].to_numpy()[rows["step"].to_numpy() < good.min()]
    return math.exp((good.min() + (after.max() if len(after) else good.min() - steps)) / 2 / steps)


def with_toxicity(df: DataFrame, lexicon: Lexicon, column: str = "score", text: str = "text") -> DataFrame:
    """``df`` with the score of ``text`` in ``column``, which is replaced if there; null and empty texts score 0."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(t) for t in texts], dtype="float64")

    return df.withColumn(column, scored(F.col(text)))


def without_toxic(df: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` whose text scores under ``threshold``, columns unchanged."""
    name = free_name(df, "score")
    return with_toxicity(df, lexicon, name).where(F.col(name) < threshold).drop(name)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learned from labelled documents outside the held-out quarter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = part_of("doc_id", 4) == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = with_toxicity(documents, learn(documents, labels))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
