"""A quality classifier: support vectors over n-gram indicators that naive Bayes has scaled.

Texts are sets of hashed n-grams. Each n-gram is scaled by how much likelier good texts hold it
than poor ones, the vector is brought to unit length, and dual coordinate descent fits a linear
model with hinge loss to labelled texts. Rows held back from the fit turn margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.pretokens import split
from slotledger.llm.text import chunks, labelled_sample, mixed, part_of, read_table, windows

#: Buckets that n-grams are hashed into, as a power of two.
BITS = 18
#: Labelled texts that the model is fitted to, at most about so many; one in ``HELD_BACK`` sets the scores.
TRAINING_ROWS, HELD_BACK = 12_000, 5
#: Added to every n-gram's count, the penalty of a margin violation, and passes over the texts.
PRIOR, PENALTY, EPOCHS = 1.0, 4.0, 12
#: Score from which a text counts as good.
THRESHOLD = 0.3


def indicators(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of every text as buckets, and the bounds of each text among them.

    N-grams are words, digits and runs of signs, pairs of neighbours, and one bucket for any piece
    that follows itself.
    """
    _, _, _, hashes, bounds = split(texts, [False] * len(texts), keep_space=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs, inside = windows(hashes, 2), owner[:-1] == owner[1:]
    pairs = np.where(hashes[:-1] == hashes[1:], np.uint64(0), pairs) if len(pairs) else pairs
    grams = np.concatenate((hashes, mixed(pairs[inside[:len(pairs)]] + np.uint64(1))))
    keys = np.unique(np.concatenate((owner, owner[:-1][inside])) << BITS | (grams >> np.uint64(64 - BITS)).astype(np.int64))
    return keys & ((1 << BITS) - 1), np.searchsorted(keys >> BITS, np.arange(len(texts) + 1))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram is among good texts than among poor ones, as a logarithm."""
    counts = np.full((2, 1 << BITS), PRIOR)
    for row, label in zip(rows, good.astype(int)):
        counts[label, row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_margins(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray, penalty: float = PENALTY,
                epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise ``|w|^2 / 2 + penalty * (sum of hinge losses)``.

    Dual coordinate descent: each step solves the problem for one text's multiplier exactly, in a
    shuffled order that is the same on every run. Texts of the rarer label weigh more, so that
    both labels have the same weight in total.
    """
    weights, bias = np.zeros(len(scale)), 0.0
    sign = np.where(good, 1.0, -1.0)
    share = np.where(good, good.mean(), 1 - good.mean())
    limit = penalty / (2 * share)
    values = [scale[row] / max(np.linalg.norm(scale[row]), 1e-12) for row in rows]
    square = np.array([v @ v + 1 for v in values])
    dual = np.zeros(len(rows))
    draw = np.random.default_rng(0)
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = min(max(dual[i] - slope / square[i], 0.0), limit[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * sign[i] * values[i]
                bias += step * sign[i]
    return weights, bias


def fit_scores(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve that is ``THRESHOLD`` at the margin that parts the labels best."""
    order = np.argsort(-margins, kind="stable")
    hits = np.cumsum(good[order]) / max(good.sum(), 1) - np.cumsum(~good[order]) / max((~good).sum(), 1)
    steps = np.append(margins[order], margins.min() - 1)
    best = np.flatnonzero(hits >= hits.max() - 1e-12)
    cut = np.mean((steps[best] + steps[best + 1]) / 2)
    slope = 2 / max(np.median(np.abs(margins - cut)), 1e-3)
    return slope, np.log(THRESHOLD / (1 - THRESHOLD)) - slope * cut


@dataclass
class Classifier:
    """Naive Bayes scales, weights and the curve from margins to scores."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 0.0
    shift: float = 0.0

    def margins(self, texts: list[str]) -> np.ndarray:
        buckets, bounds = indicators(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
        scale = self.scale[buckets]
        norm = np.sqrt(np.bincount(owner, scale**2, minlength=len(texts)))
        return np.bincount(owner, scale * self.weights[buckets], minlength=len(texts)) / np.maximum(norm, 1e-12) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1, higher for better texts; a text without n-grams scores by the bias alone."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.shift, -500, 500)))


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> Classifier:
    """A classifier for texts labelled 1, from about ``rows`` labelled ones (``doc_id, text`` and ``doc_id, label``).

    Tasks turn the picked texts into n-grams, and one task fits the model to them, so its memory
    follows ``rows``. With one label only, every text scores its share: 1 or 0; with none, 0.5.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            labels, done = batch["label"].to_numpy(), 0
            for chunk in chunks(batch["text"]):
                buckets, bounds = indicators(chunk)
                yield pd.DataFrame({"good": labels[done:done + len(chunk)] > 0,
                                    "grams": [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(bounds, bounds[1:])]})
                done += len(chunk)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not sum(map(len, parts)):
            return
        sample = pd.concat(parts, ignore_index=True)
        # Sorted by content, so that the fit doesn't depend on the order in which tasks finish.
        sample = sample.sort_values(["grams", "good"], kind="stable")
        grams, good = [np.frombuffer(g, np.int32) for g in sample["grams"]], sample["good"].to_numpy(bool)
        if good.all() or not good.any():
            yield pd.DataFrame({"scale": [b""], "weights": [b""], "bias": 0.0, "slope": 0.0, "shift": 500.0 if good.all() else -500.0})
            return
        back = np.arange(len(good)) % HELD_BACK == 0
        if len(set(good[back])) < 2 or len(set(good[~back])) < 2:
            back[:] = False
        fit = [g for g, b in zip(grams, back) if not b]
        scale = log_count_ratios(fit, good[~back])
        model = Classifier(scale, *fit_margins(fit, good[~back], scale))
        judged = back if back.any() else ~back
        values = [scale[g] / max(np.linalg.norm(scale[g]), 1e-12) for g in grams]
        margins = np.array([model.weights[g] @ v + model.bias for g, v, b in zip(grams, values, judged) if b])
        slope, shift = fit_scores(margins, good[judged])
        yield pd.DataFrame({"scale": [scale.astype(np.float32).tobytes()], "weights": [model.weights.astype(np.float32).tobytes()],
                            "bias": model.bias, "slope": slope, "shift": shift})

    sample = labelled_sample(documents, labels, label, rows).select("text", "label").mapInPandas(counted, "good boolean, grams binary")
    found = sample.repartition(1).mapInPandas(fitted, "scale binary, weights binary, bias double, slope double, shift double").first()
    none = np.zeros(1 << BITS, np.float32)
    if found is None:
        return Classifier(none, none)
    scale, weights = (np.frombuffer(found[c], np.float32) if found[c] else none for c in ("scale", "weights"))
    return Classifier(scale, weights, found["bias"], found["slope"], found["shift"])


def with_quality(df: DataFrame, model: Classifier, column: str = "score", text: str = "text") -> DataFrame:
    """``df`` with the score of ``text`` in ``column``, which is replaced if there; null counts as empty."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *(model.scores(c) for c in chunks(texts))]))

    return df.withColumn(column, scored(F.col(text)))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = part_of("doc_id", 5) == 0
    model = learn(documents, read_table(spark, folder, "labels").where(~held_out))
    return with_quality(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
