"""Quality rules: likeness of documents to trusted ones by hashed n-grams, and plain measures.

Letters, digits and signs form pieces; pieces and pairs of neighbouring pieces are hashed into
buckets. Two multinomials over the buckets are estimated, one from trusted documents and one
from the whole corpus. A document scores the mean logarithm of their ratio over its n-grams,
and is kept from a threshold that nearly all trusted documents reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.pretokens import split
from slotledger.llm.text import WHITE, chunks, free_name, mixed, read_table, windows, word_hashes

#: Buckets that n-grams are hashed into.
BUCKETS = 1 << 15
#: Neighbouring buckets whose sums travel in one row.
SLICE = 1 << 11
#: N-grams drawn from the corpus that are added to the trusted ones, so that rare buckets stay neutral.
PRIOR = 200
#: Share of the trusted documents in the lower tail, from which the threshold is set.
TAIL = 0.002

#: Signs that mark tables, markup and noise.
SYMBOLS = "#*$%&|<>"
#: Texts with fewer words, or more than this percentage of words in repeated windows, fail.
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5

_WHITE, _SYMBOLS = WHITE.encode(), SYMBOLS.encode()


def hashed_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all pieces and pairs of pieces, and the text that each belongs to."""
    _, _, _, hashes, bounds = split(texts, [False] * len(texts), keep_space=False)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = windows(hashes, 2)
    inside = owner[:-1] == owner[1:] if len(owner) > 1 else np.zeros(0, bool)
    grams = np.concatenate((hashes, pairs[inside]))
    return (grams >> np.uint64(40)).astype(np.int64) % BUCKETS, np.concatenate((owner, owner[:-1][inside]))


def ngram_counts(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``, summed in Spark.

    Every task adds up its own texts and sends one array of ``BUCKETS`` sums, in slices that
    other tasks add as they arrive. ``BUCKETS`` sums reach the driver, whatever the size of the corpus.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunks(batch["text"]):
                total += np.bincount(hashed_ngrams(chunk)[0], minlength=BUCKETS)
        if total.any():
            yield pd.DataFrame({"slice": range(BUCKETS // SLICE), "sums": list(total.reshape(-1, SLICE))})

    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, part in zip(batch["slice"], batch["sums"]):
                sums[place] = sums.get(place, 0) + part
        if sums:
            yield pd.DataFrame({"slice": list(sums), "sums": list(sums.values())})

    schema = "slice int, sums array<long>"
    rows = (documents.select("text").where("text IS NOT NULL").mapInPandas(counted, schema)
            .repartition("slice").mapInPandas(added, schema).toPandas())
    return np.concatenate(rows.sort_values("slice")["sums"].to_list() or [np.zeros(BUCKETS)]).astype(float)


@dataclass
class Likeness:
    """Log ratio of the trusted and the raw multinomial by bucket, and the score to reach."""

    ratio: np.ndarray
    threshold: float = 0.0

    def scores(self, texts: list[str]) -> np.ndarray:
        """Mean log ratio of each text; 0 for a text without n-grams."""
        grams, owner = hashed_ngrams(texts)
        total = np.bincount(owner, self.ratio[grams], minlength=len(texts))
        return total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)


def learn(documents: DataFrame, labels: DataFrame, label: str = "quality") -> Likeness:
    """Likeness to all documents labelled 1.

    The raw multinomial covers every text of ``documents``, the target every trusted one, and
    the threshold follows from the scores of all trusted documents. Without trusted documents
    all ratios are 0 and every document reaches the threshold.
    """
    trusted = labels.where(F.col(label) == 1).select("doc_id").distinct()
    # Labels grow with the corpus, so they are never copied to every executor to meet the texts.
    target = ngram_counts(documents.select("doc_id", "text").join(trusted.hint("merge"), "doc_id", "left_semi"))
    if not target.any():
        return Likeness(np.zeros(BUCKETS))
    raw = ngram_counts(documents)
    # The prior of a bucket is its share in the corpus, so unseen n-grams count little.
    share = (raw + 0.5) / (raw + 0.5).sum()
    model = Likeness(np.log((target + PRIOR * share) / (target.sum() + PRIOR)) - np.log(share))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([model.scores(c) for c in chunks(texts)] or [np.zeros(0)]))

    # Texts are scored where they lie; only ids and scores meet the labels.
    scored = documents.select("doc_id", score("text").alias("score")).join(trusted, "doc_id", "left_semi")
    tail, middle = scored.agg(
        F.percentile_approx("score", F.array(F.lit(TAIL), F.lit(0.5)), F.lit(10_000))).first()[0]
    # As far below the tail as the tail lies below the middle: good documents vary beyond those known.
    return Likeness(model.ratio, 2 * tail - middle)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of ``WINDOW`` words found twice or more in it."""
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(texts, np.int64)
    inside = owner[:n] == owner[WINDOW - 1:]
    grams = mixed(windows(hashes, WINDOW) + owner[:n].astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    ordered = np.sort(grams[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(hashes) + 1, np.int64)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, grams), len(twice) - 1)
        starts = np.flatnonzero(inside & (twice[at] == grams))
        np.add.at(change, starts, 1)
        np.add.at(change, starts + WINDOW, -1)
    return np.bincount(owner, np.cumsum(change)[:-1] > 0, minlength=texts).astype(np.int64)


def measures(texts: list[str], model: Likeness) -> pd.DataFrame:
    """Counts, likeness score and verdict of each text."""
    hashes, bounds = word_hashes(texts)
    rows = []
    for text in texts:
        data = text.encode()
        lines = [line for line in text.split("\n") if line.strip(WHITE)]
        white = len(data) - len(data.translate(None, _WHITE))
        rows.append((len(text) - white, len(data) - len(data.translate(None, _SYMBOLS)), len(lines) - len(set(lines))))
    counts = pd.DataFrame(rows, columns=["word_chars", "n_symbols", "n_dup_lines"], dtype="int64")
    out = counts.assign(n_words=np.diff(bounds), n_repeat_words=_repeated_words(hashes, bounds),
                        score=model.scores(texts))
    failed = (out["n_words"] < LEAST_WORDS) | (100 * out["n_repeat_words"] > MOST_REPEATED * out["n_words"])
    return out.assign(base_failed=failed, kept=~failed & (out["score"] >= model.threshold))[list(_MEASURES)]


_MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "score": "double"}


def measured(model: Likeness, text: str = "text") -> Column:
    """The measures of the column ``text`` as one struct (null text: no words)."""
    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in _MEASURES.items()))
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([measures(c, model) for c in chunks(texts)] or [measures([], model)], ignore_index=True)

    return found(F.col(text))


def with_measures(df: DataFrame, model: Likeness, text: str = "text") -> DataFrame:
    """``df`` with the measures of ``text`` as columns; columns of the same names are replaced."""
    hold = free_name(df, "measures")
    return (df.drop(*_MEASURES).withColumn(hold, measured(model, text))
            .select("*", *[F.col(hold)[name].alias(name) for name in _MEASURES]).drop(hold))


def without_poor(df: DataFrame, model: Likeness, text: str = "text") -> DataFrame:
    """The rows of ``df`` whose text is kept, columns unchanged."""
    hold = free_name(df, "measures")
    return df.withColumn(hold, measured(model, text)).where(F.col(hold)["kept"]).drop(hold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document; documents labelled of good quality are the trusted ones."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn(documents, read_table(spark, folder, "labels"))
    return with_measures(documents, model).select(
        "doc_id", *_MEASURES)
