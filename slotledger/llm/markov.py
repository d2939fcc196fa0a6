"""Text scores under a hidden Markov language model trained on the corpus.

Hidden states emit word classes: each frequent word is a class, and other words share classes
by their last letters. Within a class a word has its smoothed share of the class's count.
Baum-Welch trains the states: every task adds up expected counts over its texts, Spark sums
them, and the driver sees only the model. A scaled forward recursion over the whole text then
gives its exact likelihood. Word counts of the corpus grow with it, so they stay in a table
that texts are joined with; only a bounded list of the most frequent words travels.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.text import chunks, part_of, read_table
from slotledger.session import checkpoint_dir

STATES, ROUNDS = 6, 4
#: Words that are a class of their own, classes of the other words, and words whose counts travel with the model.
FREQUENT, ENDINGS, LISTED = 8_192, 512, 150_000
#: In training, the words of a text are taken in runs of this many, side by side.
RUN = 256
#: Characters of text handled at once, and distinct words that a task counts before it hands them on.
TEXT_CHARS, HELD_WORDS = 6_000_000, 400_000
#: Added to each word's count.
SMOOTH = 0.5


def words_of(text: str) -> list[bytes]:
    """Words between white space, with A to Z in lower case."""
    return text.encode().lower().split()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word, n`` over all texts; tasks add up their own words before the shuffle."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update(words_of(text))
                if len(held) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    return (documents.select("text").where("text IS NOT NULL").mapInPandas(counted, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class Words:
    """Listed words with counts, most frequent first, and what is known of all others."""

    listed: list[bytes]
    counts: np.ndarray
    texts: int
    total: int
    types: int
    class_norm: np.ndarray
    _index: dict | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_index": None}

    @property
    def classes(self) -> int:
        return FREQUENT + ENDINGS + 1

    @property
    def norm(self) -> float:
        """log10 of what a smoothed count is divided by."""
        return math.log10(self.total + SMOOTH * (self.types + 1))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Place in the list (-1: not listed) and class of every token, the bounds of each text, and all words.

        Each text ends with one more token, the end, whose place is -2.
        """
        if self._index is None:
            self._index = {word: i for i, word in enumerate(self.listed)}
        words, bounds = [], [0]
        for text in texts:
            words += words_of(text)
            words.append(b" ")
            bounds.append(len(words))
        places = np.fromiter(map(self._index.get, words, repeat(-1)), np.int64, len(words))
        bounds = np.array(bounds)
        places[bounds[1:] - 1] = -2
        kinds = np.where(places >= 0, places, 0)
        other = np.flatnonzero((places >= FREQUENT) | (places == -1))
        kinds[other] = [FREQUENT + zlib.crc32(words[i][-2:]) % ENDINGS for i in other.tolist()]
        kinds[bounds[1:] - 1] = self.classes - 1
        return places, kinds, bounds, words


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The words from some count on, at most ``limit``.

    The least count follows from how many words there are on each step of a logarithmic scale,
    so only the words asked for leave Spark, however many partitions there are.
    """
    step = F.floor(F.log2("n") * 16)
    steps = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).toPandas()
    fitting = steps["step"][steps["count"].cumsum() <= limit]
    return counts.where(step >= int(fitting.min()) if len(fitting) else F.lit(False))


def learn_words(documents: DataFrame) -> tuple[DataFrame, Words]:
    """The table of all word counts, and the bounded part of it that travels with a model."""
    counts = word_counts(documents).checkpoint()
    texts = documents.count()
    top = most_frequent(counts, LISTED).toPandas().sort_values(["n", "word"], ascending=[False, True])
    listed = [bytes(w) for w in top["word"]]
    ending = F.crc32(F.substring(F.col("word"), -2, 2)) % ENDINGS
    sums = counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    norm = np.full(ENDINGS, SMOOTH)
    norm[sums["ending"].to_numpy(np.int64)] += sums["n"] + SMOOTH * sums["types"]
    for word, n in zip(listed[:FREQUENT], top["n"]):  # these have classes of their own
        norm[zlib.crc32(word[-2:]) % ENDINGS] -= n + SMOOTH
    return counts, Words(listed, top["n"].to_numpy(np.float64), texts, int(sums["n"].sum()) + texts,
                         int(sums["types"].sum()) + (texts > 0), np.log10(np.maximum(norm, SMOOTH)))


@dataclass
class Model:
    """Start, transition (from, to) and emission (class, state) probabilities."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def likelihood(self, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence of classes, all sequences advanced together."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        begins, out = bounds[:-1][order], np.zeros(len(sizes))
        active = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
        state = np.broadcast_to(self.start, (len(sizes), len(self.start)))
        for t, n in enumerate(active.tolist()):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[kinds[begins[:n] + t]]
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            out[:n] += np.log10(scale)
        return out[np.argsort(order)]

    def expected(self, kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions over all texts, one after the other in one array.

        Texts advance side by side in runs of ``RUN`` words, each of which opens and closes with
        what the rest of its text implies, so the result is that of undivided texts.
        """
        runs = -(-np.diff(bounds) // RUN)
        firsts = np.cumsum(runs) - runs
        begins = np.repeat(bounds[:-1] - firsts * RUN, runs) + np.arange(runs.sum()) * RUN
        sizes = np.minimum(RUN, np.repeat(bounds[1:], runs) - begins)
        before, opening, closing = self._edges(kinds, begins, sizes, firsts, runs)
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[order], sizes[order]
        before, opening, closing = before[order], opening[order], closing[order]
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left").tolist()
        forward, scales = [], []
        for t, n in enumerate(active):
            state = (forward[-1][:n] @ self.move if t else opening) * self.emit[kinds[begins[:n] + t]]
            scales.append(state.sum(axis=1, keepdims=True))
            forward.append(state / scales[-1])
        moves, shares = np.zeros_like(self.move), np.zeros((len(kinds), len(self.start)))
        back = closing[:0]
        for t in range(len(active) - 1, -1, -1):
            n, ended = active[t], len(back)
            if ended < n:
                last = closing[ended:n]
                back = np.concatenate((back, last / (forward[t][ended:] * last).sum(axis=1, keepdims=True)))
            shares[begins[:n] + t] = forward[t] * back
            ahead = self.emit[kinds[begins[:n] + t]] * back / scales[t]
            moves += (forward[t - 1][:n] if t else before).T @ ahead
            back = ahead @ self.move.T
        emits = np.stack([np.bincount(kinds, s, minlength=len(self.emit)) for s in shares.T], axis=1)
        return np.concatenate((shares[bounds[:-1]].sum(axis=0), (self.move * moves).ravel(), emits.ravel()))

    def _edges(self, kinds: np.ndarray, begins: np.ndarray, sizes: np.ndarray, firsts: np.ndarray,
               runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What each run takes from its text: the states before it (0 at a text's start), the
        states expected for its first word, and how likely each last state makes all that follows.
        """
        before = np.zeros((len(begins), len(self.start)))
        opening, closing = np.tile(self.start, (len(begins), 1)), np.ones_like(before)
        divided = np.flatnonzero(np.repeat(runs, runs) > 1)
        if len(divided):
            through = np.zeros((len(begins), *self.move.shape))
            through[divided] = self._through(kinds, begins[divided], sizes[divided])
        for k in range(1, runs.max(initial=0)):
            at = firsts[runs > k] + k
            state = (opening[at - 1, None] @ through[at - 1])[:, 0]
            before[at] = state / state.sum(axis=1, keepdims=True)
            opening[at] = before[at] @ self.move
        for k in range(runs.max(initial=0) - 1, 0, -1):
            at = firsts[runs > k] + k
            ahead = (through[at] @ closing[at, :, None])[..., 0] @ self.move.T
            closing[at - 1] = ahead / ahead.sum(axis=1, keepdims=True)
        return before, opening, closing

    def _through(self, kinds: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each run, how states at its first word lead to states at its last, up to a factor."""
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = begins[order], sizes[order]
        # By first state, run and last state: long rows for numpy.
        out = np.eye(len(self.start))[:, None] * self.emit[kinds[begins]]
        for t in range(1, sizes[0]):
            n = np.searchsorted(-sizes, -t, side="left")
            step = out[:, :n] @ self.move
            step *= self.emit[kinds[begins[:n] + t]]
            if t % 8 == 0:  # long before the numbers get too small
                step /= step.sum(axis=(0, 2))[:, None]
            if n == len(begins):
                out = step
            else:
                out[:, :n] = step
        out /= out.sum(axis=(0, 2))[:, None]
        return out.transpose(1, 0, 2)[np.argsort(order)]


def _first_model(words: Words) -> Model:
    """States that stay for a while and differ a little in every class, the same on each run."""
    draw = np.random.default_rng(11)
    counts = np.full(words.classes, 1.0)
    counts[:min(FREQUENT, len(words.listed))] += words.counts[:FREQUENT]
    counts[FREQUENT:-1] += 10 ** words.class_norm
    counts[-1] += words.texts
    emit = counts[:, None] * draw.uniform(0.5, 1.5, (len(counts), STATES))
    move = np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1))
    return Model(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=0))


def train(documents: DataFrame, words: Words, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all texts, which are turned into word classes once and stored for all rounds.

    A task sends one array of the model's size, in slices that Spark sums.
    """
    model, slice_ = _first_model(words), 2_048
    prior = model.emit.mean(axis=1, keepdims=True)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk in chunks(batch["text"], TEXT_CHARS // 4):
                _, kinds, bounds, _ = words.encode(chunk)
                yield pd.DataFrame({"kinds": [kinds.astype(np.int16).tobytes()], "bounds": [bounds.astype(np.int64).tobytes()]})

    if words.texts:
        sequences = documents.select("text").mapInPandas(encoded, "kinds binary, bounds binary").checkpoint()
    for _ in range(rounds if words.texts else 0):
        def gathered(batches: Iterator[pd.DataFrame], model: Model = model) -> Iterator[pd.DataFrame]:
            total = 0.0
            for batch in batches:
                for kinds, bounds in zip(batch["kinds"], batch["bounds"]):
                    total = total + model.expected(np.frombuffer(kinds, np.int16).astype(np.int64), np.frombuffer(bounds, np.int64))
            if isinstance(total, np.ndarray):
                parts = [total[i:i + slice_].astype(np.float32) for i in range(0, len(total), slice_)]
                yield pd.DataFrame({"slice": range(len(parts)), "sums": parts})

        def added(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"slice": [key[0]], "sums": [np.sum(np.stack(parts["sums"]), axis=0, dtype=np.float64)]})

        rows = (sequences.mapInPandas(gathered, "slice int, sums array<float>")
                .groupBy("slice").applyInPandas(added, "slice int, sums array<double>").toPandas())
        sums = np.concatenate(rows.sort_values("slice")["sums"].to_list())
        start, move = sums[:STATES] + 1, sums[STATES:STATES * (STATES + 1)].reshape(STATES, STATES) + 1
        emit = sums[STATES * (STATES + 1):].reshape(-1, STATES) + 50 * prior
        model = Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
    return model


def score_texts(documents: DataFrame, counts: DataFrame, words: Words, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every row of ``documents``.

    ``base_score`` takes each token by its smoothed share in the corpus. Null texts are empty
    and hold the end token only. Listed words are looked up in the task; the others of each
    text are joined with ``counts``.
    """
    log_counts = np.log10(np.concatenate((words.counts, [1, words.texts])) + SMOOTH)
    log_counts[-2], log_counts[-1] = log_counts[-1], 0.0  # places -2 (end) and -1 (joined later)
    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "word", "n"]

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch["text"], TEXT_CHARS):
                places, kinds, bounds, spelled = words.encode(chunk)
                found = np.add.reduceat(log_counts[places], bounds[:-1])
                shared = (kinds >= FREQUENT) & (kinds < words.classes - 1)
                inner = np.where(shared, log_counts[places] - words.class_norm[np.where(shared, kinds - FREQUENT, 0)], 0.0)
                score = model.likelihood(kinds, bounds) + np.add.reduceat(inner, bounds[:-1])
                known = np.add.reduceat(((places >= 0) | ((places == -2) & (words.texts > 0))).astype(np.int64), bounds[:-1])
                sizes = np.diff(bounds)
                part = batch.iloc[done:done + len(chunk)]
                rows = part["row"].to_numpy()
                done += len(chunk)
                # A key with a space is no word, so these rows meet no count and crowd no partition.
                yield pd.DataFrame({"row": rows, "doc_id": part["doc_id"].to_numpy(), "n_tokens": sizes, "n_known": known,
                                    "base": found - sizes * words.norm, "score": score,
                                    "word": [b" %d" % r for r in rows.tolist()], "n": 0})[names]
                missing = np.flatnonzero(places == -1)
                owner = np.searchsorted(bounds, missing, side="right") - 1
                rare = Counter(zip(rows[owner].tolist(), (spelled[i] for i in missing.tolist())))
                if rare:
                    row, word = zip(*rare)
                    yield pd.DataFrame({"row": row, "word": word, "n": list(rare.values())}).reindex(columns=names)

    parts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInPandas(
        scored, "row long, doc_id long, n_tokens long, n_known long, base double, score double, word binary, n long")
    count = F.coalesce("total", F.lit(0))
    rare = F.sum(F.col("n") * F.log10(count + SMOOTH))
    return (parts.join(counts.withColumnRenamed("n", "total"), "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.sum(F.when(count > 0, F.col("n")).otherwise(0))).alias("n_known"),
        (F.max("base") + rare).alias("base_score"), (F.max("score") + rare).alias("score")).drop("row"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document, learned from the four fifths that are not held out."""
    checkpoint_dir(spark)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(part_of("doc_id", 5) == 1, F.lit(False))
    learned = documents.where(~held_out)
    counts, words = learn_words(learned)
    scores = score_texts(documents, counts, words, train(learned, words))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(words.total).cast("long").alias("train_tokens"), "base_score", "score")
