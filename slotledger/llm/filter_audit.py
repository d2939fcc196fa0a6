"""How text filters overlap: what each removes in every order in which they can be applied.

A finite-state pass over the bytes of the texts tells where words start and end and counts code
points, capitals and symbols; the word spans go into a hash table that compares bytes before it
takes two words for the same. Each document is thus reduced to one bit per filter, and all orders
are worked out from the number of documents with each combination of bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.text import WHITE, chunks, mixed, read_table, span_hashes
from slotledger.session import checkpoint_dir

#: The filters: too few words, too few different words, too many capitals, forbidden symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

#: What the transducer says about a byte; a byte after the last one of a word ends the word.
STARTS, ENDS, POINT, CAPITAL, SYMBOL = (1 << i for i in range(5))
OUTSIDE, INSIDE = 0, 1

_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
#: Keeps the first n bytes of eight.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Bytes of a word that are compared eight at a time; longer words are compared whole.
_SHORT = 64


@dataclass(frozen=True)
class Rules:
    """Limits of the filters; percentages are of words and of code points."""

    least_words: int = 50
    least_distinct: int = 65
    most_capitals: int = 5
    symbols: str = "#$%&*|"

    def transducer(self) -> tuple[np.ndarray, np.ndarray]:
        """The next state for each byte, and the action for each state and byte.

        The next state depends on the byte alone, so a whole text runs through at once.
        """
        white = np.isin(np.arange(256), list(WHITE.encode()))
        state = np.where(white, OUTSIDE, INSIDE).astype(np.uint8)
        action = np.zeros((2, 256), np.uint8)
        action[OUTSIDE, ~white] |= STARTS
        action[INSIDE, white] |= ENDS
        # Bytes 128 to 191 continue a code point, all others begin one.
        action[:, (np.arange(256) & 0xC0) != 0x80] |= POINT
        action[:, ord("A"):ord("Z") + 1] |= CAPITAL
        action[:, list(self.symbols.encode("ascii"))] |= SYMBOL
        return state, action


def _same_bytes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a[i]`` and ``b[i]`` are equal; ``data`` has eight more bytes at its end."""
    same = sizes[a] == sizes[b]
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    for done in range(0, _SHORT, 8):
        left = np.flatnonzero(same & (sizes[a] > done))
        if not len(left):
            return same
        x, y = eights[starts[a[left]] + done], eights[starts[b[left]] + done]
        same[left] = (x ^ y) & _FIRST[np.minimum(sizes[a[left]] - done, 8)] == 0
    for i in np.flatnonzero(same & (sizes[a] > _SHORT)):
        x, y, size = starts[a[i]], starts[b[i]], sizes[a[i]]
        same[i] = np.array_equal(data[x:x + size], data[y:y + size])
    return same


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Different words of each text, from one open-addressed table for all of them.

    All words are inserted at once: those that find another text's or another word's entry in
    their slot try the next slot in the next pass. ``data`` has eight more bytes at its end.
    """
    hashes = mixed(span_hashes(_BYTE_VALUES[data], starts, ends) + owner.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    sizes = ends - starts
    bits = max(4, (2 * len(starts)).bit_length())
    slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    table = np.full(1 << bits, -1)
    new = np.zeros(len(starts), bool)
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slots[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        holder = table[at]
        new[waiting] = holder == waiting
        waiting, holder = waiting[holder != waiting], holder[holder != waiting]
        same = (hashes[waiting] == hashes[holder]) & (owner[waiting] == owner[holder])
        same[same] = _same_bytes(data, starts, sizes, waiting[same], holder[same])
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & (len(table) - 1)
    return np.bincount(owner[new], minlength=texts)


def measures(texts: list[str], rules: Rules = Rules()) -> pd.DataFrame:
    """``words, distinct, capitals, points, symbols`` of each text."""
    encoded = [t.encode() for t in texts]
    # One line feed ends each text, so that no word reaches into the next.
    data = np.frombuffer(b"\n".join([*encoded, bytes(8)]), np.uint8)
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    read = data[:begins[-1]]
    state, action = rules.transducer()
    before = np.zeros(len(read), np.uint16)
    before[1:] = state[read[:-1]]
    found = action.ravel()[before * np.uint16(256) + read]
    starts, ends = np.flatnonzero(found & STARTS), np.flatnonzero(found & ENDS)
    bounds = np.searchsorted(starts, begins)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))

    def count(what: int) -> np.ndarray:
        return np.add.reduceat((found & what) > 0, begins[:-1], dtype=np.int64) if texts else np.zeros(0, np.int64)

    return pd.DataFrame({
        "words": np.diff(bounds), "distinct": distinct_words(data, starts, ends, owner, len(texts)),
        "capitals": count(CAPITAL), "points": count(POINT) - 1, "symbols": count(SYMBOL)})


def failures(text: Column, rules: Rules = Rules()) -> Column:
    """One bit for each filter that judges a text alone and that this text fails (null: empty)."""
    def failed(texts: list[str]) -> pd.Series:
        m = measures(texts, rules)
        fails = (m["words"] < rules.least_words, 100 * m["distinct"] < rules.least_distinct * m["words"],
                 100 * m["capitals"] > rules.most_capitals * m["points"], m["symbols"] > 0)
        return sum(f.astype("int32") * (1 << i) for i, f in enumerate(fails))

    @F.pandas_udf("int")
    def found(values: pd.Series) -> pd.Series:
        return pd.concat([failed(c) for c in chunks(values)] or [pd.Series([], dtype="int32")], ignore_index=True)

    return found(text)


def failure_counts(documents: DataFrame, labels: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Documents by source and failed filters: ``part, failed, n, good, toxic``.

    ``failed`` has a bit for each letter of ``FILTERS``. ``good`` and ``toxic`` count those
    labelled so. Of rows with the same text, null and empty alike, the one with the smallest id is
    the original and all others fail as copies, also rows that repeat an id; rows without an id
    come last. A null source counts as an empty one. Repeated labels of an id count if any is 1.
    """
    checkpoint_dir(documents.sparkSession)
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = (documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                               F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), failures(text, rules).alias("failed"))
              .join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]).checkpoint())
    # Every row counts as a copy at first; then the original of each text is moved over.
    kind = ["part", "failed", "good", "toxic"]
    originals = judged.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *kind)).alias("o")).select("o.*")
    moves = F.explode(F.array(F.struct(F.lit(0).alias("copy"), F.lit(1).alias("n")),
                              F.struct(F.lit(COPY).alias("copy"), F.lit(-1).alias("n"))))
    counted = judged.select(*kind, F.lit(COPY).alias("copy"), F.lit(1).alias("n")).unionByName(
        originals.select(*kind, moves.alias("move")).select(*kind, "move.*"))
    return counted.groupBy("part", (F.col("failed") + F.col("copy")).alias("failed")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def _orders() -> pd.DataFrame:
    """Every step of every order, with the filter's bit and the bits of those before it."""
    rows = []
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            rows.append(("".join(order), step, bit, before))
            before |= bit
    return pd.DataFrame(rows, columns=["filter_order", "step", "bit", "before"])


def interactions(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, from the result of ``failure_counts``.

    Returns for every part, order and step: ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed earlier), ``unique_fails`` (failing its filter only),
    ``good_lost`` and ``toxic_lost`` (removed by it and labelled so), and ``shapley``, what its filter
    removes summed over all orders. No documents give no rows.
    """
    by_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("counts"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def worked_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders, mask = _orders(), np.arange(1 << len(FILTERS))[:, None]
        bit, before = orders["bit"].to_numpy(), orders["before"].to_numpy()
        fails, gone = (mask & bit) > 0, (mask & before) > 0
        for batch in batches:
            for part, rows in batch.itertuples(index=False):
                n, good, toxic = np.zeros((3, len(mask)), np.int64)
                for row in rows:
                    n[row["failed"]], good[row["failed"]], toxic[row["failed"]] = row["n"], row["good"], row["toxic"]
                removed = n @ (fails & ~gone)
                out = [n @ ~(fails | gone), removed, n @ (fails & gone), n[bit], good @ (fails & ~gone), toxic @ (fails & ~gone),
                       np.bincount(bit, removed)[bit].astype(np.int64)]
                yield pd.DataFrame({"part": part, "filter_order": orders["filter_order"], "step": orders["step"]} | dict(zip(names, out)))

    return by_part.mapInPandas(worked_out, f"part string, filter_order string, step int, {', '.join(f'{c} long' for c in names)}")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the five filters share the removed documents of each source, in all 120 orders."""
    documents = read_table(spark, folder, "documents")
    return interactions(failure_counts(documents, read_table(spark, folder, "labels")))
