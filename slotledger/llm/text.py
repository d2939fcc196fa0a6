"""Array helpers for whole texts: chunking, word hashing and small table readers.

The corpus operators work on Arrow batches of texts inside Spark tasks. Everything here
is vectorised over a chunk of texts, so that one Python call serves thousands of words,
and chunks are bounded by characters, so that memory does not follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of text handled at once (a longer single text is handled alone).
CHUNK_CHARS = 1 << 20

#: Words are runs of anything but these.
WHITE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(WHITE.encode())] = False

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``, through Spark's own readers."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def part_of(column: str, parts: int) -> Column:
    """crc32 of the value as text, modulo ``parts``: a fixed split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or the first variation of it that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


def chunks(texts: pd.Series, limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """The texts in order, as lists of at most ``limit`` characters; null becomes empty."""
    chunk, held = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if chunk and held + len(text) > limit:
            yield chunk
            chunk, held = [], 0
        chunk.append(text)
        held += len(text)
    if chunk:
        yield chunk


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a fixed bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 16), _MULTIPLIER if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]``, the same wherever the span stands.

    Differences of one running sum of ``value * m**position``, shifted back by the start.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values))[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * _power("down", len(values) + 1)[starts])


def word_hashes(texts: Sequence[str], fold_ascii: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the bounds of each text among them.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    encoded = [t.encode() for t in texts]
    joined = b" ".join(encoded) + b" "
    if fold_ascii:
        joined = joined.lower()
    data = np.frombuffer(joined, np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = _IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(e) + 1 for e in encoded], out=offsets[1:])
    return span_hashes(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive values (empty if there are fewer)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= np.uint64(_MULTIPLIER)
        out += hashes[k : n + k]
    return mixed(out)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int,
                    id_column: str = "doc_id") -> DataFrame:
    """``documents`` that carry a label, with it as column ``label``: about ``limit`` rows.

    Rows are picked by a hash of their id, the same on every run. Only ids and labels of
    the picked rows are broadcast, so their size follows ``limit``; texts stay in place.
    Columns returned: id, ``text``, ``label``.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
    share = min(1.0, limit / max(1, known.count()))
    picked = (known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30)))
              .groupBy(id_column).agg(F.max(label).cast("int").alias("label")))
    return documents.select(id_column, "text").join(F.broadcast(picked), id_column)
