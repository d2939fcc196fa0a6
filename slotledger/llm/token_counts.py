"""Token counts of whole texts under a public byte-pair vocabulary.

Pairs are merged rank-synchronously: all new distinct pieces of a batch lie in one ragged
array of symbols, every round merges the lowest-ranked pair of each piece at once, and the
symbols that survive are counted. Equal pieces are merged once per Python worker.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.pretokens import Pieces
from slotledger.llm.text import chunks, read_table

#: A document above this many tokens is marked as over the limit.
TOKEN_LIMIT = 2048

_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PairMerger:
    """The merge table of a byte-pair vocabulary as sorted arrays."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = np.array([ids[letters[b]] for b in range(256)], np.int64)
        self.final = np.array([ids[letters[b] + suffix] for b in range(256)], np.int64)
        self.size = len(ids)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Surviving symbols of all pieces, in order, and the number of them for each piece."""
        lengths = np.array([len(p) for p in pieces], np.int64)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[data]
        last = np.cumsum(lengths)[lengths > 0] - 1
        symbols[last] = self.final[data[last]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        place = np.arange(len(symbols))
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), _NO_RANK)
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
            rank[:-1][hit] = self.ranks[at[hit]]
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(heads, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, heads), sizes)
            ended = lowest == _NO_RANK
            if ended.any():
                done.append((place[ended], owner[ended], symbols[ended]))
            chosen = (rank == lowest) & ~ended
            # In a run such as "aaa" the pair overlaps itself: every second one is merged.
            spots = np.flatnonzero(chosen)
            if len(spots):
                begins = np.append(True, np.diff(spots) > 1)
                run_start = spots[np.flatnonzero(begins)][np.cumsum(begins) - 1]
                spots = spots[(spots - run_start) % 2 == 0]
                symbols[spots] = self.merged[rank[spots]]
            stays = ~ended
            stays[spots + 1] = False
            symbols, owner, place = symbols[stays], owner[stays], place[stays]
        if not done:
            return np.zeros(0, np.int64), np.zeros(len(pieces), np.int64)
        places, owners, left = (np.concatenate(x) for x in zip(*done))
        return left[np.argsort(places)], np.bincount(owners, minlength=len(pieces))


def prepared(text: str) -> str:
    """The text composed (NFC) and in lower case, each letter on its own."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@functools.lru_cache(maxsize=2)
def _counter(vocabulary: str) -> Pieces:
    """The piece index of one vocabulary, kept by the Python worker across batches."""
    merger = PairMerger(vocabulary)
    specials = {t["content"] for t in json.loads(vocabulary)["added_tokens"]}

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        counts = merger.merge([p.encode() for p in pieces])[1]
        counts[[i for i, p in enumerate(pieces) if p in specials]] = 1
        return counts, counts[:0]

    return Pieces(encode, specials, keep_space=False, prepare=prepared)


def count_tokens(texts: list[str], vocabulary: str) -> np.ndarray:
    """Tokens of each text, special strings inside texts counted as the single token they name."""
    pieces = _counter(vocabulary)
    index, bounds = pieces.rows(texts)
    total = np.zeros(len(index) + 1, np.int64)
    np.cumsum(pieces.lengths.data[index], out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def with_token_counts(df: DataFrame, vocabulary: str, column: str = "n_tokens", text: str = "text") -> DataFrame:
    """``df`` with the number of tokens of ``text`` (null: 0) in ``column``.

    ``vocabulary`` is the content of a tokenizer's JSON file: lower-casing, pieces of letters,
    single digits or signs, and a mark at the end of words. No text is cut or padded.
    """
    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        parts = [count_tokens(chunk, vocabulary) for chunk in chunks(texts)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return df.withColumn(column, counted(F.col(text)))


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence.

    A null text counts as empty. Repeated rows are counted one by one.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = with_token_counts(documents, read_vocabulary("word_bpe_49k.json", tokenizers))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
