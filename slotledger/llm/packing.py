"""Packing of tokenised documents into training sequences by vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the sum of
squared piece lengths, the work of attention that stays within a document). A piece goes to
the open sequence that fits under all three and suits it best, by the smallest weighted norm
of what would be left or by the largest weighted dot product of need and room.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.pretokens import Pieces
from slotledger.llm.text import chunks, read_table
from slotledger.llm.token_counts import read_vocabulary

SEQUENCE_TOKENS = 2048
#: The id written after every document.
SEPARATOR = 0
#: Pieces considered together, longest first.
BLOCK = 16_384


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each kind of room counts when choosing."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "norm"


class Packer:
    """Open sequences of one task; ``place`` packs a block of piece lengths into them.

    Sequences left open by one block take pieces of the next. At most ``BLOCK`` of them,
    those with the most room, are carried on, so memory is bounded; no piece is dropped.
    """

    def __init__(self, capacity: Capacity):
        if capacity.rule not in ("norm", "dot"):
            raise ValueError("rule must be 'norm' or 'dot'")
        self.capacity = capacity
        self.full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
        self.weights = np.array(capacity.weights)
        self.room, self.ids, self.opened = np.zeros((3, 0)), np.zeros(0, np.int64), 0

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence of each piece and the piece's place in it."""
        lengths = lengths.astype(np.int64)
        if len(lengths) and (lengths.max() > self.capacity.tokens or lengths.max() ** 2 > self.capacity.attention):
            raise ValueError("a piece is larger than a whole sequence")
        n = self.room.shape[1]
        room = np.concatenate((self.room, np.zeros((3, len(lengths)))), axis=1)
        ids = np.concatenate((self.ids, np.zeros(len(lengths), np.int64)))
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        scale = self.weights / self.full**2
        for i in np.argsort(-lengths, kind="stable").tolist():
            length = float(lengths[i])
            need = (length, 1.0, length * length)
            fits = np.flatnonzero(room[0, :n] >= length)
            if len(fits):
                left = room[:, fits]
                fit = (left[1] >= 1) & (left[2] >= need[2])
                if self.capacity.rule == "norm":
                    score = sum(w * (r - x) ** 2 for w, r, x in zip(scale, left, need))
                else:
                    score = -sum(w * r * x for w, r, x in zip(scale, left, need))
                score[~fit] = np.inf
                best = int(score.argmin())
                at = int(fits[best]) if fit[best] else n
            else:
                at = n
            if at == n:
                room[:, n], ids[n] = self.full, self.opened
                self.opened, n = self.opened + 1, n + 1
            sequence[i], offset[i] = ids[at], self.full[0] - room[0, at]
            room[0, at] -= need[0]
            room[1, at] -= need[1]
            room[2, at] -= need[2]
        open_ = np.flatnonzero((room[:, :n] >= 1).all(axis=0))
        if len(open_) > BLOCK:
            open_ = open_[np.argsort(-room[0, open_], kind="stable")[:BLOCK]]
        self.room, self.ids = room[:, open_], ids[open_]
        return sequence, offset


def pack(pieces: DataFrame, order: list[str], capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` for their column ``length``.

    Pieces are dealt out by a hash of the ``order`` columns and packed within each task, in
    blocks of ``BLOCK``: each task leaves at most a few sequences part-filled. Sorting by
    ``order`` first makes a repeated task give the same sequences.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = ", ".join(f"`{c}` {pieces.schema[c].dataType.simpleString()}" for c in columns)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, held, first = Packer(capacity), [], TaskContext.get().partitionId() << 40

        def flush() -> pd.DataFrame:
            block = pd.concat(held, ignore_index=True)
            sequence, offset = packer.place(block["length"].to_numpy())
            return block.assign(sequence_id=sequence + first, offset=offset)

        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                held.append(batch.iloc[start:start + BLOCK])
                if sum(map(len, held)) >= BLOCK:
                    yield flush()
                    held.clear()
        if held:
            yield flush()

    dealt = pieces.select(*columns).repartition(*order).sortWithinPartitions(*order)
    return dealt.mapInPandas(packed, f"{schema}, sequence_id long, offset long")


@functools.lru_cache(maxsize=2)
def _encoder(vocabulary: str) -> Pieces:
    """The library's tokenizer behind an index of distinct pieces, kept by the Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))

    return Pieces(encode, [t.content for t in tokenizer.get_added_tokens_decoder().values()], keep_space=True)


def token_ids(texts: list[str], vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, ``SEPARATOR`` after each, and the bounds of each text."""
    pieces = _encoder(vocabulary)
    index, bounds = pieces.rows(texts)
    lengths = pieces.lengths.data[index]
    before = np.zeros(len(index) + 1, np.int64)
    np.cumsum(lengths, out=before[1:])
    ids = pieces.ids.data[np.repeat(pieces.offsets.data[index] - before[:-1], lengths) + np.arange(before[-1])]
    ends = before[bounds]
    return np.insert(ids, ends[1:], SEPARATOR), ends + np.arange(len(texts) + 1)


def cut_documents(documents: DataFrame, vocabulary: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    A document longer than ``tokens`` is cut into whole pieces of that size, with the
    remainder first; all others stay whole. Null texts are empty and hold the separator only.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for chunk in chunks(batch["text"]):
                ids, bounds = token_ids(chunk, vocabulary)
                sizes = np.diff(bounds)
                pieces = -(-sizes // tokens)
                number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = np.repeat(sizes - (pieces - 1) * tokens, pieces)
                start = np.where(number == 0, 0, first + (number - 1) * tokens)
                length = np.where(number == 0, first, tokens)
                begin = np.repeat(bounds[:-1], pieces) + start
                data = memoryview(ids.astype("<u4", copy=False)).cast("B")
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                owner = batch["doc_id"].to_numpy()[done:done + len(chunk)]
                done += len(chunk)
                yield pd.DataFrame({"doc_id": np.repeat(owner, pieces), "piece": number.astype(np.int32),
                                    "start": start, "length": length, "ids_crc32": sums})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_texts(documents: DataFrame, vocabulary: str, capacity: Capacity = Capacity()) -> DataFrame:
    """The pieces of ``documents`` and the place of each in a training sequence.

    Repeated rows are packed once each; an empty table gives no rows.
    """
    return pack(cut_documents(documents, vocabulary, capacity.tokens), ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of ``SEQUENCE_TOKENS`` tokens."""
    return pack_texts(read_table(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json", tokenizers))
