"""Vectorised splitting of texts into the pieces that byte-pair encoders merge within.

The public tokenizer files split a text by a regular expression over letters, digits,
other signs and white space before they merge pairs. Here a whole chunk of texts is
split at once from an array of character classes, and equal pieces are found by hash, so
that each distinct piece is encoded once.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Sequence

import numpy as np
from tokenizers import Regex, normalizers

from slotledger.llm.text import span_hashes

SPACE, LETTER, DIGIT, OTHER, BREAK = range(5)

#: Letters after an apostrophe that split off together with it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

#: Pieces remembered by one Python worker; beyond it the memory starts afresh.
REMEMBERED = 600_000


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, as the tokenizers' own expressions see it."""
    table = np.full(0x110000, OTHER, np.uint8)
    points = [p for p in range(0x110000) if not 0xD800 <= p < 0xE000]
    marked = "".join(map(chr, points))
    for pattern, sign in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", " ")):
        marked = normalizers.Replace(Regex(pattern), sign).normalize_str(marked)
    signs = np.frombuffer(marked.encode("utf-32-le"), np.uint32)
    points = np.array(points)
    for sign, kind in (("a", LETTER), ("1", DIGIT), (" ", SPACE)):
        table[points[signs == ord(sign)]] = kind
    return table


def split(segments: Sequence[str], atomic: Sequence[bool], keep_space: bool,
          ) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of all segments at once.

    With ``keep_space``, one space joins the piece after it, digits stay together and
    white space yields pieces; otherwise white space is dropped and each digit stands
    alone. ``atomic`` segments are one piece each. Returns the joined text, the start, end
    and hash of each piece, and the bounds of each segment among the pieces.
    """
    joined = "\n".join(segments) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    kinds = character_classes()[codes]
    stops = np.cumsum([len(s) + 1 for s in segments]) - 1
    begins = np.concatenate(([0], stops[:-1] + 1))
    kinds[stops] = BREAK
    for i in np.flatnonzero(atomic):
        kinds[begins[i]:stops[i]] = LETTER
    first = np.ones(len(codes), bool)
    first[1:] = kinds[1:] != kinds[:-1]
    first[begins] = True
    runs = np.flatnonzero(first)
    after = np.append(runs[1:], len(codes))
    if keep_space:
        blank = (kinds[runs] == SPACE) & (kinds[np.minimum(after, len(codes) - 1)] != BREAK)
        last = after[blank] - 1
        first[last] = True
        first[last[codes[last] == 32] + 1] = False
    else:
        first[kinds == DIGIT] = True
    quote = runs[(codes[runs] == 39) & (after - runs == 1)]
    quote = quote[(kinds[quote + 1] == LETTER) & first[quote]]
    if len(quote):
        taken = np.zeros(len(quote), np.int64)
        for ending in ENDINGS:
            fits = taken == 0
            for k, letter in enumerate(ending, 1):
                at = np.minimum(quote + k, len(codes) - 1)
                fits &= codes[at] == ord(letter)
            taken[fits] = len(ending)
        quote, taken = quote[taken > 0], taken[taken > 0]
        first[quote + 1] = False
        first[quote + 1 + taken] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts[1:], len(codes))
    kept = kinds[starts] != BREAK
    if not keep_space:
        kept &= kinds[starts] != SPACE
    starts, ends = starts[kept], ends[kept]
    hashes = span_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends)
    return joined, starts, ends, hashes, np.searchsorted(starts, np.append(begins, len(codes)))


class Growing:
    """A NumPy array that is appended to."""

    def __init__(self, kind: type = np.int64):
        self.data, self.size = np.zeros(1 << 12, kind), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            self.data = np.concatenate((self.data[: self.size], np.zeros(max(end, self.size), self.data.dtype)))
        self.data[self.size:end] = values
        self.size = end


class Pieces:
    """Texts as rows of an index of distinct pieces, each encoded once.

    ``encode`` takes a list of new distinct pieces and returns the number of tokens of each
    and, where wanted, all their ids in a row. Piece ``i`` has ``lengths.data[i]`` tokens,
    whose ids start at ``offsets.data[i]`` of ``ids.data``. Special strings inside texts are
    pieces of their own. The index is dropped whenever it holds ``REMEMBERED`` pieces.
    """

    SLOTS = 1 << 20

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], specials: Sequence[str],
                 keep_space: bool, prepare: Callable[[str], str] = str):
        self.encode, self.keep_space, self.prepare = encode, keep_space, prepare
        self.specials = tuple(specials)
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) + ")")
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.lengths, self.offsets, self.ids = Growing(), Growing(), Growing(np.uint32)
        # A direct-mapped front of ``known``: most pieces are found in it without a loop.
        self.slot_hash = np.zeros(self.SLOTS, np.uint64)
        self.slot_index = np.full(self.SLOTS, -1)

    def rows(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The index of every piece of the texts, in order, and each text's bounds in it."""
        if len(self.known) > REMEMBERED:
            self.forget()
        segments: list[str] = []
        atomic: list[bool] = []
        owned = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            if any(s in text for s in self.specials):
                parts = self.cut.split(text)
                segments += [p if k % 2 else self.prepare(p) for k, p in enumerate(parts)]
                atomic += [k % 2 == 1 for k in range(len(parts))]
            else:
                segments.append(self.prepare(text))
                atomic.append(False)
            owned[i + 1] = len(segments)
        joined, starts, ends, hashes, bounds = split(segments, atomic, self.keep_space)
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        index = np.where(self.slot_hash[slots] == hashes, self.slot_index[slots], -1)
        missing = np.flatnonzero(index < 0)
        if len(missing):
            distinct, where, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            found = np.array([self.known.get(h, -1) for h in distinct.tolist()], np.int64)
            new = np.flatnonzero(found < 0)
            if len(new):
                at = missing[where[new]]
                lengths, ids = self.encode([joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
                found[new] = self.lengths.size + np.arange(len(new))
                self.known.update(zip(distinct[new].tolist(), found[new].tolist()))
                self.offsets.extend(self.ids.size + np.cumsum(lengths) - lengths)
                self.lengths.extend(lengths)
                self.ids.extend(ids)
            slots = (distinct & np.uint64(self.SLOTS - 1)).astype(np.int64)
            self.slot_hash[slots], self.slot_index[slots] = distinct, found
            index[missing] = found[back]
        return index, bounds[owned]
