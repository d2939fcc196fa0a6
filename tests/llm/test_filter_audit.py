"""The filter audit against a plain count over all orders."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from slotledger.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the tests: all white space, scripts, words longer than a comparison step, odd symbols.
ODD = [None, "", " \n\t\x0b\x0c\r", "a b a b", "É́ ß 漢字🎉 " * 30, "ABC " * 70, "x" * 300 + " " + "x" * 299 + "y " + "x" * 300, "a|b",
       " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 30}" for i in range(60)), "#"]
SCHEMA = "doc_id long, text string, source string, part string, failed int"


def _fails(text, seen):
    words = WORD.findall(text)
    checks = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
              bool(re.search(r"[#$%&*|]", text)), text in seen)
    return "".join(letter for letter, fails in zip("ABCDE", checks) if fails)


def _by_hand(rows, labels):
    """Every count of every step, one document at a time."""
    seen, kinds = set(), []
    for doc_id, text, source in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        kinds.append((source or "", _fails(text or "", seen), labels.get(doc_id, (0, 0))))
        seen.add(text or "")
    out = {}
    for part in {k[0] for k in kinds}:
        own = [k for k in kinds if k[0] == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                left = [k for k in own if not set(k[1]) & set(order[:step - 1])]
                removed = [k for k in left if letter in k[1]]
                fails = sum(letter in k[1] for k in own)
                shapley[letter] += len(removed)
                out[part, "".join(order), step] = (
                    len(left) - len(removed), len(removed), fails - len(removed), sum(k[1] == letter for k in own),
                    sum(k[2][0] == 1 for k in removed), sum(k[2][1] == 1 for k in removed))
        for (p, order, step), counts in list(out.items()):
            if p == part:
                out[p, order, step] = (*counts[:6], shapley[order[step - 1]])
    return out


def test_audit_equals_a_count_by_hand(spark):
    rows = [(i, t, [None, "", "web", "web"][i % 4]) for i, t in enumerate(ODD + ODD[3:9])] + [(None, ODD[8], "web"), (5, ODD[5], "web")]
    labels = {1: (1, 0), 3: (0, 1), 8: (1, 1), 9: (1, None), 14: (None, 1)}
    documents = spark.createDataFrame([(*r, "clashes", 9) for r in rows], SCHEMA)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1), (8, 0, 0)], "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failure_counts(documents, marks)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _by_hand(rows, labels) and len(found) == 2 * 600
    assert filter_audit.interactions(filter_audit.failure_counts(documents.limit(0), marks)).count() == 0


@pytest.mark.parametrize("same_hash", [False, True])
def test_words_are_counted_even_if_all_hashes_agree(monkeypatch, same_hash):
    if same_hash:
        monkeypatch.setattr(filter_audit, "span_hashes", lambda values, starts, ends: np.zeros(len(starts), np.uint64))
    texts = [t or "" for t in ODD] + ["b a b"]
    got = filter_audit.measures(texts)
    assert got["distinct"].tolist() == [len(set(WORD.findall(t))) for t in texts]
    assert got["words"].tolist() == [len(WORD.findall(t)) for t in texts]
    assert got["points"].tolist() == [len(t) for t in texts]
    assert filter_audit.measures([]).empty
