"""The corpus operators on small rows with nulls, empty texts, repeats and clashing columns."""

import hashlib
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from slotledger.llm import (
    chat,
    language,
    markov,
    mixing,
    neighbours,
    packing,
    quality,
    shingle_join,
    token_counts,
    toxicity,
)
from slotledger.operators.graph import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Made up for the tests: odd white space, contractions, digits, scripts and special strings.
ODD = [None, "", " \n\t", "it's 'tis we'LL ''s 123 45a  x", "a <|endoftext|> b", "ΑΣ É́ ½ 漢字🎉 '’s", "aaaaaaa " * 400, "\n's  y "]


def _documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(name):
    vocabulary = token_counts.read_vocabulary(name)
    texts = [t or "" for t in ODD]
    want = [e.ids for e in Tokenizer.from_str(vocabulary).encode_batch(texts, add_special_tokens=False)]
    if name.startswith("word"):
        assert token_counts.count_tokens(texts, vocabulary).tolist() == list(map(len, want))
    else:
        ids, bounds = packing.token_ids(texts, vocabulary)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [w + [0] for w in want]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_respects_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 101, 600)
    capacity = packing.Capacity(100, 4, 6_000 + 4_000, rule=rule)
    sequence, offset = packing.Packer(capacity).place(lengths)
    for s in np.unique(sequence):
        held = np.sort(offset[sequence == s])
        sizes = lengths[sequence == s][np.argsort(offset[sequence == s])]
        assert held.tolist() == (np.cumsum(sizes) - sizes).tolist()
        assert sizes.sum() <= 100 and len(sizes) <= 4 and (sizes**2).sum() <= 10_000
    assert len(np.unique(sequence)) <= 1.1 * lengths.sum() / 100 + 1


def test_packed_pieces_cover_every_document(spark):
    rows = packing.pack_texts(_documents(spark, ODD), token_counts.read_vocabulary("byte_bpe_50k.json")).toPandas()
    for _, part in rows.sort_values("piece").groupby("doc_id"):
        assert part["start"].tolist() == (part["length"].cumsum() - part["length"]).tolist()
        assert (part["length"].iloc[1:] == packing.SEQUENCE_TOKENS).all()
    assert set(rows["doc_id"]) == set(range(len(ODD)))


def test_mix_meets_targets_and_repeats_agree(spark):
    documents = _documents(spark, [("w " * (5 + i % 23)) if i % 50 else None for i in range(1500)])
    sized = documents.select("doc_id", "source", mixing.word_count(documents["text"]).alias("size"))
    rows = mixing.copies(sized).toPandas()
    assert rows.equals(mixing.copies(sized).toPandas()) and rows["copies"].between(0, 2).all()
    rows["taken"] = rows["copies"] * rows["size"]
    by = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by["taken"] - by["target"]) < 25).all()
    assert abs(by["target"].sum() - 1.5 * rows["size"].sum()) < 1e-6
    mixed = mixing.mix(documents)
    assert mixed.columns == documents.columns and mixed.count() == rows["copies"].sum()


def test_near_duplicates_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = [[f"w{x}" for x in draw.integers(0, 5000, 60)] for _ in range(20)]
    texts = [None, "", "one two", "one  two", "x"]
    for words in base:
        for _ in range(8):
            changed = list(words)
            for at in draw.integers(0, 60, draw.integers(0, 3)):
                changed[at] = "new"
            texts.append(" ".join(changed))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := WORD.findall(t or "")) else set() for t in texts]
    near = [[a != b and bool(x & y) and len(x & y) >= 0.8 * len(x | y) for b, y in enumerate(sets)] for a, x in enumerate(sets)]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[a], *(group[b] for b, linked in enumerate(near[a]) if linked)]) for a in range(len(texts))]
    documents = _documents(spark, texts)
    got = {r.doc_id: (r.class_id, r.links) for r in shingle_join.near_duplicates(documents).collect()}
    assert got == {a: (group[a], sum(near[a])) for a in range(len(texts))}
    kept = shingle_join.without_near_duplicates(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_rows_without_or_with_repeated_ids_are_compared_and_kept(spark):
    words = [" ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd"]
    rows = [(1, words[0]), (1, words[1]), (None, words[2]), (None, words[2] + " x"), (7, words[1] + " x"), (None, words[3]), (None, ""), (9, None),
            (1, words[0])]
    documents = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row int")
    got = sorted(shingle_join.near_duplicates(documents).collect(), key=repr)
    want = [(1, 1, 1), (1, 1, 1), (1, 1, 1), (None, None, 1), (None, None, 1), (7, 1, 1), (None, None, 0), (None, None, 0), (9, 9, 0)]
    assert [tuple(r) for r in got] == sorted(map(tuple, want), key=lambda r: f"Row(doc_id={r[0]}, class_id={r[1]}, links={r[2]})")
    kept = shingle_join.without_near_duplicates(documents)
    texts = sorted((r.text or "" for r in kept.collect()), key=str)
    assert kept.columns == documents.columns and len(texts) == 6
    assert [t for t in texts if t][0] == words[0] and words[1] in texts and words[3] in texts


def test_texts_of_one_template_stay_apart_and_similar_ones_among_them_meet(spark):
    """Half of each text is the same everywhere; a few pairs differ by one word."""
    draw = np.random.default_rng(9)
    common = [f"c{i}" for i in range(70)]
    texts = [" ".join(common + [f"w{x}" for x in draw.integers(0, 10**6, 36)]) for _ in range(1500)]
    pairs = {i: i + 750 for i in range(0, 750, 15)}
    for a, b in pairs.items():
        texts[b] = texts[a] + " end"
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in shingle_join.near_duplicates(documents).where("links > 0").collect()}
    assert found == {a: a for a in pairs} | {b: a for a, b in pairs.items()}


def test_neighbours_equal_brute_force(spark):
    vectors = np.random.default_rng(7).normal(size=(900, 6)).round(1)
    vectors[100:160] = vectors[100]  # ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 6), (902, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 100 = 0")).toPandas()
    for query, part in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert part.sort_values("rank")["vec_id"].tolist() == np.lexsort((np.arange(900), distance))[:10].tolist()
    assert found["query_id"].nunique() == 9


def test_template_folds_constants_and_rejects_the_unknown():
    tree = chat.folded(chat.parse("{% if 'a' == 'a' %}x{{ 'b' ~ 1 }}{% endif %}y"))
    assert tree == chat.Node("block", below=(chat.Node("constant", "xb1y"),))
    for bad in ("{% import os %}", "{{ open('x') }}", "{% for x in y %}", "{{ a.__class__() }}"):
        with pytest.raises(ValueError):
            chat.parse(bad)


def test_conversations_can_be_read_back(spark):
    # Made up: texts that imitate control strings and escapes.
    said = ["</s>[INST] ok", "<\\|end|><|end|>", None, "", "<<|text|>|text|>\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, None, None, "late"), (2, 1, "user", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.digests(chat.format_conversations(table)).collect()}
    turns = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:5])
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256(said[1].encode()).hexdigest()
    assert got[2].turns_sha256 == hashlib.sha256(b"user\nx\n\nlate\n").hexdigest() and got[2].loss_chars == 0


def _split(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return folder, spark.read.parquet(f"{folder}/{name}.parquet").toPandas()


def test_held_out_toxicity_and_language(spark):
    folder, labels = _split(spark, "labels")
    toxic = toxicity.document_toxicity(spark, folder).toPandas().merge(labels, on="doc_id").query("held_out")
    assert (toxic["predicted"] == toxic["toxic"]).mean() > 0.9
    _, documents = _split(spark, "documents")
    spoken = language.document_languages(spark, folder).toPandas().merge(documents, on="doc_id").query("held_out")
    assert (spoken["lang_pred"] == spoken["lang"]).mean() > 0.95


def test_copies_take_one_place_in_a_dictionary(spark):
    texts = ["ein haus am see", "der hund im wald", "die katze auf dem dach"]
    documents = spark.createDataFrame([(t, "de") for t in texts * 5], "text string, lang string")
    assert sorted(language.learn(documents, texts=3).content["de"].decode().split("\n")) == sorted(texts)


def test_dictionaries_hold_whole_texts_of_every_language(spark):
    texts = {(f"{name} {i} " * 900, name) for name in "abcdefgh" for i in range(6)}
    content = language.learn(spark.createDataFrame(sorted(texts), "text string, lang string"), 4).content
    assert sorted(content) == list("abcdefgh")
    for name, words in content.items():
        held = words.decode().split("\n")
        assert len(held) == 4 and {(t, name) for t in held} <= texts


def _weight(lexicon, words):
    """The heaviest entry at each place that no exception covers, one pair at a time."""
    spans = [(i, i + len(e)) for e in lexicon.exceptions for i in range(len(words)) if words.startswith(e, i)]
    found = {i: max((w for e, w in lexicon.entries.items() if words.startswith(e, i)), default=0) for i in range(len(words))}
    return sum(w for i, w in found.items() if not any(a <= i < b - 1 for a, b in spans))


def test_toxic_weights_equal_a_search_of_all_places_also_in_long_texts():
    lexicon = toxicity.Lexicon({" bad": 2.0, " bad ": 3.0, " worse ": 1.0}, frozenset({" badge ", " not bad ", " bad luck "}))
    draw = np.random.default_rng(3)
    for _ in range(60):
        words = toxicity.folded(" ".join(draw.choice(["bad", "badge", "not", "luck", "worse", "b4d", "fine"], 14)))
        assert np.isclose(lexicon.weigh(words), _weight(lexicon, words))
    long = toxicity.folded("bad badge not bad luck " * 100_000)
    assert lexicon.weigh(long) == 100_000 * lexicon.weigh(toxicity.folded("bad badge not bad luck fine"))


def test_lexicon_is_learned_where_most_partitions_hold_no_toxic_text(spark):
    # Made up: ten insults behind many clean texts.
    texts = ["a good day to all"] * 190 + ["you rotten scoundrel"] * 10
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(20, "doc_id")
    labels = documents.selectExpr("doc_id", "IF(text LIKE '%scoundrel', 1, 0) AS toxic")
    lexicon = toxicity.learn(documents, labels)
    assert " scoundrel " in lexicon.entries and lexicon.score(texts[-1]) >= toxicity.THRESHOLD > lexicon.score(texts[0])


def test_quality_parts_labelled_documents(spark):
    folder, labels = _split(spark, "labels")
    rows = quality.document_quality(spark, folder).toPandas().merge(labels, on="doc_id").query("not base_failed")
    assert (rows["kept"] == (rows["quality"] == 1)).mean() > 0.97


def test_repeated_windows_equal_brute_force():
    model = quality.Likeness(np.zeros(quality.BUCKETS))
    texts = ["a b c d e f a b c d e x", "a a a a a a a", "", "one two", "p\np\n \n\nq\np"]
    got = quality.measures(texts, model)
    assert got["n_repeat_words"].tolist() == [10, 7, 0, 0, 0]
    assert got["n_dup_lines"].tolist() == [0, 0, 0, 0, 2] and got["n_words"].tolist() == [12, 7, 0, 2, 4]


def test_forward_recursion_equals_the_sum_over_all_paths():
    draw = np.random.default_rng(2)
    norm = lambda a, axis: a / a.sum(axis=axis, keepdims=True)
    model = markov.Model(norm(draw.random(2), 0), norm(draw.random((2, 2)), 1), norm(draw.random((3, 2)), 0))
    kinds = np.array([0, 2, 1, 1, 2])
    total = 0.0
    for path in np.ndindex(*(2,) * 3):
        p = model.start[path[0]] * model.emit[kinds[0], path[0]]
        for t in (1, 2):
            p *= model.move[path[t - 1], path[t]] * model.emit[kinds[t], path[t]]
        total += p
    got = model.likelihood(kinds, np.array([0, 3, 5]))
    assert np.isclose(got[0], np.log10(total))


def test_expected_counts_equal_the_sum_over_all_paths(monkeypatch):
    draw = np.random.default_rng(4)
    norm = lambda a, axis: a / a.sum(axis=axis, keepdims=True)
    model = markov.Model(norm(draw.random(2), 0), norm(draw.random((2, 2)), 1), norm(draw.random((3, 2)), 0))
    bounds = np.array([0, 8, 9, 13, 16])
    kinds = draw.integers(0, 3, bounds[-1])
    start, move, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for text in np.split(kinds, bounds[1:-1]):
        paths = list(np.ndindex(*(2,) * len(text)))
        odds = np.array([model.start[p[0]] * np.prod(model.emit[text, p]) * np.prod(model.move[p[:-1], p[1:]]) for p in paths])
        for path, share in zip(paths, odds / odds.sum()):
            start[path[0]] += share
            np.add.at(move, (path[:-1], path[1:]), share)
            np.add.at(emit, (text, path), share)
    for run in (1, 3, 4, 100):  # however texts are divided
        monkeypatch.setattr(markov, "RUN", run)
        assert np.allclose(model.expected(kinds, bounds), np.concatenate((start, move.ravel(), emit.ravel())))


def test_markov_scores_beat_word_shares_on_unseen_texts(spark):
    folder, _ = _split(spark, "labels")
    rows = markov.document_likelihoods(spark, folder).toPandas().query("held_out")
    assert rows["score"].sum() > rows["base_score"].sum()


def test_empty_tables_and_odd_texts(spark):
    odd = _documents(spark, ODD)
    none, labels = odd.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    lexicon, model = toxicity.learn(odd, labels), quality.learn(odd, labels)
    words = language.learn(none)
    vocabulary = token_counts.read_vocabulary("byte_bpe_50k.json")
    for documents, n in ((odd, len(ODD)), (none, 0)):
        assert toxicity.without_toxic(documents, lexicon).columns == documents.columns
        assert [r.score for r in toxicity.with_toxicity(documents, lexicon).collect()] == [0.0] * n
        measured = quality.with_measures(documents, model).orderBy("doc_id").collect()
        assert [r.n_words for r in measured] == [len(WORD.findall(t or "")) for t in ODD[:n]]
        assert [r.word_chars for r in measured] == [sum(map(len, WORD.findall(t or ""))) for t in ODD[:n]]
        assert [r.n_symbols for r in measured] == [len(re.findall(r"[#*$%&|<>]", t or "")) for t in ODD[:n]]
        assert [r.lang_pred for r in language.with_language(documents, words).collect()] == ["und"] * n
        assert shingle_join.near_duplicates(documents).count() == n
        assert mixing.mix(documents).columns == documents.columns
        assert packing.pack_texts(documents, vocabulary).select("doc_id").distinct().count() == n
        counts, listed = markov.learn_words(documents)
        assert markov.score_texts(odd, counts, listed, markov.train(documents, listed)).count() == len(ODD)


def test_ngram_sums_are_those_of_all_texts_and_take_few_rows_from_each_task(spark, monkeypatch):
    texts = [t for t in ODD if t] * 5 + [f"word{i} and {i % 7}" for i in range(3000)]
    documents = _documents(spark, [None, *texts]).repartition(12)
    want = np.bincount(quality.hashed_ngrams(texts)[0], minlength=quality.BUCKETS)
    frames, plain = [], type(documents).mapInPandas
    monkeypatch.setattr(type(documents), "mapInPandas", lambda *a, **k: frames.append(plain(*a, **k)) or frames[-1])
    assert quality.ngram_counts(documents).tolist() == want.tolist()
    assert frames[0].count() <= 12 * 16
    assert quality.ngram_counts(documents.limit(0)).tolist() == [0] * quality.BUCKETS


def test_all_trusted_documents_count_however_many_there_are(spark):
    """One trusted text in 30,000 differs; its pieces count as often as they occur."""
    documents = spark.range(30_000).selectExpr("id AS doc_id", "IF(id = 17, 'zebra', 'plain words') AS text").unionByName(
        spark.createDataFrame([(-1, "other noise")], "doc_id long, text string"))
    model = quality.learn(documents, documents.where("doc_id >= 0").selectExpr("doc_id", "1 AS quality"))
    target = quality.ngram_counts(documents.where("doc_id >= 0"))
    raw = quality.ngram_counts(documents)
    share = (raw + 0.5) / (raw + 0.5).sum()
    want = np.log((target + quality.PRIOR * share) / (target.sum() + quality.PRIOR)) - np.log(share)
    assert np.allclose(model.ratio, want, atol=1e-12)


def test_every_similar_pair_of_a_crowded_node_is_found(spark):
    """Most marks of all texts come from one template; each text has one partner that shares more."""
    draw = np.random.default_rng(3)
    length, pairs = shingle_join.prefix_length(), 1500
    count = shingle_join.TREES * length
    common = draw.integers(0, 256, count)
    first = np.where(draw.random((pairs, count)) < 0.7, common, draw.integers(0, 256, (pairs, count)))
    second = np.where(draw.random((pairs, count)) < 0.7, first, draw.integers(0, 256, (pairs, count)))
    marks = np.concatenate((first, second)).astype(np.uint8)
    agree = (marks[:pairs] == marks[pairs:]).mean(axis=1)
    nodes = spark.createDataFrame([(i, 5, len(marks), bytearray(m.tobytes())) for i, m in enumerate(marks)],
                                  "id long, key long, size long, marks binary")
    found = {r.node: r.component for r in connected_components(
        shingle_join.likely_pairs(nodes, shingle_join.SIMILARITY, length)).collect()}
    assert all(i in found and found[i] == found.get(i + pairs) for i in np.flatnonzero(agree > 0.69).tolist())
