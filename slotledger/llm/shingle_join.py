"""Near-duplicate join of texts on the Jaccard similarity of their word shingles.

Candidates come from a forest of MinHash signatures. Each tree puts texts that agree in their
first minimum hashes into one node. Every text of a node is held against every other one by the
rest of their signatures; a crowded node is cut into blocks, whose pairs are spread over tasks.
Texts that agree in most of their signatures form areas, and all texts of an area are compared
exactly, in blocks. A text that was found to belong to an area is not held against it again, so
a large group of near copies costs little more than one pass over it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotledger.llm.text import chunks, free_name, mixed, read_table, span_hashes, windows, word_hashes
from slotledger.operators.graph import connected_components
from slotledger.session import checkpoint_dir

SHINGLE, SIMILARITY = 5, 0.8
#: Trees, hashes in the longest prefix, and the share of similar pairs to find at least.
TREES, DEPTH, RECALL = 24, 12, 0.999
#: Texts of a node that are held against each other together with those of other nodes.
SMALL = 32
#: Texts in each block of a crowded node.
CROWD = 2048
#: Texts of an area compared together; larger ones are compared block by block.
BLOCK = 512


def prefix_length(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of this similarity meet in some tree often enough."""
    length = depth
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: list[str], width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the bounds of each text among them.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = windows(hashes, width)
    runs = runs[owner[:len(runs)] == owner[len(hashes) - len(runs):]] if len(runs) else runs
    counts = np.maximum(sizes - width + 1, 0)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    ends = np.cumsum(counts)
    if len(short):
        runs = np.insert(runs, ends[short], span_hashes(hashes, bounds[short], bounds[short + 1]))
        counts[short] = 1
    return runs, np.concatenate(([0], np.cumsum(counts)))


def signatures(runs: np.ndarray, bounds: np.ndarray, trees: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The node of every text in every tree, and one byte of each of its minimum hashes."""
    heads = bounds[:-1]
    seeds = mixed(np.arange(1, 2 * trees * length + 1, dtype=np.uint64)).reshape(trees, length, 2)
    nodes = np.zeros((len(heads), trees), np.uint64)
    marks = np.zeros((len(heads), trees, length), np.uint8)
    for tree in range(trees):
        for level in range(length):
            flip, factor = seeds[tree, level]
            lowest = np.minimum.reduceat((runs ^ flip) * (factor | np.uint64(1)), heads)
            nodes[:, tree] = mixed(nodes[:, tree] + lowest + np.uint64(tree + 1))
            marks[:, tree, level] = mixed(lowest) & np.uint64(255)
    return nodes, marks.reshape(len(heads), -1)


def sketch(text: Column, trees: int = TREES, length: int | None = None) -> Column:
    """A 128-bit digest of the words (``high, low``), the ``nodes`` and the ``marks`` of each text.

    Texts without words have an empty digest, no nodes and no marks.
    """
    length = length or prefix_length(trees=trees)

    def sketched(chunk: list[str]) -> pd.DataFrame:
        hashes, bounds = word_hashes(chunk)
        high = span_hashes(hashes, bounds[:-1], bounds[1:])
        low = span_hashes(mixed(hashes + np.uint64(1)), bounds[:-1], bounds[1:])
        runs, edges = shingles(chunk)
        some = np.flatnonzero(np.diff(edges))
        nodes, marks = [[] for _ in chunk], [b""] * len(chunk)
        if len(some):
            found, bytes_found = signatures(runs, np.append(edges[some], edges[-1]), trees, length)
            for i, row, mark in zip(some.tolist(), found.view(np.int64), bytes_found):
                nodes[i], marks[i] = row, mark.tobytes()
        return pd.DataFrame({"high": high.view(np.int64), "low": low.view(np.int64), "nodes": nodes, "marks": marks})

    @F.pandas_udf("high long, low long, nodes array<long>, marks binary")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([sketched(c) for c in chunks(texts)] or [sketched([])], ignore_index=True)

    return found(text)


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each of ``n`` rows is connected to by the pairs ``a, b``."""
    group = np.arange(n)
    while True:
        lower = group.copy()
        np.minimum.at(lower, a, group[b])
        np.minimum.at(lower, b, group[a])
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def _areas(marks: np.ndarray, least: float) -> np.ndarray:
    """The first row that each row is connected to, over rows that agree in ``least`` marks or more."""
    group, left, rest = np.arange(len(marks)), np.arange(len(marks)), np.ascontiguousarray(marks.T)
    while len(left):
        first, reached = left[0], [left[0]]
        left, rest = left[1:], rest[:, 1:]
        while reached and len(left):
            alike = (rest == marks[reached.pop()][:, None]).sum(axis=0, dtype=np.uint16) >= least
            if alike.any():
                group[left[alike]] = first
                reached.extend(left[alike])
                left, rest = left[~alike], rest[:, ~alike]
    return group


def _named(ids: np.ndarray, group: np.ndarray) -> pd.DataFrame:
    """Edges from each row that has company in its group to the group's smallest id."""
    # Named by its smallest id, a group has mostly the same name in every node, so few edges differ.
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    several = np.bincount(group, minlength=len(ids))[group] > 1
    return pd.DataFrame({"node": ids[several], "key": least[group][several]}).drop_duplicates()


def likely_pairs(nodes: DataFrame, similarity: float, length: int, trees: int = TREES) -> DataFrame:
    """Texts of the same tree nodes that are probably similar, as edges ``node, key`` between their ids.

    ``nodes`` has ``id, key, size, marks``: a text, one of its nodes, the node's number of texts
    and the text's marks. All texts of a node are held against each other, whatever its size.
    Edges connect the texts; they don't list every pair.
    """
    count = trees * length
    # Pairs that are just similar enough agree in this share of their marks or more, but for one in ten thousand.
    agreeing = (similarity - 3.7 * math.sqrt(similarity * (1 - similarity) / count)) * count

    def matrix(marks: pd.Series) -> np.ndarray:
        return np.frombuffer(b"".join(marks), np.uint8).reshape(len(marks), count)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            # The end of a batch is read again with the next one.
            rows = batch if last is None else pd.concat((last, batch), ignore_index=True)
            last = rows.iloc[-SMALL:]
            keys, marks = rows["key"].to_numpy(), matrix(rows["marks"])
            first, second = [], []
            for gap in range(1, min(SMALL, len(rows))):
                at = np.flatnonzero(keys[gap:] == keys[:-gap])
                if not len(at):
                    break
                at = at[(marks[at] == marks[at + gap]).sum(axis=1) >= agreeing]
                first.append(at)
                second.append(at + gap)
            if first:
                yield _named(rows["id"].to_numpy(), _groups(len(rows), np.concatenate(first), np.concatenate(second)))

    def crowded(rows: pd.DataFrame) -> pd.DataFrame:
        return _named(rows["id"].to_numpy(), _areas(matrix(rows["marks"]), agreeing))

    edges = "node long, key long"
    small = (nodes.where(F.col("size") <= SMALL).select("key", "id", "marks").repartition("key")
             .sortWithinPartitions("key").mapInPandas(compared, edges))
    # Each block meets every other one, and its own texts with it; a single block meets itself.
    blocks = F.ceil(F.col("size") / CROWD).cast("int")
    large = (nodes.where(F.col("size") > SMALL).withColumn("blocks", blocks)
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .where("own <> other OR blocks = 1")
             .select("key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"), "id", "marks")
             .groupBy("key", "first", "second").applyInPandas(crowded, edges))
    return small.unionByName(large).distinct()


def _linked(texts: list[str], weights: np.ndarray, block: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the weight of similar texts, and the first text of its linked group.

    ``block`` is 0 or 1; if both occur, only pairs across the two are compared.
    """
    runs, bounds = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((owner, runs))
    runs, owner = runs[order], owner[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1]))
    runs, owner = runs[new], owner[new]
    sizes = np.bincount(owner, minlength=len(texts))
    # Only shingles of two or more texts add to an intersection.
    _, column, count = np.unique(runs, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    rows, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(texts), len(texts)), np.float32)
    step = 4096
    edges = np.searchsorted(column, np.arange(0, (column.max() if len(column) else 0) + step + 1, step))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        has = np.zeros((len(texts), step), np.float32)
        has[rows[a:b], column[a:b] - k * step] = 1
        common += has @ has.T
    similar = common >= similarity * (sizes[:, None] + sizes[None] - common) - 1e-6
    np.fill_diagonal(similar, False)
    if block.any() and not block.all():
        similar &= block[:, None] != block[None]
    group = np.arange(len(texts))
    while True:
        lower = np.minimum(group, np.where(similar, group[None], len(texts)).min(axis=1))
        lower = lower[lower]
        if (lower == group).all():
            return similar @ weights, group
        group = lower


def _row(documents: DataFrame) -> Column:
    """A key for each different row of id and text; ids may be missing or repeated."""
    return F.xxhash64("doc_id", "text")


def _compared(areas: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """Exact comparison within areas: ``id, links, other`` for every block pair.

    ``areas`` has ``id, component, copies, blocks``. A text goes to all pairs of blocks
    that its own block is part of.
    """
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1))
    texts = documents.select(_row(documents).alias("id"), "text")
    dealt = (areas.join(texts, "id").withColumn("own", own).withColumn("other", other)
             .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
             .withColumn("side", (F.col("own") == F.col("second")).cast("int"))
             .select("component", "first", "second", "id", "side", "copies", "text"))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held = None, []

        def results() -> pd.DataFrame:
            ids, sides, copies, texts = zip(*held)
            links, group = _linked(list(texts), np.array(copies, np.float64), np.array(sides), similarity)
            return pd.DataFrame({"id": ids, "links": links.astype(np.int64), "other": np.array(ids)[group]})

        for batch in batches:
            for component, first, second, *row in batch.itertuples(index=False):
                if (component, first, second) != key:
                    if held:
                        yield results()
                    key, held = (component, first, second), []
                if not held or held[-1][0] != row[0]:
                    held.append(row)
        if held:
            yield results()

    keys = ["component", "first", "second"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "id").mapInPandas(
        compared, "id long, links long, other long")


def _classes(documents: DataFrame, similarity: float) -> DataFrame:
    """``row, doc_id, first, class_id, links`` for every row; ``first`` is the row that stands for its class."""
    checkpoint_dir(documents.sparkSession)
    length = prefix_length(similarity)
    sketched = documents.select(_row(documents).alias("row"), "doc_id", sketch(F.col("text"), TREES, length).alias("s")).select(
        "row", "doc_id", "s.*").checkpoint()
    words = F.size("nodes") > 0
    # The row with the smallest id stands for all rows of the same words; rows without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row")
    texts = (sketched.where(words).groupBy("high", "low")
             .agg(F.min(place).alias("place"), F.count("*").alias("copies"), F.first("nodes").alias("nodes"), F.first("marks").alias("marks"))
             .withColumn("id", F.col("place.row")).checkpoint())
    nodes = texts.select("id", F.explode("nodes").alias("key"))
    met = nodes.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = nodes.join(met, "key").join(texts.select("id", "marks"), "id").checkpoint()
    pairs = likely_pairs(shared, similarity, length)
    areas = connected_components(pairs).select(F.col("node").alias("id"), "component")
    blocks = areas.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    found = _compared(areas.join(blocks, "component").join(texts.select("id", "copies"), "id"), documents, similarity).checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = found.where("id <> other")
    edges = joined.select(F.col("id").alias("node"), F.col("other").alias("key")).unionByName(
        joined.select(F.col("other").alias("node"), F.col("other").alias("key")))
    classes = connected_components(edges).select(F.col("node").alias("id"), "component")
    known = texts.select("high", "low", "id", "place", "copies").join(links, "id", "left").join(classes, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    firsts = known.groupBy("component").agg(F.min("place").alias("first"))
    known = known.join(firsts, "component").select(
        "high", "low", F.col("first.row").alias("first"), F.col("first.doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    alone = sketched.where(~words).select("row", "doc_id", F.col("row").alias("first"), F.col("doc_id").alias("class_id"),
                                          F.lit(0).cast("long").alias("links"))
    return sketched.where(words).select("row", "doc_id", "high", "low").join(known, ["high", "low"]).drop("high", "low").unionByName(alone)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class and number of links of every row: ``doc_id, class_id, links``.

    Two rows are linked if their shingle sets have at least this Jaccard similarity.
    ``links`` counts the others that a row is linked to, copies included. ``class_id`` is
    the smallest id that can be reached over links. Rows without words have no links and
    are their own class. Ids may repeat or be missing: every row is compared for itself, and
    a class in which no row has an id has none either.
    """
    return _classes(documents, similarity).select("doc_id", "class_id", "links")


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each class, columns unchanged: the one with the smallest id.

    Rows with the same id and text count as one, also without words.
    """
    key, row = free_name(documents, "kept_row"), free_name(documents, "row")
    kept = _classes(documents, similarity).where("row = first").select(F.col("row").alias(key)).distinct()
    keyed = documents.withColumn(row, _row(documents))
    return keyed.join(kept, keyed[row] == kept[key], "left_semi").dropDuplicates([row]).drop(row)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and links of every document, on five-word shingles and a similarity of 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"))
