"""Mixing of document sources to target weights by Pareto order sampling.

Each source gets a target number of words. A source whose target is ``r`` times its size
gives every document ``floor(r)`` whole copies for certain. The rest is one more copy of
some documents, each with the same inclusion probability ``p = r - floor(r)`` within its
source: documents are ranked by their random odds divided by their inclusion odds, and the
lowest ranks are taken while they fit. Of the others, those that fill the remaining gap
best are taken last, so that long documents don't push a source off its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotledger.llm.text import WORD_PATTERN, free_name, read_table
from slotledger.session import checkpoint_dir

#: Weights of the sources in order of name, repeated as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix against all words there are, and of one source against its own size.
SHARE, LIMIT = 1.5, 2.0

#: Ranks are searched digit by digit, so that no task holds a whole source in order.
BINS, DIGITS = 256, 3
#: The last gap of a source is filled until one document leaves less than this part of it.
CLOSE = 0.05


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   limit: float = LIMIT) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size`` for every document. Sources share ``share`` times
    all words by weight, in order of their names (null last). No source gives more than
    ``limit`` times its size; what it can't give goes to the others by weight. The targets
    are ``min(limit * size, level * weight)``, and the level follows from the sources sorted
    by how early they are exhausted. Only one row for each source meets in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = totals.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int")).alias("weight"))
    cap = limit * F.col("source_size")
    everyone = Window.partitionBy()
    earlier = Window.orderBy(F.col("exhausted"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    later = Window.orderBy(F.col("exhausted"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    levels = (ranked.withColumn("exhausted", cap / F.col("weight"))
              .withColumn("left", share * F.sum("source_size").over(everyone)
                          - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)))
              .withColumn("level", F.col("left") / F.sum("weight").over(later)))
    # The first source that its share doesn't exhaust sets the level for itself and all later ones.
    level = F.min(F.when(F.col("level") <= F.col("exhausted"), F.struct("exhausted", "level"))).over(everyone)["level"]
    return levels.select("source", "source_size",
                         F.coalesce(F.least(cap, level * F.col("weight")), cap).cast("double").alias("target"))


def _same_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Inner join on ``source``, where null equals null, and on other columns."""
    right = right.withColumnRenamed("source", "_source")
    on = left["source"].eqNullSafe(right["_source"])
    for name in more:
        right = right.withColumnRenamed(name, f"_{name}")
        on &= left[name] == right[f"_{name}"]
    return left.join(right, on).drop("_source", *[f"_{name}" for name in more])


def copies(documents: DataFrame, seed: int = 17, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
           limit: float = LIMIT) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has ``doc_id, source, size``. Returns these with ``source_size, target,
    copies``. Random numbers are hashes of ``doc_id`` and ``seed``, so reruns agree, also in the order of rows. Repeated
    rows share one random number and are taken alike, unless the last words run out among them.
    Rows without words count nothing and are taken as often as others of their rank.
    """
    checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "source", "size").checkpoint()
    targets = source_targets(documents, weights, share, limit).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = F.col("chance") / (1 - F.col("chance"))
    rank = (draw / (1 - draw)) / odds
    cells = BINS**DIGITS
    ranked = (_same_source(documents, targets).withColumn("whole", F.floor(ratio))
              .withColumn("chance", ratio - F.col("whole"))
              # Odds lie between 0 and infinity; odds / (1 + odds) between 0 and 1.
              .withColumn("cell", F.when(F.col("chance") > 0, F.least(
                  F.lit(cells - 1), F.floor(rank / (1 + rank) * cells))).cast("long"))
              .withColumn("rank", F.when(F.col("chance") > 0, rank)))
    # The cell in which each source's extra words reach their target, one digit at a time.
    edge = targets.select("source", F.lit(0).cast("long").alias("prefix"),
                          (F.col("target") - F.floor(ratio) * F.col("source_size")).alias("wanted"))
    for digit in range(DIGITS):
        width = BINS ** (DIGITS - 1 - digit)
        among = _same_source(ranked.where("chance > 0").withColumn("prefix", F.floor(F.col("cell") / (width * BINS))),
                             edge, "prefix")
        sums = among.groupBy("source", "wanted", F.floor(F.col("cell") / width).alias("next")).agg(
            F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("next")) - F.col("words")
        edge = (sums.withColumn("before", before).where("before <= wanted").groupBy("source")
                .agg(F.max(F.struct("next", (F.col("wanted") - F.col("before")).alias("wanted"))).alias("last"))
                .select("source", F.col("last.next").alias("prefix"), F.col("last.wanted").alias("wanted"))
                ).checkpoint()
    # Only documents of one cell in sixteen million are put in order one by one.
    ordered = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    edge = edge.withColumnRenamed("prefix", "edge")
    among = ranked.withColumnRenamed("cell", "edge")
    fits = F.when(F.col("running") <= F.col("wanted"), F.struct("rank", "doc_id"))
    words = F.when(F.col("running") <= F.col("wanted"), F.col("running"))
    cut = (_same_source(among, edge, "edge").withColumn("running", F.sum("size").over(ordered))
           .groupBy("source", "edge", "wanted").agg(F.max(fits).alias("cut"), F.max(words).alias("words"))
           .select("source", "edge", "cut", (F.col("wanted") - F.coalesce("words", F.lit(0))).alias("gap"),
                   F.expr("filter(array(cut.doc_id), x -> false)").alias("closing"))).checkpoint()
    before = (F.col("cell") < F.col("edge")) | ((F.col("cell") == F.col("edge")) & F.coalesce(
        F.struct("rank", "doc_id") <= F.col("cut"), F.lit(False)))
    taken = F.coalesce(before, F.lit(False)) | F.coalesce(F.array_contains("closing", F.col("doc_id")), F.lit(False))
    miss = F.abs(F.col("size") - F.col("gap"))
    # Each round fills most of what is left, so a few rounds settle every source.
    while not cut.where(F.col("gap") > 0).isEmpty():
        judged = _same_source(ranked.where("chance > 0"), cut.where("gap > 0"))
        best = (judged.where(~taken & (miss < F.col("gap"))).groupBy("source")
                .agg(F.min(F.struct(miss.alias("miss"), "rank", "doc_id", "size")).alias("best")))
        left = F.col("gap") - F.col("best.size")
        cut = _with_nulls(cut, best).select(
            "source", "edge", "cut",
            F.when(left > F.lit(CLOSE) * F.col("gap"), left).otherwise(0.0).alias("gap"),
            F.when(F.col("best").isNull(), F.col("closing"))
             .otherwise(F.concat("closing", F.array("best.doc_id"))).alias("closing")).checkpoint()
    return _with_nulls(ranked, cut).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.when(F.col("chance") > 0, taken.cast("int")).otherwise(0)).alias("copies")).orderBy(
            "doc_id", "source", "size", "copies")


def _with_nulls(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``source``, where null equals null."""
    right = right.withColumnRenamed("source", "_source")
    return left.join(right, left["source"].eqNullSafe(right["_source"]), "left").drop("_source")


def mix(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with each row repeated as often as the mix takes it, columns unchanged."""
    name, key = free_name(documents, "copies"), free_name(documents, "mixed_id")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).dropDuplicates(["doc_id"])
    taken = copies(sized, **options).where("copies > 0").select(
        F.col("doc_id").alias(key), F.col("copies").cast("int").alias(name))
    joined = documents.join(taken, documents["doc_id"].eqNullSafe(taken[key]))
    return joined.select(*[documents[c] for c in documents.columns],
                         F.explode(F.sequence(F.lit(1), F.col(name))).alias(name)).drop(name)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    return copies(documents).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).cast("long").alias("taken"))
