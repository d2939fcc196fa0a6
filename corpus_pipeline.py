"""From raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept. Toxic and poor documents go, one
document of each group of near copies stays, sources are mixed to their target weights, and the
rest is packed into sequences. Between stages the documents are written as Parquet, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotledger.llm import mixing, packing, quality, shingle_join, toxicity
from slotledger.llm.text import read_table
from slotledger.llm.token_counts import read_vocabulary
from slotledger.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents under the toxicity threshold, by a lexicon learned from the labelled ones."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, read_table(spark, folder, "labels")))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resemble the trusted ones and repeat little."""
    return quality.without_poor(docs, quality.learn(docs, read_table(spark, folder, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    return shingle_join.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents and the place of each in a training sequence."""
    return packing.pack_texts(docs, read_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs, out = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{place}")
        docs = spark.read.parquet(f"{out}/{place}")
    return docs
