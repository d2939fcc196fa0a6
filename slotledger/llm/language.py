"""Language identification by compression with one dictionary for each language.

Raw text of each language serves as a zstandard dictionary. A text belongs to the language
whose dictionary makes it smallest. The margin over the second smallest, relative to the
text, gives the score; predictions with a narrow margin are marked as rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotledger.llm.text import part_of, read_table
from slotledger.session import checkpoint_dir

#: Labelled texts that one dictionary is made of, at most.
DICTIONARY_TEXTS = 60
#: A text is compressed in parts of this many bytes: in longer ones its own repeats hide the dictionary's help.
PIECE = 1024
#: Bytes by which the second smallest must be larger; below it a prediction is rejected.
NARROW = 2
UNKNOWN = "und"

_LEVEL = 6


@dataclass
class Dictionaries:
    """Raw dictionary content by language."""

    content: dict[str, bytes]
    _compressors: list = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def compressors(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        if self._compressors is None:
            self._compressors = []
            for language, content in sorted(self.content.items()):
                words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                words.precompute_compress(level=_LEVEL)
                self._compressors.append((language, zstandard.ZstdCompressor(
                    dict_data=words, write_content_size=False, write_checksum=False, write_dict_id=False)))
        return self._compressors

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the margin is too narrow to trust.

        A text without a letter is ``UNKNOWN`` with score 0. Of equally small results the
        first language by name wins, with score 0.5.
        """
        if not isinstance(text, str) or not self.content or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        data = text.lower().encode()
        parts = [data[i:i + PIECE] for i in range(0, len(data), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in parts), language) for language, c in self.compressors())
        if len(sizes) == 1:
            return sizes[0][1], 1.0, False
        margin = sizes[1][0] - sizes[0][0]
        return sizes[0][1], 1 / (1 + math.exp(-min(margin, 50) / 4)), margin < NARROW


def learn(documents: DataFrame, texts: int = DICTIONARY_TEXTS) -> Dictionaries:
    """Dictionaries from the columns ``text`` and ``lang``, of ``texts`` different whole texts for each language at most.

    Texts are picked by their hash, so copies of one text take a single place. Rows with a null
    or blank text or language are left out; without any row no language is learned and every
    text is ``UNKNOWN``.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL AND length(trim(text)) > 0")
    pick = F.xxhash64("text").alias("pick")
    checkpoint_dir(documents.sparkSession)
    hashes = known.select("lang", pick).distinct().checkpoint()
    # Hashes are spread evenly, so the lowest ones of a language lie in a small part of their range.
    low = F.col("pick") / 2.0**64 + 0.5 <= (2 * texts + 100) / F.col("count")
    order = Window.partitionBy("lang").orderBy("pick")
    picked = (hashes.join(hashes.groupBy("lang").count(), "lang").where(low)
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts).select("lang", "pick", "place"))
    rows = (known.select("lang", pick, "text").join(F.broadcast(picked), ["lang", "pick"])
            .groupBy("lang", "place").agg(F.min("text").alias("text")).orderBy("lang", F.desc("place")).toPandas())
    return Dictionaries({language: "\n".join(part["text"]).lower().encode() for language, part in rows.groupby("lang")})


def with_language(df: DataFrame, dictionaries: Dictionaries, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` and ``rejected`` for the whole of ``text``; columns of these names are replaced."""
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([dictionaries.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    names = ["lang_pred", "score", "rejected"]
    kept = [F.col(c) for c in df.columns if c.lower() not in names]
    found = df.select(*kept, predicted(F.col(text)).alias("lang_pred"))
    return found.select(*kept, *[F.col("lang_pred")[n].alias(n) for n in names])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    documents = read_table(spark, folder, "documents")
    held_out = part_of("doc_id", 3) == 1
    dictionaries = learn(documents.where(~held_out).select("text", "lang"))
    return with_language(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
