"""Planted documents on their way through the corpus pipeline."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def _stages(spark, docs, folder, tmp_path):
    """The documents after each stage, by the stage's name."""
    out = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        out[name] = docs = spark.read.parquet(str(tmp_path / name))
    return out


def test_planted_documents_leave_at_their_stage(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("n_chars > 1500")
    toxic = known.where("toxic = 1").orderBy("doc_id").first()
    good = known.where("toxic = 0 AND quality = 1").orderBy("doc_id").first()
    fresh = " ".join(reversed(good.text.split()))
    # Made up: a toxic text again, noise, a text of its own, near and exact copies of it, no text, no id.
    planted = [(-1, toxic.text + " x"), (-2, "### $$$ %%% " * 60), (-9, fresh), (-8, fresh + " end"), (-7, fresh), (-6, None), (-5, ""),
               (None, " ".join(sorted(good.text.split())))]
    rows = spark.createDataFrame([(i, t, "en", "src1", len(t or "")) for i, t in planted], "doc_id long, text string, lang string, source string, n_chars long")
    every = docs.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema]))
    after = _stages(spark, every, folder, tmp_path)
    left = {name: {r.doc_id for r in df.select("doc_id").where("doc_id < 0 OR doc_id IS NULL").collect()} for name, df in after.items()}
    names = list(after)
    assert left[names[0]] == {-9, -8, -7, -6, -5, -2, None}
    assert left[names[1]] == {-9, -8, -7, None}
    assert left[names[2]] == {-9, None}
    assert all(after[name].columns == docs.columns for name in names[:-1])
    packed = after[names[-1]]
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n > 2048 OR n <> end").isEmpty()
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in after[names[3]].select("doc_id").distinct().collect()}


def test_empty_and_repeated_rows_pass_all_stages(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert _stages(spark, docs.limit(0), folder, tmp_path / "empty")["packing"].isEmpty()
    few = docs.limit(200)
    after = _stages(spark, few.unionAll(few), folder, tmp_path / "twice")
    kept = after["near duplicates"]
    assert kept.count() == kept.select("doc_id").distinct().count() > 0
