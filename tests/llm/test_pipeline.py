"""The stages from raw documents to packed sequences, each on what the one before it kept."""

import corpus_pipeline
from timelines.llm import near_duplicates, secrets
from timelines.llm.tables import read_documents, written


def test_every_stage_takes_effect_and_sequences_are_gapless(spark, sf0001):
    docs, kept = read_documents(spark, sf0001), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = kept[name] = written(stage(spark, docs, sf0001))
    good, single, masked, mixed, packed = kept.values()
    assert all(sorted(d.columns) == sorted(columns) for d in (good, single, masked, mixed))

    whole, labels = read_documents(spark, sf0001), spark.read.parquet(f"{sf0001}/labels.parquet")
    gone = labels.join(whole.select("doc_id"), "doc_id").join(good.select("doc_id"), "doc_id", "left_anti")
    n_good = labels.where("quality = 1").count()
    assert 0 < gone.count() and gone.where("quality = 1").count() <= 0.02 * n_good

    classes = near_duplicates.similar_documents(good)
    assert single.count() == classes.select("class_key").distinct().count() < good.count()
    assert masked.count() == single.count()
    assert secrets.scan_secrets(masked).selectExpr("explode(spans) as s").where("s.kind = 'access'").count() == 0
    assert mixed.select("doc_id").subtract(masked.select("doc_id")).isEmpty()

    end = None
    for r in packed.select("sequence_id", "offset", "length").orderBy("sequence_id", "offset").collect():
        assert r.offset == (end[1] if end and end[0] == r.sequence_id else 0)
        end = r.sequence_id, r.offset + r.length
        assert end[1] <= 2048
