import os

import corpus_pipeline
from tidemark.session import cut_lineage


def test_stages_in_turn(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = cut_lineage(stage(spark, docs, odd_dir), "stage")
        rows.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
        if name == "line dedup":  # copies that lost all their lines are gone
            assert docs.where("trim(text) = ''").isEmpty()
    assert rows[0] > rows[1] >= rows[2] >= rows[3] > 0 and rows[5] >= rows[4] > 0
    ends = docs.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert max(r[1] for r in ends) <= 1024


def test_empty_documents(spark, small_dir, tmp_path):
    tables = str(tmp_path)
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).limit(0).write.parquet(f"{tables}/{name}.parquet")
    assert corpus_pipeline.run(spark, tables).count() == 0
