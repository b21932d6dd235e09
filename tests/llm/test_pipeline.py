"""The corpus pipeline from documents to tokens, on made-up texts with odd rows."""

import random
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_keeps_good_documents_once_and_the_order_of_the_mix(spark):
    rng = random.Random(9)

    def prose(n):
        return " ".join(rng.choice("abcdefgh") + rng.choice("ijklmnop") * rng.randint(1, 3) + rng.choice("qrst") for _ in range(n)) + "."

    leaked = prose(40)
    good = [prose(rng.randint(40, 90)) for _ in range(120)]
    texts = good + [good[0], f"{prose(30)} {leaked} {prose(30)}", None, ""] + [" ".join(w.upper() + "!!" for w in prose(60).split()) for _ in range(60)]
    folder = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", f"s{i % 3}", "more") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, run string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 124), 0) for i in range(len(texts))], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, mixed = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in corpus_pipeline.STAGES:
        mixed, docs = docs, corpus_pipeline.staged(stage(spark, docs, folder), "test-pipeline")
    kept = {r.doc_id for r in docs.collect()}
    assert kept <= set(range(120)) and len(kept) > 100
    files = mixed.select("doc_id", F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("r")).collect()
    assert [r.doc_id for r in docs.orderBy("start").collect()] == [r.doc_id for r in sorted(files, key=lambda r: (r.f, r.r))]
