"""Predicting a lot's object kind from its title with a distributed text classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake.operators.merge import last_arrival


def kind_labels(documents: DataFrame) -> DataFrame:
    """Per lot id: jenisObjek.nama of the first item of its latest accepted document,
    with that document's lot title."""
    docs = documents.select("run_id", "seq", F.col("doc.lotLelangId").alias("lot_id"),
                            F.get(F.col("doc.content.barangs"), 0)["jenisObjek"]["nama"].alias("kind"),
                            F.col("doc.namaLotLelang").alias("doc_title"))
    latest = last_arrival(docs, "lot_id", ["run_id", "seq"])
    return latest.filter(F.col("kind").isNotNull()).select("lot_id", "kind", "doc_title")


def held_out_threshold(catalog: DataFrame, labels: DataFrame, fraction: float) -> int | None:
    """The lot-id hash at the `fraction` quantile of the catalog's labelled lots.

    Lots hashing at or below it are held out, so at least that share of the
    labelled catalog lots (and about that share of all labelled lots) never
    reaches training. One scalar comes back to the driver.
    """
    lots = catalog.select("lot_id").distinct().join(labels.select("lot_id"), "lot_id")
    h = F.xxhash64("lot_id")
    return lots.agg(F.percentile_approx(h, fraction, 1_000_000)).first()[0]


def lot_kind_classifier(catalog: DataFrame, labels: DataFrame, held_out_fraction: float = 0.25,
                        features: int = 1 << 18) -> DataFrame:
    """Train on titles of labelled lots outside the held-out share; predict every catalog row.

    Training rows are the labelled documents' own lot titles (held-out lot ids
    excluded). Words and word pairs of the lower-cased title are hashed into a
    sparse vector and a multinomial Naive Bayes model is fitted with Spark ML:
    one distributed aggregation pass, then scoring is a per-row map.
    """
    threshold = held_out_threshold(catalog, labels, held_out_fraction)
    limit = F.lit(threshold if threshold is not None else -(1 << 63)).cast("bigint")
    flagged = labels.withColumn("held_out", F.xxhash64("lot_id") <= limit)
    train = flagged.filter(~F.col("held_out")).select(
        F.coalesce(F.col("doc_title"), F.lit("")).alias("title"), "kind")
    rows = catalog.select("id", "lot_id", F.coalesce(F.col("title"), F.lit("")).alias("title"))
    scored_rows = rows.join(flagged.select("lot_id", "held_out"), "lot_id", "left")
    tokenizer = RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                               toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merged = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=features)
    indexer = StringIndexer(inputCol="kind", outputCol="label")
    nb = NaiveBayes(modelType="multinomial", smoothing=0.1)
    model = Pipeline(stages=[tokenizer, pairs, merged, tf, indexer, nb]).fit(train)
    kinds = model.stages[4].labels
    features_only = Pipeline(stages=[tokenizer, pairs, merged, tf]).fit(rows)
    scored = model.stages[5].transform(features_only.transform(scored_rows))
    to_kind = IndexToString(inputCol="prediction", outputCol="predicted_kind", labels=kinds)
    return to_kind.transform(scored).select("id", "lot_id", "predicted_kind", "held_out")
