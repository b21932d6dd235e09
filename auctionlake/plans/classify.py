"""Lot-kind prediction from catalog titles, labelled by the item kinds of detail documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auctionlake.operators import classifier
from auctionlake.session import reliable
from auctionlake.sources import landed
from auctionlake.sources.tables import read_table


def lot_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = landed.accepted_documents(
        landed.assess_detail_responses(read_table(spark, data_dir, "detail_responses")))
    labels = reliable(classifier.kind_labels(docs))
    return classifier.lot_kind_classifier(read_table(spark, data_dir, "catalog_lots"), labels)
