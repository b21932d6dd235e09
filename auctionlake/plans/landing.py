"""Jobs over landed API responses: decoding, paging, quarantine and history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auctionlake.operators import catalog as cat
from auctionlake.operators import details as det
from auctionlake.operators.provinces import inputs_frame, resolve_provinces as resolve
from auctionlake.session import new_folder, reliable
from auctionlake.sources import landed
from auctionlake.sources.store import commit_group, stage
from auctionlake.sources.tables import read_table


def assessed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.assess_catalog_pages(read_table(spark, data_dir, "catalog_pages"))


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.explode_records(assessed_pages(spark, data_dir))


def assessed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.assess_detail_responses(read_table(spark, data_dir, "detail_responses"))


def accepted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.accepted_documents(assessed_responses(spark, data_dir))


def decode_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every accepted catalog page, values as landed."""
    return catalog_records(spark, data_dir).select(*landed.RECORD_COLUMNS)


def decode_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted detail response, flat columns."""
    return landed.decode_detail_responses(read_table(spark, data_dir, "detail_responses"))


def decode_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.decode_provinces(read_table(spark, data_dir, "province_responses"))


def decode_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.decode_geocodes(read_table(spark, data_dir, "geocode_responses"))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.clean_amounts(catalog_records(spark, data_dir))


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.normalize_catalog(catalog_records(spark, data_dir))


def page_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assessed pages with record ids only, checkpointed: read by several branches of a plan."""
    return reliable(landed.page_outline(assessed_pages(spark, data_dir)))


def combine_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.combine_landed_batches(page_outline(spark, data_dir))


def scope_pages(spark: SparkSession, data_dir: str,
                categories: Sequence[str] = cat.DEFAULT_CATEGORIES,
                provinces: Sequence[str] = ()) -> DataFrame:
    return cat.scope_pages(read_table(spark, data_dir, "catalog_pages"), categories, provinces)


def cut_pages(spark: SparkSession, data_dir: str, max_pages: int = 0) -> DataFrame:
    return cat.cut_pages(page_outline(spark, data_dir), max_pages).select(
        "run_id", "scope_seq", "page", "stops")


def page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.page_summary(assessed_pages(spark, data_dir))


def resolve_provinces(spark: SparkSession, data_dir: str,
                      inputs: Sequence[str] | None = None) -> DataFrame:
    """Resolve inputs to province ids; by default every landed province name and id."""
    provinces = landed.decode_provinces(read_table(spark, data_dir, "province_responses"))
    if inputs is None:
        pairs = provinces.select("id", "name").distinct()
        listed = pairs.select(F.col("name").alias("input"), "id", F.lit(0).alias("_k")).unionByName(
            pairs.select(F.col("id").alias("input"), "id", F.lit(1).alias("_k")))
        ordered = listed.withColumn("position", F.row_number().over(
            Window.orderBy("id", "_k", "input")))
        frame = ordered.select(F.col("position").cast("int"), "input")
    else:
        frame = inputs_frame(spark, inputs)
    return resolve(frame, provinces.select("id", "name"))


def lot_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.lot_price_history(cat.normalize_catalog(catalog_records(spark, data_dir)))


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    normalized = cat.normalize_catalog(catalog_records(spark, data_dir))
    return cat.catalog_change_feed(normalized, read_table(spark, data_dir, "catalog_lots"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lot, the runs in which its listed status changed, with the previous status."""
    return cat.status_transitions(cat.normalize_catalog(catalog_records(spark, data_dir)))


def lot_version_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.lot_version_regressions(catalog_records(spark, data_dir))


def late_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.late_landings(read_table(spark, data_dir, "catalog_pages"))


def quarantine(assessed_catalog: DataFrame, assessed_details: DataFrame) -> DataFrame:
    """Rejected catalog pages and detail responses with where they came from and why."""
    pages = landed.catalog_rejects(assessed_catalog).select(
        F.lit("catalog").alias("source"), "run_id", "scope_seq", "page",
        F.lit(None).cast("int").alias("seq"), "reason")
    responses = landed.detail_rejects(assessed_details).select(
        F.lit("detail").alias("source"), "run_id", F.lit(None).cast("int").alias("scope_seq"),
        F.lit(None).cast("int").alias("page"), "seq", "reason")
    return pages.unionByName(responses)


QUARANTINE = ("source string, run_id bigint, scope_seq int, page int, seq int, reason string")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected pages and responses, committed in one folder with the accepted rows.

    Both landings are decoded once (staged), then the quarantine, the accepted
    catalog records and the accepted detail rows are written together.
    """
    folder = new_folder(spark, "landing")
    pages = stage(assessed_pages(spark, data_dir), f"{folder}/_pages")
    responses = stage(assessed_responses(spark, data_dir), f"{folder}/_responses")
    commit_group(spark, folder, {
        "quarantine": quarantine(pages, responses),
        "catalog_records": landed.explode_records(pages).select(*landed.RECORD_COLUMNS),
        "detail_rows": det.flatten_details(landed.accepted_documents(responses)),
    })
    return spark.read.schema(QUARANTINE).parquet(f"{folder}/quarantine")


def items_json(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = accepted_documents(spark, data_dir)
    return docs.select("run_id", "seq", det.items_json(F.col("doc")).alias("items_json"))


def flatten_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.flatten_details(accepted_documents(spark, data_dir))


def geocode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.geocode_candidates(accepted_documents(spark, data_dir))
