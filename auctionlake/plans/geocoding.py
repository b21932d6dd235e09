"""Geocoding jobs: answers per address, quota admission, coordinates, ledger and reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.operators import details as det
from auctionlake.operators import geocoding as geo
from auctionlake.sources import landed
from auctionlake.session import reliable
from auctionlake.sources.store import path_exists, stage
from auctionlake.sources.tables import read_table, table_path


@dataclass
class GeocodeRun:
    """The intermediate tables of one geocoding pass over all landed detail runs."""
    assessed: DataFrame
    documents: DataFrame
    candidates: DataFrame
    runs: DataFrame
    answers: DataFrame
    ledger: DataFrame
    charged: DataFrame | None
    admitted: DataFrame

    @property
    def new_admissions(self) -> DataFrame:
        return geo.uncharged(self.admitted, self.charged)


def admit_responses(assessed: DataFrame, runs: DataFrame, answers: DataFrame, ledger: DataFrame, quota: int,
                    charged: DataFrame | None = None, staging: str | None = None) -> GeocodeRun:
    """Geocodes the accepted documents under the quota; with a staging folder the result is written once."""
    documents = landed.accepted_documents(assessed)
    candidates = det.geocode_candidates(documents)
    admitted = geo.admit_by_quota(candidates, runs, answers, ledger, quota, charged)
    if staging:
        admitted = stage(admitted, f"{staging}/admitted")
    return GeocodeRun(assessed, documents, candidates, runs, answers, ledger, charged, admitted)


def wanted_responses(responses: DataFrame, lots: DataFrame) -> DataFrame:
    """The responses whose requested lot is among the lots of a worklist."""
    return responses.join(lots.select(F.col("lot_id").alias("requested_lot_id")).hint("merge"), "requested_lot_id",
                          "left_semi").select(responses.columns)


def geocode_run(spark: SparkSession, data_dir: str, quota: int = geo.DEFAULT_QUOTA,
                staging: str | None = None, ledger: DataFrame | None = None,
                charged: DataFrame | None = None, worklist: DataFrame | None = None,
                geocoder: bool = True) -> GeocodeRun:
    """All geocoding tables of one pass; with a staging folder the decoded batch and the
    admission result are written once and read back, so several outputs share them.

    ledger and charged default to the stored ledger and to the stored list of
    lookups it counts, if there is one. With a worklist only responses to its
    lots are processed. Without a geocoder no address finds anything.
    """
    responses = read_table(spark, data_dir, "detail_responses")
    runs = geo.stamp_run(responses)
    if worklist is not None:
        responses = wanted_responses(responses, worklist)
    if staging:
        assessed = stage(landed.assess_detail_responses(responses), f"{staging}/assessed")
    else:
        assessed = reliable(landed.assess_addresses(responses))
    answers = latest_geocode_answers(spark, data_dir)
    answers = reliable(answers) if geocoder else answers.limit(0)
    if ledger is None:
        ledger = read_table(spark, data_dir, "geocode_stats")
        if path_exists(spark, table_path(data_dir, "geocode_charges")):
            charged = read_table(spark, data_dir, "geocode_charges")
    return admit_responses(assessed, runs, answers, ledger, quota, charged, staging)


def latest_geocode_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.latest_geocode_answers(
        landed.decode_geocodes(read_table(spark, data_dir, "geocode_responses")))


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.stamp_run(read_table(spark, data_dir, "detail_responses"))


def admit_by_quota(spark: SparkSession, data_dir: str, quota: int = geo.DEFAULT_QUOTA) -> DataFrame:
    return geocode_run(spark, data_dir, quota).admitted.select(
        "run_id", "seq", "quota_month", "tried", "located")


def enrich_coordinates(spark: SparkSession, data_dir: str,
                       quota: int = geo.DEFAULT_QUOTA) -> DataFrame:
    g = geocode_run(spark, data_dir, quota)
    return geo.enrich_coordinates(g.documents, g.admitted)


def run_report(spark: SparkSession, data_dir: str, quota: int = geo.DEFAULT_QUOTA) -> DataFrame:
    g = geocode_run(spark, data_dir, quota)
    return geo.run_report(g.assessed, g.admitted)


def month_usage(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    return geo.month_usage(read_table(spark, data_dir, "geocode_stats"), month)


def quota_replay_by_month(spark: SparkSession, data_dir: str,
                          quota: int = geo.DEFAULT_QUOTA) -> DataFrame:
    g = geocode_run(spark, data_dir, quota)
    return geo.quota_replay_by_month(g.new_admissions, g.ledger)


def add_geocode_usage(spark: SparkSession, data_dir: str,
                      quota: int = geo.DEFAULT_QUOTA) -> DataFrame:
    g = geocode_run(spark, data_dir, quota)
    return geo.add_geocode_usage(g.ledger, g.new_admissions)


def geocode_address_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geocode_address_reuse(
        landed.decode_geocodes(read_table(spark, data_dir, "geocode_responses")))
