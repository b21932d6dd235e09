"""Refresh jobs: merge landed batches into the stored tables and export them.

Jobs never modify their inputs. Each writes the next version of its tables
to a new folder under the store root (auctionlake.store.root, else the
cluster's spark.checkpoint.dir) and returns what it wrote, read back, so the
returned DataFrame's lineage starts at durable files.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake import schemas
from auctionlake.operators import catalog as cat
from auctionlake.operators import details as det
from auctionlake.operators import geocoding as geo
from auctionlake.operators import merge, stats
from auctionlake.operators.provinces import inputs_frame, resolve_provinces
from auctionlake.plans.geocoding import GeocodeRun, geocode_run
from auctionlake.session import new_folder, reliable, store_root
from auctionlake.sources import landed
from auctionlake.sources.store import (commit_group, latest_group, next_group, read_committed, stage,
                                       write_table)
from auctionlake.sources.tables import read_table, read_with_schema

log = logging.getLogger(__name__)


class KeyViolationError(RuntimeError):
    """The next catalog would break its keys; nothing was written."""


def load_time() -> dt.datetime:
    """The load time stamped on every row a run writes (UTC wall time)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ---------------------------------------------------------------- catalog

@dataclass
class CatalogMerge:
    """A batch of landed pages about to be merged: the current table, the batch's rows, one per id, and its rejects."""
    current: DataFrame
    winners: DataFrame
    rejects: DataFrame

    @property
    def table(self) -> DataFrame:
        return merge.upsert(self.current, self.winners, "id", merge.CATALOG_COLUMNS)


def merged_pages(assessed: DataFrame, current: DataFrame, run_ts: dt.datetime, cut: bool = True,
                 max_pages: int = 0) -> CatalogMerge:
    """Assessed pages, cut per scope at the first stopping page (when cut), normalized and reduced to one row per id.

    The rows are computed once, for the key check and for the merge. max_pages
    above 0 caps each scope as the fetcher's page limit did.
    """
    kept = cat.cut_pages(assessed, max_pages) if cut else cat.accepted_pages(assessed)
    normalized = cat.normalize_catalog(landed.explode_records(kept))
    return CatalogMerge(current, reliable(merge.catalog_winners(normalized, run_ts)), landed.catalog_rejects(assessed))


def merge_landed_pages(pages: DataFrame, current: DataFrame, run_ts: dt.datetime, cut: bool = True,
                       staging: str | None = None, max_pages: int = 0) -> CatalogMerge:
    """Landed pages, decoded once, about to be merged into the current catalog."""
    assessed = landed.assess_catalog_pages(pages)
    if staging:
        assessed = stage(assessed, f"{staging}/pages")
    return merged_pages(assessed, current, run_ts, cut, max_pages)


def next_catalog(pages: DataFrame, current: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The next catalog table from landed pages, and the rejected pages."""
    merged = merge_landed_pages(pages, current, run_ts)
    return merged.table, merged.rejects


def check_keys(merged: CatalogMerge, trusted: bool = False) -> bool:
    """Whether the merged catalog keeps its keys. A trusted current table was checked when it was written."""
    return merge.merge_keeps_keys(merged.current, merged.winners) and (
        trusted or merge.keys_hold(merged.current.join(merged.winners.select("id").hint("merge"), "id", "left_anti")))


def write_catalog(spark: SparkSession, merged: CatalogMerge, name: str = "catalog",
                  fail_on_violation: bool = True, trusted: bool = False) -> DataFrame:
    """Check the keys, then commit the catalog and quarantine in a new folder.

    With violations nothing is written and the job fails; or, with
    fail_on_violation=False, the table is written but not committed.
    """
    valid = check_keys(merged, trusted)
    if not valid and fail_on_violation:
        raise KeyViolationError("the next catalog holds NULL or repeated ids, or a lot id under two ids")
    folder = next_group(spark, f"{store_root(spark)}/{name}")
    if not valid:
        log.warning("key violations: the catalog in %s is not committed", folder)
        write_table(merged.table, f"{folder}/catalog")
        return read_with_schema(spark, f"{folder}/catalog", schemas.CATALOG)
    commit_group(spark, folder, {"catalog": merged.table, "quarantine": merged.rejects})
    return read_committed(spark, folder, "catalog", schemas.CATALOG)


class RejectedPagesError(RuntimeError):
    """A strict catalog refresh met rejected pages; nothing was written."""


def current_catalog(spark: SparkSession, data_dir: str, resume: bool) -> DataFrame:
    """The stored catalog; with resume, the one that was committed last, if any."""
    folder = latest_group(spark, f"{store_root(spark)}/catalog") if resume else None
    if folder:
        return read_committed(spark, folder, "catalog", schemas.CATALOG)
    return read_table(spark, data_dir, "catalog_lots")


def catalog_refresh(spark: SparkSession, data_dir: str, strict: bool = False,
                    categories: Sequence[str] | None = None, provinces: Sequence[str] | None = None,
                    max_pages: int = 0, resume: bool = False) -> DataFrame:
    """Every landed catalog page merged into the stored catalog (pages cut per scope).

    Rejected pages are quarantined; with strict, any rejected page fails the run
    before anything is written, as one bad page aborted the original tool.
    With categories or provinces (names or ids, resolved against the landed
    province lookups) only pages requested for that scope are merged. With
    resume the run builds on the catalog that was committed last.
    """
    pages = read_table(spark, data_dir, "catalog_pages")
    if categories is not None or provinces:
        ids = resolved_province_ids(spark, data_dir, provinces) if provinces else ()
        pages = cat.scope_pages(pages, cat.DEFAULT_CATEGORIES if categories is None else categories, ids)
    merged = merge_landed_pages(pages, current_catalog(spark, data_dir, resume), load_time(),
                                staging=new_folder(spark, "staging"), max_pages=max_pages)
    if strict and not merged.rejects.isEmpty():
        raise RejectedPagesError("landed catalog pages were rejected; see landing_quarantine")
    return write_catalog(spark, merged)


def resolved_province_ids(spark: SparkSession, data_dir: str, inputs: Sequence[str]) -> list[str]:
    """Province ids for user inputs; an unknown or ambiguous input fails the run."""
    provinces = landed.decode_provinces(read_table(spark, data_dir, "province_responses"))
    rows = resolve_provinces(inputs_frame(spark, inputs), provinces.select("id", "name")).collect()
    bad = [r.input for r in rows if r.status not in ("id", "resolved")]
    if bad:
        raise ValueError(f"province inputs not resolved to one province: {bad}")
    return [r.province_id for r in sorted(rows, key=lambda r: r.position)]


def all_pages_merged(spark: SparkSession, data_dir: str) -> CatalogMerge:
    """All accepted landed pages, without a page cut, about to be merged into the stored catalog."""
    return merge_landed_pages(read_table(spark, data_dir, "catalog_pages"), read_table(spark, data_dir, "catalog_lots"),
                              load_time(), cut=False, staging=new_folder(spark, "staging"))


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted landed records (no page cut) merged into the stored catalog by id."""
    return write_catalog(spark, all_pages_merged(spark, data_dir), fail_on_violation=False)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of the catalog that upsert_catalog would write."""
    return merge.key_violations(reliable(all_pages_merged(spark, data_dir).table.select("id", "lot_id")))


# ---------------------------------------------------------------- details

@dataclass
class DetailRefresh:
    details: DataFrame
    ledger: DataFrame
    charges: DataFrame
    report: DataFrame
    quarantine: DataFrame


@dataclass
class DetailState:
    """What a detail run builds on: stored details, the ledger and the lookups that the ledger counts."""
    details: DataFrame
    ledger: DataFrame | None = None
    charged: DataFrame | None = None


def detail_state(spark: SparkSession, data_dir: str, resume: bool) -> DetailState:
    """The stored details; with resume, the details, ledger and charges committed last, if any."""
    folder = latest_group(spark, f"{store_root(spark)}/details") if resume else None
    if not folder:
        return DetailState(read_table(spark, data_dir, "lot_details"))
    return DetailState(read_committed(spark, folder, "details", schemas.DETAILS),
                       read_committed(spark, folder, "ledger", schemas.LEDGER),
                       read_committed(spark, folder, "charges", schemas.CHARGES))


def merged_details(g: GeocodeRun, stored: DataFrame, run_ts: dt.datetime, keep_coordinates: bool = False) -> DetailRefresh:
    """The geocoded documents merged into the stored details, with the ledger, charges, report and rejects."""
    table = merge.upsert_details(stored, det.flatten_details(g.documents), run_ts, g.admitted, keep_coordinates)
    charges = g.new_admissions.filter("located").select("run_id", "seq", "quota_month")
    return DetailRefresh(table, geo.add_geocode_usage(g.ledger, g.new_admissions),
                         charges if g.charged is None else charges.unionByName(g.charged),
                         geo.run_report(g.assessed, g.admitted), landed.detail_rejects(g.assessed))


def next_details(spark: SparkSession, data_dir: str, run_ts: dt.datetime, quota: int = geo.DEFAULT_QUOTA,
                 keep_coordinates: bool = False, state: DetailState | None = None,
                 worklist: DataFrame | None = None, geocoder: bool = True) -> DetailRefresh:
    """Decode, geocode under the quota, and merge landed detail responses.

    A lookup that the state's ledger counts already is not charged again. With
    a worklist, only responses to its lots count.
    """
    state = state or detail_state(spark, data_dir, resume=False)
    g = geocode_run(spark, data_dir, quota, staging=new_folder(spark, "staging"), ledger=state.ledger,
                    charged=state.charged, worklist=worklist, geocoder=geocoder)
    return merged_details(g, state.details, run_ts, keep_coordinates)


def write_details(spark: SparkSession, refresh: DetailRefresh) -> dict[str, str]:
    """Details, ledger, charges and quarantine land in one committed folder; run counts are printed."""
    folder = next_group(spark, f"{store_root(spark)}/details")
    paths = commit_group(spark, folder, {"details": refresh.details, "ledger": refresh.ledger,
                                         "charges": refresh.charges, "quarantine": refresh.quarantine})
    for row in refresh.report.orderBy("run_id").toLocalIterator():
        print(f"run {row.run_id}: {row.saved} saved, {row.failed} failed, {row.geocoded} geocoded",
              flush=True)
    paths["folder"] = folder
    return paths


def detail_refresh(spark: SparkSession, data_dir: str, quota: int = geo.DEFAULT_QUOTA,
                   keep_coordinates: bool = False, resume: bool = False) -> DataFrame:
    """Detail run over all landed responses; returns the next details table.

    Refreshed rows without a located geocode lose stored coordinates, as the
    tool always did, unless keep_coordinates keeps the stored pair. With resume
    the run builds on the details, ledger and charges that were committed last.
    """
    state = detail_state(spark, data_dir, resume)
    paths = write_details(spark, next_details(spark, data_dir, load_time(), quota, keep_coordinates, state))
    return read_committed(spark, paths["folder"], "details", schemas.DETAILS)


def pending_detail_run(spark: SparkSession, data_dir: str, refresh_all: bool = False, geocoder: bool = True,
                       quota: int = geo.DEFAULT_QUOTA, resume: bool = False,
                       catalog: DataFrame | None = None) -> DataFrame:
    """Detail run over the catalog's worklist: lots that have no details yet, or all lots with refresh_all.

    Responses to any other lot change and charge nothing. Without a geocoder
    refreshed rows get no coordinates and the ledger stays as it is. catalog
    defaults to the stored one; resume is explained at detail_refresh.
    """
    state = detail_state(spark, data_dir, resume)
    if catalog is None:
        catalog = current_catalog(spark, data_dir, resume)
    worklist = catalog if refresh_all else merge.pending_lots(catalog, state.details)
    paths = write_details(spark, next_details(spark, data_dir, load_time(), quota, state=state, worklist=worklist,
                                              geocoder=geocoder))
    return read_committed(spark, paths["folder"], "details", schemas.DETAILS)


def upsert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents merged into the stored details without a geocoder."""
    folder = new_folder(spark, "details-without-ledger")
    assessed = stage(landed.assess_detail_responses(read_table(spark, data_dir, "detail_responses")),
                     f"{folder}/_responses")
    table = merge.upsert_details(read_table(spark, data_dir, "lot_details"),
                                 det.flatten_details(landed.accepted_documents(assessed)), load_time())
    commit_group(spark, folder, {"details": table})
    return read_committed(spark, folder, "details", schemas.DETAILS)


# ---------------------------------------------------------------- export and whole runs

def export_tables(spark: SparkSession, catalog: DataFrame, details: DataFrame,
                  folder: str | None = None) -> DataFrame:
    """Write the catalog, and the details when non-empty, to a new export folder.

    The ledger is never exported. Returns (table, rows) per table written.
    """
    folder = folder or new_folder(spark, "export")
    tables = {"catalog": catalog.select(*merge.CATALOG_COLUMNS)}
    if not details.isEmpty():
        tables["details"] = details.select(*merge.DETAIL_COLUMNS)
    commit_group(spark, folder, tables)
    out = None
    for name, schema in (("catalog", schemas.CATALOG), ("details", schemas.DETAILS)):
        if name not in tables:
            continue
        n = read_committed(spark, folder, name, schema).agg(F.count(F.lit(1)).alias("rows"))
        part = n.select(F.lit(name).alias("table"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_tables(spark, read_table(spark, data_dir, "catalog_lots"),
                         read_table(spark, data_dir, "lot_details"))


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported details with the fixed stored schema (missing table: empty)."""
    return read_with_schema(spark, f"{data_dir.rstrip('/')}/lot_details.parquet", schemas.DETAILS)


def full_refresh(spark: SparkSession, data_dir: str, quota: int = geo.DEFAULT_QUOTA, resume: bool = False) -> DataFrame:
    """Every landed page and response merged, then exported; returns store_stats of the next tables."""
    catalog = catalog_refresh(spark, data_dir, resume=resume)
    details = detail_refresh(spark, data_dir, quota, resume=resume)
    export_tables(spark, catalog, details)
    return stats.store_stats(catalog, details)


def scoped_full_run(spark: SparkSession, data_dir: str, categories: Sequence[str] = cat.DEFAULT_CATEGORIES,
                    provinces: Sequence[str] = (), max_pages: int = 0, refresh_all: bool = False,
                    geocoder: bool = True, quota: int = geo.DEFAULT_QUOTA, resume: bool = False) -> DataFrame:
    """The catalog of some categories and provinces, details of the lots that lack them, and an export.

    Lots that the catalog part has just listed get their details as well.
    Province names are resolved first: an unknown or ambiguous one fails the
    run before anything is written. Returns store_stats of the next tables.
    """
    catalog = catalog_refresh(spark, data_dir, categories=categories, provinces=provinces, max_pages=max_pages,
                              resume=resume)
    details = pending_detail_run(spark, data_dir, refresh_all, geocoder, quota, resume, catalog)
    export_tables(spark, catalog, details)
    return stats.store_stats(catalog, details)


# ---------------------------------------------------------------- worklists

def detail_worklist(spark: SparkSession, data_dir: str, refresh_all: bool = False) -> DataFrame:
    return merge.detail_worklist(read_table(spark, data_dir, "catalog_lots"),
                                 read_table(spark, data_dir, "lot_details"), refresh_all)


def pending_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.pending_lots(read_table(spark, data_dir, "catalog_lots"),
                              read_table(spark, data_dir, "lot_details")).select(
        "id", "lot_id", "title", "scraped_at")


def attach_detail_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    assessed = landed.assess_detail_responses(read_table(spark, data_dir, "detail_responses"))
    return merge.attach_detail_responses(assessed, read_table(spark, data_dir, "lot_details"))


def stuck_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    assessed = landed.assess_detail_responses(read_table(spark, data_dir, "detail_responses"))
    return merge.stuck_lots(assessed, read_table(spark, data_dir, "lot_details"))


# Reference SQL (DuckDB dialect) for the worklist jobs.
PENDING_LOTS_SQL = """
SELECT c.id, c.lot_id, c.title, c.scraped_at FROM catalog_lots c
WHERE NOT EXISTS (SELECT 1 FROM lot_details d WHERE d.lot_id = c.lot_id)
"""

DETAIL_WORKLIST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY scraped_at DESC, run_id DESC, scope_seq DESC, page DESC,
                                 pos DESC, id) AS INTEGER) AS position, lot_id, id
FROM catalog_lots c WHERE NOT EXISTS (SELECT 1 FROM lot_details d WHERE d.lot_id = c.lot_id)
"""
