"""Keyed merges of batches into stored tables, key checks and worklists.

Joins between tables that both grow carry a merge hint. Without it Spark
broadcasts every side it takes for small, which passes it through the driver
again in each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auctionlake import schemas
from auctionlake.operators.ordering import sorted_position

CATALOG_COLUMNS = [f.name for f in schemas.CATALOG.fields]
DETAIL_COLUMNS = [f.name for f in schemas.DETAILS.fields]
PROPERTY_COLUMNS = [f.name for f in schemas.PROPERTIES.fields]


def last_arrival(batch: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Per key, the row with the greatest order tuple (a partial aggregation, skew-safe)."""
    values = [c for c in batch.columns if c != key]
    agg = batch.groupBy(key).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_w"))
    return agg.select(key, *[F.col(f"_w.{c}").alias(c) for c in values])


def upsert(current: DataFrame, winners: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Current rows whose key the batch does not carry, plus the batch's winning rows."""
    kept = current.join(winners.select(key).hint("merge"), key, "left_anti")
    return kept.select(*columns).unionByName(winners.select(*columns))


def catalog_winners(normalized: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The batch's catalog rows, one per id: the latest arrival wins, even at a lower version."""
    winners = last_arrival(normalized, "id", ["run_id", "scope_seq", "page", "pos"])
    return winners.withColumn("scraped_at", F.lit(run_ts).cast("timestamp_ntz")).select(*CATALOG_COLUMNS)


def upsert_catalog(current: DataFrame, normalized: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Insert or replace whole catalog rows by id."""
    return upsert(current, catalog_winners(normalized, run_ts), "id", CATALOG_COLUMNS)


def upsert_details(current: DataFrame, flat: DataFrame, run_ts: dt.datetime,
                   coordinates: DataFrame | None = None,
                   keep_coordinates: bool = False) -> DataFrame:
    """Insert or replace detail rows by id; the greatest (run_id, seq) wins.

    Refreshed rows take their coordinates from `coordinates` (run_id, seq,
    latitude, longitude) and are NULL without it, erasing stored ones, as the
    tool always did. With keep_coordinates, a refreshed row that got no
    coordinates keeps the stored pair instead.
    """
    winners = last_arrival(flat, "id", ["run_id", "seq"])
    if coordinates is not None:
        winners = winners.join(coordinates.select("run_id", "seq", "latitude", "longitude").hint("merge"),
                               ["run_id", "seq"], "left")
    else:
        winners = winners.withColumn("latitude", F.lit(None).cast("double")) \
            .withColumn("longitude", F.lit(None).cast("double"))
    winners = winners.withColumn("scraped_at", F.lit(run_ts).cast("timestamp_ntz"))
    if keep_coordinates:
        stored = current.select("id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"))
        winners = winners.join(stored.hint("merge"), "id", "left")
        missing = F.col("latitude").isNull() | F.col("longitude").isNull()
        winners = (winners.withColumn("latitude", F.when(missing, F.col("_lat")).otherwise(F.col("latitude")))
                   .withColumn("longitude", F.when(missing, F.col("_lng")).otherwise(F.col("longitude")))
                   .drop("_lat", "_lng"))
    return upsert(current, winners, "id", DETAIL_COLUMNS)


def key_violations(table: DataFrame) -> DataFrame:
    """NULL ids, repeated ids and lot ids held by two or more ids; empty means the write may go on."""
    empty_ids = F.array().cast("array<string>")
    null_ids = (table.filter(F.col("id").isNull()).agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 0)
                .select(F.lit("null_id").alias("kind"), F.lit(None).cast("string").alias("value"),
                        empty_ids.alias("ids"), "rows"))
    repeated = (table.filter(F.col("id").isNotNull()).groupBy("id")
                .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
                .select(F.lit("repeated_id").alias("kind"), F.col("id").alias("value"),
                        F.array(F.col("id")).alias("ids"), "rows"))
    pairs = (table.filter(F.col("lot_id").isNotNull()).groupBy("lot_id", "id")
             .agg(F.count(F.lit(1)).alias("_n")))
    several = pairs.groupBy("lot_id").agg(F.count("id").alias("_ids")).filter(F.col("_ids") > 1)
    shared = (pairs.join(several, "lot_id", "left_semi").groupBy("lot_id")
              .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.sum("_n").alias("rows"))
              .select(F.lit("lot_under_two_ids").alias("kind"), F.col("lot_id").alias("value"), "ids", "rows"))
    return null_ids.unionByName(repeated).unionByName(shared)


def keys_hold(table: DataFrame) -> bool:
    """Whether key_violations would find nothing; ids are only counted, never gathered."""
    pairs = table.groupBy("id", "lot_id").agg(F.count(F.lit(1)).alias("n"))
    ids = pairs.groupBy("id").agg(F.sum("n").alias("n")).filter("id is null or n > 1")
    lots = pairs.groupBy("lot_id").agg(F.count("id").alias("n")).filter("lot_id is not null and n > 1")
    return ids.select("n").unionAll(lots.select("n")).isEmpty()


def merge_keeps_keys(current: DataFrame, winners: DataFrame) -> bool:
    """Whether upserting the winners by id leaves the keys of a table as valid as they are.

    Only what the batch touches is looked at: a missing id, a lot id that two
    winners share, and a lot id that a row staying in the table holds under
    another id. winners has one row per id.
    """
    new = winners.select("id", "lot_id")
    shared = new.filter("lot_id is not null").groupBy("lot_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    held = (current.select("lot_id", F.col("id").alias("held_by")).join(new.hint("merge"), "lot_id").filter("held_by <> id")
            .join(new.select(F.col("id").alias("held_by")).hint("merge"), "held_by", "left_anti"))
    broken = new.filter("id is null").select(F.lit(1)).unionAll(shared.select(F.lit(1))).unionAll(held.select(F.lit(1)))
    return broken.isEmpty()


def detailed_lot_ids(details: DataFrame) -> DataFrame:
    return details.select(F.col("lot_id").alias("_lot")).distinct()


def pending_lots(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Catalog rows whose lot id has no detail row."""
    return catalog.join(details.select("lot_id").hint("merge"), "lot_id", "left_anti")


def detail_worklist(catalog: DataFrame, details: DataFrame, refresh_all: bool = False) -> DataFrame:
    """Lots to fetch, newest first: by scraped_at, then arrival descending, then id."""
    lots = catalog if refresh_all else pending_lots(catalog, details)
    lots = lots.select("id", "lot_id", "scraped_at", "run_id", "scope_seq", "page", "pos")
    ranked = sorted_position(lots, [F.col("scraped_at").desc(), F.col("run_id").desc(),
                                    F.col("scope_seq").desc(), F.col("page").desc(),
                                    F.col("pos").desc(), F.col("id").asc()])
    return ranked.select("position", "lot_id", "id")


def attach_detail_responses(assessed: DataFrame, details: DataFrame) -> DataFrame:
    """Each request's outcome (ok, failed, rejected) and whether its lot stays pending."""
    outcome = (F.when(F.col("reason").isNull(), F.lit("ok"))
               .when(F.col("reason") == "failed_fetch", F.lit("failed")).otherwise(F.lit("rejected")))
    lots = detailed_lot_ids(details)
    rows = assessed.join(lots, assessed["requested_lot_id"] == lots["_lot"], "left")
    pending = (outcome != "ok") & F.col("_lot").isNull()
    return rows.select("run_id", "seq", "requested_lot_id", outcome.alias("outcome"),
                       pending.alias("stays_pending"))


def stuck_lots(assessed: DataFrame, details: DataFrame) -> DataFrame:
    """Lots requested in two or more runs, never accepted and still without a detail row."""
    per_lot = assessed.groupBy("requested_lot_id").agg(
        F.countDistinct("run_id").alias("runs"), F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("_ok"),
        F.max("run_id").alias("last_run_id"))
    stuck = per_lot.filter((F.col("runs") >= 2) & (F.col("_ok") == 0)).drop("_ok")
    lots = detailed_lot_ids(details)
    return stuck.join(lots, stuck["requested_lot_id"] == lots["_lot"], "left_anti")


def upsert_properties(current: DataFrame, extracted: DataFrame,
                      columns: list[str] | None = None) -> DataFrame:
    """Merge new property records by id: the latest fetch wins among new rows (ties: larger
    page_id); for an id in both, each field is the new value when not NULL, else the stored one."""
    values = [c for c in (columns or PROPERTY_COLUMNS) if c != "id"]
    newest = extracted.groupBy("id").agg(
        F.max_by(F.struct(*values), F.struct("fetched_at", "page_id")).alias("_n"))
    new = newest.select("id", *[F.col(f"_n.{c}").alias(f"_new_{c}") for c in values])
    joined = current.join(new, "id", "full")
    merged = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in values]
    return joined.select("id", *merged)
