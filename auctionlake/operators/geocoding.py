"""Geocoding under a monthly quota: answers, admission, coordinates and the usage ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.functions.dates import stamp_month
from auctionlake.functions.text import has_visible_char
from auctionlake.operators.ordering import sorted_position
from auctionlake.operators.search import first_item_address

DEFAULT_QUOTA = 1000


def latest_geocode_answers(decoded: DataFrame) -> DataFrame:
    """One answer per exact address text: the latest, preferring located, then smaller coordinates."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order_key = F.struct(
        (-F.unix_micros(F.col("fetched_at").cast("timestamp"))).alias("k0"),
        F.when(located, 0).otherwise(1).alias("k1"),
        F.col("latitude").alias("k2"), F.col("longitude").alias("k3"),
        F.col("status").isNull().alias("k4"), F.col("status").alias("k5"))
    chosen = F.struct("fetched_at", "status", "latitude", "longitude")
    agg = decoded.groupBy("address").agg(F.min_by(chosen, order_key).alias("c"),
                                         F.count(F.lit(1)).alias("answers"))
    return agg.select("address", "c.fetched_at", "c.status", "c.latitude", "c.longitude", "answers")


def stamp_run(responses: DataFrame) -> DataFrame:
    """Per detail run: load time (earliest fetch) and the UTC month its geocoding is charged to."""
    runs = responses.groupBy("run_id").agg(F.min("fetched_at").alias("run_ts"))
    return runs.withColumn("quota_month", stamp_month(F.col("run_ts")))


def month_usage(ledger: DataFrame, month: str | None = None) -> DataFrame:
    """Lookups charged in one month, 0 without a ledger row; default the ledger's latest month."""
    if month is None:
        months = ledger.agg(F.max("month").alias("month"))
    else:
        months = ledger.sparkSession.createDataFrame([(month,)], "month string")
    sums = ledger.groupBy("month").agg(F.sum("count").alias("_used"))
    joined = months.join(sums, "month", "left")
    return joined.select("month", F.coalesce(F.col("_used"), F.lit(0)).cast("bigint").alias("used"))


def admit_by_quota(candidates: DataFrame, runs: DataFrame, answers: DataFrame, ledger: DataFrame,
                   quota: int = DEFAULT_QUOTA, charged: DataFrame | None = None, salts: int = 64) -> DataFrame:
    """Which candidates may call the geocoder: in (run_id, seq) order per quota month, a row
    is tried while used + earlier hits < quota, and located when tried and hit. Located
    rows carry the coordinates of their address.

    With R = quota - used, the rows tried are those up to and including the
    R-th hit (all rows if there are fewer hits; none if R <= 0). Only the R-th
    hit's position is needed, so each month keeps at most R hits per salt and
    then R overall: bounded work however many candidates a month has.

    charged (run_id, seq) lists lookups that the ledger already counts. They
    stay admitted and take nothing from what is left of the quota.

    Only tables with a row per run or month are broadcast. Candidates, answers
    and charges grow, and a broadcast would send them through the driver.
    """
    found = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    places = answers.filter(found).select("address", "latitude", "longitude")
    rows = candidates.join(F.broadcast(runs.select("run_id", "quota_month")), "run_id").join(places.hint("merge"), "address", "left")
    if charged is None:
        rows = rows.withColumn("_paid", F.lit(False))
    else:
        rows = rows.join(charged.select("run_id", "seq", F.lit(True).alias("_paid")).hint("merge"), ["run_id", "seq"], "left") \
            .withColumn("_paid", F.coalesce("_paid", F.lit(False)))
    used = ledger.groupBy(F.col("month").alias("quota_month")).agg(F.sum("count").alias("used"))
    budget = runs.select("quota_month").distinct().join(used, "quota_month", "left").select(
        "quota_month", (F.lit(quota) - F.coalesce(F.col("used"), F.lit(0))).cast("bigint").alias("remaining"))
    hits = rows.filter(found & ~F.col("_paid")).select("quota_month", "run_id", "seq").join(F.broadcast(budget), "quota_month")
    salt = F.pmod(F.xxhash64("run_id", "seq"), F.lit(salts))
    per_salt = Window.partitionBy("quota_month", "_salt").orderBy("run_id", "seq")
    local = (hits.withColumn("_salt", salt).withColumn("_r", F.row_number().over(per_salt))
             .filter(F.col("_r") <= F.col("remaining")))
    per_month = Window.partitionBy("quota_month").orderBy("run_id", "seq")
    cutoff = local.withColumn("_k", F.row_number().over(per_month)).filter(F.col("_k") == F.col("remaining"))
    limits = budget.join(cutoff.select("quota_month", F.struct("run_id", "seq").alias("_cut")), "quota_month", "left")
    upto_cut = F.col("_cut").isNull() | (F.struct("run_id", "seq") <= F.col("_cut"))
    tried = F.col("_paid") | ((F.col("remaining") > 0) & upto_cut)
    located = F.col("tried") & found
    return (rows.join(F.broadcast(limits), "quota_month").withColumn("tried", tried)
            .select("run_id", "seq", "quota_month", "lot_id", "address", "tried", located.alias("located"),
                    F.when(located, F.col("latitude")).alias("latitude"),
                    F.when(located, F.col("longitude")).alias("longitude")))


def enrich_coordinates(documents: DataFrame, admitted: DataFrame) -> DataFrame:
    """Every accepted document with coordinates when its address was admitted and found."""
    docs = documents.select("run_id", "seq", F.col("doc.id").alias("id"),
                            F.col("doc.lotLelangId").alias("lot_id"))
    found = admitted.select("run_id", "seq", "address", "latitude", "longitude")
    return docs.join(found, ["run_id", "seq"], "left")


def uncharged(admitted: DataFrame, charged: DataFrame | None) -> DataFrame:
    """The admissions that the ledger does not count yet."""
    return admitted if charged is None else admitted.join(charged.hint("merge"), ["run_id", "seq"], "left_anti")


def run_report(assessed: DataFrame, admitted: DataFrame) -> DataFrame:
    """Per detail run: requests, saved and failed responses, and geocoded lots."""
    counts = assessed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("saved"))
    geo = admitted.groupBy("run_id").agg(F.count(F.when(F.col("located"), 1)).alias("geocoded"))
    out = counts.join(geo, "run_id", "left")
    return out.select("run_id", "requests", "saved", (F.col("requests") - F.col("saved")).alias("failed"),
                      F.coalesce(F.col("geocoded"), F.lit(0)).cast("bigint").alias("geocoded"))


def add_geocode_usage(ledger: DataFrame, admitted: DataFrame) -> DataFrame:
    """The ledger plus one charged lookup per located row, keyed by month."""
    charges = admitted.filter(F.col("located")).groupBy(F.col("quota_month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("_charged"))
    stored = ledger.groupBy("month").agg(F.sum("count").alias("_stored"))
    joined = stored.join(charges, "month", "full")
    total = F.coalesce(F.col("_stored"), F.lit(0)) + F.coalesce(F.col("_charged"), F.lit(0))
    return joined.select("month", total.cast("int").alias("count"))


def quota_replay_by_month(admitted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per month: lookups used before, candidates, tried, located and used after."""
    per_month = admitted.groupBy(F.col("quota_month").alias("month")).agg(
        F.count(F.lit(1)).alias("candidates"), F.count(F.when(F.col("tried"), 1)).alias("tried"),
        F.count(F.when(F.col("located"), 1)).alias("located"))
    stored = ledger.groupBy("month").agg(F.sum("count").alias("used_before"))
    joined = stored.join(per_month, "month", "full")
    zero = F.lit(0).cast("bigint")
    before = F.coalesce(F.col("used_before"), zero).cast("bigint")
    located = F.coalesce(F.col("located"), zero)
    return joined.select("month", before.alias("used_before"),
                         F.coalesce(F.col("candidates"), zero).alias("candidates"),
                         F.coalesce(F.col("tried"), zero).alias("tried"), located.alias("located"),
                         (before + located).alias("used_after"))


def geocode_address_reuse(decoded: DataFrame) -> DataFrame:
    """Addresses answered more than once: lookups, successes and distinct located answers."""
    ok = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    agg = decoded.groupBy("address").agg(
        F.count(F.lit(1)).alias("lookups"), F.count(F.when(ok, 1)).alias("successes"),
        F.countDistinct(F.when(ok, F.struct("latitude", "longitude"))).alias("locations"))
    return agg.filter(F.col("lookups") >= 2)


def _located() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def missing_places(details: DataFrame, catalog: DataFrame) -> DataFrame:
    """(id, lot_id, address) of the details without coordinates: the first item's address, else the catalog's location."""
    places = catalog.groupBy("lot_id").agg(F.min_by("location", "id").alias("_location"))
    rows = details.filter(~_located()).join(places, "lot_id", "left").select(
        "id", "lot_id", F.coalesce(first_item_address("items_json"), F.col("_location")).alias("address"))
    return rows.filter(F.col("address").isNotNull() & has_visible_char(F.col("address")))


def backfill_coordinates(details: DataFrame, catalog: DataFrame, decoded: DataFrame) -> DataFrame:
    """The details with coordinates filled in where an answer for their exact address has some.

    The latest such answer counts; a later one without coordinates hides
    nothing. Rows that have both coordinates, and all other columns, stay.
    """
    answers = latest_geocode_answers(decoded.filter(_located())).select(
        "address", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lng"))
    found = missing_places(details, catalog).join(answers, "address").select("id", "_lat", "_lng")
    filled = details.join(found, "id", "left")
    hit = F.col("_lat").isNotNull()
    return filled.withColumn("latitude", F.when(hit, F.col("_lat")).otherwise(F.col("latitude"))).withColumn(
        "longitude", F.when(hit, F.col("_lng")).otherwise(F.col("longitude"))).select(details.columns)


def _following(month: str) -> str:
    return (dt.date.fromisoformat(f"{month}-01") + dt.timedelta(days=31)).strftime("%Y-%m")


def geocode_plan(details: DataFrame, catalog: DataFrame, decoded: DataFrame, ledger: DataFrame,
                 quota: int = DEFAULT_QUOTA, month: str | None = None) -> DataFrame:
    """Each address still to look up, the most wanted first, with the month whose quota has room for it.

    The plan starts in month (default: the ledger's latest) and counts every
    lookup as a success. Ledger months may have less room; all later ones have
    the whole quota, so their number follows from the position alone.
    """
    answers = decoded.groupBy("address").agg(F.count(F.lit(1)).alias("failed_answers"), F.max(_located()).alias("_found"))
    wanted = missing_places(details, catalog).groupBy("address").agg(F.countDistinct("lot_id").alias("lots")).join(
        answers, "address", "left").filter("not coalesce(_found, false)")
    placed = sorted_position(wanted, [F.desc("lots"), F.col("address")], dtype="bigint")

    used = {r.month: r.n for r in ledger.groupBy("month").agg(F.sum("count").alias("n")).collect()}
    month = month or max(used, default=None)
    if month is None:
        raise ValueError("the ledger is empty: say in which month the plan starts")
    room, planned = 0, None
    while month <= max(used, default=""):
        room += max(0, quota - used.get(month, 0))
        fits = F.col("position") <= room
        planned = F.when(fits, F.lit(month)) if planned is None else planned.when(fits, F.lit(month))
        month = _following(month)
    after = F.date_format(F.add_months(F.lit(f"{month}-01").cast("date"),
                                       F.floor((F.col("position") - 1 - room) / quota).cast("int")), "yyyy-MM")
    return placed.select("address", "lots", F.coalesce("failed_answers", F.lit(0)).alias("failed_answers"), "position",
                         (after if planned is None else planned.otherwise(after)).alias("planned_month"))
