"""Operators over decoded catalog pages: normalizing, ordering, scoping and paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.functions.text import signed_int32, strict_amount
from auctionlake.session import reliable

ARRIVAL = ["run_id", "scope_seq", "page", "pos"]
SCOPE = ["run_id", "scope_seq"]
TEXT_COLUMNS = ["deposit_deadline", "location", "office_id", "office_name", "starts_at",
                "ends_at", "status", "bid_method"]
STORED_VALUE_COLUMNS = ["id", "lot_id", "title", "price", "deposit", *TEXT_COLUMNS, "version"]
DEFAULT_CATEGORIES = ("Ruko", "Rumah", "Tanah")


def clean_amounts(records: DataFrame) -> DataFrame:
    """Wire amount texts beside their strict BIGINT values."""
    return records.select(*ARRIVAL, "price_text", strict_amount(F.col("price_text")).alias("price"),
                          "deposit_text", strict_amount(F.col("deposit_text")).alias("deposit"))


def normalize_catalog(records: DataFrame) -> DataFrame:
    """Decoded wire records -> stored catalog values (arrival columns kept)."""
    return records.select(
        "id", "lot_id", "title",
        strict_amount(F.col("price_text")).alias("price"),
        strict_amount(F.col("deposit_text")).alias("deposit"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS],
        signed_int32(F.coalesce(F.col("version"), F.lit(0).cast("bigint"))).alias("version"),
        *ARRIVAL)


def accepted_pages(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("reason").isNull())


def with_arrival_offsets(pages: DataFrame) -> DataFrame:
    """Adds first_rank: the global 1-based rank of each accepted page's first record.

    Ranks follow (run_id, scope_seq, page, pos). Offsets are summed in three
    levels (runs, scopes within a run, pages within a scope), so no window ever
    has to hold all records, or all pages, in one partition.
    """
    pages = pages.withColumn("_n", F.size("records").cast("bigint"))
    scopes = pages.groupBy(*SCOPE).agg(F.sum("_n").alias("_scope_n"))
    runs = scopes.groupBy("run_id").agg(F.sum("_scope_n").alias("_run_n"))
    before_run = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    run_off = runs.select("run_id", F.coalesce(F.sum("_run_n").over(before_run), F.lit(0))
                          .alias("_run_off"))
    scope_off = scopes.withColumn(
        "_scope_off", F.sum("_scope_n").over(Window.partitionBy("run_id").orderBy("scope_seq")
                                             .rowsBetween(Window.unboundedPreceding, -1)))
    scope_off = scope_off.select(*SCOPE, F.coalesce("_scope_off", F.lit(0)).alias("_scope_off"))
    page_off = F.sum("_n").over(Window.partitionBy(*SCOPE).orderBy("page")
                                .rowsBetween(Window.unboundedPreceding, -1))
    pages = pages.withColumn("_page_off", F.coalesce(page_off, F.lit(0)))
    out = pages.join(scope_off, SCOPE).join(run_off, "run_id")
    first = F.col("_run_off") + F.col("_scope_off") + F.col("_page_off") + F.lit(1)
    return out.withColumn("first_rank", first).drop("_n", "_page_off", "_scope_off", "_run_off")


def combine_landed_batches(assessed: DataFrame) -> DataFrame:
    """All accepted records of all landed batches in one arrival order, repeats kept."""
    pages = with_arrival_offsets(accepted_pages(assessed))
    rows = pages.select(*SCOPE, "page", "first_rank", F.posexplode("records").alias("pos", "r"))
    return rows.select(*SCOPE, "page", F.col("pos").cast("int").alias("pos"),
                       F.col("r.id").alias("id"),
                       (F.col("first_rank") + F.col("pos")).cast("bigint").alias("arrival_rank"))


def scope_pages(pages: DataFrame, categories: Sequence[str] = DEFAULT_CATEGORIES,
                provinces: Sequence[str] = ()) -> DataFrame:
    """Landed pages requested for exactly the wanted category set and the wanted provinces."""
    wanted = sorted(set(categories))
    as_set = F.array_sort(F.array_distinct(F.col("categories")))
    if wanted:
        cond = as_set == F.array(*[F.lit(c) for c in wanted])
    else:
        cond = F.size("categories") == 0
    if provinces:
        cond = cond & F.col("province_id").isin(list(provinces))
    return pages.filter(cond)


def page_stops(assessed: DataFrame, max_pages: int = 0) -> Column:
    """Whether an accepted page meets the paging stop rule."""
    stop = (F.col("page") >= F.coalesce(F.col("total_page"), F.lit(1))) | (F.size("records") == 0)
    if max_pages > 0:
        stop = stop | (F.col("page") >= F.lit(max_pages))
    return stop


def cut_pages(assessed: DataFrame, max_pages: int = 0) -> DataFrame:
    """Accepted pages up to and including the first stopping page of their scope.

    The first stop per scope is a partial aggregation joined back on the scope
    key; AQE broadcasts the per-scope table when it is small.
    """
    pages = accepted_pages(assessed).withColumn("_stop", page_stops(assessed, max_pages))
    first = pages.groupBy(*SCOPE).agg(F.min(F.when(F.col("_stop"), F.col("page"))).alias("_first"))
    joined = pages.join(first, SCOPE)
    kept = joined.filter(F.col("_first").isNull() | (F.col("page") <= F.col("_first")))
    return kept.withColumn("stops", F.coalesce(F.col("page") == F.col("_first"), F.lit(False))) \
        .drop("_stop", "_first")


def page_summary(assessed: DataFrame) -> DataFrame:
    """Per scope: what page 1 advertised against what landed, without any cut."""
    ok = F.col("reason").isNull()
    first_ok = ok & (F.col("page") == 1)
    return assessed.groupBy(*SCOPE).agg(
        F.max("province_id").alias("province_id"),
        F.max(F.when(first_ok, F.coalesce(F.col("total_item"), F.lit(0)))).alias("advertised_items"),
        F.max(F.when(first_ok, F.coalesce(F.col("total_page"), F.lit(1)))).alias("advertised_pages"),
        F.count(F.lit(1)).cast("int").alias("pages_landed"),
        F.count(F.when(~ok, 1)).cast("int").alias("pages_rejected"),
        F.coalesce(F.sum(F.when(ok, F.size("records"))), F.lit(0)).cast("bigint").alias("items_received"))


def lot_price_history(normalized: DataFrame) -> DataFrame:
    """Per lot and run: the run's last price, the previous run's price and the change."""
    per_run = normalized.groupBy("lot_id", "run_id").agg(
        F.max_by("price", F.struct("scope_seq", "page", "pos")).alias("price"))
    prev = F.lag("price").over(Window.partitionBy("lot_id").orderBy("run_id"))
    return per_run.withColumn("previous_price", prev).withColumn(
        "change", F.try_subtract("price", "previous_price"))


CHANGE_COLUMNS = sorted(["lot_id", "title", "price", "deposit", "deposit_deadline", "location",
                         "office_id", "office_name", "starts_at", "ends_at", "status",
                         "bid_method", "version"])


def catalog_change_feed(normalized: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per run and record id: new, changed (naming the columns) or same against the previous state."""
    last = normalized.groupBy("run_id", "id").agg(
        F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("scope_seq", "page", "pos")).alias("cur"))
    w = Window.partitionBy("id").orderBy("run_id")
    with_prev = last.withColumn("prev_run", F.lag("cur").over(w))
    stored = catalog.select("id", F.struct(*CHANGE_COLUMNS).alias("stored"))
    joined = with_prev.join(stored, "id", "left")
    prev = F.coalesce(F.col("prev_run"), F.col("stored"))
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"cur.{c}").eqNullSafe(prev[c]), F.lit(c)) for c in CHANGE_COLUMNS]))
    change = (F.when(prev.isNull(), F.lit("new"))
              .when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("same")))
    out = joined.select("run_id", "id", change.alias("change"), diffs.alias("_d"))
    return out.select("run_id", "id", "change",
                      F.when(F.col("change") == "changed", F.col("_d"))
                      .otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def lot_version_regressions(records: DataFrame) -> DataFrame:
    """Arrivals whose version is lower than the same id's preceding versioned arrival."""
    versioned = records.filter(F.col("version").isNotNull()).select("id", *ARRIVAL, "version")
    prev = F.lag("version").over(Window.partitionBy("id").orderBy(*ARRIVAL))
    out = versioned.withColumn("previous_version", prev)
    return out.filter(F.col("version") < F.col("previous_version"))


def late_landings(pages: DataFrame) -> DataFrame:
    """Pages that landed after a run with a larger id had started; overtaken_by is the largest.

    Pages and run starts are sorted by time together, in ranges of about equal
    size, and the largest started run id is carried along each range and on to
    the next. A start at the very moment of a landing does not count.
    """
    once = pages.dropDuplicates(["run_id", "scope_seq", "page"]).select(
        "run_id", "scope_seq", "page", "landed_at", F.lit(None).cast("bigint").alias("_started"))
    starts = once.groupBy("run_id").agg(F.min("landed_at").alias("landed_at")).filter("landed_at IS NOT NULL")
    events = once.unionByName(starts.select("landed_at", F.col("run_id").alias("_started")), allowMissingColumns=True)
    ranged = reliable(events.repartitionByRange("landed_at").withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ranged.groupBy("_range").agg(F.max("_started").alias("_last"))
               .select("_range", F.max("_last").over(earlier).alias("_before")))
    pages_first = Window.partitionBy("_range").orderBy("landed_at", F.col("_started").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    seen = ranged.withColumn("_here", F.max("_started").over(pages_first)).filter("_started IS NULL")
    return (seen.join(carried, "_range")
            .withColumn("overtaken_by", F.greatest("_here", "_before"))
            .filter("overtaken_by > run_id")
            .select("run_id", "scope_seq", "page", "landed_at", "overtaken_by"))


def status_transitions(normalized: DataFrame) -> DataFrame:
    """Per lot: each run whose last listed status differs from the lot's previous run's."""
    per_run = normalized.groupBy("lot_id", "run_id").agg(
        F.max_by("status", F.struct("scope_seq", "page", "pos")).alias("status"))
    prev = F.lag("status").over(Window.partitionBy("lot_id").orderBy("run_id"))
    out = per_run.withColumn("previous_status", prev)
    return out.filter(F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("status"))) \
        .select("lot_id", "run_id", "previous_status", "status")
