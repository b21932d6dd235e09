"""Store statistics, dashboard facets, map clusters and per-office or per-province summaries."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auctionlake.operators.ordering import sorted_position


def _count_row(df: DataFrame, name: str, col_name: str = "rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(col_name)).select(F.lit(name).alias("name"), col_name)


def row_counts(catalog: DataFrame, details: DataFrame, located: DataFrame) -> DataFrame:
    """Row counts of the catalog, the details and the unfiltered located-lot search."""
    return (_count_row(catalog, "catalog").unionByName(_count_row(details, "details"))
            .unionByName(_count_row(located, "located")))


def status_breakdown(catalog: DataFrame) -> DataFrame:
    """Lots per status, largest first; '' is a group of its own.

    The ranking window sees one row per distinct status, after the aggregation.
    """
    counts = catalog.groupBy("status").agg(F.count(F.lit(1)).alias("lots"))
    order = Window.orderBy(F.desc("lots"), F.asc("status"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def location_facets(details: DataFrame) -> DataFrame:
    """Distinct non-empty seller provinces and cities, ranked within each facet.

    Cities are free text, so all values are sorted together in ranges; a rank
    is the position after the facet's first value.
    """
    def facet(name: str, col_name: str) -> DataFrame:
        values = details.select(F.col(col_name).alias("value"))
        values = values.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()
        return values.select(F.lit(name).alias("facet"), "value")
    both = facet("province", "seller_province").unionByName(facet("city", "seller_city"))
    placed = sorted_position(both, [F.col("facet"), F.col("value")])
    first = placed.groupBy("facet").agg(F.min("position").alias("_first"))
    return placed.join(first, "facet").select(
        "facet", "value", (F.col("position") - F.col("_first") + 1).cast("int").alias("rank"))


MAX_MERCATOR_LAT = 85.05112878


def mercator_cells(lat: Column, lng: Column, zoom: Column, cell_px: int) -> tuple[Column, Column]:
    """Web-Mercator pixel cell of a point at a zoom level, square cells of cell_px pixels."""
    world = F.pow(F.lit(2.0), zoom.cast("double")) * F.lit(256.0)
    x = (lng + F.lit(180.0)) / F.lit(360.0) * world
    clamped = F.greatest(F.least(lat, F.lit(MAX_MERCATOR_LAT)), F.lit(-MAX_MERCATOR_LAT))
    s = F.sin(F.radians(clamped))
    y = (F.lit(0.5) - F.log((F.lit(1.0) + s) / (F.lit(1.0) - s)) / F.lit(4.0 * math.pi)) * world
    return (F.floor(x / F.lit(float(cell_px))).cast("bigint"),
            F.floor(y / F.lit(float(cell_px))).cast("bigint"))


def map_clusters(located: DataFrame, zoom: int = 10, cell_px: int = 64) -> DataFrame:
    """Located lots grouped into square pixel cells: count and mean position per cell."""
    cx, cy = mercator_cells(F.col("lat"), F.col("lng"), F.lit(zoom), cell_px)
    cells = located.select(cx.alias("cell_x"), cy.alias("cell_y"), "lat", "lng")
    return cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("lots"),
                                                 F.avg("lat").alias("lat"),
                                                 F.avg("lng").alias("lng"))


def cluster_tiles(located: DataFrame, zooms: Iterable[int] = range(3, 16),
                  cell_px: int = 64) -> DataFrame:
    """map_clusters for every zoom level in one pass.

    A cell halves exactly from one level to the next, so points are counted
    into the cells of the finest level only, and those cells are added up.
    """
    levels = sorted({int(z) for z in zooms})
    cx, cy = mercator_cells(F.col("lat"), F.col("lng"), F.lit(levels[-1]), cell_px)
    finest = located.select(cx.alias("x"), cy.alias("y"), "lat", "lng").groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat"), F.sum("lng").alias("lng"))
    cells = finest.withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in levels])))
    coarser = f"{levels[-1]} - zoom"
    return cells.groupBy("zoom", F.expr(f"shiftright(x, {coarser})").alias("cell_x"),
                         F.expr(f"shiftright(y, {coarser})").alias("cell_y")).agg(
        F.sum("n").alias("lots"), (F.sum("lat") / F.sum("n")).alias("lat"), (F.sum("lng") / F.sum("n")).alias("lng"))


def store_stats(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Table row counts, then catalog lots per status ranked largest first."""
    tables = (catalog.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("table").alias("section"), F.lit("catalog").alias("label"), "n")
        .unionByName(details.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("table").alias("section"), F.lit("details").alias("label"), "n"))
        .withColumn("rank", F.lit(None).cast("int")))
    status = status_breakdown(catalog).select(
        F.lit("status").alias("section"), F.col("status").alias("label"),
        F.col("lots").alias("n"), "rank")
    return tables.unionByName(status)


def _lot_flags(details: DataFrame) -> DataFrame:
    """One row per lot id that has details: whether any of its details is located."""
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return details.groupBy("lot_id").agg(F.max(located.cast("int")).alias("_located"))


def office_activity(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Per office: lots, priced lots, their total and the top price, detailed and located lots.

    Details are first reduced to one row per lot id, so each catalog row counts once.
    """
    flags = _lot_flags(details).withColumnRenamed("lot_id", "_f_lot")
    rows = catalog.select("office_id", "lot_id", "price").join(
        flags, F.col("lot_id") == F.col("_f_lot"), "left")
    priced = F.col("price") > 0
    return rows.groupBy("office_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count(F.when(priced, 1)).alias("priced_lots"),
        F.when(F.count(F.when(priced, 1)) == 0, F.lit(0)).otherwise(
            F.try_sum(F.when(priced, F.col("price")))).cast("bigint").alias("total_price"),
        F.max("price").alias("max_price"),
        F.count(F.col("_f_lot")).alias("detailed_lots"),
        F.count(F.when(F.col("_located") == 1, 1)).alias("located_lots"))


def price_quantiles_by_province(catalog: DataFrame, details: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of positive prices per seller province (fan-out kept).

    percentile_approx keeps a bounded sketch per group, so a province holding a
    large share of the rows never collects its prices in one place.
    """
    d = details.select(F.col("lot_id").alias("_d_lot"), "seller_province").filter(
        F.col("seller_province") != "")
    c = catalog.select("lot_id", "price").filter(F.col("price") > 0)
    pairs = c.join(d, c["lot_id"] == d["_d_lot"], "inner")
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = pairs.groupBy(F.col("seller_province").alias("province")).agg(
        F.count(F.lit(1)).alias("lots"), q.alias("_q"))
    return out.select("province", "lots", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def distinct_sellers_approx(details: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Detail rows and an estimate of distinct non-empty seller names per seller province."""
    rows = details.filter(F.col("seller_province") != "")
    name = F.when(F.col("seller_name") != "", F.col("seller_name"))
    return rows.groupBy(F.col("seller_province").alias("province")).agg(
        F.count(F.lit(1)).alias("details"),
        F.approx_count_distinct(name, rsd).alias("sellers"))


def seller_activity(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """Per non-empty seller organisation: detail rows, distinct lots, located details and
    the total limit price of its distinct lots (each lot counted once)."""
    d = details.filter(F.col("seller_org") != "")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    per_org = d.groupBy("seller_org").agg(
        F.count(F.lit(1)).alias("details"), F.countDistinct("lot_id").alias("lots"),
        F.count(F.when(located, 1)).alias("located_details"))
    lots = d.select("seller_org", "lot_id").distinct()
    priced = lots.join(catalog.select("lot_id", "price"), "lot_id").groupBy("seller_org").agg(
        F.try_sum("price").alias("total_price"))
    out = per_org.join(priced, "seller_org", "left")
    return out.select("seller_org", "details", "lots", "located_details",
                      F.coalesce(F.col("total_price"), F.lit(0)).cast("bigint").alias("total_price"))


def deposit_ratio_check(catalog: DataFrame, low: float = 0.05, high: float = 0.5) -> DataFrame:
    """Catalog lots whose deposit is not a plausible share of the limit price.

    issue is 'no_price' (price <= 0), 'no_deposit' (deposit <= 0), 'low' or 'high'
    (deposit / price outside [low, high]); other lots are not listed.
    """
    ratio = F.when(F.col("price") > 0, F.col("deposit") / F.col("price"))
    issue = (F.when(F.col("price") <= 0, F.lit("no_price"))
             .when(F.col("deposit") <= 0, F.lit("no_deposit"))
             .when(ratio < F.lit(low), F.lit("low")).when(ratio > F.lit(high), F.lit("high")))
    rows = catalog.select("id", "lot_id", "price", "deposit", ratio.alias("ratio"), issue.alias("issue"))
    return rows.filter(F.col("issue").isNotNull())


def geocode_coverage_by_province(details: DataFrame) -> DataFrame:
    """Per non-empty seller province: detail rows, rows with both coordinates and their share."""
    rows = details.filter(F.col("seller_province") != "")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    agg = rows.groupBy(F.col("seller_province").alias("province")).agg(
        F.count(F.lit(1)).alias("details"), F.count(F.when(located, 1)).alias("located"))
    return agg.withColumn("share", F.round(F.col("located") / F.col("details"), 6))


def office_schedule(catalog: DataFrame) -> DataFrame:
    """Auctions per office and start day, from the catalog's start times ('yyyy-MM-dd ...').

    Lots whose start time has no readable date are counted under a NULL day.
    """
    day = F.try_to_date(F.substring(F.col("starts_at"), 1, 10), "yyyy-MM-dd")
    return catalog.groupBy("office_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("lots"), F.countDistinct("bid_method").alias("bid_methods"))


def deadline_watch(catalog: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Catalog lots whose deposit deadline ('yyyy-MM-dd') lies within `days` days after as_of."""
    deadline = F.try_to_date(F.substring(F.col("deposit_deadline"), 1, 10), "yyyy-MM-dd")
    left = F.datediff(deadline, F.lit(as_of).cast("date"))
    rows = catalog.select("id", "lot_id", "title", deadline.alias("deposit_deadline"),
                          left.alias("days_left"))
    return rows.filter((F.col("days_left") >= 0) & (F.col("days_left") <= days))
