"""Which lots have left the listing, and where the website and the listing API disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions.text import unicode_trim
from auctionlake.operators.catalog import accepted_pages

#: What a pass over the listing asked for: one province or all (NULL), and a set of categories, empty for all.
ASKED = ["province_id", "asked"]


def _complete_passes(pages: DataFrame) -> DataFrame:
    """(run_id, province_id, asked) of the passes whose pages have all been accepted."""
    passes = pages.groupBy("run_id", "scope_seq", *ASKED).agg(
        F.max(F.when(F.col("page") == 1, F.col("total_page"))).alias("total"), F.collect_set("page").alias("pages"))
    inside = F.size(F.filter("pages", lambda page: (page >= 1) & (page <= F.col("total"))))
    whole = F.col("total").isNotNull() & (inside == F.col("total"))
    return passes.filter(whole).select("run_id", *ASKED).distinct()


def gone_lots(catalog: DataFrame, assessed: DataFrame) -> DataFrame:
    """Every catalog row with the first complete pass after it that asked for its lot and did not bring it up to date.

    A pass covers a lot if it asked for at least the province and categories
    of some pass that listed the lot, or for everything. What passes asked for
    is compared once per kind of pass, never per lot.
    """
    pages = accepted_pages(assessed).withColumn("asked", F.array_sort(F.array_distinct("categories")))
    complete = _complete_passes(pages)
    everything = [r.run_id for r in complete.filter("province_id is null and size(asked) = 0").select("run_id").distinct().collect()]
    asked = pages.select(*ASKED).distinct()
    either = asked.withColumn("province", F.explode(F.array_distinct(F.array(F.coalesce("province_id", F.lit("*")), F.lit("*")))))
    wider = complete.select("run_id", F.coalesce("province_id", F.lit("*")).alias("province"), F.col("asked").alias("_wide"))
    covers = (F.size("_wide") == 0) | ((F.size("asked") > 0) & (F.size(F.array_except("asked", "_wide")) == 0))
    later = either.join(wider, "province").filter(covers).groupBy(*ASKED).agg(F.collect_set("run_id").alias("runs"))
    listed = pages.select(*ASKED, F.explode("records.id").alias("id")).distinct()
    same = listed["province_id"].eqNullSafe(later["province_id"]) & (listed["asked"] == later["asked"])
    covered = listed.join(later, same).select("id", "runs")

    def first_after(runs: Column) -> Column:
        return F.array_min(F.filter(runs, lambda run: run > F.col("run_id")))

    per_lot = catalog.select("id", "run_id").join(covered, "id").groupBy("id").agg(F.min(first_after(F.col("runs"))).alias("_gone"))
    always = first_after(F.lit(everything).cast("array<bigint>") if everything else F.array().cast("array<bigint>"))
    return catalog.join(per_lot, "id", "left").select(
        "id", "lot_id", "title", "status", "run_id", F.least("_gone", always).alias("gone_run_id"))


def reconcile_sources(properties: DataFrame, details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per lot code: the website's property ids, the API's lot ids, and whether their prices agree.

    A price is compared only where a code stands for one property or lot; a
    decimal part of the website's price is dropped.
    """
    def coded(rows: DataFrame, code: str, *columns: str) -> DataFrame:
        return rows.select(F.upper(unicode_trim(F.col(code))).alias("code"), *columns).filter("code <> ''")

    digits = F.when(F.col("price").rlike(r"^[0-9]+(,[0-9]+)?\z"), F.substring_index("price", ",", 1).try_cast("bigint"))
    website = coded(properties.withColumn("price", digits), "auction_code", "id", "price").groupBy("code").agg(
        F.array_sort(F.collect_set("id")).alias("property_ids"), F.max("price").alias("_website"))
    prices = catalog.groupBy("lot_id").agg(F.min_by("price", "id").alias("price"))
    lots = coded(details, "lot_code", "lot_id").distinct().join(prices, "lot_id", "left").groupBy("code").agg(
        F.array_sort(F.collect_set("lot_id")).alias("lot_ids"), F.max("price").alias("_api"))
    both = website.join(lots, "code", "full")

    def ids(name: str) -> Column:
        return F.coalesce(name, F.array().cast("array<string>")).alias(name)

    def single(name: str, price: str) -> Column:
        return F.when((F.size(name) == 1) & (F.col(price) > 0), F.col(price))

    return both.select("code", ids("property_ids"), ids("lot_ids"), single("property_ids", "_website").alias("website_price"),
                       single("lot_ids", "_api").alias("api_price")).withColumn(
        "same_price", F.col("website_price") == F.col("api_price"))
