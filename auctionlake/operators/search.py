"""Dashboard search: catalog-detail pairs, keyword, price and seller-location filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake.functions.text import price_label

def _first_item_address_sql(col_name: str) -> str:
    """SQL: alamat of the first element of an items JSON array when it is a string, else NULL."""
    first = f"variant_get(try_parse_json({col_name}), '$[0].alamat')"
    return (f"CASE WHEN schema_of_variant({first}) = 'STRING' "
            f"THEN variant_get(try_parse_json({col_name}), '$[0].alamat', 'string') END")


def first_item_address(col_name: str) -> Column:
    """The address of the first item of a stored items text, NULL unless it is a text."""
    return F.expr(_first_item_address_sql(col_name))


def keyword_condition(title: Column, words: Sequence[str] | None) -> Column | None:
    """Title contains any word, ignoring case; None when there are no words."""
    if not words:
        return None
    lowered = F.lower(title)
    return reduce(lambda a, b: a | b, [lowered.contains(F.lower(F.lit(w))) for w in words])


def price_condition(price: Column, min_price: int | None, max_price: int | None) -> Column | None:
    """Inclusive, independently optional bounds; a bound of 0 is still a bound."""
    conds = []
    if min_price is not None:
        conds.append(price >= F.lit(int(min_price)).cast("bigint"))
    if max_price is not None:
        conds.append(price <= F.lit(int(max_price)).cast("bigint"))
    return reduce(lambda a, b: a & b, conds) if conds else None


def location_condition(province_col: Column, city_col: Column, province: str | None,
                       city: str | None) -> Column | None:
    """Exact, case-sensitive seller province and city; NULL or '' means no filter."""
    conds = []
    if province:
        conds.append(province_col == F.lit(province))
    if city:
        conds.append(city_col == F.lit(city))
    return reduce(lambda a, b: a & b, conds) if conds else None


def _apply(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.filter(cond)


def keyword_filter(catalog: DataFrame, words: Sequence[str] | None = None) -> DataFrame:
    return _apply(catalog, keyword_condition(F.col("title"), words))


def price_range_filter(catalog: DataFrame, min_price: int | None = None,
                       max_price: int | None = None) -> DataFrame:
    return _apply(catalog, price_condition(F.col("price"), min_price, max_price))


def seller_location_filter(details: DataFrame, province: str | None = None,
                           city: str | None = None) -> DataFrame:
    return _apply(details, location_condition(F.col("seller_province"), F.col("seller_city"),
                                              province, city))


def lot_pairs(catalog: DataFrame, details: DataFrame, located_only: bool = False) -> DataFrame:
    """Catalog rows joined to their detail rows on lot_id, with the display address.

    Details sharing a lot id fan out; lots without details drop out.
    """
    d = details.select(F.col("id").alias("detail_id"), F.col("lot_id").alias("_d_lot"),
                       "items_json", "latitude", "longitude", "seller_province", "seller_city")
    if located_only:
        d = d.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = catalog.join(d, catalog["lot_id"] == d["_d_lot"], "inner").drop("_d_lot")
    address = F.coalesce(first_item_address("items_json"), F.col("location"))
    return pairs.withColumn("address", address)


def listing_address(catalog: DataFrame, details: DataFrame) -> DataFrame:
    pairs = lot_pairs(catalog.select("id", "lot_id", "location"), details)
    return pairs.select("id", "detail_id", "address")


def search_lots(catalog: DataFrame, details: DataFrame, words: Sequence[str] | None = None,
                min_price: int | None = None, max_price: int | None = None,
                province: str | None = None, city: str | None = None) -> DataFrame:
    """Located lots filtered by title words, inclusive price range and seller location.

    Catalog-side filters apply before the join (price reaches the Parquet scan);
    the location filter applies to the details side before the join.
    """
    lots = catalog.select("lot_id", "title", "price", "status", "location")
    lots = _apply(lots, keyword_condition(F.col("title"), words))
    lots = _apply(lots, price_condition(F.col("price"), min_price, max_price))
    dets = _apply(details, location_condition(F.col("seller_province"), F.col("seller_city"),
                                              province, city))
    pairs = lot_pairs(lots, dets, located_only=True)
    return pairs.select("lot_id", "title", "price", "status", "address",
                        F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))


def located_lots(catalog: DataFrame, details: DataFrame) -> DataFrame:
    """The dashboard's map rows: catalog-detail pairs with both coordinates."""
    return search_lots(catalog, details)


def listing_cards(located: DataFrame, base_url: str) -> DataFrame:
    """Pop-up rows: status and address labels, formatted price and detail link."""
    def label(c: str, fallback: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(fallback)).otherwise(F.col(c))
    return located.select(
        "lot_id", "title", label("status", "UNKNOWN").alias("status_label"),
        label("address", "No Address").alias("address_label"),
        price_label(F.col("price")).alias("price_label"),
        F.concat(F.lit(base_url), F.col("lot_id")).alias("detail_url"))


def format_prices(catalog: DataFrame) -> DataFrame:
    return catalog.select("id", "price", price_label(F.col("price")).alias("price_label"))
