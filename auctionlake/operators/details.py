"""Operators over decoded lot documents: stored detail columns, items JSON, geocode addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auctionlake import schemas
from auctionlake.functions.text import has_visible_char, signed_int32

def items_json(doc: Column) -> Column:
    """Stored items text: '[]' without content, 'null' without barangs, else the item array.

    Items keep exactly the declared keys, with explicit nulls.
    """
    barangs = doc["content"]["barangs"]
    text = F.to_json(barangs, {"ignoreNullFields": "false"})
    return (F.when(doc["content"].isNull(), F.lit("[]"))
            .when(barangs.isNull(), F.lit("null")).otherwise(text))


def flatten_details(documents: DataFrame) -> DataFrame:
    """Accepted documents -> stored detail values, '' for text absent at any level."""
    doc = F.col("doc")

    def text(c: Column) -> Column:
        return F.coalesce(c, F.lit(""))

    seller = [text(doc["content"]["seller"][src]).alias(dst)
              for dst, src in schemas.SELLER_COLUMNS.items()]
    organizer = [text(doc["content"]["organizer"][src]).alias(dst)
                 for dst, src in schemas.ORGANIZER_COLUMNS.items()]
    return documents.select(
        "run_id", "seq", doc["id"].alias("id"), doc["lotLelangId"].alias("lot_id"),
        text(doc["kodeLot"]).alias("lot_code"),
        signed_int32(F.coalesce(doc["views"], F.lit(0).cast("bigint"))).alias("views"),
        *seller, *organizer, items_json(doc).alias("items_json"))


def geocode_address(doc: Column) -> Column:
    """The first item's alamat when present and not NULL ('' included), else the lot location."""
    first = F.get(doc["content"]["barangs"], 0)
    return F.coalesce(first["alamat"], doc["namaLokasi"])


def geocode_candidates(documents: DataFrame) -> DataFrame:
    """Documents whose address holds a visible character, with the address untrimmed."""
    rows = documents.select("run_id", "seq", F.col("doc.lotLelangId").alias("lot_id"),
                            geocode_address(F.col("doc")).alias("address"))
    return rows.filter(F.col("address").isNotNull() & has_visible_char(F.col("address")))
