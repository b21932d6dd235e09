"""Decoders for landed API responses: catalog pages, lot details, provinces, geocodes.

Each body is parsed once into a VARIANT, checked against the wire declaration
(sources.jsonspec) and then cast to an explicit struct schema. Rejected
responses keep a reason for the quarantine table instead of failing the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from auctionlake import schemas
from auctionlake.sources.jsonspec import Arr, Obj, Str, UInt, with_reason

PAGE_KEY = ["run_id", "scope_seq", "page"]
RESPONSE_KEY = ["run_id", "seq"]

_RECORD_SPEC = Obj({**{f: Str(True) for f in schemas.CATALOG_REQUIRED},
                    **{f: Str() for f in schemas.CATALOG_OPTIONAL},
                    "version": UInt()})
CATALOG_PAGE_SPEC = Obj({"code": UInt(True), "message": Str(True),
                         "data": Arr(_RECORD_SPEC, required=True),
                         "page": UInt(), "perPage": UInt(), "totalPage": UInt(),
                         "totalItem": UInt()})

_KIND_SPEC = Obj({"id": Str(True), "nama": Str(True)})
_ITEM_SPEC = Obj({"id": Str(True), **{f: Str() for f in schemas.ITEM_STRINGS},
                  **{k: _KIND_SPEC for k in schemas.ITEM_KINDS}})
_CONTENT_SPEC = Obj({"barangs": Arr(_ITEM_SPEC),
                     "seller": Obj({f: Str() for f in schemas.SELLER_FIELDS}),
                     "organizer": Obj({f: Str() for f in schemas.ORGANIZER_FIELDS}),
                     "attachments": Arr()})
_DOC_SPEC = Obj({**{f: Str(True) for f in schemas.CATALOG_REQUIRED},
                 **{f: Str() for f in schemas.CATALOG_OPTIONAL + schemas.DETAIL_OPTIONAL},
                 "version": UInt(), "views": UInt(), "content": _CONTENT_SPEC}, required=True)
DETAIL_RESPONSE_SPEC = Obj({"code": UInt(True), "message": Str(True), "data": _DOC_SPEC})

PROVINCE_RESPONSE_SPEC = Obj({"status": UInt(True), "message": Str(True),
                              "data": Arr(Obj({"id": Str(True), "nama": Str(True),
                                               "fullCode": Str(), "code": Str()}),
                                          required=True),
                              "total_item": UInt()})


#: Stands behind every body while it is parsed. No body can hold it by design, as each process draws its own.
_END_MARK = uuid.uuid4().hex


def _parsed() -> Column:
    """The body as a VARIANT; NULL unless it is exactly one JSON value.

    The parser stops at the end of the first value. So the body is parsed as
    the first of two elements of an array, and the second must be the end mark.
    """
    return F.expr(f"""get(filter(array(try_variant_get(
        try_parse_json(concat('[', body, ',"{_END_MARK}"]')), '$', 'array<variant>')),
        a -> size(a) = 2 and try_variant_get(a[1], '$', 'string') = '{_END_MARK}'), 0)[0]""")


def _extract(path: str, dtype) -> Column:
    return F.expr(f"variant_get(_v, '{path}', '{dtype.simpleString()}')")


# ---------------------------------------------------------------- catalog pages

def assess_catalog_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page (identical repeats once) with its reject reason.

    Accepted pages (reason NULL) carry total_page, total_item and the decoded
    records array; rejected pages carry only the reason. Bodies are decoded
    where they are read and repeats are dropped afterwards, so the shuffle
    moves decoded records (no photos, no raw text), never the raw JSON.
    """
    checked = with_reason(pages.withColumn("_v", _parsed()), "body", "_v",
                          CATALOG_PAGE_SPEC, "_cp")
    ok = F.col("reason").isNull()
    decoded = checked.select(
        *PAGE_KEY, "province_id", "categories", "landed_at", "reason",
        F.when(ok, _extract("$.totalPage", schemas.L)).alias("total_page"),
        F.when(ok, _extract("$.totalItem", schemas.L)).alias("total_item"),
        F.when(ok, _extract("$.data", ArrayType(schemas.CATALOG_RECORD))).alias("records"),
    )
    return decoded.dropDuplicates(PAGE_KEY)


_RECORD_COLUMNS = {
    "id": "id", "lot_id": "lotLelangId", "title": "namaLotLelang",
    "price_text": "nilaiLimit", "deposit_text": "uangJaminan",
    **schemas.CATALOG_TEXT_COLUMNS, "version": "version",
}
RECORD_COLUMNS = ["run_id", "scope_seq", "page", "pos", "province_id", *_RECORD_COLUMNS]


def explode_records(assessed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of the accepted pages of assess_catalog_pages, pos 0-based."""
    extra = keep or []
    rows = (assessed.filter(F.col("reason").isNull())
            .select(*PAGE_KEY, "province_id", *extra, F.posexplode("records").alias("pos", "r")))
    return rows.select(*PAGE_KEY, F.col("pos").cast("int").alias("pos"), "province_id",
                       *[F.col(f"r.{src}").alias(dst) for dst, src in _RECORD_COLUMNS.items()],
                       *extra)


def decode_catalog_pages(pages: DataFrame) -> DataFrame:
    """Landed catalog envelopes -> one row per record of every accepted page."""
    return explode_records(assess_catalog_pages(pages))


def page_outline(assessed: DataFrame) -> DataFrame:
    """Assessed pages with records reduced to their ids: enough for paging and ranks."""
    return assessed.withColumn("records", F.transform("records", lambda r: F.struct(r["id"].alias("id"))))


def catalog_rejects(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("reason").isNotNull()).select(*PAGE_KEY, "reason")


# ---------------------------------------------------------------- detail responses

def checked_responses(responses: DataFrame) -> DataFrame:
    """Every landed response, repeats included, with its reject reason and, when accepted, the document."""
    checked = with_reason(responses.withColumn("_v", _parsed()), "body", "_v",
                          DETAIL_RESPONSE_SPEC, "_dr", "failed_fetch")
    return checked.select(*RESPONSE_KEY, "requested_lot_id", "fetched_at", "reason",
                          F.when(F.col("reason").isNull(), _extract("$.data", schemas.DETAIL_DOC)).alias("doc"))


def assess_detail_responses(responses: DataFrame) -> DataFrame:
    """One row per (run_id, seq) with its reject reason and, when accepted, the document.

    As for pages, repeats are dropped after decoding: attachments, undeclared
    item fields and the raw text never reach the shuffle.
    """
    return checked_responses(responses).dropDuplicates(RESPONSE_KEY)


def assess_addresses(responses: DataFrame) -> DataFrame:
    """assess_detail_responses with only the document fields that the geocoding and report jobs read."""
    d = F.col("doc")
    first = F.get(d["content"]["barangs"], 0)
    doc = F.when(d.isNotNull(), F.struct(
        d["id"].alias("id"), d["lotLelangId"].alias("lotLelangId"),
        d["namaLokasi"].alias("namaLokasi"),
        F.struct(F.when(first.isNotNull(), F.array(F.struct(first["alamat"].alias("alamat"))))
                 .alias("barangs")).alias("content")))
    return checked_responses(responses).select(
        *RESPONSE_KEY, "requested_lot_id", "fetched_at", "reason", doc.alias("doc")).dropDuplicates(RESPONSE_KEY)


def accepted_documents(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("reason").isNull()).drop("reason")


def detail_rejects(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("reason").isNotNull()).select(*RESPONSE_KEY, "reason")


def decode_detail_responses(responses: DataFrame) -> DataFrame:
    """Landed detail responses -> one row per accepted lot document, flat columns; only those are shuffled."""
    docs = accepted_documents(checked_responses(responses))
    d = "doc."
    return docs.select(
        *RESPONSE_KEY, "requested_lot_id",
        F.col(d + "id").alias("id"), F.col(d + "lotLelangId").alias("lot_id"),
        F.col(d + "namaLotLelang").alias("title"), F.col(d + "nilaiLimit").alias("price_text"),
        F.col(d + "uangJaminan").alias("deposit_text"), F.col(d + "kodeLot").alias("lot_code"),
        F.col(d + "namaLokasi").alias("location"), F.col(d + "status").alias("status"),
        F.col(d + "version").alias("version"), F.col(d + "views").alias("views"),
        F.size(F.col(d + "content.barangs")).cast("int").alias("item_count"),
        F.col(d + "content.seller.namaProvinsi").alias("seller_province"),
        F.col(d + "content.seller.namaKota").alias("seller_city"),
    ).withColumn("item_count", F.when(F.col("item_count") >= 0, F.col("item_count"))).dropDuplicates(RESPONSE_KEY)


# ---------------------------------------------------------------- provinces

def decode_provinces(responses: DataFrame) -> DataFrame:
    """Distinct (id, name, code) over every accepted province lookup response."""
    checked = with_reason(responses.withColumn("_v", _parsed()), "body", "_v",
                          PROVINCE_RESPONSE_SPEC, "_pr")
    rows = (checked.filter(F.col("reason").isNull())
            .select(F.explode(_extract("$.data", ArrayType(schemas.PROVINCE))).alias("p")))
    return (rows.select(F.col("p.id").alias("id"), F.col("p.nama").alias("name"),
                        F.coalesce(F.col("p.code"), F.lit("")).alias("code"))
            .distinct())


# ---------------------------------------------------------------- geocodes

_NUMERIC = ("(schema_of_variant({x}) IN ('BIGINT', 'DOUBLE', 'FLOAT') "
            "OR schema_of_variant({x}) LIKE 'DECIMAL%')")


def decode_geocodes(responses: DataFrame) -> DataFrame:
    """One row per geocoder answer: status, and the first result's coordinates when OK."""
    lat = "variant_get(g, '$.geometry.location.lat')"
    lng = "variant_get(g, '$.geometry.location.lng')"
    good_elem = f"({_NUMERIC.format(x=lat)} AND {_NUMERIC.format(x=lng)})"
    results = "try_variant_get(_v, '$.results', 'array<variant>')"
    status_ok = (
        "try_variant_get(_v, '$', 'map<string,variant>') IS NOT NULL "
        "AND schema_of_variant(variant_get(_v, '$.status')) = 'STRING' "
        f"AND {results} IS NOT NULL AND forall({results}, g -> coalesce({good_elem}, false))")
    status = F.expr(f"CASE WHEN {status_ok} THEN variant_get(_v, '$.status', 'string') END")
    first = F.expr(f"get({results}, 0)")
    parsed = responses.withColumn("_v", _parsed())
    whole = F.col("body").rlike(r"\}[ \t\n\r]*\z")
    out = parsed.select("address", "fetched_at", F.when(whole, status).alias("status"),
                        first.alias("_g"))
    located = (F.col("status") == "OK") & F.col("_g").isNotNull()
    return out.select(
        "address", "fetched_at", "status",
        F.when(located, F.expr("variant_get(_g, '$.geometry.location.lat', 'double')")).alias("latitude"),
        F.when(located, F.expr("variant_get(_g, '$.geometry.location.lng', 'double')")).alias("longitude"),
    )
