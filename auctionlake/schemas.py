"""Explicit schemas for landed, wire and stored data. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

# Landing tables: one row per landed response.
CATALOG_PAGES = _struct(("run_id", L), ("scope_seq", I), ("province_id", S),
                        ("categories", ArrayType(S)), ("page", I), ("body", S),
                        ("landed_at", TS))
DETAIL_RESPONSES = _struct(("run_id", L), ("seq", I), ("requested_lot_id", S), ("body", S),
                           ("fetched_at", TS))
GEOCODE_RESPONSES = _struct(("address", S), ("body", S), ("fetched_at", TS))
HTML_PAGES = _struct(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS))
PROVINCE_RESPONSES = _struct(("body", S))

# Stored tables.
CATALOG = _struct(("id", S), ("lot_id", S), ("title", S), ("price", L), ("deposit", L),
                  ("deposit_deadline", S), ("location", S), ("office_id", S),
                  ("office_name", S), ("starts_at", S), ("ends_at", S), ("status", S),
                  ("bid_method", S), ("version", I), ("scraped_at", TS), ("run_id", L),
                  ("scope_seq", I), ("page", I), ("pos", I))
DETAILS = _struct(("id", S), ("lot_id", S), ("lot_code", S), ("views", I),
                  ("seller_name", S), ("seller_org", S), ("seller_phone", S),
                  ("seller_address", S), ("seller_city", S), ("seller_province", S),
                  ("organizer_office", S), ("organizer_bank", S), ("organizer_phone", S),
                  ("organizer_address", S), ("items_json", S), ("latitude", D),
                  ("longitude", D), ("scraped_at", TS))
PROPERTIES = _struct(("id", S), ("url", S), ("title", S), ("price", S), ("collateral", S),
                     ("collateral_deadline", DateType()), ("auction_type", S),
                     ("auction_deadline", TS), ("auction_code", S), ("auction_by", S),
                     ("auction_zone", S), ("auction_date", S))
LEDGER = _struct(("month", S), ("count", I))
CHARGES = _struct(("run_id", L), ("seq", I), ("quota_month", S))

TABLE_SCHEMAS = {
    "catalog_pages": CATALOG_PAGES,
    "detail_responses": DETAIL_RESPONSES,
    "geocode_responses": GEOCODE_RESPONSES,
    "html_pages": HTML_PAGES,
    "province_responses": PROVINCE_RESPONSES,
    "catalog_lots": CATALOG,
    "lot_details": DETAILS,
    "property_records": PROPERTIES,
    "geocode_stats": LEDGER,
    "geocode_charges": CHARGES,
}

# Field names of the listing API's JSON records, in declaration order.
# Catalog record: required strings, then optional strings, then the optional version.
CATALOG_REQUIRED = ["id", "lotLelangId", "namaLotLelang", "nilaiLimit", "uangJaminan"]
CATALOG_OPTIONAL = ["tanggalBatasJaminan", "namaLokasi", "unitKerjaId", "namaUnitKerja",
                    "tglMulaiLelang", "tglSelesaiLelang", "status", "caraPenawaran"]
# Detail document: the catalog fields plus these optional strings and counters.
DETAIL_OPTIONAL = ["permohonanId", "kodeLot"]
# Item of content.barangs: required id, optional strings, two optional kinds {id, nama}.
ITEM_STRINGS = ["nama", "buktiKepemilikan", "buktiKepemilikanNo", "alamat", "luas", "stnk",
                "nomorRangka", "nopol", "tahun", "warna"]
ITEM_KINDS = ["jenisBarang", "jenisObjek"]
SELLER_FIELDS = ["namaPenjual", "namaOrganisasiPenjual", "nomorTelepon", "alamat", "namaKota",
                 "namaProvinsi"]
ORGANIZER_FIELDS = ["namaUnitKerja", "namaBank", "nomorTelepon", "alamat"]

KIND = _struct(("id", S), ("nama", S))
ITEM = _struct(("id", S), *[(f, S) for f in ITEM_STRINGS], *[(k, KIND) for k in ITEM_KINDS])
SELLER = _struct(*[(f, S) for f in SELLER_FIELDS])
ORGANIZER = _struct(*[(f, S) for f in ORGANIZER_FIELDS])
CONTENT = _struct(("barangs", ArrayType(ITEM)), ("seller", SELLER), ("organizer", ORGANIZER))
CATALOG_RECORD = _struct(*[(f, S) for f in CATALOG_REQUIRED + CATALOG_OPTIONAL], ("version", L))
DETAIL_DOC = _struct(*[(f, S) for f in CATALOG_REQUIRED + CATALOG_OPTIONAL + DETAIL_OPTIONAL],
                     ("version", L), ("views", L), ("content", CONTENT))
PROVINCE = _struct(("id", S), ("nama", S), ("fullCode", S), ("code", S))
GEOCODE_RESULT = _struct(("lat", D), ("lng", D))

# Stored catalog column <- catalog record field, for the optional text fields.
CATALOG_TEXT_COLUMNS = {
    "deposit_deadline": "tanggalBatasJaminan",
    "location": "namaLokasi",
    "office_id": "unitKerjaId",
    "office_name": "namaUnitKerja",
    "starts_at": "tglMulaiLelang",
    "ends_at": "tglSelesaiLelang",
    "status": "status",
    "bid_method": "caraPenawaran",
}
SELLER_COLUMNS = dict(zip(["seller_name", "seller_org", "seller_phone", "seller_address",
                           "seller_city", "seller_province"], SELLER_FIELDS))
ORGANIZER_COLUMNS = dict(zip(["organizer_office", "organizer_bank", "organizer_phone",
                              "organizer_address"], ORGANIZER_FIELDS))
