"""Decoding landed bodies; every record, address and name below is made up for the test."""

import json

from auctionlake.operators import catalog as cat
from auctionlake.operators import details as det
from auctionlake.sources import landed
from auctionlake.sources.tables import read_table
from pyspark.sql import functions as F

PAGE_SCHEMA = "run_id bigint, scope_seq int, province_id string, categories array<string>, page int, body string, landed_at timestamp_ntz"
RESP_SCHEMA = "run_id bigint, seq int, requested_lot_id string, body string, fetched_at timestamp_ntz"


def record(i, **over):
    r = {"id": f"C{i}", "lotLelangId": f"L{i}", "namaLotLelang": f"Tanah {i}", "nilaiLimit": "1000",
         "uangJaminan": "100", "status": "TERBIT", "version": 1}
    r.update(over)
    return {k: v for k, v in r.items() if v is not ...}


def envelope(records, **over):
    e = {"code": 200, "message": "Success", "data": records, "page": 1, "perPage": 50,
         "totalPage": 1, "totalItem": len(records)}
    e.update(over)
    return json.dumps({k: v for k, v in e.items() if v is not ...})


def pages_df(spark, bodies):
    rows = [(1, 0, None, ["Ruko", "Rumah", "Tanah"], i + 1, b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_catalog_page_rules(spark):
    bodies = [
        envelope([record(1), record(2, version=None, status=...)]),     # accepted
        envelope([record(3, lotLelangId=...)]),                        # missing lot id
        envelope([record(4, nilaiLimit=5)]),                           # numeric amount
        envelope([record(5)])[:-10],                                   # truncated JSON
        envelope([record(6)]) + " x",                                  # trailing text
        envelope([record(7, version=4294967296)]),                     # version out of range
        envelope([record(8, version=1.0)]),                            # not a whole number
        envelope([record(9)], code=500, totalPage=None),               # code unchecked; null ok
        envelope([record(10)], data=...),                              # data absent
        envelope(["x"]),                                               # element not an object
        envelope([record(11, version=4294967295, photos=[1])]),        # max counter, extra field
        '["not an object"]',
    ]
    assessed = landed.assess_catalog_pages(pages_df(spark, bodies))
    reasons = {r.page: r.reason for r in assessed.collect()}
    assert reasons == {1: None, 2: "missing_field", 3: "wrong_type", 4: "bad_json", 5: "bad_json",
                       6: "wrong_type", 7: "wrong_type", 8: None, 9: "missing_field",
                       10: "wrong_type", 11: None, 12: "bad_json"}
    recs = landed.explode_records(assessed)
    got = {(r.page, r.pos): (r.id, r.status, r.version) for r in recs.collect()}
    assert got == {(1, 0): ("C1", "TERBIT", 1), (1, 1): ("C2", None, None),
                   (8, 0): ("C9", "TERBIT", 1), (11, 0): ("C11", "TERBIT", 4294967295)}
    norm = {r.id: (r.price, r.status, r.version) for r in cat.normalize_catalog(recs).collect()}
    assert norm["C2"] == (1000, "", 0) and norm["C11"][2] == -1


def test_identical_pages_count_once(spark):
    body = envelope([record(1)])
    rows = [(1, 0, None, [], 1, body, None), (1, 0, None, [], 1, body, None)]
    df = spark.createDataFrame(rows, PAGE_SCHEMA)
    assert landed.decode_catalog_pages(df).count() == 1


def detail_body(content=..., **over):
    d = dict(record(1), permohonanId="P1", kodeLot="K1", views=7)
    d.update(over)
    if content is not ...:
        d["content"] = content
    d = {k: v for k, v in d.items() if v is not ...}
    return json.dumps({"code": 200, "message": "ok", "data": d})


ITEM = {"id": "I1", "nama": "Rumah", "alamat": "Jl. A", "keterangan": "dropped",
        "jenisObjek": {"id": "JO1", "nama": "Rumah"}}


def responses_df(spark, bodies):
    rows = [(1, i, f"L{i}", b, None) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESP_SCHEMA)


def test_detail_rules_and_items_json(spark):
    bodies = [
        detail_body(),                                                     # 0 no content -> []
        detail_body(content={"seller": {"namaKota": "A"}}),                # 1 no barangs -> null
        detail_body(content={"barangs": []}),                              # 2 empty -> []
        detail_body(content={"barangs": [ITEM], "attachments": ["a", {"x": 1}]}),  # 3
        None,                                                              # 4 failed fetch
        detail_body(content={"barangs": [{"nama": "x"}]}),                 # 5 item without id
        detail_body(content={"barangs": [dict(ITEM, jenisBarang={"id": "J"})]}),   # 6 kind w/o nama
        detail_body(content="text"),                                       # 7 content not object
        detail_body(views=-1),                                             # 8 negative counter
        detail_body(content={"seller": {"namaKota": 5}}),                  # 9 seller field number
        detail_body(content=None, views=None),                             # 10 nulls allowed
        detail_body(content={"barangs": [ITEM], "attachments": {"a": 1}}),  # 11 attachments object
    ]
    assessed = landed.assess_detail_responses(responses_df(spark, bodies))
    reasons = {r.seq: r.reason for r in assessed.collect()}
    assert reasons == {0: None, 1: None, 2: None, 3: None, 4: "failed_fetch", 5: "missing_field",
                       6: "missing_field", 7: "wrong_type", 8: "wrong_type", 9: "wrong_type",
                       10: None, 11: "wrong_type"}
    docs = landed.accepted_documents(assessed)
    items = {r.seq: r.j for r in docs.select("seq", det.items_json(F.col("doc")).alias("j")).collect()}
    assert items[0] == "[]" and items[1] == "null" and items[2] == "[]" and items[10] == "[]"
    parsed = json.loads(items[3])
    assert parsed == [{"id": "I1", "nama": "Rumah", "buktiKepemilikan": None, "buktiKepemilikanNo": None,
                       "alamat": "Jl. A", "luas": None, "stnk": None, "nomorRangka": None, "nopol": None,
                       "tahun": None, "warna": None, "jenisBarang": None,
                       "jenisObjek": {"id": "JO1", "nama": "Rumah"}}]
    flat = {r.seq: r for r in det.flatten_details(docs).collect()}
    assert flat[1].seller_city == "A" and flat[1].seller_name == "" and flat[0].organizer_bank == ""
    assert flat[0].views == 7 and flat[10].views == 0
    decoded = {r.seq: r.item_count for r in landed.decode_detail_responses(responses_df(spark, bodies)).collect()}
    assert decoded[0] is None and decoded[1] is None and decoded[2] == 0 and decoded[3] == 1


def test_geocode_candidates(spark):
    bodies = [
        detail_body(content={"barangs": [dict(ITEM, alamat=None)]}, namaLokasi="LOC"),  # fallback
        detail_body(content={"barangs": [dict(ITEM, alamat="")]}, namaLokasi="LOC"),    # '' wins, skipped
        detail_body(content={"barangs": [dict(ITEM, alamat="\t ")]}),              # blank
        detail_body(content={"barangs": [dict(ITEM, alamat=" B ")]}),                   # untrimmed
        detail_body(namaLokasi=None),                                                   # no address
    ]
    docs = landed.accepted_documents(landed.assess_detail_responses(responses_df(spark, bodies)))
    got = {r.seq: r.address for r in det.geocode_candidates(docs).collect()}
    assert got == {0: "LOC", 3: " B "}


def test_geocode_decoding(spark):
    rows = [("a", '{"status":"OK","results":[{"geometry":{"location":{"lat":-6.5,"lng":106}}},'
                  '{"geometry":{"location":{"lat":1,"lng":2}}}]}'),
            ("b", '{"status":"OK","results":[]}'),
            ("c", '{"status":"ZERO_RESULTS","results":[]}'),
            ("d", "<html>error</html>"),
            ("e", '{"status":"OK","results":[{"geometry":{"location":{"lat":"1","lng":2}}}]}'),
            ("f", '{"status":"OVER_QUERY_LIMIT"}')]
    df = spark.createDataFrame([(a, b, None) for a, b in rows], "address string, body string, fetched_at timestamp_ntz")
    got = {r.address: (r.status, r.latitude, r.longitude) for r in landed.decode_geocodes(df).collect()}
    assert got == {"a": ("OK", -6.5, 106.0), "b": ("OK", None, None), "c": ("ZERO_RESULTS", None, None),
                   "d": (None, None, None), "e": (None, None, None), "f": (None, None, None)}


def test_provinces(spark):
    good = json.dumps({"status": 200, "message": "ok", "data": [
        {"id": "1", "nama": "RIAU", "code": None}, {"id": "2", "nama": "KEPULAUAN RIAU", "code": "21"}],
        "total_item": 2})
    renamed = json.dumps({"status": 200, "message": "ok", "data": [{"id": "1", "nama": "Riau"}]})
    bad = json.dumps({"status": 503, "message": "down", "data": [{"id": 3}]})
    df = spark.createDataFrame([(good,), (good,), (renamed,), (bad,), (good[:20],)], "body string")
    got = sorted(tuple(r) for r in landed.decode_provinces(df).collect())
    assert got == [("1", "RIAU", ""), ("1", "Riau", ""), ("2", "KEPULAUAN RIAU", "21")]


def test_real_tables_decode_consistently(spark, sf001):
    pages = read_table(spark, sf001, "catalog_pages")
    assessed = landed.assess_catalog_pages(pages)
    distinct_pages = pages.select("run_id", "scope_seq", "page").distinct().count()
    assert assessed.count() == distinct_pages
    summary = cat.page_summary(assessed).agg(F.sum("items_received")).first()[0]
    assert summary == landed.explode_records(assessed).count()
