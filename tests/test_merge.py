"""Merges, paging and ordering; the small rows (including the province names) are made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from auctionlake import schemas
from auctionlake.operators import catalog as cat
from auctionlake.operators import merge, search
from auctionlake.operators.provinces import inputs_frame, resolve_provinces
from auctionlake.sources import landed
from auctionlake.sources.tables import read_table

RUN_TS = dt.datetime(2026, 7, 1)
NORM = ("id string, lot_id string, title string, price bigint, deposit bigint, deposit_deadline string, "
        "location string, office_id string, office_name string, starts_at string, ends_at string, "
        "status string, bid_method string, version int, run_id bigint, scope_seq int, page int, pos int")


def norm_row(id_, lot, version, run, page=1, pos=0, price=1):
    return (id_, lot, "t", price, 0, "", "", "", "", "", "", "", "", version, run, 0, page, pos)


def empty_catalog(spark):
    return spark.createDataFrame([], schemas.CATALOG)


def test_last_arrival_wins_and_replay_is_idempotent(spark):
    batch = spark.createDataFrame([norm_row("A", "LA", 5, 1), norm_row("A", "LA", 2, 2),
                                   norm_row("B", "LB", 1, 1, pos=1), norm_row("B", "LB", 1, 1, pos=2, price=9)], NORM)
    once = merge.upsert_catalog(empty_catalog(spark), batch, RUN_TS)
    got = {r.id: (r.version, r.price) for r in once.collect()}
    assert got == {"A": (2, 1), "B": (1, 9)}
    twice = merge.upsert_catalog(once, batch, RUN_TS)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    split = merge.upsert_catalog(merge.upsert_catalog(empty_catalog(spark), batch.filter("run_id = 2"), RUN_TS),
                                 batch.filter("run_id = 1"), RUN_TS)
    assert {r.id: r.version for r in split.collect()} == {"A": 5, "B": 1}


def test_key_violations(spark):
    rows = [(None, "L0"), ("A", "L1"), ("A", "L1"), ("B", "L2"), ("C", "L2"), ("D", "L3")]
    df = spark.createDataFrame(rows, "id string, lot_id string")
    got = sorted((r.kind, r.value, tuple(r.ids), r.rows) for r in merge.key_violations(df).collect())
    assert got == [("lot_under_two_ids", "L2", ("B", "C"), 2), ("null_id", None, (), 1),
                   ("repeated_id", "A", ("A",), 2)]


def _page(spark, specs, max_pages=0):
    rows = []
    for page, n, total in specs:
        body = {"code": 200, "message": "ok",
                "data": [{"id": f"{page}-{i}", "lotLelangId": f"L{page}-{i}", "namaLotLelang": "t",
                          "nilaiLimit": "1", "uangJaminan": "1"} for i in range(n)]}
        if total is not None:
            body["totalPage"] = total
        rows.append((1, 0, None, [], page, json.dumps(body), None))
    df = spark.createDataFrame(rows, schemas.CATALOG_PAGES)
    kept = cat.cut_pages(landed.assess_catalog_pages(df), max_pages)
    return sorted((r.page, r.stops) for r in kept.collect())


def test_cut_pages(spark):
    assert _page(spark, [(1, 2, 4), (2, 0, 4), (3, 2, 4), (4, 2, 4)]) == [(1, False), (2, True)]
    assert _page(spark, [(1, 2, None), (2, 2, None)]) == [(1, True)]
    assert _page(spark, [(1, 2, 9), (2, 2, 9), (3, 2, 9)], max_pages=2) == [(1, False), (2, True)]
    assert _page(spark, [(2, 2, 9), (3, 2, 9)]) == [(2, False), (3, False)]


def test_resolve_provinces(spark):
    provinces = spark.createDataFrame([("1", "RIAU"), ("2", "KEPULAUAN RIAU"), ("3", "JAWA BARAT")],
                                      "id string, name string")
    uid = "0bf23762-6d45-474b-a274-010000000026"
    inputs = ["riau", " kepulauan ", "x", uid, "riau", "", "jawa barat"]
    got = [(r.position, r.status, r.province_id, list(r.matches))
           for r in resolve_provinces(inputs_frame(spark, inputs), provinces).orderBy("position").collect()]
    assert got == [(1, "ambiguous", None, ["KEPULAUAN RIAU", "RIAU"]), (2, "resolved", "2", ["KEPULAUAN RIAU"]),
                   (3, "not_found", None, []), (4, "id", uid, []),
                   (5, "ambiguous", None, ["KEPULAUAN RIAU", "RIAU"]),
                   (6, "ambiguous", None, ["JAWA BARAT", "KEPULAUAN RIAU", "RIAU"]),
                   (7, "resolved", "3", ["JAWA BARAT"])]


def test_search_edge_cases(spark):
    catalog = spark.createDataFrame(
        [("C1", "L1", "Tanah Luas", 0, "", "LOC1"), ("C2", "L2", "RUMAH", 10, "TERBIT", "LOC2"),
         ("C3", "L3", "Mobil", 20, None, "LOC3")],
        "id string, lot_id string, title string, price bigint, status string, location string")
    details = spark.createDataFrame(
        [("D1", "L1", '[{"alamat": ""}]', 1.0, 2.0, "P", "B"), ("D1b", "L1", "null", 3.0, 4.0, "P", "A"),
         ("D2", "L2", "[]", 5.0, None, "P", "B"), ("D3", "L3", '[{"alamat": 5}]', 6.0, 7.0, "Q", "B")],
        "id string, lot_id string, items_json string, latitude double, longitude double, "
        "seller_province string, seller_city string")
    located = search.located_lots(catalog, details)
    assert sorted((r.lot_id, r.address) for r in located.collect()) == [("L1", ""), ("L1", "LOC1"), ("L3", "LOC3")]
    assert {r.lot_id for r in search.search_lots(catalog, details, max_price=10).collect()} == {"L1"}
    assert search.search_lots(catalog, details, min_price=0, max_price=0).count() == 2
    assert {r.lot_id for r in search.search_lots(catalog, details, words=["mob", "xyz"]).collect()} == {"L3"}
    assert search.search_lots(catalog, details, province="P", city="A").count() == 1
    assert search.search_lots(catalog, details, province="", city=None).count() == 3
    cards = {r.lot_id: r for r in search.listing_cards(located, "u/").collect()}
    assert cards["L3"].status_label == "UNKNOWN" and cards["L3"].price_label == "Rp 20"


def test_pending_and_detailed_partition_catalog(spark, sf001):
    catalog = read_table(spark, sf001, "catalog_lots")
    details = read_table(spark, sf001, "lot_details")
    pending = merge.pending_lots(catalog, details)
    detailed = catalog.join(details.select("lot_id").distinct(), "lot_id", "left_semi")
    assert pending.count() + detailed.count() == catalog.count()
    assert pending.join(detailed, "id").count() == 0


def test_arrival_ranks_match_sorting(spark, sf001):
    combined = cat.combine_landed_batches(landed.assess_catalog_pages(read_table(spark, sf001, "catalog_pages")))
    rows = combined.collect()
    order = sorted(rows, key=lambda r: (r.run_id, r.scope_seq, r.page, r.pos))
    assert [r.arrival_rank for r in order] == list(range(1, len(rows) + 1))


def test_late_landings_brute_force(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.1", "catalog_pages")
    rows = {(r.run_id, r.scope_seq, r.page): r.landed_at for r in pages.collect()}
    starts = {}
    for (run, _, _), t in rows.items():
        starts[run] = min(t, starts.get(run, t))
    expected = {}
    for key, t in rows.items():
        later = [run for run, s in starts.items() if run > key[0] and s < t]
        if later:
            expected[key] = max(later)
    got = {(r.run_id, r.scope_seq, r.page): r.overtaken_by for r in cat.late_landings(pages).collect()}
    assert got == expected


def test_late_landings_ignore_a_start_at_the_same_moment(spark):
    rows = [(1, 0, 1, 1), (1, 0, 2, 5), (1, 0, 3, 6), (1, 0, 3, 6), (2, 0, 1, 7), (3, 0, 1, 5), (3, 0, 2, 9), (2, 0, 2, None)]
    pages = spark.createDataFrame([(r, s, p, t and dt.datetime(2026, 1, t)) for r, s, p, t in rows],
                                  "run_id bigint, scope_seq int, page int, landed_at timestamp_ntz")
    late = cat.late_landings(pages)
    assert sorted((r.run_id, r.page, r.overtaken_by) for r in late.collect()) == [(1, 3, 3), (2, 1, 3)]
    assert cat.late_landings(pages.limit(0)).collect() == []


def test_price_history_brute_force(spark, sf001):
    records = landed.decode_catalog_pages(read_table(spark, sf001, "catalog_pages"))
    normalized = cat.normalize_catalog(records)
    per = {}
    for r in normalized.collect():
        key = (r.lot_id, r.run_id)
        arrival = (r.scope_seq, r.page, r.pos)
        if key not in per or arrival > per[key][0]:
            per[key] = (arrival, r.price)
    expected = {}
    for lot in {k[0] for k in per}:
        prev = None
        for run in sorted(run for (lt, run) in per if lt == lot):
            price = per[(lot, run)][1]
            expected[(lot, run)] = (price, prev, None if prev is None else price - prev)
            prev = price
    got = {(r.lot_id, r.run_id): (r.price, r.previous_price, r.change)
           for r in cat.lot_price_history(normalized).collect()}
    assert got == expected


def test_upsert_properties_keeps_stored_values(spark):
    current = spark.createDataFrame([("1", "u1", "old", None), ("2", "u2", "keep", "9")],
                                    "id string, url string, title string, price string")
    new = spark.createDataFrame(
        [("1", "u1b", None, "5", dt.datetime(2026, 1, 2), 10), ("1", "u1c", "new", None, dt.datetime(2026, 1, 1), 11),
         ("3", "u3", "t3", None, dt.datetime(2026, 1, 1), 12)],
        "id string, url string, title string, price string, fetched_at timestamp_ntz, page_id bigint")
    cols = ["id", "url", "title", "price"]
    props = merge.upsert_properties(current, new, cols)
    got = {r.id: tuple(r) for r in props.collect()}
    assert got == {"1": ("1", "u1b", "old", "5"), "2": ("2", "u2", "keep", "9"), "3": ("3", "u3", "t3", None)}


def test_refresh_erases_or_keeps_coordinates(spark):
    cols = [f.name for f in schemas.DETAILS.fields]
    stored = spark.createDataFrame([("D1", "L1", "", 0, "", "", "", "", "", "", "", "", "", "", "[]", 1.0, 2.0, None),
                                    ("D2", "L2", "", 0, "", "", "", "", "", "", "", "", "", "", "[]", 3.0, 4.0, None)],
                                   schemas.DETAILS)
    flat_cols = [c for c in cols if c not in ("latitude", "longitude", "scraped_at")]
    flat = stored.filter("id = 'D1'").select(F.lit(1).cast("bigint").alias("run_id"), F.lit(1).alias("seq"),
                                             *flat_cols)
    erased = {r.id: (r.latitude, r.longitude) for r in merge.upsert_details(stored, flat, RUN_TS).collect()}
    assert erased == {"D1": (None, None), "D2": (3.0, 4.0)}
    kept = {r.id: (r.latitude, r.longitude)
            for r in merge.upsert_details(stored, flat, RUN_TS, keep_coordinates=True).collect()}
    assert kept == {"D1": (1.0, 2.0), "D2": (3.0, 4.0)}


def test_sorted_position_across_partitions(spark):
    from auctionlake.operators.ordering import sorted_position
    import random
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50), rnd.choice([None, "a", "b", "c"])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, k int, s string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r.position for r in sorted_position(
            df, [F.col("k").desc(), F.col("s").asc(), F.col("id").asc()]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = sorted(rows, key=lambda r: (-r[1], (r[2] is not None, r[2] or ""), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_global_position_levels(spark):
    from auctionlake.operators.ordering import global_position
    import random
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 4), rnd.randint(0, 5), rnd.randint(1, 9), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "run_id int, scope_seq int, page int, pos int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.pos: r.position for r in global_position(
            df, [("run_id", False), ("scope_seq", True), ("page", False)], [F.col("pos").asc()]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = sorted(rows, key=lambda r: (r[0], -r[1], r[2], r[3]))
    assert got == {r[3]: i + 1 for i, r in enumerate(order)}
