"""Laws the analytic queries must satisfy, checked on the sf0.01 and sf0.1 tables."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from auctionlake.operators import catalog as cat
from auctionlake.operators import classifier, search, stats
from auctionlake.sources import landed
from auctionlake.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def store(spark, data_root, request):
    path = f"{data_root}/{request.param}"
    return read_table(spark, path, "catalog_lots"), read_table(spark, path, "lot_details"), path


def test_quantiles_within_rank_error(store):
    catalog, details, _ = store
    pairs = catalog.join(details.select("lot_id", "seller_province"), "lot_id")
    prices = {}
    for r in pairs.filter("price > 0 and seller_province <> ''").collect():
        prices.setdefault(r.seller_province, []).append(r.price)
    got = {r.province: r for r in stats.price_quantiles_by_province(catalog, details).collect()}
    assert set(got) == set(prices)
    for province, values in prices.items():
        values.sort()
        n = len(values)
        row = got[province]
        assert row.lots == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            exact_pos = math.ceil(q * n)
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            slack = max(1, 0.01 * n)
            assert lo - slack <= exact_pos <= hi + slack, (province, q)


def test_distinct_sellers_error_bound(store):
    _, details, _ = store
    exact = {}
    for r in details.filter("seller_province <> ''").collect():
        names = exact.setdefault(r.seller_province, set())
        if r.seller_name:
            names.add(r.seller_name)
    for r in stats.distinct_sellers_approx(details).collect():
        e = len(exact[r.province])
        assert abs(r.sellers - e) <= max(2, 0.05 * e)


def test_cluster_tiles_cover_located_rows(store):
    catalog, details, _ = store
    located = search.located_lots(catalog, details)
    n = located.count()
    sums = {r.zoom: r.n for r in stats.cluster_tiles(located).groupBy("zoom")
            .agg(F.sum("lots").alias("n")).collect()}
    assert sums == {z: n for z in range(3, 16)} if n else sums == {}
    ten = sorted(tuple(r) for r in stats.map_clusters(located).collect())
    tiles = sorted(tuple(r)[1:] for r in stats.cluster_tiles(located, [10]).collect())
    assert [t[:3] for t in ten] == [t[:3] for t in tiles]


def test_change_feed_brute_force(spark, store):
    catalog, _, path = store
    normalized = cat.normalize_catalog(landed.decode_catalog_pages(read_table(spark, path, "catalog_pages")))
    cols = cat.CHANGE_COLUMNS
    last = {}
    for r in normalized.collect():
        key = (r.run_id, r.id)
        arrival = (r.scope_seq, r.page, r.pos)
        if key not in last or arrival > last[key][0]:
            last[key] = (arrival, tuple(r[c] for c in cols))
    stored = {r.id: tuple(r[c] for c in cols) for r in catalog.collect()}
    expected = {}
    for (run, id_) in last:
        earlier = [rr for (rr, i) in last if i == id_ and rr < run]
        prev = last[(max(earlier), id_)][1] if earlier else stored.get(id_)
        cur = last[(run, id_)][1]
        if prev is None:
            expected[(run, id_)] = ("new", [])
        else:
            diff = [c for c, a, b in zip(cols, cur, prev) if a != b]
            expected[(run, id_)] = ("changed", diff) if diff else ("same", [])
    got = {(r.run_id, r.id): (r.change, list(r.changed_columns))
           for r in cat.catalog_change_feed(normalized, catalog).collect()}
    assert got == expected


def test_classifier_holds_out_and_is_accurate(spark, store):
    catalog, _, path = store
    docs = landed.accepted_documents(landed.assess_detail_responses(read_table(spark, path, "detail_responses")))
    labels = classifier.kind_labels(docs)
    out = classifier.lot_kind_classifier(catalog, labels)
    rows = out.join(labels.select("lot_id", "kind"), "lot_id", "left").collect()
    assert len(rows) == catalog.count()
    kinds = {r.kind for r in labels.collect()}
    assert all(r.predicted_kind in kinds for r in rows)
    labelled = {r.lot_id for r in rows if r.kind is not None}
    held = {r.lot_id for r in rows if r.held_out}
    assert all((r.held_out is None) == (r.kind is None) for r in rows)
    assert len(held) >= 0.2 * len(labelled) - 1
    scored = [r for r in rows if r.held_out]
    assert sum(r.predicted_kind == r.kind for r in scored) >= 0.9 * len(scored)
