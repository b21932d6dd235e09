"""Each stored-table query equals its reference SQL run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from auctionlake.plans import dashboard, refresh

TABLES = ["catalog_lots", "lot_details", "catalog_pages", "detail_responses", "geocode_responses",
          "geocode_stats", "html_pages", "property_records", "province_responses"]

CASES = {
    "located_lots": (dashboard.located_lots, dashboard.LOCATED_LOTS_SQL),
    "listing_address": (dashboard.listing_address, dashboard.LISTING_ADDRESS_SQL),
    "keyword_filter": (dashboard.keyword_filter, dashboard.KEYWORD_FILTER_SQL),
    "price_range_filter": (dashboard.price_range_filter, dashboard.PRICE_RANGE_FILTER_SQL),
    "seller_location_filter": (dashboard.seller_location_filter, dashboard.SELLER_LOCATION_FILTER_SQL),
    "format_prices": (dashboard.format_prices, dashboard.FORMAT_PRICES_SQL),
    "status_breakdown": (dashboard.status_breakdown, dashboard.STATUS_BREAKDOWN_SQL),
    "location_facets": (dashboard.location_facets, dashboard.LOCATION_FACETS_SQL),
    "row_counts": (dashboard.row_counts, dashboard.ROW_COUNTS_SQL),
    "store_stats": (dashboard.store_stats, dashboard.STORE_STATS_SQL),
    "office_activity": (dashboard.office_activity, dashboard.OFFICE_ACTIVITY_SQL),
    "listing_cards": (dashboard.listing_cards, dashboard.LISTING_CARDS_SQL),
    "pending_lots": (refresh.pending_lots, refresh.PENDING_LOTS_SQL),
    "detail_worklist": (refresh.detail_worklist, refresh.DETAIL_WORKLIST_SQL),
    "seller_activity": (dashboard.seller_activity, dashboard.SELLER_ACTIVITY_SQL),
    "deposit_ratio_check": (dashboard.deposit_ratio_check, dashboard.DEPOSIT_RATIO_CHECK_SQL),
    "geocode_coverage_by_province": (dashboard.geocode_coverage_by_province,
                                     dashboard.GEOCODE_COVERAGE_BY_PROVINCE_SQL),
    "office_schedule": (dashboard.office_schedule, dashboard.OFFICE_SCHEDULE_SQL),
    "deadline_watch": (dashboard.deadline_watch, dashboard.DEADLINE_WATCH_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    df = job(spark, path)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
