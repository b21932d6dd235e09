"""Runs that build on each other: worklists, restarts, partitioned landings and incremental key checks."""

import tempfile

import pytest
from pyspark.sql import functions as F

from auctionlake import schemas
from auctionlake.operators import merge
from auctionlake.plans import refresh
from auctionlake.sources.store import latest_group, read_committed
from auctionlake.sources.tables import read_table


@pytest.fixture()
def store_root(spark):
    root = tempfile.mkdtemp(prefix="store-")
    spark.conf.set("auctionlake.store.root", root)
    yield root
    spark.conf.unset("auctionlake.store.root")


def rows(df):
    return sorted(map(tuple, df.drop("scraped_at").collect()), key=repr)


def test_pending_run_touches_only_the_worklist_and_settles(spark, sf001, store_root):
    stored, catalog = read_table(spark, sf001, "lot_details"), read_table(spark, sf001, "catalog_lots")
    pending = {r.lot_id for r in merge.pending_lots(catalog, stored).collect()}
    out = refresh.pending_detail_run(spark, sf001, resume=True)
    new = out.join(stored, "id", "left_anti").collect()
    assert new and {r.lot_id for r in new} <= pending
    assert rows(out.join(stored.select("id"), "id", "left_semi")) == rows(stored)
    ledger = rows(read_committed(spark, latest_group(spark, f"{store_root}/details"), "ledger", schemas.LEDGER))
    again = refresh.pending_detail_run(spark, sf001, resume=True)
    assert rows(again) == rows(out)
    assert rows(read_committed(spark, latest_group(spark, f"{store_root}/details"), "ledger", schemas.LEDGER)) == ledger


def test_run_without_a_geocoder_charges_nothing(spark, sf001, store_root):
    out = refresh.pending_detail_run(spark, sf001, refresh_all=True, geocoder=False)
    stored = read_table(spark, sf001, "lot_details")
    changed = out.select("id", "scraped_at").join(stored.select("id", "scraped_at"), ["id", "scraped_at"], "left_anti")
    assert out.join(changed, "id", "left_semi").filter("latitude is not null").count() == 0 < changed.count()
    ledger = read_committed(spark, latest_group(spark, f"{store_root}/details"), "ledger", schemas.LEDGER)
    assert rows(ledger) == rows(read_table(spark, sf001, "geocode_stats"))


def test_scoped_run_fetches_details_of_lots_it_just_listed(spark, sf001, store_root):
    first = rows(refresh.scoped_full_run(spark, sf001, resume=True))
    details = read_committed(spark, latest_group(spark, f"{store_root}/details"), "details", schemas.DETAILS)
    known = read_table(spark, sf001, "catalog_lots").select("lot_id")
    listed_now = details.join(read_table(spark, sf001, "lot_details").select("id"), "id", "left_anti").join(known, "lot_id", "left_anti")
    assert listed_now.count() > 0
    assert rows(refresh.scoped_full_run(spark, sf001, resume=True)) == first
    with pytest.raises(ValueError):
        refresh.scoped_full_run(spark, sf001, provinces=["no such province"])


@pytest.mark.parametrize("batch", [
    [("c", "3")], [("a", "3")], [("c", "1")], [("a", "2"), ("b", "1")], [("c", "4"), ("d", "4")], [(None, "5")], [("c", None)]])
def test_incremental_key_check_agrees_with_the_full_one(spark, batch):
    current = spark.createDataFrame([("a", "1"), ("b", "2"), ("e", None)], "id string, lot_id string")
    winners = spark.createDataFrame(batch, "id string, lot_id string")
    table = merge.upsert(current, winners, "id", ["id", "lot_id"])
    assert merge.merge_keeps_keys(current, winners) == merge.keys_hold(table) == merge.key_violations(table).isEmpty()
