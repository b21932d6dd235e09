"""Geocoding answers, run reports, request outcomes and lot histories on small tables made up for the test."""

import datetime as dt

from auctionlake.operators import catalog as cat
from auctionlake.operators import geocoding as geo
from auctionlake.operators import merge

DAY = dt.datetime(2026, 3, 1)
ANSWERS = "address string, fetched_at timestamp_ntz, status string, latitude double, longitude double"
ADMITTED = "run_id bigint, seq int, quota_month string, address string, tried boolean, located boolean, latitude double, longitude double"
ASSESSED = "run_id bigint, seq int, requested_lot_id string, reason string"


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_latest_answer_prefers_time_then_located_then_smaller_coordinates(spark):
    later = DAY + dt.timedelta(hours=1)
    answers = spark.createDataFrame([
        ("a", DAY, "OK", 1.0, 1.0), ("a", later, "ZERO_RESULTS", None, None),
        ("b", DAY, "OK", 3.0, 1.0), ("b", DAY, "OK", 2.0, 9.0), ("b", DAY, "REQUEST_DENIED", None, None)], ANSWERS)
    assert rows(geo.latest_geocode_answers(answers)) == [
        ("a", later, "ZERO_RESULTS", None, None, 2), ("b", DAY, "OK", 2.0, 9.0, 3)]


def test_address_reuse_counts_distinct_places(spark):
    answers = spark.createDataFrame([
        ("a", DAY, "OK", 1.0, 1.0), ("a", DAY, "OK", 1.0, 1.0), ("a", DAY, "OK", 2.0, 1.0),
        ("a", DAY, "ZERO_RESULTS", None, None), ("once", DAY, "OK", 1.0, 1.0)], ANSWERS)
    assert rows(geo.geocode_address_reuse(answers)) == [("a", 4, 3, 2)]


def test_run_keeps_the_month_it_began_in(spark):
    start = dt.datetime(2026, 2, 28, 23, 59, 59)
    responses = spark.createDataFrame([(1, DAY), (1, start), (2, DAY)], "run_id bigint, fetched_at timestamp_ntz")
    assert rows(geo.stamp_run(responses)) == [(1, start, "2026-02"), (2, DAY, "2026-03")]


def test_month_usage_defaults_to_the_latest_month(spark):
    ledger = spark.createDataFrame([("2026-01", 5), ("2026-02", 7)], "month string, count int")
    assert rows(geo.month_usage(ledger)) == [("2026-02", 7)]
    assert rows(geo.month_usage(ledger, "2026-01")) == [("2026-01", 5)]
    assert rows(geo.month_usage(ledger, "2026-09")) == [("2026-09", 0)]


def test_coordinates_report_and_replay(spark):
    admitted = spark.createDataFrame([
        (1, 1, "2026-03", "a", True, True, 1.0, 2.0), (1, 2, "2026-03", "b", True, False, None, None),
        (1, 3, "2026-03", "a", False, False, None, None)], ADMITTED)
    documents = spark.createDataFrame(
        [(1, i, (f"D{i}", f"L{i}")) for i in (1, 2, 3, 4)],
        "run_id bigint, seq int, doc struct<id: string, lotLelangId: string>")
    got = {r.seq: (r.id, r.lot_id, r.address, r.latitude, r.longitude)
           for r in geo.enrich_coordinates(documents, admitted).collect()}
    assert got == {1: ("D1", "L1", "a", 1.0, 2.0), 2: ("D2", "L2", "b", None, None),
                   3: ("D3", "L3", "a", None, None), 4: ("D4", "L4", None, None, None)}
    assessed = spark.createDataFrame(
        [(1, i, "L", None) for i in (1, 2, 3, 4)] + [(1, 5, "L", "failed_fetch"), (2, 1, "L", "bad_json")], ASSESSED)
    assert rows(geo.run_report(assessed, admitted)) == [(1, 5, 4, 1, 1), (2, 1, 0, 1, 0)]
    ledger = spark.createDataFrame([("2026-02", 4), ("2026-03", 10)], "month string, count int")
    assert rows(geo.quota_replay_by_month(admitted, ledger)) == [
        ("2026-02", 4, 0, 0, 0, 4), ("2026-03", 10, 3, 2, 1, 11)]


def test_outcomes_and_stuck_lots(spark):
    assessed = spark.createDataFrame([
        (1, 1, "new", "failed_fetch"), (2, 1, "new", "bad_json"), (1, 2, "stored", "failed_fetch"),
        (2, 2, "stored", "failed_fetch"), (1, 3, "good", None), (2, 3, "good", "bad_json"),
        (1, 4, "once", "failed_fetch"), (1, 5, "once", "failed_fetch")], ASSESSED)
    details = spark.createDataFrame([("stored",), ("stored",)], "lot_id string")
    assert rows(merge.attach_detail_responses(assessed, details)) == [
        (1, 1, "new", "failed", True), (1, 2, "stored", "failed", False), (1, 3, "good", "ok", False),
        (1, 4, "once", "failed", True), (1, 5, "once", "failed", True), (2, 1, "new", "rejected", True),
        (2, 2, "stored", "failed", False), (2, 3, "good", "rejected", True)]
    stuck = merge.stuck_lots(assessed, details).select("requested_lot_id", "runs", "requests", "last_run_id")
    assert rows(stuck) == [("new", 2, 2, 2)]


def test_version_regressions_skip_records_without_a_version(spark):
    records = spark.createDataFrame(
        [("A", 1, 0, 1, 0, 5), ("A", 2, 0, 1, 0, None), ("A", 3, 0, 1, 0, 4), ("A", 4, 0, 1, 0, 4), ("B", 1, 0, 1, 1, 3)],
        "id string, run_id bigint, scope_seq int, page int, pos int, version bigint")
    got = rows(cat.lot_version_regressions(records).select("id", "run_id", "previous_version", "version"))
    assert got == [("A", 3, 5, 4)]


def test_status_transitions_take_the_last_status_of_a_run(spark):
    records = spark.createDataFrame(
        [("L", 1, 0, 1, 0, "open"), ("L", 2, 0, 1, 0, "closed"), ("L", 2, 0, 2, 0, "open"), ("L", 3, 0, 1, 0, "closed")],
        "lot_id string, run_id bigint, scope_seq int, page int, pos int, status string")
    assert rows(cat.status_transitions(records)) == [("L", 3, "open", "closed")]
