"""Quota admission against the sequential loop; addresses and runs are made up for the test."""

import random

from auctionlake.operators import geocoding as geo

CAND = "run_id bigint, seq int, lot_id string, address string"


def sequential(cands, runs, located_addresses, ledger, quota):
    """The plain loop: per month in (run_id, seq) order, try while used < quota."""
    used = dict(ledger)
    out = {}
    for run_id, seq, _, address in sorted(cands):
        month = runs[run_id]
        u = used.get(month, 0)
        tried = u < quota
        hit = address in located_addresses
        if tried and hit:
            used[month] = u + 1
        out[(run_id, seq)] = (month, tried, tried and hit)
    return out, used


def run_case(spark, cands, runs, located, ledger, quota, salts=4):
    cdf = spark.createDataFrame(cands, CAND)
    rdf = spark.createDataFrame(list(runs.items()), "run_id bigint, quota_month string")
    adf = spark.createDataFrame([(a, None, "OK", 1.0, 2.0, 1) for a in located],
                                "address string, fetched_at timestamp_ntz, status string, latitude double, longitude double, answers long")
    ldf = spark.createDataFrame(list(ledger.items()), "month string, count int")
    admitted = geo.admit_by_quota(cdf, rdf, adf, ldf, quota, salts=salts)
    got = {(r.run_id, r.seq): (r.quota_month, r.tried, r.located) for r in admitted.collect()}
    usage = {r.month: r["count"] for r in geo.add_geocode_usage(ldf, admitted).collect()}
    return got, usage


def test_quota_example(spark):
    # 998 of 1000 used; lookups miss, hit, miss, hit, hit: rows 1-4 tried, 2 and 4 located.
    cands = [(1, i, f"L{i}", a) for i, a in enumerate(["m1", "h1", "m2", "h2", "h3"], start=1)]
    got, usage = run_case(spark, cands, {1: "2026-02"}, {"h1", "h2", "h3"}, {"2026-02": 998}, 1000)
    assert [got[(1, i)][1:] for i in range(1, 6)] == [(True, False), (True, True), (True, False),
                                                       (True, True), (False, False)]
    assert usage == {"2026-02": 1000}


def test_quota_exhausted_and_repeated_address(spark):
    cands = [(1, 1, "L1", "a"), (1, 2, "L2", "a"), (2, 1, "L3", "a")]
    got, usage = run_case(spark, cands, {1: "2026-03", 2: "2026-04"}, {"a"},
                          {"2026-03": 0, "2026-04": 1000}, 1000)
    assert got[(1, 1)][2] and got[(1, 2)][2] and not got[(2, 1)][1]
    assert usage == {"2026-03": 2, "2026-04": 1000}


def test_quota_matches_sequential_loop(spark):
    rnd = random.Random(7)
    for case in range(6):
        runs = {r: rnd.choice(["2026-01", "2026-02", "2026-03"]) for r in range(1, 5)}
        addresses = [f"a{i}" for i in range(12)]
        located = set(rnd.sample(addresses, 6))
        cands = [(r, s, f"L{r}-{s}", rnd.choice(addresses)) for r in runs for s in range(rnd.randint(0, 15))]
        ledger = {m: rnd.randint(0, 12) for m in ["2026-01", "2026-02"]}
        quota = rnd.randint(0, 14)
        expected, used = sequential(cands, runs, located, ledger, quota)
        got, usage = run_case(spark, cands, runs, located, ledger, quota)
        assert got == expected, case
        assert {m: c for m, c in usage.items()} == {m: used.get(m, 0) for m in usage}, case


def test_charged_lookups_take_no_quota_again(spark):
    # The ledger counts h1 of the first run already; one of two lookups is left for the new rows.
    cands = spark.createDataFrame([(1, 1, "L1", "h1"), (1, 2, "L2", "m"), (2, 1, "L3", "h1"), (2, 2, "L4", "h2")], CAND)
    runs = spark.createDataFrame([(1, "2026-02"), (2, "2026-02")], "run_id bigint, quota_month string")
    answers = spark.createDataFrame([("h1", 1.0, 2.0), ("h2", 3.0, 4.0)], "address string, latitude double, longitude double")
    ledger = spark.createDataFrame([("2026-02", 1)], "month string, count int")
    charged = spark.createDataFrame([(1, 1)], "run_id bigint, seq int")
    admitted = geo.admit_by_quota(cands, runs, answers, ledger, 2, charged)
    got = {(r.run_id, r.seq): (r.tried, r.located, r.latitude) for r in admitted.collect()}
    assert got == {(1, 1): (True, True, 1.0), (1, 2): (True, False, None),
                   (2, 1): (True, True, 1.0), (2, 2): (False, False, None)}
    usage = geo.add_geocode_usage(ledger, geo.uncharged(admitted, charged)).collect()
    assert [tuple(r) for r in usage] == [("2026-02", 2)]
