"""Approximate queries stay within their stated error against exact answers."""

import math
import os

from pyspark.sql import functions as F
from batchwise.operators import loans, trips
from batchwise.operators.cohort import distinct_trips
from batchwise.sources.tables import read_table


def _rank_ok(values, got, q, n):
    lo = sum(1 for v in values if v < got) + 1
    hi = sum(1 for v in values if v <= got)
    target = math.ceil(q * n)
    return got in values and (lo - 0.01 * n <= target <= hi + 0.01 * n)


def test_daily_distinct_riders(spark, data_dir):
    t = read_table(spark, os.path.join(data_dir, "sf0.01"), "trips")
    approx = {r.start_date: (r.riders, r.trips) for r in trips.approx_daily_distinct_riders(t).collect()}
    exact = {
        r.start_date: (r.riders, r.trips)
        for r in t.groupBy("start_date").agg(
            F.count_distinct("user_id").alias("riders"), F.count_distinct("trip_id").alias("trips")
        ).collect()
    }
    assert approx.keys() == exact.keys()
    for d, (er, et) in exact.items():
        ar, at = approx[d]
        assert at == et
        assert (ar == er) if er <= 100 else abs(ar - er) <= 0.05 * er


def test_trip_duration_quantiles(spark, data_dir):
    t = read_table(spark, os.path.join(data_dir, "sf0.01"), "trips")
    per_station = {}
    for r in distinct_trips(t).where("start_station_id is not null and duration_sec is not null").collect():
        per_station.setdefault(r.start_station_id, []).append(r.duration_sec)
    out = trips.approx_trip_duration_quantiles(t).collect()
    assert len(out) == len(per_station)
    for r in out:
        vals = sorted(per_station[r.start_station_id])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q, len(vals))


def test_loan_amount_quantiles(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    out = loans.approx_loan_amount_quantiles(read_table(spark, root, "loans"), read_table(spark, root, "loan_rejects")).collect()
    assert out
    acc = read_table(spark, root, "loans").select("addr_state", "loan_amnt").collect()
    for r in [x for x in out if x.source == "accepted"][:10]:
        vals = sorted(float(v.loan_amnt.strip()) for v in acc if v.addr_state == r.state and v.loan_amnt and v.loan_amnt.strip().replace(".", "", 1).isdigit())
        assert r.n == len(vals)
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, got, q, len(vals))


def test_daily_rider_sketches_merge_over_history(spark, data_dir):
    t = read_table(spark, os.path.join(data_dir, "sf0.01"), "trips")
    sketches = trips.daily_rider_sketches(t)
    merged = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("rider_sketch")).alias("riders")).first().riders
    exact = t.where("user_id is not null").select("user_id").distinct().count()
    assert abs(merged - exact) <= 0.05 * exact
