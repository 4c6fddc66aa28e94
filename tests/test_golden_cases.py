"""Small hand-checked cases for each workload, with awkward rows included.

All rows here (trips, loans, ratings, titles, texts) are made up for the tests.
"""

import datetime as dt

import pytest
from batchwise.operators import cohort, loans, similarity
from batchwise.operators.ratings import clean_ratings, item_titles_clean
from batchwise.sources.schemas import CORPUS, LOAN_REJECTS, LOANS, RATINGS, TITLES, TRIPS

D = dt.date


def trips_df(spark, rows):
    """rows: (trip_id, user_id, duration, start_timestamp, start_date)."""
    full = [
        (tid, uid, "Subscriber", dur, 1, 2, "94107", ts, day)
        for tid, uid, dur, ts, day in rows
    ]
    return spark.createDataFrame(full, TRIPS)


RETENTION_ROWS = [
    (1, 1, 600.0, "2019-11-01T08:00:00", D(2019, 11, 1)),
    (2, 1, 300.0, "2019-11-01T18:00:00", D(2019, 11, 1)),
    (3, 2, 200.0, "2019-11-01T20:00:00", D(2019, 11, 1)),
    (4, 3, 100.0, "2019-11-01T12:00:00", D(2019, 11, 1)),
    (5, 1, 400.0, "2019-11-02T09:00:00", D(2019, 11, 2)),
    (6, 2, 500.0, "2019-11-02T07:00:00", D(2019, 11, 2)),
    (7, 2, 250.0, "2019-11-03T07:00:00", D(2019, 11, 3)),
    (8, 1, 700.0, "2019-11-04T08:00:00", D(2019, 11, 4)),
    (9, 2, None, "2019-11-08T21:00:00", D(2019, 11, 8)),
    # Repeated delivery of trip 1: must not change the average.
    (1, 1, 600.0, "2019-11-01T08:00:00", D(2019, 11, 1)),
    # A malformed time and a missing rider.
    (10, 3, 50.0, "2019-11-02 12:00:00", D(2019, 11, 2)),
    (11, None, 70.0, "2019-11-02T12:00:00", D(2019, 11, 2)),
]


def test_cohort_retention_flags_accumulate(spark):
    out = cohort.cohort_retention(trips_df(spark, RETENTION_ROWS), as_of="2019-11-15")
    got = {
        (r.start_date, r.user_id): (r.avg_duration_sec, r.retention_1, r.retention_3, r.retention_7)
        for r in out.collect()
    }
    assert got[(D(2019, 11, 1), 1)] == (450.0, 1, 1, 0)  # exactly 72 hours is age 3
    assert got[(D(2019, 11, 1), 2)] == (200.0, 0, 0, 1)  # back after 11 hours is age 0
    assert got[(D(2019, 11, 1), 3)] == (100.0, 0, 0, 0)
    assert got[(D(2019, 11, 2), 2)] == (500.0, 1, 0, 0)
    assert got[(D(2019, 11, 8), 2)] == (None, 0, 0, 0)
    assert got[(D(2019, 11, 2), None)] == (70.0, 0, 0, 0)
    assert len(got) == 10


def test_cohort_retention_calendar_age(spark):
    out = cohort.cohort_retention(trips_df(spark, RETENTION_ROWS), as_of="2019-11-15", age_mode="calendar")
    got = {(r.start_date, r.user_id): (r.retention_1, r.retention_3, r.retention_7) for r in out.collect()}
    assert got[(D(2019, 11, 1), 2)] == (1, 0, 1)
    assert got[(D(2019, 11, 2), 2)] == (0, 0, 0)


def test_unripe_horizons_are_null(spark):
    out = cohort.cohort_retention(trips_df(spark, RETENTION_ROWS), as_of="2019-11-04")
    got = {(r.start_date, r.user_id): (r.retention_1, r.retention_3, r.retention_7) for r in out.collect()}
    assert got[(D(2019, 11, 1), 1)] == (1, 1, None)
    assert got[(D(2019, 11, 4), 1)] == (None, None, None)
    assert all(k[0] <= D(2019, 11, 4) for k in got)


def test_loan_profile_case(spark):
    cols = ["loan_amnt", "term", "int_rate", "installment", "home_ownership", "annual_inc",
            "emp_length", "title", "addr_state", "loan_status", "tot_coll_amt"]
    rows = [
        ("1000", "36 months", "10.0", "100", "RENT", "60000", "1 year", "car", "CA", "Current", "0"),
        ("3000", "36 months", "12.0", "300", "RENT", "36000", "1 year", "car", "CA", "Late", "250"),
        ("2000", "36 months", "14%", "200", "RENT", "0", "1 year", "car", "CA", "Current", "0.0"),
        ("9000", "36 months", "5.0", "900", "RENT", "90000", "1 year", "car", "CA", "Fully Paid", "0"),
        ("8000", "36 months", "5.0", "800", "RENT", "80000", "1 year", "car", "CA", None, "0"),
        ("5000", "60 months", "8.0", "125", "OWN", "50000", "2 years", "home", "NY", "Current", None),
    ]
    full = [dict(zip(cols, r), id=i, grade="A", issue_d="Jan-2019") for i, r in enumerate(rows)]
    loans_df = spark.createDataFrame([tuple(d.get(f.name) for f in LOANS.fields) for d in full], LOANS)
    rej = spark.createDataFrame(
        [("500", "2019-01-01", "car", None, "10%", "941xx", "CA", "1 year", "0"),
         ("1500", "2019-01-01", "car", None, "0.3", "941xx", "CA", "1 year", "0")],
        LOAN_REJECTS,
    )
    got = {
        (r.term, r.home_ownership): r
        for r in loans.loan_profile(loans_df, rej).collect()
    }
    a = got[("36 months", "RENT")]
    assert (a.avg_loan_amnt, a.avg_int_rate, a.avg_annual_inc, a.sum_has_collection, a.avg_installment) == (
        2000.0, 11.0, 32000.0, 2, 200.0)
    assert a.avg_DTI == pytest.approx(0.06)
    b = got[("60 months", "OWN")]
    assert (b.avg_loan_amnt, b.avg_DTI, b.sum_has_collection) == (5000.0, pytest.approx(0.03), 0)
    c = got[(None, None)]
    assert (c.avg_loan_amnt, c.avg_int_rate, c.avg_DTI, c.sum_has_collection) == (1000.0, None, pytest.approx(0.3), 0)
    pct = {(r.term, r.home_ownership): r for r in loans.loan_profile(loans_df, rej, parse_percent=True).collect()}
    assert pct[("36 months", "RENT")].avg_int_rate == pytest.approx(12.0)
    assert pct[(None, None)].avg_DTI == pytest.approx(0.2)


def test_missing_record_field_is_refused(spark):
    df = spark.createDataFrame([("1",)], "loan_amnt string")
    with pytest.raises(ValueError, match="lacks loan record fields"):
        loans.conform(df)


RATING_ROWS = [(1, 9, 5.0), (1, 10, 3.0), (1, 11, 4.0), (2, 9, 4.0), (2, 10, 2.0),
               (3, 10, 1.0), (3, 11, 5.0), (4, 12, 2.0),
               # A lower re-rating, a null rating and a repeated row change nothing.
               (1, 9, 2.0), (2, 11, None), (3, 11, 5.0)]


def ratings_df(spark):
    ts = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(u, i, r, ts) for u, i, r in RATING_ROWS], RATINGS)


def test_similarity_scores(spark):
    r = clean_ratings(ratings_df(spark))
    cos = {(x.item1, x.item2): (round(x.score, 5), x.strength) for x in similarity.item_similarity(r).collect()}
    assert cos == {(9, 10): (0.99624, 2), (9, 11): (1.0, 1), (10, 11): (0.83957, 2)}
    ns = {(x.item1, x.item2): round(x.score, 5) for x in similarity.item_similarity(r, "norm_sum").collect()}
    assert ns == {(9, 10): 2.29801, (9, 11): 2.22222, (10, 11): 1.77724}


def test_salted_pairs_equal_plain_pairs(spark):
    r = clean_ratings(ratings_df(spark))
    plain = sorted(map(tuple, similarity.co_rated_pairs(r, chunk=1000).collect()))
    salted = sorted(map(tuple, similarity.co_rated_pairs(r, chunk=1).collect()))
    assert plain == salted and len(plain) == 5


def test_similar_items_to_target(spark):
    r = clean_ratings(ratings_df(spark))
    titles = spark.createDataFrame([(10, "  Ten (1999)\t", None), (10, "Another", None)], TITLES)
    out = similarity.similar_items(r, titles, target=9, min_score=0.97, min_strength=1).collect()
    assert [(x.rank, x.item_id, x.title) for x in out] == [(1, 10, "Ten (1999)")]


def test_titles_clean(spark):
    titles = spark.createDataFrame(
        [(1, " b\t", None), (1, "a", None), (2, "   ", None), (3, None, None)], TITLES
    )
    got = {x.item_id: x.title for x in item_titles_clean(titles).collect()}
    assert got == {1: "b", 2: None, 3: None}


TEXT = 'I love big data. I love big cats. I love spark. I like data! 42. "I love it. Hi.'


def corpus_df(spark, texts):
    ts = dt.datetime(2020, 1, 1)
    return spark.createDataFrame([(i, "t", t, ts) for i, t in enumerate(texts)], CORPUS)


def test_rows_of_sorted_files_stay_whole(spark, scratch):
    from batchwise.sources.files import read_sorted_groups

    rows = spark.range(100).selectExpr("id div 7 as k", "id").repartition(3, "k").sortWithinPartitions("k")
    rows.write.parquet(f"{scratch}/sorted")
    tables = [t for share in (0, 1) for t in read_sorted_groups(f"{scratch}/sorted", "k", share, 2, at_once=10)]
    keys = [k for t in tables for k in set(t["k"].to_pylist())]
    assert len(keys) == len(set(keys)) == 15 and sum(map(len, tables)) == 100
