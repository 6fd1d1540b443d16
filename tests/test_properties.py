"""Properties: exact positions and ranks for any partitioning, and loads that account for every request."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from golden import golden_tables
from stagedoor.operators import loads
from stagedoor.operators.ranking import dense_positions, rank_values


@settings(max_examples=8, deadline=None)
@given(values=st.lists(st.integers(min_value=0, max_value=10**12), min_size=0, max_size=60),
       partitions=st.integers(min_value=1, max_value=5))
def test_rank_values_equals_window_rank(spark, values, partitions):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(partitions)
    ours = {r.id: (r.r, r.d) for r in rank_values(
        rank_values(frame, "v", "r", descending=True), "v", "d", descending=False, dense=True).collect()}
    plain = frame.select(
        "id",
        F.rank().over(Window.orderBy(F.desc("v"))).alias("r"),
        F.dense_rank().over(Window.orderBy("v")).alias("d"),
    )
    assert ours == {r.id: (r.r, r.d) for r in plain.collect()}


@settings(max_examples=8, deadline=None)
@given(keys=st.sets(st.integers(min_value=-(2**62), max_value=2**62), max_size=80),
       buckets=st.integers(min_value=1, max_value=9), partitions=st.integers(min_value=1, max_value=4))
def test_dense_positions_are_exact_for_any_buckets(spark, keys, buckets, partitions):
    frame = spark.createDataFrame([(k,) for k in keys], "k long").repartition(partitions)
    got = {r.k: r.pos for r in dense_positions(frame, "k", "pos", num_buckets=buckets).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_counted_positions_number_only_flagged_rows(spark):
    frame = spark.createDataFrame([(k, k % 3 == 0) for k in range(1, 40)], "k long, keep boolean")
    got = {r.k: r.pos for r in dense_positions(frame, "k", "pos", counted=F.col("keep"), num_buckets=4).collect()}
    kept = [k for k in range(1, 40) if k % 3 == 0]
    assert got == {k: (kept.index(k) + 1 if k in kept else None) for k in range(1, 40)}


def test_loads_emit_every_request_once_with_one_reason(spark):
    t = golden_tables(spark)
    for kind, load in [("performer", loads.load_performers), ("performance", loads.load_performances),
                       ("event_seller", loads.load_event_sellers)]:
        out = load(t).collect()
        ids = [r.request_id for r in out]
        expected = [r.request_id for r in t.write_request.where(F.col("request_kind") == kind).collect()]
        assert sorted(ids) == sorted(expected)
        for r in out:
            assert (r.status == "accepted") == (r.reason is None)


def test_sampled_pairs_do_not_depend_on_partitioning(spark):
    t = golden_tables(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    first = sorted(tuple(r) for r in loads.sample_event_sellers(t, 50, seed=3).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    second = sorted(tuple(r) for r in loads.sample_event_sellers(t, 50, seed=3).collect())
    assert first == second
    assert [r[0] for r in first] == list(range(1, 51))
    accepted = [r[5] for r in first if r[3] == "accepted"]
    assert len(set(accepted)) == len(accepted)
    assert sorted(accepted) == list(range(4, 4 + len(accepted)))


def test_sampled_draws_are_uniform(spark):
    t = golden_tables(spark)
    n = 4000
    rows = loads.sample_event_sellers(t, n, seed=11).collect()
    for column, size in [("ticket_seller_id", 3), ("event_id", 4)]:
        counts = {}
        for r in rows:
            counts[r[column]] = counts.get(r[column], 0) + 1
        assert len(counts) == size
        p = 1 / size
        sd = (n * p * (1 - p)) ** 0.5
        assert all(abs(c - n * p) < 5 * sd for c in counts.values())


def test_age_helpers_on_leap_days(spark):
    from stagedoor.functions.time import age_years, under_age

    rows = spark.createDataFrame(
        [(dt.date(2004, 2, 29),), (dt.date(2004, 3, 1),), (None,)], "dob date"
    ).select(age_years("dob", dt.date(2025, 2, 28)).alias("age"),
             under_age("dob", 21, dt.date(2025, 2, 28)).alias("young")).collect()
    assert [(r.age, r.young) for r in rows] == [(21, False), (20, True), (None, None)]
