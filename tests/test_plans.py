"""Physical plans stay JVM-side, avoid cartesian products and never rank a large table in one task."""

import datetime as dt
import os
from collections import Counter

import pytest

from stagedoor.operators import keys, rules, tickets
from stagedoor.plans import jobs
from stagedoor.sources.tables import Tables

PURE_JOBS = [
    "performer_ticket_rank", "performer_profile", "incident_type_dense_rank", "event_scorecard",
    "seller_compliance_report", "rule_attendance_threshold", "rule_seller_sold_to_minor", "resolve_request_keys",
    "key_integrity_report", "security_staffing_gaps", "assign_ids",
]


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_or_cartesian_operators(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_flagship_rank_uses_no_global_rank_window(spark, data_root):
    frame = jobs.performer_ticket_rank(spark, os.path.join(data_root, "sf0.001"))
    frame.collect()
    plan = plan_of(frame)
    assert "rank(" not in plan
    text = frame._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    frame = jobs.rule_vip_min_age(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(frame)
    assert "ReadSchema: struct<cust_id:bigint,cust_fname:string,cust_lname:string,cust_dob:date>" in plan
    assert "PushedFilters: [IsNotNull(cust_dob)" in plan or "IsNotNull(cust_dob)" in plan


def test_flagship_reads_only_the_ticket_columns_it_counts(spark, data_root):
    plan = plan_of(jobs.performer_ticket_rank(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<ticket_id:bigint,event_seller_id:bigint>" in plan
    assert "order_id" not in plan


def test_only_linked_tickets_are_shuffled(spark, data_root):
    for job in (jobs.seller_injury_share, jobs.incident_type_vip_counts):
        plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
        tickets = next(line for line in plan.splitlines() if "FileScan" in line and "/ticket.parquet" in line)
        above = plan.splitlines()[:plan.splitlines().index(tickets)][::-1]
        semi = next(i for i, line in enumerate(above) if "LeftSemi" in line)
        assert not any("Exchange hashpartitioning" in line for line in above[:semi])


def test_the_request_feed_is_read_once(spark, data_root):
    plan = plan_of(jobs.resolve_request_keys(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 5 and sum("/write_request.parquet" in line for line in scans) == 1


def test_keys_repeated_for_salts_are_not_broadcast(spark):
    requests = spark.createDataFrame([(i, "asked by many" if i % 2 else None) for i in range(50)], "request_id long, name string")
    names = spark.createDataFrame([("asked by many", 7), ("never asked", 8)], "name string, _id long")
    found = keys.spread_left_join(requests, names, ["name"], "request_id")
    assert "Broadcast" not in plan_of(found)
    assert sorted((r.request_id, r._id) for r in found.collect()) == [(i, 7 if i % 2 else None) for i in range(50)]


def test_more_tickets_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tickets, "TICKETS_A_TASK", 10)
    feed = spark.range(100).withColumnRenamed("id", "ticket_id")
    clean = tickets.distinct_tickets(feed.union(feed))
    assert clean.rdd.getNumPartitions() == 21
    assert sorted(r.ticket_id for r in clean.collect()) == list(range(100))


def test_more_tickets_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(tickets, "TICKETS_A_TASK", 10)
    sold = [(i, None if i % 3 == 0 else i % 7, i % 2) for i in range(100)]
    feed = spark.createDataFrame(sold + sold, "ticket_id long, order_id long, event_seller_id long")
    t = Tables(spark, frames={"ticket": feed})
    pairs = tickets.tickets_per_order_seller(t)
    assert pairs.rdd.getNumPartitions() == 21
    assert {(r.order_id, r.event_seller_id): r.num_tickets for r in pairs.collect()} == Counter(
        (order, seller) for _, order, seller in sold if order is not None)
    # The orders wanted are 0 and 1, which are event sellers as well: tickets without an order are in neither.
    found = tickets.tickets_in_orders(t, spark.range(2).withColumnRenamed("id", "order_id"))
    assert {tuple(r) for r in found.collect()} == {
        (s, sum(seller == s for *_, seller in sold), sum(seller == s and order in (0, 1) for _, order, seller in sold))
        for s in (0, 1)}


def test_many_rows_pass_by_the_few_they_are_matched_with(spark, monkeypatch):
    monkeypatch.setattr(tickets, "TICKETS_A_TASK", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        feed = spark.range(50).selectExpr("id AS ticket_id", "id % 5 AS order_id")
        orders = spark.range(50).selectExpr("id AS order_id", "id % 5 AS cust_id")
        patrons = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, dt.date(1950, 1, 1))], "cust_id long, cust_dob date")
        t = Tables(spark, frames={"ticket": feed, "ticket_order": orders, "patron": patrons})
        linked = tickets.linked_tickets(t, spark.range(3).withColumnRenamed("id", "ticket_id"), "order_id")
        minors = rules.minor_orders(t, dt.date(2024, 1, 1))
        for frame in (linked, minors):
            assert "ShuffledHashJoin" in plan_of(frame) and "SortMergeJoin" not in plan_of(frame)
        assert sorted(map(tuple, linked.collect())) == [(0, 0), (1, 1), (2, 2)]
        assert sorted(r.order_id for r in minors.collect()) == list(range(1, 50, 5))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
