"""Hand-worked results on the golden dataset: zero fills, NULLs, ties, leap days and midnight."""

import pytest

from golden import AS_OF, golden_tables
from stagedoor.operators import events, incidents, integrity, keys, loads, performers, rules, sellers


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def pairs(frame, *cols):
    return sorted(tuple(r[c] for c in cols) for r in frame.collect())


def test_singer_musician_count_per_performer(t):
    got = pairs(performers.performer_singer_musician_count(t), "performer_id", "num_singer_musician")
    assert got == [(1, 1), (2, 2), (3, 0), (4, 0), (5, 1), (6, 0)]


def test_distinct_singer_musician_performers_per_event(t):
    got = pairs(events.event_singer_musician_count(t), "event_id", "num_singer_musician_performers")
    assert got == [(1, 1), (2, 1), (3, 0), (4, 1)]


def test_orchestra_minutes_count_boundaries_and_midnight(t):
    got = pairs(events.event_orchestra_minutes(t), "event_id", "orchestra_minutes")
    assert sorted(got, key=lambda r: r[0]) == [(1, 1), (2, 120), (3, None), (4, -1380)]


def test_vip_tickets_per_event_count_tickets_once(t):
    got = pairs(events.event_vip_ticket_count(t), "event_id", "num_vip_tickets")
    assert got == [(1, 3), (2, 1), (3, 1), (4, 0)]


def test_ticket_and_security_counts(t):
    assert pairs(events.event_ticket_counts(t), "event_id", "num_tickets") == [(1, 3), (2, 2), (3, 2), (4, 0)]
    assert pairs(events.event_security_counts(t), "event_id", "num_security") == [(1, 6), (2, 7), (3, 0), (4, 0)]


def test_injury_share_exclusive_cutoff(t):
    got = {r.ticket_seller_id: r.injury_share for r in incidents.seller_injury_share(t).collect()}
    assert got[1] == pytest.approx(2 / 3)
    assert got[2] is None and got[3] is None


def test_attendance_threshold_pools_names_and_skips_null_gender(t):
    assert pairs(rules.rule_attendance_threshold(t, limit=2), "event_name", "num_tickets") == [("Spring", 3)]
    assert rules.rule_attendance_threshold(t, limit=3).count() == 0


def test_musician_security_as_written_and_by_event(t):
    assert pairs(rules.rule_musician_security(t), "performance_id", "num_security") == [(1, 6)]
    got = pairs(rules.rule_musician_security_by_event(t), "performance_id", "event_id", "num_security")
    assert got == [(8, 4, 0)]


def test_age_rules_leap_day_and_null_birth_date(t):
    assert pairs(rules.rule_vip_min_age(t, AS_OF), "order_id", "cust_id") == [(3, 3)]
    assert pairs(rules.rule_customer_min_age(t, AS_OF), "order_id", "cust_id") == [(4, 4)]
    assert pairs(rules.rule_seller_sold_to_minor(t, AS_OF), "ticket_seller_id") == [(1,), (2,)]


def test_audit_counts_passing_rules_too(t):
    got = {r.rule: (r.num_violations, r.violated) for r in rules.audit_rules(t, AS_OF, limit=3).collect()}
    assert got == {
        "attendance_threshold": (0, False),
        "musician_security": (1, True),
        "vip_min_age": (1, True),
        "seller_sold_to_minor": (2, True),
    }


def test_performer_reports(t):
    assert pairs(performers.performer_event_counts(t), "performer_id", "num_of_event") == [
        (1, 1), (2, 2), (3, 4), (4, 2), (5, 1)
    ]
    assert pairs(performers.performer_ticket_counts(t), "performer_id", "num_of_ticket") == [
        (1, 2), (2, 6), (3, 7), (4, 6)
    ]
    got = pairs(performers.performer_ticket_rank(t), "performer_id", "num_of_event", "num_of_ticket",
                "performer_ticket_rank")
    assert got == [(1, 1, 2, 4), (2, 2, 6, 2), (3, 4, 7, 1), (4, 2, 6, 2)]
    top = pairs(performers.top_performers_by_tickets(t, k=2), "performer_id")
    assert top == [(2,), (3,), (4,)]


def test_incident_reports(t):
    assert pairs(incidents.incident_type_counts(t), "incident_type_id", "num_of_incidents") == [
        (51, 2), (52, 1), (53, 1)
    ]
    assert pairs(incidents.incident_type_vip_counts(t), "incident_type_id", "num_of_vip_ticket") == [(51, 3), (52, 1)]
    got = pairs(incidents.incident_type_dense_rank(t), "incident_type_id", "num_of_vip_ticket", "num_of_incidents",
                "incidents_dense_rank")
    assert got == [(51, 3, 2, 2), (52, 1, 1, 1), (53, 0, 1, 1)]


def test_key_resolution_statuses(t):
    got = {(r.request_id, r.key_kind): (r.status, r.resolved_id) for r in keys.resolve_request_keys(t).collect()}
    assert got[(1, "performer_type")] == ("ok", 2)
    assert got[(2, "performer_type")] == ("missing", None)
    assert got[(3, "performer_type")] == ("missing", None)
    assert got[(10, "event_by_name")] == ("ok", 3)
    assert got[(11, "event_by_name")] == ("ambiguous", None)
    assert got[(10, "performer")] == ("ok", 2)
    assert got[(12, "performer")] == ("ambiguous", None)
    assert got[(10, "stage")] == ("ok", 12)
    assert got[(13, "stage")] == ("missing", None)
    assert got[(21, "ticket_seller")] == ("ok", 2)
    assert got[(22, "ticket_seller")] == ("missing", None)
    assert got[(23, "ticket_seller")] == ("ok", 1)
    assert got[(21, "event_by_dates")] == ("ok", 2)
    assert got[(23, "event_by_dates")] == ("missing", None)
    assert len(got) == 3 + 9 * 3 + 5 * 2


def test_loads_reject_with_first_failure_and_number_accepted(t):
    performers_out = {r.request_id: r for r in loads.load_performers(t).collect()}
    assert (performers_out[1].status, performers_out[1].performer_id, performers_out[1].performer_type_id) == (
        "accepted", 7, 2)
    assert performers_out[2].reason == "performer_type_missing" and performers_out[2].performer_id is None

    acts = {r.request_id: r for r in loads.load_performances(t).collect()}
    assert acts[14].reason == "event_missing"
    assert acts[11].reason == "event_ambiguous"
    assert acts[12].reason == "performer_ambiguous"
    assert acts[13].reason == "stage_missing"
    accepted = sorted((r.request_id, r.performance_id) for r in acts.values() if r.status == "accepted")
    assert accepted == [(10, 11), (17, 12)]

    sellers = {r.request_id: r for r in loads.load_event_sellers(t).collect()}
    assert (sellers[20].status, sellers[20].event_seller_id, sellers[20].ticket_seller_id, sellers[20].event_id) == (
        "accepted", 4, 1, 3)
    assert (sellers[21].status, sellers[21].event_seller_id) == ("accepted", 5)
    assert (sellers[24].status, sellers[24].event_seller_id) == ("accepted", 6)
    assert sellers[22].reason == "ticket_seller_missing"
    assert sellers[23].reason == "event_missing"


def test_order_gates_row_and_table_scope(spark, t):
    from golden import T0
    from stagedoor import schemas
    from stagedoor.plans import writes
    from stagedoor.plans.runs import RunTables
    from stagedoor.session import fresh_folder

    batch = spark.createDataFrame([(6, 1, 31, T0), (7, 3, 31, T0)], schemas.TICKET_ORDER)
    row = {r.order_id: (r.status, r.reason) for r in rules.gate_orders(t, batch, AS_OF).collect()}
    assert row == {6: ("accepted", None), 7: ("rejected", "vip_min_age")}
    tables = RunTables(spark, fresh_folder(spark, "gate"))
    verdict = writes.gate_order_batch(tables, t, batch, AS_OF, "first", scope="table")
    assert {r.status for r in verdict.collect()} == {"rejected"}
    assert tables.read("ticket_order_added", batch.schema).isEmpty()


def test_event_scorecard(t):
    got = sorted(tuple(r) for r in events.event_scorecard(t).collect())
    assert got == [
        (1, "Spring", 3, 3, 6, 1, 1, True), (2, "Spring", 2, 1, 7, 1, 120, True),
        (3, "Fall", 2, 1, 0, 0, None, True), (4, "Winter", 0, 0, 0, 1, -1380, False),
    ]


def test_security_staffing_gaps_list_events_with_musicians(t):
    assert sorted(tuple(r) for r in events.security_staffing_gaps(t).collect()) == [(2, 1, 7, 0), (4, 1, 0, 7)]


def test_seller_compliance_counts_a_minors_tickets_at_each_seller(t):
    got = sorted(tuple(r) for r in sellers.seller_compliance_report(t, AS_OF).collect())
    assert got == [
        (1, "TixCo", 2, 5, 1, True, pytest.approx(2 / 3)), (2, "TixCo", 1, 2, 1, True, None),
        (3, "Gate", 0, 0, 0, False, None),
    ]


def test_performer_profile_ranks_only_performers_with_tickets(t):
    got = pairs(performers.performer_profile(t), "performer_id", "num_singer_musician", "num_of_event",
                "num_of_ticket", "performer_ticket_rank")
    assert got == [(1, 1, 1, 2, 4), (2, 2, 2, 6, 2), (3, 0, 4, 7, 1), (4, 0, 2, 6, 2), (5, 1, 1, 0, None),
                   (6, 0, 0, 0, None)]


def test_key_integrity_finds_a_repeated_ticket_and_an_order_without_its_patron(t):
    found = [tuple(r) for r in integrity.key_integrity_report(t.with_table("patron", t.patron.where("cust_id != 4"))).collect()]
    assert len(found) == len(integrity.CHECKED_TABLES) + len(integrity.REFERENCES)
    assert sorted(r for r in found if r[3]) == [
        ("duplicate_key", "ticket", "ticket_id", 1), ("orphan_reference", "ticket_order", "cust_id", 1)]
