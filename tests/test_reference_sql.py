"""Every job against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from compare import difference, duck, spark_rows, sql_rows
from stagedoor.operators import (cleaning, events, incidents, integrity, keys, lineups, loads, patrons, performers, reviews,
                                 rules, sellers)
from stagedoor.plans import jobs
from stagedoor.plans.jobs import filled

CASES = {
    "resolve_performer_type": (jobs.resolve_performer_type, keys.RESOLVE_PERFORMER_TYPE_SQL),
    "resolve_event_by_name": (jobs.resolve_event_by_name, keys.RESOLVE_EVENT_BY_NAME_SQL),
    "resolve_performer": (jobs.resolve_performer, keys.RESOLVE_PERFORMER_SQL),
    "resolve_stage": (jobs.resolve_stage, keys.RESOLVE_STAGE_SQL),
    "resolve_ticket_seller": (jobs.resolve_ticket_seller, keys.RESOLVE_TICKET_SELLER_SQL),
    "resolve_event_by_dates": (jobs.resolve_event_by_dates, keys.RESOLVE_EVENT_BY_DATES_SQL),
    "resolve_request_keys": (jobs.resolve_request_keys, keys.RESOLVE_REQUEST_KEYS_SQL),
    "load_performers": (jobs.load_performers, loads.LOAD_PERFORMERS_SQL),
    "load_performances": (jobs.load_performances, loads.LOAD_PERFORMANCES_SQL),
    "load_event_sellers": (jobs.load_event_sellers, loads.LOAD_EVENT_SELLERS_SQL),
    "load_write_requests": (jobs.load_write_requests, loads.LOAD_WRITE_REQUESTS_SQL),
    "load_rejection_summary": (jobs.load_rejection_summary, loads.LOAD_REJECTION_SUMMARY_SQL),
    "assign_ids": (jobs.assign_ids, loads.ASSIGN_IDS_SQL),
    "append_rows": (jobs.append_rows, loads.APPEND_ROWS_SQL),
    "performer_singer_musician_count": (jobs.performer_singer_musician_count,
                                        performers.PERFORMER_SINGER_MUSICIAN_COUNT_SQL),
    "event_singer_musician_count": (jobs.event_singer_musician_count, events.EVENT_SINGER_MUSICIAN_COUNT_SQL),
    "event_orchestra_minutes": (jobs.event_orchestra_minutes, events.EVENT_ORCHESTRA_MINUTES_SQL),
    "event_vip_ticket_count": (jobs.event_vip_ticket_count, events.EVENT_VIP_TICKET_COUNT_SQL),
    "event_ticket_counts": (jobs.event_ticket_counts, events.EVENT_TICKET_COUNTS_SQL),
    "event_security_counts": (jobs.event_security_counts, events.EVENT_SECURITY_COUNTS_SQL),
    "seller_injury_share": (jobs.seller_injury_share, incidents.SELLER_INJURY_SHARE_SQL),
    "enrich_performers": (jobs.enrich_performers, performers.PERFORMER_SINGER_MUSICIAN_COUNT_SQL),
    "enrich_events": (jobs.enrich_events, events.ENRICH_EVENTS_SQL),
    "enrich_ticket_sellers": (jobs.enrich_ticket_sellers, incidents.SELLER_INJURY_SHARE_SQL),
    "incident_ticket_links": (jobs.incident_ticket_links, incidents.INCIDENT_TICKET_LINKS_SQL),
    "performance_minutes": (jobs.performance_minutes, events.PERFORMANCE_MINUTES_SQL),
    "patron_age": (jobs.patron_age, jobs.PATRON_AGE_SQL),
    "dedupe_ticket_feed": (jobs.dedupe_ticket_feed, jobs.DEDUPE_TICKET_FEED_SQL),
    "rule_attendance_threshold": (jobs.rule_attendance_threshold, rules.RULE_ATTENDANCE_THRESHOLD_SQL),
    "rule_musician_security": (jobs.rule_musician_security, rules.RULE_MUSICIAN_SECURITY_SQL),
    "rule_musician_security_by_event": (jobs.rule_musician_security_by_event,
                                        rules.RULE_MUSICIAN_SECURITY_BY_EVENT_SQL),
    "rule_vip_min_age": (jobs.rule_vip_min_age, rules.RULE_VIP_MIN_AGE_SQL),
    "rule_customer_min_age": (jobs.rule_customer_min_age, rules.RULE_CUSTOMER_MIN_AGE_SQL),
    "rule_seller_sold_to_minor": (jobs.rule_seller_sold_to_minor, rules.RULE_SELLER_SOLD_TO_MINOR_SQL),
    "audit_rules": (jobs.audit_rules, rules.AUDIT_RULES_SQL),
    "audit_rules_all": (jobs.audit_rules_all, rules.AUDIT_RULES_ALL_SQL),
    "enforce_order_rules": (jobs.enforce_order_rules, rules.ENFORCE_ORDER_RULES_SQL),
    "enforce_order_rules_global": (jobs.enforce_order_rules_global, rules.ENFORCE_ORDER_RULES_GLOBAL_SQL),
    "enforce_performance_rules": (jobs.enforce_performance_rules, rules.ENFORCE_PERFORMANCE_RULES_SQL),
    "security_staffing_gaps": (jobs.security_staffing_gaps, events.SECURITY_STAFFING_GAPS_SQL),
    "performer_event_counts": (jobs.performer_event_counts, performers.PERFORMER_EVENT_COUNTS_SQL),
    "performer_ticket_counts": (jobs.performer_ticket_counts, performers.PERFORMER_TICKET_COUNTS_SQL),
    "performer_ticket_rank": (jobs.performer_ticket_rank, performers.PERFORMER_TICKET_RANK_SQL),
    "top_performers_by_tickets": (jobs.top_performers_by_tickets, performers.TOP_PERFORMERS_BY_TICKETS_SQL),
    "performer_profile": (jobs.performer_profile, performers.PERFORMER_PROFILE_SQL),
    "incident_type_counts": (jobs.incident_type_counts, incidents.INCIDENT_TYPE_COUNTS_SQL),
    "incident_type_vip_counts": (jobs.incident_type_vip_counts, incidents.INCIDENT_TYPE_VIP_COUNTS_SQL),
    "incident_type_dense_rank": (jobs.incident_type_dense_rank, incidents.INCIDENT_TYPE_DENSE_RANK_SQL),
    "event_scorecard": (jobs.event_scorecard, events.EVENT_SCORECARD_SQL),
    "seller_compliance_report": (jobs.seller_compliance_report, sellers.SELLER_COMPLIANCE_REPORT_SQL),
    "key_integrity_report": (jobs.key_integrity_report, integrity.KEY_INTEGRITY_REPORT_SQL),
    "publish_reports": (jobs.publish_reports, jobs.PUBLISH_REPORTS_SQL),
    "natural_key_collisions": (jobs.natural_key_collisions, cleaning.NATURAL_KEY_COLLISIONS_SQL),
    "merge_duplicate_codes": (jobs.merge_duplicate_codes, cleaning.MERGE_DUPLICATE_CODES_SQL),
    "quarantine_broken_references": (jobs.quarantine_broken_references, cleaning.QUARANTINE_BROKEN_REFERENCES_SQL),
    "lineup_clashes": (jobs.lineup_clashes, lineups.LINEUP_CLASHES_SQL),
    "stage_lineup_minutes": (jobs.stage_lineup_minutes, lineups.STAGE_LINEUP_MINUTES_SQL),
    "order_age_compliance_by_month": (jobs.order_age_compliance_by_month, reviews.ORDER_AGE_COMPLIANCE_BY_MONTH_SQL),
    "age_violation_changes": (jobs.age_violation_changes, reviews.AGE_VIOLATION_CHANGES_SQL),
    "seller_ticket_totals": (jobs.seller_ticket_totals, sellers.SELLER_TICKET_TOTALS_SQL),
    "patron_order_summary": (jobs.patron_order_summary, patrons.PATRON_ORDER_SUMMARY_SQL),
    "incident_rate_per_event": (jobs.incident_rate_per_event, incidents.INCIDENT_RATE_PER_EVENT_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    job, template = CASES[name]
    got = spark_rows(job(spark, folder))
    want = sql_rows(con, filled(template))
    assert not difference(got, want), difference(got, want)
