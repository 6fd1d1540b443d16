"""Every query of the package as a job over a folder of tables: ``job(spark, data_dir) → DataFrame``.

A job reads the ticketing tables from ``data_dir`` with their declared
schemas, runs its operator and returns the result. Jobs that publish or append
write under a fresh folder of the session's warehouse (see
``stagedoor.session``) and return what they wrote. Parameters that the
queries leave to the caller are pinned here so that runs are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagedoor import schemas
from stagedoor.functions.time import age_years
from stagedoor.operators import (
    events,
    incidents,
    integrity,
    keys,
    lineups,
    loads,
    patrons,
    performers,
    reviews,
    rules,
    sellers,
    tickets,
)
from stagedoor.operators.cleaning import natural_key_collisions as collisions
from stagedoor.plans import cleaning, nightly, writes
from stagedoor.plans.runs import RunTables
from stagedoor.session import fresh_folder
from stagedoor.sources.tables import Tables

# Evaluation date of the age rules, the start of the gated order batch, and the
# draw settings of the synthetic load.
AS_OF = dt.date(2024, 1, 1)
BATCH_START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SAMPLE_SEED = 7
TOP_K = 10


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables.from_folder(spark, data_dir)


def _new_tables(spark: SparkSession, job: str) -> RunTables:
    return RunTables(spark, fresh_folder(spark, job))


# Key resolution
def resolve_performer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.resolve_performer_type(_tables(spark, data_dir))


def resolve_event_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.resolve_event_by_name(_tables(spark, data_dir))


def resolve_performer(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.resolve_performer(_tables(spark, data_dir))


def resolve_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.resolve_stage(_tables(spark, data_dir))


def resolve_ticket_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.resolve_ticket_seller(_tables(spark, data_dir))


def resolve_event_by_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.resolve_event_by_dates(_tables(spark, data_dir))


def resolve_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys.resolve_request_keys(_tables(spark, data_dir))


# Loads. ``tables`` holds what earlier runs added to the tables of ``data_dir``, by default nothing. A load that is
# repeated under its ``run`` name gives the same outcome and replaces its rows.
def _load_job(spark: SparkSession, data_dir: str, kind: str, tables: RunTables | None, run: str) -> DataFrame:
    tables, run = tables or _new_tables(spark, f"load_{kind}s"), f"load-{run}"
    return writes.apply_load(tables, writes.tables_before(tables, _tables(spark, data_dir), run), kind, run)


def load_performers(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly"
) -> DataFrame:
    return _load_job(spark, data_dir, "performer", tables, run)


def load_performances(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly"
) -> DataFrame:
    return _load_job(spark, data_dir, "performance", tables, run)


def load_event_sellers(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly"
) -> DataFrame:
    return _load_job(spark, data_dir, "event_seller", tables, run)


def load_write_requests(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly"
) -> DataFrame:
    tables, run = tables or _new_tables(spark, "load_write_requests"), f"load-{run}"
    return writes.apply_write_requests(tables, writes.tables_before(tables, _tables(spark, data_dir), run), run)


def nightly_write_runs(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, since: dt.date | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Apply the request feed night by night, each seeing what earlier nights added."""
    return nightly.apply_nights(tables or _new_tables(spark, "nightly_write_runs"), _tables(spark, data_dir), since, until)


def load_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.load_rejection_summary(_tables(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.assign_ids(_tables(spark, data_dir))


def append_rows(spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly") -> DataFrame:
    """Load performer requests, append the accepted rows and return the performer table as it then stands."""
    tables = tables or _new_tables(spark, "append_rows")
    load_performers(spark, data_dir, tables, run)
    return writes.table_with_added(tables, _tables(spark, data_dir), "performer")


def sample_event_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw as many (seller, event) pairs as there are events, and load them by natural key."""
    t = _tables(spark, data_dir)
    return loads.sample_event_sellers(t, n=t.live_event.count(), seed=SAMPLE_SEED)


# Derived columns and feed cleaning
def performer_singer_musician_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return performers.performer_singer_musician_count(_tables(spark, data_dir))


def event_singer_musician_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_singer_musician_count(_tables(spark, data_dir))


def event_orchestra_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_orchestra_minutes(_tables(spark, data_dir))


def event_vip_ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_vip_ticket_count(_tables(spark, data_dir))


def event_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_ticket_counts(_tables(spark, data_dir))


def event_security_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_security_counts(_tables(spark, data_dir))


def seller_injury_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.seller_injury_share(_tables(spark, data_dir))


def enrich_performers(spark: SparkSession, data_dir: str, tables: RunTables | None = None) -> DataFrame:
    frame = performers.performer_singer_musician_count(_tables(spark, data_dir))
    return (tables or _new_tables(spark, "enrich_performers")).write(frame, "performer_enriched")


def enrich_events(spark: SparkSession, data_dir: str, tables: RunTables | None = None) -> DataFrame:
    frame = events.enrich_events(_tables(spark, data_dir))
    return (tables or _new_tables(spark, "enrich_events")).write(frame, "live_event_enriched")


def enrich_ticket_sellers(spark: SparkSession, data_dir: str, tables: RunTables | None = None) -> DataFrame:
    frame = incidents.seller_injury_share(_tables(spark, data_dir))
    return (tables or _new_tables(spark, "enrich_ticket_sellers")).write(frame, "ticket_seller_enriched")


def incident_ticket_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_ticket_links(_tables(spark, data_dir))


def performance_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.performance_minutes(_tables(spark, data_dir))


def patron_age(spark: SparkSession, data_dir: str) -> DataFrame:
    age = age_years("cust_dob", AS_OF)
    return _tables(spark, data_dir).patron.select(
        "cust_id", age.alias("age_years"), (age >= 18).alias("is_18_plus"), (age >= 21).alias("is_21_plus")
    )


def dedupe_ticket_feed(spark: SparkSession, data_dir: str, tables: RunTables | None = None) -> DataFrame:
    frame = tickets.distinct_tickets(_tables(spark, data_dir).ticket)
    return (tables or _new_tables(spark, "dedupe_ticket_feed")).write(frame, "ticket_clean")


# Rules, verdicts and gates
def rule_attendance_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_attendance_threshold(_tables(spark, data_dir))


def rule_musician_security(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_musician_security(_tables(spark, data_dir))


def rule_musician_security_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.rule_musician_security_by_event(_tables(spark, data_dir))


def rule_vip_min_age(spark: SparkSession, data_dir: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    return rules.rule_vip_min_age(_tables(spark, data_dir), as_of)


def rule_customer_min_age(spark: SparkSession, data_dir: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    return rules.rule_customer_min_age(_tables(spark, data_dir), as_of)


def rule_seller_sold_to_minor(spark: SparkSession, data_dir: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    return rules.rule_seller_sold_to_minor(_tables(spark, data_dir), as_of)


def audit_rules(spark: SparkSession, data_dir: str, tables: RunTables | None = None) -> DataFrame:
    frame = rules.audit_rules(_tables(spark, data_dir), AS_OF)
    return (tables or _new_tables(spark, "audit_rules")).write(frame, "rule_verdicts")


def audit_rules_all(spark: SparkSession, data_dir: str, tables: RunTables | None = None) -> DataFrame:
    frame = rules.audit_rules(_tables(spark, data_dir), AS_OF, rules=rules.ALL_RULES)
    return (tables or _new_tables(spark, "audit_rules_all")).write(frame, "rule_verdicts")


def _gate_orders(
    spark: SparkSession, data_dir: str, scope: str, tables: RunTables, run: str, since: dt.datetime, as_of: dt.date
) -> DataFrame:
    """Orders placed from ``since`` on are the batch; earlier ones are the order table as it was."""
    t = _tables(spark, data_dir)
    new = F.coalesce(F.col("ordered_at") >= F.lit(since), F.lit(False))
    orders, run = t.ticket_order, f"gate-{run}"
    earlier = t.with_table("ticket_order", orders.where(~new))
    existing = earlier.with_table("ticket_order", writes.table_with_added(tables, earlier, "ticket_order", run))
    return writes.gate_order_batch(tables, existing, orders.where(new), as_of, run, scope)


def enforce_order_rules(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly",
    since: dt.datetime = BATCH_START, as_of: dt.date = AS_OF,
) -> DataFrame:
    tables = tables or _new_tables(spark, "enforce_order_rules")
    return _gate_orders(spark, data_dir, "row", tables, run, since, as_of)


def enforce_order_rules_global(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly",
    since: dt.datetime = BATCH_START, as_of: dt.date = AS_OF,
) -> DataFrame:
    tables = tables or _new_tables(spark, "enforce_order_rules_global")
    return _gate_orders(spark, data_dir, "table", tables, run, since, as_of)


def enforce_performance_rules(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly"
) -> DataFrame:
    """Load performance requests and append those whose event has guards enough for a Musician act."""
    tables, run = tables or _new_tables(spark, "enforce_performance_rules"), f"gate-{run}"
    return writes.gate_performance_load(tables, writes.tables_before(tables, _tables(spark, data_dir), run), run)


def enforce_performance_rules_global(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly"
) -> DataFrame:
    """Append the loaded performances only if no performance, old or new, breaks the security rule."""
    tables, run = tables or _new_tables(spark, "enforce_performance_rules_global"), f"gate-{run}"
    t = writes.tables_before(tables, _tables(spark, data_dir), run)
    batch = loads.load_performances(t).where(F.col("status") == loads.ACCEPTED)
    after = t.with_table("performance", t.performance.unionByName(batch.select(*schemas.PERFORMANCE.names)))
    return writes.gate_table(tables, "performance", batch, ["request_id", "performance_id"], "musician_security",
                             rules.rule_musician_security(after), run)


def enforce_event_seller_rules(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly", as_of: dt.date = AS_OF
) -> DataFrame:
    """Load event-seller requests and append those whose ticket seller has not sold to a minor."""
    tables, run = tables or _new_tables(spark, "enforce_event_seller_rules"), f"gate-{run}"
    t = writes.tables_before(tables, _tables(spark, data_dir), run)
    return writes.gate_event_seller_load(tables, t, rules.sellers_to_minors(t, kept_sales(tables, t, as_of)), run)


def kept_sales(tables: RunTables, t: Tables, as_of: dt.date, refresh: bool = False) -> DataFrame:
    """Tickets sold per event seller that the rules on sellers and events judge, counted once and then kept.

    Gates read these totals instead of all tickets. ``refresh`` counts anew, as is due after new tickets came in.
    """
    name = f"rule_sales_{as_of:%Y%m%d}"
    kept = tables.read(name, rules.RULE_SALES_SCHEMA)
    return tables.write(rules.rule_sales(t, as_of), name) if refresh or kept.isEmpty() else kept


def _gate_new_rows(
    spark: SparkSession, data_dir: str, table: str, rule: str, violations, first_new_id: int | None,
    tables: RunTables, run: str, as_of: dt.date,
) -> DataFrame:
    """Rows of ``table`` with ids from ``first_new_id`` on, by default the last tenth of the ids, are the batch."""
    t, key, run = _tables(spark, data_dir), schemas.KEYS[table], f"gate-{run}"
    if first_new_id is None:
        first_new_id = loads.current_max(t[table], key) * 9 // 10 + 1
    new = F.coalesce(F.col(key) >= first_new_id, F.lit(False))
    batch, earlier = t[table].where(new), t.with_table(table, t[table].where(~new))
    existing = writes.table_with_added(tables, earlier, table, run)
    after = t.with_table(table, existing.unionByName(batch))
    return writes.gate_table(tables, table, batch, [key], rule, violations(after, kept_sales(tables, t, as_of)), run)


def enforce_ticket_seller_rules_global(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly",
    first_new_id: int | None = None, as_of: dt.date = AS_OF,
) -> DataFrame:
    """Append new ticket sellers only if no seller, old or new, sold to a minor."""
    return _gate_new_rows(
        spark, data_dir, "ticket_seller", "seller_sold_to_minor", rules.sellers_to_minors, first_new_id,
        tables or _new_tables(spark, "enforce_ticket_seller_rules_global"), run, as_of)


def enforce_event_rules_global(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "nightly",
    first_new_id: int | None = None, limit: int = rules.ATTENDANCE_LIMIT, as_of: dt.date = AS_OF,
) -> DataFrame:
    """Append new events only if no event name, old and new events pooled, is over the attendance limit."""
    return _gate_new_rows(
        spark, data_dir, "live_event", "attendance_threshold",
        lambda t, sales: rules.names_over_limit(t, sales, limit), first_new_id,
        tables or _new_tables(spark, "enforce_event_rules_global"), run, as_of)


def security_staffing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.security_staffing_gaps(_tables(spark, data_dir))


def order_age_compliance_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.order_age_compliance_by_month(_tables(spark, data_dir))


def age_violation_changes(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None, since: dt.date | None = None
) -> DataFrame:
    """Violations of the age rules that opened or closed between two dates, by default today and a year before."""
    return reviews.age_violation_changes(_tables(spark, data_dir), as_of, since)


# Cleaning
def natural_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return collisions(_tables(spark, data_dir))


def merge_duplicate_codes(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "cleaning"
) -> DataFrame:
    """Write the tables with duplicate lookup codes merged, and return what became of each code."""
    return cleaning.write_merged_codes(tables or _new_tables(spark, "merge_duplicate_codes"), _tables(spark, data_dir), run)


def quarantine_broken_references(
    spark: SparkSession, data_dir: str, tables: RunTables | None = None, run: str = "cleaning"
) -> DataFrame:
    """Write copies of all tables in which every reference holds, and return the references that did not."""
    return cleaning.write_intact_tables(
        tables or _new_tables(spark, "quarantine_broken_references"), _tables(spark, data_dir), run)


# Reports
def lineup_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.lineup_clashes(_tables(spark, data_dir))


def stage_lineup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.stage_lineup_minutes(_tables(spark, data_dir))


def seller_ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_ticket_totals(_tables(spark, data_dir))


def patron_order_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    return patrons.patron_order_summary(_tables(spark, data_dir), as_of)


def incident_rate_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_rate_per_event(_tables(spark, data_dir))


def performer_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return performers.performer_event_counts(_tables(spark, data_dir))


def performer_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return performers.performer_ticket_counts(_tables(spark, data_dir))


def performer_ticket_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return performers.performer_ticket_rank(_tables(spark, data_dir))


def top_performers_by_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return performers.top_performers_by_tickets(_tables(spark, data_dir), TOP_K)


def performer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return performers.performer_profile(_tables(spark, data_dir))


def incident_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_type_counts(_tables(spark, data_dir))


def incident_type_vip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_type_vip_counts(_tables(spark, data_dir))


def incident_type_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.incident_type_dense_rank(_tables(spark, data_dir))


def event_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_scorecard(_tables(spark, data_dir))


def seller_compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_compliance_report(_tables(spark, data_dir), AS_OF)


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.key_integrity_report(_tables(spark, data_dir))


REPORTS = (
    "performer_event_counts",
    "performer_ticket_counts",
    "performer_ticket_rank",
    "incident_type_counts",
    "incident_type_vip_counts",
    "incident_type_dense_rank",
)


def publish_reports(spark: SparkSession, data_dir: str, tables: RunTables | None = None) -> DataFrame:
    """Write the six reports as tables and return each one's row count."""
    t = _tables(spark, data_dir)
    frames = {
        "performer_event_counts": performers.performer_event_counts(t),
        "performer_ticket_counts": performers.performer_ticket_counts(t),
        "performer_ticket_rank": performers.performer_ticket_rank(t),
        "incident_type_counts": incidents.incident_type_counts(t),
        "incident_type_vip_counts": incidents.incident_type_vip_counts(t),
        "incident_type_dense_rank": incidents.incident_type_dense_rank(t),
    }
    written = writes.publish_all(tables or _new_tables(spark, "publish_reports"), frames)
    counts = [
        written[name].agg(F.count(F.lit(1)).alias("num_rows")).select(F.lit(name).alias("report_name"), "num_rows")
        for name in REPORTS
    ]
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


# Reference SQL of the jobs whose logic lives here.
PATRON_AGE_SQL = """
SELECT cust_id, age_years, age_years >= 18 AS is_18_plus, age_years >= 21 AS is_21_plus
FROM (SELECT cust_id,
             CAST(year(DATE '{as_of}') - year(cust_dob)
                  - CASE WHEN cust_dob + to_years(CAST(year(DATE '{as_of}') - year(cust_dob) AS INTEGER)) > DATE '{as_of}'
                         THEN 1 ELSE 0 END AS INTEGER) AS age_years
      FROM patron)"""

DEDUPE_TICKET_FEED_SQL = "SELECT DISTINCT ticket_id, order_id, event_seller_id, issued_at FROM ticket"


def _publish_reports_sql() -> str:
    from stagedoor.operators.incidents import (
        INCIDENT_TYPE_COUNTS_SQL,
        INCIDENT_TYPE_DENSE_RANK_SQL,
        INCIDENT_TYPE_VIP_COUNTS_SQL,
    )
    from stagedoor.operators.performers import (
        PERFORMER_EVENT_COUNTS_SQL,
        PERFORMER_TICKET_COUNTS_SQL,
        PERFORMER_TICKET_RANK_SQL,
    )

    reports = [PERFORMER_EVENT_COUNTS_SQL, PERFORMER_TICKET_COUNTS_SQL, PERFORMER_TICKET_RANK_SQL,
               INCIDENT_TYPE_COUNTS_SQL, INCIDENT_TYPE_VIP_COUNTS_SQL, INCIDENT_TYPE_DENSE_RANK_SQL]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, count(*) AS num_rows FROM ({sql})" for name, sql in zip(REPORTS, reports)
    )


PUBLISH_REPORTS_SQL = _publish_reports_sql()

# Values the reference SQL templates are filled with; they match the pins above.
SQL_PARAMETERS = {
    "as_of": AS_OF.isoformat(),
    "limit": 30,
    "k": TOP_K,
    "batch_start": BATCH_START.strftime("%Y-%m-%d %H:%M:%S+00"),
}


def filled(template: str) -> str:
    """A reference SQL template with the pinned parameters filled in."""
    return template.format(**SQL_PARAMETERS)
