"""Per-event derived columns and the event scorecard.

Each figure is an aggregate keyed by event_id, left-joined to live_event so that
every event row is kept: counts become 0 where nothing matched, orchestra
minutes stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.codes import (
    MIN_SECURITY_GIGS,
    MUSICIAN_TYPE,
    ORCHESTRA_TYPE,
    SECURITY_ROLE,
    SINGER_MUSICIAN_TYPES,
    STAFF_ROLE_SET,
    codes_named,
)
from stagedoor.functions.time import minute_boundaries
from stagedoor.operators.tickets import premium_orders, tickets_per_event, tickets_per_order_seller
from stagedoor.sources.tables import Tables

EVENT_COLUMNS = ["event_id", "event_name", "begin_date", "end_date"]


def performances_by_type(t: Tables, type_names) -> DataFrame:
    """Performance rows whose performer exists and has a type code with one of ``type_names``."""
    kinds = codes_named(t.code_value, type_names).withColumnRenamed("code_id", "performer_type_id")
    performers = t.performer.select("performer_id", "performer_type_id").join(kinds, "performer_type_id")
    return t.performance.join(performers.select("performer_id"), "performer_id")


def performance_minutes(t: Tables) -> DataFrame:
    """Each performance's length in minute boundaries crossed; negative past midnight."""
    return t.performance.select(
        "performance_id", "event_id", minute_boundaries("perform_start_us", "perform_end_us").alias("minutes")
    )


def _per_event(t: Tables, figures: DataFrame, columns: list[str], zero_fill: list[str]) -> DataFrame:
    joined = t.live_event.join(figures, "event_id", "left")
    return joined.select(
        *columns,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in zero_fill else F.col(c)
            for c in figures.columns
            if c != "event_id"
        ],
    )


def singer_musician_performers_per_event(t: Tables) -> DataFrame:
    # A performer who plays an event many times is one row before the join.
    played = t.performance.where(F.col("event_id").isNotNull()).select("event_id", "performer_id").distinct()
    return (
        performances_by_type(t.with_table("performance", played), SINGER_MUSICIAN_TYPES)
        .groupBy("event_id")
        .agg(F.count_distinct("performer_id").alias("num_singer_musician_performers"))
    )


def orchestra_minutes_per_event(t: Tables) -> DataFrame:
    return (
        performances_by_type(t, [ORCHESTRA_TYPE])
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.sum(minute_boundaries("perform_start_us", "perform_end_us")).cast("bigint").alias("orchestra_minutes"))
    )


def vip_tickets_per_event(t: Tables) -> DataFrame:
    """(event_id, num_vip_tickets): distinct tickets in VIP or VVIP orders, per event."""
    per_seller = (
        tickets_per_order_seller(t)
        .join(premium_orders(t), "order_id", "left_semi")
        .groupBy("event_seller_id")
        .agg(F.sum("num_tickets").alias("num_vip_tickets"))
    )
    return (
        per_seller.join(t.event_seller.select("event_seller_id", "event_id"), "event_seller_id")
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.sum("num_vip_tickets").alias("num_vip_tickets"))
    )


def security_gigs_per_event(t: Tables) -> DataFrame:
    """(event_id, num_security): staff gigs with a role code named Security, all such codes pooled."""
    roles = codes_named(t.code_value, [SECURITY_ROLE], STAFF_ROLE_SET).withColumnRenamed("code_id", "role_id")
    return (
        t.staff_gig.select("event_id", "role_id")
        .where(F.col("event_id").isNotNull())
        .join(roles, "role_id")
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("num_security"))
    )


def event_singer_musician_count(t: Tables) -> DataFrame:
    return _per_event(t, singer_musician_performers_per_event(t), EVENT_COLUMNS, ["num_singer_musician_performers"])


def event_orchestra_minutes(t: Tables) -> DataFrame:
    return _per_event(t, orchestra_minutes_per_event(t), EVENT_COLUMNS, [])


def event_vip_ticket_count(t: Tables) -> DataFrame:
    return _per_event(t, vip_tickets_per_event(t), EVENT_COLUMNS, ["num_vip_tickets"])


def event_ticket_counts(t: Tables) -> DataFrame:
    return _per_event(t, tickets_per_event(t), ["event_id"], ["num_tickets"])


def event_security_counts(t: Tables) -> DataFrame:
    return _per_event(t, security_gigs_per_event(t), ["event_id"], ["num_security"])


def enrich_events(t: Tables) -> DataFrame:
    """live_event with its Musician/Singer performer count, orchestra minutes and VIP ticket count."""
    return (
        t.live_event.join(singer_musician_performers_per_event(t), "event_id", "left")
        .join(orchestra_minutes_per_event(t), "event_id", "left")
        .join(vip_tickets_per_event(t), "event_id", "left")
        .select(
            *EVENT_COLUMNS,
            F.coalesce("num_singer_musician_performers", F.lit(0)).cast("bigint").alias("num_singer_musician_performers"),
            F.col("orchestra_minutes").cast("bigint").alias("orchestra_minutes"),
            F.coalesce("num_vip_tickets", F.lit(0)).cast("bigint").alias("num_vip_tickets"),
        )
    )


def musician_performances_per_event(t: Tables) -> DataFrame:
    return (
        performances_by_type(t, [MUSICIAN_TYPE])
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("num_musician_performances"))
    )


def event_scorecard(t: Tables) -> DataFrame:
    """One row per event with ticket, VIP, security and lineup figures and the security verdict."""
    joined = (
        t.live_event.select("event_id", "event_name")
        .join(tickets_per_event(t), "event_id", "left")
        .join(vip_tickets_per_event(t), "event_id", "left")
        .join(security_gigs_per_event(t), "event_id", "left")
        .join(singer_musician_performers_per_event(t), "event_id", "left")
        .join(orchestra_minutes_per_event(t), "event_id", "left")
        .join(musician_performances_per_event(t), "event_id", "left")
    )
    security = F.coalesce("num_security", F.lit(0)).cast("bigint")
    return joined.select(
        "event_id",
        "event_name",
        F.coalesce("num_tickets", F.lit(0)).cast("bigint").alias("num_tickets"),
        F.coalesce("num_vip_tickets", F.lit(0)).cast("bigint").alias("num_vip_tickets"),
        security.alias("num_security"),
        F.coalesce("num_singer_musician_performers", F.lit(0)).cast("bigint").alias("num_singer_musician_performers"),
        F.col("orchestra_minutes").cast("bigint").alias("orchestra_minutes"),
        (~(F.col("num_musician_performances").isNotNull() & (security < MIN_SECURITY_GIGS))).alias("security_ok"),
    )


def security_staffing_gaps(t: Tables) -> DataFrame:
    """Per event with Musician performances: those performances, its security gigs and the shortfall to 7."""
    joined = musician_performances_per_event(t).join(security_gigs_per_event(t), "event_id", "left")
    security = F.coalesce("num_security", F.lit(0)).cast("bigint")
    return joined.select(
        "event_id",
        F.col("num_musician_performances").cast("bigint").alias("num_musician_performances"),
        security.alias("num_security"),
        F.greatest(F.lit(MIN_SECURITY_GIGS) - security, F.lit(0)).cast("bigint").alias("shortfall"),
    )


# Reference SQL: one scalar subquery per event and figure, the direct form of
# a computed column.
_TYPE_IS = ("(SELECT 1 FROM performer p JOIN code_value c ON c.code_id = p.performer_type_id "
            "WHERE p.performer_id = pc.performer_id AND lower(rtrim(c.code_name)) IN ({names}))")
_SECURITY_OF = ("(SELECT count(*) FROM staff_gig g JOIN code_value c ON c.code_id = g.role_id "
                "WHERE g.event_id = {event} AND c.code_set = 'staff_role' AND lower(rtrim(c.code_name)) = 'security')")
_MINUTES = "(floor(pc.perform_end_us / 60000000.0) - floor(pc.perform_start_us / 60000000.0))"

SINGER_MUSICIAN_OF_EVENT = (
    "(SELECT count(DISTINCT pc.performer_id) FROM performance pc WHERE pc.event_id = e.event_id AND EXISTS "
    + _TYPE_IS.format(names="'musician', 'singer'") + ")"
)
ORCHESTRA_MINUTES_OF_EVENT = (
    f"(SELECT CAST(sum({_MINUTES}) AS BIGINT) FROM performance pc WHERE pc.event_id = e.event_id AND EXISTS "
    + _TYPE_IS.format(names="'orchestra'") + ")"
)
VIP_TICKETS_OF_EVENT = """(SELECT count(DISTINCT t.ticket_id) FROM ticket t
  JOIN event_seller es ON es.event_seller_id = t.event_seller_id
  JOIN ticket_order o ON o.order_id = t.order_id
  JOIN code_value f ON f.code_id = o.fee_id
  WHERE es.event_id = e.event_id AND lower(rtrim(f.code_name)) IN ('vip', 'vvip'))"""
TICKETS_OF_EVENT = """(SELECT count(DISTINCT t.ticket_id) FROM ticket t
  JOIN event_seller es ON es.event_seller_id = t.event_seller_id WHERE es.event_id = e.event_id)"""
SECURITY_OF_EVENT = _SECURITY_OF.format(event="e.event_id")
MUSICIAN_ACTS_OF_EVENT = (
    "(SELECT count(*) FROM performance pc WHERE pc.event_id = e.event_id AND EXISTS "
    + _TYPE_IS.format(names="'musician'") + ")"
)

PERFORMANCE_MINUTES_SQL = f"""
SELECT pc.performance_id, pc.event_id, CAST({_MINUTES} AS BIGINT) AS minutes FROM performance pc"""

EVENT_SINGER_MUSICIAN_COUNT_SQL = f"""
SELECT e.event_id, e.event_name, e.begin_date, e.end_date,
       {SINGER_MUSICIAN_OF_EVENT} AS num_singer_musician_performers
FROM live_event e"""

EVENT_ORCHESTRA_MINUTES_SQL = f"""
SELECT e.event_id, e.event_name, e.begin_date, e.end_date, {ORCHESTRA_MINUTES_OF_EVENT} AS orchestra_minutes
FROM live_event e"""

EVENT_VIP_TICKET_COUNT_SQL = f"""
SELECT e.event_id, e.event_name, e.begin_date, e.end_date, {VIP_TICKETS_OF_EVENT} AS num_vip_tickets
FROM live_event e"""

EVENT_TICKET_COUNTS_SQL = f"SELECT e.event_id, {TICKETS_OF_EVENT} AS num_tickets FROM live_event e"

EVENT_SECURITY_COUNTS_SQL = f"SELECT e.event_id, {SECURITY_OF_EVENT} AS num_security FROM live_event e"

ENRICH_EVENTS_SQL = f"""
SELECT e.event_id, e.event_name, e.begin_date, e.end_date,
       {SINGER_MUSICIAN_OF_EVENT} AS num_singer_musician_performers,
       {ORCHESTRA_MINUTES_OF_EVENT} AS orchestra_minutes,
       {VIP_TICKETS_OF_EVENT} AS num_vip_tickets
FROM live_event e"""

EVENT_SCORECARD_SQL = f"""
SELECT event_id, event_name, num_tickets, num_vip_tickets, num_security, num_singer_musician_performers,
       orchestra_minutes, NOT (musician_acts > 0 AND num_security < 7) AS security_ok
FROM (SELECT e.event_id, e.event_name,
             {TICKETS_OF_EVENT} AS num_tickets,
             {VIP_TICKETS_OF_EVENT} AS num_vip_tickets,
             {SECURITY_OF_EVENT} AS num_security,
             {SINGER_MUSICIAN_OF_EVENT} AS num_singer_musician_performers,
             {ORCHESTRA_MINUTES_OF_EVENT} AS orchestra_minutes,
             {MUSICIAN_ACTS_OF_EVENT} AS musician_acts
      FROM live_event e)"""

SECURITY_STAFFING_GAPS_SQL = f"""
SELECT event_id, num_musician_performances, num_security, CAST(greatest(7 - num_security, 0) AS BIGINT) AS shortfall
FROM (SELECT m.event_id, m.n AS num_musician_performances, {_SECURITY_OF.format(event="m.event_id")} AS num_security
      FROM (SELECT pc.event_id, count(*) AS n FROM performance pc
            WHERE pc.event_id IS NOT NULL AND EXISTS {_TYPE_IS.format(names="'musician'")}
            GROUP BY pc.event_id) m)"""
