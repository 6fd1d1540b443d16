"""Business rules as frames of violating rows, a verdict per rule, and batch gates.

A rule returns the rows that break it; the rule is violated when that frame is
not empty. ``audit_rules`` turns rules into one verdict row each, and the gates
judge a batch of new rows either row by row or, as a table-level constraint
would, all or nothing.

Ages are measured on a given ``as_of`` date, by default today's in UTC, by adding
years to the birth date; a NULL birth date never violates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stagedoor.functions.codes import (
    ATTENDANCE_LIMIT,
    BINARY_GENDERS,
    MIN_AGE,
    MIN_SECURITY_GIGS,
    MUSICIAN_TYPE,
    PREMIUM_FEES,
    PREMIUM_MIN_AGE,
    codes_named,
    folded,
)
from stagedoor.functions.text import fold
from stagedoor.functions.time import under_age
from stagedoor.operators.events import performances_by_type, security_gigs_per_event
from stagedoor.operators.keys import spread_left_join
from stagedoor.operators.loads import LOAD_PERFORMANCES_SQL
from stagedoor.operators.tickets import tickets_per_order_seller
from stagedoor.session import snapshot
from stagedoor.sources.tables import Tables

ORDER_COLUMNS = ["order_id", "cust_id", "cust_fname", "cust_lname"]


def held(patrons: DataFrame) -> DataFrame:
    """Patrons to join orders with: tasks hold these in memory and let the orders pass, instead of sorting all orders."""
    return patrons.hint("shuffle_hash")


def nonbinary_orders(t: Tables) -> DataFrame:
    """order_id of orders whose patron's gender code has a name other than Male or Female."""
    genders = t.code_value.where(
        F.col("code_name").isNotNull() & ~fold("code_name").isin(folded(BINARY_GENDERS))
    ).select(F.col("code_id").alias("gender_id"))
    patrons = t.patron.select("cust_id", "gender_id").join(F.broadcast(genders), "gender_id", "left_semi")
    return t.ticket_order.select("order_id", "cust_id").join(held(patrons), "cust_id", "left_semi").select("order_id")


RULE_SALES_SCHEMA = StructType([
    StructField("event_seller_id", LongType()), StructField("nonbinary", LongType()), StructField("minors", LongType())])


def rule_sales(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Tickets per event seller bought by patrons neither Male nor Female, and by patrons under 18 on ``as_of``.

    Both rules that judge sales need no more than these totals, so tickets are
    cleaned of copies and meet their orders once. Event sellers with neither are absent.
    """
    judged = nonbinary_orders(t).withColumn("_nonbinary", F.lit(1)).join(
        minor_orders(t, as_of).withColumn("_minor", F.lit(1)), "order_id", "full")
    return (
        tickets_per_order_seller(t)
        .join(judged, "order_id")
        .groupBy("event_seller_id")
        .agg(F.coalesce(F.sum(F.col("num_tickets") * F.col("_nonbinary")), F.lit(0)).alias("nonbinary"),
             F.coalesce(F.sum(F.col("num_tickets") * F.col("_minor")), F.lit(0)).alias("minors"))
    )


def rule_attendance_threshold(t: Tables, limit: int = ATTENDANCE_LIMIT) -> DataFrame:
    """Event-name groups with more than ``limit`` tickets bought by patrons neither Male nor Female.

    Events are pooled by folded name; only per-name totals leave the job.
    """
    per_seller = (
        tickets_per_order_seller(t)
        .join(nonbinary_orders(t), "order_id", "left_semi")
        .groupBy("event_seller_id")
        .agg(F.sum("num_tickets").alias("nonbinary"))
    )
    return names_over_limit(t, per_seller, limit)


def names_over_limit(t: Tables, sales: DataFrame, limit: int = ATTENDANCE_LIMIT) -> DataFrame:
    """The attendance rule over ``sales``, the ``nonbinary`` tickets per event seller."""
    events = t.live_event.select("event_id", "event_name")
    return (
        sales.where(F.col("nonbinary") > 0).select("event_seller_id", F.col("nonbinary").alias("_n"))
        .join(t.event_seller.select("event_seller_id", "event_id"), "event_seller_id")
        .join(events, "event_id")
        .groupBy(fold("event_name").alias("_name"))
        .agg(F.min("event_name").alias("event_name"), F.sum("_n").cast("bigint").alias("num_tickets"))
        .where(F.col("num_tickets") > limit)
        .select("event_name", "num_tickets")
    )


def musician_performances(t: Tables) -> DataFrame:
    return performances_by_type(t, [MUSICIAN_TYPE]).select("performance_id", "event_id")


def rule_musician_security(t: Tables, minimum: int = MIN_SECURITY_GIGS) -> DataFrame:
    """The rule as first written: the event whose id equals the performance id has 1 to minimum-1 guards."""
    events = t.live_event.select(F.col("event_id").alias("performance_id"))
    gigs = security_gigs_per_event(t).withColumnRenamed("event_id", "performance_id")
    return (
        musician_performances(t).select("performance_id")
        .join(events, "performance_id")
        .join(gigs, "performance_id")
        .where(F.col("num_security") < minimum)
        .select("performance_id", F.col("num_security").cast("bigint").alias("num_security"))
    )


def rule_musician_security_by_event(t: Tables, minimum: int = MIN_SECURITY_GIGS) -> DataFrame:
    """Musician performances whose own event has fewer than ``minimum`` security gigs, zero included."""
    performances = musician_performances(t).where(F.col("event_id").isNotNull())
    return (
        spread_left_join(performances, security_gigs_per_event(t), ["event_id"], "performance_id")
        .select("performance_id", "event_id", F.coalesce("num_security", F.lit(0)).cast("bigint").alias("num_security"))
        .where(F.col("num_security") < minimum)
    )


def _young_orders(t: Tables, orders: DataFrame, years: int, as_of: dt.date) -> DataFrame:
    young = t.patron.where(under_age("cust_dob", years, as_of)).select("cust_id", "cust_fname", "cust_lname")
    return orders.select("order_id", "cust_id").join(held(young), "cust_id").select(*ORDER_COLUMNS)


def _premium_fees(t: Tables) -> DataFrame:
    return codes_named(t.code_value, PREMIUM_FEES).withColumnRenamed("code_id", "fee_id")


def rule_vip_min_age(t: Tables, as_of: dt.date | None = None, orders: DataFrame | None = None) -> DataFrame:
    """VIP or VVIP orders by patrons under 21 on ``as_of``."""
    orders = t.ticket_order if orders is None else orders
    return _young_orders(t, orders.join(_premium_fees(t), "fee_id", "left_semi"), PREMIUM_MIN_AGE, as_of)


def rule_customer_min_age(t: Tables, as_of: dt.date | None = None, orders: DataFrame | None = None) -> DataFrame:
    """Orders of any tier by patrons under 18 on ``as_of``."""
    orders = t.ticket_order if orders is None else orders
    return _young_orders(t, orders, MIN_AGE, as_of)


def minor_orders(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """order_id of orders whose patron is under 18 on ``as_of``."""
    young = t.patron.where(under_age("cust_dob", MIN_AGE, as_of)).select("cust_id")
    return t.ticket_order.select("order_id", "cust_id").join(held(young), "cust_id", "left_semi").select("order_id")


def rule_seller_sold_to_minor(t: Tables, as_of: dt.date | None = None) -> DataFrame:
    """Ticket sellers with at least one ticket bought by a patron under 18 on ``as_of``."""
    sold = (
        tickets_per_order_seller(t).select("order_id", "event_seller_id")
        .join(minor_orders(t, as_of), "order_id", "left_semi")
        .select("event_seller_id", F.lit(1).alias("minors"))
        .distinct()
    )
    return sellers_to_minors(t, sold)


def sellers_to_minors(t: Tables, sales: DataFrame) -> DataFrame:
    """The rule on minors over ``sales``, the tickets per event seller that ``minors`` bought."""
    sold = sales.where(F.col("minors") > 0).select("event_seller_id")
    sellers = t.event_seller.select("event_seller_id", "ticket_seller_id").join(sold, "event_seller_id", "left_semi")
    return t.ticket_seller.join(sellers.select("ticket_seller_id"), "ticket_seller_id", "left_semi").select(
        "ticket_seller_id", "ticket_seller_name"
    )


# Rule name → (host table, how to build its violations).
def rule_catalog(
    t: Tables, as_of: dt.date, sales: DataFrame, limit: int = ATTENDANCE_LIMIT
) -> dict[str, tuple[str, DataFrame]]:
    return {
        "attendance_threshold": ("live_event", names_over_limit(t, sales, limit)),
        "musician_security": ("performance", rule_musician_security(t)),
        "vip_min_age": ("ticket_order", rule_vip_min_age(t, as_of)),
        "seller_sold_to_minor": ("ticket_seller", sellers_to_minors(t, sales)),
        "musician_security_by_event": ("performance", rule_musician_security_by_event(t)),
        "customer_min_age": ("ticket_order", rule_customer_min_age(t, as_of)),
    }


ENFORCED_RULES = ("attendance_threshold", "musician_security", "vip_min_age", "seller_sold_to_minor")
ALL_RULES = ENFORCED_RULES + ("musician_security_by_event", "customer_min_age")


def audit_rules(
    t: Tables, as_of: dt.date, limit: int = ATTENDANCE_LIMIT, rules: tuple[str, ...] = ENFORCED_RULES
) -> DataFrame:
    """One verdict row per rule, passing rules included: violation count and flag.

    The rules on sales share one count of the tickets.
    """
    catalog = rule_catalog(t, as_of, snapshot(rule_sales(t, as_of), "rule-sales"), limit)
    verdicts = [
        catalog[name][1].agg(F.count(F.lit(1)).alias("num_violations")).select(
            F.lit(name).alias("rule"), F.lit(catalog[name][0]).alias("host_table"), "num_violations"
        )
        for name in rules
    ]
    union = verdicts[0]
    for frame in verdicts[1:]:
        union = union.unionByName(frame)
    return union.select(
        "rule", "host_table", F.col("num_violations").cast("bigint").alias("num_violations"),
        (F.col("num_violations") > 0).alias("violated"),
    )


def gate_orders(t: Tables, batch: DataFrame, as_of: dt.date) -> DataFrame:
    """Judge each new order on its own: (order_id, status, reason); first broken rule is the reason."""
    premium = _premium_fees(t).withColumn("_premium", F.lit(True))
    reason = F.when(F.col("_premium") & under_age("cust_dob", PREMIUM_MIN_AGE, as_of), F.lit("vip_min_age")).when(
        under_age("cust_dob", MIN_AGE, as_of), F.lit("customer_min_age")
    )
    return (
        batch.select("order_id", "cust_id", "fee_id")
        .join(premium, "fee_id", "left")
        .join(t.patron.select("cust_id", "cust_dob"), "cust_id", "left")
        .select(
            "order_id",
            F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
            reason.alias("reason"),
        )
    )


def gate_performances(t: Tables, batch: DataFrame, minimum: int = MIN_SECURITY_GIGS) -> DataFrame:
    """Judge new performances on the security rule by their own event.

    ``batch`` has request_id, performance_id, event_id and performer_id; a
    Musician performance at an event with fewer than ``minimum`` security gigs
    is rejected.
    """
    musicians = performances_by_type(
        t.with_table("performance", batch.select("performance_id", "performer_id", "event_id")), [MUSICIAN_TYPE]
    ).select("performance_id", F.lit(True).alias("_musician"))
    gigs = security_gigs_per_event(t)
    judged = (
        batch.select("request_id", "performance_id", "event_id")
        .join(musicians, "performance_id", "left")
        .join(gigs, "event_id", "left")
    )
    breaks = F.coalesce("_musician", F.lit(False)) & (F.coalesce("num_security", F.lit(0)) < minimum)
    return judged.select(
        "request_id",
        "performance_id",
        F.when(breaks, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
        F.when(breaks, F.lit("musician_security")).alias("reason"),
    )


# Reference SQL of the rules, with ``{as_of}``, ``{limit}`` and
# ``{batch_start}`` left to fill in.
RULE_ATTENDANCE_THRESHOLD_SQL = """
SELECT min(e.event_name) AS event_name, count(DISTINCT t.ticket_id) AS num_tickets
FROM ticket t
JOIN ticket_order o ON o.order_id = t.order_id
JOIN patron p ON p.cust_id = o.cust_id
JOIN code_value g ON g.code_id = p.gender_id
JOIN event_seller es ON es.event_seller_id = t.event_seller_id
JOIN live_event e ON e.event_id = es.event_id
WHERE g.code_name IS NOT NULL AND lower(rtrim(g.code_name)) NOT IN ('male', 'female')
GROUP BY lower(rtrim(e.event_name))
HAVING count(DISTINCT t.ticket_id) > {limit}"""

_MUSICIAN_ACTS = """(SELECT pc.performance_id, pc.event_id FROM performance pc
  JOIN performer p ON p.performer_id = pc.performer_id
  JOIN code_value c ON c.code_id = p.performer_type_id
  WHERE lower(rtrim(c.code_name)) = 'musician')"""
_SECURITY_GIGS = """(SELECT g.event_id, count(*) AS n FROM staff_gig g JOIN code_value c ON c.code_id = g.role_id
  WHERE c.code_set = 'staff_role' AND lower(rtrim(c.code_name)) = 'security' GROUP BY g.event_id)"""

RULE_MUSICIAN_SECURITY_SQL = f"""
SELECT m.performance_id, sg.n AS num_security
FROM {_MUSICIAN_ACTS} m
JOIN live_event e ON e.event_id = m.performance_id
JOIN {_SECURITY_GIGS} sg ON sg.event_id = e.event_id
WHERE sg.n < 7"""

RULE_MUSICIAN_SECURITY_BY_EVENT_SQL = f"""
SELECT performance_id, event_id, num_security FROM (
  SELECT m.performance_id, m.event_id, CAST(coalesce(sg.n, 0) AS BIGINT) AS num_security
  FROM {_MUSICIAN_ACTS} m LEFT JOIN {_SECURITY_GIGS} sg ON sg.event_id = m.event_id
  WHERE m.event_id IS NOT NULL)
WHERE num_security < 7"""

RULE_VIP_MIN_AGE_SQL = """
SELECT o.order_id, o.cust_id, p.cust_fname, p.cust_lname
FROM ticket_order o
JOIN code_value f ON f.code_id = o.fee_id
JOIN patron p ON p.cust_id = o.cust_id
WHERE lower(rtrim(f.code_name)) IN ('vip', 'vvip') AND p.cust_dob + INTERVAL 21 YEAR > DATE '{as_of}'"""

RULE_CUSTOMER_MIN_AGE_SQL = """
SELECT o.order_id, o.cust_id, p.cust_fname, p.cust_lname
FROM ticket_order o JOIN patron p ON p.cust_id = o.cust_id
WHERE p.cust_dob + INTERVAL 18 YEAR > DATE '{as_of}'"""

RULE_SELLER_SOLD_TO_MINOR_SQL = """
SELECT s.ticket_seller_id, s.ticket_seller_name FROM ticket_seller s
WHERE EXISTS (
  SELECT 1 FROM ticket t
  JOIN event_seller es ON es.event_seller_id = t.event_seller_id
  JOIN ticket_order o ON o.order_id = t.order_id
  JOIN patron p ON p.cust_id = o.cust_id
  WHERE es.ticket_seller_id = s.ticket_seller_id AND p.cust_dob + INTERVAL 18 YEAR > DATE '{as_of}')"""

_RULE_SQL = {
    "attendance_threshold": ("live_event", RULE_ATTENDANCE_THRESHOLD_SQL),
    "musician_security": ("performance", RULE_MUSICIAN_SECURITY_SQL),
    "vip_min_age": ("ticket_order", RULE_VIP_MIN_AGE_SQL),
    "seller_sold_to_minor": ("ticket_seller", RULE_SELLER_SOLD_TO_MINOR_SQL),
    "musician_security_by_event": ("performance", RULE_MUSICIAN_SECURITY_BY_EVENT_SQL),
    "customer_min_age": ("ticket_order", RULE_CUSTOMER_MIN_AGE_SQL),
}


def _audit_sql(names: tuple[str, ...]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS rule, '{_RULE_SQL[name][0]}' AS host_table, count(*) AS num_violations, "
        f"count(*) > 0 AS violated FROM ({_RULE_SQL[name][1]})"
        for name in names
    )


AUDIT_RULES_SQL = _audit_sql(ENFORCED_RULES)
AUDIT_RULES_ALL_SQL = _audit_sql(ALL_RULES)

ENFORCE_ORDER_RULES_SQL = f"""
SELECT o.order_id,
       CASE WHEN v.order_id IS NULL AND y.order_id IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN v.order_id IS NOT NULL THEN 'vip_min_age' WHEN y.order_id IS NOT NULL THEN 'customer_min_age' END AS reason
FROM ticket_order o
LEFT JOIN ({RULE_VIP_MIN_AGE_SQL}) v ON v.order_id = o.order_id
LEFT JOIN ({RULE_CUSTOMER_MIN_AGE_SQL}) y ON y.order_id = o.order_id
WHERE o.ordered_at >= TIMESTAMPTZ '{{batch_start}}'"""

ENFORCE_ORDER_RULES_GLOBAL_SQL = f"""
SELECT order_id,
       CASE WHEN EXISTS ({RULE_VIP_MIN_AGE_SQL}) THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN EXISTS ({RULE_VIP_MIN_AGE_SQL}) THEN 'vip_min_age' END AS reason
FROM ticket_order WHERE ordered_at >= TIMESTAMPTZ '{{batch_start}}'"""

ENFORCE_PERFORMANCE_RULES_SQL = f"""
WITH batch AS (SELECT * FROM ({LOAD_PERFORMANCES_SQL}) WHERE status = 'accepted'),
judged AS (
  SELECT b.request_id, b.performance_id,
         EXISTS (SELECT 1 FROM performer p JOIN code_value c ON c.code_id = p.performer_type_id
                 WHERE p.performer_id = b.performer_id AND lower(rtrim(c.code_name)) = 'musician') AS musician,
         (SELECT count(*) FROM staff_gig g JOIN code_value c ON c.code_id = g.role_id
          WHERE g.event_id = b.event_id AND c.code_set = 'staff_role' AND lower(rtrim(c.code_name)) = 'security') AS n
  FROM batch b)
SELECT request_id, performance_id,
       CASE WHEN musician AND n < 7 THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN musician AND n < 7 THEN 'musician_security' END AS reason
FROM judged"""
