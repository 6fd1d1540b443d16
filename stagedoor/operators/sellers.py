"""Per-seller compliance figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.operators.incidents import SELLER_INJURY_SHARE_SQL, injury_share_per_seller
from stagedoor.operators.rules import minor_orders
from stagedoor.operators.tickets import premium_orders, tickets_in_orders
from stagedoor.sources.tables import Tables


def seller_compliance_report(t: Tables, as_of: dt.date) -> DataFrame:
    """One row per ticket seller: events, tickets, tickets sold to minors, minor verdict, injury share."""
    per_event_seller = tickets_in_orders(t, minor_orders(t, as_of))
    es = t.event_seller.select("event_seller_id", "ticket_seller_id", "event_id")
    per_seller = (
        es.join(per_event_seller, "event_seller_id", "left")
        .groupBy("ticket_seller_id")
        .agg(
            F.count_distinct("event_id").alias("num_events"),
            F.coalesce(F.sum("num_tickets"), F.lit(0)).alias("num_tickets"),
            F.coalesce(F.sum("num_in_orders"), F.lit(0)).alias("num_minor_tickets"),
        )
    )
    return (
        t.ticket_seller.select("ticket_seller_id", "ticket_seller_name")
        .join(per_seller, "ticket_seller_id", "left")
        .join(injury_share_per_seller(t), "ticket_seller_id", "left")
        .select(
            "ticket_seller_id",
            "ticket_seller_name",
            F.coalesce("num_events", F.lit(0)).cast("bigint").alias("num_events"),
            F.coalesce("num_tickets", F.lit(0)).cast("bigint").alias("num_tickets"),
            F.coalesce("num_minor_tickets", F.lit(0)).cast("bigint").alias("num_minor_tickets"),
            (F.coalesce("num_minor_tickets", F.lit(0)) > 0).alias("sold_to_minor"),
            "injury_share",
        )
    )


def seller_ticket_totals(t: Tables) -> DataFrame:
    """Every ticket seller with its tickets over all events, and the share of them in VIP or VVIP orders."""
    per_event_seller = tickets_in_orders(t, premium_orders(t))
    per_seller = t.event_seller.join(per_event_seller, "event_seller_id").groupBy("ticket_seller_id").agg(
        F.sum("num_tickets").alias("_n"), F.sum("num_in_orders").alias("_vip"))
    return t.ticket_seller.join(per_seller, "ticket_seller_id", "left").select(
        "ticket_seller_id", "ticket_seller_name", F.coalesce("_n", F.lit(0)).alias("num_tickets"),
        F.coalesce("_vip", F.lit(0)).alias("num_vip_tickets"),
        (F.coalesce("_vip", F.lit(0)) / F.col("_n")).alias("vip_share"))


SELLER_TICKET_TOTALS_SQL = """
WITH sold AS (
  SELECT DISTINCT es.ticket_seller_id, t.ticket_id, coalesce(lower(rtrim(f.code_name)) IN ('vip', 'vvip'), false) AS vip
  FROM ticket t JOIN event_seller es ON es.event_seller_id = t.event_seller_id
  LEFT JOIN ticket_order o ON o.order_id = t.order_id LEFT JOIN code_value f ON f.code_id = o.fee_id)
SELECT s.ticket_seller_id, any_value(s.ticket_seller_name) AS ticket_seller_name, count(x.ticket_id) AS num_tickets,
       count(*) FILTER (x.vip) AS num_vip_tickets, count(*) FILTER (x.vip) / nullif(count(x.ticket_id), 0) AS vip_share
FROM ticket_seller s LEFT JOIN sold x ON x.ticket_seller_id = s.ticket_seller_id GROUP BY s.ticket_seller_id"""


# Reference SQL: one scalar subquery per figure; ``{as_of}`` is left to fill in.
SELLER_COMPLIANCE_REPORT_SQL = f"""
SELECT ticket_seller_id, ticket_seller_name, num_events, num_tickets, num_minor_tickets,
       num_minor_tickets > 0 AS sold_to_minor, injury_share
FROM (
SELECT s.ticket_seller_id, s.ticket_seller_name,
       (SELECT count(DISTINCT es.event_id) FROM event_seller es WHERE es.ticket_seller_id = s.ticket_seller_id) AS num_events,
       (SELECT count(DISTINCT t.ticket_id) FROM ticket t JOIN event_seller es ON es.event_seller_id = t.event_seller_id
        WHERE es.ticket_seller_id = s.ticket_seller_id) AS num_tickets,
       (SELECT count(DISTINCT t.ticket_id) FROM ticket t JOIN event_seller es ON es.event_seller_id = t.event_seller_id
        JOIN ticket_order o ON o.order_id = t.order_id JOIN patron p ON p.cust_id = o.cust_id
        WHERE es.ticket_seller_id = s.ticket_seller_id AND p.cust_dob + INTERVAL 18 YEAR > DATE '{{as_of}}') AS num_minor_tickets,
       share.injury_share
FROM ticket_seller s JOIN ({SELLER_INJURY_SHARE_SQL}) share ON share.ticket_seller_id = s.ticket_seller_id)"""
