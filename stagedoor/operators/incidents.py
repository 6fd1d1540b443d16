"""Incident reports: links to tickets, per-type counts and ranks, and seller injury shares.

A link is one ticket listed by an incident report; a ticket listed twice, or by
two incidents, is two links. Incident types are few (one per lookup code), so
the per-type frames here are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagedoor.functions.codes import INCIDENT_TYPE_SET, INJURY_CUTOFF, INJURY_TYPE, codes_of_set, folded
from stagedoor.functions.text import fold
from stagedoor.operators.ranking import rank_real
from stagedoor.operators.tickets import incident_links, linked_tickets, premium_orders, tickets_per_event
from stagedoor.session import snapshot
from stagedoor.sources.tables import Tables


def incident_ticket_links(t: Tables) -> DataFrame:
    return incident_links(t)


def incident_types(t: Tables) -> DataFrame:
    """(incident_type_id, incident_type_name) of every incident-type code."""
    return codes_of_set(t.code_value, INCIDENT_TYPE_SET).select(
        F.col("code_id").alias("incident_type_id"), F.col("code_name").alias("incident_type_name")
    )


def incident_type_counts(t: Tables) -> DataFrame:
    """Incidents per type code; types no incident references are absent."""
    counts = t.incident.groupBy("incident_type_id").agg(F.count(F.lit(1)).alias("num_of_incidents"))
    return incident_types(t).join(counts, "incident_type_id").select(
        "incident_type_id", "incident_type_name", "num_of_incidents"
    )


def vip_links(t: Tables, links: DataFrame | None = None) -> DataFrame:
    """Links whose ticket exists and was bought in a VIP or VVIP order.

    Only the linked tickets are cleaned of copies and meet the order table.
    """
    links = incident_links(t) if links is None else links
    tickets = linked_tickets(t, links, "order_id")
    # order_id is unique in ticket_order, so an inner join keeps each link at
    # most once; unlike a semi join, the optimizer does not push it below the
    # links join onto the whole ticket table.
    return (
        links.join(tickets, "ticket_id")
        .join(premium_orders(t), "order_id")
        .select(*links.columns)
    )


def incident_type_vip_counts(t: Tables) -> DataFrame:
    """VIP/VVIP incident-ticket links per incident type; types without one are absent."""
    counts = vip_links(t).groupBy("incident_type_id").agg(F.count(F.lit(1)).alias("num_of_vip_ticket"))
    return incident_types(t).join(counts, "incident_type_id").select(
        "incident_type_id", "incident_type_name", "num_of_vip_ticket"
    )


def dense_rank_types(per_type: DataFrame) -> DataFrame:
    """Dense rank of incident types by incident count ascending: rank 1 is the rarest.

    There is one row per incident-type code, a fixed lookup, so one ordered
    window over all rows is bounded.
    """
    order = Window.orderBy(F.col("num_of_incidents").asc())
    return per_type.select(
        "incident_type_id",
        "incident_type_name",
        "num_of_vip_ticket",
        "num_of_incidents",
        F.dense_rank().over(order).cast("int").alias("incidents_dense_rank"),
    )


def incident_type_dense_rank(t: Tables) -> DataFrame:
    counts = incident_type_counts(t)
    vip = incident_type_vip_counts(t)
    joined = counts.join(vip.withColumnRenamed("incident_type_name", "_vip_name"), "incident_type_id", "full")
    filled = joined.select(
        "incident_type_id",
        F.coalesce("incident_type_name", "_vip_name").alias("incident_type_name"),
        F.coalesce("num_of_vip_ticket", F.lit(0)).cast("bigint").alias("num_of_vip_ticket"),
        F.coalesce("num_of_incidents", F.lit(0)).cast("bigint").alias("num_of_incidents"),
    )
    return dense_rank_types(filled)


def injury_share_per_seller(t: Tables) -> DataFrame:
    """(ticket_seller_id, injury_share) over links to tickets of events that began before 2010."""
    typed = incident_links(t).join(incident_types(t), "incident_type_id").select(
        "ticket_id", (fold("incident_type_name") == folded([INJURY_TYPE])[0]).alias("_injury")
    )
    early_events = t.live_event.where(F.col("begin_date") < F.lit(INJURY_CUTOFF)).select("event_id")
    sellers = t.event_seller.select("event_seller_id", "ticket_seller_id", "event_id").join(
        early_events, "event_id", "left_semi"
    )
    tickets = linked_tickets(t, typed, "event_seller_id")
    # Links are counted per event seller before meeting the seller table, so an
    # event seller holding a large share of all tickets is one row at that join.
    per_event_seller = (
        typed.join(tickets, "ticket_id")
        .groupBy("event_seller_id")
        .agg(F.count_if(F.col("_injury")).alias("_injuries"), F.count(F.lit(1)).alias("_links"))
    )
    return (
        per_event_seller.join(sellers, "event_seller_id")
        .groupBy("ticket_seller_id")
        .agg(
            F.try_divide(F.sum("_injuries").cast("double"), F.sum("_links").cast("double")).alias("injury_share")
        )
    )


def seller_injury_share(t: Tables) -> DataFrame:
    """Every ticket seller with its pre-2010 injury share; NULL where it has no such links."""
    return t.ticket_seller.join(injury_share_per_seller(t), "ticket_seller_id", "left").select(
        "ticket_seller_id", "ticket_seller_name", "ticket_seller_country", "injury_share"
    )


def incident_rate_per_event(t: Tables) -> DataFrame:
    """Every event with its incident-ticket links per thousand tickets, ranked by that rate, highest first."""
    links = incident_links(t).select("ticket_id")
    per_event_seller = links.join(linked_tickets(t, links, "event_seller_id"), "ticket_id").groupBy(
        "event_seller_id").agg(F.count(F.lit(1)).alias("_links"))
    per_event = per_event_seller.join(t.event_seller.select("event_seller_id", "event_id"), "event_seller_id").groupBy(
        "event_id").agg(F.sum("_links").alias("_links"))
    n, found = F.coalesce("num_tickets", F.lit(0)), F.coalesce("_links", F.lit(0))
    rated = t.live_event.join(tickets_per_event(t), "event_id", "left").join(per_event, "event_id", "left").select(
        "event_id", "event_name", n.alias("num_tickets"), found.alias("num_incident_links"),
        F.when(n > 0, 1000 * found / n).alias("links_per_1000_tickets"))
    # Ranking reads the rates three times.
    return rank_real(snapshot(rated, "incident-rates"), "links_per_1000_tickets", "incident_rate_rank")


INCIDENT_RATE_PER_EVENT_SQL = """
WITH sold AS (SELECT DISTINCT es.event_id, t.ticket_id FROM ticket t JOIN event_seller es USING (event_seller_id)),
link AS (SELECT unnest(ticket_ids) AS ticket_id FROM incident),
figures AS (
  SELECT e.event_id, e.event_name, (SELECT count(*) FROM sold s WHERE s.event_id = e.event_id) AS n,
         (SELECT count(*) FROM sold s JOIN link USING (ticket_id) WHERE s.event_id = e.event_id) AS links
  FROM live_event e)
SELECT event_id, event_name, n AS num_tickets, links AS num_incident_links,
       1000 * links / nullif(n, 0) AS links_per_1000_tickets,
       CASE WHEN n > 0 THEN rank() OVER (ORDER BY 1000 * links / nullif(n, 0) DESC NULLS LAST) END AS incident_rate_rank
FROM figures"""


# Reference SQL: links by unnest, joined straight through to types, tickets,
# orders, sellers and events.
INCIDENT_TICKET_LINKS_SQL = """
SELECT incident_id, incident_type_id, ticket_id
FROM (SELECT incident_id, incident_type_id, unnest(ticket_ids) AS ticket_id FROM incident)
WHERE ticket_id IS NOT NULL"""

INCIDENT_TYPE_COUNTS_SQL = """
SELECT c.code_id AS incident_type_id, c.code_name AS incident_type_name, count(*) AS num_of_incidents
FROM incident i JOIN code_value c ON c.code_id = i.incident_type_id AND c.code_set = 'incident_type'
GROUP BY c.code_id, c.code_name"""

INCIDENT_TYPE_VIP_COUNTS_SQL = f"""
SELECT c.code_id AS incident_type_id, c.code_name AS incident_type_name, count(*) AS num_of_vip_ticket
FROM ({INCIDENT_TICKET_LINKS_SQL}) l
JOIN code_value c ON c.code_id = l.incident_type_id AND c.code_set = 'incident_type'
JOIN (SELECT DISTINCT ticket_id, order_id FROM ticket) tk ON tk.ticket_id = l.ticket_id
JOIN ticket_order o ON o.order_id = tk.order_id
JOIN code_value f ON f.code_id = o.fee_id
WHERE lower(rtrim(f.code_name)) IN ('vip', 'vvip')
GROUP BY c.code_id, c.code_name"""

INCIDENT_TYPE_DENSE_RANK_SQL = f"""
SELECT coalesce(a.incident_type_id, b.incident_type_id) AS incident_type_id,
       coalesce(a.incident_type_name, b.incident_type_name) AS incident_type_name,
       CAST(coalesce(b.num_of_vip_ticket, 0) AS BIGINT) AS num_of_vip_ticket,
       CAST(coalesce(a.num_of_incidents, 0) AS BIGINT) AS num_of_incidents,
       CAST(dense_rank() OVER (ORDER BY coalesce(a.num_of_incidents, 0)) AS INTEGER) AS incidents_dense_rank
FROM ({INCIDENT_TYPE_COUNTS_SQL}) a FULL JOIN ({INCIDENT_TYPE_VIP_COUNTS_SQL}) b ON a.incident_type_id = b.incident_type_id"""

SELLER_INJURY_SHARE_SQL = f"""
WITH l AS (
  SELECT es.ticket_seller_id, lower(rtrim(c.code_name)) = 'injury' AS injury
  FROM ({INCIDENT_TICKET_LINKS_SQL}) links
  JOIN code_value c ON c.code_id = links.incident_type_id AND c.code_set = 'incident_type'
  JOIN (SELECT DISTINCT ticket_id, event_seller_id FROM ticket) tk ON tk.ticket_id = links.ticket_id
  JOIN event_seller es ON es.event_seller_id = tk.event_seller_id
  JOIN live_event e ON e.event_id = es.event_id
  WHERE e.begin_date < DATE '2010-01-01')
SELECT s.ticket_seller_id, s.ticket_seller_name, s.ticket_seller_country,
       (SELECT CAST(count(*) FILTER (WHERE l.injury) AS DOUBLE) / NULLIF(count(*), 0)
        FROM l WHERE l.ticket_seller_id = s.ticket_seller_id) AS injury_share
FROM ticket_seller s"""
