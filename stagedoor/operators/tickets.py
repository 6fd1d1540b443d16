"""Ticket-feed building blocks shared by the reports, derived columns and rules.

The ticket table is a delivered feed: exact copies of a row share a ticket_id,
and one event seller can hold a large share of all rows. Every count here
removes copies by ticket_id first (a shuffle on ticket_id, which is spread
evenly), then aggregates to event-seller or order grain before joining, so the
hot event seller is collapsed by partial aggregation and never reaches a join
as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.codes import FEE_SET, PREMIUM_FEES, codes_named
from stagedoor.sources.tables import Tables


TICKETS_A_TASK = 500_000
# Tickets of one task are counted in about so many parts, which spreads them evenly over the tasks.
PARTS_A_TASK = 256


def ticket_tasks(ticket: DataFrame) -> int:
    """The number of tasks that tickets are dealt to, so that a task's memory does not grow with their number."""
    return ticket.count() // TICKETS_A_TASK + 1


def distinct_tickets(ticket: DataFrame) -> DataFrame:
    """One row per ticket_id; copies of a ticket are exact, so any copy will do.

    Copies are rare, so a task has to remember nearly every ticket it sees. The
    number of tasks therefore follows that of the tickets, and a task's memory does not.
    """
    if not ticket.isStreaming and (tasks := ticket_tasks(ticket)) > 1:
        ticket = ticket.repartition(tasks, "ticket_id")
    return ticket.dropDuplicates(["ticket_id"])


def linked_tickets(t: Tables, links: DataFrame, column: str) -> DataFrame:
    """(ticket_id, ``column``) of the tickets that ``links`` name, once each.

    Incidents name few tickets. Cutting the feed down to them before copies are
    removed keeps all other tickets out of the shuffle. Where there are many
    tickets, tasks hold the named ones and let the others pass, instead of sorting all.
    """
    named = links.select("ticket_id").distinct()
    if ticket_tasks(t.ticket) > 1:
        named = named.hint("shuffle_hash")
    return t.ticket.select("ticket_id", column).join(named, "ticket_id", "left_semi").dropDuplicates(["ticket_id"])


def tickets_per_event_seller(t: Tables) -> DataFrame:
    """(event_seller_id, num_tickets): distinct tickets sold through each event seller."""
    return (
        distinct_tickets(t.ticket.select("ticket_id", "event_seller_id"))
        .where(F.col("event_seller_id").isNotNull())
        .groupBy("event_seller_id")
        .agg(F.count(F.lit(1)).alias("num_tickets"))
    )


def tickets_per_event(t: Tables) -> DataFrame:
    """(event_id, num_tickets): distinct tickets of each event over all its event sellers."""
    return (
        tickets_per_event_seller(t)
        .join(t.event_seller.select("event_seller_id", "event_id"), "event_seller_id")
        .where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.sum("num_tickets").alias("num_tickets"))
    )


def _counted_by_order(t: Tables, present: Column, deal_by: Column) -> DataFrame:
    """(deal_by, order_id, event_seller_id, num_tickets): distinct tickets, with all rows of a ``deal_by`` in one task.

    Orders and event sellers both skew, so tickets are first counted where their
    copies are removed, and only these counts are dealt out by ``deal_by``. Both
    times the number of tasks follows that of the tickets. A join on ``deal_by``
    keeps these tasks.
    """
    ticket = t.ticket.select("ticket_id", "order_id", "event_seller_id")
    tasks = ticket_tasks(ticket)
    ticket = ticket.withColumn("_part", F.pmod(F.xxhash64("ticket_id"), F.lit(tasks * PARTS_A_TASK)))
    if tasks > 1:
        ticket = ticket.repartition(tasks, "_part")
    counts = (
        ticket.dropDuplicates(["_part", "ticket_id"])
        .where(present)
        .groupBy("_part", "order_id", "event_seller_id")
        .agg(F.count(F.lit(1)).alias("num_tickets"))
        .select(deal_by.alias("deal_by"), "order_id", "event_seller_id", "num_tickets")
    )
    if tasks > 1:
        counts = counts.repartition(tasks, "deal_by")
    return counts.groupBy("deal_by", "order_id", "event_seller_id").agg(F.sum("num_tickets").alias("num_tickets"))


def tickets_per_order_seller(t: Tables) -> DataFrame:
    """(order_id, event_seller_id, num_tickets): distinct tickets per order and event seller, where both are known."""
    present = F.col("event_seller_id").isNotNull() & F.col("order_id").isNotNull()
    return _counted_by_order(t, present, F.col("order_id")).select(
        F.col("deal_by").alias("order_id"), "event_seller_id", "num_tickets")


def tickets_in_orders(t: Tables, orders: DataFrame) -> DataFrame:
    """(event_seller_id, num_tickets, num_in_orders): distinct tickets per event seller, all and those of ``orders``.

    Tickets without an order count as well. They are dealt out by event seller,
    since they would all meet in one task otherwise.
    """
    sold = _counted_by_order(t, F.col("event_seller_id").isNotNull(), F.coalesce("order_id", "event_seller_id"))
    wanted = orders.select(F.col("order_id").alias("_wanted"))
    return (
        sold.join(wanted, (F.col("deal_by") == F.col("_wanted")) & F.col("order_id").isNotNull(), "left")
        .groupBy("event_seller_id")
        .agg(F.sum("num_tickets").alias("num_tickets"),
             F.sum(F.when(F.col("_wanted").isNotNull(), F.col("num_tickets"))).alias("num_in_orders"))
    )


def premium_orders(t: Tables) -> DataFrame:
    """order_id of the orders whose fee code is VIP or VVIP."""
    fees = codes_named(t.code_value, PREMIUM_FEES).withColumnRenamed("code_id", "fee_id")
    return t.ticket_order.select("order_id", "fee_id").join(fees, "fee_id").select("order_id")


def incident_links(t: Tables) -> DataFrame:
    """(incident_id, incident_type_id, ticket_id): one row per non-NULL ticket listed by an incident."""
    return (
        t.incident.select("incident_id", "incident_type_id", F.explode("ticket_ids").alias("ticket_id"))
        .where(F.col("ticket_id").isNotNull())
    )
