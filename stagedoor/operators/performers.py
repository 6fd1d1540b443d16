"""Per-performer figures: performance counts, ticket totals and the ticket ranking.

A performance counts when its event exists. Ticket totals count each
performance's event tickets once per performance, so tickets are counted per
event first and joined to performances; the performance × ticket product is
never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.codes import SINGER_MUSICIAN_TYPES, codes_named
from stagedoor.operators.ranking import rank_values
from stagedoor.operators.tickets import tickets_per_event
from stagedoor.sources.tables import Tables


def performances_at_events(t: Tables) -> DataFrame:
    """Performance rows whose event exists in live_event."""
    return (
        t.performance.where(F.col("event_id").isNotNull())
        .join(t.live_event.select("event_id"), "event_id", "left_semi")
    )


def performances_per_event(t: Tables) -> DataFrame:
    """(event_id, performer_id, times): how often each performer plays at each existing event."""
    return (
        t.performance.where(F.col("event_id").isNotNull() & F.col("performer_id").isNotNull())
        .groupBy("event_id", "performer_id").agg(F.count(F.lit(1)).alias("times"))
        .join(t.live_event.select("event_id"), "event_id", "left_semi")
    )


def performer_totals(t: Tables, per_event: DataFrame | None = None) -> DataFrame:
    """(performer_id, num_of_event, num_of_ticket) for performers with a performance at an existing event.

    ``per_event`` is (event_id, num_tickets), distinct tickets per event; it is
    computed from ``t.ticket`` when not given.
    """
    # One row per event and performer before any join, so an event with very many performances stays small.
    played = performances_per_event(t)
    per_event = tickets_per_event(t) if per_event is None else per_event
    return (
        played.join(per_event, "event_id", "left")
        .groupBy("performer_id")
        .agg(
            F.sum("times").alias("num_of_event"),
            F.coalesce(F.sum(F.col("times") * F.col("num_tickets")), F.lit(0)).cast("bigint").alias("num_of_ticket"),
        )
    )


def _named(t: Tables, totals: DataFrame) -> DataFrame:
    return t.performer.select("performer_id", "performer_name").join(totals, "performer_id")


def performer_event_counts(t: Tables) -> DataFrame:
    """Performances per performer at existing events (not distinct events); performers with none are absent."""
    totals = performer_totals(t).select("performer_id", "num_of_event")
    return _named(t, totals).select("performer_id", "performer_name", "num_of_event")


def performer_ticket_counts(t: Tables) -> DataFrame:
    """Tickets of the events each performer played, once per performance; zero totals are absent."""
    totals = performer_totals(t).where(F.col("num_of_ticket") > 0).select("performer_id", "num_of_ticket")
    return _named(t, totals).select("performer_id", "performer_name", "num_of_ticket")


def performer_ticket_rank(t: Tables) -> DataFrame:
    """Performers with performances and tickets, ranked by tickets descending with gaps after ties."""
    return rank_by_tickets(_named(t, performer_totals(t).where(F.col("num_of_ticket") > 0)))


def rank_by_tickets(totals: DataFrame) -> DataFrame:
    """The ranking over each performer's name, performances and tickets."""
    ranked = rank_values(totals, "num_of_ticket", "performer_ticket_rank", descending=True)
    return ranked.select("performer_id", "performer_name", "num_of_event", "num_of_ticket", "performer_ticket_rank")


def top_performers_by_tickets(t: Tables, k: int = 10) -> DataFrame:
    """Rows of the ranking with rank <= k; ties at the cut are all kept."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return performer_ticket_rank(t).where(F.col("performer_ticket_rank") <= k)


def performer_singer_musician_count(t: Tables) -> DataFrame:
    """Every performer with its performance count if it is a Musician or Singer, else 0."""
    kinds = codes_named(t.code_value, SINGER_MUSICIAN_TYPES).select(
        F.col("code_id").alias("performer_type_id"), F.lit(True).alias("_sings")
    )
    counts = (
        performances_at_events(t).where(F.col("performer_id").isNotNull())
        .groupBy("performer_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        t.performer.join(kinds, "performer_type_id", "left")
        .join(counts, "performer_id", "left")
        .select(
            "performer_id",
            "performer_type_id",
            "performer_name",
            F.when(F.col("_sings"), F.coalesce("_n", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
            .alias("num_singer_musician"),
        )
    )


def performer_profile(t: Tables) -> DataFrame:
    """One row per performer: Musician/Singer count, performance and ticket totals, and ticket rank."""
    totals = performer_totals(t)
    ranked = performer_ticket_rank(t).select("performer_id", "performer_ticket_rank")
    return (
        performer_singer_musician_count(t)
        .join(totals, "performer_id", "left")
        .join(ranked, "performer_id", "left")
        .select(
            "performer_id",
            "performer_name",
            "num_singer_musician",
            F.coalesce("num_of_event", F.lit(0)).cast("bigint").alias("num_of_event"),
            F.coalesce("num_of_ticket", F.lit(0)).cast("bigint").alias("num_of_ticket"),
            "performer_ticket_rank",
        )
    )


# Reference SQL in the direct form: performances joined to every ticket of
# their event and the join rows counted, and the scalar per-performer lookup.
PERFORMER_EVENT_COUNTS_SQL = """
SELECT p.performer_id, p.performer_name, count(*) AS num_of_event
FROM performance pc
JOIN performer p ON p.performer_id = pc.performer_id
JOIN live_event e ON e.event_id = pc.event_id
GROUP BY p.performer_id, p.performer_name"""

PERFORMER_TICKET_COUNTS_SQL = """
SELECT p.performer_id, p.performer_name, count(*) AS num_of_ticket
FROM performance pc
JOIN performer p ON p.performer_id = pc.performer_id
JOIN live_event e ON e.event_id = pc.event_id
JOIN event_seller es ON es.event_id = pc.event_id
JOIN (SELECT DISTINCT ticket_id, event_seller_id FROM ticket) tk ON tk.event_seller_id = es.event_seller_id
GROUP BY p.performer_id, p.performer_name"""

PERFORMER_TICKET_RANK_SQL = f"""
SELECT a.performer_id, a.performer_name, a.num_of_event, b.num_of_ticket,
       CAST(rank() OVER (ORDER BY b.num_of_ticket DESC) AS INTEGER) AS performer_ticket_rank
FROM ({PERFORMER_EVENT_COUNTS_SQL}) a JOIN ({PERFORMER_TICKET_COUNTS_SQL}) b ON a.performer_id = b.performer_id"""

TOP_PERFORMERS_BY_TICKETS_SQL = f"""
SELECT * FROM ({PERFORMER_TICKET_RANK_SQL}) WHERE performer_ticket_rank <= {{k}}"""

PERFORMER_SINGER_MUSICIAN_COUNT_SQL = """
SELECT p.performer_id, p.performer_type_id, p.performer_name,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM code_value c WHERE c.code_id = p.performer_type_id
                              AND lower(rtrim(c.code_name)) IN ('musician', 'singer'))
            THEN (SELECT count(*) FROM performance pc JOIN live_event e ON e.event_id = pc.event_id
                  WHERE pc.performer_id = p.performer_id)
            ELSE 0 END AS BIGINT) AS num_singer_musician
FROM performer p"""

PERFORMER_PROFILE_SQL = f"""
SELECT p.performer_id, p.performer_name, c.num_singer_musician,
       CAST(coalesce(a.num_of_event, 0) AS BIGINT) AS num_of_event,
       CAST(coalesce(b.num_of_ticket, 0) AS BIGINT) AS num_of_ticket,
       r.performer_ticket_rank
FROM performer p
JOIN ({PERFORMER_SINGER_MUSICIAN_COUNT_SQL}) c ON c.performer_id = p.performer_id
LEFT JOIN ({PERFORMER_EVENT_COUNTS_SQL}) a ON a.performer_id = p.performer_id
LEFT JOIN ({PERFORMER_TICKET_COUNTS_SQL}) b ON b.performer_id = p.performer_id
LEFT JOIN ({PERFORMER_TICKET_RANK_SQL}) r ON r.performer_id = p.performer_id"""
