"""Validated bulk loads: request batches → new table rows, with one reason per rejection.

A load resolves the natural keys of every request, rejects a request at its
first failing key (``<key>_missing`` or ``<key>_ambiguous``) and gives each
accepted row a new surrogate id: the target table's current maximum plus the
row's position by request_id among the accepted rows. Loads only compute; the
jobs in ``stagedoor.plans`` write their results.

Every load sees the tables as they were before it ran, so rows added by one
load do not resolve keys of another load in the same run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.text import fold
from stagedoor.operators.keys import (
    AMBIGUOUS,
    MISSING,
    attach_code,
    attach_key,
    event_date_keys,
    event_name_keys,
    performer_keys,
    performer_type_keys,
    requests_of,
    stage_keys,
    ticket_seller_keys,
)
from stagedoor.operators.ranking import dense_positions
from stagedoor.session import snapshot
from stagedoor.sources.tables import Tables

ACCEPTED, REJECTED = "accepted", "rejected"
UNKNOWN_KIND = "unknown_kind"
LOAD_KINDS = ("performer", "performance", "event_seller")


def current_max(frame: DataFrame, id_col: str) -> int:
    """Largest id in a table, 0 for an empty table (a single aggregate value)."""
    value = frame.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def first_failure(prefixes: list[str]) -> Column:
    """Reason of the first key (in ``prefixes`` order) that did not resolve, else NULL."""
    reason = None
    for prefix in prefixes:
        status = F.col(f"{prefix}_status")
        for value in (MISSING, AMBIGUOUS):
            test = status == value
            outcome = F.lit(f"{prefix}_{value}")
            reason = F.when(test, outcome) if reason is None else reason.when(test, outcome)
    return reason


def resolved_performers(t: Tables, req: DataFrame) -> DataFrame:
    resolved = attach_code(req, fold("performer_type_name"), performer_type_keys(t), "performer_type")
    return resolved.withColumn("reason", first_failure(["performer_type"]))


def resolved_performances(t: Tables, req: DataFrame) -> DataFrame:
    """Requests with their keys and the first failure; performers are looked up unless ``req`` tells them already."""
    resolved = attach_key(req, [fold("event_name")], event_name_keys(t), "event")
    if "performer_status" not in req.columns:
        resolved = attach_key(resolved, [fold("performer_name")], performer_keys(t), "performer")
    resolved = attach_code(resolved, fold("stage_name"), stage_keys(t), "stage")
    return resolved.withColumn("reason", first_failure(["event", "performer", "stage"]))


def resolved_event_sellers(t: Tables, req: DataFrame) -> DataFrame:
    resolved = attach_key(
        req, [fold("ticket_seller_name"), fold("ticket_seller_country")], ticket_seller_keys(t), "ticket_seller"
    )
    resolved = attach_key(
        resolved, [fold("event_name"), F.col("begin_date"), F.col("end_date")], event_date_keys(t), "event"
    )
    return resolved.withColumn("reason", first_failure(["ticket_seller", "event"]))


def _number_accepted(t: Tables, kind: str, resolved: DataFrame, high_id: int | None) -> DataFrame:
    """Judge resolved requests and number the accepted ones above ``high_id``, by default their table's largest id.

    The resolved requests are written once, so that numbering them does not look their keys up again.
    """
    judged = snapshot(resolved.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))), "resolved-requests")
    id_name = f"{kind}_id"
    base_id = current_max(t[kind], id_name) if high_id is None else high_id
    numbered = dense_positions(judged, "request_id", "_pos", counted=F.col("status") == ACCEPTED)
    return numbered.withColumn(id_name, (F.lit(base_id) + F.col("_pos")).cast("bigint")).drop("_pos")


def load_performers(t: Tables, requests: DataFrame | None = None, high_id: int | None = None) -> DataFrame:
    """Performer requests → (request_id, status, reason, performer_id, performer_type_id, performer_name)."""
    req = requests_of(t, "performer") if requests is None else requests
    out = _number_accepted(t, "performer", resolved_performers(t, req), high_id)
    return out.select(
        "request_id", "status", "reason", "performer_id",
        F.when(F.col("status") == ACCEPTED, F.col("performer_type_id")).alias("performer_type_id"),
        "performer_name",
    )


def load_performances(t: Tables, requests: DataFrame | None = None, high_id: int | None = None) -> DataFrame:
    """Performance requests → new performance rows; event, performer and stage are checked in that order."""
    req = requests_of(t, "performance") if requests is None else requests
    out = _number_accepted(t, "performance", resolved_performances(t, req), high_id)
    accepted = F.col("status") == ACCEPTED
    return out.select(
        "request_id", "status", "reason", "performance_id",
        *[F.when(accepted, F.col(f"{x}_id")).alias(f"{x}_id") for x in ("event", "performer", "stage")],
        "perform_start_us", "perform_end_us",
    )


def load_event_sellers(t: Tables, requests: DataFrame | None = None, high_id: int | None = None) -> DataFrame:
    """Event-seller requests → new event_seller rows; the seller is checked before the event."""
    req = requests_of(t, "event_seller") if requests is None else requests
    out = _number_accepted(t, "event_seller", resolved_event_sellers(t, req), high_id)
    accepted = F.col("status") == ACCEPTED
    return out.select(
        "request_id", "status", "reason", "event_seller_id",
        F.when(accepted, F.col("ticket_seller_id")).alias("ticket_seller_id"),
        F.when(accepted, F.col("event_id")).alias("event_id"),
    )


def unknown_requests(t: Tables) -> DataFrame:
    """Outcome of the requests whose kind no load knows: all rejected."""
    known = F.coalesce(F.col("request_kind").isin(list(LOAD_KINDS)), F.lit(False))
    return t.write_request.where(~known).select(
        "request_id", "request_kind", F.lit(REJECTED).alias("status"), F.lit(UNKNOWN_KIND).alias("reason"),
        F.lit(None).cast("bigint").alias("new_id"))


def assign_ids(t: Tables) -> DataFrame:
    """Fresh dense ids for performer requests: current max performer_id + position by request_id."""
    req = requests_of(t, "performer").select("request_id")
    base = current_max(t.performer, "performer_id")
    numbered = dense_positions(req, "request_id", "_pos")
    return numbered.select("request_id", (F.lit(base) + F.col("_pos")).cast("bigint").alias("new_id"))


def load_rejection_summary(t: Tables) -> DataFrame:
    """Rejected requests of the three loads counted by (request_kind, reason); no ids are given out for it."""
    resolvers = {"performer": resolved_performers, "performance": resolved_performances,
                 "event_seller": resolved_event_sellers}
    reasons = [
        resolve(t, requests_of(t, kind)).where(F.col("reason").isNotNull())
        .select(F.lit(kind).alias("request_kind"), "reason")
        for kind, resolve in resolvers.items()
    ]
    return reduce(DataFrame.unionByName, reasons).groupBy("request_kind", "reason").agg(
        F.count(F.lit(1)).alias("num_requests"))


def sample_event_sellers(t: Tables, n: int, seed: int) -> DataFrame:
    """Draw ``n`` (seller, event) pairs uniformly with replacement and load them by natural key.

    Draw i picks seller position ``xxhash64(seed, 'ticket_seller', i) mod S`` and
    event position ``xxhash64(seed, 'live_event', i) mod E`` among the densely
    numbered rows, so the draws are the same for any partitioning. The drawn rows'
    natural keys then go through ``load_event_sellers``.
    """
    spark = t.spark
    sellers = t.ticket_seller
    events = t.live_event
    num_sellers = sellers.count()
    num_events = events.count()
    draws = spark.range(1, n + 1).withColumnRenamed("id", "draw_no")
    if num_sellers == 0 or num_events == 0:
        empty = draws.where(F.lit(False))
        return empty.select(
            "draw_no", F.lit(None).cast("bigint").alias("ticket_seller_id"), F.lit(None).cast("bigint").alias("event_id"),
            F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("reason"),
            F.lit(None).cast("bigint").alias("event_seller_id"),
        )
    seller_pos = dense_positions(sellers, "ticket_seller_id", "_sp")
    event_pos = dense_positions(events, "event_id", "_ep")
    picks = draws.select(
        "draw_no",
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("ticket_seller"), F.col("draw_no")), F.lit(num_sellers)) + 1).alias("_sp"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("live_event"), F.col("draw_no")), F.lit(num_events)) + 1).alias("_ep"),
    )
    drawn = picks.join(seller_pos, "_sp").join(event_pos, "_ep")
    requests = drawn.select(
        F.col("draw_no").alias("request_id"),
        "event_name", "begin_date", "end_date", "ticket_seller_name", "ticket_seller_country",
    )
    loaded = load_event_sellers(t, requests)
    return drawn.select("draw_no", "ticket_seller_id", "event_id").join(
        loaded.select(F.col("request_id").alias("draw_no"), "status", "reason", "event_seller_id"), "draw_no"
    ).select("draw_no", "ticket_seller_id", "event_id", "status", "reason", "event_seller_id")


# Reference SQL of the loads: each lookup as a join that counts matches, the
# first failure as a CASE, and new ids by row_number over the accepted rows.
def _lookup(alias: str, dim: str, match: str, id_col: str) -> str:
    return (f"LEFT JOIN (SELECT r.request_id, count(d.{id_col}) AS n, min(d.{id_col}) AS id "
            f"FROM req r LEFT JOIN {dim} d ON {match} GROUP BY r.request_id) {alias} USING (request_id)")


def _reason(keys: list[tuple[str, str]]) -> str:
    arms = " ".join(f"WHEN {a}.n = 0 THEN '{name}_missing' WHEN {a}.n > 1 THEN '{name}_ambiguous'" for a, name in keys)
    return f"CASE {arms} END"


LOAD_PERFORMERS_SQL = f"""
WITH req AS (
  SELECT request_id, performer_request.performer_type_name AS performer_type_name,
         performer_request.performer_name AS performer_name
  FROM write_request WHERE request_kind = 'performer'),
judged AS (
  SELECT req.request_id, req.performer_name, t.id AS type_id, {_reason([("t", "performer_type")])} AS reason
  FROM req {_lookup("t", "code_value", "d.code_set = 'performer_type' AND lower(rtrim(d.code_name)) = lower(rtrim(r.performer_type_name))", "code_id")}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) AS pos FROM judged)
SELECT request_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(performer_id), 0) FROM performer) + pos END AS BIGINT) AS performer_id,
       CAST(CASE WHEN reason IS NULL THEN type_id END AS BIGINT) AS performer_type_id,
       performer_name
FROM numbered"""

LOAD_PERFORMANCES_SQL = f"""
WITH req AS (
  SELECT request_id, performance_request.event_name AS event_name, performance_request.performer_name AS performer_name,
         performance_request.stage_name AS stage_name, performance_request.perform_start_us AS perform_start_us,
         performance_request.perform_end_us AS perform_end_us
  FROM write_request WHERE request_kind = 'performance'),
judged AS (
  SELECT req.*, e.id AS e_id, p.id AS p_id, s.id AS s_id,
         {_reason([("e", "event"), ("p", "performer"), ("s", "stage")])} AS reason
  FROM req
  {_lookup("e", "live_event", "lower(rtrim(d.event_name)) = lower(rtrim(r.event_name))", "event_id")}
  {_lookup("p", "performer", "lower(rtrim(d.performer_name)) = lower(rtrim(r.performer_name))", "performer_id")}
  {_lookup("s", "code_value", "d.code_set = 'stage' AND lower(rtrim(d.code_name)) = lower(rtrim(r.stage_name))", "code_id")}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) AS pos FROM judged)
SELECT request_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(performance_id), 0) FROM performance) + pos END AS BIGINT) AS performance_id,
       CAST(CASE WHEN reason IS NULL THEN e_id END AS BIGINT) AS event_id,
       CAST(CASE WHEN reason IS NULL THEN p_id END AS BIGINT) AS performer_id,
       CAST(CASE WHEN reason IS NULL THEN s_id END AS BIGINT) AS stage_id,
       perform_start_us, perform_end_us
FROM numbered"""

LOAD_EVENT_SELLERS_SQL = f"""
WITH req AS (
  SELECT request_id, event_seller_request.event_name AS event_name, event_seller_request.begin_date AS begin_date,
         event_seller_request.end_date AS end_date, event_seller_request.ticket_seller_name AS ticket_seller_name,
         event_seller_request.ticket_seller_country AS ticket_seller_country
  FROM write_request WHERE request_kind = 'event_seller'),
judged AS (
  SELECT req.request_id, s.id AS s_id, e.id AS e_id,
         {_reason([("s", "ticket_seller"), ("e", "event")])} AS reason
  FROM req
  {_lookup("s", "ticket_seller", "lower(rtrim(d.ticket_seller_name)) = lower(rtrim(r.ticket_seller_name)) AND lower(rtrim(d.ticket_seller_country)) = lower(rtrim(r.ticket_seller_country))", "ticket_seller_id")}
  {_lookup("e", "live_event", "lower(rtrim(d.event_name)) = lower(rtrim(r.event_name)) AND d.begin_date = r.begin_date AND d.end_date = r.end_date", "event_id")}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) AS pos FROM judged)
SELECT request_id,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(event_seller_id), 0) FROM event_seller) + pos END AS BIGINT) AS event_seller_id,
       CAST(CASE WHEN reason IS NULL THEN s_id END AS BIGINT) AS ticket_seller_id,
       CAST(CASE WHEN reason IS NULL THEN e_id END AS BIGINT) AS event_id
FROM numbered"""

LOAD_WRITE_REQUESTS_SQL = f"""
SELECT request_id, 'performer' AS request_kind, status, reason, performer_id AS new_id FROM ({LOAD_PERFORMERS_SQL})
UNION ALL
SELECT request_id, 'performance', status, reason, performance_id FROM ({LOAD_PERFORMANCES_SQL})
UNION ALL
SELECT request_id, 'event_seller', status, reason, event_seller_id FROM ({LOAD_EVENT_SELLERS_SQL})
UNION ALL
SELECT request_id, request_kind, 'rejected', 'unknown_kind', CAST(NULL AS BIGINT) FROM write_request
WHERE request_kind IS NULL OR request_kind NOT IN ('performer', 'performance', 'event_seller')"""

LOAD_REJECTION_SUMMARY_SQL = f"""
SELECT request_kind, reason, count(*) AS num_requests
FROM ({LOAD_WRITE_REQUESTS_SQL})
WHERE status = 'rejected' AND request_kind IN ('performer', 'performance', 'event_seller')
GROUP BY request_kind, reason"""

ASSIGN_IDS_SQL = """
SELECT request_id,
       CAST((SELECT coalesce(max(performer_id), 0) FROM performer) + row_number() OVER (ORDER BY request_id) AS BIGINT) AS new_id
FROM write_request WHERE request_kind = 'performer'"""

APPEND_ROWS_SQL = f"""
SELECT performer_id, performer_type_id, performer_name FROM performer
UNION ALL
SELECT performer_id, performer_type_id, performer_name FROM ({LOAD_PERFORMERS_SQL}) WHERE status = 'accepted'"""
