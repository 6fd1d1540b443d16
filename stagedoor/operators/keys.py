"""Bulk key resolution: natural keys in a batch of requests → surrogate ids.

A natural key is matched against a table after folding names (case and
trailing spaces ignored); dates match exactly and a NULL in any part matches
nothing. The table side is grouped by the folded key first, giving one row per
key with its smallest id and the number of rows sharing it, so the join cannot
multiply requests. Each request comes out exactly once with status ``ok``,
``missing`` or ``ambiguous`` and an id only when ``ok``.

Each request also carries a small salt from its ``request_id``, and the keyed
table is repeated once per salt. A name that many requests ask for, or a flood
of NULL keys, is so spread over several tasks without a second branch. Only the
lookup codes are few enough to be sent to every task instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor.functions.codes import PERFORMER_TYPE_SET, STAGE_SET
from stagedoor.functions.text import fold
from stagedoor.sources.tables import Tables

OK, MISSING, AMBIGUOUS = "ok", "missing", "ambiguous"
SALTS = 8


def keyed(dim: DataFrame, key_parts: list[Column], id_col: str) -> DataFrame:
    """One row per natural key of ``dim``: key parts ``_k0..``, smallest id ``_id`` and row count ``_n``."""
    names = [f"_k{i}" for i in range(len(key_parts))]
    projected = dim.select(*[part.alias(name) for part, name in zip(key_parts, names)], F.col(id_col).alias("_id"))
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    return projected.where(complete).groupBy(*names).agg(
        F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_n")
    )


def spread_left_join(rows: DataFrame, keys: DataFrame, on: list[str], spread_by: str) -> DataFrame:
    """Left join whose rows of one key are dealt to ``SALTS`` tasks by ``spread_by``; ``keys`` is repeated that often.

    Spark's size estimate leaves the repeats out, so it would broadcast keys that
    fill a task's memory. Both sides are shuffled instead.
    """
    salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint")))
    return rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(SALTS))).join(
        keys.withColumn("_salt", salts).hint("merge"), ["_salt", *on], "left").drop("_salt")


def outcome(prefix: str) -> tuple[Column, Column]:
    """``{prefix}_status`` and ``{prefix}_id`` from the matches of a key, ``_n`` in number, the smallest being ``_id``."""
    n = F.coalesce("_n", F.lit(0))
    status = F.when(n == 0, F.lit(MISSING)).when(n == 1, F.lit(OK)).otherwise(F.lit(AMBIGUOUS))
    return status.alias(f"{prefix}_status"), F.when(n == 1, F.col("_id")).alias(f"{prefix}_id")


def _with_parts(requests: DataFrame, key_parts: list[Column]) -> tuple[DataFrame, list[str]]:
    names = [f"_k{i}" for i in range(len(key_parts))]
    return requests.select("*", *[part.alias(name) for part, name in zip(key_parts, names)]), names


def attach_key(requests: DataFrame, key_parts: list[Column], keys: DataFrame, prefix: str) -> DataFrame:
    """Add ``{prefix}_status`` and ``{prefix}_id`` to every request row, which has a ``request_id``."""
    with_keys, names = _with_parts(requests, key_parts)
    return spread_left_join(with_keys, keys, names, "request_id").select(*requests.columns, *outcome(prefix))


def attach_code(requests: DataFrame, name: Column, codes: DataFrame, prefix: str) -> DataFrame:
    """``attach_key`` for the lookup codes, which are broadcast."""
    with_keys, names = _with_parts(requests, [name])
    return with_keys.join(F.broadcast(codes), names, "left").select(*requests.columns, *outcome(prefix))


def _code_keys(t: Tables, code_set: str) -> DataFrame:
    return keyed(t.code_value.where(F.col("code_set") == code_set), [fold("code_name")], "code_id")


def performer_type_keys(t: Tables) -> DataFrame:
    return _code_keys(t, PERFORMER_TYPE_SET)


def stage_keys(t: Tables) -> DataFrame:
    return _code_keys(t, STAGE_SET)


def event_name_keys(t: Tables) -> DataFrame:
    return keyed(t.live_event, [fold("event_name")], "event_id")


def event_date_keys(t: Tables) -> DataFrame:
    return keyed(t.live_event, [fold("event_name"), F.col("begin_date"), F.col("end_date")], "event_id")


def performer_keys(t: Tables) -> DataFrame:
    return keyed(t.performer, [fold("performer_name")], "performer_id")


def ticket_seller_keys(t: Tables) -> DataFrame:
    return keyed(t.ticket_seller, [fold("ticket_seller_name"), fold("ticket_seller_country")], "ticket_seller_id")


def requests_of(t: Tables, kind: str) -> DataFrame:
    """Requests of one kind with their payload struct flattened to columns."""
    payload = {"performer": "performer_request", "performance": "performance_request",
               "event_seller": "event_seller_request"}[kind]
    return t.write_request.where(F.col("request_kind") == kind).select("request_id", f"{payload}.*")


def _resolved(frame: DataFrame, prefix: str, id_name: str) -> DataFrame:
    return frame.select("request_id", F.col(f"{prefix}_status").alias("status"), F.col(f"{prefix}_id").alias(id_name))


def resolve_performer_type(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    req = requests_of(t, "performer") if requests is None else requests
    out = attach_code(req.select("request_id", "performer_type_name"), fold("performer_type_name"),
                      performer_type_keys(t), "k")
    return _resolved(out, "k", "performer_type_id")


def resolve_event_by_name(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    req = requests_of(t, "performance") if requests is None else requests
    out = attach_key(req.select("request_id", "event_name"), [fold("event_name")], event_name_keys(t), "k")
    return _resolved(out, "k", "event_id")


def resolve_performer(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    req = requests_of(t, "performance") if requests is None else requests
    out = attach_key(req.select("request_id", "performer_name"), [fold("performer_name")], performer_keys(t), "k")
    return _resolved(out, "k", "performer_id")


def resolve_stage(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    req = requests_of(t, "performance") if requests is None else requests
    out = attach_code(req.select("request_id", "stage_name"), fold("stage_name"), stage_keys(t), "k")
    return _resolved(out, "k", "stage_id")


def resolve_ticket_seller(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    req = requests_of(t, "event_seller") if requests is None else requests
    out = attach_key(
        req.select("request_id", "ticket_seller_name", "ticket_seller_country"),
        [fold("ticket_seller_name"), fold("ticket_seller_country")],
        ticket_seller_keys(t),
        "k",
    )
    return _resolved(out, "k", "ticket_seller_id")


def resolve_event_by_dates(t: Tables, requests: DataFrame | None = None) -> DataFrame:
    req = requests_of(t, "event_seller") if requests is None else requests
    out = attach_key(
        req.select("request_id", "event_name", "begin_date", "end_date"),
        [fold("event_name"), F.col("begin_date"), F.col("end_date")],
        event_date_keys(t),
        "k",
    )
    return _resolved(out, "k", "event_id")


# What each key kind is: the requests that carry it and the fields it is made of.
KEY_FIELDS = {
    "performer_type": ("performer", ["performer_type_name"]),
    "event_by_name": ("performance", ["event_name"]),
    "performer": ("performance", ["performer_name"]),
    "stage": ("performance", ["stage_name"]),
    "ticket_seller": ("event_seller", ["ticket_seller_name", "ticket_seller_country"]),
    "event_by_dates": ("event_seller", ["event_name", "begin_date", "end_date"]),
}
_KEY_PARTS = ["_name", "_country", "_begin", "_end"]


def _tagged_key(kind: str, name: Column, country: Column | None = None, begin: Column | None = None,
                end: Column | None = None) -> Column:
    """A key of any kind in one shape: the parts it lacks are blank, and a part that is NULL leaves it without a match."""
    date = lambda part: F.lit("") if part is None else part.cast("string")
    return F.struct(F.lit(kind).alias("key_kind"), fold(name).alias("_name"),
                    (F.lit("") if country is None else fold(country)).alias("_country"),
                    date(begin).alias("_begin"), date(end).alias("_end"))


def _tagged_rows(rows: DataFrame, keys: list[Column], *columns: str | Column) -> DataFrame:
    """One row per key of each row, so that a table with keys of several kinds is read once."""
    return rows.select(*columns, F.explode(F.array(*keys)).alias("_key")).select("*", "_key.*").drop("_key")


def all_keys(t: Tables) -> DataFrame:
    """The natural keys of all kinds: smallest id ``_id`` and number of rows ``_n`` of each."""
    events = _tagged_rows(t.live_event, [
        _tagged_key("event_by_name", F.col("event_name")),
        _tagged_key("event_by_dates", F.col("event_name"), begin=F.col("begin_date"), end=F.col("end_date")),
    ], F.col("event_id").alias("_id"))
    performers = _tagged_rows(t.performer, [_tagged_key("performer", F.col("performer_name"))],
                              F.col("performer_id").alias("_id"))
    sellers = _tagged_rows(t.ticket_seller, [
        _tagged_key("ticket_seller", F.col("ticket_seller_name"), F.col("ticket_seller_country"))],
        F.col("ticket_seller_id").alias("_id"))
    kind_of_set = F.when(F.col("code_set") == STAGE_SET, F.lit("stage")).otherwise(F.lit("performer_type"))
    codes = _tagged_rows(t.code_value.where(F.col("code_set").isin(STAGE_SET, PERFORMER_TYPE_SET)), [
        _tagged_key("", F.col("code_name"))], F.col("code_id").alias("_id"), kind_of_set.alias("_set")).withColumn(
        "key_kind", F.col("_set")).drop("_set")
    tagged = reduce(DataFrame.unionByName, [events, performers, sellers, codes])
    return tagged.dropna(subset=_KEY_PARTS).groupBy("key_kind", *_KEY_PARTS).agg(
        F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_n"))


def resolve_request_keys(t: Tables) -> DataFrame:
    """Every natural key of every request, one row per (request_id, key_kind).

    The feed is read once: each request yields a row per key it carries, and
    these rows meet the keys of all kinds in one join.
    """
    def carried(kind: str) -> Column:
        request, fields = KEY_FIELDS[kind]
        name, *rest = [F.col(f"{request}_request.{field}") for field in fields]
        return _tagged_key(kind, name, *rest) if len(rest) < 2 else _tagged_key(kind, name, None, *rest)

    of_request = lambda request: F.when(F.col("request_kind") == request, F.array(*[
        carried(kind) for kind, (carrier, _) in KEY_FIELDS.items() if carrier == request]))
    keys = F.coalesce(*[of_request(request) for request in ("performer", "performance", "event_seller")])
    rows = t.write_request.select("request_id", F.explode(keys).alias("_key")).select("request_id", "_key.*")
    status = F.when(F.col("_n").isNull(), F.lit(MISSING)).when(F.col("_n") == 1, F.lit(OK)).otherwise(F.lit(AMBIGUOUS))
    return spread_left_join(rows, all_keys(t), ["key_kind", *_KEY_PARTS], "request_id").select(
        "request_id", "key_kind", status.alias("status"), F.when(F.col("_n") == 1, F.col("_id")).alias("resolved_id"))


# Reference SQL: each request joined to every matching row and the matches
# counted, the direct form of the lookups above.
def _resolve_sql(kind: str, payload: str, fields: list[str], dim: str, match: str, id_col: str, out: str) -> str:
    picked = ", ".join(f"{payload}.{f} AS {f}" for f in fields)
    return f"""
WITH req AS (SELECT request_id, {picked} FROM write_request WHERE request_kind = '{kind}'),
matches AS (
  SELECT r.request_id, count(d.{id_col}) AS n, min(d.{id_col}) AS id
  FROM req r LEFT JOIN {dim} d ON {match}
  GROUP BY r.request_id)
SELECT request_id,
       CASE WHEN n = 0 THEN 'missing' WHEN n = 1 THEN 'ok' ELSE 'ambiguous' END AS status,
       CAST(CASE WHEN n = 1 THEN id END AS BIGINT) AS {out}
FROM matches"""


RESOLVE_PERFORMER_TYPE_SQL = _resolve_sql(
    "performer", "performer_request", ["performer_type_name"], "code_value",
    "d.code_set = 'performer_type' AND lower(rtrim(d.code_name)) = lower(rtrim(r.performer_type_name))",
    "code_id", "performer_type_id",
)
RESOLVE_EVENT_BY_NAME_SQL = _resolve_sql(
    "performance", "performance_request", ["event_name"], "live_event",
    "lower(rtrim(d.event_name)) = lower(rtrim(r.event_name))", "event_id", "event_id",
)
RESOLVE_PERFORMER_SQL = _resolve_sql(
    "performance", "performance_request", ["performer_name"], "performer",
    "lower(rtrim(d.performer_name)) = lower(rtrim(r.performer_name))", "performer_id", "performer_id",
)
RESOLVE_STAGE_SQL = _resolve_sql(
    "performance", "performance_request", ["stage_name"], "code_value",
    "d.code_set = 'stage' AND lower(rtrim(d.code_name)) = lower(rtrim(r.stage_name))", "code_id", "stage_id",
)
RESOLVE_TICKET_SELLER_SQL = _resolve_sql(
    "event_seller", "event_seller_request", ["ticket_seller_name", "ticket_seller_country"], "ticket_seller",
    "lower(rtrim(d.ticket_seller_name)) = lower(rtrim(r.ticket_seller_name))"
    " AND lower(rtrim(d.ticket_seller_country)) = lower(rtrim(r.ticket_seller_country))",
    "ticket_seller_id", "ticket_seller_id",
)
RESOLVE_EVENT_BY_DATES_SQL = _resolve_sql(
    "event_seller", "event_seller_request", ["event_name", "begin_date", "end_date"], "live_event",
    "lower(rtrim(d.event_name)) = lower(rtrim(r.event_name))"
    " AND d.begin_date = r.begin_date AND d.end_date = r.end_date",
    "event_id", "event_id",
)
RESOLVE_REQUEST_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT request_id, '{kind}' AS key_kind, status, {col} AS resolved_id FROM ({sql})"
    for kind, sql, col in [
        ("performer_type", RESOLVE_PERFORMER_TYPE_SQL, "performer_type_id"),
        ("event_by_name", RESOLVE_EVENT_BY_NAME_SQL, "event_id"),
        ("performer", RESOLVE_PERFORMER_SQL, "performer_id"),
        ("stage", RESOLVE_STAGE_SQL, "stage_id"),
        ("ticket_seller", RESOLVE_TICKET_SELLER_SQL, "ticket_seller_id"),
        ("event_by_dates", RESOLVE_EVENT_BY_DATES_SQL, "event_id"),
    ]
)
