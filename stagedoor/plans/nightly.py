"""Many nights of write requests applied at once, as if each night had run after the one before.

A night's requests see what earlier nights added: a performer added on Monday can
be booked on Tuesday, or makes the name ambiguous. Only performers' names depend
on earlier nights, and only performer requests add any, so no loop over nights is
needed. Performer requests are judged first. A running count per name then tells
how many performers had it before each night.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagedoor import schemas
from stagedoor.functions.text import fold
from stagedoor.operators import keys, loads, rules
from stagedoor.operators.ranking import dense_positions
from stagedoor.plans import writes
from stagedoor.plans.runs import RUN, RunTables
from stagedoor.session import snapshot
from stagedoor.sources.tables import Tables

MICROS_A_DAY = 86_400_000_000


def run_date() -> Column:
    """UTC date on which a request was received."""
    return F.date_from_unix_date(F.floor(F.unix_micros("received_at") / MICROS_A_DAY).cast("int"))


def _run_name(date: Column | dt.date) -> Column | str:
    return f"night-{date:%Y-%m-%d}" if isinstance(date, dt.date) else F.concat(F.lit("night-"), date.cast("string"))


def _write_nights(tables: RunTables, rows: DataFrame, table: str) -> None:
    """Write each night's rows as a run of its own.

    Rows are dealt out by night first. Else every task would write a file for
    every night it has rows of, and years of nights make that the longest step.
    """
    named = rows.withColumn(RUN, _run_name(F.col("run_date"))).drop("run_date")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tables.write_runs(named.repartitionByRange(tasks, RUN, "request_id"), table)


def _numbered(judged: DataFrame, t: Tables, kind: str) -> DataFrame:
    """Accepted requests numbered by night, then request, above their table's largest id."""
    id_name, accepted = f"{kind}_id", F.col("reason").isNull()
    rows = snapshot(judged.withColumn(
        "status", F.when(accepted, loads.ACCEPTED).otherwise(loads.REJECTED)), f"{kind}-nights")
    placed = dense_positions(rows, "request_id", "_pos", counted=accepted, first_by=F.col("run_date"))
    highest = loads.current_max(t[kind], id_name)
    return placed.withColumn(id_name, (F.lit(highest) + F.col("_pos")).cast("bigint")).drop("_pos")


def _known_before(t: Tables, added: DataFrame, requests: DataFrame) -> DataFrame:
    """Performers that bear each asked name before each night: their number ``_n`` and smallest id ``_id``.

    A name has at most one row a night here, whatever the number of requests for it.
    """
    name = fold("performer_name").alias("_k0")
    before_all = F.lit("0001-01-01").cast("date").alias("run_date")
    rows = t.performer.select(name, before_all, "performer_id").unionByName(
        added.select(name, "run_date", "performer_id")).unionByName(
        requests.select(name, "run_date", F.lit(None).cast("bigint").alias("performer_id")))
    nights = rows.where(F.col("_k0").isNotNull()).groupBy("_k0", "run_date").agg(
        F.count("performer_id").alias("more"), F.min("performer_id").alias("first"))
    earlier = Window.partitionBy("_k0").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    return nights.select("_k0", "run_date", F.sum("more").over(earlier).alias("_n"), F.min("first").over(earlier).alias("_id"))


def apply_nights(tables: RunTables, t: Tables, since: dt.date | None = None, until: dt.date | None = None) -> DataFrame:
    """Apply the requests received from ``since`` to ``until``, one run per UTC date, and return each one's outcome.

    Nights before ``since`` must have been applied to ``tables``, and are seen from
    there. Applying nights one by one or together gives the same tables, and
    applying one again replaces its rows. New performances also have to pass the
    security rule. Rejected requests are kept with their reason.
    """
    feed = t.write_request.withColumn("run_date", run_date())
    if since is not None:
        feed = feed.where(F.col("run_date") >= F.lit(since))
        for kind in loads.LOAD_KINDS:
            added = tables.read_runs(f"{kind}_added", writes.added_schema(kind)).where(
                (F.col("status") == loads.ACCEPTED) & F.col(RUN).startswith("night-") & (F.col(RUN) < _run_name(since)))
            t = t.with_table(kind, t[kind].unionByName(added.select(t[kind].columns)))
    if until is not None:
        feed = feed.where(F.col("run_date") <= F.lit(until))
    payload = lambda kind: feed.where(F.col("request_kind") == kind).select("request_id", "run_date", f"{kind}_request.*")

    performers = _numbered(loads.resolved_performers(t, payload("performer")), t, "performer")
    sellers = _numbered(loads.resolved_event_sellers(t, payload("event_seller")), t, "event_seller")
    added = performers.where(F.col("status") == loads.ACCEPTED)
    asked = payload("performance")
    found = keys.spread_left_join(
        asked.withColumn("_k0", fold("performer_name")), _known_before(t, added, asked), ["_k0", "run_date"], "request_id")
    known = found.select(*asked.columns, *keys.outcome("performer"))
    judged = snapshot(loads.resolved_performances(t, known), "performance-nights")
    everyone = t.with_table("performer", t.performer.unionByName(added.select(t.performer.columns)))
    batch = judged.where(F.col("reason").isNull()).withColumn("performance_id", F.col("request_id"))
    unguarded = rules.gate_performances(everyone, batch).select("request_id", F.col("reason").alias("broken"))
    gated = judged.join(unguarded, "request_id", "left").withColumn("reason", F.coalesce("reason", "broken")).drop("broken")
    performances = _numbered(gated, t, "performance")

    outcomes = []
    for kind, rows in (("performer", performers), ("performance", performances), ("event_seller", sellers)):
        own = [F.when(F.col("status") == loads.ACCEPTED, F.col(name)).alias(name) if name.endswith("_id") else F.col(name)
               for name in schemas.TABLES[kind].names]
        kept = snapshot(rows.select("request_id", *own, "status", "reason", "run_date"), f"{kind}-judged")
        _write_nights(tables, kept, f"{kind}_added")
        outcomes.append(kept.select("request_id", "run_date", F.lit(kind).alias("request_kind"), "status", "reason",
                                    F.col(f"{kind}_id").alias("new_id")))
    unknown = loads.unknown_requests(t.with_table("write_request", feed)).join(feed.select("request_id", "run_date"), "request_id")
    _write_nights(tables, unknown, writes.UNKNOWN_REQUESTS)
    return reduce(DataFrame.unionByName, [*outcomes, unknown.select(outcomes[0].columns)])
