"""Jobs that write: loads and gates that add rows to a table run by run, and published tables.

A table of the source folder is never changed. Rows added to table ``x`` are kept in
``x_added``, one partition per run: every row a load or gate judged, with its status
and reason. The table as it stands is the source's rows and the accepted ones
(``table_with_added``). One write per table so holds both the new rows and the
rejected ones, and repeating a run replaces its rows instead of adding them twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stagedoor import schemas
from stagedoor.operators import loads, rules
from stagedoor.plans.runs import RUN, RunTables
from stagedoor.sources.tables import Tables

OUTCOME_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("request_kind", StringType()),
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("new_id", LongType()),
    ]
)
UNKNOWN_REQUESTS = "unknown_request"
LOAD_KINDS = loads.LOAD_KINDS


def target_id(kind: str) -> str:
    """Surrogate key column of the table that the load of ``kind`` adds to, which is named after the kind."""
    return f"{kind}_id"


def added_schema(table: str) -> StructType:
    """Columns of ``{table}_added``: those of the table, the request a row came by, and its verdict."""
    return StructType([StructField("request_id", LongType()), *schemas.TABLES[table].fields,
                       StructField("status", StringType()), StructField("reason", StringType())])


def add_rows(tables: RunTables, table: str, judged: DataFrame, run: str) -> DataFrame:
    """Keep the judged rows of one run; accepted ones are part of ``table`` from then on. Returns them as written."""
    columns = [F.col(f.name) if f.name in judged.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in added_schema(table)]
    return tables.write(judged.select(*columns), f"{table}_added", run)


def table_with_added(tables: RunTables, t: Tables, table: str, before: str | None = None) -> DataFrame:
    """Rows of ``table`` in ``t`` and those that runs added.

    With ``before``, the rows as that run sees them: without its own, and, if it
    gave out ids in an earlier try, without any from its first id on. A repeated
    run so sees what it saw at first and gives out the same ids.
    """
    key, columns = schemas.TABLES[table].names[0], schemas.TABLES[table].names
    added = tables.read_runs(f"{table}_added", added_schema(table)).where(F.col("status") == loads.ACCEPTED)
    if before is None:
        return t[table].select(*columns).unionByName(added.select(*columns))
    own = F.col("request_id").isNotNull() & (F.col(RUN) == before)
    first = added.where(own).agg(F.min(key)).first()[0]
    rows = t[table].select(*columns).unionByName(added.where(F.col(RUN) != before).select(*columns))
    return rows if first is None else rows.where(F.col(key) < first)


def tables_before(tables: RunTables, t: Tables, run: str) -> Tables:
    """``t`` with the tables that loads add to as ``run`` sees them."""
    for table in LOAD_KINDS:
        t = t.with_table(table, table_with_added(tables, t, table, run))
    return t


_LOADS = {"performer": loads.load_performers, "performance": loads.load_performances,
          "event_seller": loads.load_event_sellers}


def apply_load(tables: RunTables, t: Tables, kind: str, run: str, high_id: int | None = None) -> DataFrame:
    """Run the load of ``kind`` and keep its outcome per request; accepted rows are part of its table from then on.

    ``t`` must show the tables as they were before this run.
    """
    outcome = _LOADS[kind](t, high_id=high_id)
    return add_rows(tables, kind, outcome, run).select(*outcome.columns)


def apply_write_requests(
    tables: RunTables, t: Tables, run: str, high_ids: dict[str, int] | None = None
) -> DataFrame:
    """Apply every request of the feed through its load; returns the outcome per request.

    Keys resolve against ``t``. New ids of a kind go above ``high_ids[kind]`` when
    given, else above the largest id of the target table in ``t``. The three kinds
    add to different tables, so their Spark jobs are submitted side by side.
    """
    with ThreadPoolExecutor(max_workers=len(LOAD_KINDS)) as pool:
        outcomes = list(pool.map(
            lambda kind: apply_load(tables, t, kind, run, (high_ids or {}).get(kind)), LOAD_KINDS))
    unknown = tables.write(loads.unknown_requests(t), UNKNOWN_REQUESTS, run)
    return reduce(DataFrame.unionByName, [
        outcome.select("request_id", F.lit(kind).alias("request_kind"), "status", "reason",
                       F.col(target_id(kind)).alias("new_id"))
        for kind, outcome in zip(LOAD_KINDS, outcomes, strict=True)] + [unknown])


def request_outcomes(tables: RunTables) -> DataFrame:
    """Outcome of every request that any run has applied."""
    known = [
        tables.read(f"{kind}_added", added_schema(kind)).select(
            "request_id", F.lit(kind).alias("request_kind"), "status", "reason", F.col(target_id(kind)).alias("new_id"))
        for kind in LOAD_KINDS
    ]
    return reduce(DataFrame.unionByName, known + [tables.read(UNKNOWN_REQUESTS, OUTCOME_SCHEMA)])


def publish_all(tables: RunTables, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace the published version of each table; returns the tables as written."""
    return {name: tables.write(frame, name) for name, frame in frames.items()}


def gate_order_batch(
    tables: RunTables, t: Tables, batch: DataFrame, as_of: dt.date, run: str, scope: str = "row"
) -> DataFrame:
    """Gate new orders on the age rules and add the accepted ones to the order table.

    ``t.ticket_order`` holds the existing orders. With ``scope='row'`` each order
    is judged alone; rejected orders are kept aside with their reason. With
    ``scope='table'`` the VIP age rule is checked over existing plus new orders,
    and any violation rejects the whole batch, which then writes nothing.
    """
    if scope == "row":
        judged = batch.join(rules.gate_orders(t, batch, as_of), "order_id")
        return add_rows(tables, "ticket_order", judged, run).select("order_id", "status", "reason")
    if scope != "table":
        raise ValueError("scope must be 'row' or 'table'")
    after = t.with_table("ticket_order", t.ticket_order.unionByName(batch))
    return gate_table(tables, "ticket_order", batch, ["order_id"], "vip_min_age", rules.rule_vip_min_age(after, as_of), run)


def gate_table(
    tables: RunTables, table: str, batch: DataFrame, key: list[str], rule: str, violations: DataFrame, run: str
) -> DataFrame:
    """Add ``batch`` to ``table`` only if ``violations`` is empty; the verdict of each row by ``key``.

    ``violations`` are those of the table with the batch in it. A rejected batch writes nothing.
    """
    rejected = not violations.isEmpty()
    judged = batch.drop("status", "reason").select(
        "*",
        F.lit(loads.REJECTED if rejected else loads.ACCEPTED).alias("status"),
        F.lit(rule if rejected else None).cast("string").alias("reason"),
    )
    return (judged if rejected else add_rows(tables, table, judged, run)).select(*key, "status", "reason")


def _add_judged(tables: RunTables, table: str, loaded: DataFrame, verdict: DataFrame, run: str) -> DataFrame:
    """Keep loaded requests, those rejected that ``verdict`` (request_id, broken) names; returns rows the load accepted."""
    judged = loaded.join(verdict, "request_id", "left").withColumn(
        "status", F.when(F.col("broken").isNotNull(), F.lit(loads.REJECTED)).otherwise(F.col("status"))
    ).withColumn("reason", F.coalesce("broken", "reason"))
    return add_rows(tables, table, judged, run).where(F.col(schemas.KEYS[table]).isNotNull())


def gate_performance_load(tables: RunTables, t: Tables, run: str) -> DataFrame:
    """Load performance requests and add those that also pass the security rule; returns the rule's verdicts.

    Requests that the load itself rejects are kept with its reason, but have no verdict of the rule.
    """
    loaded = loads.load_performances(t)
    verdict = rules.gate_performances(t, loaded.where(F.col("status") == loads.ACCEPTED)).select(
        "request_id", F.col("reason").alias("broken"))
    return _add_judged(tables, "performance", loaded, verdict, run).select(
        "request_id", "performance_id", "status", "reason")


def gate_event_seller_load(tables: RunTables, t: Tables, barred: DataFrame, run: str) -> DataFrame:
    """Load event-seller requests and add those whose ticket seller is not among ``barred``; returns the verdicts."""
    loaded = loads.load_event_sellers(t)
    verdict = loaded.where(F.col("status") == loads.ACCEPTED).join(
        barred.select("ticket_seller_id"), "ticket_seller_id", "left_semi"
    ).select("request_id", F.lit("seller_sold_to_minor").alias("broken"))
    return _add_judged(tables, "event_seller", loaded, verdict, run).select(
        "request_id", "event_seller_id", "ticket_seller_id", "status", "reason")
