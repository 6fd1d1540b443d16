"""Key integrity: duplicate primary keys and references that point to no row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagedoor import schemas
from stagedoor.sources.tables import Tables

CHECKED_TABLES = (
    "code_value", "performer", "live_event", "performance", "staff_gig", "ticket_seller",
    "event_seller", "patron", "ticket_order", "ticket", "incident",
)

# (table, referencing column, target table, target key)
REFERENCES = (
    ("performer", "performer_type_id", "code_value", "code_id"),
    ("performance", "stage_id", "code_value", "code_id"),
    ("staff_gig", "role_id", "code_value", "code_id"),
    ("ticket_order", "fee_id", "code_value", "code_id"),
    ("patron", "gender_id", "code_value", "code_id"),
    ("incident", "incident_type_id", "code_value", "code_id"),
    ("performance", "performer_id", "performer", "performer_id"),
    ("performance", "event_id", "live_event", "event_id"),
    ("staff_gig", "event_id", "live_event", "event_id"),
    ("event_seller", "event_id", "live_event", "event_id"),
    ("event_seller", "ticket_seller_id", "ticket_seller", "ticket_seller_id"),
    ("ticket", "event_seller_id", "event_seller", "event_seller_id"),
    ("ticket", "order_id", "ticket_order", "order_id"),
    ("ticket_order", "cust_id", "patron", "cust_id"),
    ("incident", "ticket_ids", "ticket", "ticket_id"),
)


def _check(kind: str, table: str, column: str, counted: DataFrame) -> DataFrame:
    return counted.select(
        F.lit(kind).alias("check"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("num_rows").cast("bigint").alias("num_rows"),
    )


def duplicate_keys(t: Tables, table: str) -> DataFrame:
    key = schemas.KEYS[table]
    counted = t[table].agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("num_rows"))
    return _check("duplicate_key", table, key, counted)


def orphan_references(t: Tables, table: str, column: str, target: str, target_key: str) -> DataFrame:
    if column == "ticket_ids":
        values = t[table].select(F.explode(column).alias("_ref"))
    else:
        values = t[table].select(F.col(column).alias("_ref"))
    keys = t[target].select(F.col(target_key).alias("_ref")).distinct()
    # References are counted per value before the anti join, so a value that a
    # third of all rows point to is one row there, collapsed by partial aggregation.
    per_value = values.where(F.col("_ref").isNotNull()).groupBy("_ref").agg(F.count(F.lit(1)).alias("_n"))
    orphans = per_value.join(keys, "_ref", "left_anti")
    counted = orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("num_rows"))
    return _check("orphan_reference", table, column, counted)


def key_integrity_report(t: Tables) -> DataFrame:
    """One row per check: duplicate keys per table and orphan references per column, zeros included."""
    checks = [duplicate_keys(t, name) for name in CHECKED_TABLES]
    checks += [orphan_references(t, *reference) for reference in REFERENCES]
    return reduce(DataFrame.unionByName, checks)


# Reference SQL: each check as its own count, unioned.
def _duplicate_sql(table: str) -> str:
    key = schemas.KEYS[table]
    return (f"SELECT 'duplicate_key' AS \"check\", '{table}' AS table_name, '{key}' AS column_name, "
            f"count(*) - count(DISTINCT {key}) AS num_rows FROM {table}")


def _orphan_sql(table: str, column: str, target: str, key: str) -> str:
    values = (f"(SELECT unnest({column}) AS v FROM {table})" if column == "ticket_ids"
              else f"(SELECT {column} AS v FROM {table})")
    return (f"SELECT 'orphan_reference', '{table}', '{column}', count(*) FROM {values} x "
            f"WHERE x.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} y WHERE y.{key} = x.v)")


KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_duplicate_sql(name) for name in CHECKED_TABLES] + [_orphan_sql(*reference) for reference in REFERENCES]
)
