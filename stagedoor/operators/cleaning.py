"""Finding and mending what makes tables ambiguous or broken.

Natural keys that several rows share cannot be resolved, duplicate lookup codes
are one cause of that, and references may name rows that do not exist. The
frames here say which rows those are and what the mended tables look like;
``stagedoor.plans.cleaning`` writes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagedoor import schemas
from stagedoor.functions.codes import PERFORMER_TYPE_SET, STAGE_SET
from stagedoor.functions.text import fold
from stagedoor.operators.integrity import CHECKED_TABLES, REFERENCES
from stagedoor.sources.tables import Tables

TICKET_LIST = "ticket_ids"


def _shared(kind: str, rows: DataFrame, id_col: str, name: str, parts: list[Column]) -> DataFrame:
    named = [part.alias(f"_k{i}") for i, part in enumerate(parts)]
    keys = [f"_k{i}" for i in range(len(parts))]
    return (
        rows.select(*named, F.struct(F.col(id_col).alias("first_id"), F.col(name).alias("name")).alias("_row"))
        .dropna(subset=keys)
        .groupBy(*keys).agg(F.min("_row").alias("_row"), F.count(F.lit(1)).alias("num_rows"))
        .where(F.col("num_rows") > 1)
        .select(F.lit(kind).alias("key_kind"), "_row.first_id", "_row.name", "num_rows")
    )


def natural_key_collisions(t: Tables) -> DataFrame:
    """Every natural key that two or more rows share, so that requests for it are ambiguous."""
    codes = lambda code_set: t.code_value.where(F.col("code_set") == code_set)
    event, dates = fold("event_name"), [F.col("begin_date"), F.col("end_date")]
    return reduce(DataFrame.unionByName, [
        _shared("performer_type", codes(PERFORMER_TYPE_SET), "code_id", "code_name", [fold("code_name")]),
        _shared("stage", codes(STAGE_SET), "code_id", "code_name", [fold("code_name")]),
        _shared("performer", t.performer, "performer_id", "performer_name", [fold("performer_name")]),
        _shared("event_by_name", t.live_event, "event_id", "event_name", [event]),
        _shared("event_by_dates", t.live_event, "event_id", "event_name", [event, *dates]),
        _shared("ticket_seller", t.ticket_seller, "ticket_seller_id", "ticket_seller_name",
                [fold("ticket_seller_name"), fold("ticket_seller_country")]),
    ])


# (table, column) of every reference to a lookup code.
CODE_REFERENCES = tuple((table, column) for table, column, target, _ in REFERENCES if target == "code_value")


def kept_codes(t: Tables) -> DataFrame:
    """(code_id, kept_code_id): the smallest code of the same set and folded name; nameless codes keep themselves."""
    named = t.code_value.select("code_id", "code_set", fold("code_name").alias("_name"))
    smallest = named.dropna(subset=["_name"]).groupBy("code_set", "_name").agg(F.min("code_id").alias("_kept"))
    return named.join(smallest, ["code_set", "_name"], "left").select(
        "code_id", F.coalesce("_kept", "code_id").alias("kept_code_id"))


def merge_duplicate_codes(t: Tables) -> DataFrame:
    """Every lookup code with the one that stands for it after duplicates are merged, and the rows that name it."""
    named = [t[table].select(F.col(column).alias("code_id")).dropna().groupBy("code_id").count()
             for table, column in CODE_REFERENCES]
    uses = reduce(DataFrame.unionByName, named).groupBy("code_id").agg(F.sum("count").alias("_uses"))
    return t.code_value.join(kept_codes(t), "code_id").join(uses, "code_id", "left").select(
        "code_id", "code_set", "code_name", "kept_code_id", F.coalesce("_uses", F.lit(0)).alias("num_references"))


def merged_code_tables(t: Tables) -> dict[str, DataFrame]:
    """The lookup codes without duplicates, and the tables that refer to them with their codes re-pointed."""
    kept = kept_codes(t)
    # Only merged codes need another number, and the lookup table is small and fixed.
    moved = F.broadcast(kept.where("code_id <> kept_code_id").select(F.col("code_id").alias("_from"), "kept_code_id"))
    merged = {"code_value": t.code_value.join(kept.where("code_id = kept_code_id"), "code_id", "left_semi")}
    for table, column in CODE_REFERENCES:
        columns = [F.coalesce("kept_code_id", column).alias(column) if name == column else F.col(name)
                   for name in schemas.TABLES[table].names]
        merged[table] = t[table].join(moved, F.col(column) == F.col("_from"), "left").select(*columns)
    return merged


def references_of(table: str) -> list[tuple[str, str, str]]:
    """(column, target table, target key) of every reference that ``table`` holds."""
    return [(column, target, key) for name, column, target, key in REFERENCES if name == table]


def _named(rows: DataFrame, column: str) -> Column:
    return F.explode(column) if column == TICKET_LIST else F.col(column)


def broken_values(table: str, rows: DataFrame, intact: dict[str, DataFrame], held: dict[str, DataFrame]) -> DataFrame:
    """(column_name, target_id, cascaded): each value in ``rows`` that names no row of the ``intact`` tables.

    ``cascaded`` values name a row that is ``held`` back itself. Values are made
    distinct first, so one that many rows share is looked up once.
    """
    found = []
    for column, target, key in references_of(table):
        values = rows.select(_named(rows, column).alias("target_id")).dropna().distinct()
        lost = values.join(intact[target].select(F.col(key).alias("target_id")), "target_id", "left_anti")
        back = held[target].select(F.col(key).alias("target_id"), F.lit(True).alias("_held"))
        found.append(lost.join(back, "target_id", "left").select(
            F.lit(column).alias("column_name"), "target_id", F.coalesce("_held", F.lit(False)).alias("cascaded")))
    return reduce(DataFrame.unionByName, found)


def broken_references(table: str, rows: DataFrame, values: DataFrame) -> DataFrame:
    """One row per row of ``table`` and broken value that it holds, named by ``values``."""
    found = []
    for column, _, _ in references_of(table):
        held = rows.select(F.col(schemas.KEYS[table]).alias("row_id"), _named(rows, column).alias("target_id"))
        held = held.distinct() if column == TICKET_LIST else held
        found.append(held.join(values.where(F.col("column_name") == column), "target_id"))
    return reduce(DataFrame.unionByName, found).select(
        F.lit(table).alias("table_name"), "row_id", "column_name", "target_id", "cascaded")


def split_rows(table: str, rows: DataFrame, broken: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose references hold, and those to hold back. Lists of tickets lose broken entries instead."""
    key = schemas.KEYS[table]
    in_list = F.col("column_name") == TICKET_LIST
    bad = broken.where(~in_list).select(F.col("row_id").alias(key)).distinct()
    intact, held = rows.join(bad, key, "left_anti"), rows.join(bad, key, "left_semi")
    if TICKET_LIST in rows.columns:
        lost = broken.where(in_list).groupBy(F.col("row_id").alias(key)).agg(F.collect_set("target_id").alias("_lost"))
        stays = lambda ticket: ticket.isNull() | ~F.array_contains(F.col("_lost"), ticket)
        intact = intact.join(lost, key, "left").withColumn(
            TICKET_LIST, F.when(F.col("_lost").isNull(), F.col(TICKET_LIST)).otherwise(F.filter(TICKET_LIST, stays))
        ).select(*rows.columns)
    return intact, held


# Reference SQL.
def _collisions_sql(kind: str, table: str, id_col: str, name: str, keys: str, where: str = "true") -> str:
    return (f"SELECT '{kind}' AS key_kind, min({id_col}) AS first_id, arg_min(coalesce({name}, ''), {id_col}) AS name, "
            f"count(*) AS num_rows FROM {table} WHERE {where} AND {name} IS NOT NULL GROUP BY {keys} HAVING count(*) > 1")


NATURAL_KEY_COLLISIONS_SQL = "\nUNION ALL\n".join([
    _collisions_sql("performer_type", "code_value", "code_id", "code_name", "lower(rtrim(code_name))",
                    "code_set = 'performer_type'"),
    _collisions_sql("stage", "code_value", "code_id", "code_name", "lower(rtrim(code_name))", "code_set = 'stage'"),
    _collisions_sql("performer", "performer", "performer_id", "performer_name", "lower(rtrim(performer_name))"),
    _collisions_sql("event_by_name", "live_event", "event_id", "event_name", "lower(rtrim(event_name))"),
    _collisions_sql("event_by_dates", "live_event", "event_id", "event_name",
                    "lower(rtrim(event_name)), begin_date, end_date", "begin_date IS NOT NULL AND end_date IS NOT NULL"),
    _collisions_sql("ticket_seller", "ticket_seller", "ticket_seller_id", "ticket_seller_name",
                    "lower(rtrim(ticket_seller_name)), lower(rtrim(ticket_seller_country))",
                    "ticket_seller_country IS NOT NULL"),
])

MERGE_DUPLICATE_CODES_SQL = f"""
SELECT c.code_id, c.code_set, c.code_name,
       coalesce((SELECT min(d.code_id) FROM code_value d
                 WHERE d.code_set = c.code_set AND lower(rtrim(d.code_name)) = lower(rtrim(c.code_name))),
                c.code_id) AS kept_code_id,
       {" + ".join(f"(SELECT count(*) FROM {table} r WHERE r.{column} = c.code_id)" for table, column in CODE_REFERENCES)}
         AS num_references
FROM code_value c"""


def _quarantine_sql() -> str:
    """Tables in an order where each comes after those it refers to: its broken references, then the rows left."""
    steps, found = [], []
    for table in CHECKED_TABLES:
        key, parts = schemas.KEYS[table], []
        for column, target, target_key in references_of(table):
            value = f"unnest({column})" if column == TICKET_LIST else column
            parts.append(
                f"SELECT DISTINCT '{table}' AS table_name, row_id, '{column}' AS column_name, target_id, "
                f"target_id IN (SELECT {target_key} FROM {target}) AS cascaded "
                f"FROM (SELECT {key} AS row_id, {value} AS target_id FROM {table}) "
                f"WHERE target_id IS NOT NULL AND target_id NOT IN (SELECT id FROM intact_{target})")
        bad = "SELECT NULL WHERE false"
        if parts:
            steps.append(f"broken_{table} AS MATERIALIZED ({' UNION ALL '.join(parts)})")
            found.append(f"SELECT * FROM broken_{table}")
            bad = f"SELECT row_id FROM broken_{table} WHERE column_name <> '{TICKET_LIST}'"
        steps.append(f"intact_{table} AS MATERIALIZED (SELECT {key} AS id FROM {table} WHERE {key} NOT IN ({bad}))")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(found)


QUARANTINE_BROKEN_REFERENCES_SQL = _quarantine_sql()
