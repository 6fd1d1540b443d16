"""Jobs that write mended copies of the tables. The source tables are never changed.

Each cleaning is a run of its own in the tables it writes. Repeating it over the
same source replaces its rows; give a changed source a new run name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from stagedoor.operators import cleaning
from stagedoor.operators.integrity import CHECKED_TABLES
from stagedoor.operators.tickets import distinct_tickets
from stagedoor.plans.runs import RunTables
from stagedoor.session import snapshot
from stagedoor.sources.tables import Tables


def write_merged_codes(tables: RunTables, t: Tables, run: str) -> DataFrame:
    """Write ``{table}_merged`` for the lookup codes and every table that refers to them; returns what became of each code."""
    for table, frame in cleaning.merged_code_tables(t).items():
        tables.write(frame, f"{table}_merged", run)
    return tables.write(cleaning.merge_duplicate_codes(t), "merged_code", run)


def write_intact_tables(tables: RunTables, t: Tables, run: str) -> DataFrame:
    """Write ``{table}_intact``, where every reference holds, and the rows held back as ``{table}_quarantined``.

    Tables are judged after those they refer to, so a row that is held back takes
    along the rows that name it. Returns the broken references.
    """
    intact, held, found = {}, {}, []
    for table in CHECKED_TABLES:
        rows = distinct_tickets(t.ticket) if table == "ticket" else t[table]
        if cleaning.references_of(table):
            # The few broken values are written first, so that Spark knows their size when all rows meet them.
            values = snapshot(cleaning.broken_values(table, rows, intact, held), "broken-values")
            broken = tables.write(cleaning.broken_references(table, rows, values), "broken_reference", f"{run}-{table}")
            found.append(broken)
            good, bad = cleaning.split_rows(table, rows, broken)
        else:
            good, bad = rows, rows.limit(0)
        intact[table] = tables.write(good, f"{table}_intact", run)
        held[table] = tables.write(bad, f"{table}_quarantined", run)
    return reduce(DataFrame.unionByName, found)
