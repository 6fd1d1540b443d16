"""Temporary views of the tables and reports, for querying them with Spark SQL.

``register_views`` names every ticketing table and each report in the
session's catalog, so analysts can write ``spark.sql("SELECT ... FROM
performer_ticket_rank")`` and define further views over them. The report
views are the same lazy plans the report functions return; nothing is
computed until a query reads them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stagedoor import schemas
from stagedoor.operators import incidents, performers
from stagedoor.sources.tables import Tables

REPORT_VIEWS = {
    "performer_event_counts": performers.performer_event_counts,
    "performer_ticket_counts": performers.performer_ticket_counts,
    "performer_ticket_rank": performers.performer_ticket_rank,
    "incident_type_counts": incidents.incident_type_counts,
    "incident_type_vip_counts": incidents.incident_type_vip_counts,
    "incident_type_dense_rank": incidents.incident_type_dense_rank,
}


def register_views(t: Tables) -> list[str]:
    """Register each table of ``t`` that can be read, and the six reports, as temporary views.

    Returns the names registered. A table whose files are absent is skipped;
    the reports are registered only when every table they read is present.
    """
    registered = []
    for name in schemas.TABLES:
        try:
            frame: DataFrame = t[name]
        except (KeyError, AnalysisException):
            continue
        frame.createOrReplaceTempView(name)
        registered.append(name)
    for name, report in REPORT_VIEWS.items():
        try:
            report(t).createOrReplaceTempView(name)
        except (KeyError, AnalysisException):
            continue
        registered.append(name)
    return registered
