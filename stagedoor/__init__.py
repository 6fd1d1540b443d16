"""stagedoor: Spark jobs for live-event ticketing data.

The package resolves natural keys in bulk, loads request batches with a reason
for every rejected row, derives per-event, per-performer and per-seller
figures, audits and enforces cross-table business rules, ranks performers and
incident types, and keeps the same results current from streaming feeds.

Every job is a composition of DataFrame operations built from Spark's own
expressions, so Catalyst plans it and Tungsten runs it.
"""

__all__ = ["schemas"]
