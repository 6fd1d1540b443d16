"""Readers of the ticketing tables, batch and streaming."""

from stagedoor.sources.tables import Tables

__all__ = ["Tables"]
