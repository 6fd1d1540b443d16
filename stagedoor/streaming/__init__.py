"""Streaming versions of the feed jobs: continuous ingest, live counts, monitors and gates."""
