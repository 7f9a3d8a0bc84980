"""Ingest files delivered by upstream systems."""
