"""Indicator transforms, reports, audits, ingest checks and publishing."""
