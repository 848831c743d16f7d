"""Idempotent incremental loads that merge a batch into existing tables."""
