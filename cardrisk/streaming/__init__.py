"""Structured Streaming jobs: lake ingestion, backfill, de-duplication, live
features with per-card state, and continuous scoring."""
