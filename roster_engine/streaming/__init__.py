"""Structured Streaming jobs: continuous sign-up ingestion and live coverage."""

from roster_engine.streaming.ingest import start_signup_ingest
from roster_engine.streaming.coverage import start_coverage_stream

__all__ = ["start_coverage_stream", "start_signup_ingest"]
